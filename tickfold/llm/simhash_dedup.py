"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A fingerprint has 64 bits; documents link when theirs differ in at most two.
To find such pairs without comparing all, the fingerprint is cut into three
segments of 22, 21 and 21 bits.  With two errors in all, at least one
segment is free of errors, and no other segment has more than two.

The perfect binary Golay code has 4,096 codewords of 23 bits, and every word
of 23 bits lies within distance 3 of exactly one of them.  Two words that
differ in up to two bits have a word between them that is at most one bit
from each, and the codeword nearest to it is within distance 4 of both.  So
the codewords within distance 4 (one for words close to the code, six for
the others) are keys of which such words always share one.

Each fingerprint therefore gets a key from each segment as it is, joined with each
codeword index of the next segment: at most 18 keys of about 33 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.llm.components import connected_components
from tickfold.session import checkpointed
from tickfold.sources.tables import read_table

SEGMENTS = ((0, 22), (22, 21), (43, 21))  # lowest bit and width
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
SEED = 42


@cache
def _near_codewords() -> tuple[np.ndarray, np.ndarray]:
    """Per syndrome: error words that lead to each codeword within distance 4.

    The second array says how many of the six places are in use.
    """
    errors = [sum(1 << i for i in bits) for n in range(5) for bits in combinations(range(23), n)]
    syndromes = _syndrome(np.array(errors, np.uint32))
    table, used = np.zeros((2048, 6), np.uint32), np.zeros(2048, np.int64)
    for error, syndrome in zip(errors, syndromes.tolist()):
        table[syndrome, used[syndrome]] = error
        used[syndrome] += 1
    return table, used


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words on division by the generator polynomial."""
    rest = words.astype(np.uint32)
    for bit in range(22, 10, -1):
        rest = np.where((rest >> np.uint32(bit)) & np.uint32(1), rest ^ np.uint32(GENERATOR << (bit - 11)), rest)
    return rest


def golay_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of unsigned fingerprints, as (row, key) arrays.

    Fingerprints that differ in up to two bits have a key in common.
    """
    table, used = _near_codewords()
    rows, keys = [], []
    parts = [(fingerprints >> np.uint64(low)) & np.uint64((1 << width) - 1) for low, width in SEGMENTS]
    for i, exact in enumerate(parts):
        fuzzy = parts[(i + 1) % 3].astype(np.uint32)
        syndrome = _syndrome(fuzzy)
        for place in range(6):
            own = np.flatnonzero(place < used[syndrome])
            # The 12 high bits of a codeword identify it.
            index = (fuzzy[own] ^ table[syndrome[own], place]) >> np.uint32(11)
            rows.append(own)
            keys.append((np.uint64(i) << np.uint64(34)) | (exact[own] << np.uint64(12)) | index.astype(np.uint64))
    return np.concatenate(rows), np.concatenate(keys).astype(np.int64)


def fingerprint(text: str | None, words: int) -> int:
    """The SimHash of a text: bits that over half of its shingles' hashes set."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    if len(tokens) > words:
        shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words))))
    else:
        shingles = [b" ".join(tokens)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(shingle, SEED) for shingle in shingles], np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def simhash_fingerprints(docs: DataFrame, words: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, version, fingerprint) with the 64 bits as a signed long.

    ``version`` is a hash of the text, which tells rows of one id apart.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), words) for t in batch.column(2)], np.uint64)
            columns = [batch.column(0), batch.column(1), pa.array(prints.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "version", "fingerprint"])

    text = F.col(text_column)
    columns = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.xxhash64(text).alias("version"), text.alias("text"))
    return columns.mapInArrow(hashed, "doc_id long, version long, fingerprint long")


def _links(prints: DataFrame) -> DataFrame:
    """Links that connect all fingerprints within two bits, but not every pair.

    Only fingerprints that share a Golay key with another one go on.  Of
    these, two are within two bits exactly when some word lies at most one
    bit from both; each such word links its fingerprints to the smallest one.
    So a crowd of near copies costs 65 rows each, not its square.
    """

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy()
            rows, keys = golay_keys(own.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(own[rows])], ["key", "fingerprint"])

    keys = prints.mapInArrow(keyed, "key long, fingerprint long")
    shared = keys.groupBy("key").agg(F.min("fingerprint").alias("least"), F.max("fingerprint").alias("most"))
    candidates = checkpointed(
        keys.join(shared.where("least < most").select("key"), "key", "left_semi").select("fingerprint").distinct()
    )
    near = F.concat(
        F.array(F.col("fingerprint")),
        F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), i).bitwiseXOR(F.col("fingerprint"))),
    )
    between = candidates.select("fingerprint", F.explode(near).alias("between"))
    centres = between.groupBy("between").agg(F.min("fingerprint").alias("least"), F.max("fingerprint").alias("most"))
    return (
        between.join(centres.where("least < most"), "between")
        .where("fingerprint != least and bit_count(fingerprint ^ least) <= 2")
        .select("fingerprint", "least")
        .distinct()
    )


def _groups(prints: DataFrame, first: Column) -> tuple[DataFrame, DataFrame]:
    """(fingerprint, component) and (component, head), the least ``first`` of each component.

    ``first`` is an aggregate over the rows of a fingerprint.
    """
    distinct = checkpointed(prints.groupBy("fingerprint").agg(first.alias("first")))
    links = _links(distinct.select("fingerprint"))
    groups = distinct.join(
        connected_components(links).select(F.col("node").alias("fingerprint"), "component"), "fingerprint", "left"
    ).withColumn("component", F.coalesce("component", "fingerprint"))
    return groups.select("fingerprint", "component"), groups.groupBy("component").agg(F.min("first").alias("head"))


def simhash_groups(
    docs: DataFrame, words: int = 3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints differ in at most two bits.

    Fingerprints cover the whole text: A-Z lower-cased, words split at ASCII
    white space, shingles of ``words`` words with repeats.  A text with fewer
    words is one shingle; null, empty and blank texts have fingerprint zero
    and link like any other.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest id reachable over links.
    Repeated rows stay repeated.  A null id stays in the result but never
    names a group unless all ids of the group are null.
    """
    prints = checkpointed(simhash_fingerprints(docs, words, id_column, text_column))
    groups, heads = _groups(prints, F.min("doc_id"))
    named = groups.join(heads, "component").select("fingerprint", F.col("head").alias("component_id"))
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def first_of_groups(docs: DataFrame, words: int = 3) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    All columns stay.  Of rows that repeat an id with the same text one stays;
    different texts under one id count as different documents.  Rows without
    an id are kept as they are.
    """
    prints = checkpointed(simhash_fingerprints(docs.where("doc_id is not null"), words))
    heads = _groups(prints, F.min(F.struct("doc_id", "version")))[1].select("head.*")
    named = docs.select("doc_id", F.xxhash64("text").alias("version"), F.struct("*").alias("doc"))
    named = named.join(heads, ["doc_id", "version"], "left_semi").dropDuplicates(["doc_id", "version"])
    return named.select("doc.*").union(docs.where("doc_id is null"))


def simhash_groups_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-identical documents: shingles of three words, two bits."""
    return simhash_groups(read_table(spark, root, "documents"))
