"""Byte-level BPE encoding and decoding by joining halves of a text.

A split pattern first cuts a text into pieces, each encoded on its own.
A piece that is not a token itself is encoded as a tree: both halves are
encoded, then joined.  Joining keeps the tokens of both halves except near
the boundary.  There a window of one token from each side is encoded anew
and grows until its outer tokens fit their neighbours.

Two neighbouring tokens fit when encoding their joined bytes gives back
exactly these two.  A sequence of tokens in which all neighbours fit is the
encoding of its bytes, since the merge that would change it would also
change the pair it first touches.  So once the window fits on both sides,
the tokens outside are proven right, and joining is an associative operation
whose cost does not grow with the length of the halves.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from hashlib import sha256
from heapq import heapify, heappop, heappush
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.sources.tables import read_table

# The split pattern published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEPT_HALF = 6  # longest halves of pieces that a task remembers, in bytes
LONG_WINDOW = 200  # bytes from which windows are merged by a heap
KEPT_PIECES = 200_000  # encoded pieces remembered by a task
KEPT_PARTS = 80_000  # the same for halves of pieces and pairs of tokens
BATCH_BYTES = 4 << 20


class BytePairCoder(dict):
    """Encodes pieces of text; as a dictionary it remembers those seen.

    Keys are pieces of text, values their token ids as unsigned 32-bit
    little-endian integers.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        super().__init__()
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern).findall
        self.pairs: dict[tuple[int, int], tuple[int, ...]] = {}
        self.halves: dict[bytes, tuple[int, ...]] = {}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= KEPT_PIECES:
            self.clear()
        data = piece.encode()
        rank = self.ranks.get(data)
        ids = self.tree(data) if rank is None else [rank]
        self[piece] = out = pack(f"<{len(ids)}I", *ids)
        return out

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.split(text)))

    def merged(self, data: bytes) -> list[int]:
        """Merge the pair of lowest rank, the leftmost first, until none is left."""
        if len(data) > LONG_WINDOW:
            return self.merged_by_heap(data)
        ranks = self.ranks
        parts = [data[i : i + 1] for i in range(len(data))]
        pairs = [ranks.get(a + b, 1 << 32) for a, b in zip(parts, parts[1:])]
        while pairs:
            least = min(pairs)
            if least == 1 << 32:
                break
            at = pairs.index(least)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del pairs[at]
            if at:
                pairs[at - 1] = ranks.get(parts[at - 1] + parts[at], 1 << 32)
            if at < len(pairs):
                pairs[at] = ranks.get(parts[at] + parts[at + 1], 1 << 32)
        return [ranks[part] for part in parts]

    def merged_by_heap(self, data: bytes) -> list[int]:
        """The same for long windows, in time that hardly outgrows their length."""
        ranks, n = self.ranks, len(data)
        end = list(range(1, n + 1))  # where the part that starts here ends; 0 once merged away
        before = list(range(-1, n - 1))
        heap = [(ranks[data[i : i + 2]], i, i + 2) for i in range(n - 1) if data[i : i + 2] in ranks]
        heapify(heap)
        while heap:
            _, at, to = heappop(heap)
            middle = end[at]
            if not middle or middle >= n or end[middle] != to:
                continue  # one of the two parts has changed since
            end[at], end[middle] = to, 0
            if to < n:
                before[to] = at
                if (rank := ranks.get(data[at : end[to]])) is not None:
                    heappush(heap, (rank, at, end[to]))
            if at and (rank := ranks.get(data[before[at] : to])) is not None:
                heappush(heap, (rank, before[at], to))
        out, at = [], 0
        while at < n:
            out.append(ranks[data[at : end[at]]])
            at = end[at]
        return out

    def pair(self, left: int, right: int) -> tuple[int, ...]:
        """The encoding of two tokens' joined bytes; the pair itself if they fit."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= KEPT_PARTS:
                self.pairs.clear()
            known = tuple(self.merged(self.bytes_of[left] + self.bytes_of[right]))
            self.pairs[left, right] = known
        return known

    def fits(self, left: int, right: int) -> bool:
        return self.pair(left, right) == (left, right)

    def join(self, left: tuple[int, ...], right: tuple[int, ...]) -> tuple[int, ...]:
        """The encoding of the bytes of two encoded texts, one after the other."""
        if not left or not right or self.pair(left[-1], right[0]) == (left[-1], right[0]):
            return left + right
        i, j, step = len(left) - 1, 1, 1
        while True:
            if j - i + len(left) == 2:
                window = self.pair(left[-1], right[0])
            else:
                window = tuple(self.merged(b"".join(map(self.bytes_of.__getitem__, left[i:] + right[:j]))))
            fits_left = i == 0 or self.fits(left[i - 1], window[0])
            fits_right = j == len(right) or self.fits(window[-1], right[j])
            if fits_left and fits_right:
                return left[:i] + window + right[j:]
            # Doubling steps keep the sum of all windows near the last one.
            i = i if fits_left else max(0, i - step)
            j = j if fits_right else min(len(right), j + step)
            step *= 2

    def tree(self, data: bytes) -> tuple[int, ...]:
        """Encode both halves, then join them; short halves are remembered."""
        if (known := self.halves.get(data)) is not None:
            return known
        if len(data) == 1:
            return (self.ranks[data],)
        half = len(data) // 2
        out = self.join(self.tree(data[:half]), self.tree(data[half:]))
        if len(data) <= KEPT_HALF:
            if len(self.halves) >= KEPT_PARTS:
                self.halves.clear()
            self.halves[data] = out
        return out

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of the tokens, joined up the same kind of tree."""
        if len(ids) <= 4096:
            return b"".join(map(self.bytes_of.__getitem__, ids))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: base64 text and a number a line."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def _in_slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The batches again, cut so that each holds a bounded amount of text."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            done = size[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(size, done + BATCH_BYTES, side="right")))
            yield batch.slice(at, end - at)
            at = end


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text_column: str = "text", ids_column: str = "token_ids") -> DataFrame:
    """Add a column with the token ids of each whole text.

    The column is binary: one unsigned 32-bit little-endian integer per
    token, the usual layout of training shards.  Null and empty texts have
    no tokens.  All other columns stay; one that already has the name of the
    new column is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # a vocabulary, fixed in size
    docs = docs.drop(ids_column)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = BytePairCoder(shared.value)
        for batch in _in_slices(batches, text_column):
            ids = [coder.encode(text.as_py() or "") for text in batch.column(text_column)]
            yield batch.append_column(ids_column, pa.array(ids, pa.binary()))

    schema = docs.withColumn(ids_column, F.lit(b"")).schema
    return docs.mapInArrow(encoded, schema)


def decode_tokens(docs: DataFrame, ranks: dict[bytes, int], ids_column: str = "token_ids", out_column: str = "decoded") -> DataFrame:
    """Add a column with the bytes that the token ids stand for."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    docs = docs.drop(out_column)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = BytePairCoder(shared.value)
        for batch in _in_slices(batches, ids_column):
            texts = [coder.decode(np.frombuffer(ids.as_py() or b"", "<u4").tolist()) for ids in batch.column(ids_column)]
            yield batch.append_column(out_column, pa.array(texts, pa.binary()))

    return docs.mapInArrow(decoded, docs.withColumn(out_column, F.lit(b"")).schema)


def coded_texts(docs: DataFrame, ranks: dict[bytes, int], text_column: str = "text") -> DataFrame:
    """Replace each whole text by its token ids, checked by decoding them again.

    One pass over the texts, which don't come back from it.  Three columns
    take the text's place, and that of columns with their names:
    ``token_ids`` as from ``encode_texts``, ``restored``, whether they decode
    to the very bytes of the text, and ``decoded_sha256``, the digest of the
    decoded bytes.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    added = ("token_ids", "restored", "decoded_sha256")
    docs = docs.drop(*(set(added) - {text_column}))
    kept = [name for name in docs.columns if name != text_column]

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = BytePairCoder(shared.value)
        for batch in _in_slices(batches, text_column):
            rows = []
            for text in batch.column(text_column):
                text = text.as_py() or ""
                ids = coder.encode(text)
                back = coder.decode(np.frombuffer(ids, "<u4").tolist())
                rows.append((ids, back == text.encode(), sha256(back).hexdigest()))
            ids, restored, digests = zip(*rows)
            columns = [pa.array(ids, pa.binary()), pa.array(restored), pa.array(digests)]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *columns], [*kept, *added])

    schema = docs.select(*(f"`{name}`" for name in kept), F.lit(b"").alias(added[0]), F.lit(True).alias(added[1]), F.lit("").alias(added[2])).schema
    return docs.mapInArrow(coded, schema)


def token_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Number of tokens of each document, and digests of its ids and decoded bytes."""
    return coded_texts(docs.select("doc_id", "text"), read_ranks(rank_file)).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        "decoded_sha256",
    )


def token_digests_job(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document with the vocabulary in ``TOKENIZER_DIR`` and back."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_digests(read_table(spark, root, "documents"), rank_file)
