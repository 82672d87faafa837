"""Removal of long byte strings that an earlier document already holds.

Every string of ``length`` bytes that occurs in several documents is kept
in the one with the smallest id and removed from the others.  Strings are
compared exactly, by suffix sorting and common prefixes.

How the work is dealt out: each window of ``length`` bytes has a smallest
hash among its short grams, and equal windows have the same one.  A stretch
of neighbouring windows with one smallest hash travels as one fragment of
text to the task that this hash names, so equal windows always meet.  There
the fragments are suffix-sorted in two stages; neighbours in that order with
a common prefix of ``length`` bytes are equal windows.

A fragment that a task has seen before in an earlier document is removed
there and then.  So a passage that a third of all documents share leaves
each task once, and no task receives it more often than there are tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.llm.blobs import pack, unpack
from tickfold.llm.suffixes import same_as_previous, suffix_array
from tickfold.sources.tables import read_table

GRAM = 16  # bytes of the hashed grams: long enough to be rare in ordinary text
BUCKET_BYTES = 3 << 20  # text per bucket; the number of buckets follows from it
CHUNK_BYTES = 6 << 20  # text that a task looks at together
FRAGMENTS, SPANS, TEXTS = 0, 1, 2  # what a packed value holds
PACKED = "bucket int, kind int, part binary"
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def _gram_hashes(text: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``GRAM`` bytes from each position."""
    view = np.ndarray(len(text) - 7, dtype="<u8", buffer=text.data, strides=(1,))
    h = view[: len(text) - GRAM + 1] * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(32)
    h += view[GRAM - 8 :]
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if span < width else values


def _fragments(text: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Start, end, smallest and summed hash of each stretch of windows, in order.

    ``text`` holds the documents one after another, ``ends`` where they end.
    """
    if len(text) < length:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    hashes = _gram_hashes(text)
    least = _sliding_min(hashes, length - GRAM + 1)
    new = np.ones(len(least), bool)
    new[1:] = least[1:] != least[:-1]
    new[ends[ends < len(least)]] = True
    # No window may reach over the end of its document.
    crossing = np.zeros(len(least) + 1, np.int32)
    np.add.at(crossing, np.clip(ends - length + 1, 0, len(least)), 1)
    np.add.at(crossing, np.clip(ends, 0, len(least)), -1)
    crossing = np.cumsum(crossing[:-1]) > 0
    new[1:] |= crossing[1:] != crossing[:-1]
    starts = np.flatnonzero(new)
    stops = np.append(starts[1:], len(least))
    inside = ~crossing[starts]
    starts, stops = starts[inside], stops[inside] + length - 1
    sums = np.append(np.uint64(0), np.cumsum(hashes))
    return starts, stops, least[starts], sums[stops - GRAM + 1] - sums[starts]


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Deal hashes out to buckets; small hashes are the common case here."""
    mixed = hashes * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0x94D049BB133111EB)
    return ((mixed >> np.uint64(33)) % np.uint64(buckets)).astype(np.int64)


def _by_bucket(bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order])) + 1
    for rows in np.split(order, cuts) if len(order) else []:
        yield int(bucket[rows[0]]), rows


def _pack_spans(doc: np.ndarray, start: np.ndarray, end: np.ndarray, buckets: int) -> Iterator[tuple[int, int, bytes]]:
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    for bucket, rows in _by_bucket(_bucket(doc.astype(np.uint64), buckets)):
        yield bucket, SPANS, pack(doc[rows], start[rows], end[rows] - start[rows])


def _send(ids: list[int], texts: list[bytes], length: int, buckets: int) -> Iterator[tuple[int, int, bytes]]:
    """Packed fragments of some documents, and spans that are settled here."""
    order = np.argsort(np.array(ids, np.int64), kind="stable")
    ids, texts = np.array(ids, np.int64)[order], [texts[i] for i in order]
    joined = b"".join(texts)
    ends = np.cumsum([len(t) for t in texts])
    starts, stops, least, sums = _fragments(np.frombuffer(joined, np.uint8), ends, length)
    at = np.searchsorted(ends, starts, side="right")
    doc, offset = ids[at], starts - np.append(0, ends)[at]

    pieces = [joined[a:b] for a, b in zip(starts.tolist(), stops.tolist())]
    # Of equal fragments only those of the first document travel on.  The
    # summed hashes find them, their bytes confirm it.
    alike = np.argsort(sums, kind="stable")
    new = np.append(True, sums[alike[1:]] != sums[alike[:-1]])[: len(alike)]
    first = np.empty(len(alike), np.int64)
    first[alike] = alike[new][np.cumsum(new) - 1]
    settled = doc[first] < doc
    maybe = np.flatnonzero(settled)
    settled[maybe] = [pieces[i] == pieces[j] for i, j in zip(maybe.tolist(), first[maybe].tolist())]
    yield from _pack_spans(doc[settled], offset[settled], (offset + stops - starts)[settled], buckets)
    open_ = np.flatnonzero(~settled)
    for bucket, rows in _by_bucket(_bucket(least[open_], buckets)):
        rows = open_[rows]
        yield bucket, FRAGMENTS, pack(
            doc[rows], offset[rows], (stops - starts)[rows], b"".join([pieces[i] for i in rows.tolist()]), level=5
        )


def _table(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    bucket, kind, part = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket, pa.int32()), pa.array(kind, pa.int32()), pa.array(part, pa.binary())],
        ["bucket", "kind", "part"],
    )


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[bytes]]]:
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
            ids.append(doc_id)
            texts.append(text)
            size += len(text)
            if size >= CHUNK_BYTES:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _repeated_windows(parts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and end of each span that an earlier document holds."""
    docs, offsets, sizes, texts, least = [], [], [], [], []
    for part in parts:
        doc, offset, size, text = unpack(part, "iiib")
        stops = np.cumsum(size)
        hashes = _gram_hashes(np.frombuffer(text, np.uint8))
        # The smallest hash of a fragment's own grams is that of all its windows.
        cuts = np.empty(2 * len(size), np.int64)
        cuts[::2], cuts[1::2] = stops - size, stops - GRAM + 1
        least.append(np.minimum.reduceat(np.append(hashes, hashes[-1:]), cuts)[::2])
        docs.append(doc)
        offsets.append(offset)
        sizes.append(size)
        texts.append(text)
    doc, offset, size, least = (np.concatenate(x) for x in (docs, offsets, sizes, least))
    joined = b"".join(texts)
    ends = np.cumsum(size)

    def shared(rows: np.ndarray) -> np.ndarray:
        """Rows whose smallest hash also occurs in another document."""
        order = rows[np.lexsort((doc[rows], least[rows]))]
        new = np.append(True, least[order[1:]] != least[order[:-1]])
        first, last = np.flatnonzero(new), np.append(np.flatnonzero(new)[1:], len(order)) - 1
        several = doc[order[first]] < doc[order[last]]
        return np.sort(order[several[np.cumsum(new) - 1]])

    rows = shared(np.argsort(doc, kind="stable"))
    rows = rows[np.argsort(doc[rows], kind="stable")]
    pieces = [joined[a:b] for a, b in zip((ends - size)[rows].tolist(), ends[rows].tolist())]
    first: dict[bytes, int] = {}
    whole = np.array([first.setdefault(piece, d) < d for piece, d in zip(pieces, doc[rows].tolist())], bool)
    found = [(doc[rows[whole]], offset[rows[whole]], (offset + size)[rows[whole]])]
    rows = rows[~whole]
    rows = shared(rows) if len(rows) else rows
    if len(rows):
        pieces = [joined[a:b] for a, b in zip((ends - size)[rows].tolist(), ends[rows].tolist())]
        text = np.frombuffer(b"".join(pieces), np.uint8)
        stops = np.cumsum(size[rows])
        order = suffix_array(text, length)
        owner = np.searchsorted(stops, order, side="right")
        inside = order + length <= stops[owner]  # a window of its fragment, not one across two
        order, owner = order[inside], owner[inside]
        groups = np.flatnonzero(~same_as_previous(text, order, length))
        own = doc[rows[owner]]
        earliest = np.minimum.reduceat(own, groups)
        later = own > np.repeat(earliest, np.diff(np.append(groups, len(own))))
        at, owner = order[later], owner[later]
        by = np.argsort(at, kind="stable")
        at, owner = at[by], owner[by]
        start = at - (stops - size[rows])[owner] + offset[rows[owner]]
        # Neighbouring windows of one fragment make one span.
        new = np.append(True, (np.diff(at) != 1) | (np.diff(owner) != 0))[: len(at)]
        last = np.append(np.flatnonzero(new)[1:], len(at)) - 1
        found.append((doc[rows[owner[new]]], start[new], start[last] + length if len(at) else start[:0]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _merged(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping or touching spans as maximal ones."""
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order]) if len(end) else end
    new = np.append(True, start[1:] > end[:-1])[: len(start)]
    last = np.append(np.flatnonzero(new)[1:], len(start)) - 1
    return start[new], end[last] if len(start) else end


def remove_repeated_strings(
    docs: DataFrame, length: int = 50, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Remove every string of ``length`` bytes that an earlier document holds.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs), ``kept_sha256`` and ``kept``, the bytes that remain.  The
    cut may fall inside a character, so ``kept`` is binary.

    A null text counts as empty.  Texts shorter than ``length`` stay whole.
    Rows that repeat an id and its text get the same result each; different
    texts under one id count as versions of one document and lose what any
    of them shares with earlier documents.  Rows with a null id take no part
    in the comparison and stay whole.  Other columns are ignored.
    """
    if length < GRAM + 8:
        raise ValueError(f"length must be at least {GRAM + 8}")
    texts = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + total // BUCKET_BYTES

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, chunk in _chunks(batches):
            yield _table(list(_send(ids, chunk, length, buckets)))

    def send_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, chunk in _chunks(batches):
            doc = np.array(ids, np.int64)
            yield _table([
                (bucket, TEXTS, pack(doc[rows], np.array([len(chunk[i]) for i in rows]), b"".join([chunk[i] for i in rows])))
                for bucket, rows in _by_bucket(_bucket(doc.astype(np.uint64), buckets))
            ])

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        settled = group[group.kind == SPANS]
        parts = group.part[group.kind == FRAGMENTS].tolist()
        rows = list(_pack_spans(*_repeated_windows(parts, length), buckets)) if parts else []
        return pd.concat([settled, pd.DataFrame(rows, columns=["bucket", "kind", "part"])], ignore_index=True)

    def cut(group: pd.DataFrame) -> pd.DataFrame:
        spans = [unpack(part, "iii") for part in group.part[group.kind == SPANS]]
        doc, start, size = (np.concatenate(x) for x in zip(*spans)) if spans else (np.zeros(0, np.int64),) * 3
        order = np.argsort(doc, kind="stable")
        doc, start, end = doc[order], start[order], (start + size)[order]
        rows = []
        for part in group.part[group.kind == TEXTS]:
            ids, sizes, text = unpack(part, "iib")
            stops = np.cumsum(sizes)
            for i, a, b in zip(ids.tolist(), (stops - sizes).tolist(), stops.tolist()):
                own = slice(*np.searchsorted(doc, [i, i + 1]))
                gone_from, gone_to = _merged(start[own], np.minimum(end[own], b - a))
                gone_from, gone_to = gone_from[gone_from < gone_to], gone_to[gone_from < gone_to]
                keep = zip([0, *gone_to.tolist()], [*gone_from.tolist(), b - a])
                kept = b"".join([text[a + x : a + y] for x, y in keep])
                rows.append((i, b - a, b - a - len(kept), len(gone_from), hashlib.sha256(kept).hexdigest(), kept))
        return pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    known = texts.where("doc_id is not null")
    spans = known.mapInArrow(send, PACKED).groupBy("bucket").applyInPandas(compare, PACKED)
    packed = spans.union(known.mapInArrow(send_texts, PACKED))
    unknown = texts.where("doc_id is null").select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"),
        F.sha2("text", 256).alias("kept_sha256"),
        F.encode("text", "UTF-8").alias("kept"),
    )
    return packed.groupBy("bucket").applyInPandas(cut, RESULT).union(unknown)


def repeated_strings_job(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document once strings of 50 bytes seen earlier go."""
    return remove_repeated_strings(read_table(spark, root, "documents")).drop("kept")
