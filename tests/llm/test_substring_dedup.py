"""Repeated strings against a plain search over all windows."""

import hashlib
import random

import numpy as np

from tickfold.llm.substring_dedup import remove_repeated_strings
from tickfold.llm.suffixes import same_as_previous, suffix_array

SCHEMA = "doc_id long, text string, kept string"


def plain(rows, length):
    first = {}
    for doc, text in sorted(rows):
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            first.setdefault(data[i : i + length], doc)
    out = {}
    for doc, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - length + 1):
            if first[data[i : i + length]] < doc:
                gone[i : i + length] = True
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = int(np.sum(gone[:-1] & ~np.append(False, gone[:-2]))) if len(data) else 0
        out[doc] = (len(data), len(data) - len(kept), runs, hashlib.sha256(kept).hexdigest())
    return out


def found(spark, rows, length=50):
    df = remove_repeated_strings(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), length)
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in df.collect()}


def test_suffix_order_and_common_prefixes():
    rng = np.random.default_rng(3)
    for letters in (1, 2, 5, 250):
        for depth in (3, 8, 13, 50):
            text = np.repeat(rng.integers(0, letters, 60), rng.integers(1, 6, 60)).astype(np.uint8)
            order = suffix_array(text, depth)
            keys = [(bytes(text) + bytes(depth))[i : i + depth] for i in order]
            assert sorted(order) == list(range(len(text))) and keys == sorted(keys)
            assert list(same_as_previous(text, order, depth)[1:]) == [a == b for a, b in zip(keys, keys[1:])]


def test_matches_a_plain_search(spark):
    rng = random.Random(5)
    words = ["ab", "é", "xyz", "  ", "\n", "aaaaaaaa", "の", "q1", "zz"]
    passages = ["".join(rng.choices(words, k=k)) for k in (14, 18, 25, 40, 200)]
    rows = []
    for doc in range(120):
        parts = ["".join(rng.choices(words, k=rng.randint(0, 30))) for _ in range(rng.randint(0, 4))]
        rows.append((doc * 7 - 50, "".join(p + rng.choice(passages) for p in parts)))
    rows += [(5000, None), (5001, ""), (5002, "a" * 3000), (5003, "b" + "a" * 70), (5004, "x" * 49), (5005, "x" * 49)]
    assert found(spark, rows) == plain(rows, 50)
    assert found(spark, rows, 30) == plain(rows, 30)


def test_odd_rows(spark):
    text = "The same sentence stands in each of these rows, whole and unchanged. "
    rows = [(1, text), (1, text), (2, text), (None, text), (3, "short")]
    df = remove_repeated_strings(spark.createDataFrame([(*r, None) for r in rows], SCHEMA))
    got = sorted((r.doc_id or -1, r.n_removed) for r in df.collect())
    assert got == [(-1, 0), (1, 0), (1, 0), (2, len(text)), (3, 0)]
    assert remove_repeated_strings(spark.createDataFrame([], SCHEMA)).count() == 0
