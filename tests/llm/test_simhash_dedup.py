"""SimHash groups against a comparison of all pairs."""

import random

import numpy as np

from tickfold.llm.components import connected_components
from tickfold.llm.simhash_dedup import fingerprint, first_of_groups, golay_keys, simhash_groups
from pyspark.sql import functions as F


def roots(nodes, pairs):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


def test_words_within_two_bits_share_a_key():
    rng = np.random.default_rng(2)
    words = rng.integers(0, 2**63, 3000).astype(np.uint64)
    for flips in (0, 1, 2):
        other = words.copy()
        for row in range(len(other)):
            for bit in rng.choice(64, flips, replace=False):
                other[row] ^= np.uint64(1 << int(bit))
        a, b = ({}, {})
        for out, source in ((a, words), (b, other)):
            for row, key in zip(*golay_keys(source)):
                out.setdefault(row, set()).add(key)
        assert all(a[row] & b[row] for row in range(len(words)))
        assert max(map(len, a.values())) <= 18


def test_components_of_random_graphs(spark):
    rng = random.Random(4)
    pairs = [(rng.randrange(400), rng.randrange(400)) for _ in range(230)] + [(i, i + 1) for i in range(1000, 1100)]
    pairs += [(2000, i) for i in range(2001, 2300)] + [(5, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    pairs = [p for p in pairs if p[0] != p[1]]
    assert got == roots({n for p in pairs for n in p}, pairs)


def test_fingerprint_by_sql_hash(spark):
    text = "Ünder THE bridge  the water\tis Cold\x0b and the water is deep"
    words = "Ünder the bridge the water is cold and the water is deep".split()
    shingles = [(" ".join(words[i : i + 3]),) for i in range(len(words) - 2)]
    hashes = [r[0] % 2**64 for r in spark.createDataFrame(shingles, "s string").select(F.xxhash64("s")).collect()]
    bits = [sum(h >> i & 1 for h in hashes) for i in range(64)]
    assert fingerprint(text, 3) == sum(1 << i for i, n in enumerate(bits) if 2 * n > len(hashes))
    assert fingerprint(None, 3) == fingerprint(" \n", 3) == 0


def test_groups_match_all_pairs(spark):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(300)]
    rows = []
    for family in range(25):
        base = rng.choices(vocabulary, k=rng.choice([1, 2, 30, 300, 900]))
        for _ in range(rng.choice([1, 4, 9])):
            words = list(base)
            for _ in range(rng.choice([0, 0, 1, 3])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append((1000 - len(rows), " ".join(words), "x"))
    rows += [(2000, None, None), (2001, "", "y"), (2002, "\t ", None), (2000, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = simhash_groups(df).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in got}
    assert prints == {doc: fingerprint(text, 3) for doc, text, _ in rows}
    ids = sorted(prints)
    pairs = [(a, b) for a in ids for b in ids if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    assert {r.doc_id: r.component_id for r in got} == roots(ids, pairs)
    assert len(got) == len(rows)
    assert simhash_groups(df.limit(0)).count() == 0


def test_different_texts_under_one_id_all_stay(spark):
    texts = [" ".join(f"{topic}{i}" for i in range(40)) for topic in ("sea", "hill", "road")]
    rows = [(1, texts[0]), (5, texts[0]), (5, texts[1]), (5, texts[2]), (5, texts[2]), (6, texts[1]), (None, texts[1])]
    left = first_of_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in left) == sorted([(0, texts[1]), (1, texts[0]), (5, texts[1]), (5, texts[2])])
