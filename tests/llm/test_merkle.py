"""The manifest and its proofs against a plain tree built in a loop."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tickfold.llm.merkle import build_manifest, prove, verified_documents

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, tree int, digest string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(level, at):
    """The top of a list of digests and the digests beside the way up from one of them."""
    proof = []
    while len(level) > 1:
        run = at // 16 * 16
        proof += [d for i, d in enumerate(level[run : run + 16], run) if i != at]
        level, at = [h(*level[i : i + 16]) for i in range(0, len(level), 16)], at // 16
    return level[0], proof


def plain(rows):
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: [leaf(r) for r in sorted(sources[s], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))] for s in names}
    subroots = [climb(leaves[s], 0)[0] for s in names]
    out = []
    for k, s in enumerate(names):
        for i, digest in enumerate(leaves[s]):
            subroot, proof = climb(leaves[s], i)
            root, above = climb(subroots, k)
            out.append((digest, subroot, root, h(*proof, *above)))
    return sorted(out)


def made_up(sizes, seed=1):
    """Documents of the given numbers per source, with odd values among them."""
    rng = random.Random(seed)
    ids = iter(rng.sample(range(10**6), sum(sizes.values())))
    value = lambda *choices: rng.choice(choices)
    return [(next(ids), s, value("en", None), value(None, 5, -1), value("", None, "Ab", "ÀB c", "x" * 5000)) for s, n in sizes.items() for _ in range(n)]


def table(spark, rows):
    return spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(5)


@pytest.mark.parametrize(
    "sizes",
    [
        {"a": 1},
        {"a": 16, None: 1},
        {"a": 17, "b": 256, "": 1, None: 3},
        {"é": 300, "z": 1, "Z": 33} | {f"s{i}": 1 + i % 3 for i in range(20)},
    ],
)
def test_proofs_match_plain_tree(spark, sizes):
    rows = made_up(sizes)
    lower = F.translate("text", "AB", "ab")
    got = verified_documents(table(spark, rows), lower).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.proof_sha256) for r in got) == plain(rows)
    changed = {r[0] for r in rows if r[4] and r[4] != r[4].replace("A", "a").replace("B", "b")}
    assert {r.doc_id for r in got if not r.verified} == changed
    assert all((r.folded_root == r.root) == r.verified for r in got)


def test_repeated_rows_and_missing_ids(spark):
    same = (5, "a", "en", 1, "copy")
    rows = [same] * 70 + [(None, "a", None, None, None)] * 3 + [(5, "a", "en", 1, "other")]
    got = verified_documents(table(spark, rows), F.col("text")).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.proof_sha256) for r in got) == plain(rows)
    assert all(r.verified for r in got)


def test_empty_table_has_no_root(spark):
    assert verified_documents(table(spark, [(1, "a", "b", 1, "c")]).limit(0), F.col("text")).count() == 0


def test_single_rows_can_be_proven(spark):
    rows = made_up({"a": 40, "b": 20})
    leaves = spark.createDataFrame([(r[0], r[1], leaf(r)) for r in rows], "doc_id long, source string, digest string")
    manifest = build_manifest(leaves, ["doc_id"])
    some = [r[0] for r in rows[::13]]
    proven = prove(manifest, manifest.leaves.where(F.col("doc_id").isin(some))).collect()
    assert sorted(r.doc_id for r in proven) == sorted(some)
    for row in proven:
        node = row.digest
        for part in row.path:
            node = h(part.left, node, part.right)
        assert node == manifest.root
