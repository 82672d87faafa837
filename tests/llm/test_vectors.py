"""Near duplicates and nearest neighbours against all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickfold.llm import embedding_dedup
from tickfold.llm import nearest_vectors as search
from tickfold.llm.embedding_dedup import near_duplicate_vectors
from tickfold.llm.nearest_vectors import nearest_vectors, nearest_vectors_job
from tickfold.sources.tables import read_table

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector string"
ODD = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0] * 7, [1.0] * 7]


def made_up(n=900):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    rows = [(centres[rng.integers(40)] + rng.normal(size=16) * rng.choice([0.05, 0.2, 0.5])).astype("f4") for _ in range(n)]
    rows[5:60] = [rows[5]] * 55
    out = [(i, r.tolist(), int(i % 3) if i % 10 else 0, "a", "b") for i, r in enumerate(rows)]
    out += [(5000 + i, v, 1, "a", "b") for i, v in enumerate(ODD)] + [(6000, rows[5].tolist(), None, "a", "b")]
    return out


def usable(v):
    return v and None not in v and np.isfinite(v).all() and np.any(v)


def cosine(a, b):
    a, b = np.array(a, "f8"), np.array(b, "f8")
    return a @ b / np.sqrt((a @ a) * (b @ b))


def test_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE", 100)
    rows = made_up()
    links, root = {r[0]: set() for r in rows}, {r[0]: r[0] for r in rows}
    good = [r for r in rows if usable(r[1]) and r[2] is not None]
    for i, a in enumerate(good):
        for b in good[:i]:
            if a[2] == b[2] and len(a[1]) == len(b[1]) and cosine(a[1], b[1]) >= 0.93:
                links[a[0]].add(b[0])
                links[b[0]].add(a[0])
    changed = True
    while changed:
        changed = False
        for node, others in links.items():
            least = min([root[node], *(root[o] for o in others)])
            changed |= least != root[node]
            root[node] = least
    got = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {
        i: (len(links[i]), root[i], root[i] == i) for i in links
    }
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("part, queries", [(4096, 1024), (40, 7)])
def test_few_candidates_are_ranked_exactly(spark, monkeypatch, part, queries):
    monkeypatch.setattr(search, "PART", part)
    monkeypatch.setattr(search, "QUERIES", queries)
    rows = made_up(300)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {}
    for r in nearest_vectors(df.where("vec_id % 7 = 0"), df).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, pytest.approx(r.score, abs=1e-12)))
    good = [r for r in rows if usable(r[1]) and len(r[1]) == 16]
    for query in (r for r in good if r[0] % 7 == 0):
        all_ = sorted(((-round(cosine(query[1], r[1]), 13), r[0]) for r in good if r[0] != query[0]))[:5]
        assert [(i, -s) for s, i in all_] == got.pop(query[0])
    assert not got
    assert nearest_vectors(df.limit(0), df.limit(0)).count() == 0
    assert nearest_vectors(df.limit(0), df).count() == 0


def test_repeated_ids_count_once_with_their_least_vector(spark):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.0, 2.0]), (3, [3.0, 0.0])]
    for order in (rows, rows[::-1]):
        df = spark.createDataFrame(order, "vec_id long, embedding array<double>")
        found = nearest_vectors(df.where("vec_id = 1"), df).orderBy("rank").collect()
        assert [tuple(r) for r in found] == [(1, 1, 2, 1.0), (1, 2, 3, 0.0)]


def test_recall(spark, mid_root):
    root = mid_root.replace("sf0.01", "sf0.1")
    found = nearest_vectors_job(spark, root).groupBy("query_id").agg(F.collect_set("vec_id")).collect()
    rows = read_table(spark, root, "embeddings").collect()
    assert recall(rows, {q: set(ids) for q, ids in found}) >= 0.9


def recall(rows, found):
    good = [r for r in rows if usable(r.embedding)]
    ids, all_ = np.array([r.vec_id for r in good]), np.array([r.embedding for r in good], "f8")
    all_ /= np.linalg.norm(all_, axis=1)[:, None]
    hits = total = 0
    for query in np.flatnonzero(ids % 50 == 0):
        score = all_ @ all_[query]
        score[query] = -2
        best = set(ids[np.lexsort((ids, -score))[:5]].tolist())
        hits, total = hits + len(best & found[int(ids[query])]), total + len(best)
    return hits / total
