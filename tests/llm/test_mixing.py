"""The mix against its targets, limits and optimality conditions."""

import math
import random
from collections import defaultdict

import pytest

from tickfold.llm.mixing import capped_shares, mix_documents, mix_job


def test_shares():
    assert capped_shares({"a": 100, "b": 10, "c": 100}, {"a": 3, "b": 1, "c": 2}, 150, 2) == pytest.approx({"a": 78, "b": 20, "c": 52})
    assert capped_shares({"a": 5}, {"a": 3}, 7.5, 2) == {"a": 7.5}
    assert capped_shares({"a": 0, "b": 0}, {"a": 3, "b": 1}, 0, 2) == {"a": 0, "b": 0}


def check(rows, slack):
    taken, targets, largest = defaultdict(int), {}, defaultdict(int)
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size and r.taken == r.copies * r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
        largest[r.source] = max(largest[r.source], r.size)
    for source, target in targets.items():
        # Whole copies can miss by half of a document that dwarfs the others.
        giant = largest[source] / 2 if largest[source] > target / 10 else 0
        assert abs(taken[source] - target) <= max(2, slack * target, giant), source


def test_targets_are_met(spark):
    rng = random.Random(7)
    rows = []
    for doc in range(3000):
        source = rng.choice(["a", "a", "a", "a", "b", "B", "é", None, "tiny"][: 9 if doc < 40 else 8])
        rows.append((doc, "w " * int(rng.paretovariate(1.1) * 5), source, "x"))
    rows += [(5000, None, "a", None), (5001, "", "empty", None), (None, "one two", "b", None), (7, "w w", "a", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, target string")
    got = mix_documents(df).collect()
    assert len(got) == len(rows)
    check(got, 0.002)
    again = mix_documents(df.repartition(5)).collect()
    assert sorted((r.doc_id or -1, r.taken) for r in got) == sorted((r.doc_id or -1, r.taken) for r in again)
    # The odds of a rate grow exponentially with size, by one factor per source.
    a = [(r.size, math.log(r.rate / (2 - r.rate))) for r in got if r.source == "a" and 0 < r.size and 1e-6 < r.rate < 2 - 1e-6]
    factors = [odds / size for size, odds in a]
    assert max(factors) - min(factors) < 1e-6
    assert mix_documents(df.limit(0)).count() == 0


def test_given_documents(spark, mid_root):
    rows = mix_job(spark, mid_root).collect()
    total = sum(r.size for r in rows)
    assert abs(sum(r.taken for r in rows) - 1.5 * total) < 0.002 * total
