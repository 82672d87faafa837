"""The corpus pipeline over a small table and over odd rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tickfold.sources.tables import read_table


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_stages(spark, small_root, size):
    root = small_root.replace("sf0.001", size)
    docs = read_table(spark, root, "documents")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root).checkpoint()
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] >= counts[2] > counts[3] > 0.5 * counts[0]
    coded = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert coded.where("not restored or restored is null").count() == 0
    assert coded.where("n_tokens > 0 and octet_length(token_ids) = 4 * n_tokens").count() > 0.5 * counts[0]


def test_run_of_an_empty_table(spark, small_root, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, small_root, name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).agg(F.count("*")).first()[0] == 0


def test_copies_leave_nothing_behind(spark, small_root):
    # Made-up documents: each text stands twice, with lines of many kinds.
    texts = ["\n".join(f"text {t} line {i}" for i in range(2 + t % 9)) for t in range(60)]
    rows = [(n, text, len(text)) for n, text in enumerate(texts + texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    left = corpus_pipeline.cut_repeated_lines(spark, docs, small_root)
    assert sorted(tuple(r) for r in left.collect()) == rows[:60]
