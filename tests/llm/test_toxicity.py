"""Toxicity scores on made-up texts and on held-out labels."""

import random

import pytest
from pyspark.sql import functions as F

from tickfold.llm.toxicity import ToxicityModel, fold, held_out, learn_toxicity, measures, score_toxicity, toxicity_job
from tickfold.sources.tables import read_table


def test_folding():
    assert fold("ІD1OТ") == "idiot"  # made up: Cyrillic letters and a digit in the word's place
    assert fold("f​o­o") == "foo"
    assert fold("Ｆｏｏ") == "foo"


def test_matches_begin_words_and_exceptions_cancel_them():
    machine = ToxicityModel({"trash": 2.0, "clown": 3.0}, ["trash can", "clownfish"]).automaton()
    assert measures("the trash can is by the clownfish", machine) == (0.0, 0.0)
    assert measures("xtrash", machine) == (0.0, 0.0)
    one, dense = measures("you TR4SH", machine)
    assert one > 0 and dense > measures("trash " + "word " * 500, machine)[1]
    assert measures(None, machine) == measures("", machine) == (0.0, 0.0)


def test_learns_from_labels(spark):
    rng = random.Random(1)
    words = ["river", "stone", "bread", "table", "green", "paper", "morning", "grumbles"]
    rows, labels = [], []
    for doc in range(400):
        text, toxic = rng.choices(words, k=40), int(doc % 4 == 0)
        if toxic:
            text[rng.randrange(40)] = rng.choice(["grumbleton", "Gr0mpf", "grompf,"])  # made-up insults
        rows.append((doc, " ".join(text), 5.0))
        labels.append((doc, toxic if doc % 50 else None))
    docs = spark.createDataFrame(rows + [(900, None, None), (901, "", 1.0), (901, "", 1.0)], "doc_id long, text string, score double")
    marks = spark.createDataFrame(labels + [(12345, 1)], "doc_id long, toxic int")
    model = learn_toxicity(docs, marks)
    assert any("grompf".startswith(entry) for entry in model.weights)
    scores = score_toxicity(docs, model).collect()
    assert len(scores) == 403
    assert all((r.score >= 0.5) == (r.doc_id < 400 and r.doc_id % 4 == 0) for r in scores)
    nothing = learn_toxicity(docs, marks.limit(0))
    assert score_toxicity(docs.limit(3), nothing).where("score < 0.5").count() == 3
    assert score_toxicity(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("size", ["sf0.1"])
def test_held_out_documents(spark, small_root, size):
    root = small_root.replace("sf0.001", size)
    labels = read_table(spark, root, "labels").where(held_out())
    got = toxicity_job(spark, root).where("held_out").join(labels, "doc_id")
    row = got.agg(
        F.avg((F.col("toxic") == F.col("predicted")).cast("int")).alias("right"),
        F.sum(F.col("toxic") * F.col("predicted")).alias("found"),
        F.sum("toxic").alias("toxic"),
    ).first()
    assert row.right > 0.97 and row.found >= 0.9 * row.toxic
