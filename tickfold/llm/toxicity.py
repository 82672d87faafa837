"""Toxicity scores from a weighted lexicon, matched in folded text.

Folding turns look-alike letters of other scripts and digits written for
letters into plain lower-case letters, so that a disguised insult matches
its entry.  One Aho-Corasick automaton finds all entries in one pass.  An
entry counts where a word begins; an exception, a longer word or phrase that
holds an entry but is harmless, cancels the entries inside it.

The lexicon, its weights and its exceptions are learned from labelled
documents: word beginnings that toxic documents hold far more often than
clean ones.  The sum of weights, plain and per hundred words, goes through a
logistic curve fitted on the same documents.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.session import checkpointed
from tickfold.sources.tables import read_table

# Letters of other scripts that look like Latin ones, and digits and signs
# written in their place.  Invisible characters vanish.
LOOKALIKES = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "м": "m",
    "н": "h", "о": "o", "р": "p", "ԛ": "q", "ѕ": "s", "т": "t", "у": "y", "ѵ": "v", "ԝ": "w", "х": "x",
    "α": "a", "β": "b", "ε": "e", "η": "n", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t",
    "υ": "u", "χ": "x", "ı": "i", "ɑ": "a", "ɡ": "g",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
    "­": "", "​": "", "‌": "", "‍": "", "⁠": "", "﻿": "",
}
_FOLD = str.maketrans(LOOKALIKES)
_WORD = re.compile(r"[^\W_]+")

STEM = (3, 12)  # shortest and longest learned word beginning, in characters
SAMPLE = 8000  # labelled documents that the lexicon is learned from, at most
LEXICON = 2000  # entries at most
LEAST_DOCS = 4  # toxic documents that must hold an entry
LEAST_ODDS = 3.0  # logarithm of how much more often toxic documents must hold it


def fold(text: str) -> str:
    """``text`` in lower case with look-alikes and digits turned into letters."""
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text)
    return text.lower().translate(_FOLD)


@dataclass
class ToxicityModel:
    """Weights of word beginnings, harmless exceptions and the logistic curve."""

    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    curve: tuple[float, float, float] = (-3.0, 1.0, 1.0)  # constant, sum of weights, the same per hundred words

    def automaton(self) -> ahocorasick.Automaton | None:
        machine = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            machine.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            machine.add_word(phrase, (len(phrase), 0.0))
        if not len(machine):
            return None
        machine.make_automaton()
        return machine


def measures(text: str | None, machine: ahocorasick.Automaton | None) -> tuple[float, float]:
    """Logarithms of the summed weights in a text, plain and per hundred words."""
    if not text or machine is None:
        return 0.0, 0.0
    text = fold(text)
    hits, spared = [], []
    for end, (size, weight) in machine.iter(text):
        start = end - size + 1
        if start and text[start - 1].isalnum():
            continue
        (hits if weight else spared).append((start, end, weight))
    if spared:
        hits = [h for h in hits if not any(s <= h[0] and h[1] <= e for s, e, _ in spared)]
    best: dict[int, float] = {}
    for start, _, weight in hits:  # of entries that begin at one place, the heaviest
        best[start] = max(weight, best.get(start, 0.0))
    total = sum(best.values())
    return math.log1p(total), math.log1p(100 * total / (1 + text.count(" ")))


def _beginnings(text: str) -> set[str]:
    words = set(_WORD.findall(fold(text)))
    return {word[:size] for word in words for size in range(STEM[0], min(len(word), STEM[1]) + 1)}


def _document_counts(sample: DataFrame) -> DataFrame:
    """In how many toxic and clean documents each word beginning occurs."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column("text"), batch.column("toxic")):
                counts[toxic.as_py()].update(_beginnings(text.as_py() or ""))
        stems = list(counts[0].keys() | counts[1].keys())
        columns = [pa.array(stems, pa.string()), *(pa.array([c[s] for s in stems], pa.int64()) for c in counts)]
        yield pa.RecordBatch.from_arrays(columns, ["stem", "clean", "toxic"])

    return (
        sample.select("text", "toxic")
        .mapInArrow(counted, "stem string, clean long, toxic long")
        .groupBy("stem")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )


def _lexicon(rows: list, n_clean: int, n_toxic: int) -> dict[str, float]:
    """Weights of the word beginnings that tell toxic documents from clean ones.

    An entry is as long as it can be without losing toxic documents ("idiot"
    rather than "idi"), and makes the longer beginnings inside it needless.
    """
    counts = {row.stem: (row.clean, row.toxic) for row in rows}
    longer: dict[str, list[str]] = {}
    for stem in counts:
        longer.setdefault(stem[:-1], []).append(stem)
    weights: dict[str, float] = {}
    settled: set[str] = set()  # beginnings whose longer forms need no entry
    for stem in sorted(counts, key=lambda s: (len(s), s)):
        if any(stem[:n] in settled for n in range(STEM[0], len(stem))):
            continue
        clean, toxic = counts[stem]
        odds = math.log((toxic + 0.5) / (n_toxic + 1)) - math.log((clean + 0.5) / (n_clean + 1))
        if odds > LEAST_ODDS:
            settled.add(stem)
            entry = stem
            while after := [s for s in longer.get(entry, ()) if counts[s][1] >= 0.95 * toxic]:
                entry = after[0]
            weights[entry] = round(odds, 4)
    return weights


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Coefficients of a lightly damped logistic regression by Newton steps."""
    x = np.column_stack([np.ones(len(x)), x])
    beta = np.zeros(x.shape[1])
    damp = np.diag([1e-3, 0.3, 0.3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + damp, x.T @ (y - p) - damp @ beta)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return beta


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learn a model from ``labels`` (doc_id, toxic 0 or 1) and their texts.

    At most ``sample`` labelled documents are used, picked by a hash of the
    id, which bounds what reaches the driver: counts of frequent word
    beginnings and two numbers for each sampled document.  Labels that are
    null or belong to no document are ignored.  Without both toxic and clean
    examples every text scores the same low value.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = checkpointed(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id"))
    n = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if not n.get(0) or not n.get(1):
        return ToxicityModel({})
    counts = _document_counts(texts)
    telling = counts.where(F.col("toxic") >= LEAST_DOCS).where("toxic > 2 * clean")
    stems = telling.orderBy(F.desc("toxic"), "stem").limit(LEXICON).collect()
    weights = _lexicon(stems, n[0], n[1])
    # Longer words inside an entry that clean documents hold are exceptions.
    entries = docs.sparkSession.createDataFrame([(entry,) for entry in weights], "entry string")
    inside = F.expr("startswith(stem, entry) and stem != entry")
    harmless = counts.where(F.col("clean") >= LEAST_DOCS).where("clean > 2 * toxic")
    harmless = harmless.join(F.broadcast(entries), inside, "left_semi").orderBy(F.desc("clean"), "stem")
    exceptions = [row.stem for row in harmless.limit(LEXICON).collect()]
    model = ToxicityModel(weights, exceptions)
    rows = _measured(texts, model, "toxic").select("toxic", "total", "density").toPandas()
    beta = _logistic(rows[["total", "density"]].to_numpy(), rows["toxic"].to_numpy())
    model.curve = tuple(float(b) for b in beta)
    return model


def _measured(docs: DataFrame, model: ToxicityModel, *keep: str) -> DataFrame:
    """The columns ``keep`` with the two measures of each text."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = model.automaton()
        for batch in batches:
            found = [measures(text.as_py(), machine) for text in batch.column("text")]
            total, density = zip(*found) if found else ((), ())
            columns = [*(batch.column(name) for name in keep), pa.array(total, pa.float64()), pa.array(density, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*keep, "total", "density"])

    schema = docs.select(*keep).withColumns({"total": F.lit(0.0), "density": F.lit(0.0)}).schema
    return docs.select(*dict.fromkeys(["text", *keep])).mapInArrow(measured, schema)


def _score(model: ToxicityModel) -> F.Column:
    constant, a, b = model.curve
    return 1 / (1 + F.exp(-(F.lit(constant) + F.lit(a) * F.col("total") + F.lit(b) * F.col("density"))))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) of every row, over its whole text.

    Null and empty texts get the score of a text without any hit.  Repeated
    rows are scored each.
    """
    return _measured(docs, model, "doc_id").select("doc_id", _score(model).alias("score"))


def without_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The documents that score below ``limit``, with all their columns."""
    packed = docs.select("text", F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("doc"))
    return _measured(packed, model, "doc").where(_score(model) < limit).select("doc.*")


def held_out() -> F.Column:
    """Whether a document is kept from learning: a fifth of all, by checksum."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out."""
    docs = read_table(spark, root, "documents")
    model = learn_toxicity(docs, read_table(spark, root, "labels").where(~held_out()))
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
