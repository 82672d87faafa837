"""From raw documents to token ids for training a language model.

Five stages, each applied to all that the one before kept:

1. toxicity: documents that score as toxic go
2. line_dedup: multi-line passages that an earlier document holds are cut out
3. simhash_near_dedup: one document of each group of near duplicates stays
4. source_mixing: sources are repeated or thinned to their target sizes
5. byte_level_bpe: texts become token ids, which are decoded again as a check

A stage takes (spark, docs, data folder) and returns a table that is written
as Parquet and read again as the next one's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.llm.byte_bpe import coded_texts, read_ranks
from tickfold.llm.line_dedup import remove_repeated_lines
from tickfold.llm.mixing import mixed_documents
from tickfold.llm.simhash_dedup import first_of_groups
from tickfold.llm.toxicity import held_out, learn_toxicity, without_toxic
from tickfold.session import work_dir
from tickfold.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the lexicon learned from ``labels`` doesn't take for toxic."""
    labels = read_table(spark, root, "labels").where(~held_out())
    return without_toxic(docs, learn_toxicity(docs, labels))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages seen before; one that held nothing else goes."""
    names = docs.columns
    cut = remove_repeated_lines(docs).where("n_removed_lines = 0 or text != ''")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*names)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group whose fingerprints differ in at most two bits."""
    return first_of_groups(docs, words=3).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document as many times as the mix takes it."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every text, and whether they decode to the same text."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    coded = coded_texts(docs.select("doc_id", "lang", "source", "text"), ranks)
    return coded.select("doc_id", "lang", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids", "restored")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's table."""
    docs = read_table(spark, root, "documents")
    folder = work_dir(spark, "corpus-pipeline")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
