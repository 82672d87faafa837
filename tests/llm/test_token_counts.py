"""Token counts against the tokenizer applied to each whole text."""

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickfold.llm.token_counts import TokenCounter, token_counts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

# Made-up pieces that make boundaries hard to find: contractions, special
# strings whole and cut, combining marks, digits, other scripts, odd spaces.
PIECES = [
    "don't", "we'll", "'re", "'", "<|endoftext|>", "<|startoftext|>", "<|endof", "text|>", "é", "x̣̂", "́",
    "12a3", "!?…", "日本語。", "한국어", "한", "supercalifragilistic", "ÀÉ", " ", " ", "\x1c", " ", "  ", "\n", "\t\r\n", "😀", "a", "B",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(FILE)


def whole(tokenizer, text):
    return len(tokenizer.encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize("seed", range(40))
def test_spliced_chunks_count_like_whole_texts(tokenizer, seed):
    rng = random.Random(seed)
    counter = TokenCounter(tokenizer, chunk=rng.choice([20, 50, 200]), overlap=rng.choice([1, 5, 16]))
    pieces = rng.sample(PIECES, rng.randint(1, len(PIECES)))
    for _ in range(20):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 200)))
        assert counter.count(text) == whole(tokenizer, text), repr(text)


@pytest.mark.parametrize("text", ["x" * 5000, "1" * 5000, " " * 5000, "a1" * 3000, "日本" * 2000, "no'" * 2000, "é" * 2000, "<|endoftext|>" * 400])
def test_runs_without_any_boundary_widen_the_overlap(tokenizer, text):
    assert TokenCounter(tokenizer, chunk=100, overlap=8).count(text) == whole(tokenizer, text)


def test_column_function_handles_null_empty_and_extra_columns(spark, tokenizer):
    text = "Some words, repeated. " * 9000
    rows = [(1, None, 5), (2, "", 6), (2, "", 6), (None, "Hello  World", 7), (4, text, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    with open(FILE, encoding="utf-8") as file:
        count = token_counts(file.read())
    got = docs.select("doc_id", "n_tokens", count("text").alias("tokens")).collect()
    assert sorted(((r[1], r[2]) for r in got)) == [(5, 0), (6, 0), (6, 0), (7, 2), (8, whole(tokenizer, text))]
    assert docs.where(F.lit(False)).select(count("text")).count() == 0


def test_a_tokenizer_that_keeps_white_space_is_refused():
    keeps = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    with pytest.raises(ValueError, match="white space"):
        TokenCounter(keeps)
