"""Token counts of whole texts, however long, under a word-level BPE vocabulary.

A tokenizer of this kind cuts a text into words, drops the white space
between them and encodes each word on its own.  Scanning for words has no
memory: where a word starts, only what follows decides how the text goes on.
So two encodings of overlapping chunks that both start a word at the same
place agree from there on, and the count of the left one up to that place
plus the count of the right one from there on is the count of both.

Texts longer than a chunk are encoded in overlapping chunks and spliced at
such common boundaries.  An overlap without one, as in a very long run of
letters, is widened until it has one or reaches the end of the text.

White space always ends a word, so what stands between it is encoded once
and remembered, which makes counting several times faster than encoding.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tickfold.sources.tables import read_table

CHUNK = 1 << 15  # characters encoded at once
OVERLAP = 256  # characters that neighbouring chunks share at first
LONG_RUN = 64  # characters without white space from which word starts inside a run are looked up
KEPT_CHARACTERS = 8 << 20  # in the runs that a task remembers
CONTEXT_LIMIT = 2048  # tokens that fit a training sequence


def split_at_spaces(text: str) -> list[str]:
    """What stands between single white-space characters, which may be nothing."""
    return text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")


class WordStarts:
    """Where words start in a chunk of a text, and the number of tokens before each."""

    def __init__(self, places: np.ndarray, tokens: np.ndarray, total: int, end: int):
        order = np.argsort(places, kind="stable")
        self.places, self.tokens, self.end = places[order], np.append(tokens[order], total), end

    def before(self, place: int) -> int:
        """Tokens of the chunk before the word that starts at ``place``."""
        return int(self.tokens[np.searchsorted(self.places, place)])


class TokenCounter:
    """Counts the tokens of texts and remembers those of runs without white space."""

    def __init__(self, tokenizer: Tokenizer, chunk: int = CHUNK, overlap: int = OVERLAP):
        self.known: dict[str, int] = {}
        self.kept = 0
        self.tokenizer, self.chunk, self.overlap = tokenizer, chunk, overlap
        # A chunk's end can mislead the scan by the length of a special string that it cuts.
        special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self.reach = max([4, *map(len, special)])
        both, first, second, space = self.counted(["a b", "a", "b", " \n\t\r "])
        if both != first + second or space:
            raise ValueError("token counts need a tokenizer that drops the white space between words")

    def counted(self, runs: list[str]) -> list[int]:
        """The tokens of each run; those not seen before are encoded together."""
        if self.kept > KEPT_CHARACTERS:
            self.known.clear()
            self.kept = 0
        new = list(set(runs).difference(self.known))
        if new:
            coded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
            self.known.update(zip(new, map(len, coded)))
            self.kept += sum(map(len, new))
        return list(map(self.known.__getitem__, runs))

    def starts(self, text: str, start: int, end: int) -> WordStarts:
        """Encode one chunk; its word starts are places in the whole text."""
        runs = split_at_spaces(text[start:end])
        places = np.cumsum([start, *(len(run) + 1 for run in runs[:-1])]).tolist()
        counts = self.counted([run if len(run) <= LONG_RUN else "" for run in runs])
        found, before, total = [], [], 0
        for place, run, count in zip(places, runs, counts):
            if len(run) <= LONG_RUN:
                if run:
                    found.append(place)
                    before.append(total)
                total += count
                continue
            coded = self.tokenizer.encode(run, add_special_tokens=False)
            words, offsets = coded.word_ids, coded.offsets
            firsts = [i for i in range(len(words)) if i == 0 or words[i] != words[i - 1]]
            found += [place + offsets[i][0] for i in firsts]
            before += [total + i for i in firsts]
            total += len(words)
        return WordStarts(np.array(found, np.int64), np.array(before, np.int64), total, min(end, len(text)))

    def boundary(self, text: str, left: WordStarts, right: WordStarts) -> int | None:
        """The first place where both chunks are proven to start the same word.

        The left chunk must reach some way beyond it, or its own end may have
        made the boundary.  A combining mark is none, as normalising moves it.
        """
        both = np.intersect1d(left.places, right.places)
        for place in both[both + self.reach <= left.end].tolist():
            if not unicodedata.combining(text[place]):
                return place
        return None

    def count(self, text: str) -> int:
        """The number of tokens of a whole text."""
        if len(text) <= self.chunk:
            return sum(self.counted(split_at_spaces(text)))
        left, since, done = self.starts(text, 0, self.chunk), 0, 0
        while left.end < len(text):
            overlap = self.overlap
            while True:
                start = max(since, left.end - overlap)
                right = self.starts(text, start, left.end + max(self.chunk, overlap))
                # Both chunks start a word at the last splice, whatever follows.
                place = since if start == since else self.boundary(text, left, right)
                if place is not None:
                    break
                overlap *= 2
            done += left.before(place) - left.before(since)
            left, since = right, place
        return done + left.before(len(text)) - left.before(since)


def token_counts(tokenizer_json: str, chunk: int = CHUNK, overlap: int = OVERLAP):
    """A function of a text column that gives the number of tokens of each whole text.

    ``tokenizer_json`` is the content of a tokenizer file.  No begin or end
    tokens are added; special strings inside a text count as one token each.
    Null and empty texts have no tokens.
    """

    @F.arrow_udf(T.LongType())
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        counter = TokenCounter(Tokenizer.from_str(tokenizer_json), chunk, overlap)
        for texts in batches:
            yield pa.array([counter.count(text.as_py() or "") for text in texts], pa.int64())

    return count


def counted_documents(docs: DataFrame, tokenizer_file: str, limit: int = CONTEXT_LIMIT) -> DataFrame:
    """Size in bytes and tokens of each document, and whether it exceeds ``limit`` tokens."""
    with open(tokenizer_file, encoding="utf-8") as file:
        count = token_counts(file.read())
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), count("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document under the word vocabulary in ``TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return counted_documents(read_table(spark, root, "documents"), tokenizer_file)
