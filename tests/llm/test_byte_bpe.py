"""Byte-level BPE against the tiktoken library."""

import hashlib
import os
import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tickfold.llm.byte_bpe import SPLIT_PATTERN, BytePairCoder, decode_tokens, encode_texts, read_ranks, token_digests

RANK_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
RANKS = read_ranks(RANK_FILE)
CODER = BytePairCoder(RANKS)
LIBRARY = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={})


def ids(text):
    data = CODER.encode(text)
    return [int.from_bytes(data[i : i + 4], "little") for i in range(0, len(data), 4)]


@settings(max_examples=400, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs"]), max_size=60))
def test_any_text(text):
    assert ids(text) == LIBRARY.encode_ordinary(text)
    assert CODER.decode(ids(text)) == text.encode()


@pytest.mark.parametrize("letters", ["ab", "a", " ", "!?.", "01", "thein g", "äöü", "の日本", "\n ", "aAtTiIoOnN", "é'sl"])
def test_long_pieces(letters):
    rng = random.Random(letters)
    for size in (25, 49, 100, 333, 1500):
        text = "".join(rng.choices(letters, k=size))
        assert ids(text) == LIBRARY.encode_ordinary(text)


def test_every_character_is_split_alike():
    assigned = [chr(c) for c in range(0x20000) if not 0xD800 <= c < 0xE000]
    for at in range(0, len(assigned), 64):
        block = "".join(f"a{c}b{c}{c} {c}1" for c in assigned[at : at + 64])
        if ids(block) != LIBRARY.encode_ordinary(block):
            wrong = [hex(ord(c)) for c in assigned[at : at + 64] if ids(f"a{c}b{c}{c} {c}1") != LIBRARY.encode_ordinary(f"a{c}b{c}{c} {c}1")]
            assert not wrong


def test_table(spark):
    texts = [None, "", "The bridge's 12 arches\r\n\r\n  stand.", "x" * 50_000, "<|endoftext|>"]
    rows = [(i, text, b"old") for i, text in enumerate(texts)] + [(1, "", b"old")]
    df = spark.createDataFrame(rows, "doc_id long, text string, token_ids binary")
    got = token_digests(df, RANK_FILE).collect()
    assert len(got) == len(rows)
    for row in got:
        text = texts[row.doc_id] or ""
        own = LIBRARY.encode_ordinary(text)
        assert row.n_tokens == len(own)
        assert row.ids_sha256 == hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in own)).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    encoded = encode_texts(df, RANKS)
    assert encoded.columns == ["doc_id", "text", "token_ids"]
    assert all(row.decoded == (row.text or "").encode() for row in decode_tokens(encoded, RANKS).collect())
    assert token_digests(df.limit(0), RANK_FILE).count() == 0
