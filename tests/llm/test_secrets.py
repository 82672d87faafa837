"""Secret spans against Python's regular expressions; all keys are made up."""

import base64
import random
import re
import time

from tickfold.llm.secrets import find_secrets, secrets_job
from tickfold.sources.tables import read_table

NAMES = "(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])"
BASE = {
    "assign": (re.compile("(" + NAMES + r""")["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), lambda m: len(m[2]) >= 12),
    "access": (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 18),
    "hex": (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 16),
}


def plain(text):
    kinds = list(BASE)
    spans = [(m.start(), kinds.index(k), m.end()) for k, (p, ok) in BASE.items() for m in p.finditer(text or "") if ok(m)]
    return [(kinds[k], start, end) for start, k, end in sorted(spans)]


def made_up(rng, doc):
    words = ["password", "Secret", "token:", "api_key =", "APIKEY='", '"passwd": "', "=", " ", ": ", "AKIA", "é", "𝒳", "\n", "x.", "deadbeef", "0123", "QWERTYUIOP12"]
    return "".join(rng.choice(words) for _ in range(rng.randint(0, 40)))


def test_known_shapes(spark):
    rng = random.Random(6)
    rows = [(doc, made_up(rng, doc), "x") for doc in range(1500)]
    rows += [(9000, None, "x"), (9001, "", "x"), (9001, "", "x"), (9002, "token: secret: abcdefghijklmnop", "x"), (9003, "a" * 20000, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = find_secrets(df).collect()
    assert len(got) == len(rows)
    texts = {doc: text for doc, text, _ in rows}
    for r in got:
        assert [tuple(s) for s in r.base] == plain(texts[r.doc_id]), texts[r.doc_id]
        assert set(r.base) <= set(r.spans)
    assert find_secrets(df.limit(0)).count() == 0


def test_many_matches_in_one_text(spark):
    # A made-up dump: the time must not grow with the square of the matches.
    rng = random.Random(4)
    lines = [f"{rng.randbytes(12).hex()} token={base64.b64encode(rng.randbytes(18)).decode()}" for _ in range(40000)]
    text = "\n".join(lines)
    started = time.monotonic()
    (row,) = find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert time.monotonic() - started < 60
    assert [tuple(s) for s in row.base] == plain(text)


def test_random_tokens_keep_clear_of_known_shapes(spark):
    rng = random.Random(5)
    keys = [base64.b64encode(rng.randbytes(30)).decode().strip("=") for _ in range(400)]
    texts = [" ".join(rng.choice(["", "token=", "", "see "]) + rng.choice(["", "0123456789abcdef0"]) + k for k in keys[i : i + 4]) for i in range(0, 400, 4)]
    added = 0
    for row in find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        assert [s for s in row.spans if s.kind != "random"] == row.base
        fresh = [s for s in row.spans if s.kind == "random"]
        assert not any(b.start < t.end and t.start < b.end for t in fresh for b in row.base)
        added += len(fresh)
    assert added > 50


def test_random_tokens_are_added(spark):
    rng = random.Random(9)
    rows = []
    for doc in range(300):
        key = base64.b64encode(rng.randbytes(30)).decode().strip("=")
        word = "-".join(rng.choices(["release", "notes", "of", "the", "seventh", "session", "2024"], k=7))
        rows.append((doc, f"see {key if doc % 3 == 0 else word} and more"))
    got = find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = {r.doc_id for r in got if any(s.kind == "random" for s in r.spans)}
    wrong = {doc for doc in found if doc % 3}
    assert len(found - wrong) >= 80 and len(wrong) <= 2


def test_given_documents(spark, mid_root):
    texts = {r.doc_id: r.text for r in read_table(spark, mid_root, "documents").select("doc_id", "text").collect()}
    rows = secrets_job(spark, mid_root).collect()
    assert len(rows) == len(texts)
    for r in rows:
        base = plain(texts[r.doc_id])
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s[0] == kind for s in base) for kind in BASE]
        assert {":".join(map(str, s)) for s in base} <= set(r.spans.split(","))


def test_tokens_that_leave_a_test_undefined(spark):
    # Made-up tokens: one digit of the alphabet only, all letters from its upper half, and one letter repeated.
    texts = ["ABCDEFABCDEF_ABCDEF1ABCD", "ghijklmnopqrstuvwxyz01234567", "g7hk9_xzmq3ptwn5ysvlorj2u", "ZZZZZZZZZZ/-_ZZZZZZZZZ9"]
    rows = find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [(r.doc_id, r.base, r.spans) for r in sorted(rows)] == [(doc, [], []) for doc in range(len(texts))]
