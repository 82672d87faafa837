"""Repeated passages: whole texts come back, and repeats go once."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tickfold.llm.line_dedup import _lines, remove_repeated_lines

SCHEMA = "doc_id long, text string, n_lines string, doc string, `odd.name` int"


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", "y", 1) for r in rows], SCHEMA)


def made_up(seed):
    rng = random.Random(seed)
    passages = [[f"passage {p} line {i}" for i in range(rng.randint(4, 30))] for p in range(6)]
    rows = []
    for doc in range(150):
        lines = [f"own {doc} {i} {rng.random()}" for i in range(rng.randint(0, 9))]
        if doc % 3:
            at = rng.randint(0, len(lines))
            lines[at:at] = rng.choice(passages)
        rows.append((doc, "\n".join(lines)))
    return rows


def plain_pass(rows):
    """What is left of each text, and the number of lines that went."""
    first, left = {}, {}
    for doc, text in rows:
        lines = text.split("\n")
        gone = set()
        for i, pair in enumerate(zip(lines, lines[1:])):
            at = first.setdefault(pair, (doc, i))
            if at != (doc, i):
                gone |= {i, i + 1} - ({at[1], at[1] + 1} if at[0] == doc else set())
        left[doc] = ("\n".join(line for i, line in enumerate(lines) if i not in gone), len(gone))
    return left


def test_lines_give_the_text_back(spark):
    rows = made_up(1) + [(900, ""), (901, "\n\n"), (902, "a\r\nb\n"), (903, "\n \na\n\n\t\nb\n \n")]
    got = table(spark, rows).select("doc_id", "text", _lines(F.col("text")).alias("lines")).collect()
    assert all(r.text == "\n".join(r.lines) for r in got)
    assert {r.doc_id: r.lines for r in got}[903] == ["\n ", "a\n\n\t", "b\n \n"]


def plain_passages(rows, words, least=2):
    """What is left without any run of enough lines and words that stands before."""
    texts = [(doc, text.split("\n")) for doc, text in rows]
    runs = {}
    for doc, lines in texts:
        for i in range(len(lines)):
            for j in range(i + least, len(lines) + 1):
                whole = (i, j) == (0, len(lines))
                if whole or len(" ".join(lines[i:j]).split()) >= words:
                    runs.setdefault(tuple(lines[i:j]), []).append((doc, i, j))
    gone = {doc: set() for doc, _ in rows}
    for places in runs.values():
        for doc, i, j in places[1:]:
            if doc != places[0][0]:
                gone[doc] |= set(range(i, j))
    return {doc: "\n".join(line for i, line in enumerate(lines) if i not in gone[doc]) for doc, lines in texts}


def test_matches_a_search_of_all_runs(spark):
    rng = random.Random(8)
    unique = iter(range(10**6))
    line = lambda: " ".join(f"w{next(unique)}" for _ in range(rng.choice([1, 1, 2, 3, 6, 15, 30])))
    shared = [[line() for _ in range(rng.randint(1, 12))] for _ in range(25)]
    rows = []
    for doc in range(250):
        lines = [line() for _ in range(rng.randint(0, 3))]
        for passage in rng.sample(shared, rng.randint(0, 2)):
            start = rng.randrange(len(passage))
            lines += passage[start : rng.randint(start + 1, len(passage))] + [line() for _ in range(rng.randint(0, 2))]
        rows.append((doc, "\n".join(lines or [line()])))
    expected = plain_passages(rows, 20)
    got = {r.doc_id: r.text for r in remove_repeated_lines(table(spark, rows)).collect()}
    assert got == expected and sum(got[d] != t for d, t in rows) > 40


def test_common_endings_stay_and_copies_go(spark):
    # Made-up code: the functions differ, but end alike.
    ending = "    except ValueError:\n        pass\n    return None"
    one = "def read(path):\n    try:\n        return open(path)\n" + ending
    two = "def number(text):\n    try:\n        return int(text)\n" + ending
    notice = "\n".join(f"line {i} of a notice that every file repeats" for i in range(3))
    rows = [(1, one), (2, two), (3, one), (4, f"{notice}\n{one} or 1"), (5, f"{notice}\n{two} or 2"), (6, "a\nb"), (7, "a\nb")]
    got = {r.doc_id: r.text for r in remove_repeated_lines(table(spark, rows)).collect()}
    assert (got[1], got[2], got[3]) == (one, two, "")
    assert got[4] == rows[3][1] and got[5] == f"{two} or 2"
    assert (got[6], got[7]) == ("a\nb", "")


def test_matches_a_plain_pass(spark):
    rows = made_up(2)
    got = remove_repeated_lines(table(spark, rows), words=1).collect()
    assert {r.doc_id: (r.text, r.n_removed_lines) for r in got} == plain_pass(rows)
    assert sum(r.n_removed_chunks for r in got) > 50
    # Whatever stands around a passage, each of its lines stays once.
    lines = Counter(line for r in got for line in r.text.split("\n"))
    assert {n for line, n in lines.items() if line.startswith("passage")} == {1}
    originals = dict(rows)
    assert all(r.n_lines == originals[r.doc_id].count("\n") + 1 for r in got)


def test_short_passages_and_blank_lines(spark):
    rows = [
        (1, "own 1\nshared a\nshared b\nown 2"),
        (2, "own 3\nshared a\nshared b"),
        (3, "own 4\n\nshared a\n\nown 5\n\n\nown 6"),
        (4, "own 7\n\nshared a\n\nown 8\n\n\nown 9"),
        (5, "\n\nshared a\nshared b\n\n"),
        (6, "la\nla\nla\nla\nla"),
        (7, "la\nla\nla"),
    ]
    got = {r.doc_id: r for r in remove_repeated_lines(table(spark, rows), words=1).collect()}
    # Single lines between blank ones are no passage.
    assert all(got[i].text == rows[i - 1][1] and got[i].n_removed_lines == 0 for i in (1, 3, 4))
    assert (got[2].text, got[2].n_removed_lines, got[2].n_removed_chunks) == ("own 3", 2, 1)
    assert (got[5].text, got[5].n_removed_lines) == ("", 6)
    assert (got[6].text, got[6].n_removed_lines, got[7].text) == ("la\nla", 3, "")


def test_odd_rows(spark):
    text = "\n".join(f"same line {i}" for i in range(12))
    rows = [(1, text), (1, text), (2, text), (None, "a\nb"), (3, None), (4, ""), (1, "another version\nof one")]
    got = remove_repeated_lines(table(spark, rows))
    assert got.columns == ["doc_id", "text", "doc", "odd.name", "n_lines", "n_removed_lines", "n_removed_chunks"]
    by_id = {(r.doc_id, r.n_lines): r for r in got.collect()}
    assert got.count() == len(rows) and by_id[1, 12].text == text and by_id[1, 12].n_removed_lines == 0
    assert by_id[2, 12].n_removed_lines >= 8 and by_id[3, 0].text is None and by_id[4, 1].text == ""
    assert remove_repeated_lines(table(spark, [])).count() == 0


def test_no_python_in_the_plan(spark):
    plan = remove_repeated_lines(table(spark, [(1, "a")]))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan
