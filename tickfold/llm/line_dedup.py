"""Removal of multi-line passages that occur in more than one place.

A passage counts if it has two lines and 20 words or more.  Less than that,
such as the closing lines that many functions share, is no copy of anything
and stays, or what is left would be broken.

Texts are cut into overlapping chunks whose limits depend on their content
alone: from each line on, and back from each line, the shortest run that is
long enough.  So a repeated passage has the same chunks wherever it stands,
and together they cover all its lines.  A chunk is known by a hash rolled
over the hashes of its lines.  These are SHA-256, so equal hashes mean equal
bytes and no text has to be shuffled.

The first occurrence of a chunk stays, the others go.  The aggregate combines
copies before the shuffle, so a passage that very many documents share burdens
no task.  Blank lines belong to the line before them and never count as lines.
Only SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.llm.arrays import let, running
from tickfold.sources.tables import read_table

LINES = 2  # in the shortest passage that is removed
WORDS = 20  # likewise
HASH = 64  # letters of a line's hash


def _lines(text: Column) -> Column:
    """The lines of a text, each with the blank lines after it.

    Joined by line feeds they give the text back.  Only the first can be
    blank, if the text begins so.
    """
    return F.split(text, r"\n(?![^\S\n]*(?:\n|\z))", -1)


def _chunks(text: Column, least: int, words: int) -> Column:
    """The chunks of a text: first line (from 0), number of lines and hash.

    A text of enough lines but too few words is one chunk, so that its exact
    copies are found.
    """
    # Every line but a blank first one has a word, so no chunk has more lines.
    most = max(least, words)

    def hashed(line: Column) -> Column:
        # Blank lines after a line follow its hash, as they don't count at a chunk's end.
        written = F.substring_index(line, "\n", 1)
        return F.concat(F.sha2(written, 256), F.substr(line, F.length(written) + 1))

    def chunks(given: Column) -> Column:
        hashes, before = given["hashes"], given["before"]
        n = F.size(hashes)
        own = F.when(F.get(before, F.lit(1)) == 0, 1).otherwise(0)  # the first line that isn't blank
        code = lambda start, size: start.cast("long") * (most + 1) + size

        def onwards(start: Column) -> Column:
            short = F.filter(F.slice(before, start + 2, F.lit(words)), lambda w: w < F.get(before, start) + words)
            return code(start, F.greatest(F.size(short) + 1, F.lit(least)))

        def back(end: Column) -> Column:
            first = F.greatest(end - words, F.lit(0))
            short = F.filter(F.slice(before, first + 1, end - first), lambda w: w > F.get(before, end) - words)
            size = F.greatest(F.size(short) + 1, F.lit(least))
            return code(end - size, size)

        total = F.get(before, n)
        ends = F.transform(F.sequence(F.lit(1), n), back)
        starts = F.transform(F.sequence(F.lit(0), n - 1), onwards)
        whole = F.array(code(own, n - own))
        start, size = (lambda c: F.floor(c / (most + 1)).cast("int")), (lambda c: (c % (most + 1)).cast("int"))
        fits = lambda c: (c >= own * (most + 1)) & (start(c) + size(c) <= n)
        codes = F.when(total < words, whole).otherwise(F.filter(F.array_union(starts, ends), fits))

        def chunk(c: Column) -> Column:
            last = F.left(F.get(hashes, start(c) + size(c) - 1), F.lit(HASH))
            rolled = F.concat(F.array_join(F.slice(hashes, start(c) + 1, size(c) - 1), ""), last)
            return F.struct(start(c).alias("place"), size(c).alias("size"), F.unhex(F.sha2(rolled, 256)).alias("digest"))

        return F.when(n - own >= least, F.transform(codes, chunk))

    def measured(lines: Column) -> Column:
        counts = F.transform(lines, lambda line: F.regexp_count(line, F.lit(r"\S+")))
        before = F.concat(F.array(F.lit(0)), running(counts, lambda a, b: a + b))
        return let(F.struct(F.transform(lines, hashed).alias("hashes"), before.alias("before")), chunks)

    return let(_lines(text), measured)


def _line_count(text: Column) -> Column:
    return F.length(text) - F.length(F.translate(text, "\n", "")) + 1


def remove_repeated_lines(
    docs: DataFrame, least: int = LINES, id_column: str = "doc_id", text_column: str = "text", words: int = WORDS
) -> DataFrame:
    """``docs`` without passages of ``least`` (two or more) lines seen before.

    A passage also has ``words`` words or more, unless it is a whole text.  Of
    equal passages the one in the smallest id, and there the first, stays.
    A line that goes always stands in an earlier place as well.
    All columns and rows of ``docs`` stay; ``text`` has what is left, and
    three columns say what went: ``n_lines``, ``n_removed_lines`` and
    ``n_removed_chunks``, the number of unbroken stretches (columns of that
    name are replaced).

    Null texts stay null, and a text of which only blank lines are left is
    empty.  Rows that repeat an id with the same text count as one document.
    Null ids come first: what they hold is removed elsewhere, never there.
    """
    names = docs.columns
    doc_id, text = F.col(f"`{id_column}`"), F.col(f"`{text_column}`")
    version = F.xxhash64(text)
    passages = docs.where(text.isNotNull()).select(
        doc_id.alias("id"), version.alias("version"), F.inline(_chunks(text, least, words))
    )
    own = F.struct("id", "version", "place")
    repeated = (
        passages.groupBy("digest")
        .agg(F.min(own).alias("first"), F.max(own).alias("last"))
        .where("first != last")
        .select("digest", "first")
    )
    # A passage that overlaps its first occurrence leaves that one's lines.
    overlaps = (F.col("first.id") == F.col("id")) & (F.col("first.version") == F.col("version"))
    start = F.when(overlaps, F.greatest("place", F.col("first.place") + F.col("size"))).otherwise(F.col("place"))
    gone = (
        passages.where("id is not null")
        .join(repeated, "digest")
        .where("first != struct(id, version, place)")
        .select("id", "version", F.explode(F.sequence(start + 1, F.col("place") + F.col("size"))).alias("line"))
        .groupBy("id", "version")
        .agg(F.array_sort(F.collect_set("line")).alias("gone"))
    )
    joined = docs.select(doc_id.alias("id"), version.alias("version"), F.struct(*(F.col(f"`{n}`") for n in names)).alias("doc"))
    joined = joined.join(gone, ["id", "version"], "left")
    text = F.col("doc").getField(text_column)

    def keep(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(1), F.size(lines)), F.col("gone"))
        return F.array_join(F.transform(left, lambda i: F.element_at(lines, i)), "\n")

    blank_to_empty = lambda kept: F.when(kept.rlike(r"\S"), kept).otherwise("")
    kept = F.element_at(F.transform(F.transform(F.array(_lines(text)), keep), blank_to_empty), 1)
    left = F.when(F.col("kept") == "", 0).otherwise(_line_count(F.col("kept")))
    stretches = F.filter("gone", lambda line, i: ~F.get("gone", i - 1).eqNullSafe(line - 1))
    added = {
        "n_lines": F.coalesce(_line_count(text), F.lit(0)).cast("long"),
        "n_removed_lines": F.coalesce(_line_count(text) - left, F.lit(0)).cast("long"),
        "n_removed_chunks": F.coalesce(F.size(stretches), F.lit(0)).cast("long"),
    }
    columns = [
        F.coalesce("kept", text).alias(n) if n == text_column else F.col("doc").getField(n).alias(n)
        for n in names
        if n not in added
    ]
    joined = joined.withColumn("kept", F.when(F.col("gone").isNotNull(), kept))
    return joined.select(*columns, *(column.alias(n) for n, column in added.items()))


def repeated_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the multi-line passages that stand in an earlier one."""
    return remove_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))
