"""Secrets in text: known shapes, and tokens that look random.

Known shapes are assignments to names such as ``password``, access key ids
and long hexadecimal strings.  Further tokens count as secrets when a battery
of tests takes them for random.  The encoding is inferred from the letters in
use (hexadecimal, base 32 or base 64).  Within its alphabet a random token
has evenly spread letters (chi-squared), as many runs above and below the
middle as chance gives, and no correlation between neighbours.

Short tokens pass such tests by chance.  So each token also gets the
probability that ordinary text repeats so few letters at this length, and
the Benjamini-Hochberg rule over all tokens of the corpus keeps the share of
false findings below a limit.  Only SQL functions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.llm.arrays import let, running
from tickfold.session import checkpointed
from tickfold.sources.tables import read_table

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{14,}"
HEX = "[0-9a-f]{16,}"
# Letters and digits mixed, 20 characters or more, as encoded keys have them.
TOKEN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{20,}"
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
KINDS = ("assign", "access", "hex", "random")
ALPHABETS = {
    "^(?:[0-9a-f_-]+|[0-9A-F_-]+)$": "0123456789abcdef",
    "^[A-Z2-7]+$": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
ORDINARY_REPEATS = 0.055  # chance that two letters of ordinary text are equal
LIMIT = 3.0  # standard deviations at which a test of randomness fails
FALSE_SHARE = 0.01  # of false findings among the added ones
NO_SPANS = "array<struct<start:int,end:int,value:string>>"


def _has_name(text: Column) -> Column:
    """Whether a text holds one of ``NAMES`` in any case."""
    found = lambda low: F.greatest(*(F.contains(low, F.lit(name)) for name in NAMES))
    return F.transform(F.array(F.lower(text)), found)[0]


# What a text must hold to be worth a search for a pattern, cheap to find out.
# In a token of 20 characters, ten stand before or after each of its digits.
WORTH = {
    ASSIGN: _has_name,
    ACCESS: lambda text: F.contains(text, F.lit("AKIA")),
    HEX: lambda text: text.rlike("[0-9a-f]{16}"),
    TOKEN: lambda text: text.rlike("[0-9](?:[A-Za-z0-9+/_-]{10}|(?<=[A-Za-z0-9+/_-]{10}[0-9]))"),
}


def _spans(text: Column, pattern: str, group: int = 0) -> Column:
    """Start, end and text of each match, in characters; value is the group."""
    columns = [
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
    ]
    if group:
        columns.append(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    value = "value" if group else "match"

    def placed(found: Column) -> Column:
        steps = F.transform(found, lambda one: F.length(one["gap"]) + F.coalesce(F.length(one["match"]), F.lit(0)))
        ends = running(steps, lambda a, b: a + b)
        span = lambda one, end: F.struct((end - F.length(one["match"])).alias("start"), end.alias("end"), one[value].alias("value"))
        return F.zip_with(found, ends, span)

    # The last gap has no match after it.
    spans = F.filter(let(F.arrays_zip(*columns), placed), lambda span: span["value"].isNotNull())
    return F.when(WORTH[pattern](text), spans).otherwise(F.array().cast(NO_SPANS))


def _normal_tail(z: Column) -> Column:
    """Chance of a standard normal value below ``z`` (logistic approximation)."""
    return 1 / (1 + F.exp(-(1.5976 * z + 0.07056 * F.pow(z, 3))))


def _looks_random(token: Column) -> Column:
    """Whether the tests pass, and how likely ordinary text would be so even.

    A test that a token leaves undefined counts as failed: there are no runs
    when all its letters are from one half of the alphabet, for example.
    """
    ratio = F.try_divide  # null where the divisor is zero
    alphabet = F.lit("")
    for shape, letters in reversed(ALPHABETS.items()):
        alphabet = F.when(token.rlike(shape), letters).otherwise(alphabet) if shape else F.lit(letters)

    def battery(given: Column) -> Column:
        size = F.length(given["alphabet"]).cast("double")
        values = F.filter(
            F.transform(F.split(given["token"], ""), lambda c: F.instr(given["alphabet"], c).cast("double")), lambda v: v > 0
        )
        return F.transform(F.array(F.struct(values.alias("v"), size.alias("size"))), measured)[0]

    def measured(given: Column) -> Column:
        v, size = given["v"], given["size"]
        n = F.size(v).cast("double")
        total = lambda array: F.aggregate(array, F.lit(0.0), lambda a, x: a + x)
        squares = total(F.transform(F.array_distinct(v), lambda x: F.pow(F.size(F.filter(v, lambda y: y == x)).cast("double"), 2.0)))
        chi = ratio(squares * size, n) - n
        chi_z = ratio(chi - (size - 1), F.sqrt(2 * (size - 1) * (1 - ratio(F.lit(1.0), n))))
        high = F.transform(v, lambda x: (x > size / 2).cast("double"))
        ups = total(high)
        turns = total(F.zip_with(F.slice(high, 2, F.size(v)), F.slice(high, 1, F.size(v) - 1), lambda a, b: F.abs(a - b)))
        product = 2 * ups * (n - ups)
        runs_z = ratio(turns + 1 - (ratio(product, n) + 1), F.sqrt(ratio(product * (product - n), n * n * (n - 1))))
        mean = ratio(total(v), n)
        own = total(F.transform(v, lambda x: F.pow(x - mean, 2.0)))
        next_to = total(F.zip_with(F.slice(v, 2, F.size(v)), F.slice(v, 1, F.size(v) - 1), lambda a, b: (a - mean) * (b - mean)))
        serial_z = ratio(next_to, own) * F.sqrt(n)
        random = (chi_z < LIMIT) & (F.abs(runs_z) < LIMIT) & (F.abs(serial_z) < LIMIT)
        # Equal pairs are about Poisson distributed; the square root makes them normal.
        pairs, ordinary = (squares - n) / 2, n * (n - 1) / 2 * ORDINARY_REPEATS * F.greatest(F.lit(1.0), 26 / size)
        p = _normal_tail(2 * (F.sqrt(pairs + 0.375) - F.sqrt(ordinary)))
        return F.struct((F.coalesce(random, F.lit(False)) & (n > 9)).alias("random"), F.coalesce(p, F.lit(1.0)).alias("p"))

    given = F.struct(token.alias("token"), alphabet.alias("alphabet"))
    return F.transform(F.array(given), battery)[0]


def _without_overlaps(spans: Column) -> Column:
    """``spans`` in order, without random tokens that overlap a known shape.

    Random tokens never overlap each other.  So it is enough to know how far
    the known shapes before a token reach, and where the next span begins.
    """
    known = lambda span: span["kind"] < KINDS.index("random")

    def free(given: Column) -> Column:
        all_spans, reach = given["spans"], given["reach"]

        def stays(span: Column, i: Column) -> Column:
            before = F.coalesce(F.get(reach, i - 1), F.lit(0)) <= span["start"]
            after = F.coalesce(F.get(all_spans, i + 1)["start"] >= span["end"], F.lit(True))
            return known(span) | (before & after)

        return F.filter(all_spans, stays)

    def with_reach(ordered: Column) -> Column:
        ends = F.transform(ordered, lambda span: F.when(known(span), span["end"]).otherwise(0))
        return let(F.struct(ordered.alias("spans"), running(ends, lambda a, b: F.greatest(a, b)).alias("reach")), free)

    return let(F.array_sort(spans), with_reach)


def _largest_p(found: DataFrame, share: float) -> float:
    """The Benjamini-Hochberg limit over all tokens, from counts of log p.

    Bins of a hundredth of a decade, 3,000 at most, are all that is collected.
    """
    tokens = found.select(F.explode("tokens").alias("t")).select("t.test.*")
    bins = (
        tokens.select(F.when(F.col("random"), F.ceil(100 * F.log10(F.greatest("p", F.lit(1e-30))))).otherwise(1).alias("bin"))
        .groupBy("bin").count().orderBy("bin").collect()
    )
    m, rank, limit = sum(b["count"] for b in bins), 0, 0.0
    for b in bins:
        rank += b["count"]
        if b["bin"] <= 0 and math.pow(10, b["bin"] / 100) * m <= share * rank:
            limit = math.pow(10, b["bin"] / 100)
    return limit


def find_secrets(
    docs: DataFrame, false_share: float = FALSE_SHARE, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Spans of secrets in each whole text.

    Returns ``doc_id``, ``base`` (spans of known shapes) and ``spans`` (these
    and the tokens that look random), arrays of (kind, start, end) ordered by
    start, then kind.  Positions count characters, the end is exclusive.
    Known shapes never depend on other documents.

    Null and empty texts have no spans.  Repeated rows stay repeated.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    kind_of = lambda i, spans: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(i).alias("kind"), s["end"].alias("end")))
    assign = F.filter(_spans(text, ASSIGN, 2), lambda s: F.length(s["value"]) >= 12)
    access, hexes = _spans(text, ACCESS), _spans(text, HEX)
    tokens = F.transform(
        _spans(text, TOKEN), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), _looks_random(s["value"]).alias("test"))
    )
    found = checkpointed(
        docs.select(
            F.col(id_column).alias("doc_id"),
            F.array_sort(F.concat(kind_of(0, assign), kind_of(1, access), kind_of(2, hexes))).alias("base"),
            tokens.alias("tokens"),
        )
    )
    limit = F.lit(_largest_p(found, false_share))
    fresh = F.filter("tokens", lambda t: t["test"]["random"] & (t["test"]["p"] <= limit))
    named = lambda spans: F.transform(
        spans, lambda s: F.struct(F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    )
    both = _without_overlaps(F.concat("base", kind_of(3, fresh)))
    return found.select("doc_id", named(F.col("base")).alias("base"), named(both).alias("spans"))


def secrets_job(spark: SparkSession, root: str) -> DataFrame:
    """Counts of known secrets by kind, a digest of them, and all spans."""
    found = find_secrets(read_table(spark, root, "documents"))
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, KINDS[:3]), F.sha2(line(F.col("base")), 256).alias("base_sha256"), line(F.col("spans")).alias("spans")
    )
