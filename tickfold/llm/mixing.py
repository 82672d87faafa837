"""Mixing sources to target sizes by entropy balancing.

Each source has a target number of words.  Among all ways to repeat or leave
out documents that meet it, with no document taken more than ``most`` times,
entropy balancing picks the rates that stay closest to taking every document
once.  They have a closed form: the odds of a document's rate within 0 to
``most`` grow exponentially with its size, by one multiplier per source.  The
multipliers solve a convex problem, here by Newton steps whose sums Spark
takes over a table of document sizes.

Rates become whole copies by comparing their fraction with a random number
drawn from the document's id.  The limit of that comparison is set for each
source so that the copies add up to its target, and a few single documents
settle what is left.  The plan has one row for each source, so applying it
shuffles no text.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickfold.session import checkpointed
from tickfold.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
STEPS = 60  # Newton steps at most
CLOSE = 1e-5  # relative distance to the target that ends them
BINS = 1024  # resolution of the rounding limit
LARGE = 0.002  # share of a source from which a document is rounded on its own
ADJUSTED = 8  # single documents per source that settle the rest, at most


def word_count(text: str = "text") -> F.Column:
    """Words of a text, split at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def capped_shares(sizes: dict, weights: dict, total: float, most: float) -> dict:
    """``total`` shared by weight, no share above ``most`` times its size.

    What a full share can't take goes to the others by weight, again and
    again until none is above its limit.
    """
    shares, open_, rest = {}, {k for k in sizes if weights[k] > 0}, total
    while open_:
        unit = rest / sum(weights[k] for k in open_)
        full = {k for k in open_ if unit * weights[k] > most * sizes[k]}
        if not full:
            return shares | {k: unit * weights[k] for k in open_} | {k: 0.0 for k in sizes if weights[k] <= 0}
        shares |= {k: float(most * sizes[k]) for k in full}
        rest -= sum(most * sizes[k] for k in full)
        open_ -= full
    return shares | {k: 0.0 for k in sizes if k not in shares}


@dataclass
class MixPlan:
    """Per-source settings and copies chosen for single documents, both small tables."""

    sources: DataFrame  # source, source_size, target, tilt, scale, cut
    chosen: DataFrame  # doc_id, chosen
    most: int


def _rate(most: int) -> F.Column:
    return F.lit(float(most)) / (1 + F.exp(-F.greatest(F.lit(-700.0), F.least(F.lit(700.0), F.col("tilt") * F.col("size") / F.col("scale")))))


def _copies(most: int) -> F.Column:
    """Whole copies: the rate rounded down, and one more where the margin allows."""
    whole = F.least(F.floor("rate"), F.lit(most))
    drawn = whole + ((F.col("margin") > F.col("cut")) & (whole < most)).cast("long")
    return F.coalesce(F.col("chosen"), drawn).cast("long")


def _margin() -> F.Column:
    """The rate's fraction less a random number from 0 to 1 fixed by the id."""
    draw = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("mix")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return F.col("rate") - F.floor("rate") - draw


def _tilts(histogram: DataFrame, sources: dict, targets: dict, most: int) -> dict:
    """The multiplier of each source, by Newton steps kept inside a bracket."""
    spark = histogram.sparkSession
    tilt = {k: 0.0 for k in sources}
    low, high = {k: -math.inf for k in sources}, {k: math.inf for k in sources}
    open_ = set()
    for key, (size, _) in sources.items():
        if targets[key] >= most * size * (1 - CLOSE):
            tilt[key] = math.inf
        elif targets[key] <= size * CLOSE:
            tilt[key] = -math.inf
        else:
            open_.add(key)
    for _ in range(STEPS):
        if not open_:
            break
        now = spark.createDataFrame([(k, tilt[k], sources[k][1]) for k in open_], "source string, tilt double, scale double")
        share = F.col("rate") * F.col("size") * F.col("n")
        sums = (
            histogram.join(F.broadcast(now), histogram["source"].eqNullSafe(now["source"]))
            .select(now["source"], "size", "n", "scale", _rate(most).alias("rate"))
            .groupBy("source")
            .agg(F.sum(share), F.sum(share * (1 - F.col("rate") / most) * F.col("size") / F.col("scale")))
            .collect()
        )
        for key, taken, slope in sums:
            gap = targets[key] - taken
            if abs(gap) <= CLOSE * targets[key]:
                open_.discard(key)
                continue
            if gap > 0:
                low[key] = tilt[key]
            else:
                high[key] = tilt[key]
            step = tilt[key] + gap / slope if slope > 0 else math.nan
            if not low[key] < step < high[key]:
                # A step out of the bracket: halve it, or widen an open one.
                a, b = low[key], high[key]
                step = (a + b) / 2 if math.isfinite(a) and math.isfinite(b) else 2 * tilt[key] + math.copysign(1, gap)
            tilt[key] = step
    return {k: max(-1e6, min(1e6, v)) for k, v in tilt.items()}


def plan_mix(sizes: DataFrame, weights: dict, total: float, most: int = 2) -> MixPlan:
    """Settle how often each document is taken.

    ``sizes`` has doc_id, source and size.  ``weights`` has a weight for every
    source, null included; the sources share ``total`` words by weight, at
    most ``most`` times their own size each.
    """
    spark = sizes.sparkSession
    histogram = checkpointed(sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")))
    sums = sizes.groupBy("source").agg(F.sum("size"), F.avg("size")).collect()
    sources = {key: (size, max(mean, 1.0)) for key, size, mean in sums}
    targets = capped_shares({k: v[0] for k, v in sources.items()}, weights, total, most)
    tilts = _tilts(histogram, sources, targets, most)
    table = "source string, source_size long, target double, tilt double, scale double"
    settings = spark.createDataFrame([(k, v[0], targets[k], tilts[k], v[1]) for k, v in sources.items()], table)

    chosen = _large_documents(_with_rates(sizes, settings, most), most)

    # The margin above which a document gets one more copy, from the sums of
    # size over bins of the margin: where they reach what a source still needs.
    rated = _with_rates(sizes, settings, most, _chosen_table(spark, chosen))
    whole, free = F.least(F.floor("rate"), F.lit(most)), F.col("chosen").isNull()
    bins = rated.groupBy("source", F.floor(F.col("margin") * (BINS // 2)).alias("bin")).agg(
        F.sum(F.coalesce("chosen", whole) * F.col("size")).alias("sure"),
        F.sum(F.when(free & (whole < most), F.col("size")).otherwise(0)).alias("more"),
        F.first("target").alias("target"),
    )
    own = Window.partitionBy("source")
    cuts = (
        bins.withColumn("need", F.col("target") - F.sum("sure").over(own))
        .withColumn("above", F.sum("more").over(own.orderBy(F.desc("bin"))))
        .groupBy("source")
        .agg(F.coalesce(F.min(F.when(F.col("above") <= F.col("need"), F.col("bin"))), F.max("bin") + 1).alias("bin"))
    )
    cut = {row.source: row.bin / (BINS // 2) - 1e-12 for row in cuts.collect()}
    settings = spark.createDataFrame(
        [(k, v[0], targets[k], tilts[k], v[1], cut.get(k, 0.0)) for k, v in sources.items()], table + ", cut double"
    )
    chosen |= _last_documents(_with_rates(sizes, settings, most, _chosen_table(spark, chosen)), targets, most)
    return MixPlan(settings, _chosen_table(spark, chosen), most)


def _chosen_table(spark: SparkSession, chosen: dict[int, int]) -> DataFrame:
    return spark.createDataFrame(list(chosen.items()), "doc_id long, chosen long")


def _with_rates(sizes: DataFrame, settings: DataFrame, most: int, chosen: DataFrame | None = None) -> DataFrame:
    """Sizes with their source's settings, rate, margin and copies already chosen."""
    own = settings.withColumnRenamed("source", "mix_source")
    joined = sizes.join(F.broadcast(own), F.col("source").eqNullSafe(F.col("mix_source"))).drop("mix_source")
    if chosen is not None:
        joined = joined.join(F.broadcast(chosen), "doc_id", "left")
    return joined.withColumn("rate", _rate(most)).withColumn("margin", _margin())


def _large_documents(rated: DataFrame, most: int) -> dict[int, int]:
    """Copies of documents that hold a noticeable share of their source.

    There are at most 1 / LARGE of them in a source.  From the largest down,
    each takes the copies that best make up for the rounding so far.
    """
    large = rated.where(F.col("doc_id").isNotNull() & (F.col("size") > LARGE * F.greatest("source_size", "target")))
    chosen: dict[int, int] = {}
    off: dict = {}
    for row in sorted(large.select("source", "size", "doc_id", "rate").collect(), key=lambda r: (-r.size, r.doc_id)):
        ideal = row.rate + off.get(row.source, 0.0) / row.size
        copies = chosen.setdefault(row.doc_id, max(0, min(most, round(ideal))))
        off[row.source] = off.get(row.source, 0.0) + (row.rate - copies) * row.size
    return chosen


def _last_documents(rated: DataFrame, targets: dict, most: int) -> dict[int, int]:
    """Single documents taken once more or less, to close in on each target."""
    taken = checkpointed(rated.select("doc_id", "source", "size", _copies(most).alias("copies")))
    spark = taken.sparkSession
    gaps = {k: targets[k] - n for k, n in taken.groupBy("source").agg(F.sum(F.col("copies") * F.col("size"))).collect()}
    changed: dict[int, int] = {}
    for _ in range(ADJUSTED):
        open_ = [(k, float(gap)) for k, gap in gaps.items() if abs(gap) > CLOSE * targets[k] + 1]
        if not open_:
            break
        now = spark.createDataFrame(open_, "gap_source string, gap double")
        room = F.when(F.col("gap") > 0, F.col("copies") < most).otherwise(F.col("copies") > 0)
        left = F.abs(F.abs("gap") - F.col("size"))
        best = (
            taken.where("doc_id is not null and size > 0")
            .join(F.broadcast(now), F.col("source").eqNullSafe(F.col("gap_source")))
            .join(F.broadcast(_chosen_table(spark, changed)), "doc_id", "left_anti")
            .where(room & (left < F.abs("gap")))
            .groupBy("gap_source")
            .agg(F.min(F.struct(left.alias("left"), "doc_id", "size", "copies")).alias("best"))
            .collect()
        )
        if not best:
            break
        for key, (_, doc_id, size, copies) in best:
            sign = 1 if gaps[key] > 0 else -1
            changed[doc_id] = copies + sign
            gaps[key] -= sign * size
    return changed


def apply_mix(sizes: DataFrame, plan: MixPlan) -> DataFrame:
    """Add source_size, target, rate and copies to a table with doc_id, source, size."""
    rated = _with_rates(sizes, plan.sources, plan.most, plan.chosen).withColumn("copies", _copies(plan.most))
    return rated.drop("chosen", "tilt", "scale", "cut", "margin")


def mix_documents(docs: DataFrame, cycle: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: int = 2) -> DataFrame:
    """Decide how many copies of each document a mix takes.

    Sources in code-point order, null last, get the weights of ``cycle`` in
    turn and share ``share`` times the words of all documents.  Returns
    doc_id, source, size, source_size, target, rate, copies and taken (words).

    A text without words has size 0 and adds nothing, whatever its copies.
    The same documents give the same mix on every run.  Repeated ids draw the
    same random number.
    """
    sizes = checkpointed(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), word_count().alias("size")))
    plan = default_plan(sizes, cycle, share, most)
    return apply_mix(sizes, plan).withColumn("taken", F.col("copies") * F.col("size"))


def default_plan(sizes: DataFrame, cycle: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: int = 2) -> MixPlan:
    """The plan for weights that repeat ``cycle`` over the ordered sources."""
    sums = dict(sizes.groupBy("source").agg(F.sum("size")).collect())
    ordered = sorted(sums, key=lambda key: (key is None, key or ""))
    weights = {key: cycle[i % len(cycle)] for i, key in enumerate(ordered)}
    return plan_mix(sizes, weights, share * sum(sums.values()), most)


def mixed_documents(docs: DataFrame, cycle: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: int = 2) -> DataFrame:
    """The mix itself: every document as often as it is taken, all columns kept."""
    packed = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        word_count().alias("size"),
        F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("doc"),
    )
    plan = default_plan(checkpointed(packed.drop("doc")), cycle, share, most)
    taken = apply_mix(packed, plan).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")


def mix_job(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources at weights 3, 1, 2 takes of each document."""
    mixed = mix_documents(read_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")
