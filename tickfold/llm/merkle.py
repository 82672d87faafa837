"""A Merkle manifest: proof that a row of a dataset is what it was.

Every row has a digest, the leaf.  The leaves of each source, in the order
of their ids, are joined in runs of 16 to a digest of digests, and so on up
to one for the source.  The sources' digests are joined alike up to the
root.  Who trusts the root can check any row with a few digests beside it.

The manifest stores one record for each joined digest: the digest and its
children.  Equal contents share a record.  To prove rows, their requests go
down from the root together: in each step the rank of a row says, digit by
digit in base 16, which child comes next, and the children not taken are
kept.  Reversed, what was kept leads from the row back to the root.

Requests below the same node travel as one, so no step has more rows than
the tree has nodes there, and the root burdens no task.  Ranks come from a
range-partitioned sort; no source is ever gathered in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickfold.session import checkpointed
from tickfold.sources.tables import read_table

DIGIT = 4  # bits of a rank that choose a child
CHILDREN = 1 << DIGIT
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<left: string, right: string>>"


def row_digest(values: list[Column]) -> Column:
    """SHA-256 of a row's values, each with its length, so no two rows read alike; null is ``-``."""

    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, values)), 256)


def joined_digest(digests: Column) -> Column:
    """SHA-256 of a list of digests, as text one after the other."""
    return F.sha2(F.array_join(digests, ""), 256)


def numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, a row's rank from 0 in its ``tree``, and ``n``, the number of rows there.

    Ranks are counted within the parts of a sorted table and moved on by
    what earlier parts hold of the same tree.
    """
    keys = ["tree", *order]
    ordered = checkpointed(
        nodes.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id())
    ).withColumn("_part", F.shiftright("_at", 33))
    parts = ordered.groupBy("tree", "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("_rows").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select(
        "tree", "_part", (F.coalesce(earlier, F.lit(0)) - F.col("_first")).alias("_move"), F.sum("_rows").over(tree).alias("n")
    )
    return ordered.join(parts, ["tree", "_part"]).withColumn("place", F.col("_at") + F.col("_move")).drop("_at", "_part", "_move")


@dataclass(frozen=True)
class Forest:
    """Trees of digests.

    ``records[h - 1]`` has the records (digest, children) of the nodes of
    height h; ``tops`` has each tree's top digest and height.
    """

    records: list[DataFrame]
    tops: DataFrame


def grow(leaves: DataFrame) -> Forest:
    """Join the digests of each ``tree``, in the order of ``place``, until one is left."""
    most = leaves.agg(F.max("n")).first()[0] or 0
    level, records = leaves.select("tree", "place", "n", "digest"), []
    tops = [level.where("n = 1").select("tree", "digest", F.lit(0).alias("height"))]
    while most > 1:
        runs = level.where("n > 1").groupBy("tree", F.shiftright("place", DIGIT).alias("place"))
        nodes = runs.agg(F.array_sort(F.collect_list(F.struct("place", "digest"))).alias("run"), F.max("n").alias("n"))
        nodes = nodes.select("tree", "place", F.ceil(F.col("n") / CHILDREN).alias("n"), F.col("run.digest").alias("children"))
        level = checkpointed(nodes.withColumn("digest", joined_digest(F.col("children"))))
        records.append(level.groupBy("digest").agg(F.first("children").alias("children")))
        tops.append(level.where("n = 1").select("tree", "digest", F.lit(len(records)).alias("height")))
        most = -(-most // CHILDREN)
    every = tops[0]
    for more in tops[1:]:
        every = every.union(more)
    return Forest(records, checkpointed(every))


def descend(forest: Forest, entries: DataFrame, requests: DataFrame) -> DataFrame:
    """Lead requests from the tops of their trees down to the leaves.

    ``entries`` (tree, path) says how each tree's top was reached;
    ``requests`` has the columns tree, place and request, a struct that is
    passed on.  Returns request, digest (of the leaf found) and path, whose
    parts have the digests left and right of each child taken.
    """
    tops = forest.tops.join(entries, "tree").withColumn("place", F.lit(0).cast("long"))
    wanted, below = [], requests
    for _ in forest.records:
        # For each node the digits that lead on to a request.
        own = [F.col("request")] if below is requests else []
        digit = F.col("place").bitwiseAND(CHILDREN - 1).cast("int").alias("digit")
        below = below.groupBy("tree", F.shiftright("place", DIGIT).alias("place")).agg(F.collect_list(F.struct(digit, *own)).alias("wanted"))
        wanted.append(below)
    nodes = None
    for height in range(len(forest.records), 0, -1):
        start = tops.where(F.col("height") == height).select("tree", "place", "digest", "path")
        nodes = start if nodes is None else nodes.union(start)
        digit = F.col("want.digit")
        beside = F.struct(
            F.array_join(F.slice("children", F.lit(1), digit), "").alias("left"),
            F.array_join(F.slice("children", digit + 2, F.lit(CHILDREN)), "").alias("right"),
        )
        steps = nodes.join(forest.records[height - 1], "digest").join(wanted[height - 1], ["tree", "place"])
        steps = steps.select("tree", "place", "path", "children", F.explode("wanted").alias("want"))
        nodes = steps.select(
            "tree",
            (F.shiftleft("place", DIGIT) + digit).alias("place"),
            F.get("children", digit).alias("digest"),
            F.concat("path", F.array(beside)).alias("path"),
            *([F.col("want.request").alias("request")] if height == 1 else []),
        )
    alone = tops.where("height = 0").join(requests.drop("place"), "tree").select("request", "digest", "path")
    return alone if nodes is None else alone.union(nodes.select("request", "digest", "path"))


@dataclass(frozen=True)
class Manifest:
    """All digests of a dataset: the numbered leaves, the trees of the sources and the one above them."""

    leaves: DataFrame
    sources: Forest
    subroots: DataFrame
    whole: Forest
    root: str | None


def build_manifest(leaves: DataFrame, order: list[str]) -> Manifest:
    """The manifest of ``leaves``, which has the columns source and digest and those of ``order``.

    Leaves with equal keys are ordered by their digests.  A null source is a
    source of its own and comes first.  Without leaves there is no root.
    """
    # Text that sorts like the source, with null first and never null itself.
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    leaves = numbered(checkpointed(leaves.withColumn("tree", tree)), [*order, "digest"])
    sources = grow(leaves)
    tops = sources.tops.select(F.lit("").alias("tree"), F.col("tree").alias("source_tree"), "digest")
    subroots = numbered(tops, ["source_tree"])
    whole = grow(subroots)
    top = whole.tops.first()
    return Manifest(leaves, sources, subroots, whole, top and top.digest)


def prove(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """For some rows of ``manifest.leaves`` their source's digest and the path to the root.

    Returns the columns of ``requests`` with ``subroot`` and ``path``: from
    the leaf up, the digests left and right of each node on the way.
    """
    wanted = requests.select("tree").distinct().withColumnRenamed("tree", "source_tree")
    wanted = manifest.subroots.join(wanted, "source_tree").select("tree", "place", F.struct("source_tree").alias("request"))
    start = manifest.whole.tops.select("tree", F.array().cast(PATH).alias("path"))
    entries = descend(manifest.whole, start, wanted).select(
        F.col("request.source_tree").alias("tree"), "path", F.col("digest").alias("subroot")
    )
    entries = checkpointed(entries)  # one row for each source
    found = descend(
        manifest.sources, entries.select("tree", "path"), requests.select("tree", "place", F.struct(*requests.columns).alias("request"))
    )
    found = found.select("request.*", F.reverse("path").alias("path"))
    return found.join(entries.select("tree", "subroot"), "tree")


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the digests beside its path give."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside.left, node, beside.right), 256))


def verified_documents(docs: DataFrame, copy_of_text: Column) -> DataFrame:
    """Check a copy of ``docs`` with other texts against the manifest of the originals.

    One row for each document, repeated ones included: its leaf, its
    source's digest and the root, a digest of its proof, the root that the
    copy gives with that proof, and whether it is the right one.
    """
    fields = [F.col(name) for name in LEAF_COLUMNS]
    copy = F.when(~F.col("text").eqNullSafe(copy_of_text), row_digest([*fields[:-1], copy_of_text]))
    leaves = docs.select("doc_id", "source", row_digest(fields).alias("digest"), copy.alias("changed"))
    manifest = build_manifest(leaves, ["doc_id"])
    proven = prove(manifest, manifest.leaves.select("tree", "place", "doc_id", "digest", "changed"))
    beside = F.array_join(F.transform("path", lambda part: F.concat(part.left, part.right)), "")
    root = F.lit(manifest.root).cast("string")
    return proven.select(
        "doc_id",
        F.col("digest").alias("leaf"),
        "subroot",
        root.alias("root"),
        F.sha2(beside, 256).alias("proof_sha256"),
        folded_root(F.coalesce("changed", "digest"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def manifest_job(spark: SparkSession, root: str) -> DataFrame:
    """Prove every document, a fifth of them from a copy whose capital letters were lost."""
    capitals = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    tampered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    text = F.when(tampered, F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    return verified_documents(read_table(spark, root, "documents"), text)
