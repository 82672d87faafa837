"""Near-duplicate embeddings by quantised tile products with error bounds.

Vectors of one label are compared in tiles.  Scaled to length one, each is
rounded to 8-bit integers, and the length of what rounding took away is
kept.  A product of two such tiles then gives every cosine up to an error
that these lengths bound strictly.  Only pairs that could reach the
threshold within the bound are computed again in double precision, so the
result is exact.

Equal vectors are compared once.  A tile returns, for each vector, how many
it links with and the smallest one in its local component, never the pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.llm.components import connected_components
from tickfold.llm.vectors import cosines, matrix, unit, usable_vectors
from tickfold.session import checkpointed
from tickfold.sources.tables import read_table

TILE = 2048  # vectors on each side of a tile
BLOCK = 1 << 15  # candidate pairs computed again at a time


def quantised(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit rows as 8-bit integers, their scales and the lengths of the errors."""
    scale = np.abs(rows).max(axis=1) / 127
    small = np.rint(rows / scale[:, None]).astype(np.int8)
    return small, scale, np.sqrt(((rows - small * scale[:, None]) ** 2).sum(axis=1))


def close_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs whose cosine reaches the threshold."""
    (qa, sa, ea), (qb, sb, eb) = quantised(unit(a)), quantised(unit(b))
    # Sums of integer products are exact in single precision up to 2^24.
    kind = np.float32 if a.shape[1] * 127 * 127 < 1 << 24 else np.float64
    product = (qa.astype(kind) @ qb.astype(kind).T).astype(np.float64) * sa[:, None] * sb
    # |x.y - x'.y'| <= |x - x'| |y| + |x'| |y - y'|, and |x'| <= 1 + |x - x'|.
    slack = ea[:, None] + (1 + ea[:, None]) * eb + 1e-9
    left, right = np.nonzero(product >= threshold - slack)
    keep = np.zeros(len(left), bool)
    for at in range(0, len(left), BLOCK):
        some = slice(at, at + BLOCK)
        keep[some] = cosines(a[left[some]], b[right[some]]) >= threshold
    return left[keep], right[keep]


def _smallest_reachable(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches over the links of a tile."""
    root = ids.copy()
    while True:
        new = root.copy()
        np.minimum.at(new, left, root[right])
        np.minimum.at(new, right, root[left])
        if (new == root).all():
            return root
        root = new


def _compare(threshold: float):
    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        low, high = int(tile["low"].iloc[0]), int(tile["high"].iloc[0])
        a = np.flatnonzero(tile["block"] == low)
        b = np.flatnonzero(tile["block"] == high)
        ids, copies = tile["id"].to_numpy(), tile["copies"].to_numpy()
        links, left, right = np.zeros(len(tile), np.int64), a[:0], b[:0]
        if len(a) and len(b):
            rows = matrix(tile["vector"])
            left, right = close_pairs(rows[a], rows[b], threshold)
            left, right = a[left], b[right]
            if low == high:
                once = left < right
                left, right = left[once], right[once]
        np.add.at(links, left, copies[right])
        np.add.at(links, right, copies[left])
        root = _smallest_reachable(ids, left, right)
        found = links > 0
        return pd.DataFrame({"id": ids[found], "links": links[found], "root": root[found]})

    return compare


def near_duplicate_vectors(
    table: DataFrame,
    threshold: float = 0.93,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Link vectors of one label whose cosine reaches ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest id reachable over links) and
    ``kept`` (whether the row is that one).  No pair at or above the
    threshold is missed, none below it is linked.

    Rows with a null label, and vectors without a direction, link with
    nothing; vectors of different lengths don't link.  Repeated rows link
    with each other.
    """
    rows = checkpointed(
        table.select(
            F.col(id_column).cast("long").alias("vec_id"),
            F.col(label_column).alias("label"),
            F.when(F.col(label_column).isNotNull(), usable_vectors(table, vector_column)).alias("vector"),
        )
    )
    same = ["label", "vector"]
    distinct = rows.where("vector is not null").groupBy(*same).agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    distinct = checkpointed(distinct.withColumn("length", F.size("vector")))
    sizes = distinct.groupBy("label", "length").agg(F.ceil(F.count("*") / TILE).cast("int").alias("blocks"))
    blocks = distinct.join(sizes, ["label", "length"]).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    tiles = blocks.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "label", "length", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "block", "id", "copies", "vector",
    )
    found = checkpointed(
        tiles.groupBy("label", "length", "low", "high").applyInPandas(_compare(threshold), "id long, links long, root long")
    )
    components = connected_components(found.select("id", "root")).withColumnRenamed("node", "id")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = distinct.join(counts, "id", "left").join(components, "id", "left")
    classes = classes.select(
        *same,
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component", "id").alias("component"),
    )
    return rows.join(classes, same, "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def near_duplicate_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate embeddings within each label, at a cosine of 0.93."""
    return near_duplicate_vectors(read_table(spark, root, "embeddings"))
