"""Approximate nearest neighbours with an inverted multi-index.

Vectors, scaled to length one, are cut into two halves, and each half is
assigned to the nearest of its own centroids.  A pair of centroids is a cell;
few centroids thus make many fine cells.  A query visits cells in the order
of the summed distance of its halves to the two centroids.  A heap yields
that order without sorting all pairs.  It stops once the cells hold enough
vectors, whose exact cosines then decide.  How many are enough depends on the
data: a bounded set of trial queries is compared with all vectors, and the
number that would have found the wanted share of their neighbours is used.

Centroids are fitted on a bounded sample; every vector is indexed.  Of equal
vectors only the smallest ids can be among the nearest, so no cell holds
more copies than an answer has places.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickfold.llm.vectors import cosines, matrix, unit, usable_vectors
from tickfold.session import checkpointed
from tickfold.sources.tables import read_table

SAMPLE = 10_000  # vectors that the centroids are fitted on, at most
CELL = 100  # vectors per cell aimed at
CENTROIDS = 256  # of each half, at most
VISITED = 1000  # vectors that a query is compared with, at least
RECALL = 0.95  # share of the true neighbours that the trial queries must find
TRIALS = 200  # trial queries, at most
PART = 4096  # vectors in a group of cells; larger groups are compared in parts
QUERIES = 1024  # queries compared with a part at once; more visits make more blocks


def _nearest(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids**2).sum(axis=1) - 2 * rows @ centroids.T, axis=1)


def fit_centroids(rows: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Centroids of the rows by Lloyd's algorithm from evenly picked rows."""
    centroids = rows[np.linspace(0, len(rows) - 1, min(count, len(rows))).astype(int)]
    for _ in range(rounds):
        own = _nearest(rows, centroids)
        size = np.bincount(own, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, rows)
        centroids = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centroids)
    return centroids


def cells_in_order(first: np.ndarray, second: np.ndarray, size: np.ndarray, enough: int) -> list[int]:
    """Non-empty cells by summed distance until they hold ``enough`` vectors."""
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    first, second = first[a], second[b]
    heap, out, held = [(first[0] + second[0], 0, 0)], [], 0
    while heap and held < enough:
        _, i, j = heappop(heap)
        cell = int(a[i] * len(b) + b[j])
        if size[cell]:
            out.append(cell)
            held += size[cell]
        if j + 1 < len(b):
            heappush(heap, (first[i] + second[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heappush(heap, (first[i + 1] + second[0], i + 1, 0))
    return out


def _enough(indexed: DataFrame, sample: pd.DataFrame, books: tuple, size: np.ndarray, k: int, recall: float) -> int:
    """How many vectors a query must visit to find ``recall`` of its neighbours."""
    trials = sample.iloc[:TRIALS]
    ids, points = trials["vec_id"].to_numpy(), unit(matrix(trials["vector"]))

    def best(batches):
        for batch in batches:
            if len(batch):
                near = points @ unit(matrix(batch["vector"])).T
                near[ids[:, None] == batch["vec_id"].to_numpy()] = -2
                top = np.argsort(-near, axis=1)[:, :k]
                trial = np.repeat(np.arange(len(ids)), top.shape[1])
                yield pd.DataFrame({"trial": trial, "near": near[trial, top.ravel()], "cell": batch["cell"].to_numpy()[top.ravel()]})

    order = Window.partitionBy("trial").orderBy(F.desc("near"))
    found = indexed.mapInPandas(best, "trial long, near double, cell long").withColumn("rank", F.row_number().over(order))
    half, needed = books[0].shape[1], []
    for trial, cells in found.where(F.col("rank") <= k).groupBy("trial").agg(F.collect_list("cell")).collect():
        first = (books[0] ** 2).sum(axis=1) - 2 * books[0] @ points[trial, :half]
        second = (books[1] ** 2).sum(axis=1) - 2 * books[1] @ points[trial, half:]
        by = np.argsort((first[:, None] + second).ravel(), kind="stable")
        before = np.empty(len(by), np.int64)
        before[by] = np.cumsum(size[by])
        needed += before[cells].tolist()
    return max(VISITED, int(np.quantile(needed, recall, method="higher")) if needed else 0)


def nearest_vectors(
    queries: DataFrame,
    table: DataFrame,
    k: int = 5,
    recall: float = RECALL,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest rows of ``table`` found for each query, by cosine.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    cosine in double precision; ties go to the smaller id.  A query never
    finds its own id.  With few candidates the result is exact, and a query
    with fewer than ``k`` gets them all.

    Vectors without a direction take no part, nor do candidates of another
    length than most.  Rows that repeat an id count as one candidate or query,
    with the least of their vectors.
    """
    spark = table.sparkSession
    read = lambda df: df.select(
        F.col(id_column).cast("long").alias("vec_id"), usable_vectors(df, vector_column).alias("vector")
    ).where("vector is not null and vec_id is not null").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    of_equal = Window.partitionBy("vector").orderBy("vec_id")
    rows = read(table)
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if lengths is None:
        return empty
    rows = rows.where(F.size("vector") == lengths.length)
    rows = checkpointed(rows.withColumn("copy", F.row_number().over(of_equal)).where(F.col("copy") <= k + 1).drop("copy"))
    n = rows.count()
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    points = unit(matrix(sample["vector"]))
    half = max(1, points.shape[1] // 2)
    count = int(min(CENTROIDS, max(1, round((n / CELL) ** 0.5))))
    books = fit_centroids(points[:, :half], count), fit_centroids(points[:, half:], count)
    width = len(books[1])

    def index(batches):
        for batch in batches:
            if len(batch):
                points = unit(matrix(batch["vector"]))
                cell = _nearest(points[:, :half], books[0]) * width + _nearest(points[:, half:], books[1])
                yield batch.assign(cell=cell)

    indexed = checkpointed(rows.mapInPandas(index, "vec_id long, vector array<double>, cell long"))
    size = np.zeros(len(books[0]) * width, np.int64)  # at most CENTROIDS squared cells
    for cell, held in indexed.groupBy("cell").count().collect():
        size[cell] = held

    # Neighbouring cells share a group, so that a query gets one short list
    # from each group and not from each cell.
    group_of = (np.cumsum(size) - size) // PART
    parts_of = np.maximum(1, -(-np.bincount(group_of, size).astype(np.int64) // (2 * PART)))
    visited = _enough(indexed, sample, books, size, k, recall)

    def visit(batches):
        for batch in batches:
            if len(batch):
                points = unit(matrix(batch["vector"]))
                distance = [
                    (book**2).sum(axis=1) - 2 * part @ book.T for part, book in zip((points[:, :half], points[:, half:]), books)
                ]
                groups, lists = [], []
                for first, second in zip(*distance):
                    cells = np.array(cells_in_order(first, second, size, visited + k + 1), np.int64)
                    groups.append(np.unique(group_of[cells]).tolist())
                    lists.append([cells[group_of[cells] == group].tolist() for group in groups[-1]])
                yield batch.assign(group=groups, cells=lists)

    asked = read(queries).where(F.size("vector") == lengths.length)
    asked = checkpointed(asked.mapInPandas(visit, "vec_id long, vector array<double>, group array<long>, cells array<array<long>>"))
    # The queries that visit a group are split into blocks, and each block is
    # compared with each part.  Both tables have at most CENTROIDS squared rows.
    visits = asked.select(F.explode("group").alias("group")).groupBy("group").count().collect()
    split = {group: (int(parts_of[group]), -(-count // QUERIES)) for group, count in visits}
    groups = spark.createDataFrame([(group, *n) for group, n in split.items()], "group long, parts long, blocks long")
    cells = [(int(c), int(group_of[c]), *split[group_of[c]]) for c in np.flatnonzero(size) if group_of[c] in split]
    cells = spark.createDataFrame(cells, "cell long, group long, parts long, blocks long")
    piece = lambda count: F.pmod(F.xxhash64("vec_id"), F.col(count))
    each = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    visits = asked.select("vec_id", "vector", F.inline(F.arrays_zip("group", "cells"))).join(F.broadcast(groups), "group")
    visits = visits.select("vec_id", "vector", "cells", "group", each("parts").alias("part"), piece("blocks").alias("block"))
    parts = indexed.join(F.broadcast(cells), "cell").select(
        "vec_id", "vector", "cell", "group", piece("parts").alias("part"), each("blocks").alias("block")
    )

    def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(asked) and len(held):
            held = held.sort_values("vec_id", ignore_index=True)
            ids, cell = held["vec_id"].to_numpy(), held["cell"].to_numpy()
            rows, vectors = matrix(held["vector"]), matrix(asked["vector"])
            all_near = unit(vectors) @ unit(rows).T
            for query, vector, near, cells in zip(asked["vec_id"], vectors, all_near, asked["cells"]):
                near[(ids == query) | ~np.isin(cell, cells)] = -2
                # All that may be among the k best, up to rounding.
                least = np.partition(near, -k)[-k] if len(near) > k else -2
                some = np.flatnonzero((near >= least - 1e-9) & (near > -2))
                score = cosines(vector[None], rows[some])
                best = np.lexsort((ids[some], -score))[:k]
                found.append((np.full(len(best), query), ids[some][best], score[best]))
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    keys = ["group", "part", "block"]
    found = visits.groupBy(*keys).cogroup(parts.groupBy(*keys)).applyInPandas(compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest of all embeddings for every fiftieth id."""
    table = read_table(spark, root, "embeddings")
    return nearest_vectors(table.where("vec_id % 50 = 0"), table)
