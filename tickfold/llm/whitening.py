"""Whitening of embeddings with exactly summed covariances.

Each component c becomes the whole number floor(1024 c) + 100000, so sums
over any number of rows are exact and don't depend on how Spark deals rows
to tasks.  Cross-products are summed bit by bit: a task shifts each
dimension to start at zero, packs every binary digit of a block of rows into
machine words, one row a bit, and counts the ones that two dimensions share
with AND and popcount.  A count of digits b and c weighs 2^(b+c).

The covariance is centred in whole numbers too.  Only then it becomes
floating-point, for the eigenvectors.  What reaches the driver is one number
for each pair of dimensions, however many rows there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.session import checkpointed
from tickfold.sources.tables import read_table

SCALE = 1024
OFFSET = 100_000
LARGEST = 2.0**36  # components must be smaller, or sums could leave their range
BLOCK = 8192  # rows packed into words at once
COMPONENTS = 8
EXACT = "decimal(38,0)"


def finite_vectors(vector_column: str) -> Column:
    """True for vectors that have components, all of them finite."""
    vector = F.col(vector_column)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & finite


def whole_numbers(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of whole numbers."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    lengths = np.unique(vectors.value_lengths().to_numpy(zero_copy_only=False))
    if len(lengths) > 1:
        raise ValueError(f"vectors must have one length, found {lengths.tolist()}")
    if len(values) and np.abs(values).max() >= LARGEST:
        raise ValueError(f"vector components must be smaller than {LARGEST:.0f}")
    return np.floor(SCALE * values).astype(np.int64).reshape(len(vectors), -1) + OFFSET


def cross_products(rows: np.ndarray) -> np.ndarray:
    """For each pair of columns the exact sum of their products, in the upper triangle."""
    n, width = rows.shape
    low = rows.min(axis=0)
    shifted = rows - low
    digits = int(shifted.max()).bit_length()
    bits = (shifted.T[None] >> np.arange(digits)[:, None, None]) & 1
    packed = np.packbits(bits.astype(np.uint8), axis=2)
    words = np.pad(packed, [(0, 0), (0, 0), (0, -packed.shape[2] % 8)]).view(np.uint64)
    weights = 1 << np.arange(digits)
    out = np.zeros((width, width), object)
    for digit in range(digits):
        sums = np.zeros((width, width), np.int64)
        for column in range(width):
            shared = np.bitwise_count(words[digit, column] & words[:, column:]).sum(axis=2, dtype=np.int64)
            sums[column, column:] = weights @ shared
        out += sums.astype(object) * (1 << digit)
    # (y + low)(z + low') = yz + y low' + z low + low low', summed over the rows.
    low, total = low.astype(object), shifted.sum(axis=0).astype(object)
    return np.triu(out + np.outer(total, low) + np.outer(low, total) + n * np.outer(low, low))


def _scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        rows = whole_numbers(batch.column(0))
        for start in range(0, len(rows), BLOCK):
            block = rows[start : start + BLOCK]
            # A first column of ones adds the number of rows and the plain sums.
            products = cross_products(np.column_stack([np.ones(len(block), np.int64), block]))
            total = products if total is None else total + products
    if total is not None:
        a, b = np.triu_indices(len(total))
        sums = pa.array(map(Decimal, total[a, b]), pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), sums], ["a", "b", "total"])


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know of the vectors that it was learned from.

    ``sums`` and ``n`` are exact.  ``values`` and ``vectors`` (in columns)
    are the leading eigenvalues and eigenvectors of the covariance with
    divisor n, ``trace`` the variance of all dimensions together.
    """

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    trace: float

    def has_spread(self) -> np.ndarray:
        """True for components with more variance than rounding makes."""
        return self.values > len(self.sums) * np.finfo(float).eps * max(self.trace, 0.0)


def learn_whitening(table: DataFrame, vector_column: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """The whitening of all finite vectors of a table; None if it has none."""
    vectors = table.where(finite_vectors(vector_column)).select(vector_column)
    sums = vectors.mapInArrow(_scatter, f"a int, b int, total {EXACT}").groupBy("a", "b").agg(F.sum("total").alias("total"))
    found = {(row.a, row.b): int(row.total) for row in sums.collect()}  # one for each pair of dimensions
    if not found:
        return None
    n, width = found[0, 0], max(b for _, b in found)
    total = [found[0, i] for i in range(1, width + 1)]
    centred = np.zeros((width, width))
    for (a, b), products in found.items():
        if a:
            # Whole numbers until this division, which rounds once.
            centred[a - 1, b - 1] = centred[b - 1, a - 1] = (n * products - total[a - 1] * total[b - 1]) / (n * n)
    values, vectors = np.linalg.eigh(centred)
    return Whitening(n, total, values[::-1][:components], vectors[:, ::-1][:, :components], float(np.trace(centred)))


def _whitener(learned: Whitening):
    n, spread = learned.n, learned.has_spread()
    near = np.array([round(total / n) for total in learned.sums], np.int64)  # whole numbers near the means
    rest = np.array([total - n * int(mean) for total, mean in zip(learned.sums, near)], np.int64)
    square = sum(int(x) ** 2 for x in rest)
    axes = learned.vectors[:, spread] / np.sqrt(learned.values[spread])

    @F.arrow_udf(f"struct<deviation: {EXACT}, whitened: array<double>>")
    def whiten(vectors: pa.Array) -> pa.Array:
        rows = whole_numbers(vectors) - near if len(vectors) else np.zeros((0, len(near)), np.int64)
        reach = int(np.abs(rows).max(initial=0)) + 1
        exact = rows if reach * max(reach, n) * len(near) < 1 << 62 else rows.astype(object)
        # The sum of (n x - S)^2 over the dimensions, multiplied out.
        squares, mixed = (exact * exact).sum(axis=1).astype(object), (exact @ rest.astype(exact.dtype)).astype(object)
        deviation = n * n * squares - 2 * n * mixed + square
        out = np.full((len(rows), len(spread)), np.nan)
        out[:, spread] = (rows - rest / n) @ axes
        flat = pa.array(out.ravel(), from_pandas=True)  # null where a component has no spread
        offsets = pa.array(np.arange(len(rows) + 1) * len(spread), pa.int32())
        whitened = pa.ListArray.from_arrays(offsets, flat)
        return pa.StructArray.from_arrays([pa.array(map(Decimal, deviation), pa.decimal128(38, 0)), whitened], ["deviation", "whitened"])

    return whiten


def whitened_vectors(table: DataFrame, learned: Whitening, vector_column: str = "embedding") -> DataFrame:
    """Add each finite vector's whitened components and its squared distance from the mean.

    ``whitened`` holds the leading components, each with mean 0 and variance
    1 over the vectors learned from; one without spread is null.
    ``deviation`` is the sum over all dimensions of (n x - S)^2, exact.
    Rows without a finite vector go; other columns stay, but columns with
    one of the two names are replaced.
    """
    whiten = _whitener(learned)
    rows = table.where(finite_vectors(vector_column)).drop(*({"deviation", "whitened"} - {vector_column}))
    return rows.withColumn("_white", whiten(vector_column)).select("*", "_white.*").drop("_white")


def identity_error(whitened: DataFrame, learned: Whitening) -> float | None:
    """The largest difference between the whitened components' covariance and the identity."""
    used = np.flatnonzero(learned.has_spread()).tolist()
    pairs = [(a, b) for a in used for b in used if a <= b]
    if not pairs:
        return None
    part = lambda i: F.get("whitened", F.lit(i))
    found = whitened.agg(*[F.covar_pop(part(a), part(b)) for a, b in pairs]).first()
    return max(abs(value - (a == b)) for value, (a, b) in zip(found, pairs))


def whitened_components(table: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each finite vector and leading component.

    Repeated rows and ids count as often as they occur.  ``deviation`` is
    null where it exceeds a long; ``exact_deviation`` always has it.
    """
    table = table.select("vec_id", "embedding")
    schema = (
        "vec_id long, component int, n long, deviation long, whitened double, explained double, "
        f"identity_error double, exact_deviation {EXACT}"
    )
    learned = learn_whitening(table, components=components)
    if learned is None:
        return table.sparkSession.createDataFrame([], schema)
    rows = checkpointed(whitened_vectors(table, learned).drop("embedding"))
    explained = [float(value / learned.trace) if learned.trace > 0 else None for value in learned.values]
    error = identity_error(rows, learned)
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(learned.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(F.array(*[F.lit(x).cast("double") for x in explained]), "place").alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
        F.col("deviation").alias("exact_deviation"),
    )


def whitening_job(spark: SparkSession, root: str) -> DataFrame:
    """The eight leading whitened components of every embedding."""
    return whitened_components(read_table(spark, root, "embeddings"))
