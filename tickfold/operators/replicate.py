"""Turning counted rows back into repeated rows without a hot task.

Exact-duplicate handling reduces lines to (line, copies) with a map-side
partial aggregate, which keeps even a line repeated billions of times cheap.
When such counts must become rows again, a single ``explode`` would make one
task emit every copy of a hot line.  Counts above ``chunk`` are therefore
cut into chunks first and the chunks spread over the cluster before they
are expanded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CHUNK = 100_000


def replicate_rows(df: DataFrame, count_col: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Each row repeated ``count_col`` times (rows with a count below 1 vanish).

    The count column is dropped from the result.
    """
    cols = [c for c in df.columns if c != count_col]
    n = F.col(count_col)
    small = df.where((n >= 1) & (n <= chunk)).select(*cols, F.explode(F.sequence(F.lit(1), n.cast("int"))).alias("_i"))
    big = (
        df.where(n > chunk)
        .withColumn("_part", F.explode(F.sequence(F.lit(0), ((n - 1) / chunk).cast("int"))))
        .withColumn("_k", F.least(F.lit(chunk).cast("long"), n - F.col("_part") * chunk))
        .repartition(F.col("_part"), F.xxhash64(*[F.col(c) for c in cols]))
        .select(*cols, F.explode(F.sequence(F.lit(1), F.col("_k").cast("int"))).alias("_i"))
    )
    return small.unionByName(big).drop("_i")
