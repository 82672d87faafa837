"""Pairwise correlation of daily open changes among the most traded securities.

Rather than joining every pair of securities on every date, each day becomes
one row holding the changes of all selected securities (a pivot on a fixed,
known list).  Each task then folds its days into co-moment matrices with
numpy (counts, sums, sums of squares and cross products over the days both
securities have a change), and the per-task matrices are summed by a small
aggregate.  The work per day is one outer product; no pair rows are ever
emitted per day.  Values are shifted by each security's mean change before
the products are taken, which keeps the one-pass formula accurate.  The
changes of the chosen securities (one row per security and day) are
written once to the checkpoint folder and read by both passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickfold.operators.daily import COMPLETE_BARS_SQL, DAILY_OHLCV_SQL, complete_bars, daily_ohlcv
from tickfold.operators.series import open_changes
from tickfold.session import checkpointed
from tickfold.sources.tables import read_bars

MOMENT_SCHEMA = T.StructType(
    [
        T.StructField("i", T.IntegerType()),
        T.StructField("j", T.IntegerType()),
        T.StructField("n", T.LongType()),
        T.StructField("sa", T.DoubleType()),
        T.StructField("sb", T.DoubleType()),
        T.StructField("saa", T.DoubleType()),
        T.StructField("sbb", T.DoubleType()),
        T.StructField("sab", T.DoubleType()),
    ]
)


def top_securities_by_volume(bars: DataFrame, top: int) -> list[str]:
    """The ``top`` securities by total volume of complete bars (ties: smaller ISIN)."""
    totals = complete_bars(bars).groupBy("ISIN").agg(F.sum("TradedVolume").alias("v"))
    rows = totals.orderBy(F.col("v").desc(), F.col("ISIN").asc()).limit(top).collect()
    return [r["ISIN"] for r in rows]


def _co_moments(columns: list[str], shifts: np.ndarray):
    k = len(columns)
    iu, ju = np.triu_indices(k, 1)

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros((k, k))
        s = np.zeros((k, k))
        ss = np.zeros((k, k))
        sab = np.zeros((k, k))
        seen = False
        for pdf in batches:
            if pdf.empty:
                continue
            seen = True
            x = pdf[columns].to_numpy(dtype=np.float64) - shifts
            m = (~np.isnan(x)).astype(np.float64)
            y = np.where(m > 0, x, 0.0)
            n += m.T @ m
            s += y.T @ m
            ss += (y * y).T @ m
            sab += y.T @ y
        if not seen:
            return
        yield pd.DataFrame(
            {
                "i": iu.astype(np.int32),
                "j": ju.astype(np.int32),
                "n": n[iu, ju].astype(np.int64),
                "sa": s[iu, ju],
                "sb": s[ju, iu],
                "saa": ss[iu, ju],
                "sbb": ss[ju, iu],
                "sab": sab[iu, ju],
            }
        )

    return fold


def return_correlation(bars: DataFrame, top: int = 50, min_common: int = 20) -> DataFrame:
    """Pearson correlation of open changes for each pair of the ``top`` most traded securities.

    Only pairs with at least ``min_common`` common days with a change are
    returned; the correlation is null when either series is constant.
    """
    spark = bars.sparkSession
    chosen = sorted(top_securities_by_volume(bars, top))
    if len(chosen) < 2:
        return spark.createDataFrame(
            [], "isin_a string, isin_b string, n_common bigint, correlation double"
        )
    changes = checkpointed(
        open_changes(daily_ohlcv(bars.where(F.col("ISIN").isin(chosen)))).where(F.col("change").isNotNull())
    )
    means = {r["ISIN"]: r["m"] for r in changes.groupBy("ISIN").agg(F.avg("change").alias("m")).collect()}
    shifts = np.array([means.get(c, 0.0) for c in chosen], dtype=np.float64)
    cols = [f"c{i}" for i in range(len(chosen))]
    wide = changes.groupBy("Date").pivot("ISIN", chosen).agg(F.first("change"))
    wide = wide.select(*[F.col(f"`{isin}`").alias(c) for isin, c in zip(chosen, cols)])
    partial = wide.mapInPandas(_co_moments(cols, shifts), MOMENT_SCHEMA)
    sums = partial.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab")])
    n = F.col("n").cast("double")
    va = n * F.col("saa") - F.col("sa") * F.col("sa")
    vb = n * F.col("sbb") - F.col("sb") * F.col("sb")
    cov = n * F.col("sab") - F.col("sa") * F.col("sb")
    tiny = 1e-12
    flat = (va <= F.lit(tiny) * n * F.col("saa")) | (vb <= F.lit(tiny) * n * F.col("sbb"))
    names = F.array(*[F.lit(c) for c in chosen])
    return sums.where(F.col("n") >= min_common).select(
        F.element_at(names, F.col("i") + 1).alias("isin_a"),
        F.element_at(names, F.col("j") + 1).alias("isin_b"),
        F.col("n").cast("bigint").alias("n_common"),
        F.when(~flat, cov / F.sqrt(va * vb)).alias("correlation"),
    )


def return_correlation_top50_job(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of open changes for each pair of the 50 most traded securities (20+ common days)."""
    return return_correlation(read_bars(spark, root), 50, 20)


# Reference query (DuckDB) over the view ``bars``.
RETURN_CORRELATION_TOP50_SQL = f"""WITH cb AS ({COMPLETE_BARS_SQL}),
top AS (SELECT ISIN FROM cb GROUP BY ISIN ORDER BY sum(TradedVolume) DESC, ISIN ASC LIMIT 50),
d AS ({DAILY_OHLCV_SQL}),
c AS (SELECT ISIN, Date, (open - lag(open) OVER (PARTITION BY ISIN ORDER BY Date))
             / nullif(lag(open) OVER (PARTITION BY ISIN ORDER BY Date), 0) * 100 AS change
      FROM d WHERE ISIN IN (SELECT ISIN FROM top)),
nn AS (SELECT * FROM c WHERE change IS NOT NULL)
SELECT a.ISIN AS isin_a, b.ISIN AS isin_b, count(*)::BIGINT AS n_common,
       CASE WHEN var_samp(a.change) = 0 OR var_samp(b.change) = 0 THEN NULL ELSE corr(a.change, b.change) END AS correlation
FROM nn a JOIN nn b ON a.Date = b.Date AND a.ISIN < b.ISIN
GROUP BY a.ISIN, b.ISIN HAVING count(*) >= 20
"""
