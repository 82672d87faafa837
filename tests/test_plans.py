"""Physical-plan properties the queries rely on to scale."""

import pytest

from tickfold.operators import daily, files, market, quality, securities


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def static_plans(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_daily_reduction_combines_before_the_shuffle_and_prunes_columns(spark, mid_root, static_plans):
    plan = _plan(daily.daily_ohlcv_job(spark, mid_root))
    partial = plan.index("partial_min_by")
    assert plan.index("Exchange hashpartitioning") < partial
    assert "SecurityDesc" not in plan.split("ReadSchema:")[1]


def test_date_prefixes_reach_the_parquet_scan(spark, mid_root):
    plan = _plan(files.date_pruned_extract_job(spark, mid_root))
    assert "PushedFilters: [Or(" in plan and "StringStartsWith(source_key,2025-03-01)" in plan


def test_key_prefix_reaches_the_parquet_scan(spark, mid_root):
    plan = _plan(files.file_manifest_job(spark, mid_root))
    assert "StringStartsWith(file_key,2025-03)" in plan


def test_top_ten_per_day_is_limited_before_the_shuffle(spark, mid_root, static_plans):
    plan = _plan(market.most_traded_daily_job(spark, mid_root))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_quarantine_reads_the_bars_once(spark, mid_root, static_plans):
    plan = _plan(quality.quarantine_outcomes(spark.read.parquet(f"{mid_root}/bars.parquet")))
    assert plan.count("FileScan parquet") == 1


def test_security_master_does_not_sort_the_bars(spark, mid_root, static_plans):
    plan = _plan(securities.security_master_latest_job(spark, mid_root))
    assert "Sort" not in plan.split("Exchange")[-1]
