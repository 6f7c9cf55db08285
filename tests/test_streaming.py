"""Streaming jobs: results equal the batch answer across restarts and repeated files."""

from __future__ import annotations

import os
import tempfile

import pytest

from starkpi.plans.current import LATEST_SQL
from starkpi.streaming import jobs as sj
from starkpi.streaming.jobs import (
    STREAM_ARRIVAL_HOURLY_SQL as HOURLY_SQL,
    STREAM_DAILY_REVENUE_CUTOFF_SQL as DAILY_SQL,
    STREAM_DEDUPE_SALES_SQL as DISTINCT_SQL,
    STREAM_MONTHLY_KPIS_SQL as MONTHLY_SQL,
    STREAM_QUARANTINE_BAD_ROWS_SQL as QUARANTINE_SQL,
)
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark

@pytest.fixture(scope="module")
def landing(duck):
    """Three landing files split by load time, and a fourth repeating rows of the first."""
    folder = tempfile.mkdtemp(prefix="landing-")
    cuts = duck.execute(
        "SELECT quantile_disc(loaded_at, 0.33), quantile_disc(loaded_at, 0.66) FROM fact_sales"
    ).fetchall()[0]
    parts = [
        f"loaded_at < '{cuts[0]}'",
        f"loaded_at >= '{cuts[0]}' AND loaded_at < '{cuts[1]}'",
        f"loaded_at >= '{cuts[1]}'",
    ]
    for i, cond in enumerate(parts, start=1):
        path = os.path.join(folder, f"sales-{i}.parquet.pending")
        duck.execute(f"COPY (SELECT * FROM fact_sales WHERE {cond}) TO '{path}' (FORMAT parquet)")
    path = os.path.join(folder, "sales-4.parquet.pending")
    duck.execute(f"COPY (SELECT * FROM fact_sales WHERE {parts[0]} LIMIT 500) TO '{path}' (FORMAT parquet)")
    return folder


def _land(folder, *numbers):
    for n in numbers:
        pending = os.path.join(folder, f"sales-{n}.parquet.pending")
        if os.path.exists(pending):
            os.rename(pending, os.path.join(folder, f"sales-{n}.parquet"))


def _expected(duck, sql, landing):
    files = os.path.join(landing, "sales-*.parquet")
    duck.execute(f"CREATE OR REPLACE TEMP VIEW landed AS SELECT * FROM read_parquet('{files}')")
    return rows_of_duck(duck, sql.replace("fact_sales", "landed"))


def test_streaming_jobs_after_restart(spark, star, duck, landing):
    root = tempfile.mkdtemp(prefix="stream-")
    opts = {"pattern": "*.parquet", "max_files_per_trigger": 1}
    dims = {"dim_date": star.dim_date, "dim_product": star.dim_product, "dim_region": star.dim_region}
    runs = {
        "monthly": lambda: sj.stream_monthly_kpis(spark, landing, star.dim_date, f"{root}/m", **opts),
        "daily": lambda: sj.stream_daily_revenue_cutoff(spark, landing, star.dim_date, f"{root}/d", **opts),
        "dedupe": lambda: sj.stream_dedupe_sales(spark, landing, f"{root}/x", **opts),
        "upsert": lambda: sj.stream_upsert_latest(spark, landing, f"{root}/u", **opts),
        "hourly": lambda: sj.stream_arrival_hourly(spark, landing, f"{root}/h", **opts),
        "quarantine": lambda: sj.stream_quarantine_bad_rows(spark, landing, dims, f"{root}/q", **opts),
    }
    _land(landing, 1, 2)
    for fn in runs.values():
        fn().count()
    _land(landing, 3, 4)
    results = {name: fn() for name, fn in runs.items()}
    assert_same_rows(rows_of_spark(results["monthly"]), _expected(duck, MONTHLY_SQL, landing))
    assert_same_rows(rows_of_spark(results["daily"]), _expected(duck, DAILY_SQL, landing))
    assert_same_rows(rows_of_spark(results["dedupe"]), _expected(duck, DISTINCT_SQL, landing))
    assert_same_rows(rows_of_spark(results["upsert"]), _expected(duck, LATEST_SQL, landing))
    assert_same_rows(rows_of_spark(results["hourly"]), _expected(duck, HOURLY_SQL, landing))
    assert_same_rows(rows_of_spark(results["quarantine"]), _expected(duck, QUARANTINE_SQL, landing))
    clean = sj.clean_rows(spark, f"{root}/q").count()
    total = _expected(duck, "SELECT COUNT(*) FROM fact_sales", landing)[0][0]
    assert clean + results["quarantine"].count() == total
