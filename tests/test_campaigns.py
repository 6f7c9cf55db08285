"""Promotion targets, campaign dates, the KPI table kept current, and weighted sample lines."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starkpi.operators.generate import MONTH_WEIGHTS
from starkpi.plans import campaigns, kpi_refresh
from starkpi.plans.generation import weighted_fact_like
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark


@pytest.mark.parametrize(
    "plan, sql",
    [
        (campaigns.regional_promotion_targets, campaigns.REGIONAL_PROMOTION_TARGETS_SQL),
        (campaigns.category_campaign_timing, campaigns.CATEGORY_CAMPAIGN_TIMING_SQL),
    ],
)
def test_campaigns(star, duck, odd_star, odd_duck, plan, sql):
    for data, con in ((star, duck), (odd_star, odd_duck)):
        found = rows_of_spark(plan(data))
        assert found
        assert_same_rows(found, rows_of_duck(con, sql), digits=8)


def test_campaigns_without_sales(star):
    empty = star.replace(fact_sales=star.fact_sales.limit(0))
    assert campaigns.regional_promotion_targets(empty).count() == campaigns.category_campaign_timing(empty).count() == 0


def test_kpi_refresh(star, duck, odd_star, odd_duck, tmp_path):
    for name, data, con, runs in (("plain", star, duck, 1), ("odd", odd_star, odd_duck, 2)):
        expected = rows_of_duck(con, kpi_refresh.INCREMENTAL_KPI_REFRESH_SQL)
        for _ in range(runs):
            assert_same_rows(rows_of_spark(kpi_refresh.incremental_kpi_refresh(data, str(tmp_path / name))), expected)


def test_kpi_refresh_goes_on_after_a_stop(odd_star, odd_duck, tmp_path, monkeypatch):
    expected = rows_of_duck(odd_duck, kpi_refresh.INCREMENTAL_KPI_REFRESH_SQL)
    for step in ("merge", "refresh"):
        root, kept = str(tmp_path / step), getattr(kpi_refresh.MonthlyKpis, step)

        def stop(self, number, *rest, kept=kept, **named):
            if number == 3:
                raise RuntimeError("stopped")
            return kept(self, number, *rest, **named)

        with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
            patched.setattr(kpi_refresh.MonthlyKpis, step, stop)
            kpi_refresh.incremental_kpi_refresh(odd_star, root)
        assert_same_rows(rows_of_spark(kpi_refresh.incremental_kpi_refresh(odd_star, root)), expected)


def test_kpi_refresh_leaves_other_months_and_notices_changes(star, tmp_path):
    before = star.replace(fact_sales=star.fact_sales.where("loaded_at < '2024-11-20'"))
    cutoffs = [dt.datetime(2024, 11, 10, tzinfo=dt.timezone.utc)]
    files = lambda: {p: p.stat().st_mtime_ns for p in (tmp_path / "kpis").rglob("*.parquet")}
    kpi_refresh.incremental_kpi_refresh(before.replace(fact_sales=before.fact_sales.where(F.col("loaded_at") < F.lit(cutoffs[0]))), str(tmp_path), [])
    first = files()
    rows = kpi_refresh.incremental_kpi_refresh(before, str(tmp_path), cutoffs).collect()
    assert len(set(first) & set(files())) >= sum(r.last_refresh == 1 for r in rows) > 12
    fewer = before.replace(fact_sales=before.fact_sales.where("region_id = 1"))
    total = sum(r.total_revenue or 0 for r in kpi_refresh.incremental_kpi_refresh(fewer, str(tmp_path), cutoffs).collect())
    current = kpi_refresh.latest(fewer.fact_sales).join(star.dim_date, "date_key")
    assert total == current.agg(F.sum("revenue")).collect()[0][0]


def test_kpi_refresh_keeps_the_stored_lines_of_former_loads(star, duck, tmp_path):
    files = lambda: set(star.spark.read.parquet(str(tmp_path / "lines" / "table")).inputFiles())
    *cutoffs, last = kpi_refresh.CUTOFFS
    kpi_refresh.incremental_kpi_refresh(star.replace(fact_sales=star.fact_sales.where(F.col("loaded_at") < F.lit(last))), str(tmp_path), cutoffs)
    before = files()
    rows = rows_of_spark(kpi_refresh.incremental_kpi_refresh(star, str(tmp_path)))
    assert before < files()
    assert_same_rows(rows, rows_of_duck(duck, kpi_refresh.INCREMENTAL_KPI_REFRESH_SQL))


def test_kpi_refresh_measures_all_loads_in_one_scan(odd_star, odd_duck, tmp_path, monkeypatch):
    calls, coverage = [], kpi_refresh.coverage
    monkeypatch.setattr(kpi_refresh, "coverage", lambda *args: calls.append(args) or coverage(*args))
    rows = rows_of_spark(kpi_refresh.incremental_kpi_refresh(odd_star, str(tmp_path)))
    assert len(calls) == 1
    assert_same_rows(rows, rows_of_duck(odd_duck, kpi_refresh.INCREMENTAL_KPI_REFRESH_SQL))


def test_weighted_lines_follow_the_star(star):
    drawn = weighted_fact_like(star)
    rows = drawn.join(star.dim_date.select("date_key", "month_num"), "date_key").select("sales_id", "product_id", "region_id", "month_num", "date_redrawn", "date_key").collect()
    n = star.fact_sales.count()
    assert len({r.sales_id for r in rows}) == len(rows) == n == drawn.count()
    near = lambda found, p: abs(found - n * p) <= 6 * math.sqrt(n * p) + 6
    one_price = {r[0] for r in star.dim_product.groupBy("product_id").agg(F.count_distinct("unit_price").alias("k")).where("k = 1").collect()}
    for key, known in (("product_id", one_price), ("region_id", {r[0] for r in star.dim_region.select("region_id").collect()})):
        counts = {r[0]: r[1] for r in star.fact_sales.groupBy(key).count().collect() if r[0] in known}
        found, total = Counter(r[key] for r in rows), sum(counts.values())
        assert set(found) <= set(counts) and all(near(found[k], c / total) for k, c in counts.items())
    days = Counter(r[0] for r in star.dim_date.select("month_num").collect())
    redrawn = Counter(r.month_num for r in rows if r.date_redrawn)
    for month, weight in enumerate(MONTH_WEIGHTS, 1):
        assert near(redrawn[month], days[month] / sum(days.values()) * (1 - weight / 1.25))
    per_day = Counter(r.date_key for r in rows)
    assert all(near(per_day[r[0]], 1 / sum(days.values())) for r in star.dim_date.select("date_key").collect())
