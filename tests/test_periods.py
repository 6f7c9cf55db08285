"""Period comparisons against their reference SQL."""

from __future__ import annotations

import pytest

from starkpi.plans import periods
from starkpi.operators.measures import evaluate
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.test_plans import plan_text


@pytest.mark.parametrize("name", ["measures_by_grain", "month_close_restatement"])
def test_reports(star, duck, odd_star, odd_duck, name):
    sql = getattr(periods, f"{name.upper()}_SQL")
    for data, con in ((star, duck), (odd_star, odd_duck)):
        assert_same_rows(rows_of_spark(getattr(periods, name)(data)), rows_of_duck(con, sql))


def test_drivers_add_up(star, duck, odd_star, odd_duck):
    for data, con in ((star, duck), (odd_star, odd_duck)):
        found = sorted(rows_of_spark(periods.revenue_change_drivers(data)))
        expected = sorted(rows_of_duck(con, periods.REVENUE_CHANGE_DRIVERS_SQL))
        assert [r[:4] for r in found] == [r[:4] for r in expected]
        for got, want in zip(found, expected, strict=True):
            assert got[4:] == pytest.approx(want[4:], abs=0.011)
            assert sum(got[4:]) == pytest.approx(float(got[3]), abs=0.001)


def test_grains_follow_slicers_and_groups(star):
    slicers = {"quarter_label": ["Q2"], "sales_channel": ["Online"]}
    found = periods.measures_by_grain(star, slicers, ["region_name"]).where("grain = 'year' AND total_orders > 0")
    expected = evaluate(star, ["region_name", "year"], slicers)
    names = ["region_name", "year", "total_revenue", "total_orders", "total_units", "avg_order_value"]
    assert_same_rows(rows_of_spark(found.select(names)), rows_of_spark(expected.where("year IS NOT NULL").select(names)))


def test_grains_do_not_repeat_orders(star):
    plan = plan_text(periods.measures_by_grain(star))
    expanded = [part for part in plan.split("\n\n") if ") Expand" in part]
    assert expanded and not any("order_id" in part for part in expanded)
