"""Stock plans, unusual days, prices in force and stored summaries."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from starkpi.operators.measures import evaluate, orders_by_places
from starkpi.operators.prices import with_price_in_force
from starkpi.plans import choices, distinct_days, stock, unusual_days
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.test_plans import plan_text


def test_stock_plan_beats_last_year(star, odd_star):
    for data in (star, odd_star):
        plan = stock.preseason_stock_plan(data)
        rows = {tuple(r)[:4]: tuple(r)[4:] for r in plan.collect()}
        assert len(rows) == plan.count() and all(f >= 0 for f, _ in rows.values())
        cells = {tuple(r)[:3]: r.units for r in stock.quarterly_units(data).collect()}
        last = max(quarter for _, _, quarter in cells)
        place = lambda quarter: (quarter // 4, f"Q{quarter % 4 + 1}")
        pairs = lambda quarter: {(p, r, *place(quarter)) for p, r, q in cells if q < quarter}
        assert set(rows) == pairs(last) | pairs(last + 1)
        back = {key: row for key, row in rows.items() if key[2:] == place(last)}
        assert all(actual == cells.get((p, r, last), 0) for (p, r, _, _), (_, actual) in back.items())
        assert all(row[1] is None for key, row in rows.items() if key not in back)
        sold = sum(actual for _, actual in back.values())
        missed = sum(abs(forecast - actual) for forecast, actual in back.values())
        assert missed <= sum(abs(cells.get((p, r, last - 4), 0) - actual) for (p, r, _, _), (_, actual) in back.items())
        assert abs(sum(forecast for forecast, _ in back.values()) - sold) <= 0.3 * sold


def test_stock_plan_uses_only_the_past(star):
    quarter = lambda rows: {tuple(r)[:2]: r.forecast_units for r in rows.where("actual_units IS NOT NULL").collect()}
    doubled = star.fact_sales.withColumn("quantity", F.when(F.col("date_key") >= 20241001, F.col("quantity") * 9).otherwise(F.col("quantity")))
    assert quarter(stock.preseason_stock_plan(star)) == pytest.approx(quarter(stock.preseason_stock_plan(star.replace(fact_sales=doubled))))


def test_unusual_days(star, duck, odd_star, odd_duck):
    for data, con in ((star, duck), (odd_star, odd_duck)):
        found = rows_of_spark(unusual_days.unusual_sales_days(data))
        assert_same_rows(found, rows_of_duck(con, unusual_days.UNUSUAL_SALES_DAYS_SQL), digits=9)


def test_an_extreme_day_does_not_mark_its_neighbours(star):
    # One made-up order of 50 million on a single day.
    extreme = star.fact_sales.where("region_id = 1 AND date_key = 20230614").limit(1).withColumn("revenue", F.lit(50_000_000).cast("decimal(12,2)"))
    before = {tuple(r)[:2]: r for r in unusual_days.unusual_sales_days(star).collect()}
    after = {tuple(r)[:2]: r for r in unusual_days.unusual_sales_days(star.replace(fact_sales=star.fact_sales.unionByName(extreme))).collect()}
    day = (1, dt.date(2023, 6, 14))
    assert after[day].verdict == "high" and after[day].expected_revenue == before[day].expected_revenue
    changed = [k for k in before if before[k].verdict != after[k].verdict and k != day]
    assert len(changed) <= 3


def test_price_in_force_equals_a_lookup(spark):
    rng = random.Random(8)
    first = dt.date(2023, 1, 1)
    day = lambda: first + dt.timedelta(rng.randrange(500))
    prices = [(rng.choice([1, 2, 3, None]), rng.choice([day(), day(), None]), rng.randrange(1, 99)) for _ in range(60)]
    prices += [(1, prices[0][1], 100), (4, first + dt.timedelta(900), 5)]
    lines = [(i, rng.choice([1, 1, 1, 2, 3, 4, 5, None]), rng.choice([day(), day(), day(), None]), "x") for i in range(800)]
    lines += lines[:5]

    def lookup(product, sold):
        known = [(s, p) for k, s, p in prices if k is not None and k == product and s and sold and s <= sold]
        start, price = max(known, default=(None, None))
        return price, start

    found = with_price_in_force(
        spark.createDataFrame(lines, "sales_id long, product_id long, sale_date date, until string"),
        spark.createDataFrame(prices, "product_id long, start_day date, list_price int"),
    )
    assert_same_rows(rows_of_spark(found), [(*line, *lookup(*line[1:3])) for line in lines])


def test_choices_equal_the_kpi_cards(star, duck, odd_star, odd_duck, tmp_path):
    found = choices.category_quarter_choices(odd_star, str(tmp_path / "odd"))
    assert_same_rows(rows_of_spark(found), rows_of_duck(odd_duck, choices.CATEGORY_QUARTER_CHOICES_SQL))
    selections = [
        {},
        {"quarter_label": ["Q1", "Q3"], "region_name": ["Northgate", "Eastvale"], "sales_channel": ["Online"]},
        {"customer_segment": ["Consumer", "Corporate"]},
        {"customer_segment": ["no such segment"]},
        {"category": [r[0] for r in star.dim_product.select("category").distinct().collect() if r[0]][:5]},
    ]
    cards = choices.kpi_cards_of(*choices.write_order_places(star, str(tmp_path / "plain")), selections)
    rows = {r.selection: tuple(r)[1:] for r in cards.collect()}
    for number, slicers in enumerate(selections):
        assert_same_rows([rows[number]], rows_of_spark(evaluate(star, (), slicers)))


def test_distinct_counts_of_any_days(star, duck, tmp_path):
    sketches = distinct_days.write_daily_sketches(star, str(tmp_path))
    days = ["2021-01-01 2024-12-31", "2022-02-27 2022-05-02", "2023-07-01 2023-07-31", "2024-03-05 2024-03-05", "2030-01-01 2030-01-02"]
    periods = sketches.sparkSession.createDataFrame([tuple(map(dt.date.fromisoformat, d.split())) for d in days], "first_day date, last_day date")
    for first, last, orders, products in distinct_days.distinct_in_periods(sketches, periods).collect():
        exact = duck.execute(
            "SELECT COUNT(DISTINCT order_id), COUNT(DISTINCT product_id) FROM fact_sales JOIN dim_date USING (date_key) WHERE full_date BETWEEN ? AND ?",
            [first, last],
        ).fetchone()
        assert all(abs(a - e) <= max(1, 0.05 * e) for a, e in zip((orders, products), exact, strict=True))


def test_order_sets_are_collected_after_dealing_out_orders(star):
    plan = plan_text(orders_by_places(star.fact_sales, F.struct("region_id")))
    steps = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert steps.index("Exchange") < steps.index("ObjectHashAggregate")
