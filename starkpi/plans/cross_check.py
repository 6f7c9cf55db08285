"""Compare the exported KPI tables with the reports that state the same figures."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkpi.operators.joins import sales_model
from starkpi.plans import kpis, reports
from starkpi.schema import REVENUE_SUM
from starkpi.star import Star

ALL = ("total_revenue", "total_orders", "total_units")
# (pair, report, export, group columns, and per measure its column in the report and in the export)
PAIRS = [
    ("month", "monthly_sales", "monthly_kpis", ("year", "month_num"), dict(zip(("revenue", "orders", "units"), zip(ALL, ALL)))),
    ("quarter", "quarterly_growth", "quarterly_performance", ("year", "quarter_label"), {"revenue": ("revenue", "revenue")}),
    (
        "category",
        "category_contribution",
        "category_performance",
        ("category",),
        {"revenue": ("category_revenue", "total_revenue"), "units": ("total_units", "total_units")},
    ),
    (
        "region",
        "region_quarter_sales",
        "regional_performance",
        ("region_name", "quarter_label"),
        dict(zip(("revenue", "orders", "units"), zip(("revenue", "orders_count", "units_sold"), ALL))),
    ),
    ("product", "top_products_by_revenue", "top_products", ("product_name", "category"), dict(zip(("revenue", "orders", "units"), zip(ALL, ALL)))),
]


def _figures(table: DataFrame, pair: str, groups: tuple[str, ...], columns: dict[str, str], side: str) -> DataFrame:
    """One row per group and measure of one table."""
    names = [F.col(c).cast("string") for c in groups] + [F.lit(None).cast("string")]
    values = F.array(*(F.struct(F.lit(m).alias("measure"), F.col(c).cast(REVENUE_SUM).alias("value")) for m, c in columns.items()))
    return table.select(
        F.lit(pair).alias("pair"), names[0].alias("group_1"), names[1].alias("group_2"), F.lit(side).alias("side"), F.inline(values)
    )


def disagreements(figures: DataFrame) -> DataFrame:
    """Groups and measures whose two sides differ, or that one side lacks."""
    value = lambda side: F.max(F.when(F.col("side") == side, F.col("value")))
    return (
        figures.groupBy("pair", "group_1", "group_2", "measure")
        .agg(value("report").alias("report_value"), value("export").alias("export_value"), F.count_distinct("side").alias("sides"))
        .where((F.col("sides") < 2) | ~F.col("report_value").eqNullSafe(F.col("export_value")))
        .drop("sides")
    )


def kpi_cross_check(star: Star) -> DataFrame:
    """Every figure on which a report and its exported table disagree; no rows mean full agreement."""
    model = sales_model(star)
    figures = []
    for pair, report, export, groups, measures in PAIRS:
        figures.append(_figures(getattr(reports, report)(star), pair, groups, {m: c[0] for m, c in measures.items()}, "report"))
        figures.append(_figures(getattr(kpis, export)(model), pair, groups, {m: c[1] for m, c in measures.items()}, "export"))
    return disagreements(reduce(DataFrame.unionByName, figures))
