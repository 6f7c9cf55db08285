"""Load days, hours and CSV timestamps do not depend on the session time zone."""

from __future__ import annotations

import tempfile

import pytest

from starkpi.plans import analysis
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark


@pytest.fixture
def pacific(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_load_day_reports_in_another_zone(pacific, odd_star, odd_duck):
    assert_same_rows(rows_of_spark(analysis.late_arrival_report(odd_star)), rows_of_duck(odd_duck, analysis.LATE_ARRIVAL_REPORT_SQL))
    assert_same_rows(
        rows_of_spark(analysis.duplicate_delivery_report(odd_star)), rows_of_duck(odd_duck, analysis.DUPLICATE_DELIVERY_REPORT_SQL)
    )
