"""The command line lists jobs and runs one on a stored star."""

from __future__ import annotations

import os
import tempfile

from starkpi.__main__ import available, main


def test_every_job_is_listed():
    names = available()
    assert "monthly_sales" in names and "kpi_run" in names and len(names) > 100


def test_run_writes_result(spark, sf_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "monthly")
    main(["monthly_sales", sf_dir, "--out", out, "--format", "csv"])
    assert spark.read.option("header", "true").csv(out).count() == 48


def test_measures_with_grouping_and_slicers(spark, sf_dir, star):
    from starkpi.operators.measures import evaluate
    from tests.compare import assert_same_rows, rows_of_spark

    out = os.path.join(tempfile.mkdtemp(prefix="cli-measures-"), "m")
    main(["measures", sf_dir, "--by", "region_name,category", "--slicers", '{"quarter_label": ["Q3"]}', "--out", out])
    expected = evaluate(star, ["region_name", "category"], {"quarter_label": ["Q3"]})
    assert_same_rows(rows_of_spark(spark.read.parquet(out)), rows_of_spark(expected))
