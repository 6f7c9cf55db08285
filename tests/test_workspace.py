"""Job folders live under the session's shared checkpoint folder."""

from __future__ import annotations

from starkpi.workspace import LAYOUT, job_dir, shared_root, slug


def test_root_comes_from_the_session(spark):
    root = shared_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert spark.sparkContext.getCheckpointDir() is not None


def test_job_folders_are_stable_and_separate(spark):
    a = job_dir(spark, "kpi_run", "/data/star one")
    assert a == job_dir(spark, "kpi_run", "/data/star one")
    assert a != job_dir(spark, "kpi_run", "/data/star two")
    assert a.startswith(shared_root(spark)) and LAYOUT in a


def test_slug_is_folder_safe():
    assert slug("/data/star one/") == "data_star_one"
