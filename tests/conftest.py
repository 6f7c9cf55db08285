"""Shared fixtures: one local Spark session, the star tables and a DuckDB connection."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from starkpi import load_star


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 star folders (required setting)."""
    return os.environ["TEST_DATA_DIR"]


def star_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="starkpi-test-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("starkpi-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf_dir():
    return star_dir("sf0.01")


@pytest.fixture(scope="session")
def star(spark, sf_dir):
    return load_star(spark, sf_dir)


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def odd_star(spark, odd_dir):
    return load_star(spark, odd_dir)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in ("dim_date", "dim_product", "dim_region", "fact_sales"):
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_for(sf_dir)


@pytest.fixture(scope="session")
def odd_duck(odd_dir):
    return duck_for(odd_dir)
