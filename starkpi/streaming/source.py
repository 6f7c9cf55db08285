"""The landing stream of sales lines."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starkpi.schema import FACT_SALES


def sales_stream(
    spark: SparkSession, source: str, pattern: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the sales lines in ``source``: a landing folder, or one Parquet file.

    With a folder, ``pattern`` filters the file names that count as landed sales files;
    a single file is streamed from its folder with its own name as the pattern.
    """
    reader = spark.readStream.schema(FACT_SALES)
    if pattern is None:
        files = spark.read.schema(FACT_SALES).parquet(source).inputFiles()
        if len(files) == 1 and files[0].rstrip("/").endswith("/" + posixpath.basename(source.rstrip("/"))):
            source, pattern = posixpath.split(source.rstrip("/"))
    if pattern is not None:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_available(query: StreamingQuery) -> None:
    """Wait until the query has processed everything available, then stop it."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
