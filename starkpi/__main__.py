"""Command line: run one job on a stored star and show or save its result.

    python -m starkpi list
    python -m starkpi monthly_sales /data/star
    python -m starkpi monthly_sales /data/star --out /data/reports/monthly_sales --format csv
    python -m starkpi measures /data/star --by region_name,category --slicers '{"quarter_label": ["Q3"]}'

``measures`` evaluates the four base measures at any grouping under the dashboard's
slicers (quarter_label, category, region_name, customer_segment, sales_channel).
"""

from __future__ import annotations

import argparse
import inspect
import json

from pyspark.sql import SparkSession

from starkpi import jobs
from starkpi.operators.measures import evaluate
from starkpi.star import load_star


def available() -> dict:
    """Every job function taking (spark, star_dir)."""
    out = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "star_dir"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starkpi", description="Run a starkpi job on a stored star.")
    parser.add_argument("job", help="job name, or 'list' to print the job names")
    parser.add_argument("star_dir", nargs="?", help="folder holding the four star tables as Parquet")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--rows", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--by", default="", help="measures: comma-separated grouping attributes")
    parser.add_argument("--slicers", default="{}", help="measures: JSON object of slicer name -> values")
    args = parser.parse_args(argv)
    jobs_by_name = available()
    if args.job == "list":
        print("\n".join(sorted(jobs_by_name) + ["measures"]))
        return
    if (args.job not in jobs_by_name and args.job != "measures") or not args.star_dir:
        parser.error("give a job name from 'list' and a star folder")
    spark = SparkSession.builder.appName(f"starkpi-{args.job}").getOrCreate()
    if args.job == "measures":
        by = [c for c in args.by.split(",") if c]
        df = evaluate(load_star(spark, args.star_dir), by, json.loads(args.slicers))
    else:
        df = jobs_by_name[args.job](spark, args.star_dir)
    if args.out:
        writer = df.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.out)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
