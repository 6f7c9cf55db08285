"""The first stages of the corpus pipeline on small made-up rows."""

from __future__ import annotations

import corpus_pipeline


def test_one_row_of_each_group_stays(spark, sf_dir):
    # Made-up texts: a repeated row, a copy under another key, one key with two texts, rows without a key or text.
    text = " ".join(f"word{i}" for i in range(60))
    other = " ".join(f"term{i}" for i in range(60))
    rows = [(5, text, "a"), (5, text, "a"), (3, text + " more", "b"), (5, other, "c"), (None, other + " x", "d"), (None, "alone here", "e"), (7, None, "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    kept = corpus_pipeline.keep_first_copies(spark, docs, sf_dir)
    assert kept.columns == docs.columns
    assert sorted(r.row for r in kept.collect()) == ["b", "c", "e", "f"]
    assert corpus_pipeline.keep_first_copies(spark, docs.limit(0), sf_dir).count() == 0


def test_quality_stage_keeps_clashing_columns(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").selectExpr("*", "'x' AS score")
    kept = corpus_pipeline.keep_good(spark, docs, sf_dir)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
