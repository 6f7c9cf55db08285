"""Prepare a document corpus for training: filter, de-duplicate, clean and pack it.

Each stage takes ``(spark, docs, folder)``, with the documents that the stage before it kept, and
returns its result. All but the last return the columns of ``documents``. ``run`` stores the result of
each stage as Parquet in the shared folder and goes on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkpi.llm import near_duplicates, packing, quality_model, queries, repeats, secret_scan
from starkpi.workspace import run_dir


def _sized(docs: DataFrame, like: DataFrame) -> DataFrame:
    """``docs`` with the columns of ``like`` and an up-to-date ``n_chars``."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(like.columns)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model, trained on the labelled ones, does not reject."""
    forest = quality_model.fit(docs, queries.training_labels(spark, folder), "quality")
    whole = docs.select("text", F.struct("*").alias("doc"))
    return quality_model.score(whole, forest).where("score >= 0.5").select("doc.*")


def keep_first_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest ``doc_id``.

    Rows are told apart by a stored number of their own, so repeated rows count as copies, and rows that
    share a ``doc_id`` or lack one are judged by their texts.
    """
    path = run_dir(spark, "numbered_documents")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = near_duplicates.find_near_duplicates(rows.select("row", "doc.text"), key="row")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    firsts = (
        groups.select(F.col("doc_id").alias("row"), "component_id")
        .join(rows.select("row", "doc.doc_id"), "row")
        .groupBy("component_id")
        .agg(F.min_by("row", order).alias("row"))
    )
    return rows.join(firsts, "row", "left_semi").select("doc.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that occurred before; those with nothing left go."""
    return _sized(repeats.remove_repeats(docs).where("text <> ''"), docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a mark in place of every secret."""
    return _sized(secret_scan.redact_secrets(docs), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, cut into windows of one training sequence each."""
    return packing.pack(docs, *queries.byte_vocabulary())


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", keep_first_copies),
    ("repeated passages", drop_repeated_passages),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored ``documents``; returns the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    root = run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        path = f"{root}/{name.replace(' ', '_')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
