"""One query per corpus operation, each over a whole stored table: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starkpi.llm import (
    collocations,
    near_duplicates,
    packing,
    piece_encoding,
    pii,
    quality_model,
    quality_rules,
    repeats,
    secret_scan,
    set_join,
    spans,
    url_filter,
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _span_digest(found: DataFrame, column: str, kinds: list[str]) -> DataFrame:
    """Counts per listed kind, a digest of the listed kinds' spans, and all spans as text."""
    listed = spans.of_kinds(F.col(column), kinds)
    return found.select(
        "doc_id",
        *(spans.count_kind(F.col(column), kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(spans.span_text(listed), 256).alias("base_sha256"),
        spans.span_text(F.col(column)).alias("spans"),
        F.array_max(F.transform(column, lambda s: s["score"])).alias("top_score"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document: counts, places, and the highest score."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return _span_digest(pii.find_personal_data(docs).drop("text"), "pii", pii.BASE_KINDS)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    stats = F.col("stats")
    failed = (stats["n_words"] < 10) | (100 * stats["n_repeat_words"] > 20 * stats["n_words"])
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    ratios = ["mean_word_chars", "symbols_per_word", "stop_word_share", "duplicate_line_share"]
    return quality_rules.text_statistics(docs, lang="lang").select(
        "doc_id",
        *(stats[name].alias(name) for name in names),
        failed.alias("base_failed"),
        (~failed & quality_rules.passes(stats)).alias("kept"),
        *(stats[name].alias(name) for name in ratios),
    )


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in every document: counts, places, and the highest score."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return _span_digest(secret_scan.find_secrets(docs).drop("text"), "secrets", secret_scan.BASE_KINDS)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page address."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages).select(
        "page_id", "host", "path", "rule", "verdict", "template", "unwanted_share"
    )


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The labels that models may learn from: two thirds of them, told apart by a checksum of the key."""
    return read_table(spark, folder, "labels").where(~held_out())


def held_out() -> Column:
    """Whether the labels of a document are kept for testing."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document by a model trained on the labels that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    forest = quality_model.fit(docs, training_labels(spark, folder), "quality")
    return quality_model.score(docs, forest).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def byte_vocabulary() -> tuple[str, dict[str, int]]:
    """The byte-level vocabulary of 50,257 tokens in the folder of public tokenizers."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), {"<|endoftext|>": 50256}


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document lies after packing into windows of 2,048 tokens."""
    packed = packing.pack(read_table(spark, folder, "documents"), *byte_vocabulary())
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to; the first of each group is kept."""
    found = near_duplicates.find_near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier passages of 100 bytes, and a digest of the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return repeats.cut_repeats(docs).select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("rest", 256).alias("kept_sha256"),
    )


def varied_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with merge dropout and decoded again: sizes, digests, and whether they agree."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    decoded = piece_encoding.decode_pieces(piece_encoding.encode_pieces(docs, path), path)
    return decoded.select(
        "doc_id",
        "variant",
        (F.length("pieces") / 4).cast("long").alias("n_pieces"),
        F.crc32("pieces").alias("pieces_crc32"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        (F.col("decoded") == F.col("text")).alias("lossless"),
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The pairs and triples of words that belong together most, per language."""
    return collocations.find_collocations(read_table(spark, folder, "documents"))


def similar_text_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their word triples, and the links of each document."""
    return set_join.join_similar(read_table(spark, folder, "documents"))
