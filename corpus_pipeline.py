"""Turns crawled documents into a tokenized training mix, in stages that each read what the one before has stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitforge.llm import bpe, mixing, near_duplicates, quality_classifier, secret_scan
from pitforge.session import new_run_folder


#: Target weights of the mix. Poor text has gone before, so none is asked for.
WEIGHTS = {"clean": 0.98, "toxic": 0.02}


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    weights = quality_classifier.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = quality_classifier.score(docs, weights, to="_quality_score")
    return scored.where(F.col("_quality_score") >= quality_classifier.THRESHOLD).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return near_duplicates.deduplicated(docs)


def cut_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets by a mark. All documents stay."""
    cleaned = secret_scan.redacted(secret_scan.scan(docs))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.size("secrets") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return cleaned.select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or drops documents so that clean and toxic text reach their target weights."""
    return mixing.resampled(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), WEIGHTS)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    tokenizer = bpe.vocabulary()
    return bpe.decode(bpe.encode(docs, tokenizer), tokenizer)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicates", keep_one_of_each_group),
    ("secret scan", cut_secrets),
    ("mixing", mix_to_targets),
    ("tokenization", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs all stages over the documents. Each result is stored in the shared folder before the next stage reads it."""
    rows, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, rows, sf_dir).write.parquet(f"{folder}/{number}")
        rows = spark.read.parquet(f"{folder}/{number}")
    return rows
