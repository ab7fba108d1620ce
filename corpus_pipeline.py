"""A training corpus from raw documents, stage by stage.

Each stage takes all documents that the one before it kept, and what it
decides takes effect: documents leave or texts change. Stages are written as
Parquet and read again, so executors lost in one stage repeat no work of the others.
Null and empty texts, and rows without an id, pass through like other documents unless a stage rejects or groups them; of
repeated rows one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podtrail.llm import bpe, catalog, decontaminate, simhash, site_lines, weak_labels
from podtrail.workspace import fresh_location


def fit_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the weakly supervised classifier does not reject as junk or abuse."""
    judged = weak_labels.scored(docs, catalog.table(spark, sf_dir, "labels"))
    return judged.where(~F.col("rejection.rejected")).select(*docs.columns)


def without_site_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats on many pages; ``n_chars`` follows the text."""
    return site_lines.without_repeated_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontaminate.leaks(docs, catalog.table(spark, sf_dir, "benchmark")).select(F.col("doc_id").alias("leaked"))
    return docs.join(found, docs["doc_id"] == found["leaked"], "left_anti")


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    converted = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), bpe.round_trip(F.col("text"), catalog.tokenizer_path()).alias("both"))
    return converted.select("doc_id", "both.ids", F.size("both.ids").alias("n_tokens"), (F.col("both.text") == F.col("text")).alias("decodes"))


STAGES = [
    ("quality classifier", fit_documents),
    ("line dedup", without_site_lines),
    ("SimHash near-dedup", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("BPE encoding and decoding", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokens of all documents under ``sf_dir`` that pass every stage."""
    docs = catalog.table(spark, sf_dir, "documents")
    folder = fresh_location(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
