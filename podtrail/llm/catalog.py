"""Every corpus operator over a folder of tables: ``function(spark, base)`` with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podtrail.llm import (
    bpe,
    decontaminate,
    packing,
    personal_data,
    quality_rules,
    simhash,
    site_lines,
    source_divergence,
    target_sampling,
    token_files,
    weak_labels,
    wrappers,
)
from podtrail.sources.tables import read_table, table_path
from podtrail.workspace import fresh_location

END_OF_DOCUMENT = 2
END_OF_PACKED_DOCUMENT = 1


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, table_path(base, name))


def tokenizer_path() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id among its near-duplicates."""
    return simhash.near_duplicates(table(spark, base, "documents"))


def documents_without_site_lines(spark: SparkSession, base: str) -> DataFrame:
    """Documents without the lines that their source repeats on over one page in a hundred, long ones on fewer."""
    return site_lines.without_repeated_lines(table(spark, base, "documents")).select("doc_id", "source", "text")


def token_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as counts and digests."""
    converted = table(spark, base, "documents").select("doc_id", bpe.round_trip(F.col("text"), tokenizer_path()).alias("both"))
    return converted.select("doc_id", "both.*").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def token_file_contents(spark: SparkSession, base: str) -> DataFrame:
    """All documents written to token files and read back: offsets, lengths and checksums."""
    folder = fresh_location(spark, "token-files")
    token_files.write_token_files(table(spark, base, "documents"), folder, tokenizer_path(), END_OF_DOCUMENT)
    return token_files.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """The weakly supervised classifier's probability that a document is junk or abuse, and its verdict."""
    scored = weak_labels.scored(table(spark, base, "documents"), table(spark, base, "labels"))
    return scored.select("doc_id", F.round("rejection.probability", 6).alias("rejection_probability"), (~F.col("rejection.rejected")).alias("kept"))


def documents_by_quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Counts of every document and the verdict of rules whose cutoffs are certified on the labelled documents."""
    judged = quality_rules.judged(table(spark, base, "documents"), table(spark, base, "labels"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *[c for c in judged.columns if c not in first])


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Which documents hold which benchmark items, copied or paraphrased."""
    return decontaminate.leaks(table(spark, base, "documents"), table(spark, base, "benchmark"))


def page_articles(spark: SparkSession, base: str) -> DataFrame:
    """The article text of every web page, without its site's frame."""
    return wrappers.extracted(table(spark, base, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the pattern matches, and all spans."""
    found = table(spark, base, "documents").select("doc_id", personal_data.personal_spans(F.col("text")).alias("all"))
    found = found.withColumn("exact", F.filter("all", lambda s: s["exact"]))

    def written(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.expr(f"bigint(size(filter(exact, s -> s.kind = '{kind}'))) AS n_{kind}") for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2(written("exact"), 256).alias("base_sha256"), written("all").alias("spans"))


def documents_like_benchmark(spark: SparkSession, base: str) -> DataFrame:
    """How much each document resembles the benchmark texts, and the quarter of the documents drawn by that."""
    return target_sampling.ranked(table(spark, base, "documents"), table(spark, base, "benchmark"))


def source_vocabulary_audit(spark: SparkSession, base: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that set each one off."""
    return source_divergence.audit(table(spark, base, "documents"))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with checksums of its token ids."""
    pieces = packing.pieces(table(spark, base, "documents"), tokenizer_path(), END_OF_PACKED_DOCUMENT)
    placed = packing.packed(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
