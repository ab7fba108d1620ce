"""Lines that a site repeats on many of its pages: menus, notices, licence lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podtrail.workspace import fresh_location

MAX_RATIO = 0.01
MIN_PAGES = 3
# Longer lines hardly recur by chance: the ratio they need falls in proportion to their length.
SHORT_CHARS = 60


def _lines(text: Column) -> Column:
    """Hash and length of each line."""
    return F.transform(F.split(text, "\n"), lambda line: F.struct(F.xxhash64(F.trim(line)).alias("line"), F.length(F.trim(line)).alias("chars")))


def repeated_lines(docs: DataFrame, host: str = "source", text: str = "text", max_ratio: float = MAX_RATIO,
                   min_pages: int = MIN_PAGES) -> DataFrame:
    """(site, lines): hashes of each host's lines found on more than ``max_ratio`` of its pages and ``min_pages`` at least.

    A line of n times SHORT_CHARS needs an n-th of that ratio. The number of such lines
    is bounded by the mean length of a host's pages, whatever its size. Pages with equal texts count as one, so that copies of a
    page do not make its own lines frequent; only hashes of lines are shuffled.
    """
    texts = docs.select(F.col(host).alias("site"), F.xxhash64(text).alias("digest"), F.array_distinct(_lines(F.col(text))).alias("lines"))
    texts = texts.groupBy("site", "digest").agg(F.first("lines").alias("lines"))
    pages = texts.groupBy("site").agg(F.count("*").alias("pages"))
    lines = texts.select("site", F.inline("lines"))
    counts = lines.where(F.col("line") != F.xxhash64(F.lit(""))).groupBy("site", "line").agg(F.count("*").alias("found"), F.max("chars").alias("chars"))
    frequent = counts.where(F.col("found") >= min_pages).alias("l").join(pages.alias("p"), F.expr("l.site <=> p.site"))
    frequent = frequent.where(F.col("found") > max_ratio * F.col("pages") * F.least(F.lit(1.0), SHORT_CHARS / F.col("chars")))
    return frequent.groupBy("l.site").agg(F.sort_array(F.collect_set("line")).alias("lines"))


def without_repeated_lines(docs: DataFrame, host: str = "source", text: str = "text", max_ratio: float = MAX_RATIO,
                           min_pages: int = MIN_PAGES) -> DataFrame:
    """``docs`` without the lines that :func:`repeated_lines` finds on their host; every row stays.

    A page that holds nothing else becomes empty. White space around a line is
    ignored when lines are compared; blank lines stay. Rows without a host form one host.
    Null texts stay null and empty ones empty; other columns are unchanged.
    """
    location = fresh_location(docs.sparkSession, "repeated-lines")
    repeated_lines(docs, host, text, max_ratio, min_pages).write.parquet(location)
    # Read back, so that Spark knows the size before it chooses whether to broadcast.
    sites = docs.sparkSession.read.parquet(location)
    whole = docs[text]
    body = F.array_join(
        F.filter(F.split(whole, "\n"), lambda line: ~F.array_contains(sites["lines"], F.xxhash64(F.trim(line)))), "\n")
    cleaned = F.when(sites["lines"].isNotNull(), body).otherwise(whole)
    joined = docs.join(sites, docs[host].eqNullSafe(sites["site"]), "left")
    return joined.select(*(cleaned.alias(c) if c == text else docs[c] for c in docs.columns))
