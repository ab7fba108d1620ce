"""Documents drawn by how much they resemble a collection of target texts.

Words and runs of words fall into hashed buckets. A bucket's gain tells how much
more frequent it is in the target than in the corpus, and a document's weight is
the mean gain of its features. Each weight gets noise that depends on the document's
id alone; taking the highest sums then draws documents without replacement, the
likelier the better they match, and draws the same ones in every run.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from podtrail.operators.ordered import running
from podtrail.workspace import fresh_location, materialized

# Words are runs of digits, lower-case letters and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BETWEEN_WORDS = re.compile(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
SLICE_CHARS = 1 << 20

BUCKETS = 10_000
LONGEST_RUN = 2
MIN_WORDS = 20
PERCENT = 25
SEED = 7


@lru_cache(maxsize=1)
def _splitter() -> Split:
    return Split(Regex(WORD), "removed", invert=True)


def words(text: str) -> list[tuple[int, int]]:
    """Where each word of a text in lower case starts and ends, in slices that bound the memory of very long texts."""
    found, at = [], 0
    while at < len(text):
        gap = _BETWEEN_WORDS.search(text, at + SLICE_CHARS)
        to = gap.start() if gap else len(text)
        found += [(at + start, at + end) for _, (start, end) in _splitter().pre_tokenize_str(text[at:to])]
        at = to
    return found


def feature_buckets(text: str, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """The number of words in a text, and the bucket of every run of 1 to ``longest`` words.

    Only the letters A to Z are lower-cased. A run's words are joined by one space, so its checksum
    goes on from that of the run without its last word.
    """
    lower = text.encode().lower().decode()
    spaced = [b" " + lower[start:end].encode() for start, end in words(lower)]
    sums = [crc32(word[1:]) for word in spaced]
    found = [sums]
    for more in range(1, longest):
        sums = list(map(crc32, spaced[more:], sums))
        found.append(sums)
    return len(spaced), np.concatenate([np.array(s, np.int64) for s in found]) % buckets


def _featured(texts: DataFrame, longest: int, buckets: int) -> DataFrame:
    """(id, n_words, features) of every row of ``texts`` (id, text); features are 32-bit bucket numbers, or 16-bit ones if these suffice."""
    width = _width(buckets)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [feature_buckets(text.as_py() or "", longest, buckets) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for n, _ in rows], pa.int64()), pa.array([f.astype(width).tobytes() for _, f in rows], pa.binary())],
                ["id", "n_words", "features"])

    return texts.mapInArrow(read, "id long, n_words long, features binary")


def _width(buckets: int) -> str:
    return "<u2" if buckets <= 1 << 16 else "<u4"


def _histogram(featured: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall into each bucket; every task sends one count for each at most."""
    width = _width(buckets)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for features in batch.column(0):
                total += np.bincount(np.frombuffer(features.as_buffer(), width), minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    counted = featured.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = np.zeros(buckets, np.int64)
    for row in counted.collect():
        found[row["bucket"]] = row["n"]
    return found


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much more frequent each bucket is in the target, one added to every count."""
    both, n = (float(corpus.sum() + len(corpus)), float(target.sum() + len(target))), len(corpus)
    return np.array([math.floor(1000 * math.log((target[b] + 1.0) * both[0] / ((corpus[b] + 1.0) * both[1]))) for b in range(n)], np.int64)


def _noise(id: Column, seed: int) -> Column:
    """Gumbel noise times 1000, from the first 32 bits of a digest of seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def ranked(docs: DataFrame, target: DataFrame, id: str = "doc_id", text: str = "text", percent: int = PERCENT, min_words: int = MIN_WORDS,
           longest: int = LONGEST_RUN, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """(id, n_features, weight, score, rank) of every row of ``docs``; the drawn ones have a rank, from 1 on.

    ``percent`` of the documents with ``min_words`` words or more are drawn, rounded down: the highest
    scores, and the smaller ids among equal ones. Null and empty texts have no features, weight 0, and are never drawn
    unless ``min_words`` is 0. Repeated rows are documents of their own; they get equal scores and ranks that follow one another.
    Rows without an id share one noise value. Both tables may be empty; ``target`` needs the text column only.
    Words are read once: their bucket numbers are kept in a table under the checkpoint folder.
    """
    location = fresh_location(docs.sparkSession, "features")
    _featured(docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")), longest, buckets).write.parquet(location)
    featured = docs.sparkSession.read.parquet(location)
    wanted = _featured(target.select(F.lit(None).cast("long").alias("id"), F.col(text).alias("text")), longest, buckets)
    gain, width = gains(_histogram(featured, buckets), _histogram(wanted, buckets)), _width(buckets)

    @F.arrow_udf("long")
    def weight(features: pa.Array) -> pa.Array:
        found = (np.frombuffer(f.as_buffer(), width) for f in features)
        return pa.array([int(gain[f].sum()) // len(f) if len(f) else 0 for f in found], pa.int64())

    n_features = F.octet_length("features").cast("long") / np.dtype(width).itemsize
    weighed = featured.select("id", "n_words", n_features.cast("long").alias("n_features"), weight(F.col("features")).alias("weight"))
    scored = materialized(weighed.withColumn("score", F.col("weight") + _noise(F.col("id"), seed)))
    eligible = F.col("n_words") >= min_words
    drawn = percent * scored.where(eligible).count() // 100
    # The noise spreads the scores: one in 2,700 documents at most shares a score, so no task gets many.
    order = [F.desc("score"), F.asc("id")]
    placed = running(scored, [], order, -F.col("score"), F.when(eligible, 1), "sum", "upto", "place")
    return placed.select(F.col("id").alias(id), "n_features", "weight", "score",
                         F.when(eligible & (F.col("place") <= drawn), F.col("place")).cast("long").alias("rank"))


def drawn(docs: DataFrame, target: DataFrame, id: str = "doc_id", text: str = "text", **settings: int) -> DataFrame:
    """The rows of ``docs`` that :func:`ranked` draws, with all their columns; ids must be unique."""
    chosen = ranked(docs, target, id, text, **settings).where("rank IS NOT NULL").select(F.col(id).alias("_drawn"))
    return docs.join(chosen, docs[id] == chosen["_drawn"], "left_semi")
