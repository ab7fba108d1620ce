"""Quality rules whose cutoffs are certified on labelled documents.

Each rule compares a rate of a text with a cutoff. Cutoffs are tried from the
laxest to the strictest. One is accepted if an exact binomial test shows, on
the labelled good documents of a stratum, that fewer than the allowed share of
good documents exceed it; the first failure ends the sequence, so trying many
cutoffs costs no certainty. The error level is divided among all rules and
strata (Bonferroni). Where labels are too few to prove anything the rule
rejects nothing.
"""

from __future__ import annotations

from itertools import count
from collections import defaultdict
from math import exp, lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podtrail.workspace import materialized

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\r\x0b\x0c"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capital_words")
# The rate that each rule limits.
RULES = {
    "symbols": "n_symbols / nullif(n_words, 0)",
    "capitals": "n_capital_words / nullif(n_words, 0)",
    "repeats": "n_repeat_words / nullif(n_words, 0)",
    "copied_lines": "10 * n_dup_lines / nullif(n_words, 0)",
}
CUTOFFS = (2.0, 1.4, 1.0, 0.7, 0.5, 0.35, 0.25, 0.18, 0.12, 0.09, 0.06, 0.04, 0.03, 0.02, 0.01)
MAX_FALSE_REJECTION = 0.05
ERROR_LEVEL = 0.05


def repeated_words(words: list) -> int:
    """Words inside a window of three that the text holds twice or more, first occurrences included."""
    if len(words) < 4:
        return 0
    number: dict = defaultdict(count().__next__)
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    _, pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)
    _, windows, found = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
    again = found[windows] > 1
    inside = np.zeros(len(words), bool)
    for k in range(3):
        inside[k : len(words) - 2 + k] |= again
    return int(inside.sum())


def text_counts(text: str) -> tuple[int, ...]:
    """The values of COUNTS for one text. Words are runs without ASCII white space."""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        sum(map(bytes.isupper, words)),
    )


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in COUNTS]))
def counted(texts: pa.Array) -> pa.Array:
    """COUNTS of each whole text as a struct; a null text counts as empty."""
    rows = np.array([text_counts(t.as_py() or "") for t in texts], np.int64).reshape(-1, len(COUNTS))
    return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in rows.T], COUNTS)


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p), exactly."""
    terms = (lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1) + i * log(p) + (n - i) * log(1 - p) for i in range(k + 1))
    return min(1.0, sum(map(exp, terms)))


def certified_cutoff(exceeding: list[int], good: int, max_share: float, level: float) -> float | None:
    """The strictest cutoff that at most ``max_share`` of good documents exceed, at error ``level``; None if none is proven.

    ``exceeding`` counts the good documents above each of CUTOFFS.
    """
    accepted = None
    for cutoff, above in zip(CUTOFFS, exceeding):
        if above >= max_share * good or binomial_tail(above, good, max_share) > level:
            break
        accepted = cutoff
    return accepted


def _base_failed() -> Column:
    return F.expr(f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words")


def cutoffs(counts: DataFrame, labels: DataFrame, max_false_rejection: float = MAX_FALSE_REJECTION,
            level: float = ERROR_LEVEL) -> dict:
    """{stratum: {rule: cutoff}} from labelled good documents that pass the base rules.

    ``counts`` has id, stratum and COUNTS, ``labels`` id and quality. Only one
    row of sums for each stratum reaches the driver.
    """
    good = labels.where("quality = 1").select("id").distinct()
    above = [F.count_if(F.expr(rate) > cutoff).alias(f"{rule}_{k}") for rule, rate in RULES.items() for k, cutoff in enumerate(CUTOFFS)]
    rows = counts.where(~_base_failed()).join(good, "id", "left_semi").groupBy("stratum").agg(F.count("*").alias("good"), *above).collect()
    share, level = max_false_rejection / len(RULES), level / max(1, len(RULES) * len(rows))
    return {row["stratum"]: {rule: certified_cutoff([row[f"{rule}_{k}"] for k in range(len(CUTOFFS))], row["good"], share, level)
                             for rule in RULES} for row in rows}


def judged(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", stratum: str = "lang",
           max_false_rejection: float = MAX_FALSE_REJECTION, level: float = ERROR_LEVEL) -> DataFrame:
    """(id, COUNTS, base_failed, kept) for every row of ``docs``.

    ``labels`` has ``id`` and quality (1: good). With probability 1 - ``level``
    the certified rules reject at most ``max_false_rejection`` of the good
    documents in every stratum. Null and empty texts fail the base rules. Rows
    without a stratum form one. Repeated rows are judged alike; rows without
    an id count for no label.
    """
    counts = materialized(docs.select(F.col(id).alias("id"), F.col(stratum).alias("stratum"), counted(F.col(text)).alias("counts"))
                          .select("id", "stratum", "counts.*"))
    found = cutoffs(counts, labels.select(F.col(id).alias("id"), "quality"), max_false_rejection, level)
    fields = ", ".join(f"{rule} double" for rule in RULES)
    limits = docs.sparkSession.createDataFrame(
        [(name, *(by_rule[rule] for rule in RULES)) for name, by_rule in found.items()], f"name {docs.schema[stratum].dataType.simpleString()}, {fields}")
    rejected = F.coalesce(F.expr(" OR ".join(f"coalesce({rate} > {rule}, false)" for rule, rate in RULES.items())), F.lit(False))
    failed = _base_failed()
    return counts.join(limits, F.expr("stratum <=> name"), "left").select(
        F.col("id").alias(id), *COUNTS, failed.alias("base_failed"), F.when(failed, False).otherwise(~rejected).alias("kept"))
