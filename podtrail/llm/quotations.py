"""Conversations rebuilt from what messages quote.

A reply repeats what it answers behind ``>`` signs, deeper levels repeating
older messages. The sentences quoted at the shallowest level are normalised,
hashed and joined to the latest earlier message that said them; most votes
decide the parent. Following parents upwards in doubling steps gives every
message its thread and place in the order of replies, and the quotes can go.
"""

from __future__ import annotations

import re

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podtrail.operators.ordered import running
from podtrail.workspace import materialized

TURNS_PER_BUCKET = 1000
_LEVEL = re.compile(r"[ \t]*((?:>[ \t]?)+)")
# The line that mail programs put above a quote, in four languages.
_ATTRIBUTION = re.compile(r"[ \t]*(?:On|Am|Le|El)\b[^\n]*\b(?:wrote|schrieb|a écrit|escribió)\b[^\n]*:[ \t]*", re.I)
_SENTENCE = re.compile(r"[.!?]+\s+")
_PARSED = "own string, said array<long>, quoted array<long>"


def levels(text: str) -> list[tuple[int, str]]:
    """(quote level, text) of each line; level 0 is the author's own. Lines that announce a quote are left out."""
    lines = text.split("\n")
    marks = [_LEVEL.match(line) for line in lines]
    return [(mark[1].count(">") if mark else 0, line[mark.end() :] if mark else line)
            for k, (line, mark) in enumerate(zip(lines, marks))
            if mark or not (k + 1 < len(lines) and marks[k + 1] and _ATTRIBUTION.fullmatch(line))]


def sentences(lines: list[str]) -> list[int]:
    """Hashes of the sentences in lines that may have been wrapped anew; case, punctuation and white space do not count."""
    found = (re.sub(r"[\W_]+", "", s.casefold()) for s in _SENTENCE.split(" ".join(lines)))
    return sorted({xxhash.xxh64_intdigest(s.encode()) - (1 << 63) for s in found if s})


def parsed(text: Column) -> Column:
    """A message's own text, and the hashes of what it says and of what it quotes first."""

    @F.arrow_udf(_PARSED)
    def parse(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            lines = levels(value.as_py() or "")
            first = min((level for level, _ in lines if level), default=0)
            own = [line for level, line in lines if not level]
            rows.append({"own": "\n".join(own).strip("\n"), "said": sentences(own), "quoted": sentences([t for level, t in lines if level == first]) if first else []})
        hashes = pa.list_(pa.int64())
        return pa.array(rows, pa.struct([("own", pa.string()), ("said", hashes), ("quoted", hashes)]))

    return parse(text)


def conversations(messages: DataFrame, scope: str = "conv_id", turn: str = "turn", text: str = "text") -> DataFrame:
    """``messages`` without quotes and with ``parent``, ``thread`` and ``place`` for every row.

    ``scope`` bounds where quotes are looked up, such as a mailing list, and
    ``turn`` (an integer) orders messages in it. ``parent`` is the turn that a message
    answers, null if it quotes nothing known; ``thread`` is the turn that began
    the exchange, and ``place`` counts the replies since. A sentence said more
    than once is credited to its latest use before the quote. Rows with one
    scope and turn share their links; without a turn a row links to nothing.
    Null texts become empty. Columns of the three names are replaced.
    """
    read = messages.select(F.col(scope).alias("scope"), F.col(turn).cast("long").alias("turn"), parsed(F.col(text)).alias("m")).select("scope", "turn", "m.said", "m.quoted")
    read = materialized(read.where("turn IS NOT NULL"))
    said = read.select("scope", "turn", F.explode("said").alias("hash"), F.lit(1).alias("asks"))
    asked = read.select("scope", "turn", F.explode("quoted").alias("hash"), F.lit(0).alias("asks"))
    sentences_said = said.union(asked).distinct()
    # Within a turn the question comes first, so no message answers itself.
    traced = running(sentences_said, ["scope", "hash"], ["turn", "asks"], F.floor(F.col("turn") / TURNS_PER_BUCKET),
                     F.when(F.col("asks") == 1, F.col("turn")), "max", "before", "source")
    votes = traced.where("asks = 0 AND source IS NOT NULL").groupBy("scope", "turn", "source").count()
    parents = votes.groupBy("scope", "turn").agg(F.max(F.struct("count", "source"))["source"].alias("parent"))
    turns = read.select("scope", "turn").distinct().alias("t").join(parents.alias("p"), F.expr("t.scope <=> p.scope AND t.turn = p.turn"), "left")
    steps = materialized(turns.select("t.scope", "t.turn", "parent", F.coalesce("parent", "t.turn").alias("top"), F.when(F.col("parent").isNull(), 0).otherwise(1).alias("place")))
    reached = None
    while reached != (now := steps.agg(F.sum("place")).first()[0]):
        reached = now
        onward = steps.select("scope", "turn", "top", "place").alias("b")
        joined = steps.alias("a").join(onward, F.expr("a.scope <=> b.scope AND a.top = b.turn"))
        steps = materialized(joined.select("a.scope", "a.turn", "parent", "b.top", (F.col("a.place") + F.col("b.place")).alias("place")))
    own = parsed(messages[text])["own"]
    found = messages.join(steps, messages[scope].eqNullSafe(steps["scope"]) & (messages[turn] == steps["turn"]), "left")
    kept = [own.alias(c) if c == text else messages[c] for c in messages.columns if c not in ("parent", "thread", "place")]
    return found.select(*kept, steps["parent"], steps["top"].alias("thread"), steps["place"])
