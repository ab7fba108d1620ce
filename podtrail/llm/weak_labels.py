"""A document classifier trained on weak labels.

Simple heuristics vote on each document and may abstain. They overlap, so an
expectation-maximisation fit over the counts of vote patterns estimates how
accurate each one is, and the posterior labels of a bounded sample train a
sparse linear model on hashed words and word stems. The linear model scores
every document. Some voters against abuse look for stems learnt, language by
language, from the texts that people marked as abusive.
Two properties are modelled apart, because their voters are unrelated: text
that is no prose, and abuse.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add, eq, mul

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podtrail.llm.quality_rules import SYMBOLS, WHITE_SPACE, binomial_tail
from podtrail.workspace import materialized

INSULTS = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")
SAMPLE_ROWS = 20_000
FEATURES = 1 << 16
# Partial gradients that each training step adds up; the sample is small, so few tasks do.
GRADIENT_PARTS = 4
# A stem is the beginning of a word, of STEM_LETTERS; a sign of abuse is a stem found up to STEM_TIMES times in a text.
STEM_LETTERS = (4, 5, 6, 7, 8)
STEM_TIMES = 4
MIN_SIGN_TEXTS = 3
MIN_SIGN_PRECISION = 0.95
SIGN_ERROR = 0.01
_INSULT = re.compile(rf"\b(?:{'|'.join(INSULTS)})\b")
_WORD = re.compile(r"[^\W\d_]+")
SIGNALS = ("n_words", "word_chars", "n_symbols", "n_exclamations", "n_capital_words", "n_distinct", "n_stutters", "n_insults", "n_insult_kinds", "n_signs")


@dataclass(frozen=True)
class Voter:
    """Votes against a document above ``against``, for it below ``in_favour``, and else abstains."""

    rate: str
    against: float
    in_favour: float = 0.0

    def vote(self) -> Column:
        rate = F.coalesce(F.expr(self.rate), F.lit(0.0))
        return F.when(rate > self.against, 1).when(rate < self.in_favour, 0).otherwise(-1)


ODDITIES = ("n_symbols / nullif(n_words, 0)", "n_capital_words / nullif(n_words, 0)", "n_exclamations / nullif(n_words, 0)", "n_stutters / nullif(n_words, 0)")
VOTERS = {
    "junk": (
        Voter(ODDITIES[0], 0.3),
        Voter("n_symbols / nullif(word_chars, 0)", 0.1),
        Voter(ODDITIES[1], 0.6),
        Voter(ODDITIES[2], 0.5),
        Voter(ODDITIES[3], 0.3),
        Voter("IF(n_words < 100, NULL, 1 - n_distinct / nullif(n_words, 0))", 0.9),
        Voter(f"greatest({', '.join(ODDITIES)})", 0.2, 0.1),
    ),
    "abuse": (
        Voter("n_insults", 0.5),
        Voter("n_insult_kinds", 1.5),
        Voter("1000 * n_insults / nullif(n_words, 0)", 1.0),
        Voter("n_signs", 0.5),
        Voter("n_signs", 3.5),
    ),
}


def stems(words: list[str]) -> Counter:
    """How often each stem begins one of the words."""
    found: Counter = Counter()
    for word, times in Counter(words).items():
        for letters in STEM_LETTERS:
            if letters <= len(word):
                found[word[:letters]] += times
    return found


def signs_of_abuse(sample: DataFrame) -> dict[str | None, dict[str, int]]:
    """{language: {stem: times}}: stems that, found so many times in a text, tell that it is abusive.

    ``sample`` has lang, text and abusive (1, 0 or -1 for unknown). At least MIN_SIGN_PRECISION of the
    texts with a sign are abusive, and an exact binomial test, its error divided among all stems
    tried, shows that this is no chance. Copies of a text count once.
    """
    texts = materialized(sample.where("abusive >= 0 AND text IS NOT NULL").groupBy("lang", "text").agg(F.max("abusive").alias("abusive")))

    def counted(rows: DataFrame, wanted: dict | None = None) -> DataFrame:
        """In how many texts each stem occurs at least so many times; of ``wanted`` stems only, if given."""

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found: Counter = Counter()
                for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    known = None if wanted is None else wanted.get(lang, {})
                    found.update((lang, stem, k) for stem, times in stems(_WORD.findall(text.as_py().lower())).items()
                                 if known is None or stem in known for k in range(1, min(times, STEM_TIMES) + 1))
                langs, names, times = zip(*found) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(langs, pa.string()), pa.array(names, pa.string()), pa.array(times, pa.int64()), pa.array(found.values(), pa.int64())],
                    ["lang", "stem", "times", "n"])

        rows = rows.select(F.col("lang").cast("string"), "text").mapInArrow(count, "lang string, stem string, times long, n long")
        return rows.groupBy("lang", "stem", "times").agg(F.sum("n").alias("n"))

    sizes = {(r["lang"], r["abusive"]): r["count"] for r in texts.groupBy(F.col("lang").cast("string").alias("lang"), "abusive").count().collect()}
    abusive: dict = defaultdict(dict)
    for r in counted(texts.where("abusive = 1")).where(F.col("n") >= MIN_SIGN_TEXTS).collect():
        abusive[r["lang"]].setdefault(r["stem"], {})[r["times"]] = r["n"]
    if not abusive:
        return {}
    wanted = {lang: frozenset(found) for lang, found in abusive.items()}
    clean = {(r["lang"], r["stem"], r["times"]): r["n"] for r in counted(texts.where("abusive = 0"), wanted).collect()}
    signs: dict = defaultdict(dict)
    for lang, found in abusive.items():
        others = sizes.get((lang, 0), 0)
        if not others:  # Nothing to compare with.
            continue
        share, error = others / (others + sizes[lang, 1]), SIGN_ERROR / sum(map(len, found.values()))
        for stem, by_times in found.items():
            for times, n in sorted(by_times.items()):
                wrong = clean.get((lang, stem, times), 0)
                if n >= MIN_SIGN_PRECISION * (n + wrong) and binomial_tail(wrong, n + wrong, share) < error:
                    signs[lang][stem] = times
                    break
    return dict(signs)


def signals(text: Column, lang: Column, signs: dict[str | None, dict[str, int]]) -> Column:
    """SIGNALS of each whole text as a struct; a null text counts as empty."""
    heads = {language: frozenset(stem[: STEM_LETTERS[0]] for stem in found) for language, found in signs.items()}

    def of(text: str, language: str | None) -> tuple[int, ...]:
        lower = text.lower()
        insults = _INSULT.findall(lower) if any(word in lower for word in INSULTS) else []
        words, n_signs = text.encode().split(), 0
        if known := signs.get(language):
            begun = heads[language]
            found = stems([word for word in _WORD.findall(lower) if word[: STEM_LETTERS[0]] in begun])
            n_signs = sum(times >= known.get(stem, times + 1) for stem, times in found.items())
        return (
            len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)), text.count("!"),
            sum(map(bytes.isupper, words)), len(set(words)), sum(map(eq, words, words[1:])), len(insults), len(set(insults)), n_signs)

    @F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in SIGNALS]))
    def counted(texts: pa.Array, langs: pa.Array) -> pa.Array:
        rows = np.array([of(t.as_py() or "", lang) for t, lang in zip(texts, langs.to_pylist())], np.int64).reshape(-1, len(SIGNALS))
        return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in rows.T], SIGNALS)

    return counted(text, lang.cast("string"))


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[float, np.ndarray]:
    """Expectation-maximisation over vote patterns (rows of 1, 0 or -1 for an abstention) and how often each occurs.

    Returns the log odds of the property before any vote and, by voter, what a
    vote for and against adds to them. Each voter starts out as right nine times
    in ten, and that opinion keeps a fixed weight beside the votes cast, so that
    the two classes cannot swap on tables of any size. Documents without a vote
    tell nothing and are left out.
    """
    yes, no = patterns == 1, patterns == 0
    cast = yes | no
    counts = counts * cast.any(1)
    weight = 10 + counts @ cast / 4
    belief = np.where(yes.any(1), np.maximum(0.6, yes.mean(1)), 0.1)
    for _ in range(rounds):
        on, off = counts * belief, counts * (1 - belief)
        prior = (on.sum() + 1) / (counts.sum() + 2)
        hit = (on @ yes + 0.9 * weight) / (on @ cast + weight)
        slip = (off @ yes + 0.1 * weight) / (off @ cast + weight)
        gains = np.stack([np.log((1 - hit) / (1 - slip)), np.log(hit / slip)])
        # A voter that is wrong more often than right says nothing.
        gains = np.stack([np.minimum(gains[0], 0), np.maximum(gains[1], 0)])
        odds = np.log(prior / (1 - prior)) + no @ gains[0] + yes @ gains[1]
        belief = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
    return float(np.log(prior / (1 - prior))), gains


def _posterior(votes: DataFrame, names: list[str]) -> Column:
    """The probability of a property given its voters' columns, 0 without a vote; only counts of vote patterns reach the driver."""
    rows = votes.groupBy(*names).count().collect()
    patterns = np.array([[row[name] for name in names] for row in rows] or [[-1] * len(names)])
    prior, gains = estimate(patterns, np.array([row["count"] for row in rows] or [0.0], float))
    odds = reduce(add, (F.when(F.col(n) == 1, float(g[1])).when(F.col(n) == 0, float(g[0])).otherwise(0.0) for n, g in zip(names, gains.T)))
    return F.when(F.greatest(*names) < 0, 0.0).otherwise(1 / (1 + F.exp(-(odds + prior))))


def _features(text: Column, voted: list[str]) -> Column:
    """Words without punctuation in lower case, their stems, and each vote as a word of its own."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+")
    begun = F.transform(words, lambda word: F.concat(F.substring(word, 1, STEM_LETTERS[2]), F.lit("-")))
    return F.concat(words, begun, F.array(*(F.concat(F.lit(f"{name} "), F.col(name).cast("string")) for name in voted)))


def scored(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", sample_rows: int = SAMPLE_ROWS,
           lang: str = "lang") -> DataFrame:
    """``docs`` with a column ``rejection`` (struct of probability and verdict) for every row, in place of one that it may have.

    ``labels`` (id, quality, toxic; 1 or 0) holds the verdicts of people on
    some documents. They vote like the heuristics, and the linear model is
    trained on the documents they cover, about ``sample_rows`` at most, chosen
    by a hash of the id; so it also learns insults that no heuristic knows.
    The same documents tell the signs of abuse in each language ``lang``;
    without such a column all texts count as one language.
    The voters' accuracies come from all rows. Null and empty texts get no
    vote and are scored like any other. Repeated rows get equal scores. Where
    the sample has one class only, or none, the heuristics' votes decide alone.
    """
    # Imported here, because workers load this module too and would each hold the memory of packages that only training needs.
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import HashingTF
    from pyspark.ml.functions import vector_to_array

    language = docs[lang] if lang in docs.columns else F.lit(None).cast("string")
    columns = [F.col("row")[c].alias(c) for c in docs.columns if c != "rejection"]
    own = {kind: [f"{kind}_{k}" for k in range(len(voters))] for kind, voters in VOTERS.items()}
    names = [name for group in own.values() for name in group]
    ballots = [voter.vote().alias(name) for name, voter in zip(names, (v for voters in VOTERS.values() for v in voters))]

    people = labels.groupBy(F.col(id).alias("labelled")).agg((1 - F.min("quality")).alias("junk_people"), F.max("toxic").alias("abuse_people"))
    share = min(1.0, sample_rows / max(1, people.count()))
    chosen = people.where(F.pmod(F.xxhash64("labelled"), F.lit(1 << 30)) < int(share * (1 << 30)))
    verdicts = [F.coalesce(f"{kind}_people", F.lit(-1)).alias(f"{kind}_people") for kind in VOTERS]
    sample = materialized(docs.join(chosen, docs[id] == chosen["labelled"]).select(docs[text].alias("text"), language.alias("lang"), *verdicts))
    signs = signs_of_abuse(sample.select("lang", "text", F.col("abuse_people").alias("abusive")))

    def voted(rows: DataFrame, kept: Column, text: Column, lang: Column) -> DataFrame:
        """What to keep of each row, and every vote on its text."""
        return rows.select(kept.alias("row"), signals(text, lang, signs).alias("s")).select("row", "s.*").select("row", *ballots)

    votes = voted(docs, docs[id], docs[text], language).join(people, F.col("row") == F.col("labelled"), "left")
    votes = materialized(votes.select(*names, *verdicts))
    unfit = 1 - reduce(mul, (1 - _posterior(votes, [*group, f"{kind}_people"]) for kind, group in own.items()))
    sample = voted(sample, F.struct("junk_people", "abuse_people", "text"), sample["text"], sample["lang"]).select("row.*", *names)
    sample = sample.select(_features(F.col("text"), names).alias("words"), unfit.alias("p"))
    sample = materialized(sample.select("words", (F.col("p") > 0.5).cast("double").alias("label"), F.abs(2 * F.col("p") - 1).alias("weight")))
    judged = voted(docs, F.struct(*(docs[c] for c in docs.columns)), docs[text], language)
    if sample.select("label").distinct().count() < 2:
        judged = judged.select("row", *names, *(F.lit(-1).alias(f"{kind}_people") for kind in VOTERS)).select("row", unfit.alias("p"))
        return judged.select(*columns, F.struct(F.col("p").alias("probability"), (F.col("p") > 0.5).alias("rejected")).alias("rejection"))
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="words", outputCol="features")
    model = LogisticRegression(weightCol="weight", regParam=0.0005, elasticNetParam=1.0, maxIter=60, standardization=False).fit(hashing.transform(sample.coalesce(GRADIENT_PARTS)))
    judged = model.transform(hashing.transform(judged.select("row", _features(F.col("row")[text], names).alias("words"))))
    p = vector_to_array("probability")[1]
    return judged.select(*columns, F.struct(p.alias("probability"), (p > 0.5).alias("rejected")).alias("rejection"))
