"""The vocabulary audit against a plain version that compares every term of every source."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from podtrail.llm import source_divergence


def plain_audit(docs, top, min_documents=3):
    counts, holders, groups = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in docs):
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text))
        counts[lang, source].update(found)
        holders[lang].update(set(found))
        groups.add((lang, source))
    rows = set()
    for lang, source in groups:
        kept = sorted(t for t, n in holders[lang].items() if n >= min_documents)

        def shares(found):
            total = sum(found[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (found[t] + 1) // total for t in kept}

        own, every = shares(counts[lang, source]), shares(sum((c for (g, _), c in counts.items() if g == lang), Counter()))
        pairs = [(-sum((own[t] - q[t]) ** 2 // q[t] for t in kept), other)
                 for g, other in groups if g == lang and other != source for q in [shares(counts[lang, other])]]
        leading = [(-((own[t] - every[t]) ** 2 // every[t]), t) for t in kept if counts[lang, source][t] and own[t] > every[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(leading)[:top])):
            rows |= {(lang, source, part, item, -value, k + 1) for k, (value, item) in enumerate(found)}
    return rows


def made_up_documents(n=150):
    pick = random.Random(5)
    words = [f"{a}{b}" for a in ("ka", "Lo", "né", "zü", "日") for b in ("ra", "ti", "x", "", "ß")]
    texts = [(pick.choice(["en", "fr", None]), pick.choice(["a", "b", "ç", "", None]),
              " ".join(pick.choices(words, range(1, len(words) + 1), k=pick.randrange(40))) + pick.choice(["", " 12-", "\n@Z"])) for _ in range(n)]
    return texts + [("xx", "lonely", "once"), ("xx", "other", None), ("yy", "single", "")]


def test_audit_equals_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "HELD_TERMS", 20)
    docs = made_up_documents()
    table = spark.createDataFrame([(*d, "clash") for d in docs], "lang string, source string, text string, value string")
    for top in (3, 200):
        found = [tuple(r) for r in source_divergence.audit(table, top=top).collect()]
        assert len(found) == len(set(found)) and set(found) == plain_audit(docs, top)


def test_empty_table(spark):
    assert source_divergence.audit(spark.createDataFrame([], "lang string, source string, text string")).collect() == []


def test_skyband_keeps_what_few_others_beat():
    pick = np.random.default_rng(3)
    for size, top in ((1, 1), (700, 5), (1500, 40)):
        n, total, place = pick.integers(1, 12, size), pick.integers(1, 15, size), pick.permutation(size)
        beaten = ((n >= n[:, None]) & (total <= total[:, None]) & (place < place[:, None])).sum(1)
        assert set(source_divergence.in_skyband(n, total, place, top)) == set(np.flatnonzero(beaten < top))
