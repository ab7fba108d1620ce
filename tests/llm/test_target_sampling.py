"""Importance resampling against a plain version written for single texts."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from podtrail.llm import target_sampling

# Made-up texts; the odd ones hold no word, other scripts, capitals beyond ASCII or runs of separators.
TEXTS = ["the cat sat on the mat " * 4, "Ünïcode ÀB c3po_x--y " * 6, "", None, "!!! \n\t", "one", "The CAT sat " * 9, "a b c d e f g h i j k l m n o p q r s t", "日本語 テキスト ABC " * 8]


def plain_features(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i : i + n]) for n in (1, 2) for i in range(len(words) - n + 1)]
    return len(words), [crc32(r.encode()) % 10000 for r in runs]


def test_scores_and_ranks_equal_a_plain_version(spark):
    docs = [(i, TEXTS[i % len(TEXTS)] if i % 7 else f"{TEXTS[0]} {i} mat") for i in range(90)]
    target = ["the cat sat on a mat", None, "cat mat", "B"]
    found = {r["doc_id"]: tuple(r)[1:] for r in target_sampling.ranked(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(t,) for t in target], "text string")).collect()}

    read = {i: plain_features(t) for i, t in docs}
    s, t = Counter(b for _, f in read.values() for b in f), Counter(b for x in target for b in plain_features(x)[1])
    S, T = s.total(), t.total()
    scores = {}
    for i, (_, features) in read.items():
        gains = [math.floor(1000 * math.log((t[b] + 1) * (S + 10000) / ((s[b] + 1) * (T + 10000)))) for b in features]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        scores[i] = weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
    eligible = sorted((i for i in read if read[i][0] >= 20), key=lambda i: (-scores[i][1], i))
    ranks = {i: k + 1 for k, i in enumerate(eligible[: 25 * len(eligible) // 100])}
    assert len(ranks) > 5
    assert found == {i: (len(read[i][1]), *scores[i], ranks.get(i)) for i in read}


def test_long_texts_are_read_in_slices(monkeypatch):
    text = "alpha beta,gamma  ünder 42 " * 50
    whole = target_sampling.feature_buckets(text)
    monkeypatch.setattr(target_sampling, "SLICE_CHARS", 7)
    sliced = target_sampling.feature_buckets(text)
    assert whole[0] == sliced[0] == 250 and (whole[1] == sliced[1]).all()


def test_empty_tables_and_repeated_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    text = " ".join(f"word{i}" for i in range(30))
    same = spark.createDataFrame([(1, text, "x")] * 8 + [(None, text, "y"), (None, None, "z")], "doc_id long, text string, rank string")
    assert target_sampling.ranked(none, none).collect() == []
    rows = target_sampling.ranked(same, none).collect()
    assert len(rows) == 10 and sorted(r["rank"] for r in rows if r["rank"]) == [1, 2]
    assert {r["rank"] for r in target_sampling.drawn(same.where("doc_id = 1").limit(1), none, percent=100).collect()} == {"x"}
