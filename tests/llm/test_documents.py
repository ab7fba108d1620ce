"""Corpus operators on small tables, against brute force. All texts are made up for the tests."""

import collections
import os
import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from podtrail.llm import bpe, decontaminate, personal_data, quality_rules, quotations, simhash, site_lines, token_files, weak_labels, wrappers

DOCS = "doc_id long, text string, lang string, source string, fingerprint int, id int"
WORDS = ["".join(random.Random(k).choices(string.ascii_lowercase, k=3 + k % 7)) for k in range(400)]


def prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n)) + "."


def frame(spark, texts):
    """Documents with two columns whose names clash with those that operators add; the last row repeats the first."""
    rows = [(k, t, "en" if k % 3 else None, "a" if k % 2 else None, 1, 2) for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", "en", "a", 1, 2)] if rows else [], DOCS)


ODD = [None, "", " \n ", "x", "a b", "word " * 30_000, "é" * 5000 + " 中文   \U0001f600", "same text here", "same text here"]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_lookahead_of_a_small_merge_list():
    assert bpe.sufficient_lookahead([]) == 0
    assert bpe.sufficient_lookahead([("b", "c"), ("a", "b")]) == 2
    with pytest.raises(ValueError):
        bpe.sufficient_lookahead([("ab", "c"), ("a", "b")])


def test_streamed_tokens_equal_whole_merging():
    merges = [("a", "a"), ("b", "a"), ("aa", "b"), ("ba", "ba"), ("c", "aab"), ("aab", "aa"), ("a", "c")]
    vocab = {t: k for k, t in enumerate(["a", "b", "c", *("".join(m) for m in merges)])}
    coder, rng = bpe.Transducer(vocab, merges), random.Random(5)
    for _ in range(300):
        word = "".join(rng.choices("abc", k=rng.randrange(200)))
        assert list(coder.stream([word])) == coder._merged_long(word) == coder._merged_short(word)


def test_tokens_equal_the_tokenizers_library(tokenizer):
    coder, library, rng = bpe.load(tokenizer), Tokenizer.from_file(tokenizer), random.Random(1)
    parts = ["the ", "  ", "\n\n", "don't", "<|endoftext|>", "é½²", "中文", "123", " \t x", "-----", "\x1c", "\x85", "a\u0558", "\U0003fc3f1", *WORDS[:20]]
    for text in ["", "a" * 3000, *("".join(rng.choices(parts, k=rng.randrange(1, 60))) for _ in range(300))]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert coder.encode(text).tolist() == token_files.text_ids(text, tokenizer).tolist() == ids
        assert coder.decode(ids) == library.decode(ids, skip_special_tokens=False)
    assert coder.decode(coder.encode("\U0001f9ff").tolist()[:1]) == "�"


def test_white_space_runs_of_any_length_have_ids(tokenizer):
    text = "a" + " " * 3_000_000 + "b"
    assert bpe.load(tokenizer).decode(token_files.text_ids(text, tokenizer)) == text


def test_round_trip_and_token_files(spark, tokenizer, tmp_path):
    docs = frame(spark, ODD)
    back = docs.select("text", bpe.token_ids(F.col("text"), tokenizer).alias("ids")).select("text", bpe.token_text(F.col("ids"), tokenizer).alias("t"))
    assert all(r.t == (r.text or "") for r in back.collect())
    token_files.write_token_files(docs, str(tmp_path / "t"), tokenizer, 2)
    rows = token_files.read_token_files(spark, str(tmp_path / "t")).orderBy("start").collect()
    keys = [r.doc_id for r in rows]
    assert keys == [None, 0, 0, *range(1, len(ODD))]
    at, library = 0, Tokenizer.from_file(tokenizer)
    for r in rows:
        ids = library.encode("no id" if r.doc_id is None else ODD[r.doc_id] or "", add_special_tokens=False).ids + [2]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (at, len(ids), ids)
        at += len(ids)


@pytest.mark.parametrize("at_once", [simhash.NODE_PAIRS, 7])
def test_trie_join_finds_all_near_pairs(at_once):
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2**63, 30, np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (6, 30)).astype(np.uint64)
    prints = np.unique(np.concatenate([base, *(base ^ f for f in flips), *(base ^ flips[0] ^ f for f in flips[1:])]))
    a, b = (np.concatenate(side) for side in zip(*simhash.trie_pairs(prints, np.array([[0, len(prints)] * 2]), 2, at_once)))
    want = {(i, j) for i in range(len(prints)) for j in range(i + 1, len(prints)) if int(prints[i] ^ prints[j]).bit_count() <= 2}
    assert len(a) == len(want) and {tuple(sorted(p)) for p in zip(a.tolist(), b.tolist())} == want


@pytest.mark.parametrize("max_group", [200_000, 5])
def test_near_duplicates_equal_brute_force(spark, max_group):
    texts = [prose(k // 4, 300) + (" extra" if k % 4 == 1 else " more words" if k % 4 == 2 else "") for k in range(60)] + ODD
    got = simhash.near_duplicates(frame(spark, texts), max_group=max_group).where("doc_id IS NOT NULL").collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in got}

    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), seed=42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    assert len(got) == len(texts) + 1 and all(prints[k] == plain(t) for k, t in enumerate(texts))
    group = {k: k for k in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
    assert {r.doc_id: r.component_id for r in got} == group
    assert simhash.near_duplicates(frame(spark, [])).count() == 0


def test_one_document_of_each_group_stays(spark):
    docs = frame(spark, [prose(1), prose(1), prose(2), ""])
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id if r.doc_id is not None else -1 for r in kept.collect()) == [-1, 0, 2, 3]


def test_site_lines(spark):
    menu = "Home | About"
    docs = frame(spark, [f"{menu}\n{prose(k)}\n\n{prose(k + 500)}" for k in range(12)] + [menu, None, "", f"{menu}\n{menu}"])
    got = {r.doc_id: r.text for r in site_lines.without_repeated_lines(docs, max_ratio=0.3).collect()}
    assert all(got[k] == f"{prose(k)}\n\n{prose(k + 500)}" for k in range(12))
    assert (got[12], got[13], got[14], got[15]) == ("", None, "", "")
    assert site_lines.without_repeated_lines(frame(spark, [])).count() == 0


def test_short_pages_lose_site_lines_and_copies_stay(spark):
    notice = "All rights reserved. " * 20
    rows = [(k, "a", f"{WORDS[k]}\n{notice}") for k in range(20)] + [(k, "a", prose(900)) for k in range(20, 40)]
    got = {r.doc_id: r.text for r in site_lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert all(got[k] == (WORDS[k] if k < 20 else prose(900)) for k in range(40))


def test_long_lines_need_fewer_pages(spark):
    rows = [(k, "a", prose(k, 9) + ("\n" + prose(901, 60) + "\nShort" if k < 4 else "")) for k in range(500)]
    got = {r.doc_id: r.text for r in site_lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert all(got[k] == prose(k, 9) + ("\nShort" if k < 4 else "") for k in range(500))


def test_leaks_copied_and_paraphrased(spark):
    items = [prose(1000 + k, 20 + k) for k in range(40)]
    rng = random.Random(4)

    def reworded(text):
        return " ".join("other" if rng.random() < 0.12 else w for w in text.split())

    texts = [prose(k, 200) + " " + (items[k] if k % 2 else reworded(items[k])).upper() + " " + prose(k + 90, 200) for k in range(40)]
    texts += [prose(k, 300) for k in range(200, 240)] + ODD
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "")], "item_id long, text string")
    pairs = {(r.doc_id, r.item_id) for r in decontaminate.leaks(frame(spark, texts), benchmark).collect()}
    assert {(k, k) for k in range(1, 40, 2)} <= pairs and all(d == i for d, i in pairs)
    assert len(pairs) >= 0.9 * 40
    assert decontaminate.leaks(frame(spark, []), benchmark).count() == 0
    assert decontaminate.leaks(frame(spark, texts), benchmark.limit(0)).count() == 0


def test_repeated_words_equal_brute_force():
    rng = random.Random(3)
    for _ in range(300):
        words = rng.choices("abcd", k=rng.randrange(12))
        seen = collections.Counter(zip(words, words[1:], words[2:]))
        inside = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if seen[w] > 1 for k in range(3)}
        assert quality_rules.repeated_words(words) == len(inside)


def test_cutoffs_hold_back_without_proof():
    n = len(quality_rules.CUTOFFS)
    assert quality_rules.binomial_tail(2, 4, 0.5) == pytest.approx(11 / 16)
    assert quality_rules.certified_cutoff([0] * n, 20, 0.02, 0.01) is None
    assert quality_rules.certified_cutoff([0] * 5 + [500] * (n - 5), 1000, 0.02, 0.01) == quality_rules.CUTOFFS[4]


def test_rules_reject_junk_only(spark):
    texts = [prose(k, 60) for k in range(700)] + [" ".join(w + "###" for w in prose(k, 60).split()) for k in range(5)] + ODD
    labels = spark.createDataFrame([(k, 1) for k in range(690)] + [(None, 1), (3, None)], "doc_id long, quality int")
    docs = frame(spark, texts).withColumn("lang", F.lit("en"))
    got = {r.doc_id: r for r in quality_rules.judged(docs, labels).collect()}
    assert all(got[k].kept for k in range(700)) and not any(got[k].kept for k in range(700, 705))
    assert got[705].base_failed and not got[705].kept and got[705].n_words == 0
    assert quality_rules.judged(frame(spark, []), labels).count() == 0


def test_weak_labels(spark):
    junk = [" ".join(w.upper() + "!!" for w in prose(k).split()) for k in range(30)]
    abuse = [prose(k) + " you stupid clown, pathetic loser " + prose(k + 60) for k in range(30)]
    texts = [prose(k) for k in range(240)] + junk + abuse + ODD
    labels = spark.createDataFrame([(k, int(not 240 <= k < 270), int(270 <= k < 300)) for k in range(0, 300, 2)], "doc_id long, quality int, toxic int")
    docs = frame(spark, texts)
    scored = weak_labels.scored(docs, labels)
    assert scored.columns == [*docs.columns, "rejection"] and scored.count() == docs.count()
    rejected = {r.doc_id for r in scored.where("rejection.rejected").collect()}
    assert not rejected & set(range(240)) and len(rejected & set(range(240, 300))) >= 57
    assert weak_labels.scored(frame(spark, []), labels).count() == 0


def test_abuse_by_stems_of_another_language(spark):
    texts = [prose(k) + "".join(f" grumpf{WORDS[k * 3 + i]}" for i in range(3 if k % 4 == 0 else k % 2)) for k in range(120)]
    docs = frame(spark, texts).withColumn("lang", F.lit("de"))
    labels = spark.createDataFrame([(k, 1, int(k % 4 == 0)) for k in range(80)], "doc_id long, quality int, toxic int")
    rejected = {r.doc_id for r in weak_labels.scored(docs, labels).where("rejection.rejected").collect()}
    assert rejected == set(range(0, 120, 4))


def test_votes_decide_without_labels_of_two_classes(spark):
    texts = [prose(k) for k in range(20)] + [" ".join(w.upper() + "!!" for w in prose(k).split()) for k in range(5)]
    for labels in ([], [(1, 1, 0), (2, 1, 0)]):
        scored = weak_labels.scored(frame(spark, texts), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
        assert {r.doc_id for r in scored.where("rejection.rejected").collect()} == set(range(20, 25))


def test_article_by_markup_and_by_wrapper(spark):
    plain = "<div class=top>My site</div><div class=box><p>%s &amp; <b>bo</b>ld<p>%s<!-- no --></div><div>All rights</div>"
    marked = "<nav>menu</nav><article><h1>T</h1><p>%s<div class='user-comments'><p>me too</div></article><script>x='</p>'</script><footer>f"
    pages = [(k, f"http://A.example/{k}", plain % (prose(k), prose(k + 50)), 1) for k in range(6)]
    pages += [(10, "https://b.example", marked % "x\n y", 1), (11, None, None, 1), (12, "", "", 1), (13, "?", "<p unclosed", 1), (10, "https://b.example", marked % "x\n y", 1)]
    got = wrappers.extracted(spark.createDataFrame(pages, "page_id long, url string, html string, host int")).collect()
    text = {r.page_id: r.text for r in got}
    assert len(got) == len(pages) and (text[10], text[11], text[12]) == ("T x y", "", "")
    assert all(text[k] == f"{prose(k)} & bold {prose(k + 50)}" for k in range(6))


def test_personal_data(spark):
    text = "Né: a.b@x.example.org, 10.0.0.256 10.0.0.25, 4111 1111 1111 1111, 4111111111111112, +1 (202) 555-0143 token = \"9f86d081884c7d659a2feaa0c55ad015a3bf4f1b\"."
    found = personal_data.spans([text, "", "nothing 12 here"], personal_data.trained())
    assert [(s["kind"], text[s["start"] : s["end"]]) for s in found[0]] == [
        ("email", "a.b@x.example.org"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (202) 555-0143"),
        ("secret", "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b")]
    assert found[1] == found[2] == []
    rows = frame(spark, [text, *ODD]).select(personal_data.personal_spans(F.col("text")).alias("s")).collect()
    assert len(rows) == len(ODD) + 3 and len(rows[0].s) == 5


def test_viterbi_equals_trying_all_paths():
    field, words = personal_data.trained(), "call (499) 555-0132 now".split()
    scores = field.scores(words)
    paths = np.array(np.meshgrid(*[range(len(personal_data.TAGS))] * len(words), indexing="ij")).reshape(len(words), -1)
    totals = sum(scores[t, paths[t]] for t in range(len(words))) + sum(field.move[paths[t], paths[t + 1]] for t in range(len(words) - 1))
    assert field.decode([words, ["x"], []])[0].tolist() == paths[:, totals.argmax()].tolist()


def test_conversations_from_quotes(spark):
    said = ["First question. How are you?", "Fine, thank you.", "Good to hear.", "A new topic begins."]
    rows = [(1, 0, said[0], 9), (1, 1, f"On Monday, A wrote:\n> First question.\n> How are\n> you?\n{said[1]}", 9),
            (1, 2, f"> > First question.\n> Fine, thank you.\n{said[2]}", 9), (1, 3, said[3], 9), (2, 1, "> Fine, thank you.\nUnknown here.", 9),
            (1, 3, said[3], 9), (None, 0, None, 9), (1, None, "> Fine, thank you.", 9)]
    got = quotations.conversations(spark.createDataFrame(rows, "conv_id long, turn int, text string, parent int")).collect()
    by_turn = {(r.conv_id, r.turn): (r.parent, r.thread, r.place, r.text) for r in got}
    assert len(got) == len(rows)
    assert by_turn[1, 0] == (None, 0, 0, said[0]) and by_turn[1, 1] == (0, 0, 1, said[1]) and by_turn[1, 2] == (1, 0, 2, said[2])
    assert by_turn[1, 3] == (None, 3, 0, said[3]) and by_turn[2, 1] == (None, 1, 0, "Unknown here.") and by_turn[None, 0][3] == ""


def test_portions_hold_every_document_once():
    texts = ["", None, "a" * (3 << 20), "b", *["c" * 400_000] * 9, None]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["id", "text"])
    parts = list(decontaminate.portions(batch))
    assert [row["text"] for part in parts for row in part.to_pylist()] == texts and len(parts) > 3
    assert not list(decontaminate.portions(batch.slice(0, 0)))
