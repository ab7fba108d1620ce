"""How the vocabulary of each source departs from the rest of its language.

Terms are counted per language and source, and smoothed shares of them are compared
in whole parts of a thousand million, so that results are exact and equal in every run.
The audit has two parts: how far each source is from every other one, and which terms a
source uses most beyond its language's habit.

The leading terms come from skybands. Among a source's terms, one that is used more there,
less in the language, and sorts earlier always ranks first; so partitions keep the terms that fewer than
``top`` others beat in all three ways, and only these are ranked exactly.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podtrail.workspace import materialized

SHARES = 1_000_000_000
MIN_DOCUMENTS = 3
TOP_TERMS = 200
HELD_TERMS = 500_000
BAND_ROWS = 1 << 15
MERGE_PARTS = 8
MATRIX_CELLS = 1 << 18
# Terms are runs of ASCII letters and of everything beyond ASCII; the letters A to Z are lower-cased.
_TERM_BYTES = bytes(b | 0x20 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))


def terms(text: str) -> list[bytes]:
    """The terms of a text as UTF-8, in their order."""
    return text.encode().translate(_TERM_BYTES).split()


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, n, docs): occurrences and documents, summed over up to HELD_TERMS entries at a time."""
    held: dict[tuple[str, str], dict[bytes, list[int]]] = defaultdict(dict)
    size = 0

    def taken() -> pa.RecordBatch:
        rows = [(*group, term, *counts) for group, found in held.items() for term, counts in found.items()]
        columns = zip(*rows) if rows else [[]] * 5
        types = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
        arrays = [pa.array(c, t) for c, t in zip(columns, types)]
        arrays[2] = arrays[2].cast(pa.string())
        return pa.RecordBatch.from_arrays(arrays, ["lang", "source", "term", "n", "docs"])

    for batch in batches:
        for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            found = held[lang, source]
            size -= len(found)
            for term, n in Counter(terms(text.as_py())).items():
                if term in found:
                    counts = found[term]
                    counts[0] += n
                    counts[1] += 1
                else:
                    found[term] = [n, 1]
            size += len(found)
            if size >= HELD_TERMS:
                yield taken()
                held.clear()
                size = 0
    yield taken()


def _share(n: str, total: str) -> Column:
    """1 + floor(SHARES * (n + 1) / total) in whole numbers, in two steps because the product may not fit into 64 bits."""
    scaled = f"(({n} + 1) * 31250L)"
    return F.expr(f"1L + ({scaled} div {total}) * 32000L + (({scaled} % {total}) * 32000L) div {total}")


def in_skyband(n: np.ndarray, total: np.ndarray, place: np.ndarray, top: int) -> np.ndarray:
    """Which points fewer than ``top`` others beat; a point beats those with no more n, no less total and a later place.

    Points are visited in an order in which all that can beat one come before it. A point beaten by ``top`` others is
    also beaten by ``top`` that are kept, so each block is compared with itself and the points kept so far.
    """
    order = np.lexsort([place, total, -n])
    total, place = total[order], place[order]
    kept = np.empty(0, np.int64)
    for at in range(0, len(order), 512):
        block = np.arange(at, min(at + 512, len(order)))
        t, p = total[block, None], place[block, None]
        beaten = ((total[kept] <= t) & (place[kept] < p)).sum(1)
        beaten += np.tril((total[block] <= t) & (place[block] < p), -1).sum(1)
        kept = np.concatenate([kept, block[beaten < top]])
    return order[kept]


def _skybands(batches: Iterator[pa.RecordBatch], top: int) -> Iterator[pa.RecordBatch]:
    """The rows (lang, source, term, n, total and others) in the skyband of their group, among BAND_ROWS rows or more at a time."""

    def band(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held).combine_chunks()
        table = table.take(pc.sort_indices(table, [("lang", "ascending"), ("source", "ascending"), ("term", "ascending")]))
        n, total = (table[c].to_numpy() for c in ("n", "total"))
        groups = np.stack([table[c].combine_chunks().dictionary_encode().indices.to_numpy() for c in ("lang", "source")])
        starts = np.flatnonzero(np.r_[True, (groups[:, 1:] != groups[:, :-1]).any(0)])
        kept = [start + in_skyband(n[start:end], total[start:end], np.arange(end - start), top) for start, end in zip(starts, np.r_[starts[1:], len(n)])]
        yield from table.take(np.concatenate(kept)).to_batches()

    held, rows = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            rows += batch.num_rows
        if rows >= BAND_ROWS:
            yield from band(held)
            held, rows = [], 0
    if held:
        yield from band(held)


def leading_terms(counted: DataFrame, top: int = TOP_TERMS) -> DataFrame:
    """(lang, source, item, value, rank): each source's terms that are most frequent beyond their share in the language.

    ``counted`` has lang, source, term, n, total, and the shares p in the source and q in the language.
    """
    band = partial(_skybands, top=top)
    frequent = counted.where("p > q").select("lang", "source", "term", "n", "total", "p", "q")
    local = frequent.mapInArrow(band, frequent.schema)
    # A source's terms are merged in several parts, so that no task takes those of a very large source alone.
    merged = local.repartition("lang", "source", F.pmod(F.xxhash64("term"), F.lit(MERGE_PARTS))).mapInArrow(band, frequent.schema)
    valued = merged.select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))
    return _ranked(valued).where(F.col("rank") <= top)


def _ranked(valued: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return valued.withColumn("rank", F.row_number().over(order))


def distances(vocabulary: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value, rank): each source's distance from every other source ``item`` of its language.

    ``vocabulary`` has a row for each kept term: lang and an array ``sources`` of (source, n). ``groups`` has lang,
    source and ``total``, the denominator of its shares. Tasks add up one matrix of sources for each
    language, so pairs of sources are formed once a task and not once a term. The result has a row for each
    pair, so ``groups`` is taken to be small enough for every task to know.
    """
    known: dict[str, dict[str, int]] = defaultdict(dict)
    for row in groups.collect():
        known[row["lang"]][row["source"]] = row["total"]
    names = {lang: sorted(totals) for lang, totals in known.items()}
    at = {lang: {source: k for k, source in enumerate(sources)} for lang, sources in names.items()}

    def shares(n: np.ndarray, total: np.ndarray) -> np.ndarray:
        scaled = (n + 1) * 31250
        return 1 + scaled // total * 32000 + scaled % total * 32000 // total

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for lang in set(langs):
                sources, totals = names[lang], np.array([known[lang][s] for s in names[lang]], np.int64)
                result = sums.setdefault(lang, np.zeros((len(sources), len(sources)), np.int64))
                rows, step = np.flatnonzero(langs == lang), max(1, MATRIX_CELLS // len(sources))
                for start in range(0, len(rows), step):
                    part = batch.column(1).take(pa.array(rows[start : start + step]))
                    found, row = part.flatten(), np.repeat(np.arange(len(part)), part.value_lengths().to_numpy())
                    n = np.zeros((len(part), len(sources)), np.int64)
                    n[row, [at[lang][s] for s in found.field("source").to_pylist()]] = found.field("n").to_numpy()
                    p = shares(n, totals)
                    for own in range(len(sources)):
                        apart = p[:, own, None] - p
                        result[own] += (apart * apart // p).sum(0)
        for lang, result in sums.items():
            own, other = (k.ravel() for k in np.indices(result.shape))
            source = pa.array(names[lang], pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(own), pa.string()), source.take(pa.array(own)), source.take(pa.array(other)), pa.array(result.ravel())],
                ["lang", "source", "item", "value"])

    found = vocabulary.select("lang", "sources").mapInArrow(add, "lang string, source string, item string, value long")
    # Languages without a common term have no matrix, but their sources are compared all the same.
    none = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").withColumn("value", F.lit(0).cast("long"))
    summed = found.unionByName(none).where("source <> item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return _ranked(summed)


def audit(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text", min_documents: int = MIN_DOCUMENTS,
          top: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    In part ``pair`` the item is another source of the language, in part ``term`` one of the ``top`` terms that the
    source uses beyond its language. Higher values rank first, then items in the order of their UTF-8 bytes.
    Terms count if ``min_documents`` documents of the language hold them. Null languages, sources and texts are read as empty;
    repeated rows are documents of their own; an empty table gives no row. Languages of up to 2.9e14 terms stay exact.
    """
    read = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))))
    partial_counts = read.mapInArrow(_counted, "lang string, source string, term string, n long, docs long")
    # One shuffle by term serves both sums.
    counts = partial_counts.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    vocabulary = counts.groupBy("lang", "term").agg(
        F.sum("n").alias("total"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources"))
    vocabulary = materialized(vocabulary.where(F.col("docs") >= min_documents).drop("docs"))
    by_source = vocabulary.select("lang", "term", "total", F.inline("sources"))
    langs = vocabulary.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("occurrences"))
    used = by_source.groupBy("lang", "source").agg(F.sum("n").alias("used"))
    groups = read.select("lang", "source").distinct().join(langs, "lang", "left").join(used, ["lang", "source"], "left")
    groups = materialized(groups.select("lang", "source", F.expr("greatest(1L, coalesce(used, 0L) + coalesce(terms, 0L))").alias("total"),
                                        F.expr("coalesce(occurrences + terms, 1L)").alias("lang_total")))
    sized = by_source.join(groups.select("lang", "source", F.col("total").alias("group_total"), "lang_total"), ["lang", "source"])
    shares = sized.select("lang", "source", "term", "n", "total", _share("n", "group_total").alias("p"), _share("total", "lang_total").alias("q"))
    parts = {"pair": distances(vocabulary, groups), "term": leading_terms(shares, top)}
    pair, term = (found.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank") for part, found in parts.items())
    return pair.unionByName(term)
