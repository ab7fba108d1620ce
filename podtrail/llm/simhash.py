"""Near-duplicate documents by SimHash fingerprints and a binary-trie self-join.

Fingerprints that differ in at most ``max_bits`` bits are linked. Cut into
``max_bits + 1`` blocks, two such fingerprints agree in one block at least, so
rows meet by an equi-join on blocks. Within a block group both sides are binary
tries over the sorted fingerprints: node pairs are descended together, the
differing bits add up, and a pair is dropped once it exceeds the budget. Only
distinct fingerprints take part, so thousands of copies cost one row, and a
fingerprint has few possible partners at so small a distance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podtrail.operators.components import connected_components
from podtrail.workspace import materialized

SHINGLE_WORDS = 3
MAX_BITS = 2
MAX_GROUP = 200_000
# Pairs of trie nodes that a task expands at a time.
NODE_PAIRS = 250_000
_BYTE_LANES = np.uint64(0x0101010101010101)


def simhash(text: str, words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint of a text; 0 if it has no word."""
    found = text.encode().lower().split()
    if not found:
        return 0
    total, counts = max(1, len(found) - words + 1), np.zeros(64, np.int64)
    for at in range(0, total, 1 << 16):
        part = found[at : at + (1 << 16) + words - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(words)))) if len(part) >= words else [b" ".join(part)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
        for bit in range(8):
            # Eight counters a word, one for each byte, added for at most 255 rows so that none overflows.
            lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _BYTE_LANES, np.arange(0, len(hashes), 255))
            counts[bit::8] += lanes.view(np.uint8).reshape(-1, 8).sum(0, dtype=np.int64)
    return sum(1 << int(bit) for bit in np.flatnonzero(2 * counts > total))


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """SimHash of each whole text as a long with the fingerprint's 64 bits; null texts count as empty."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t.as_py() or "", words) for t in texts], np.uint64).view(np.int64))

    return hashed(text)


def trie_pairs(prints: np.ndarray, roots: np.ndarray, max_bits: int, at_once: int = NODE_PAIRS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs in ``prints`` (uint64) that differ in at most ``max_bits`` bits, in portions.

    ``roots`` has a row (start, end, start, end) for each pair of tries to join;
    prints are distinct and ascending within a trie. A trie paired with itself
    yields each pair once. Node pairs of one depth are expanded together, ``at_once``
    at a time; the others wait, so memory is bounded by depth and not by how many there are.
    """
    waiting = [(63, (*roots.T, np.zeros(len(roots), np.int64)))]
    while waiting:
        bit, nodes = waiting.pop()
        if len(nodes[0]) > at_once:
            waiting += [(bit, tuple(v[at_once:] for v in nodes)), (bit, tuple(v[:at_once] for v in nodes))]
            continue
        a0, a1, b0, b1, _ = nodes
        leaves = (a1 - a0 == 1) & (b1 - b0 == 1)
        x, y = a0[leaves], b0[leaves]
        near = (x != y) & (np.bitwise_count(prints[x] ^ prints[y]) <= max_bits)
        if near.any():
            yield x[near], y[near]
        a0, a1, b0, b1, errors = (v[~leaves] for v in nodes)
        if bit < 0 or not len(a0):
            continue
        ones = np.concatenate([[0], np.cumsum((prints >> np.uint64(bit)) & np.uint64(1))]).astype(np.int64)
        am, bm, apart = a1 - ones[a1] + ones[a0], b1 - ones[b1] + ones[b0], a0 != b0
        children = [(a0, am, b0, bm, errors), (am, a1, bm, b1, errors), (a0, am, bm, b1, errors + 1)]
        children.append(tuple(v[apart] for v in (am, a1, b0, bm, errors + 1)))
        a0, a1, b0, b1, errors = (np.concatenate(v) for v in zip(*children))
        alive = (a0 < a1) & (b0 < b1) & (errors <= max_bits)
        waiting.append((bit - 1, tuple(v[alive] for v in (a0, a1, b0, b1, errors))))


def _stars(ids: np.ndarray, pairs: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The pairs' connected groups as links from each member to one of them; fewer rows, the same groups."""
    label = np.arange(len(ids))
    for left, right in pairs:
        while True:
            low = np.minimum(label[left], label[right])
            before = label.copy()
            for side in (left, right):
                np.minimum.at(label, label[side], low)
                np.minimum.at(label, side, low)
            label = label[label]
            if (label == before).all():
                break
    members = np.flatnonzero(label != np.arange(len(ids)))
    return ids[members], ids[label[members]]


def _join_units(batches: Iterator[pa.RecordBatch], max_bits: int, at_once: int) -> Iterator[pa.RecordBatch]:
    """Joins the tries of each unit; a partition holds whole units, sorted."""

    def joined(table: np.ndarray) -> pa.RecordBatch:
        unit, side, prints, ids = table[:, :4].view(np.int64), table[:, 4], table[:, 5].view(np.uint64), table[:, 6]
        order = np.lexsort([prints, side, *unit.T[::-1]])
        unit, side, prints, ids = unit[order], side[order], prints[order], ids[order]
        new_unit = np.r_[True, (unit[1:] != unit[:-1]).any(1)]
        starts = np.flatnonzero(new_unit | np.r_[True, side[1:] != side[:-1]])
        ends = np.r_[starts[1:], len(prints)]
        tries = np.column_stack([starts, ends])
        itself = unit[starts, 2] == unit[starts, 3]
        other = np.flatnonzero(~new_unit[starts])
        roots = np.concatenate([np.column_stack([tries[itself], tries[itself]]), np.column_stack([tries[other - 1], tries[other]])])
        a, b = _stars(ids, trie_pairs(prints, roots, max_bits))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    held = np.empty((0, 7), np.int64)
    for batch in batches:
        held = np.concatenate([held, np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])])
        if len(held) >= at_once:
            whole = np.flatnonzero((held[:, :4] != held[-1, :4]).any(1))
            if len(whole):
                yield joined(held[: whole[-1] + 1])
                held = held[whole[-1] + 1 :]
    if len(held):
        yield joined(held)


def links(prints: DataFrame, max_bits: int = MAX_BITS, max_group: int = MAX_GROUP) -> DataFrame:
    """Links (a, b) between the ids of distinct fingerprints (columns ``print``, ``id``) that connect every near pair.

    A block group above ``max_group`` rows is cut into chunks, and every two
    chunks become a unit of their own, so no task takes a group whole.
    """
    width = 64 // (max_bits + 1)
    blocks = F.array(*(F.shiftrightunsigned("print", k * width).bitwiseAND((1 << width) - 1) for k in range(max_bits)),
                     F.shiftrightunsigned("print", max_bits * width))
    keyed = prints.select("print", "id", F.posexplode(blocks).alias("part", "block"))
    sizes = keyed.groupBy("part", "block").count().where(F.col("count") > 1)
    sizes = sizes.select("part", "block", F.ceil(F.col("count") / max_group).alias("chunks"))
    chunk = F.pmod(F.xxhash64("print"), F.col("chunks"))
    cut = keyed.join(sizes, ["part", "block"]).select("*", chunk.alias("own"), F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("met"))
    units = cut.select(F.col("part").cast("long"), "block", F.least("own", "met").alias("low"), F.greatest("own", "met").alias("high"),
                       (F.col("own") > F.col("met")).cast("long").alias("side"), "print", "id")
    unit = ["part", "block", "low", "high"]
    join = partial(_join_units, max_bits=max_bits, at_once=max_group)
    return units.repartition(*unit).sortWithinPartitions(*unit).mapInArrow(join, "a long, b long")


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS, max_group: int = MAX_GROUP) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id that links reach, so all documents of
    a group share it. Texts without a word share fingerprint 0 and are linked
    like any other. Rows without an id get a fingerprint and the component of
    the rows that they are near to, null if those have no ids either; repeated
    rows come back as often as they are given. Other columns are not read.
    """
    prints = materialized(docs.select(F.col(id).cast("long").alias("id"), fingerprint(F.col(text), words).alias("print")))
    classes = materialized(prints.groupBy("print").agg(F.min("id").alias("id")))
    grouped = connected_components(links(classes.where("id IS NOT NULL"), max_bits, max_group))
    named = classes.join(grouped, classes["id"] == grouped["node"], "left")
    named = named.select("print", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, "print").select(
        F.col("id").alias(id), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                            max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Rows without an id cannot be told apart and all stay.
    """
    groups = near_duplicates(docs, id, text, words, max_bits)
    first = groups.where(F.col(id) == F.col("component_id")).select(F.col(id).alias("first")).distinct()
    kept = docs.join(first, docs[id] == first["first"], "left_semi").dropDuplicates([id])
    return kept.unionByName(docs.where(F.col(id).isNull()))
