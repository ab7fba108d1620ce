"""Documents packed into training sequences of one length, with little padding.

Documents longer than a sequence are first cut into full windows and a rest.
All pieces are then placed by best-fit decreasing: the longest first, each into
the tightest open window that holds it. A segment tree over the remaining
capacities finds that window. Every partition of the input packs its own
documents, so nothing is shuffled and each task holds its open windows only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podtrail.llm.token_files import text_ids

WINDOW = 2048
TOKENS_AT_ONCE = 1 << 20
# Sequences are numbered within their partition, from its index times this number on.
SEQUENCES_PER_PARTITION = 1 << 40


class Windows:
    """Windows of ``size`` tokens that are filled piece by piece, the longest piece first.

    Open windows wait in a leaf for their remaining capacity; a node of the tree above
    tells whether any leaf below it holds one.
    """

    def __init__(self, size: int):
        self.size, self.opened = size, 0
        self._first_leaf = 1 << size.bit_length()
        self._filled = bytearray(2 * self._first_leaf)
        self._waiting: list[list[int]] = [[] for _ in range(size + 1)]

    def place(self, length: int) -> tuple[int, int]:
        """The window that a piece goes to, the tightest that holds it or a new one, and its offset there."""
        capacity = self._tightest(length)
        if capacity is None:
            capacity, window, self.opened = self.size, self.opened, self.opened + 1
        else:
            window = self._waiting[capacity].pop()
            if not self._waiting[capacity]:
                self._mark_empty(self._first_leaf + capacity)
        if capacity > length:
            self._waiting[capacity - length].append(window)
            self._mark_filled(self._first_leaf + capacity - length)
        return window, self.size - capacity

    def _tightest(self, length: int) -> int | None:
        """The least capacity of ``length`` or more that a window has."""
        node, filled = self._first_leaf + length, self._filled
        if not filled[node]:
            while node > 1 and (node & 1 or not filled[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._first_leaf:
                node = 2 * node if filled[2 * node] else 2 * node + 1
        return node - self._first_leaf

    def _mark_filled(self, node: int) -> None:
        while node and not self._filled[node]:
            self._filled[node] = 1
            node >>= 1

    def _mark_empty(self, node: int) -> None:
        self._filled[node] = 0
        while node > 1 and not self._filled[node ^ 1]:
            node >>= 1
            self._filled[node] = 0


def pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int = WINDOW, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, start, length, doc_tokens, ids) of every piece of every text, at most ``size`` tokens long.

    A document is its token ids and ``end_id``; null and empty texts are the end id
    alone. ``start`` counts its tokens before the piece and ``ids`` are little-endian
    unsigned 32-bit integers. Rows without an id and repeated rows are documents like others.
    """
    names = [id, "start", "length", "doc_tokens", "ids"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, tokens = [], 0
        for batch in batches:
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(text_ids(value.as_py() or "", tokenizer), end_id).astype("<u4")
                for start in range(0, len(ids), size):
                    piece = ids[start : start + size]
                    held.append((key, start, len(piece), len(ids), piece.tobytes()))
                    tokens += len(piece)
                    if tokens >= TOKENS_AT_ONCE:
                        yield batch_of(held)
                        held, tokens = [], 0
        yield batch_of(held)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * len(names)
        types = [pa.int64()] * 4 + [pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    texts = docs.select(F.col(id).cast("long").alias(id), F.col(text).alias("text"))
    return texts.mapInArrow(cut, f"`{id}` long, start long, length long, doc_tokens long, ids binary")


def packed(pieces: DataFrame, size: int = WINDOW, id: str = "doc_id") -> DataFrame:
    """``pieces`` with the ``sequence_id`` that each one belongs to and its ``offset`` there.

    The pieces of a sequence follow one another from 0 on without gaps, and hold ``size`` tokens at
    most. Other columns are kept, so a table of lengths can be packed without its tokens.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, base = Windows(size), TaskContext.get().partitionId() * SEQUENCES_PER_PARTITION
        for batch in batches:
            found = np.array([windows.place(length) for length in batch.column("length").to_pylist()], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(base + found[:, 0]), pa.array(found[:, 1])], schema.names)

    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return pieces.sortWithinPartitions(F.desc("length"), id, "start").mapInArrow(place, schema)


def sequences(placed_pieces: DataFrame) -> DataFrame:
    """(sequence_id, n_tokens, ids): the tokens of each sequence, from the output of :func:`packed` over :func:`pieces`."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return placed_pieces.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), joined.alias("ids"))
