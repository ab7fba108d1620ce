"""Benchmark passages inside documents, copied or paraphrased.

Benchmark items become TF-IDF vectors, with document frequencies counted over
the whole corpus, and a randomised singular value decomposition gives each of
their words a short latent vector. Documents are read in half-overlapping
windows; the sum of a window's word vectors is compared with all items at once.
The cosine that makes a candidate depends on both: it is the one that a window
reaches if it holds MIN_HELD of the item's weight, so that short items and
those that the latent space shows badly are found too. Candidates are then settled word by word: the longest common
subsequence must cover most of the item, and the item's closing words, its
answer, must be there too.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ITEMS = 100_000
LATENT = 64
# Larger benchmarks get a dimension for so many items, while the vectors of all words stay within LATENT_NUMBERS (64 MB).
ITEMS_PER_DIMENSION = 8
MAX_LATENT = 256
LATENT_NUMBERS = 1 << 24
BLOCK = 10
WINDOWS = (20, 40, 80)
MIN_HELD = 0.65
MIN_COMMON = 0.7
ANSWER_WORDS = 6
MIN_ANSWER = 0.5
# Text whose windows are held as vectors at one time, beside the last document's rest.
PORTION_BYTES = 1 << 20
REMEMBERED_WORDS = 200_000
SUMMED_TERMS = 4096
_EDGES = string.punctuation + "“”«»„’‘…–—"


class _Numbers(dict):
    """The number of each word as written; words that no item has get ``other``."""

    def __init__(self, terms: dict[str, int], other: int):
        super().__init__()
        self.terms, self.other = terms, other

    def __missing__(self, word: str) -> int:
        found = self.terms.get(word.strip(_EDGES), self.other)
        if len(self) < REMEMBERED_WORDS:
            self[word] = found
        return found


def portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch (id, text) in order, cut between documents about every PORTION_BYTES of text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(ends // PORTION_BYTES)) + 1).tolist(), batch.num_rows]
    return (batch.slice(lo, hi - lo) for lo, hi in zip(cuts, cuts[1:]) if hi > lo)


def words(text: str) -> list[str]:
    """Words in lower case without punctuation around them."""
    return [w for w in (w.strip(_EDGES) for w in text.lower().split()) if w]


def common_words(item: list, passage: list) -> int:
    """Length of the longest common subsequence; a bit of ``row`` stands for each word of ``item``."""
    masks: dict = {}
    for k, word in enumerate(item):
        masks[word] = masks.get(word, 0) | 1 << k
    full = row = (1 << len(item)) - 1
    for word in passage:
        if hit := row & masks.get(word, 0):
            row = (row + hit | row - hit) & full
    return len(item) - row.bit_count()


def document_frequencies(docs: DataFrame, text: str, terms: dict[str, int]) -> np.ndarray:
    """In how many documents each term occurs, over all rows; the last entry counts the documents."""
    size = len(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, found = _Numbers(terms, size), Counter()
        for batch in batches:
            for value in batch.column(0):
                found.update({*map(numbers.__getitem__, (value.as_py() or "").lower().split()), size})
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.int64())], ["term", "n"])

    rows = docs.select(text).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    totals = np.zeros(size + 1)
    for row in rows:
        totals[row["term"]] = row["n"]
    return totals


def latent_terms(passages: DataFrame, weights: np.ndarray, rank: int, rounds: int = 2, seed: int = 7) -> np.ndarray:
    """A latent vector for each term, from a randomised SVD of the TF-IDF matrix of ``passages`` (column ``terms``, array<int>).

    The matrix stays distributed: every round multiplies its parts with a thin
    basis and adds up the products on the executors, some terms at a time. One sum of
    terms x rank numbers reaches the driver.
    """
    parts = passages.select("terms").repartition(8).persist()

    def product(basis: np.ndarray, gram: bool) -> np.ndarray:
        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((basis.shape[1] if gram else len(basis), basis.shape[1]))
            for batch in batches:
                for row in batch.column(0):
                    terms, times = np.unique(row.values.to_numpy(), return_counts=True)
                    values = times * weights[terms]
                    values = values / (np.linalg.norm(values) or 1)
                    projected = values @ basis[terms]
                    if gram:
                        total += np.outer(projected, projected)
                    else:
                        total[terms] += np.outer(values, projected)
            for first in range(0, len(total), SUMMED_TERMS):
                yield pa.RecordBatch.from_arrays([pa.array([first]), pa.array([total[first : first + SUMMED_TERMS].tobytes()])], ["first", "total"])

        def add(products: pa.Table) -> pa.Table:
            total = sum(np.frombuffer(product.as_py()) for product in products["total"])
            return pa.table({"first": products["first"][:1], "total": [total.tobytes()]})

        schema = "first long, total binary"
        sums = parts.mapInArrow(multiply, schema).groupBy("first").applyInArrow(add, schema).collect()
        return np.concatenate([np.frombuffer(row["total"]) for row in sorted(sums)]).reshape(-1, basis.shape[1])

    basis = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(weights), min(rank + 8, len(weights)))))[0]
    for _ in range(rounds):
        basis = np.linalg.qr(product(basis, gram=False))[0]
    _, turned = np.linalg.eigh(product(basis, gram=True))
    parts.unpersist()
    return basis @ turned[:, ::-1][:, :rank]


def leaks(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", item: str = "item_id",
          item_text: str = "text") -> DataFrame:
    """(id, item, common) for every document and benchmark item found in it; ``common`` is the share of the item's words found in order.

    Whole texts are searched, and every pair is returned once however often the
    passage occurs in a document. Null and empty texts and items match nothing;
    repeated rows of ``docs`` give repeated pairs. The benchmark is held in memory: above MAX_ITEMS
    items a ValueError asks to search it in parts.
    """
    rows = benchmark.select(F.col(item).alias("item"), F.col(item_text).alias("text")).where("text IS NOT NULL").limit(MAX_ITEMS + 1).collect()
    if len(rows) > MAX_ITEMS:
        raise ValueError(f"the benchmark has over {MAX_ITEMS} items; search it in parts")
    items = [(row["item"], found) for row in rows if (found := words(row["text"]))]
    out = f"`{id}` {docs.schema[id].dataType.simpleString()}, `{item}` {benchmark.schema[item].dataType.simpleString()}, common double"
    spark = docs.sparkSession
    if not items:
        return spark.createDataFrame([], out)
    terms = {word: k for k, word in enumerate(sorted({word for _, found in items for word in found}))}
    other = len(terms)
    frequency = document_frequencies(docs, text, terms)
    weights = np.log((1 + frequency[-1]) / (1 + np.append(frequency[:-1], 0)))
    numbered = [[terms[word] for word in found] for _, found in items]
    passages = spark.createDataFrame([(found,) for found in numbered], "terms array<int>")
    rank = min(max(LATENT, len(items) // ITEMS_PER_DIMENSION), MAX_LATENT, max(1, LATENT_NUMBERS // other), other)
    latent = np.zeros((other + 2, rank), np.float32)  # Words that no item has and the padding between documents weigh nothing.
    latent[:other] = weights[:other, None] * latent_terms(passages, weights[:other], rank)
    sums = np.array([latent[found].sum(0) for found in numbered])
    # A window's product with one of these is its cosine with the item, times how much longer its vector is: the share of the item that it holds.
    sums /= np.maximum((sums**2).sum(1, keepdims=True), 1e-12)
    by_window = {}
    for size in WINDOWS:
        longest = size * 3 // 4 if size < WINDOWS[-1] else np.inf
        members = [k for k, found in enumerate(numbered) if size * 3 // 8 < len(found) <= longest or (size == WINDOWS[0] and len(found) <= longest)]
        by_window[size] = members, sums[members]
    keys = [key for key, _ in items]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = _Numbers(terms, other)
        for batch in (part for whole in batches for part in portions(whole)):
            ids = [np.fromiter(map(numbers.__getitem__, (t.as_py() or "").lower().split()), np.int32) for t in batch.column(1)]
            found = _matches(ids)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array([d for d, _ in found], pa.int64())),
                 pa.array([keys[k] for _, k in found], key_type), pa.array(list(found.values()), pa.float64())], [id, item, "common"])

    def _matches(ids: list[np.ndarray]) -> dict[tuple[int, int], float]:
        """{(document, item): common} for one batch; documents follow one another in a row of blocks."""
        blocks = np.array([-(-len(d) // BLOCK) for d in ids])
        first = np.concatenate([[0], np.cumsum(blocks)])
        line = np.full((first[-1] + WINDOWS[-1] // BLOCK) * BLOCK, other + 1, np.int32)
        for at, doc in zip(first, ids):
            line[at * BLOCK : at * BLOCK + len(doc)] = doc
        line = line.reshape(-1, BLOCK)
        sums, found = np.concatenate([latent[part].sum(1) for part in np.array_split(line, len(line) * rank // 1_000_000 + 1)]), {}
        for size, (members, queries) in by_window.items():
            half = size // BLOCK // 2
            if half > 1:
                sums = sums[: len(sums) // 2 * 2].reshape(len(sums) // 2, 2, -1).sum(1)
            windows = sums[:-1] + sums[1:]
            step = max(1, 4_000_000 // max(1, len(members)))
            for part in range(0, len(windows) if members else 0, step):
                near = windows[part : part + step] @ queries.T >= MIN_HELD
                for window, q in zip(*np.nonzero(near)):
                    start, k = (part + int(window)) * half, members[q]
                    for d in range(np.searchsorted(first, start, "right") - 1, len(ids)):
                        if first[d] >= start + 2 * half:
                            break
                        lo = max(0, (start - half - first[d]) * BLOCK)
                        passage = ids[d][lo : max(0, (start + 3 * half - first[d]) * BLOCK + len(numbered[k]))].tolist()
                        common = common_words(numbered[k], passage) / len(numbered[k])
                        answer = numbered[k][-ANSWER_WORDS:]
                        if common >= MIN_COMMON and common_words(answer, passage) >= MIN_ANSWER * len(answer):
                            found[d, k] = max(common, found.get((d, k), 0))
        return found

    key_type = pa.array(keys).type
    return docs.select(id, text).mapInArrow(search, out)
