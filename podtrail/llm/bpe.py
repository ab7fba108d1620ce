"""Byte-level BPE as a streaming transducer, and its inverse.

Byte-pair merges look global, but how far bytes to the right can still change
a token is bounded by the merge list. :func:`sufficient_lookahead` computes
that bound in one pass over the merges. The encoder therefore reads a window,
emits every token that ends further than the bound before the window's end,
and moves on: memory is constant however long a run without spaces is.
"""

from __future__ import annotations

import codecs
import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

# How byte-level tokenizers cut text before merging.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# From here on, letters and digits depend on the version of Unicode, so the tokenizers library itself cuts.
VERSIONED = "\u0558"
LIBRARY_WORDS = ByteLevel(add_prefix_space=False)
# A space between two characters that are no white space always starts a word.
WORD_START = re.compile(r"(?<=\S) (?=\S)")
SPACE_RUN = re.compile(r" \s"), re.compile(r"[^\S ] ")

SLICE_CHARS = 1 << 20
REMEMBERED_PIECES = 200_000
SHORT_WORD = 40
NO_MERGE = 1 << 40


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    moved = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(moved)) for b in range(0x100)]


BYTE_LETTERS = _byte_letters()
LETTER_BYTES = {letter: byte for byte, letter in enumerate(BYTE_LETTERS)}
_TO_LETTERS = dict(enumerate(BYTE_LETTERS))


def sufficient_lookahead(merges: Iterable[tuple[str, str]]) -> int:
    """Bytes after a token that can decide whether it stays as it is.

    ``reach[t]`` is that distance for token ``t`` before the next merge. A
    merge ``(a, b)`` makes ``a`` depend on ``b`` and on all that ``b`` depends
    on; the merged token inherits what its parts depended on beyond its end.
    Raises ValueError for lists in which a merge comes before the merges that
    build its parts, because no such bound holds for them.
    """
    reach: dict[str, int] = defaultdict(int)
    built: set[str] = set()
    for a, b in merges:
        if any(len(part) > 1 and part not in built for part in (a, b)):
            raise ValueError(f"merge ({a!r}, {b!r}) precedes the merges that build it")
        beyond = reach[b]
        reach[a + b] = max(reach[a + b], beyond, reach[a] - len(b))
        reach[a] = max(reach[a], len(b) + beyond)
        built.add(a + b)
    return max(reach.values(), default=0)


def word_list(text: str) -> list[str]:
    """The words of a text, which no merge crosses."""
    if max(text, default="") < VERSIONED:
        return WORDS.findall(text)
    return [text[start:end] for _, (start, end) in LIBRARY_WORDS.pre_tokenize_str(text)]


class _Remembered(dict):
    """Values computed on first use and kept until full; common words come early, so they stay known."""

    def __init__(self, make, most: int = REMEMBERED_PIECES):
        super().__init__()
        self.make, self.most = make, most

    def __missing__(self, key):
        value = self.make(key)
        if len(self) < self.most:
            self[key] = value
        return value


class Transducer:
    """Encodes text to token ids and ids back to text for one vocabulary and merge list."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], special: dict[str, int] | None = None):
        self.vocab, self.special = vocab, special or {}
        self._id_bytes = {token: i.to_bytes(4, "little") for token, i in vocab.items()}
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.lookahead = sufficient_lookahead(merges)
        self.window = 2 * self.lookahead + 2 * max(map(len, vocab), default=1)
        size = max([*vocab.values(), *self.special.values()], default=-1) + 1
        self.token_bytes = [b""] * size
        for token, i in vocab.items():
            self.token_bytes[i] = bytes(LETTER_BYTES[c] for c in token if c in LETTER_BYTES)
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._word = _Remembered(self._word_ids)
        self._first = _Remembered(self._piece_ids)
        self._next = _Remembered(lambda piece: self._piece_ids(" " + piece))

    def forget(self) -> None:
        """Frees the memory of remembered words."""
        for remembered in (self._word, self._first, self._next):
            remembered.clear()

    def merged(self, letters: str) -> list[str]:
        """Tokens of a whole string: the lowest-ranked pair merges first, the leftmost among equals."""
        return self._merged_short(letters) if len(letters) <= SHORT_WORD else self._merged_long(letters)

    def _merged_short(self, letters: str) -> list[str]:
        """Looks for the best pair anew after each merge, which is fastest on a few letters."""
        rank, parts = self.ranks.get, list(letters)
        order = [rank(pair, NO_MERGE) for pair in zip(letters, letters[1:])]
        while order and (best := min(order)) != NO_MERGE:
            i = order.index(best)
            parts[i] += parts.pop(i + 1)
            del order[i]
            if i < len(order):
                order[i] = rank((parts[i], parts[i + 1]), NO_MERGE)
            if i:
                order[i - 1] = rank((parts[i - 1], parts[i]), NO_MERGE)
        return parts

    def _merged_long(self, letters: str) -> list[str]:
        """Keeps all pairs in a heap, so that long strings take little more than linear time."""
        parts: list[str | None] = list(letters)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        ranks, end = self.ranks, len(parts)
        heap = [(ranks[pair], i) for i, pair in enumerate(zip(letters, letters[1:])) if pair in ranks]
        heapify(heap)
        while heap:
            rank, i = heappop(heap)
            j = after[i]
            if parts[i] is None or j >= end or ranks.get((parts[i], parts[j])) != rank:
                continue
            parts[i] += parts[j]
            parts[j] = None
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if (found := ranks.get((parts[i], parts[k]))) is not None:
                    heappush(heap, (found, i))
            if (h := before[i]) >= 0 and (found := ranks.get((parts[h], parts[i]))) is not None:
                heappush(heap, (found, h))
        return [part for part in parts if part is not None]

    def stream(self, letters: Iterable[str]) -> Iterator[str]:
        """Tokens of one word given piecewise, each emitted as soon as no later byte can change it."""
        held = ""
        for more in letters:
            held += more
            while len(held) > self.window:
                stable, taken = len(held[: self.window]) - self.lookahead, 0
                for token in self.merged(held[: self.window]):
                    if taken + len(token) > stable:
                        break
                    taken += len(token)
                    yield token
                held = held[taken:]
        yield from self.merged(held)

    def _word_ids(self, word: str) -> bytes:
        letters = word.encode().decode("latin-1").translate(_TO_LETTERS)
        tokens = self.merged(letters) if len(letters) <= self.window else self.stream(
            letters[i : i + self.window] for i in range(0, len(letters), self.window)
        )
        return b"".join(map(self._id_bytes.__getitem__, tokens))

    def _piece_ids(self, piece: str) -> bytes:
        if self._special and any(token in piece for token in self.special):
            parts = self._special.split(piece)
            return b"".join(self.special[p].to_bytes(4, "little") if p in self.special else self._plain_ids(p) for p in parts)
        return self._plain_ids(piece)

    def _plain_ids(self, piece: str) -> bytes:
        words = word_list(piece)
        if len(words) == 1:  # The piece itself is remembered.
            return self._word_ids(piece)
        # Very long words are not remembered.
        return b"".join([self._word[w] if len(w) < 100 else self._word_ids(w) for w in words])

    def encode_bytes(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        done, at = [], 0
        while at < len(text):
            cut = WORD_START.search(text, at + SLICE_CHARS)
            piece = text[at : cut.start()] if cut else text[at:]
            at += len(piece)
            if any(run.search(piece) for run in SPACE_RUN):
                first, *rest = WORD_START.split(piece)
            else:
                first, *rest = piece.split(" ")
            done += [self._first[first], *map(self._next.__getitem__, rest)]
        return b"".join(done)

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(self.encode_bytes(text), "<u4")

    def decode(self, ids: Iterable[int], chunk: int = 1 << 16) -> str:
        """The text of a list of ids; bytes that are no UTF-8 become U+FFFD.

        Tokens may end inside a character, so bytes pass through an
        incremental UTF-8 state machine that carries the unfinished rest.
        """
        state = codecs.getincrementaldecoder("utf-8")("replace")
        ids = ids if isinstance(ids, np.ndarray) else np.fromiter(ids, np.int64)
        return "".join(
            state.decode(b"".join(map(self.token_bytes.__getitem__, ids[i : i + chunk].tolist())), i + chunk >= len(ids))
            for i in range(0, len(ids), chunk)
        )


@lru_cache(maxsize=2)
def load(path: str) -> Transducer:
    """The transducer for a byte-level BPE file in the JSON format of the tokenizers library."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in stored["model"]["merges"]]
    special = {token["content"]: token["id"] for token in stored["added_tokens"]}
    return Transducer(stored["model"]["vocab"], merges, special)


def _encoded(transducer: Transducer, texts: pa.Array) -> pa.Array:
    ids, ends = bytearray(), [0]
    for text in texts:
        ids += transducer.encode_bytes(text.as_py() or "")
        ends.append(len(ids) // 4)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, "<i4")))


def _decoded(transducer: Transducer, rows: pa.Array) -> pa.Array:
    return pa.array((transducer.decode(r.values.to_numpy()) if r.is_valid else "" for r in rows), pa.string())


def _there_and_back(transducer: Transducer, texts: pa.Array) -> pa.Array:
    ids = _encoded(transducer, texts)
    return pa.StructArray.from_arrays([ids, _decoded(transducer, ids)], ["ids", "text"])


def _converted(column: Column, tokenizer: str, convert: Callable[[Transducer, pa.Array], pa.Array], kind: str) -> Column:
    @F.arrow_udf(kind)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transducer = load(tokenizer)
        try:
            for batch in batches:
                yield convert(transducer, batch)
        finally:  # The worker goes on to other tasks, which may need the memory.
            transducer.forget()

    return run(column)


def token_ids(text: Column, tokenizer: str) -> Column:
    """Token ids (array<int>) of each whole text; null and empty texts have none.

    ``tokenizer`` is a file path that every worker can open.
    """
    return _converted(text, tokenizer, _encoded, "array<int>")


def token_text(ids: Column, tokenizer: str) -> Column:
    """The text that token ids (array<int>) stand for; null gives the empty text."""
    return _converted(ids, tokenizer, _decoded, "string")


def round_trip(text: Column, tokenizer: str) -> Column:
    """The token ids of each whole text and the text that they decode to, as a struct of ``ids`` and ``text``.

    Both come from one pass; :func:`token_text` over :func:`token_ids` would encode twice where the ids are kept too.
    """
    return _converted(text, tokenizer, _there_and_back, "struct<ids: array<int>, text: string>")
