"""Personal data in text: exact patterns, and a conditional random field for what they miss.

Patterns find addresses, IP numbers, payment cards and international phone
numbers by their full syntax. A linear-chain conditional random field over
word shapes, trained on the small table of ``labelled_text``, adds spans that
have no fixed syntax, such as passwords and access tokens. It reads the words
around every digit or at-sign, since all of its kinds contain one, and decodes
many such passages at once with the Viterbi algorithm.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from podtrail.llm.labelled_text import EXAMPLES

KINDS = ("email", "ip", "card", "phone", "secret")
TAGS = ("", "email", "phone", "secret")
AROUND = 3
_ADDRESS = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_ADDRESS_START = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TRIGGER = re.compile(r"[0-9@]|[(\[]at[)\]]")
_WORD = re.compile(r"\S+")
_VALUE = re.compile(r"[\"'(\[]*(.*?)[\"')\],.;:!?#*$%&|<>]*\Z", re.S)


def luhn(digits: str) -> bool:
    """Whether the last digit is the checksum of the others."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _is_byte(digits: str) -> bool:
    """Whether a number is 255 at most, however many zeros lead it."""
    value = digits.lstrip("0")
    return len(value) <= 3 and int(value or 0) <= 255


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    """Matches of _ADDRESS from left to right. A failed run of letters isn't tried again from its middle, so long runs cost linear time."""
    at = 0
    while found := _ADDRESS.match(text, at) or _ADDRESS_START.search(text, at):
        at = found.end()
        yield found.span()


def exact_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all pattern matches that pass their checks."""
    spans = [(*span, "email") for span in _addresses(text)] if "@" in text else []
    if not re.search("[0-9]", text):
        return spans
    spans += [(*m.span(), "ip") for m in _IP.finditer(text) if all(_is_byte(part) for part in m[0].split("."))]
    for kind, pattern, least, most in (("card", _CARD, 14, 19), ("phone", _PHONE, 10, 15)):
        for m in pattern.finditer(text):
            digits = re.sub(r"[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == "phone" or luhn(digits)):
                spans.append((*m.span(), kind))
    return spans


def shape(word: str) -> str:
    """A word's form: runs of letters and digits become one sign each; long mixtures are told by their length."""
    core = _VALUE.match(word)[1] or word
    if len(core) >= 12 and core.isalnum() and not core.isdigit() and re.search("[0-9]", core):
        return "mixed-long" if len(core) >= 18 else "mixed"
    digits = re.sub(r"[0-9]+", lambda m: str(min(9, len(m[0]))), core)
    return re.sub(r"[^\W\d_]+", "a", digits)[:12] if re.search(r"[0-9@(\[=:]", core) else "a" if core.isalnum() else core[:2]


def features(words: list[str]) -> list[tuple[str, str, str]]:
    """For each word its shape and those of its neighbours."""
    shapes = ["", *map(shape, words), ""]
    return [(f"0{own}", f"<{before}", f">{after}") for before, own, after in zip(shapes, shapes[1:], shapes[2:])]


def labelled(line: str) -> tuple[list[str], list[int]]:
    """Words and tags of an example line."""
    tags, plain, at = [], "", 0
    for m in re.finditer(r"\[(email|phone|secret):((?:[^\[\]]|\[[^\]]*\])*)\]", line):
        plain += line[at : m.start()]
        tags.append((len(plain), len(plain) + len(m[2]), TAGS.index(m[1])))
        plain, at = plain + m[2], m.end()
    plain += line[at:]
    words = [m for m in _WORD.finditer(plain)]
    return [m[0] for m in words], [next((t for a, b, t in tags if m.start() < b and m.end() > a), 0) for m in words]


class RandomField:
    """A linear-chain conditional random field; ``emit`` has a row of tag scores for each feature, the last for unknown ones."""

    def __init__(self, index: dict[str, int], emit: np.ndarray, move: np.ndarray):
        self.index, self.emit, self.move = index, emit, move

    def scores(self, words: list[str]) -> np.ndarray:
        rows = np.array([[self.index.get(f, len(self.index)) for f in fs] for fs in features(words)], np.int64).reshape(-1, 3)
        return self.emit[rows].sum(1)

    def decode(self, passages: list[list[str]]) -> list[np.ndarray]:
        """The likeliest tags of many word lists: Viterbi, one step for all lists at a time."""
        order = np.argsort([-len(p) for p in passages], kind="stable")
        scores, best = [self.scores(passages[k]) for k in order], np.zeros((0, len(self.move)))
        back: list[np.ndarray] = []
        running = len(scores)
        for step in range(len(scores[0]) if scores else 0):
            while len(scores[running - 1]) <= step:  # The shortest lists end first.
                running -= 1
            now = np.array([s[step] for s in scores[:running]])
            if step:
                ways = best[: len(now), :, None] + self.move
                back.append(ways.argmax(1))
                best[: len(now)] = ways.max(1) + now
            else:
                best = now
        tags: list = [None] * len(passages)
        for row, k in enumerate(order):
            path = [int(best[row].argmax())] if len(scores[row]) else []
            for step in range(len(scores[row]) - 1, 0, -1):
                path.append(int(back[step - 1][row, path[-1]]))
            tags[k] = np.array(path[::-1], np.int64)
        return tags


def train(lines: list[str], steps: int = 300, rate: float = 0.3, decay: float = 0.01) -> RandomField:
    """Maximum likelihood by gradient steps; the expected counts come from the forward-backward algorithm."""
    data = [labelled(line) for line in lines]
    index: dict[str, int] = {}
    rows = [np.array([[index.setdefault(f, len(index)) for f in fs] for fs in features(words)]) for words, _ in data]
    size, emit, move = len(TAGS), np.zeros((len(index) + 1, len(TAGS))), np.zeros((len(TAGS), len(TAGS)))
    squares = [np.full_like(emit, 1e-8), np.full_like(move, 1e-8)]
    for _ in range(steps):
        gains = [-decay * emit, -decay * move]
        for row, (_, tags) in zip(rows, data):
            score = emit[row].sum(1)
            ahead, behind = np.zeros_like(score), np.zeros_like(score)
            ahead[0] = score[0]
            for t in range(1, len(score)):
                ahead[t] = np.logaddexp.reduce(ahead[t - 1][:, None] + move, 0) + score[t]
                behind[-t - 1] = np.logaddexp.reduce(move + score[-t] + behind[-t], 1)
            total = np.logaddexp.reduce(ahead[-1])
            np.add.at(gains[0], row, (np.eye(size)[tags] - np.exp(ahead + behind - total))[:, None])
            for t in range(1, len(score)):
                gains[1][tags[t - 1], tags[t]] += 1
                gains[1] -= np.exp(ahead[t - 1][:, None] + move + score[t] + behind[t] - total)
        for weights, gain, square in zip((emit, move), gains, squares):
            square += gain**2
            weights += rate * gain / np.sqrt(square)
    return RandomField(index, emit, move)


@lru_cache(maxsize=1)
def trained() -> RandomField:
    """The field trained on the labelled table; the same on every machine."""
    return train(EXAMPLES)


def passages(text: str) -> list[list[re.Match]]:
    """Words around every digit or at-sign, as lists that do not overlap and stay within a line."""
    found, at = [], 0
    while trigger := _TRIGGER.search(text, at):
        start, end = text.rfind("\n", at, trigger.start()) + 1 or at, text.find("\n", trigger.start())
        words = list(_WORD.finditer(text, start, len(text) if end < 0 else end))
        marked = [k for k, m in enumerate(words) if _TRIGGER.search(m[0])]
        last = -1
        for k in marked:
            fresh = words[max(last + 1, k - AROUND) : k + AROUND + 1]
            if fresh:
                joined = found and last >= k - AROUND - 1 and last >= 0
                found[-1].extend(fresh) if joined else found.append(fresh)
                last = max(last, min(len(words) - 1, k + AROUND))
        at = len(text) if end < 0 else end + 1
    return found


def spans(texts: list[str], field: RandomField) -> list[list[dict]]:
    """All spans of each text by start, then kind; those of the field only where no pattern matched."""
    known = [exact_spans(text) for text in texts]
    asked = [(k, words) for k, text in enumerate(texts) for words in passages(text)]
    added: list[list[tuple[int, int, str]]] = [[] for _ in texts]
    for (k, words), tags in zip(asked, field.decode([[m[0] for m in words] for _, words in asked])):
        for at, tag in enumerate(tags):
            if not tag:
                continue
            word = words[at]
            start, end = word.start() + _VALUE.match(word[0]).start(1), word.start() + _VALUE.match(word[0]).end(1)
            if at and tags[at - 1] == tag and added[k]:
                added[k][-1] = (added[k][-1][0], end, TAGS[tag])
            else:
                added[k].append((word.start() if TAGS[tag] == "phone" else start, end, TAGS[tag]))
    return [
        [{"kind": kind, "start": a, "end": b, "exact": exact} for a, b, kind, exact in sorted(
            [(a, b, kind, True) for a, b, kind in exact_found]
            + [(a, b, kind, False) for a, b, kind in more if a < b and not any(a < y and x < b for x, y, _ in exact_found)],
            key=lambda s: (s[0], KINDS.index(s[2]), s[1]))]
        for exact_found, more in zip(known, added)]


def personal_spans(text: Column) -> Column:
    """Personal data in each whole text: array of (kind, start, end, exact), positions in code points.

    ``exact`` tells patterns from the random field. Null and empty texts have none.
    """
    field = trained()
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("exact", pa.bool_())]))

    @F.arrow_udf("array<struct<kind: string, start: long, end: long, exact: boolean>>")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array(spans([t.as_py() or "" for t in texts], field), kind)

    return found(text)
