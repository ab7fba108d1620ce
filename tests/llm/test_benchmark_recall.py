"""How many planted benchmark items are found, for large, short and reworded benchmarks. All texts are made up for the tests."""

import random

import numpy as np
import pytest

from podtrail.llm import decontaminate

WORDS = ["".join(random.Random(k).choices("abcdefghijklmnop", k=2 + k % 9)) for k in range(8000)]
SHARES = np.cumsum(1 / np.arange(3, len(WORDS) + 3))


def prose(rng, n):
    """Words with the frequencies of a natural language: a few make up most of a text."""
    return rng.choices(WORDS, cum_weights=SHARES, k=n)


@pytest.mark.parametrize("n_items, shortest, longest, changed", [(300, 15, 59, 0), (2000, 15, 59, 0), (2000, 8, 8, 0), (2000, 15, 59, 0.15)])
def test_planted_items_are_found(spark, n_items, shortest, longest, changed):
    rng = random.Random(n_items + shortest)
    items = [prose(rng, rng.randint(shortest, longest)) for _ in range(n_items)]
    texts = []
    for item in items[:300]:
        copy = [prose(rng, 1)[0] if rng.random() < changed else word for word in item]
        texts.append(" ".join(prose(rng, rng.randint(0, 300)) + copy + prose(rng, 200)))
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string").repartition(8)
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    found = {(row.doc_id, row.item_id) for row in decontaminate.leaks(docs, benchmark).collect()}
    assert sum((k, k) in found for k in range(300)) >= 270
