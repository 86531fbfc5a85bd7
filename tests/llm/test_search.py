"""Ranked search equals scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from wellspring.llm import search, words

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def score_all(docs, items, k):
    counts = [(doc, Counter(terms(text))) for doc, text in docs]
    filled = [c for _, c in counts if c]
    n, total = len(filled), sum(sum(c.values()) for c in filled)
    holding = Counter(t for c in filled for t in c)
    rows = set()
    for item, text in items:
        scored = []
        for doc, c in counts:
            m = 50 + 50 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if c[t])
            if score > 0:
                scored.append((-score, doc))
        rows |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)}
    return rows


# made-up texts over few words, so that scores tie and common terms weigh nothing
@pytest.mark.parametrize("piece_bytes,block_terms", [(4 << 20, 1 << 18), (900, 9)])
def test_equals_scoring_everything(spark, monkeypatch, piece_bytes, block_terms):
    monkeypatch.setattr(search, "in_pieces", lambda batches, text: words.in_pieces(batches, text, piece_bytes))
    monkeypatch.setattr(search, "BLOCK_TERMS", block_terms)
    rng = random.Random(3)
    vocabulary = ["the"] * 30 + ["and"] * 15 + [f"w{i // 3}" for i in range(120)] + ["Öl", "x-ray", "2nd"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(1, 60))) for _ in range(200)]
    texts += [None, "", "?!", texts[0], texts[0], "the " * 3000]
    docs = list(enumerate(texts))
    items = [(i, " ".join(rng.choices(vocabulary, k=12))) for i in range(8)] + [(8, None), (9, "unheard of"), (10, texts[0])]
    made = spark.createDataFrame([*docs, (None, "w1")], "doc_id long, text string")
    asked = spark.createDataFrame([*items, items[0], (None, "w1")], "item_id long, text string")
    found = search.search(made.repartition(3), asked, k=10)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in found.collect()} == score_all(docs, items, 10)


def test_a_pair_is_bound_by_what_its_terms_have_together():
    # two common terms that never peak in the same document
    block = search.Block(np.array([5, 6]), np.array([10, 10]), np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1]), np.array([9, 1, 1, 9]), (np.array([100, 100]), 2, 20))
    alone = block.highest.sum()
    assert max(block.impact[0] + block.impact[2], block.impact[1] + block.impact[3]) == block.pair_bound(0, 1) < alone
    assert block.bounds(np.array([0, 1]))[0] == block.pair_bound(0, 1)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search.search(none, items).count() == 0
    assert search.search(none, items.limit(0)).count() == 0
