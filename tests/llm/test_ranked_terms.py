"""Ranked search against scoring every document, on texts made up for the test."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from pumpsignal.llm import ranked_terms

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute_force(docs, items, best):
    found = [(i, Counter(TERM.findall(lowered(t)))) for i, t in docs]
    filled, total = sum(bool(c) for _, c in found), sum(sum(c.values()) for _, c in found)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, counts in found:
            score, n = 0, sum(counts.values())
            for term in TERM.findall(lowered(text)):
                if counts[term]:
                    df = sum(c[term] > 0 for _, c in found)
                    m = 100 - 25 + 25 * n * filled // total
                    score += math.floor(1000 * math.log((2 * filled + 2) / (2 * df + 1))) * (10 ** 9 * counts[term] // (1000 * counts[term] + 12 * m))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:best], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("block,item_terms", [(1 << 14, 1 << 16), (7, 4)])
def test_search_equals_scoring_every_document(spark, monkeypatch, block, item_terms):
    rng = random.Random(block)
    vocabulary = ["the", "The", "a1", "É", "é", "ΣΑ", "x-y", "it's", "12", *(f"w{i}" for i in range(60))]
    text = lambda n: " ".join(rng.choice(vocabulary[:rng.choice([5, 20, 69])]) for _ in range(n))
    docs = [(i, text(rng.randrange(1, 60))) for i in range(150)]
    docs += [(1000 - i, docs[3][1]) for i in range(40)]  # copies: more ties than places
    docs += [(2000, None), (2001, ""), (2002, "?! .."), (None, docs[5][1]), (7, docs[7][1]), (2003, "w1 " * 5000)]
    items = [(1, text(12)), (2, docs[3][1]), (3, None), (4, "nowhere found"), (5, "the THE the w1"), (6, "-")]
    monkeypatch.setattr(ranked_terms, "ITEM_TERMS", item_terms)
    rng.shuffle(docs)
    table = spark.createDataFrame([(*d, 1, 1) for d in docs], "doc_id long, text string, item long, score int").repartition(3)
    wanted = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, item string")
    got = sorted(map(tuple, ranked_terms.search(table, wanted, best=10, block_docs=block).collect()), key=str)
    assert got == brute_force(docs, items, 10)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_terms.search(docs.where("false"), items).collect() == []
    assert ranked_terms.search(docs, items.where("false")).collect() == []
    assert [tuple(r)[:3] for r in ranked_terms.search(docs, items).collect()] == [(1, 1, 1)]


def test_treap_finds_a_clear_winner():
    rng = np.random.default_rng(0)
    cells = np.unique(rng.integers(0, 64 * 4096, 40_000))
    impacts = rng.integers(1, 100, len(cells))
    impacts[cells == cells[20_000]] = 10_000
    treap = ranked_terms.Treap(cells // 4096, cells % 4096, impacts, 12)
    columns, scores = treap.best(np.array([cells[20_000] // 4096]), np.array([3]), 1)
    assert columns.tolist() == [cells[20_000] % 4096] and scores.tolist() == [30_000]
