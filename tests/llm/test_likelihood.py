"""The byte model against a plain recursive context tree, and text scores against plain counting."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pumpsignal.llm import likelihood


def tree_probability(data, depth):
    """Weighted probability of (context, bit) pairs, contexts nearest symbol first: estimator and subtrees count half each."""
    zeros, ones = (sum(bit == b for _, bit in data) for b in (0, 1))
    estimate = math.exp(math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1)) / math.pi
    if depth == likelihood.DEPTH:
        return estimate
    symbols = {context[depth] for context, _ in data}
    return estimate / 2 + math.prod(tree_probability([d for d in data if d[0][depth] == s], depth + 1) for s in symbols) / 2


def coded_bits(text):
    """(choices made so far, context, bit) for the bytes of a short text and its end."""
    stream = b" " + text + b" \n"
    for i in range(1, len(stream)):
        context = tuple(stream[i - back] if back <= i else 0 for back in range(1, likelihood.DEPTH + 1))
        for choice in range(8):
            yield (1 << choice) | stream[i] >> 8 - choice, context, stream[i] >> 7 - choice & 1


def test_word_scores_equal_a_plain_context_tree(spark):
    """Contexts reach over the spaces between words."""
    counts = {b"the": 5, b"then a hen": 2, b"hen": 1, b"\xc3\xa9 the": 3, b"a": 4, b"a ten the": 2}
    docs = spark.createDataFrame([(i, text.decode()) for i, text in enumerate(counts) for _ in range(counts[text])], "doc_id long, text string")
    got = {r["doc_id"]: r["score"] for r in likelihood.score_texts(docs.repartition(3), F.lit(True)).collect()}
    seen = {}
    for text, times in counts.items():
        for node, context, bit in coded_bits(text):
            seen.setdefault(node, []).extend([(context, bit)] * times)
    for i, text in enumerate(counts):
        want = sum(math.log10(tree_probability(seen[node] + [(context, bit)], 0) / tree_probability(seen[node], 0))
                   for node, context, bit in coded_bits(text))
        assert got[i] == pytest.approx(want, abs=1e-9), text


def test_grams_are_the_same_wherever_slices_are_cut(monkeypatch):
    texts = [[b"then", b"a", b"hen", b"\n"], [b"\n"], [b"ten", b"\n"]]
    want = []
    for i, words in enumerate(texts):
        stream = bytes(likelihood.DEPTH - 1) + b" " + b" ".join(words)
        for end in range(likelihood.DEPTH, len(stream)):
            context = int.from_bytes(stream[end - likelihood.DEPTH:end], "little")
            want.append((context << 8 | stream[end], i))
    for cut in (1, 3, 7, 1000):
        monkeypatch.setattr(likelihood, "SLICE", cut)
        got = [(int(g), int(o)) for grams, owner in likelihood.text_grams(texts) for g, o in zip(grams, owner, strict=True)]
        assert got == want, cut


def test_a_word_is_likelier_after_the_word_it_followed(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(["red fox", "big cat"] * 20 + ["red cat", "red fox"])], "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in likelihood.score_texts(docs, F.col("doc_id") < 40).collect()}
    assert scores[41] > scores[40] + 1


def test_bytes_after_one_context_share_one_unit_of_probability(spark):
    for context in (b" ", b" ab"):  # one that was seen, and one that was seen with two bytes only
        near = sum(symbol << 8 * (likelihood.DEPTH - i) for i, symbol in enumerate(reversed(context)))
        learned = {ord("a"): 7, ord("e"): 1}
        rows = [(near | byte, learned.get(byte, 0)) for byte in range(256)] + [(ord("x") << 8 * likelihood.DEPTH | 5, 4)]
        scores = likelihood._gram_scores(spark.createDataFrame(rows, "gram long, learned long")).collect()
        assert sum(10 ** r["score"] for r in scores if r["gram"] != rows[-1][0]) == pytest.approx(1)


@pytest.mark.parametrize("frequent,block", [(200_000, 4_000_000), (2, 5)])
def test_text_scores_equal_plain_counts(spark, monkeypatch, frequent, block):
    """Odd rows: NULL and empty texts, repeated rows, very long words; the bounds on what tasks hold change nothing."""
    monkeypatch.setattr(likelihood, "FREQUENT", frequent)
    texts = [None, "", "The cat\n the  CAT \x0b dog", "the dog", "the dog", "É é É", "x" * 5000 + " cat", "unseen words only", " \t "]
    rows = [(i % 8, t, i not in (7, 3), "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fit boolean, word string")
    words = [[*(t or "").encode().lower().split(), b"\n"] for t in texts]
    learned = Counter(w for ws, r in zip(words, rows) if r[2] for w in ws)
    total = sum(learned.values())
    got = likelihood.score_texts(docs, F.col("fit")).collect()
    if frequent == 2:
        monkeypatch.setattr(likelihood, "BLOCK", block)
        again = likelihood.score_texts(docs, F.col("fit")).collect()
        assert sorted(round(r["score"], 8) for r in again) == sorted(round(r["score"], 8) for r in got)
    want = sorted((r[0], len(ws), sum(learned[w] > 0 for w in ws),
                   round(sum(math.log10((learned[w] + 0.1) / (total + 0.1 * (len(learned) + 1))) for w in ws), 8)) for r, ws in zip(rows, words))
    assert sorted((r["doc_id"], r["n_tokens"], r["n_known"], round(r["base_score"], 8)) for r in got) == want
    assert all(r["train_tokens"] == total and r["score"] < 0 and r["bits_per_byte"] > 0 for r in got)


def test_tables_without_rows_or_without_texts_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert likelihood.score_texts(docs.where("false"), F.lit(True)).collect() == []
    row = likelihood.score_texts(docs, F.lit(None).cast("boolean")).first()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (3, 0, 0) and row["score"] < 0
