"""How likely a text is under a byte model of the corpus, by context-tree weighting.

A text is a sequence of words and an end, parted by single spaces.  Every byte is coded as
eight binary choices.  Each choice is predicted from the bytes before it in the text, across words, mixing the
Krichevsky-Trofimov estimates of all context lengths from 0 to ``DEPTH`` with the weights that the
corpus earned them (Willems, Shtarkov and Tjalkens, 1995).

Nothing of the corpus is left out: words are counted by Spark, and so are the byte sequences of the texts.  Those
that end in the same two context bytes form a subtree that one task weighs; the two levels above all subtrees are
weighed together.  Only tables of bounded size are sent to tasks: the most frequent words and byte sequences.
The others are joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpsignal.llm.common import written

DEPTH = 5                  # bytes of context
SHARED = 2                 # levels above the subtrees
FREQUENT = 200_000         # words whose scores every task holds
LONGEST_FREQUENT = 64      # bytes; longer words are joined
BLOCK = 2_000_000          # byte sequences whose scores every task holds
SLICE = 1 << 20            # bytes of text turned into byte sequences at a time
END = b"\n"                # the end of a text, counted as a word
_COUNTED = 500_000         # distinct words a task gathers before it passes them on


def _words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased, and the end."""
    return (text.encode().lower().split() if text else []) + [END]


def _count_words(docs: DataFrame) -> DataFrame:
    """(word, learned, seen): occurrences in the texts to learn from, and in all."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            words = [*learned.keys() | other.keys()]
            return pa.record_batch([pa.array(words, pa.binary()), pa.array([learned[w] for w in words], pa.int64()),
                                    pa.array([learned[w] + other[w] for w in words], pa.int64())], ["word", "learned", "seen"])

        learned, other = Counter(), Counter()
        for batch in batches:
            for text, learn in zip(batch["text"], batch["learn"]):
                (learned if learn.as_py() else other).update(_words(text.as_py()))
                if len(learned) + len(other) > _COUNTED:
                    yield rows()
                    learned, other = Counter(), Counter()
        yield rows()

    return docs.select("text", "learn").mapInArrow(count, "word binary, learned long, seen long") \
        .groupBy("word").agg(F.sum("learned").alias("learned"), F.sum("seen").alias("seen"))


def _in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut to about ``SLICE`` bytes of text each, so that arrays over their bytes stay small."""
    for batch in batches:
        part = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // SLICE
        for a, b in pairwise([0, *np.flatnonzero(np.diff(part)) + 1, batch.num_rows]):
            yield batch.slice(a, b - a)


def text_grams(texts: list[list[bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every byte of ``texts`` (lists of words) with its context, and the number of the text it belongs to; a slice at a time.

    A gram is a whole number: the context bytes, the nearest highest, then the byte itself.  A text has
    a space before it, which belongs to the context; in front of it are zeros.
    """
    fronted = [bytes(DEPTH - 1) + b" " + b" ".join(words) for words in texts]
    ends = np.cumsum([len(t) for t in fronted], dtype=np.int64) - DEPTH  # a byte has the place where its context begins
    data = np.frombuffer(b"".join([*fronted, bytes(7 - DEPTH)]), np.uint8)
    windows = np.ndarray(max(len(data) - 7, 0), "<i8", data, strides=(1,))  # the eight bytes from each place on
    coded = np.ones(len(windows), bool)
    coded[(ends[:-1, None] + np.arange(DEPTH)).ravel()] = False  # what stands before a text is no part of it
    for start in range(0, len(windows), SLICE):
        stop = min(start + SLICE, len(windows))
        grams = (windows[start:stop] & (1 << 8 * DEPTH) - 1) << 8 | data[start + DEPTH:stop + DEPTH]
        owner = np.repeat(np.arange(len(texts)), np.diff(np.clip(ends, start, stop), prepend=start))
        yield grams[coded[start:stop]], owner[coded[start:stop]]


def _count_grams(docs: DataFrame) -> DataFrame:
    """(gram, learned): occurrences in the texts to learn from, 0 for grams that only other texts have."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            grams, counts = (np.concatenate(c) for c in zip(*found))
            kinds, place = np.unique(grams, return_inverse=True)
            return pa.record_batch([pa.array(kinds), pa.array(np.bincount(place, counts, len(kinds)).astype(np.int64))], ["gram", "learned"])

        found, held = [], 0
        for batch in _in_slices(batches):
            learn = batch["learn"].to_numpy(zero_copy_only=False)
            for grams, owner in text_grams([_words(t) for t in batch["text"].to_pylist()]):
                kinds, counts = np.unique(grams << 1 | learn[owner], return_counts=True)
                found.append((kinds >> 1, counts * (kinds & 1)))
                held += len(kinds)
            if held > BLOCK:
                yield rows()
                found, held = [], 0
        if found:
            yield rows()

    return docs.select("text", "learn").mapInArrow(count, "gram long, learned long").groupBy("gram").agg(F.sum("learned").alias("learned"))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, shifted by eight to be exact to about 1e-12 from 1/2 on."""
    shift = np.log(np.prod([x + i for i in range(8)], axis=0))
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) + 1 / (1260 * y ** 5) - shift


def _log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to a sequence with these counts."""
    return np.where(zeros + ones > 0, _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi), 0.0)


def weigh(grams: np.ndarray, counts: np.ndarray, top: int, deep: int, below: np.ndarray | None = None
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Mix the estimates of context lengths ``top`` to ``deep`` for the eight choices of each gram.

    ``grams`` hold ``deep`` context bytes.  ``below`` gives the log weighted probability of the subtrees
    under length ``deep``, which then takes no part itself.  Returned per gram and choice: what the
    contexts add to the probability of a one, the weight left for what lies below them, the estimate
    of the longest context that occurs (NaN if none does), and the log weighted probability at ``top``.
    """
    byte, context = grams & 255, grams >> 8
    added, left, last, weighted = (np.empty((len(grams), 8)) for _ in range(4))
    if not len(grams):
        return added, left, last, weighted
    for choice in range(8):
        known, bit = (1 << choice) | (byte >> (8 - choice)), (byte >> (7 - choice)) & 1
        key = (known << 8 * deep) | context
        order = np.argsort(key, kind="stable")
        key, ones, zeros = key[order], (counts * bit)[order], (counts * (1 - bit))[order]
        levels, inner = [], None
        for length in range(deep, top - 1, -1):
            part = key >> 8 * (deep - length)
            first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
            a, b = np.add.reduceat(zeros, first), np.add.reduceat(ones, first)
            estimate = _log_estimate(a, b)
            if inner is None:
                log_weighted = estimate if below is None else below[order, choice][first]
                stop = np.full(len(first), 1.0 if below is None else 0.0)
            else:
                children = np.add.reduceat(log_weighted, np.searchsorted(inner, first))
                log_weighted = np.logaddexp(estimate, children) - np.log(2)
                stop = np.exp(estimate - np.log(2) - log_weighted)
            levels.append((first, a, b, stop))
            inner = first
        sofar, rest, longest = np.zeros(len(grams)), np.ones(len(grams)), np.full(len(grams), np.nan)
        for depth, (first, a, b, stop) in enumerate(reversed(levels), top):
            if below is not None and depth == deep:
                break
            sizes = np.diff(np.append(first, len(grams)))
            one, used = np.repeat((b + 0.5) / (a + b + 1), sizes), np.repeat(np.where(a + b > 0, stop, 0), sizes)
            sofar, rest = sofar + rest * used * one, rest * (1 - used)
            longest = np.where(np.repeat(a + b > 0, sizes), one, longest)
        for out, values in ((added, sofar), (left, rest), (last, longest),
                            (weighted, np.repeat(log_weighted, np.diff(np.append(inner, len(grams)))))):
            out[order, choice] = values
    return added, left, last, weighted


def _lists(values: np.ndarray) -> pa.Array:
    """A row of numbers as one list each."""
    return pa.ListArray.from_arrays(np.arange(0, values.size + 1, 8, dtype=np.int32), values.ravel())


def _subtree(rows: pa.Table) -> pa.Table:
    """Chances of a one at the eight choices of each gram from contexts of ``SHARED`` bytes and more; NaN where none occurs."""
    grams, learned = rows["gram"].to_numpy(), rows["learned"]
    inside = grams & ((1 << 8 * (DEPTH - SHARED + 1)) - 1)  # the shared bytes are the same in all rows
    added, left, last, weighted = weigh(inside, learned.to_numpy().astype(float), 0, DEPTH - SHARED)
    # a choice that no learned text made has no estimate of its own below the longest context that occurs
    chance = added + np.where(left > 0, left * last, 0.0)
    return pa.table({"gram": grams, "learned": learned, "chance": _lists(np.where(np.isnan(last), np.nan, chance)),
                     "weighted": _lists(weighted)})


def _gram_scores(grams: DataFrame) -> DataFrame:
    """(gram, learned, score): ``score`` is the log10 probability of the last byte of a gram after the others."""
    high = 8 * (DEPTH - SHARED + 1)
    trees = written(grams.groupBy(F.expr(f"shiftright(gram, {high})")).applyInArrow(
        _subtree, "gram long, learned long, chance array<double>, weighted array<double>"), "context-trees")
    # One row per pair of context bytes and byte: a bounded table, however large the corpus.
    shared = F.expr(f"shiftleft(shiftright(gram, {high}), 8) | (gram & 255)")
    tops = trees.groupBy(shared.alias("gram")).agg(F.sum("learned").alias("learned"), F.first("weighted").alias("weighted")) \
        .toArrow().sort_by("gram")
    keys = tops["gram"].to_numpy()
    added, left, last, _ = weigh(keys, tops["learned"].to_numpy().astype(float), 0, SHARED,
                                 tops["weighted"].combine_chunks().flatten().to_numpy().reshape(-1, 8))
    upper = grams.sparkSession.sparkContext.broadcast((keys, added, left, np.where(np.isnan(last), 0.5, last)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, added, left, last = upper.value
        for rows in batches:
            grams = rows["gram"].to_numpy()
            at = np.searchsorted(keys, grams >> high << 8 | grams & 255)
            chance = rows["chance"].flatten().to_numpy().reshape(-1, 8)
            one = added[at] + left[at] * np.where(np.isnan(chance), last[at], chance)
            bits = (grams[:, None] >> np.arange(7, -1, -1)) & 1
            scores = np.log10(np.where(bits == 1, one, 1 - one)).sum(axis=1)
            yield pa.record_batch([rows["gram"], rows["learned"], pa.array(scores)], ["gram", "learned", "score"])

    return trees.select("gram", "learned", "chance").mapInArrow(score, "gram long, learned long, score double")


def _most_learned(scores: DataFrame) -> tuple[pd.Index, np.ndarray]:
    """Grams and scores of the about ``BLOCK`` grams that were learned most often."""
    kinds = scores.count()
    if kinds > BLOCK:
        scores = scores.where(F.col("learned") > scores.approxQuantile("learned", [1 - BLOCK / kinds], 0.001)[0])
    held = scores.select("gram", "score").toArrow()
    return pd.Index(held["gram"].to_numpy()), held["score"].to_numpy()


_PARTS = "row long, doc_id long, learn boolean, bytes long, n_tokens long, n_known long, base_score double, score double, " \
         "words array<binary>, grams array<long>"


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Log10 probability of every text of ``docs`` (doc_id, text), learnt from the rows where ``learn`` is true.

    Returned per row: ``doc_id``, ``learn``, ``n_tokens`` (words and the end), ``n_known`` (those seen in the
    texts to learn from), ``train_tokens`` (all of these), ``base_score`` from single word counts with 0.1 added to
    each, ``score`` from the byte model, and ``bits_per_byte``, its code length.  NULL and empty texts have the
    end alone; a NULL ``learn`` is false.  Repeated rows are scored each; other columns play no part.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    words = written(_count_words(docs), "words")
    total, kinds = words.agg(F.sum("learned"), F.count_if(F.col("learned") > 0)).first()
    total = total or 0
    base = F.log10((F.col("learned") + 0.1) / (total + 0.1 * (kinds + 1)))
    words = words.select("word", "seen", (F.col("learned") > 0).cast("long").alias("known"), base.alias("base"))
    top = words.where(F.length("word") <= LONGEST_FREQUENT).orderBy(F.desc("seen"), "word").limit(FREQUENT).toArrow().to_pydict()
    grams = written(_gram_scores(_count_grams(docs)), "gram-scores")
    frequent = docs.sparkSession.sparkContext.broadcast(
        ({w: values for w, *values in zip(top["word"], top["known"], top["base"])}, *_most_learned(grams)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, keys, scores = frequent.value
        row = TaskContext.get().partitionId() << 33
        for batch in _in_slices(batches):
            texts = [_words(t) for t in batch["text"].to_pylist()]
            known, base, rare_words = [], [], []
            for tokens in texts:
                seen, points, rare = 0, 0.0, []
                for word, times in Counter(tokens).items():
                    if found := held.get(word):
                        seen, points = seen + times * found[0], points + times * found[1]
                    else:
                        rare += [word] * times
                known.append(seen)
                base.append(points)
                rare_words.append(rare)
            total, rare, owners = np.zeros(len(texts)), [], []
            for grams, owner in text_grams(texts):
                at = keys.get_indexer(grams)
                hits = at >= 0
                total += np.bincount(owner[hits], scores[at[hits]], len(texts))
                rare.append(grams[~hits])
                owners.append(owner[~hits])
            borders = np.searchsorted(np.concatenate(owners), np.arange(len(texts) + 1)).astype(np.int32)
            yield pa.record_batch([
                pa.array(np.arange(row, row + len(texts))), batch["doc_id"], batch["learn"],
                pa.array([sum(map(len, t)) + len(t) - 1 for t in texts], pa.int64()), pa.array([len(t) for t in texts], pa.int64()),
                pa.array(known, pa.int64()), pa.array(base, pa.float64()), pa.array(total), pa.array(rare_words, pa.list_(pa.binary())),
                pa.ListArray.from_arrays(borders, np.concatenate(rare))],
                [c.split()[0] for c in _PARTS.split(", ")])
            row += len(texts)

    parts = written(docs.mapInArrow(score, _PARTS), "text-scores")
    rare_words = parts.select("row", F.explode("words").alias("word")).join(words, "word").groupBy("row") \
        .agg(F.sum("known").alias("rare_known"), F.sum("base").alias("rare_base"))
    rare_grams = parts.select("row", F.explode("grams").alias("gram")).join(grams.select("gram", "score"), "gram").groupBy("row") \
        .agg(F.sum("score").alias("rare_score"))
    both = parts.drop("words", "grams").join(rare_words, "row", "left").join(rare_grams, "row", "left")

    def plus(own: str, rare: str) -> Column:
        return F.col(own) + F.coalesce(F.col(f"rare_{rare}"), F.lit(0))

    return both.select("doc_id", "learn", "n_tokens", plus("n_known", "known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
                       plus("base_score", "base").alias("base_score"), plus("score", "score").alias("score"), "bytes") \
        .withColumn("bits_per_byte", -F.col("score") * F.log2(F.lit(10.0)) / F.col("bytes")).drop("bytes")
