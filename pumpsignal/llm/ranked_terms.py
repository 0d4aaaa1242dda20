"""Ranked search by words: the best documents for each item of a query set, by a K2-treap over terms and documents.

Documents are taken in blocks.  The grid of a block has a row for each term of the items and a column for
each document; a cell holds the impact of the term there.  The grid is cut into quarters again and again.
Empty quarters are not stored, and the others keep their greatest impact (Brisaboa and others, 2016).

For an item, a range of columns is bounded by the sum of the greatest impacts in the quarters that its rows pass
through.  The ranges with the highest bounds are halved first, until no bound reaches the score of the last
document wanted.  So every document is considered, and most are never scored.

The score of a term that occurs tf times in a document of n terms is
``floor(1000 ln((2N + 2) / (2 df + 1))) * (10^9 tf div (1000 tf + 12 m))`` with ``m = 75 + 25 n N div L``, in whole
numbers: N documents with terms have L terms together, and df of them hold the term.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pumpsignal.llm.common import written

BLOCK_DOCS = 1 << 14       # documents of a block
BLOCK_TERMS = 1 << 22      # terms of a block, repeats included; a longer document is a block of its own
ITEM_TERMS = 1 << 16       # terms of the items searched at a time, repeats included
_AT_ONCE = 256             # column ranges halved in one step

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z.
_SPACED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_ONES = np.array([bin(m).count("1") for m in range(16)])


def terms(text: str | None) -> list[bytes]:
    return text.encode().translate(_SPACED).split() if text else []


class Treap:
    """Cells (row, column, impact) of a square grid with ``2 ** bits`` rows, as quarters with their greatest impact.

    Node 0 is an empty quarter, node 1 the whole grid.  ``kids`` marks which quarters of a node hold cells; these
    follow each other from ``first``.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray, bits: int):
        code = np.zeros(len(rows), np.int64)
        for bit in range(bits):
            code |= (rows >> bit & 1) << 2 * bit + 1 | (columns >> bit & 1) << 2 * bit
        order = np.argsort(code)
        code, peak = code[order], impacts[order]
        levels = [(peak, np.zeros(len(code), np.int64), np.zeros(len(code), np.int64))]
        for _ in range(bits):
            start = np.flatnonzero(np.concatenate([[True], code[1:] >> 2 != code[:-1] >> 2]))
            peak = np.maximum.reduceat(peak, start)
            levels.append((peak, np.bitwise_or.reduceat(1 << (code & 3), start), start))
            code = code[start] >> 2
        levels.reverse()
        after = np.cumsum([1] + [len(level[0]) for level in levels])
        self.bits = bits
        self.peak = np.concatenate([[0], *[level[0] for level in levels]])
        self.kids = np.concatenate([[0], *[level[1] for level in levels]])
        self.first = np.concatenate([[0], *[level[2] + after[i + 1] for i, level in enumerate(levels)]])

    def best(self, rows: np.ndarray, weights: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """Columns with the highest weighted sums over ``rows`` and these sums: ``wanted`` of them and all ties with the last."""
        level, column = np.zeros(1, np.int64), np.zeros(1, np.int64)
        nodes = np.ones((1, len(rows)), np.int64)
        bound = self.peak[nodes] @ weights
        columns, scores, least = np.empty(0, np.int64), np.empty(0, np.int64), 1
        while len(bound):
            top = np.argpartition(-bound, _AT_ONCE)[:_AT_ONCE] if len(bound) > _AT_ONCE else np.arange(len(bound))
            done, split = top[level[top] == self.bits], top[level[top] < self.bits]
            if len(done):
                columns, scores = np.append(columns, column[done]), np.append(scores, bound[done])
                if len(scores) >= wanted:
                    least = max(least, np.partition(scores, -wanted)[-wanted])
            depth, inside = level[split], nodes[split]
            quarter = 2 * (rows >> (self.bits - 1 - depth)[:, None] & 1)
            rest = np.ones(len(bound), bool)
            rest[top] = False
            parts = [(level[rest], column[rest], nodes[rest], bound[rest])]
            kids, first = self.kids[inside], self.first[inside]
            for half in (0, 1):
                at = quarter + half
                below = np.where(kids >> at & 1, first + _ONES[kids & (1 << at) - 1], 0)
                parts.append((depth + 1, 2 * column[split] + half, below, self.peak[below] @ weights))
            level, column, nodes, bound = (np.concatenate(p) for p in zip(*parts))
            keep = bound >= least
            level, column, nodes, bound = level[keep], column[keep], nodes[keep], bound[keep]
        keep = scores >= least
        return columns[keep], scores[keep]


def _statistics(docs: DataFrame, known: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with terms, their terms with repeats, and how many hold each known term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, filled, total = Counter(), 0, 0
        for batch in batches:
            for text in batch["text"].to_pylist():
                found = terms(text)
                filled, total = filled + bool(found), total + len(found)
                held.update(known.keys() & set(found))
        rows = [(-1, filled), (-2, total), *((known[t], n) for t, n in held.items())]
        yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)], ["term", "n"])

    sums = dict(docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    return sums.get(-1, 0), sums.get(-2, 0), np.array([sums.get(i, 0) for i in range(len(known))], np.int64)


def _search_block(docs: DataFrame, items: list[tuple[int, list[bytes]]], best: int, block_docs: int) -> DataFrame:
    """(item, doc_id, score): the best documents of each block for each item, items given by number."""
    known = {t: i for i, t in enumerate(dict.fromkeys(t for _, found in items for t in found))}
    filled, total, df = _statistics(docs, known)
    order = np.argsort(-df, kind="stable")  # frequent terms share quarters
    row = np.empty(len(df), np.int64)
    row[order] = np.arange(len(df))
    rows = {t: int(row[i]) for t, i in known.items()}
    wanted = []
    for item, found in items:
        counts = Counter(found)
        weight = [n * math.floor(1000 * math.log((2 * filled + 2) / (2 * int(df[known[t]]) + 1))) for t, n in counts.items()]
        wanted.append((item, np.array([rows[t] for t in counts], np.int64), np.array(weight, np.int64)))
    shared = docs.sparkSession.sparkContext.broadcast((rows, wanted))

    def answer(ids: list, sizes: list[int], cells: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        rows, wanted = shared.value
        owner = np.repeat(np.arange(len(ids)), [len(c) for c in cells])
        kinds, tf = np.unique(owner * len(rows) + np.concatenate(cells), return_counts=True)
        if not len(kinds):
            return
        column = kinds // len(rows)
        longness = 75 + 25 * np.array(sizes, np.int64) * filled // total
        impact = 10 ** 9 * tf // (1000 * tf + 12 * longness[column])
        treap = Treap(kinds % len(rows), column, impact, max(len(rows) - 1, len(ids) - 1, 1).bit_length())
        for item, at, weights in wanted:
            columns, scores = treap.best(at, weights, best)
            found = sorted((-int(s), ids[c] is None, ids[c] or 0) for c, s in zip(columns, scores))[:best]
            yield pa.record_batch([pa.array([item] * len(found), pa.int64()), pa.array([None if none else i for _, none, i in found], pa.int64()),
                                   pa.array([-s for s, _, _ in found], pa.int64())], ["item", "doc_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = shared.value[0]
        ids, sizes, cells, held = [], [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                found = terms(text)
                if ids and (len(ids) == block_docs or held + len(found) > BLOCK_TERMS):
                    yield from answer(ids, sizes, cells)
                    ids, sizes, cells, held = [], [], [], 0
                held += len(found)
                codes = np.fromiter(map(rows.get, found, repeat(-1)), np.int64, len(found))
                ids.append(doc_id)
                sizes.append(len(found))
                cells.append(codes[codes >= 0])
        if ids:
            yield from answer(ids, sizes, cells)

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "item long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, best: int = 20, block_docs: int = BLOCK_DOCS) -> DataFrame:
    """The ``best`` documents (doc_id, text) for each row of ``items`` (item_id, text): item_id, rank, doc_id, score.

    Only scores above 0 count; equal ones go by ascending doc_id, NULL last.  Texts that are NULL or hold
    no terms match nothing.  Repeated rows of ``docs`` are ranked each, repeated rows of ``items`` answered each.
    Items are searched in blocks of about ``ITEM_TERMS`` terms, so any number of them will do.
    """
    numbered = written(items.select("item_id", "text", F.monotonically_increasing_id().alias("item")), "items")
    size = numbered.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-size // (8 * ITEM_TERMS)))
    answers = None
    for block in range(blocks):
        part = numbered.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).select("item", "text").collect()
        found = _search_block(docs, [(r["item"], terms(r["text"])) for r in part if terms(r["text"])], best, block_docs)
        answers = found if answers is None else answers.union(found)
    place = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    ranked = written(answers, "block-answers").withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= best)
    return ranked.join(numbered.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")
