"""Pack a corpus into training sequences of several window lengths with next to no padding.

Documents are cut into full windows of the longest length.  What is left of each goes
to the tier of the shortest window that holds it.  Tiers are packed from long to short:
a piece opens a window of its tier, and the gap behind it is filled with the largest
pieces of shorter tiers that fit, the last one cut to measure.  What remains at the end
of a pool is cut into windows whose lengths are powers of two, which need no padding.

A pool is the documents that a task holds at a time, up to ``POOL_TOKENS`` ids, so
nothing is shuffled and memory is bounded.  Windows of a length are numbered into step
groups of equal token counts, for steps that cost the same.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from pumpsignal.llm.tokens import tokenizer

TIERS = (4096, 2048, 1024, 512)
POOL_TOKENS = 4_000_000
STEP_TOKENS = 1 << 16

Piece = tuple[int, int, int]  # document, start, length


def pack_pool(lengths: Sequence[int], tiers: Sequence[int] = TIERS) -> list[tuple[int, list[Piece]]]:
    """Windows (length, pieces in order) that hold every id of documents of ``lengths`` exactly once."""
    longest = tiers[0]
    windows: list[tuple[int, list[Piece]]] = []
    waiting: dict[int, list[tuple[int, int, int]]] = {t: [] for t in tiers}  # (length, document, start), ascending

    def wait(doc: int, start: int, length: int) -> None:
        if length:
            insort(waiting[min(t for t in tiers if t >= length)], (length, doc, start))

    for doc, n in enumerate(lengths):
        full = n // longest * longest
        windows += [(longest, [(doc, at, longest)]) for at in range(0, full, longest)]
        if n > full:
            waiting[min(t for t in tiers if t >= n - full)].append((n - full, doc, full))
    for queue in waiting.values():
        queue.sort()

    def fill(gap: int, shorter: Sequence[int]) -> Piece | None:
        """The largest waiting piece that fits, or else part of one."""
        for tier in shorter:
            if at := bisect_right(waiting[tier], (gap + 1,)):
                length, doc, start = waiting[tier].pop(at - 1)
                return doc, start, length
        for tier in reversed(tiers):
            if waiting[tier]:
                length, doc, start = waiting[tier].pop()
                wait(doc, start + gap, length - gap)
                return doc, start, gap
        return None

    for i, tier in enumerate(tiers):
        while waiting[tier]:
            length, doc, start = waiting[tier].pop()
            pieces, gap = [(doc, start, length)], tier - length
            while gap and (piece := fill(gap, tiers[i + 1:] or tiers[-1:])):
                pieces.append(piece)
                gap -= piece[2]
            windows += [(tier, pieces)] if not gap else _powers_of_two(pieces)
    return windows


def _powers_of_two(pieces: list[Piece]) -> list[tuple[int, list[Piece]]]:
    """The pieces cut into windows whose lengths are the powers of two in their total, the longest first."""
    total, windows, pieces = sum(p[2] for p in pieces), [], pieces[::-1]
    for size in (1 << b for b in range(total.bit_length() - 1, -1, -1) if total >> b & 1):
        window, room = [], size
        while room:
            doc, start, length = pieces.pop()
            used = min(length, room)
            window.append((doc, start, used))
            room -= used
            if length > used:
                pieces.append((doc, start + used, length - used))
        windows.append((size, window))
    return windows


_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
           "window long, step_group long")


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, tiers: Sequence[int] = TIERS) -> DataFrame:
    """One row per packed piece of the texts of ``docs`` (doc_id, text), each closed by ``end_id``.

    ``start`` counts the document's ids before the piece, ``offset`` the ids of its
    sequence before it.  Every sequence is full: ``window`` ids long.  ``step_group``
    numbers sets of sequences of one window length with ``STEP_TOKENS`` ids together.
    NULL and empty texts have the end id alone.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, base = tokenizer(tokenizer_path), TaskContext.get().partitionId() << 33
        end, made, count = np.array([end_id], "<u4"), Counter(), 0

        def packed(ids: list, docs: list[np.ndarray]) -> pa.RecordBatch:
            nonlocal count
            rows = []
            for window, pieces in pack_pool([len(d) for d in docs], tiers):
                offset = 0
                group = base | made[window] // max(1, STEP_TOKENS // window)
                for doc, start, length in pieces:
                    rows.append((ids[doc], start, length, zlib.crc32(docs[doc][start:start + length]), len(docs[doc]),
                                 base | count, offset, window, group))
                    offset += length
                count, made[window] = count + 1, made[window] + 1
            names = [c.split()[0] for c in _SCHEMA.split(", ")]
            return pa.record_batch([pa.array(column, pa.int64()) for column in zip(*rows)], names)

        ids, pool, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                pool.append(np.concatenate([reader.encode(text).astype("<u4"), end]))
                ids.append(doc_id)
                size += len(pool[-1])
                if size >= POOL_TOKENS:
                    yield packed(ids, pool)
                    ids, pool, size = [], [], 0
        if pool:
            yield packed(ids, pool)

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, _SCHEMA)
