"""Stretches of a text that repeat themselves with a fixed period, such as looping or copied-in-a-row passages.

A run is a stretch of words in which words ``period`` apart are equal, as long as it can be, at least
``LEAST_WORDS`` long and three periods.  All runs are found:

* Short periods are scanned directly: each word is compared with the one ``period`` words on.
* Longer ones are searched scale by scale.  Sequences of words, long enough to tell the places within a period
  apart, are ranked, and the least in each window is kept.  Windows one period apart hold the same sequences,
  so their minima lie one period apart too.  Neighbouring equal minima are then extended word by word.

A text of n words takes about n log n steps, whatever it repeats.  Documents are handled one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

LEAST_WORDS = 24
LEAST_PERIODS = 3
SCANNED = 24  # longest period compared directly

Run = tuple[int, int, int]  # start, length, period


def _matching(a: np.ndarray, b: np.ndarray) -> int:
    """How many of the first entries of ``a`` and ``b`` are equal in turn, read in growing steps."""
    size, done, step = min(len(a), len(b)), 0, 64
    while done < size:
        end = min(done + step, size)
        differs = a[done:end] != b[done:end]
        if differs.any():
            return done + int(differs.argmax())
        done, step = end, step * 2
    return size


def _is_least(words: np.ndarray, run: Run) -> bool:
    """Whether no shorter period fits.  One that does divides the period, so a prime part of it is enough to test."""
    start, length, period = run
    inside, rest, prime = words[start:start + length], period, 2
    while rest > 1:
        if prime * prime > rest:
            prime = rest
        if rest % prime == 0:
            shorter = period // prime
            if _matching(inside, inside[shorter:]) == length - shorter:
                return False
            while rest % prime == 0:
                rest //= prime
        prime += 1
    return True


def _scanned(words: np.ndarray, period: int) -> Iterator[Run]:
    """Runs of one period, by comparing all words with those ``period`` on."""
    same = np.zeros(len(words) - period + 2, np.int8)
    same[1:-1] = words[period:] == words[:-period]
    borders = np.flatnonzero(same[1:] != same[:-1])
    starts, sizes = borders[::2], borders[1::2] - borders[::2]
    for i in np.flatnonzero(sizes + period >= max(LEAST_WORDS, LEAST_PERIODS * period)):
        yield int(starts[i]), int(sizes[i]) + period, period


def _window_minima(ranks: np.ndarray, window: int) -> np.ndarray:
    """Places of the least entry (the first of equal ones) in each window, without repeats."""
    n = len(ranks)
    keys = np.full(-(-n // window) * window, np.iinfo(np.int64).max)
    keys[:n] = ranks * n + np.arange(n)
    blocks = keys.reshape(-1, window)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.unique(np.minimum(behind[:n - window + 1], ahead[window - 1:n]) % n)


def find_runs(words: np.ndarray) -> list[Run]:
    """All runs of ``words`` (whole numbers, equal for equal words) by start, then period."""
    n = len(words)
    found = [run for period in range(1, min(SCANNED, n // LEAST_PERIODS) + 1 if n >= LEAST_WORDS else 0)
             for run in _scanned(words, period)]
    shortest, ranks, size = SCANNED + 1, words, 1  # ``ranks`` tell sequences of ``size`` words apart
    while shortest * LEAST_PERIODS <= n:
        longest = shortest * 3 // 2
        while size * 2 <= longest:
            ranks = np.unique(ranks[:-size] * n + ranks[size:], return_inverse=True)[1]
            size *= 2
        # Sequences of ``longest`` words: equal ones in a run are whole periods apart.
        count = n - longest + 1
        named = np.unique(ranks[:count] * n + ranks[longest - size:longest - size + count], return_inverse=True)[1]
        places = _window_minima(named, shortest // 2)
        places = places[np.argsort(named[places], kind="stable")]
        gaps = np.diff(places)
        pairs = np.flatnonzero((named[places[1:]] == named[places[:-1]]) & (gaps >= shortest) & (gaps <= longest))
        ends: dict[int, int] = {}  # where the last stretch of each period ends
        for start, period in sorted(zip(places[pairs].tolist(), gaps[pairs].tolist())):
            if start + period < ends.get(period, 0):
                continue
            before = _matching(words[:start][::-1], words[:start + period][::-1])
            after = _matching(words[start:], words[start + period:])
            ends[period] = start + period + after
            if before + after + period >= LEAST_PERIODS * period:
                found.append((start - before, before + after + period, period))
        shortest = longest + 1
    return sorted(run for run in found if _is_least(words, run))


def _kept(n: int, runs: list[Run]) -> np.ndarray:
    """Marks the words outside all repeats; the first period of a run stays unless another run repeats it."""
    change = np.zeros(n + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return np.cumsum(change[:-1]) == 0


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, the ``runs`` of each text (start, length, period; in words, from 0) and the ``collapsed`` text.

    Words lie between ASCII white space and differ by case.  The collapsed text holds each repeated passage
    once, its words joined by one space.  NULL and empty texts have no runs and collapse to an empty text.
    Every row gives one, repeated ones too; other columns play no part.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], []
            for text in batch["text"].to_pylist():
                words = text.encode().split() if text else []
                numbers = {w: i for i, w in enumerate(dict.fromkeys(words))}
                coded = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
                found = find_runs(coded)
                if found:
                    words = [words[i] for i in np.flatnonzero(_kept(len(words), found))]
                runs.append([dict(zip(("start", "length", "period"), r)) for r in found])
                texts.append(b" ".join(words).decode())
            yield pa.record_batch([batch["doc_id"], pa.array(runs, _RUNS), pa.array(texts, pa.string())], ["doc_id", "runs", "collapsed"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text") \
        .mapInArrow(run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
