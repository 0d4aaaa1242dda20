"""Runs against a brute-force search on words made up for the test, and odd texts."""

import hashlib
import random

import numpy as np
import pytest

from pumpsignal.llm import periodic_runs, queries


def brute_runs(words):
    """Every period, every stretch, by comparing word by word; the least period of each stretch."""
    n, found = len(words), {}
    for period in range(1, n // 3 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(24, 3 * period):
                if not any(all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, period)):
                    found[start, length, period] = 1
            start = end + 1
    return sorted(found)


def made_up(rng):
    """Random words with stretches repeated a few times, some changed a little afterwards."""
    words = [rng.randrange(rng.choice([2, 3, 50])) for _ in range(rng.randrange(120))]
    for _ in range(rng.randrange(1, 4)):
        part = [rng.randrange(rng.choice([2, 4, 30])) for _ in range(rng.choice([1, 3, 8, 20, 25, 26, 37, 38, 57, 80]))]
        repeated = part * rng.randrange(2, 6) + part[:rng.randrange(len(part) + 1)]
        if rng.random() < 0.3:
            repeated[rng.randrange(len(repeated))] += 1
        at = rng.randrange(len(words) + 1)
        words[at:at] = repeated
    return words


@pytest.mark.parametrize("seed", range(8))
def test_runs_equal_brute_force(seed):
    rng = random.Random(seed)
    for _ in range(40):
        words = made_up(rng)
        numbers = np.unique(words, return_inverse=True)[1].astype(np.int64)
        assert periodic_runs.find_runs(numbers) == brute_runs(words), words


def test_long_texts_take_little_time():
    rng = np.random.default_rng(1)
    passage = rng.integers(0, 1000, 50_000)
    words = np.unique(np.concatenate([passage, passage, passage, rng.integers(0, 1000, 500_000), np.zeros(200_000, np.int64)]), return_inverse=True)[1]
    runs = periodic_runs.find_runs(words)
    assert [r[2] for r in runs] == [50_000, 1] and runs[0][:2] == (0, 150_000)


def test_summary_of_odd_rows(spark):
    loop = "Go \t now!\n" * 12
    rows = [(1, None, "x"), (2, "", "x"), (3, "a  b", "x"), (4, loop + "end", "x"), (4, loop + "end", "x"), (None, "w " * 23, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = queries.run_summary(docs).collect()
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    nothing = (0, None, None, None, None, digest(""))
    repeated = (4, 1, 0, 24, 2, 12000, digest("0,24,2\n"), digest("Go now! end"))
    assert sorted(map(tuple, got), key=str) == sorted([
        (1, *nothing, digest("")), (2, *nothing, digest("")), (3, *nothing, digest("a b")), repeated, repeated,
        (None, *nothing, digest(" ".join("w" * 23)))], key=str)
    assert queries.run_summary(docs.where("false")).collect() == []
