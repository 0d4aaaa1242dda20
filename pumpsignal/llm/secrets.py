"""Find secrets in texts: by fixed patterns, and by how random a string looks.

Character Markov models are trained from labelled samples: strings known to be random
(values that the patterns found, and drawn keys, a model for each usual alphabet) and
strings known to be ordinary: words and numbers too short to be reported, and whatever
recurs in different surroundings.  A long string in which a random model is likelier by a
margin for each character is reported too.  The margin lies above that of nearly all ordinary
strings that were held out from the fit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpsignal.llm.sampling import labelled_sample

ASSIGN, ACCESS, HEX, MARKOV = "assign", "access", "hex", "markov"
KINDS = (ASSIGN, ACCESS, HEX, MARKOV)
FIT_ROWS = 5_000
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_STRING = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
_SHORTEST = 20  # characters of a string that is judged by its randomness
_ORDINARY = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{8,}")
_PLAIN = re.compile(r"(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)(?:[/_=-]+(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+))*")
_ALPHABETS = ("0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
              "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/")

Span = tuple[int, int, str]  # start, end (exclusive), kind


def base_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, in the order of their start and then of ``KINDS``."""
    found = [(m.start(), m.end(), ASSIGN) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), m.end(), ACCESS) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [(m.start(), m.end(), HEX) for m in _HEX.finditer(text)]
    return sorted(found, key=_place)


def _place(span: Span) -> tuple[int, int]:
    return span[0], KINDS.index(span[2])


def _pairs(strings: list[str]) -> np.ndarray:
    """Counts of neighbouring characters, 128 by 128."""
    codes = np.frombuffer("\0".join(["", *strings, ""]).encode("ascii"), np.uint8).astype(np.int64)
    return np.bincount(codes[:-1] * 128 + codes[1:], minlength=128 * 128)


def _long(strings: list[str]) -> list[str]:
    """``strings`` as long as those that are judged: shorter ones are strung together."""
    out, short = [], ""
    for string in strings:
        if len(string) >= _SHORTEST:
            out.append(string)
        elif len(short := short + string) >= _SHORTEST:
            out.append(short)
            short = ""
    return out


class RandomStrings:
    """Log-likelihood ratio of random to ordinary, for each character of a string."""

    def __init__(self, random: list[str], ordinary: list[str], held_out: list[str] | None = None,
                 margin: float = 0.3, seed: int = 11):
        """The margin is put on the score that nearly all of ``held_out`` keep below, by default of ``ordinary``."""
        rng, rest = np.random.default_rng(seed), random
        expected = self._logs(ordinary)
        ratios = []
        for alphabet in _ALPHABETS:  # one model each: a mixture would find every single kind unlikely
            own = [s for s in rest if set(s) <= set(alphabet)]
            rest = [s for s in rest if not set(s) <= set(alphabet)]
            ratios.append(self._logs(own + ["".join(rng.choice(list(alphabet), 40)) for _ in range(1000)]) - expected)
        self.ratios = np.array(ratios)
        usual = [self.score(s) for s in _long(ordinary if held_out is None else held_out)]
        self.least = max(0.0, float(np.quantile(usual, 0.999)) if usual else 0.0) + margin

    @staticmethod
    def _logs(strings: list[str]) -> np.ndarray:
        """Log probability of each character after each other."""
        table = _pairs(strings).reshape(128, 128) + 0.5
        table[0] = table[:, 0] = 0.5  # where strings begin and end says nothing
        return np.log(table / table.sum(axis=1, keepdims=True)).ravel()

    def score(self, string: str) -> float:
        codes = np.frombuffer(string.encode("ascii"), np.uint8).astype(np.int64)
        return float(self.ratios[:, codes[:-1] * 128 + codes[1:]].mean(axis=1).max()) if len(codes) > 1 else 0.0

    def spans(self, text: str, taken: list[Span]) -> list[Span]:
        """Random-looking strings of 20 characters or more outside the spans in ``taken``."""
        return [(m.start(), m.end(), MARKOV) for m in _STRING.finditer(text)
                if self.score(m[0]) > self.least and not any(s < m.end() and m.start() < e for s, e, _ in taken)]


def fit_random_strings(docs: DataFrame, fit_rows: int = FIT_ROWS, per_text: int = 200, places: int = 3) -> RandomStrings:
    """Models from about ``fit_rows`` texts of ``docs``: pattern matches are random, known words and identifiers ordinary.

    A string of plain words or numbers under 20 characters is ordinary, and any other that
    follows on ``places`` different passages; a key in copies of one text does not.
    ``per_text`` bounds the strings taken from one text of the sample.
    """
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = set()
            for text in batch["text"].to_pylist():
                spans = base_spans(text)
                rows |= {(re.split(r"[:=\s\"']", text[s:e])[-1], True, True, "") for s, e, _ in spans}
                usual = (m for m in _ORDINARY.finditer(text) if not any(s < m.end() and m.start() < e for s, e, _ in spans))
                for m, _ in zip(usual, range(per_text)):
                    known = len(m[0]) < _SHORTEST and bool(_PLAIN.fullmatch(m[0]))
                    rows.add((m[0], False, known, "" if known else text[max(0, m.start() - 12):m.start()]))
            yield pa.record_batch({"string": pa.array([r[0] for r in rows], pa.string()),
                                   "random": pa.array([r[1] for r in rows], pa.bool_()),
                                   "known": pa.array([r[2] for r in rows], pa.bool_()),
                                   "before": pa.array([r[3] for r in rows], pa.string())})

    sample = labelled_sample(docs.select("text").where("text is not null"), fit_rows)
    rows = sample.mapInArrow(label, "string string, random boolean, known boolean, before string") \
        .groupBy("string", "random").agg(F.max("known").alias("known"), F.size(F.collect_set("before")).alias("places")) \
        .where(F.col("known") | (F.col("places") >= places)) \
        .select("string", "random", (F.pmod(F.xxhash64("string"), F.lit(5)) == 0).alias("held_out")) \
        .orderBy("random", F.xxhash64("string"), "string").collect()
    ordinary = [r for r in rows if not r["random"]]
    return RandomStrings([r["string"] for r in rows if r["random"]], [r["string"] for r in ordinary if not r["held_out"]],
                         [r["string"] for r in ordinary if r["held_out"]])


def find_secrets(docs: DataFrame, model: RandomStrings) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id and ``spans``, an array of (start, end, kind).

    Positions count code points.  NULL and empty texts have no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch["text"].to_pylist():
                spans = base_spans(text or "")
                spans = sorted(spans + shared.value.spans(text or "", spans), key=_place)
                found.append([{"start": s, "end": e, "kind": k} for s, e, k in spans])
            yield pa.record_batch({"doc_id": batch["doc_id"], "spans": pa.array(found, kind)})
    return docs.selectExpr("cast(doc_id as long) doc_id", "text") \
        .mapInArrow(run, "doc_id long, spans array<struct<start:long,end:long,kind:string>>")


def count_of(spans: str, kind: str) -> Column:
    """Number of spans of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def spans_text(spans: str, base_only: bool = False) -> Column:
    """Column that writes a span array as ``kind:start:end`` joined by commas."""
    chosen = F.filter(spans, lambda s: s["kind"] != MARKOV) if base_only else F.col(spans)
    return F.concat_ws(",", F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
