"""Language of a text: known words first, then ever shorter letter sequences.

The model holds the log frequency of each frequent word in each language.  A word of a
text adds its log frequencies.  A word that the model lacks is cut into letter sequences
(with a mark at both ends), from five letters down to one; the longest length of which
the model knows any sequence gives its average log frequencies.
"""

from __future__ import annotations

import functools
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pumpsignal.llm.sampling import sample_of_each

FIT_ROWS = 20_000
MODEL_WORDS = 60_000
LONGEST = 5
UNKNOWN = "und"
_WORD = re.compile(r"[^\W\d_]+")
_ASCII_LETTERS = "".join(chr(c).lower() if chr(c).isalpha() else " " for c in range(128))


def words(text: str) -> list[str]:
    """Lower-case runs of letters."""
    if text.isascii():  # much faster than the pattern, with the same words
        return text.translate(_ASCII_LETTERS).split()
    found = _WORD.findall(text.lower())
    return found if any(c.isalpha() for w in found for c in w) else []


@functools.lru_cache(maxsize=None)
def _alphabet(char: str) -> str:
    """First word of a letter's name, such as LATIN, CYRILLIC or CJK; empty for other characters."""
    return unicodedata.name(char, "unnamed").split()[0] if char.isalpha() else ""


def alphabets(text: str) -> Counter:
    """Number of letters of each alphabet."""
    found = Counter()
    if text.isascii():
        if letters := sum(map(len, words(text))):
            found["LATIN"] = letters
        return found
    for char, n in Counter(text).items():
        if name := _alphabet(char):
            found[name] += n
    return found


def _sequences(word: str, n: int) -> list[str]:
    word = f"<{word}>"
    return [word[i:i + n] for i in range(len(word) - n + 1)]


class LanguageModel:
    """Word and letter-sequence log frequencies by language, from (lang, word, count) rows.

    ``totals`` holds the number of all words read in each language, where ``counts`` leaves out rare ones.
    """

    def __init__(self, counts: list[tuple[str, str, int]], cache: int = 300_000, totals: dict[str, int] | None = None):
        self.languages = sorted({lang for lang, _, _ in counts})
        repeated, read = Counter(), Counter()
        for lang, _, n in counts:
            read[lang] += n
            repeated[lang] += n - 1 and n
        #: Share of known words to expect in a new text: as many words will be new as were seen once (Good and Turing).
        self.expected = {lang: repeated[lang] / (totals or read)[lang] for lang in self.languages}
        column = {lang: i for i, lang in enumerate(self.languages)}
        known: dict[str, list[float]] = {}
        parts: list[dict[str, list[float]]] = [{} for _ in range(LONGEST + 1)]
        for lang, word, n in counts:
            known.setdefault(word, [0.5] * len(column))[column[lang]] += n
            for size in range(1, LONGEST + 1):
                for part in _sequences(word, size):
                    parts[size].setdefault(part, [0.5] * len(column))[column[lang]] += n
        self.row = {w: i for i, w in enumerate(known)}
        self.parts = [({part: i for i, part in enumerate(p)}, self._logs(list(p.values()))) for p in parts]
        self.known = len(known)
        self.scores = np.zeros((self.known + cache, len(column)), np.float32)
        self.scores[:self.known] = self._logs(list(known.values()))

    def __getstate__(self) -> dict:
        """Without the words remembered since the fit."""
        return self.__dict__ | {"row": {w: i for w, i in self.row.items() if i < self.known},
                                "scores": self.scores[:self.known], "cache": len(self.scores) - self.known}

    def __setstate__(self, state: dict) -> None:
        room = np.zeros((state.pop("cache"), len(state["languages"])), np.float32)
        self.__dict__ |= state | {"scores": np.concatenate([state["scores"], room])}

    @staticmethod
    def _logs(counts: list[list[float]]) -> np.ndarray:
        if not counts:
            return np.zeros((0, 0))
        table = np.array(counts)
        return np.log(table / table.sum(axis=0)).astype(np.float32)

    def _unseen(self, word: str) -> np.ndarray:
        for size in range(LONGEST, 0, -1):
            row, scores = self.parts[size]
            found = [row[p] for p in _sequences(word, size) if p in row]
            if found:
                return np.add.reduce(scores[found], axis=0) / len(found)
        return np.zeros(len(self.languages), np.float32)

    def predict(self, text: str | None) -> tuple[str, float]:
        """(language, score from 0 to 1); ``und`` with score 0 for a text without letters or a model without data."""
        return self._language_of(words(text or ""))[:2]

    def may_be_learned(self, text: str | None) -> bool:
        """Whether ``text`` may be in a learned language: not if it has far fewer known words than texts of its likeliest language.

        Words of all languages count, so mixed texts pass, and two standard deviations and more are
        left to chance, so short ones do.
        """
        found = words(text or "")
        language, _, known = self._language_of(found)
        return language == UNKNOWN or known + 2 * len(found) ** 0.5 >= self.expected[language] / 2 * len(found)

    def _language_of(self, found: list[str]) -> tuple[str, float, int]:
        """(language, score, number of words that the model knows) of the words of a text."""
        if not found or not self.languages:
            return UNKNOWN, 0.0, 0
        rows = list(map(self.row.get, found))
        if None in rows:
            if len(self.row) + len(found) > len(self.scores):  # forget words remembered since the fit
                self.row = {w: i for w, i in self.row.items() if i < self.known}
            total = np.zeros(len(self.languages))
            for i, word in enumerate(found):
                if rows[i] is None and (seen := self.row.get(word)) is not None:
                    rows[i] = seen
                elif rows[i] is None:
                    score = self._unseen(word)
                    if len(self.row) < len(self.scores):
                        self.scores[len(self.row)] = score
                        self.row[word] = rows[i] = len(self.row)
                    else:
                        total += score
            at = np.array([r for r in rows if r is not None], np.int64)
            total += self.scores[at].sum(axis=0, dtype=np.float64)
        else:
            at = np.array(rows)
            total = self.scores[at].sum(axis=0, dtype=np.float64)
        # Words of a text depend on each other: the evidence grows with the root of their number.
        share = np.exp((total - total.max()) / np.sqrt(len(found)))
        best = int(total.argmax())
        return self.languages[best], float(share[best] / share.sum()), int((at < self.known).sum())


def fit_language_model(labelled: DataFrame, fit_rows: int = FIT_ROWS, model_words: int = MODEL_WORDS) -> LanguageModel:
    """Model from ``labelled`` (text, lang), rows with a NULL in either left out.

    About ``fit_rows`` rows are read, and ``model_words`` (language, word) pairs of them are
    kept: the most frequent word of each language, then the second of each, and so on.
    So a rare language is learned as well.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter()
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
                seen.update((lang, w) for w in words(text))
            yield pa.record_batch({"lang": pa.array([k[0] for k in seen], pa.string()),
                                   "word": pa.array([k[1] for k in seen], pa.string()),
                                   "n": pa.array(list(seen.values()), pa.int64())})

    usable = labelled.select("text", "lang").where("text is not null and lang is not null")
    counts = sample_of_each(usable, "lang", fit_rows).mapInArrow(count, "lang string, word string, n long") \
        .groupBy("lang", "word").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    total = F.sum("n").over(Window.partitionBy("lang"))
    top = counts.withColumns({"place": place, "total": total}).orderBy("place", "lang").limit(model_words) \
        .select("lang", "word", "n", "total").collect()
    return LanguageModel([(r["lang"], r["word"], r["n"]) for r in top], totals={r["lang"]: r["total"] for r in top})


def add_language(docs: DataFrame, model: LanguageModel, language: str = "lang_pred", score: str = "lang_score") -> DataFrame:
    """``docs`` with the predicted language and its score; columns of these names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(language, score)
    schema = docs.withColumns({language: F.lit(""), score: F.lit(0.0)}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(t) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                names=[*batch.schema.names, language, score])
    return docs.mapInArrow(run, schema)


def in_learned_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Rows of ``docs`` whose text may be in a language of ``model``.

    Half of its letters or more are of their alphabets, and its words are about as well known as
    those of other texts in its likeliest language.  Short and mixed texts, which no single language
    explains well, stay.  A text without letters never does.  A model without languages rules out no text with letters.
    """
    learned = set(alphabets("".join(list(model.row)[:model.known])))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for text in batch["text"].to_pylist():
                letters = alphabets(text or "")
                kept.append(bool(letters) and (not learned or 2 * sum(letters[a] for a in learned) >= letters.total())
                            and shared.value.may_be_learned(text))
            yield batch.filter(pa.array(kept, pa.bool_()))
    return docs.mapInArrow(run, docs.schema)
