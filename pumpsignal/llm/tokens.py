"""Fast exact tokenization: a vocabulary file's own tokenizer, asked once for each distinct piece of text.

Byte-pair merges never cross the borders that a tokenizer's split pattern sets.  A text
can therefore be cut at borders that are certain, and the ids of each piece looked up.
Natural text repeats its words, so few pieces reach the tokenizer.

Two designs are cut: byte-level tokenizers whose words hold the space before them (a cut
before each space that a word follows), and lower-casing ones that drop white space (a cut
at white space).  Any other tokenizer is given whole texts.
"""

from __future__ import annotations

import functools
import json
import re
from array import array

import numpy as np
from tokenizers import Tokenizer

_LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ÿ"  # every letter up to U+00FF
_PARTS = re.compile(f" ?[{_LETTERS}]+|[^{_LETTERS}]+?(?= ?[{_LETTERS}]|$)", re.S)
_WORD = re.compile(f" ?[{_LETTERS}]+")
# Inside a piece these make the finer cut uncertain: contractions, runs of white space, other scripts.
_JOINED = re.compile(r"'|\s\s|[^\x00-ÿ]")


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else the next from U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


_BYTE_LETTERS = _byte_letters()


class _Uncertain(Exception):
    """A text cannot be cut at its spaces."""


class CachedTokenizer:
    """Token ids of whole texts, equal to ``Tokenizer.encode(text, add_special_tokens=False).ids``.

    ``keep`` bounds the pieces remembered for good.  Those met first are the frequent ones;
    later ones are remembered for a while.
    """

    def __init__(self, path: str, keep: int = 500_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        split, lower = json.dumps(spec.get("pre_tokenizer")), json.dumps(spec.get("normalizer"))
        self.special = [t["content"] for t in spec.get("added_tokens") or []]
        self.spaced = spec.get("normalizer") is None and '"add_prefix_space": false' in split and '"use_regex": true' in split
        self.dropped = "Lowercase" in lower and '"Removed"' in split
        self.code = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.type = np.dtype(self.code)
        self.keep, self.known, self.recent = keep, {}, {}

    def _pieces(self, text: str) -> list[str] | None:
        """The text cut at certain borders; None if it must be read as a whole."""
        if any(s in text for s in self.special):
            return None
        if self.spaced and "\0" not in text:
            return text.replace(" ", "\0 ").split("\0")
        if self.dropped and not any(c in text for c in "\x1c\x1d\x1e\x1f"):  # white space to Python alone
            try:
                text.encode("latin-1")
                return text.lower().split()
            except UnicodeEncodeError:
                return text.split()
        return None

    def _whole(self, text: str) -> bytes:
        return array(self.code, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _learn(self, piece: str) -> bytes:
        """Ids of one new piece, from its words where these can be told apart."""
        if _JOINED.search(piece):
            return self._whole(piece)
        ids = []
        if self.dropped:
            piece = piece.lower()
        for part in _PARTS.findall(piece):
            found = self.known.get(part) or self.recent.get(part)
            if found is None:
                if _WORD.fullmatch(part):
                    letters = part.encode().decode("latin-1").translate(_BYTE_LETTERS)
                    found = array(self.code, [t.id for t in self.model.tokenize(letters)]).tobytes()
                else:
                    found = self._whole(part)
                (self.known if len(self.known) < self.keep else self.recent)[part] = found
            ids.append(found)
        return b"".join(ids)

    def _new(self, piece: str) -> bytes:
        """Ids of a piece that is not among the known ones, which it joins while there is room."""
        found = self.recent.get(piece)
        if found is None:
            if piece[:1] == " " and (len(piece) == 1 or piece[1].isspace()):
                raise _Uncertain  # part of a longer run of white space
            found = self._learn(piece)
            if len(self.known) < self.keep:
                self.known[piece] = found
            else:
                if len(self.recent) > self.keep // 8:
                    self.recent.clear()
                self.recent[piece] = found
        return found

    def encode_bytes(self, text: str) -> bytes:
        """Ids as unsigned integers of ``self.type``."""
        pieces = self._pieces(text)
        if pieces is None:
            return self._whole(text)
        known, new = self.known.get, self._new
        try:
            return b"".join([known(p) or new(p) for p in pieces])
        except _Uncertain:
            return self._whole(text)

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of one text; NULL and empty texts have none."""
        return np.frombuffer(self.encode_bytes(text), self.type) if text else np.empty(0, self.type)


@functools.lru_cache(maxsize=2)
def tokenizer(path: str) -> CachedTokenizer:
    """One tokenizer a worker process and file, so that its memory of pieces serves all tasks of the process."""
    return CachedTokenizer(path)
