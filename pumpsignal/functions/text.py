"""Crypto-aware text clean-up as Spark column expressions.

Every step is a built-in expression, so no text leaves the JVM.  The names of
uncommon emoji come from the Unicode character database as one constant map.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from pumpsignal.constants import CRYPTO_EMOJI, PAIR_QUOTES

# Python's str.isspace() also counts the separators U+001C..U+001F as white space.
_WS = r"\s\x{1C}-\x{1F}"
URL_PATTERN = rf"(?U)(?:https?://|www\.)[^{_WS}]+"
SPACED_TICKER_PATTERN = rf"(?U)\b([A-Z])[{_WS}_.]{{1,3}}([A-Z])[{_WS}_.]{{1,3}}([A-Z]+)\b"
PAIR_PATTERN = rf"(?U)\b([A-Z]{{2,10}})({'|'.join(PAIR_QUOTES)})\b"
WHITESPACE_RUN = rf"(?U)[{_WS}]+"
# The characters of that class, for trimming without a pattern.
WHITESPACE = "".join(map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                               0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))

# Emoji blocks whose characters are named by the Unicode database.
_EMOJI_RANGES = [(0x1F000, 0x1FAFF), (0x2600, 0x27BF), (0x2300, 0x23FF), (0x2B00, 0x2BFF)]
_EMOJI_CLASS = "".join(f"\\x{{{a:X}}}-\\x{{{b:X}}}" for a, b in _EMOJI_RANGES)

# Letters without a canonical decomposition that still have an obvious ASCII base.
_EXTRA_FOLDS = {"ı": "i", "ø": "o", "Ø": "O", "đ": "d", "Đ": "D", "ł": "l", "Ł": "L", "ħ": "h",
                "Ħ": "H", "ŧ": "t", "Ŧ": "T"}


def _fold_table() -> tuple[str, str]:
    """Translation table: full-width forms, ideographic and other spaces, accented Latin letters."""
    src, dst = [], []
    for i in range(0xFF01, 0xFF5F):
        src.append(chr(i))
        dst.append(chr(i - 0xFEE0))
    for cp in (0x3000, 0x00A0, 0x1680, 0x2028, 0x2029, 0x202F, 0x205F, 0x0085, *range(0x2000, 0x200B)):
        src.append(chr(cp))
        dst.append(" ")
    for cp in (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)):
        ch = chr(cp)
        base = unicodedata.normalize("NFD", ch)[0]
        if base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base)
    for ch, base in _EXTRA_FOLDS.items():
        src.append(ch)
        dst.append(base)
    return "".join(src), "".join(dst)


_FOLD_FROM, _FOLD_TO = _fold_table()


def _emoji_names() -> list[str]:
    """For each emoji block the names of its characters in order, as text for ``split``; empty where there is none."""
    return [",".join(unicodedata.name(chr(c), "").lower().replace(" ", "_") for c in range(a, b + 1)) for a, b in _EMOJI_RANGES]


_EMOJI_NAMES = _emoji_names()


def emoji_to_words(text: Column) -> Column:
    """Fixed crypto emoji become words with a space on each side; other emoji their names.

    Only texts that hold emoji are cut up, and names are found by their place in the block.
    """
    out = text
    for emoji, word in CRYPTO_EMOJI:
        out = F.replace(out, F.lit(emoji), F.lit(f" {word} "))
    emoji = f"[{_EMOJI_CLASS}]"
    parts = F.split(F.regexp_replace(out, rf"({emoji})\x{{FE0F}}", "$1"), f"(?={emoji})")

    def named(part: Column) -> Column:
        names = [F.get(F.split(F.lit(names), ","), F.ascii(part) - F.lit(a)) for names, (a, _) in zip(_EMOJI_NAMES, _EMOJI_RANGES)]
        name = F.nullif(F.coalesce(*names), F.lit(""))
        word = F.coalesce(F.concat(F.lit(" "), name, F.lit(" ")), F.lit(" "))
        return F.when(part.rlike(f"^{emoji}"), F.concat(word, F.substring(part, 2, 1 << 30))).otherwise(part)

    return F.when(text.rlike(emoji), F.array_join(F.transform(parts, named), "")).otherwise(text)


def fold_to_ascii(text: Column) -> Column:
    """Full-width forms and accented Latin to ASCII; other non-ASCII characters are dropped."""
    return F.regexp_replace(F.translate(text, _FOLD_FROM, _FOLD_TO), r"[^\x00-\x7F]", "")


def strip_urls(text: Column) -> Column:
    """Replace http://, https:// or www. and the non-space run after it by one space."""
    return F.regexp_replace(text, URL_PATTERN, " ")


def merge_spaced_tickers(text: Column) -> Column:
    """'P E PE' -> 'PEPE' on upper-case text: letter, letter, word split by 1-3 of space, '_' or '.'."""
    return F.regexp_replace(text, SPACED_TICKER_PATTERN, "$1$2$3")


def split_pairs(text: Column) -> Column:
    """'ZECUSDT' -> 'ZEC USDT' for a 2-10 letter base glued to a known quote, longest base first."""
    return F.regexp_replace(text, PAIR_PATTERN, "$1 $2")


def squash_whitespace(text: Column) -> Column:
    """Lower-case, collapse every white-space run to one space and trim.

    Each character is lower-cased by itself: dotted I gives one letter, and sigma has one form everywhere.
    """
    lowered = F.lower(F.translate(text, "İΣ", "iσ"))
    return F.trim(F.regexp_replace(lowered, WHITESPACE_RUN, " "))


def strip_text(text: Column) -> Column:
    """Remove leading and trailing Unicode white space, as Python's str.strip()."""
    return F.btrim(text, F.lit(WHITESPACE))


def is_one_json(text: str) -> Column:
    """Whether the text column holds exactly one JSON value: text before or after it, or a second value, makes it false."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), F.col(text), F.lit("]"))) == 1, F.lit(False))


def normalize_text(text: Column) -> Column:
    """emoji_to_words, fold_to_ascii, strip_urls, upper, merge_spaced_tickers, split_pairs, squash.

    The first two leave ASCII text as it is.  All that follow see ASCII text, in which the patterns
    find the same without the much slower Unicode classes.
    """
    out = F.when(F.octet_length(text) == F.char_length(text), text).otherwise(fold_to_ascii(emoji_to_words(text)))
    out = F.upper(F.regexp_replace(out, _in_ascii(URL_PATTERN), " "))
    out = F.regexp_replace(out, _in_ascii(SPACED_TICKER_PATTERN), "$1$2$3")
    out = F.regexp_replace(out, _in_ascii(PAIR_PATTERN), "$1 $2")
    return F.trim(F.regexp_replace(F.lower(out), _in_ascii(WHITESPACE_RUN), " "))


def _in_ascii(pattern: str) -> str:
    return pattern.removeprefix("(?U)")


def text_tokens(normalized: Column) -> Column:
    """Upper-cased white-space separated tokens of normalised text."""
    return F.split(F.upper(normalized), " ")
