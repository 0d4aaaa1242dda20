"""Helpers shared by the corpus jobs: tables written in the shared folder, ASCII lower-casing, stable row marks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpsignal.session import written

__all__ = ["free_name", "lower_ascii", "written"]

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """Lower-case the letters A-Z and nothing else; NULL becomes the empty text."""
    text = F.coalesce(text, F.lit(""))
    # A text of one-byte characters has no other letters, and lower() is much faster than translate().
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)) \
        .otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
