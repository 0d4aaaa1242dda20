"""Bloom filters as DataFrames: which rows may have a key of a set, and which certainly have not.

A filter is a table of 64-bit words of a hashed bit table, without the empty words.  It
is sent to every executor, so its size is bounded: ``MAX_SLOTS`` bits, 24 bytes a word.
With more keys than that serves well, more rows are marked as possible; none is missed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpsignal.llm.common import free_name

SLOTS_PER_KEY = 16
MAX_SLOTS = 1 << 28


@dataclass(frozen=True)
class KeyFilter:
    """Filter rows ``word`` and ``bits`` over ``slots`` bits."""

    words: DataFrame
    slots: int

    def mark(self, df: DataFrame, key: Column, name: str) -> DataFrame:
        """Add boolean ``name``: false only where ``key`` is certainly not in the set."""
        slot = _slot(key, self.slots)
        word, bits = free_name(df, "filter_word"), free_name(df, "filter_bits")
        words = F.broadcast(self.words.select(F.col("word").alias(word), F.col("bits").alias(bits)))
        return df.join(words, F.floor(slot / 64).cast("long") == F.col(word), "left") \
            .withColumn(name, F.coalesce(F.getbit(F.col(bits), F.pmod(slot, F.lit(64)).cast("int")) == 1, F.lit(False))) \
            .drop(word, bits)


def _slot(key: Column, slots: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(slots))


def key_filter(keys: DataFrame, column: str, least: int = 1, max_slots: int = MAX_SLOTS) -> KeyFilter:
    """Filter of the keys in ``column``; with ``least`` 2, of those that may occur in two rows or more."""
    slots = min(max_slots, max(1 << 10, SLOTS_PER_KEY * keys.count()))
    used = keys.groupBy(_slot(F.col(column), slots).alias("slot")).count().where(F.col("count") >= least)
    words = used.groupBy(F.expr("slot div 64").alias("word")) \
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits"))
    return KeyFilter(words, slots)


def without_keys(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``column`` is not among ``keys`` (one column of that name); only possible matches shuffle."""
    name = free_name(df, "maybe")
    marked = key_filter(keys, column).mark(df, F.col(column), name)
    return marked.where(~F.col(name)).drop(name) \
        .union(marked.where(F.col(name)).drop(name).join(keys, column, "left_anti").select(*[f"`{c}`" for c in df.columns]))


def with_keys(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` joined to ``keys`` on ``column``; only possible matches shuffle."""
    name = free_name(df, "maybe")
    return key_filter(keys, column).mark(df, F.col(column), name).where(F.col(name)).drop(name).join(keys, column)
