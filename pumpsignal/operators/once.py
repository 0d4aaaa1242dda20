"""Columns that are worked out once per row, however often later steps name them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with ``columns`` added.

    Spark copies the expression of an ordinary column into each filter and column that names it, so a
    text would be parsed again at each mention.  It does not do so with the columns of a generator.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))
