"""Backward as-of join: the latest right row at or before each left row, per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_backward(left: DataFrame, right: DataFrame, by: Sequence[str], time_col: str,
                  value_cols: Sequence[str]) -> DataFrame:
    """Attach to each left row the ``value_cols`` of the newest right row with time <= its time.

    Both sides are unioned and sorted once per key; a running ``last`` over a
    struct carries a matched NULL through unchanged.  No tolerance; NULL when
    no right row precedes.  The sort is per key, so the work spreads over keys.
    """
    lcols = [c for c in left.columns]
    r = right.select(*by, F.col(time_col), F.struct(*value_cols).alias("_val"),
                     F.lit(0).alias("_side"))
    l = left.select(*by, F.col(time_col), F.lit(None).cast(r.schema["_val"].dataType).alias("_val"),
                    F.lit(1).alias("_side"), F.struct(*lcols).alias("_left"))
    r = r.withColumn("_left", F.lit(None).cast(l.schema["_left"].dataType))
    both = r.unionByName(l)
    w = Window.partitionBy(*by).orderBy(F.col(time_col), F.col("_side")) \
        .rowsBetween(Window.unboundedPreceding, 0)
    carried = both.withColumn("_last", F.last("_val", ignorenulls=True).over(w)).filter("_side = 1")
    return carried.select("_left.*", *[F.col(f"_last.{c}").alias(c) for c in value_cols])
