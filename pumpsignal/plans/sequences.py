"""Standardised features, forecast targets and 24-row training windows of the fused panel.

All window functions share ``Window.partitionBy('coin').orderBy('hour_ts')``,
so Spark plans one exchange and one sort for the whole chain.  A coin's
history is bounded by its hours, so a per-coin sort stays small.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pumpsignal.constants import FEATURES, WINDOW_LENGTH
from pumpsignal.operators.ordering import global_row_number

def _coin():
    return Window.partitionBy("coin").orderBy("hour_ts")

def _all():
    return Window.partitionBy("coin")

Z = [f"z_{f}" for f in FEATURES]


def _z_columns() -> list:
    upto = _coin().rowsBetween(Window.unboundedPreceding, 0)
    return [((F.col(f) - F.avg(f).over(upto)) / (F.coalesce(F.stddev_samp(f).over(upto), F.lit(1.0))
                                                 + F.lit(1e-6))).alias(f"z_{f}") for f in FEATURES]


def expanding_zscore(fused: DataFrame) -> DataFrame:
    """(x - mean)/(sample std + 1e-6) over the coin's rows so far; an undefined std counts as 1."""
    return fused.select("coin", "hour_ts", *_z_columns())


def future_max(fused: DataFrame) -> DataFrame:
    """Max non-NULL if_score over this row and the next three; 0 unless all four rows exist."""
    ahead = _coin().rowsBetween(0, 3)
    return fused.select("coin", "hour_ts", F.when(F.count(F.lit(1)).over(ahead) == 4,
                                                  F.max("if_score").over(ahead))
                        .otherwise(F.lit(0.0)).alias("future_if_max"))


def _panel(fused: DataFrame) -> DataFrame:
    """Fused rows with z-scores, row number r, coin length n and the float feature vector."""
    df = fused.select("*", *_z_columns())
    vec = F.array(*[F.col(c).cast("float") for c in Z])
    return df.withColumn("_r", F.row_number().over(_coin())).withColumn("_n", F.count(F.lit(1)).over(_all())) \
        .withColumn("_vec", vec)


def _window_x(length: int = WINDOW_LENGTH):
    return F.collect_list("_vec").over(_coin().rowsBetween(-(length - 1), 0))


def _nan_in(x) -> F.Column:
    return F.exists(F.flatten(x), lambda v: v.isNull() | F.isnan(v))


def training_sequences(fused: DataFrame, length: int = WINDOW_LENGTH, horizon: int = 4) -> DataFrame:
    """Stride-1 windows ending at rows 24..n-5; y is the next row's four-row future maximum.

    A window holding a NaN or NULL fails the job when the rows are computed.
    """
    ahead = _coin().rowsBetween(0, horizon - 1)
    fmax = F.when(F.count(F.lit(1)).over(ahead) == horizon, F.max("if_score").over(ahead)).otherwise(0.0)
    df = _panel(fused).withColumn("_fmax", fmax).withColumn("x", _window_x(length)) \
        .withColumn("y", F.lead("_fmax", 1).over(_coin()).cast("float"))
    df = df.filter((F.col("_r") >= length) & (F.col("_r") <= F.col("_n") - (horizon + 1)))
    bad = _nan_in(F.col("x")) | F.col("y").isNull() | F.isnan("y")
    checked = F.when(bad, F.raise_error(F.concat(F.lit("NaN in training window "), F.col("coin"))).cast("float")) \
        .otherwise(F.col("y"))
    return df.select("coin", "hour_ts", "x", checked.alias("y"), F.col("_r").alias("end_row"),
                     F.col("_n").alias("coin_rows"))


def horizon_targets(rows: DataFrame, length: int = WINDOW_LENGTH) -> DataFrame:
    """Max raw if_score over the next 1, 3 and 6 rows for each training window with 6 rows ahead.

    ``rows`` needs only ``coin``, ``hour_ts`` and ``if_score``.
    """
    df = rows.select("coin", "hour_ts", "if_score", F.row_number().over(_coin()).alias("_r"),
                     F.count(F.lit(1)).over(_all()).alias("_n"))
    df = df.withColumn("y_1h", F.lead("if_score", 1).over(_coin())) \
        .withColumn("y_3h", F.max("if_score").over(_coin().rowsBetween(1, 3))) \
        .withColumn("y_6h", F.max("if_score").over(_coin().rowsBetween(1, 6)))
    df = df.filter((F.col("_r") >= length) & (F.col("_r") + 6 <= F.col("_n")))
    return df.select("coin", "hour_ts", *[F.col(c).cast("float").alias(c) for c in ["y_1h", "y_3h", "y_6h"]])


def dataset_audit(seqs: DataFrame) -> DataFrame:
    """Window count, mean, population std and max of y, and NaN windows; fails when any exist."""
    bad = _nan_in(F.col("x")) | F.col("y").isNull() | F.isnan("y")
    agg = seqs.agg(F.count(F.lit(1)).alias("windows"), F.avg("y").cast("double").alias("y_mean"),
                   F.stddev_pop("y").cast("double").alias("y_std"), F.max("y").cast("double").alias("y_max"),
                   F.count_if(bad).alias("nan_windows"))
    return agg.withColumn("nan_windows", F.when(F.col("nan_windows") > 0,
                                                F.raise_error(F.lit("training windows hold NaN")).cast("bigint"))
                          .otherwise(F.col("nan_windows")))


def train_val_split(windows: DataFrame, fraction: float = 0.8) -> DataFrame:
    """The first floor(fraction*N) windows in (coin, hour_ts) order train; the rest validate."""
    numbered = global_row_number(windows.select("coin", "hour_ts"), [F.col("coin"), F.col("hour_ts")])
    n = numbered.count()
    cut = int(math.floor(fraction * n))
    return numbered.select("coin", "hour_ts", "row_no",
                           F.when(F.col("row_no") <= F.lit(cut), F.lit("train")).otherwise(F.lit("val"))
                           .alias("split"))


def latest_sequence(fused: DataFrame, length: int = WINDOW_LENGTH) -> DataFrame:
    """Each coin's newest 24 rows as one window, oldest first, stamped with the newest hour."""
    df = _panel(fused).filter(F.col("_r") > F.col("_n") - length).filter(F.col("_n") >= length)
    agg = df.groupBy("coin").agg(F.max("hour_ts").alias("hour_ts"),
                                 F.array_sort(F.collect_list(F.struct("hour_ts", "_vec"))).alias("_rows"))
    return agg.select("coin", "hour_ts", F.col("_rows._vec").alias("x"))


def history_windows(fused: DataFrame, length: int = WINDOW_LENGTH) -> DataFrame:
    """Every row with at least 23 rows before it, with its standardised window x."""
    df = _panel(fused).withColumn("x", _window_x(length)).filter(F.col("_r") >= length)
    return df.select("coin", "hour_ts", "x", "if_score")


def backtest_sequences(fused: DataFrame, social: DataFrame, length: int = WINDOW_LENGTH) -> DataFrame:
    """Windows ending at rows 24..n-4 of coins with social rows; stamped by last hour and offset stamp."""
    coins = social.select("coin").distinct()
    panel = fused.join(coins, "coin", "left_semi")
    df = _panel(panel).withColumn("x", _window_x(length)) \
        .withColumn("ref_ts", F.lead("hour_ts", 3).over(_coin()) - F.expr("INTERVAL 3 HOURS"))
    df = df.filter((F.col("_r") >= length) & (F.col("_r") <= F.col("_n") - 4))
    return df.select("coin", "hour_ts", "ref_ts", "x")
