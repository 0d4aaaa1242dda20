"""The fused coin-hour panel: market bars joined with social signals and anomaly lags."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pumpsignal import schemas
from pumpsignal.functions.scores import social_pressure
from pumpsignal.operators.keyed import create_if_absent, high_water_marks, read_table, update_matched, upsert

FUSED_KEY = ["coin", "hour_ts"]
def _coin():
    return Window.partitionBy("coin").orderBy("hour_ts")

SOCIAL_INPUTS = ["hype_score", "coin_reveal_score", "entropy_mean", "msg_velocity"]


def join_market_social(bars: DataFrame, social: DataFrame) -> DataFrame:
    """Each bar with its coin-hour's social signals (NULL where none); social-only hours dropped."""
    s = social.select("coin", "hour_ts", *SOCIAL_INPUTS, "outcome_score", "noise_score", "total_msg_count",
                      F.lit(True).alias("has_social"))
    return bars.join(s, ["coin", "hour_ts"], "left") \
        .withColumn("has_social", F.coalesce("has_social", F.lit(False)))


def quiet_hours(joined: DataFrame) -> DataFrame:
    """Bars without social rows, with the seven social columns zero-filled."""
    cols = ["hype_score", "coin_reveal_score", "outcome_score", "noise_score", "entropy_mean",
            "msg_velocity"]
    quiet = joined.filter(~F.col("has_social"))
    return quiet.select("coin", "exchange", "hour_ts", *[F.lit(0.0).alias(c) for c in cols],
                        F.lit(0).cast("bigint").alias("total_msg_count"))


def _fuse_rows(market: DataFrame, social: DataFrame) -> DataFrame:
    s = social.select("coin", "hour_ts", *SOCIAL_INPUTS)
    df = market.select("coin", "hour_ts", "return", "log_return", "hl_range", "if_score") \
        .join(s, ["coin", "hour_ts"], "left").na.fill(0.0, subset=SOCIAL_INPUTS)
    return df.withColumn("social_pressure", social_pressure(F.col("hype_score"), F.col("coin_reveal_score"),
                                                            F.col("msg_velocity"))) \
        .withColumn("market_stress", F.abs("hl_range") + F.abs("log_return"))


def _with_lags(df: DataFrame) -> DataFrame:
    return df.withColumn("if_score_lag1", F.coalesce(F.lag("if_score", 1).over(_coin()), F.lit(0.0))) \
        .withColumn("if_score_lag3", F.coalesce(F.lag("if_score", 3).over(_coin()), F.lit(0.0)))


def fused_panel(market: DataFrame, social: DataFrame) -> DataFrame:
    """One row per market row: zero-filled social inputs, pressure, stress and if_score lags."""
    return _with_lags(_fuse_rows(market, social)).select(*schemas.FUSED_GOLD.fieldNames())


def write_fused(spark, path: str, rows: DataFrame) -> DataFrame:
    create_if_absent(spark, path, schemas.FUSED_GOLD)
    return upsert(spark, path, rows, FUSED_KEY, schemas.FUSED_GOLD)


def refresh_fused(spark, path: str, market: DataFrame, social: DataFrame) -> DataFrame:
    """Extend each coin after its latest stored hour; new coins and an empty table are filled whole.

    Lags of the new rows reach back into the coin's three newest stored rows,
    so only that tail of the stored table is read besides the markers.
    """
    stored = create_if_absent(spark, path, schemas.FUSED_GOLD)
    marks = high_water_marks(stored, ["coin"])
    fresh = _fuse_rows(market, social).join(marks, "coin", "left") \
        .filter(F.col("last_hour").isNull() | (F.col("hour_ts") > F.col("last_hour"))).drop("last_hour")
    tail_rank = F.row_number().over(Window.partitionBy("coin").orderBy(F.col("hour_ts").desc()))
    tail = stored.select("coin", "hour_ts", "if_score").withColumn("_r", tail_rank) \
        .filter("_r <= 3").drop("_r")
    both = fresh.withColumn("_new", F.lit(True)).unionByName(
        tail.withColumn("_new", F.lit(False)), allowMissingColumns=True)
    rows = _with_lags(both).filter("_new").select(*schemas.FUSED_GOLD.fieldNames())
    upsert(spark, path, rows, FUSED_KEY, schemas.FUSED_GOLD)
    return read_table(spark, path, schemas.FUSED_GOLD)


def patch_late_social(stored: DataFrame, social: DataFrame) -> DataFrame:
    """Stored rows with zero hype take the late social values once they turn positive."""
    late = social.filter(F.col("hype_score") > 0).select("coin", "hour_ts", *SOCIAL_INPUTS)
    eligible = stored.filter(F.col("hype_score") == 0).select(*FUSED_KEY)
    matches = late.join(eligible, FUSED_KEY, "left_semi")
    out = update_matched(stored, matches, FUSED_KEY, SOCIAL_INPUTS, flag="patched")
    pressure = social_pressure(F.col("hype_score"), F.col("coin_reveal_score"), F.col("msg_velocity"))
    return out.withColumn("social_pressure", F.when(F.col("patched"), pressure)
                          .otherwise(F.col("social_pressure")))


def recent_hype(fused: DataFrame) -> DataFrame:
    """Largest hype over this row and the three rows before it (rows, not hours)."""
    return fused.select("coin", "hour_ts",
                        F.max("hype_score").over(_coin().rowsBetween(-3, 0)).alias("max_hype_last_3h"))
