"""Risk quantiles per coin-hour, the hype boost, and the linear and logistic fusions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pumpsignal import schemas
from pumpsignal.constants import BOOST_WEIGHTS, FUSION_WEIGHTS, HEADS, PUMP_WEIGHTS, WINDOW_LENGTH
from pumpsignal.functions.scores import pump_logit, sigmoid
from pumpsignal.operators.keyed import create_if_absent, insert_if_absent, upsert
from pumpsignal.operators.robust import robust_z

def _coin():
    return Window.partitionBy("coin").orderBy("hour_ts")

RISK_KEY = ["coin", "hour_ts"]


def stand_in_risk(fused: DataFrame, length: int = WINDOW_LENGTH) -> DataFrame:
    """Six quantiles per window from the raw if_score: mean of the last N rows, and max + 0.1.

    Every row with at least ``length - 1`` rows before it is a window.  The
    values are raw quantiles, not boosted.
    """
    cols = []
    for n in (1, 3, 6):
        frame = _coin().rowsBetween(-(n - 1), 0)
        cols += [F.avg("if_score").over(frame).alias(f"q50_{n}h"),
                 (F.max("if_score").over(frame) + F.lit(0.1)).alias(f"q90_{n}h")]
    df = fused.select("coin", "hour_ts", F.row_number().over(_coin()).alias("_r"), *cols)
    return df.filter(F.col("_r") >= length).select("hour_ts", "coin", *HEADS,
                                                   F.current_timestamp().alias("created_at"))


def unscored(windows: DataFrame, stored: DataFrame) -> DataFrame:
    """Windows whose (coin, hour_ts) has no stored prediction."""
    return windows.join(stored.select(*RISK_KEY), RISK_KEY, "left_anti")


def store_risk(spark, path: str, rows: DataFrame) -> DataFrame:
    """Append predictions for coin-hours the risk table lacks."""
    create_if_absent(spark, path, schemas.RISK_GOLD)
    return insert_if_absent(spark, path, rows, RISK_KEY, schemas.RISK_GOLD, time_col="hour_ts")


def hype_boost(risk: DataFrame, hype: DataFrame) -> DataFrame:
    """Each head times 1 + k*max_hype_last_3h; unmatched rows unchanged, matched NULL hype gives NULL.

    Derived from stored raw quantiles, so reruns give the same values.
    """
    h = hype.select(*RISK_KEY, "max_hype_last_3h", F.lit(True).alias("_m"))
    df = risk.join(h, RISK_KEY, "left")
    matched = F.coalesce(F.col("_m"), F.lit(False))
    boosted = [F.when(matched, F.col(head) * (F.lit(1.0) + F.lit(k) * F.col("max_hype_last_3h")))
               .otherwise(F.col(head)).alias(head) for head, k in zip(HEADS, BOOST_WEIGHTS)]
    return df.select("hour_ts", "coin", *boosted)


def linear_fusion(boosted: DataFrame, fused: DataFrame) -> DataFrame:
    """fusion_risk = 0.5*q90_3h + 0.3*if_score + 0.2*social_pressure over matched coin-hours."""
    df = boosted.select(*RISK_KEY, "q90_3h").join(fused.select(*RISK_KEY, "if_score", "social_pressure"),
                                                  RISK_KEY, "inner")
    risk = sum(F.lit(w) * F.col(c) for c, w in FUSION_WEIGHTS.items())
    return df.select("hour_ts", "coin", "q90_3h", "if_score", "social_pressure", risk.alias("fusion_risk"))


def fusion_rows(fused: DataFrame, market: DataFrame, boosted: DataFrame) -> DataFrame:
    """Inner join of the fused panel, the market rows and the boosted risk by coin-hour."""
    return fused.select(*RISK_KEY, "if_score", "social_pressure") \
        .join(market.select(*RISK_KEY), RISK_KEY, "inner") \
        .join(boosted.select(*RISK_KEY, "q90_3h"), RISK_KEY, "inner")


def robust_scores(rows: DataFrame, mad_floor: float | None = None) -> DataFrame:
    """Per-coin robust z of risk, anomaly and social pressure."""
    z = robust_z(rows, "coin", {"q90_3h": "z_lstm", "if_score": "z_if", "social_pressure": "z_social"},
                 mad_floor=mad_floor)
    return z.select("coin", "hour_ts", "z_lstm", "z_if", "z_social")


def pump_risk(z: DataFrame, tuned: dict[str, float] | None = None) -> DataFrame:
    """sigmoid(1.8*z_lstm + 1.2*z_if + 1.0*z_social); NULL if any z is NULL.

    ``tuned`` gives other weights: intercept, w_lstm, w_if and w_social, as weight tuning saves them.
    """
    logit = pump_logit(F.col("z_lstm"), F.col("z_if"), F.col("z_social"))
    if tuned:
        logit = sum((F.lit(tuned[w]) * F.col(z) for w, z in (("w_lstm", "z_lstm"), ("w_if", "z_if"), ("w_social", "z_social"))),
                    F.lit(tuned["intercept"]))
    return z.select("hour_ts", "coin", sigmoid(logit).alias("pump_probability"), "z_lstm", "z_if", "z_social")


def fusion_contributions(pump: DataFrame) -> DataFrame:
    """The three weighted terms whose sum is the pump logit."""
    return pump.select("coin", "hour_ts",
                       (F.lit(PUMP_WEIGHTS["z_lstm"]) * F.col("z_lstm")).alias("lstm_contribution"),
                       (F.lit(PUMP_WEIGHTS["z_if"]) * F.col("z_if")).alias("if_contribution"),
                       (F.lit(PUMP_WEIGHTS["z_social"]) * F.col("z_social")).alias("social_contribution"))


def write_keyed(spark, path: str, rows: DataFrame, schema) -> DataFrame:
    create_if_absent(spark, path, schema)
    return upsert(spark, path, rows, RISK_KEY, schema)
