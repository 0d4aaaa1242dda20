"""Scored silver messages to hourly social signals per coin, in batch and incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpsignal import schemas
from pumpsignal.constants import CLASSES
from pumpsignal.operators.keyed import create_if_absent, high_water_marks, read_table, upsert
from pumpsignal.plans.labels import class_probs

SOCIAL_KEY = ["coin", "hour_ts"]
_SCORE_NAMES = {"hype_signal": "hype_score", "coin_reveal": "coin_reveal_score",
                "outcome_reflection": "outcome_score", "noise": "noise_score"}


def social_mentions(labelled_silver: DataFrame) -> DataFrame:
    """One row per coin mention of a scored message, with its hour and class probabilities."""
    scored = labelled_silver.filter(F.col("bert_probs").isNotNull())
    probs = class_probs(F.col("bert_probs"))
    return scored.select("message_ts", F.date_trunc("hour", "message_ts").alias("hour_ts"),
                         F.explode("detected_coins").alias("coin"),
                         *[probs[c].alias(_SCORE_NAMES[c]) for c in CLASSES], "bert_entropy")


def aggregate_mentions(mentions: DataFrame) -> DataFrame:
    """Means of the class probabilities and entropy, mention count and velocity per coin-hour.

    Partial aggregation combines mentions map-side, so a coin holding a third
    of all mentions does not overload one task.
    """
    agg = mentions.groupBy("coin", "hour_ts").agg(
        *[F.avg(n).alias(n) for n in _SCORE_NAMES.values()],
        F.avg("bert_entropy").alias("entropy_mean"), F.count(F.lit(1)).alias("total_msg_count"))
    return agg.withColumn("msg_velocity", F.col("total_msg_count") / F.lit(60.0)) \
        .select(*schemas.SOCIAL_GOLD_HOURLY.fieldNames())


def social_hourly(labelled_silver: DataFrame) -> DataFrame:
    return aggregate_mentions(social_mentions(labelled_silver))


def write_social_gold(spark, path: str, rows: DataFrame) -> DataFrame:
    """Create the typed gold table if absent and upsert rows by (coin, hour_ts)."""
    create_if_absent(spark, path, schemas.SOCIAL_GOLD_HOURLY)
    return upsert(spark, path, rows, SOCIAL_KEY, schemas.SOCIAL_GOLD_HOURLY)


def refresh_social(spark, path: str, labelled_silver: DataFrame) -> DataFrame:
    """Re-aggregate each coin from its latest stored hour on; new coins completely.

    The per-coin marker is read from the target.  Late messages older than a
    coin's marker are ignored, so stored hours before it never change.
    """
    stored = create_if_absent(spark, path, schemas.SOCIAL_GOLD_HOURLY)
    marks = high_water_marks(stored, ["coin"])
    mentions = social_mentions(labelled_silver).join(marks, "coin", "left") \
        .filter(F.col("last_hour").isNull() | (F.col("message_ts") >= F.col("last_hour"))) \
        .drop("last_hour")
    upsert(spark, path, aggregate_mentions(mentions), SOCIAL_KEY, schemas.SOCIAL_GOLD_HOURLY)
    return read_table(spark, path, schemas.SOCIAL_GOLD_HOURLY)
