"""Coins of reply threads: a reply that names no coin is about the coins of the message it answers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def inherited_coins(messages: DataFrame) -> DataFrame:
    """One row per message without coins and coin of the nearest message above it that names some.

    ``messages`` has one row per (channel, message_id), with reply_to_msg_id, message_ts and
    detected_coins.  Every open message points at one further up its thread.  In each turn it
    takes over the pointer of the message it points at, so the distance doubles and a thread of
    a million answers needs 20 turns.  Each turn settles the next threads by length; when one
    settles none, only threads that run in a circle are left, and those have no coin.
    """
    names_coins = F.coalesce(F.size("detected_coins") > 0, F.lit(False))
    answered = messages.select("channel", F.col("message_id").alias("at"), names_coins.alias("found"))
    steps = messages.where(~names_coins) \
        .select("channel", "message_id", "message_ts", F.col("reply_to_msg_id").alias("at"), F.lit(1).alias("depth")) \
        .where("at is not null").join(answered, ["channel", "at"]).checkpoint()
    before, left = None, steps.where("not found").count()
    while left and left != before:
        above = steps.select("channel", F.col("message_id").alias("at"), F.col("at").alias("_at"),
                             F.col("depth").alias("_depth"), F.col("found").alias("_found"))
        moved = steps.where("not found").join(above, ["channel", "at"]) \
            .select("channel", F.col("_at").alias("at"), "message_id", "message_ts",
                    (F.col("depth") + F.col("_depth")).alias("depth"), F.col("_found").alias("found"))
        steps = steps.where("found").unionByName(moved).checkpoint()
        before, left = left, steps.where("not found").count()
    sources = messages.where(names_coins).select("channel", F.col("message_id").alias("at"), "detected_coins")
    return steps.where("found").join(sources, ["channel", "at"]) \
        .select("channel", "message_id", F.explode(F.array_distinct("detected_coins")).alias("coin"),
                F.date_trunc("hour", "message_ts").alias("hour_ts"), F.col("at").alias("source_id"), "depth")


def with_inherited(silver: DataFrame, inherited: DataFrame) -> DataFrame:
    """``silver`` with the inherited coins as detected_coins of the messages that have none of their own."""
    coins = inherited.groupBy("channel", "message_id").agg(F.array_sort(F.collect_set("coin")).alias("_inherited"))
    return silver.join(coins, ["channel", "message_id"], "left") \
        .withColumn("detected_coins", F.coalesce("_inherited", "detected_coins")).drop("_inherited")
