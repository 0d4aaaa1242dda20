"""Channels that act together: bursts of one coin message across channels, and the rings behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pumpsignal.functions.text import normalize_text
from pumpsignal.operators.components import components


def burst_posts(silver: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Posts of coin messages by text and channel, each with the start of its burst.

    Messages of one normalised text belong to one burst as long as each comes at most
    ``gap_minutes`` (60 or more) after the one before.  Those of one clock hour therefore always do, so
    messages are first counted by hour, and only the hours of a text are put in order.  A text that
    was posted millions of times costs no more than one posted once an hour.
    """
    text = normalize_text(F.col("clean_text"))
    posts = silver.where(F.size("detected_coins") > 0).select(text.alias("text"), "channel", "message_ts").where("text != ''") \
        .groupBy("text", F.date_trunc("hour", "message_ts").alias("_hour"), "channel") \
        .agg(F.min("message_ts").alias("first_ts"), F.max("message_ts").alias("last_ts"), F.count(F.lit(1)).alias("messages")) \
        .checkpoint()
    order = Window.partitionBy("text").orderBy("_hour")
    hours = posts.groupBy("text", "_hour").agg(F.min("first_ts").alias("_first"), F.max("last_ts").alias("_last"))
    joined = F.col("_first") <= F.lag("_last").over(order) + F.make_dt_interval(mins=F.lit(gap_minutes))
    starts = hours.withColumn("_start", F.when(F.coalesce(joined, F.lit(False)), None).otherwise(F.col("_first"))) \
        .select("text", "_hour", F.last("_start", ignorenulls=True).over(order).alias("start_ts"))
    return posts.join(starts, ["text", "_hour"]).groupBy("text", "start_ts", "channel") \
        .agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("messages").alias("messages"))


def coordinated_calls(posts: DataFrame) -> DataFrame:
    """Bursts in which at least two channels took part; the first by time, then by name, led it."""
    return posts.groupBy("text", "start_ts").agg(
        F.max("last_ts").alias("end_ts"), F.sum("messages").alias("messages"), F.count(F.lit(1)).alias("channels"),
        F.min(F.struct("first_ts", "channel")).alias("_lead")).where("channels >= 2") \
        .select("text", "start_ts", "end_ts", "messages", "channels", F.col("_lead.channel").alias("first_channel"))


def channel_rings(posts: DataFrame, least_shared: int = 3) -> DataFrame:
    """Channels linked by shared bursts, directly or through others; one row per channel in a ring.

    Two channels are linked when they share ``least_shared`` bursts or more, and these are at least
    half of the bursts of the channel that is in fewer.  Channels of exactly the same bursts, such as
    plain mirrors, are known by a 128-bit fingerprint; one of them is compared with the others.
    """
    calls = coordinated_calls(posts).select("text", "start_ts", "first_channel") \
        .withColumn("burst", F.monotonically_increasing_id()).checkpoint()
    members = posts.join(calls, ["text", "start_ts"]) \
        .select("burst", "channel", (F.col("channel") == F.col("first_channel")).cast("long").alias("_led")).checkpoint()
    channels = members.groupBy("channel").agg(
        F.count(F.lit(1)).alias("bursts"), F.sum("_led").alias("led"), F.bit_xor(F.xxhash64("burst")).alias("_x"),
        F.bit_xor(F.xxhash64("burst", F.lit("second"))).alias("_y")).checkpoint()
    able = channels.where(F.col("bursts") >= least_shared)
    mirrors = able.groupBy("_x", "_y", "bursts").agg(F.min("channel").alias("a"))
    same = able.join(mirrors, ["_x", "_y", "bursts"]).select("a", F.col("channel").alias("b")).where("a != b")
    compared = members.join(mirrors.select(F.col("a").alias("channel"), "bursts"), "channel").select("burst", "channel", "bursts")
    left = compared.select("burst", F.col("channel").alias("a"), F.col("bursts").alias("_of_a"))
    right = compared.select("burst", F.col("channel").alias("b"), F.col("bursts").alias("_of_b"))
    shared = left.join(right, "burst").where("a < b").groupBy("a", "b", "_of_a", "_of_b").agg(F.count(F.lit(1)).alias("_shared"))
    links = shared.where((F.col("_shared") >= least_shared) & (2 * F.col("_shared") >= F.least("_of_a", "_of_b"))).select("a", "b")
    rings = components(links.union(same)).select(F.col("node").alias("channel"), F.col("component").alias("ring"))
    sizes = rings.groupBy("ring").agg(F.count(F.lit(1)).alias("ring_channels"))
    return rings.join(sizes, "ring").join(channels, "channel").select("channel", "ring", "ring_channels", "bursts", "led")
