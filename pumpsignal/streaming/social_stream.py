"""Hourly social signals maintained from a stream of scored messages.

Tumbling one-hour windows on message_ts with a watermark: update mode emits the
revised aggregate of every hour a micro-batch touches, and each batch upserts
those hours into the gold table by (coin, hour_ts).  Hours older than the
watermark are closed and their state dropped, which bounds the state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pumpsignal import schemas
from pumpsignal.operators.keyed import create_if_absent, read_table, upsert
from pumpsignal.plans.social import SOCIAL_KEY, _SCORE_NAMES
from pumpsignal.plans.labels import class_probs

SCORED_MESSAGES = T.StructType([
    T.StructField("channel", T.StringType()), T.StructField("message_id", T.LongType()),
    T.StructField("message_ts", T.TimestampType()), T.StructField("fetch_ts", T.TimestampType()),
    T.StructField("detected_coins", T.ArrayType(T.StringType())), T.StructField("bert_probs", T.StringType()),
    T.StructField("bert_entropy", T.DoubleType())])


def stream_social_hourly(spark: SparkSession, landing: str, gold_path: str, checkpoint: str,
                         lateness: str = "7 days", files_per_batch: int = 1) -> DataFrame:
    """Drain the landed scored messages (available-now) and return the gold table."""
    create_if_absent(spark, gold_path, schemas.SOCIAL_GOLD_HOURLY)
    stream = spark.readStream.schema(SCORED_MESSAGES).option("maxFilesPerTrigger", files_per_batch) \
        .parquet(landing).filter(F.col("bert_probs").isNotNull())
    probs = class_probs(F.col("bert_probs"))
    mentions = stream.withWatermark("message_ts", lateness).select(
        "message_ts", F.explode("detected_coins").alias("coin"),
        *[probs[c].alias(n) for c, n in _SCORE_NAMES.items()], "bert_entropy")
    hourly = mentions.groupBy(F.window("message_ts", "1 hour").alias("w"), "coin").agg(
        *[F.avg(n).alias(n) for n in _SCORE_NAMES.values()], F.avg("bert_entropy").alias("entropy_mean"),
        F.count(F.lit(1)).alias("total_msg_count"))
    hourly = hourly.select(F.col("w.start").alias("hour_ts"), "coin", *_SCORE_NAMES.values(), "entropy_mean",
                           "total_msg_count", (F.col("total_msg_count") / F.lit(60.0)).alias("msg_velocity"))

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert(spark, gold_path, batch, SOCIAL_KEY, schemas.SOCIAL_GOLD_HOURLY)

    query = hourly.writeStream.outputMode("update").foreachBatch(write) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return read_table(spark, gold_path, schemas.SOCIAL_GOLD_HOURLY)
