"""Newly landed message files to the silver table, each key inserted once.

Each micro-batch keeps the first copy of every key it holds, builds silver rows
and appends only keys the table lacks.  A batch replayed after a failure finds
its keys already stored and adds nothing, so restarts never duplicate a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pumpsignal import schemas
from pumpsignal.plans import silver
from pumpsignal.operators.keyed import read_table
from pumpsignal.sources import messages


def stream_silver(spark: SparkSession, landing: str, silver_path: str, checkpoint: str,
                  images: DataFrame, fragments: DataFrame, symbols: DataFrame,
                  files_per_batch: int = 1) -> DataFrame:
    """Drain the landing folder into silver (available-now trigger) and return the table."""
    stream = spark.readStream.schema(schemas.CHAT_MESSAGES) \
        .option("maxFilesPerTrigger", files_per_batch).parquet(landing)

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        paths = batch.select("image_path").where("image_path is not null").distinct()
        own = fragments.join(paths, "image_path", "left_semi")  # only the batch's images are merged
        rows = silver.build_silver(messages.bronze(batch, first=True), images, own, symbols)
        silver.write_silver(spark, silver_path, rows)

    query = stream.writeStream.foreachBatch(add_batch).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()
    query.awaitTermination()
    return read_table(spark, silver_path, schemas.SILVER)
