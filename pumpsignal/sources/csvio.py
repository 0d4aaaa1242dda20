"""Headed CSV export of the hourly social table and its typed read-back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpsignal import schemas
from pumpsignal.operators.ordering import global_row_number

CSV_TIME = "yyyy-MM-dd HH:mm:ss"
SOCIAL_COLUMNS = schemas.SOCIAL_GOLD_HOURLY.fieldNames()


def export_social_csv(social: DataFrame, path: str) -> None:
    """One headed CSV file of the nine columns ordered by coin then hour (times naive UTC).

    A single ordered file needs one writer, which sorts the rows it writes and spills what does not fit.
    """
    social.select(*SOCIAL_COLUMNS).repartition(1).sortWithinPartitions("coin", "hour_ts").write.mode("overwrite") \
        .option("header", True).option("timestampFormat", CSV_TIME).csv(path)


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """The exported data lines as text with their row number in file order (header excluded)."""
    lines = spark.read.text(path).withColumn("_file", F.input_file_name()) \
        .withColumn("_mid", F.monotonically_increasing_id())
    numbered = global_row_number(lines, [F.col("_file"), F.col("_mid")], "_line")
    data = numbered.filter(F.col("_line") > 1)
    schema = ", ".join(["hour_ts STRING", "coin STRING"] +
                       [f"{c} DOUBLE" for c in SOCIAL_COLUMNS[2:7]] + ["total_msg_count BIGINT", "msg_velocity DOUBLE"])
    parsed = data.select((F.col("_line") - 1).alias("row_no"), F.from_csv("value", schema).alias("r"))
    return parsed.select("row_no", "r.*")


def read_hourly_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an hourly CSV with the declared social schema; naive times are UTC; bad lines fail."""
    return spark.read.schema(schemas.SOCIAL_GOLD_HOURLY).option("header", True).option("mode", "FAILFAST") \
        .option("timestampFormat", CSV_TIME).csv(path)
