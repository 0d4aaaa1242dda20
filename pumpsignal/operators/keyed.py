"""Keyed writes on Parquet tables and duplicate handling.

Parquet tables have no MERGE, so each write reads the touched part of the
target, combines it with the new rows by key, cuts the lineage with a reliable
checkpoint (so the job survives lost executors and never reads the files it is
replacing) and rewrites only the touched partitions with dynamic partition
overwrite.  Gold tables are partitioned by the date of ``hour_ts`` so that an
incremental refresh rewrites a few days, not the whole history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pumpsignal.session import path_exists

DAY = "day"


def create_if_absent(spark: SparkSession, path: str, schema: T.StructType,
                     partition_by: str | None = DAY) -> DataFrame:
    """Create an empty typed table at ``path`` unless one exists; return its rows."""
    if not path_exists(spark, path):
        full = schema
        if partition_by and partition_by not in schema.fieldNames():
            full = T.StructType(schema.fields + [T.StructField(partition_by, T.DateType())])
        writer = spark.createDataFrame([], full).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
    return read_table(spark, path, schema)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table written by these writers with its declared schema (an empty table has no files)."""
    full = schema
    if DAY not in schema.fieldNames():
        full = T.StructType(schema.fields + [T.StructField(DAY, T.DateType())])
    return spark.read.schema(full).parquet(path).select(*schema.fieldNames())


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(schema.fields + [T.StructField(DAY, T.DateType())])
    return spark.read.schema(full).parquet(path)


def _with_day(df: DataFrame, time_col: str) -> DataFrame:
    return df.withColumn(DAY, F.to_date(F.col(time_col)))


def _cluster_by_day(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Range-partition on (day, key) so each task writes files for a few days only.

    Without it every task writes one file per day it holds.  The key in the
    range bounds splits a day that holds a large share of the rows over
    several tasks instead of one.
    """
    return rows.repartitionByRange(DAY, *key)


def upsert(spark: SparkSession, path: str, rows: DataFrame, key: Sequence[str],
           schema: T.StructType, time_col: str = "hour_ts") -> DataFrame:
    """Insert or replace rows by key; the new row wins.  Returns the table after the write."""
    rows = _with_day(rows.select(*schema.fieldNames()), time_col)
    if not path_exists(spark, path):
        rows.write.partitionBy(DAY).parquet(path)
        return read_table(spark, path, schema)
    rows = rows.checkpoint()  # read three times below
    touched = rows.select(DAY).distinct()
    stored = _stored(spark, path, schema).join(touched, DAY, "left_semi")
    stored = stored.select(*schema.fieldNames(), DAY)
    merged = stored.join(rows.select(*key), list(key), "left_anti").unionByName(rows)
    merged = _cluster_by_day(merged, key).checkpoint()
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(DAY).parquet(path)
    return read_table(spark, path, schema)


def insert_if_absent(spark: SparkSession, path: str, rows: DataFrame, key: Sequence[str],
                     schema: T.StructType, time_col: str | None) -> DataFrame:
    """Append only rows whose key the table lacks; stored rows are never changed.

    With ``time_col`` the table is partitioned by its date; without, it is flat.
    """
    rows = rows.select(*schema.fieldNames())
    if time_col:
        rows = _with_day(rows, time_col)
    if path_exists(spark, path):
        stored_keys = read_table(spark, path, schema).select(*key)
        rows = rows.join(stored_keys, list(key), "left_anti")
    rows = (_cluster_by_day(rows, key) if time_col else rows).checkpoint()
    writer = rows.write.mode("append")
    if time_col:
        writer = writer.partitionBy(DAY)
    writer.parquet(path)
    return read_table(spark, path, schema)


def rewrite_rows(path: str, rows: DataFrame, key: Sequence[str], time_col: str) -> None:
    """Write changed ``rows`` back over the days they belong to, in the layout later inserts expect.

    ``rows`` must hold every stored row of those days.
    """
    _cluster_by_day(_with_day(rows, time_col), key).checkpoint() \
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(path)


def update_matched(stored: DataFrame, rows: DataFrame, key: Sequence[str],
                   columns: Sequence[str], flag: str = "patched") -> DataFrame:
    """Overwrite ``columns`` of stored rows that have a match in ``rows``; never inserts."""
    new = rows.select(*key, *[F.col(c).alias(f"_new_{c}") for c in columns],
                      F.lit(True).alias("_matched"))
    joined = stored.join(new, list(key), "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    out = joined
    for c in columns:
        out = out.withColumn(c, F.when(matched, F.col(f"_new_{c}")).otherwise(F.col(c)))
    return out.withColumn(flag, matched).drop("_matched", *[f"_new_{c}" for c in columns])


def high_water_marks(table: DataFrame, keys: Sequence[str], time_col: str = "hour_ts") -> DataFrame:
    """Latest stored time per key: the progress marker an incremental refresh starts from."""
    return table.groupBy(*keys).agg(F.max(time_col).alias("last_hour"))
