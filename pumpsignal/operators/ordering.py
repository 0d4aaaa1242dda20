"""Global row order without funnelling a table through one task.

An unpartitioned window runs on a single task.  Instead the rows are range
partitioned on the sort key, numbered inside each partition, and shifted by
the row counts of the partitions before them; only one count per partition
reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_no",
                      partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..N in ``order``, which must be a total order over the rows."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ranged = ranged.withColumn("_pid", F.spark_partition_id()) \
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    ranged = ranged.checkpoint()
    counts = ranged.groupBy("_pid").count().collect()
    offsets, running = {}, 0
    for row in sorted(counts, key=lambda r: r["_pid"]):
        offsets[row["_pid"]] = running
        running += row["count"]
    offset_map = F.create_map(*[x for pid, off in offsets.items() for x in (F.lit(pid), F.lit(off))]) \
        if offsets else F.create_map().cast("map<int,bigint>")
    return ranged.withColumn(name, (F.element_at(offset_map, F.col("_pid")) + F.col("_local") + 1)
                             .cast("bigint")).drop("_pid", "_local")


def average_rank(df: DataFrame, value: str, name: str, key: Sequence[str]) -> DataFrame:
    """Rank of ``value`` over all rows, ties given the mean of their positions, divided by N.

    Rows are numbered globally by (value, key); each distinct value's first and
    last position come from a partially aggregated group-by, so a value shared
    by a third of the rows is still counted in parallel.
    """
    numbered = global_row_number(df.select(*key, value),
                                 [F.col(value).asc_nulls_first(), *[F.col(k) for k in key]], "_pos")
    spans = numbered.groupBy(value).agg(F.min("_pos").alias("_first"), F.max("_pos").alias("_last"))
    n = numbered.agg(F.max("_pos")).collect()[0][0] or 0
    ranks = spans.select(F.col(value).alias("_v"),
                         ((F.col("_first") + F.col("_last")) / F.lit(2.0) / F.lit(float(max(n, 1))))
                         .alias(name))
    return numbered.join(ranks, numbered[value].eqNullSafe(ranks["_v"]), "left").select(*key, value, name)


def exact_quantiles(df: DataFrame, group: Sequence[str], value: str, names: dict[str, float],
                    tie: Sequence[str]) -> DataFrame:
    """One row per group with exact quantiles of ``value``, interpolated between neighbours; NULLs are left out.

    ``names`` gives the probability of each result column.  The columns ``tie`` tell equal values
    apart, so that a common value is spread over several tasks.  Without groups there is one row.
    """
    kept = df.select(*group, F.col(value).alias("_value"), *tie).where("_value is not null")
    ranked = global_row_number(kept, [*map(F.col, group), F.col("_value"), *map(F.col, tie)], "_pos")
    spans = ranked.groupBy(*group).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    place = F.col("_first") + F.col("_p") * (F.col("_n") - 1)
    below, part = F.floor("_place"), F.col("_place") - F.floor("_place")
    wanted = spans.select("*", F.explode(F.array(*[F.struct(F.lit(n).alias("_name"), F.lit(p).alias("_p"))
                                                  for n, p in names.items()])).alias("_q")) \
        .select("_first", "_n", "_q.*").withColumn("_place", place) \
        .select("_name", F.explode(F.array(F.struct(below.alias("_pos"), (1 - part).alias("_weight")),
                                           F.struct((below + F.ceil(part)).alias("_pos"), part.alias("_weight")))).alias("_w")) \
        .select("_name", "_w.*").where("_weight > 0")
    return ranked.join(wanted, "_pos").groupBy(*group).agg(
        *[F.sum(F.when(F.col("_name") == n, F.col("_value") * F.col("_weight"))).alias(n) for n in names])
