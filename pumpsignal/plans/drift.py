"""How far each month's model features have moved from all earlier history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pumpsignal.constants import FEATURES


def feature_drift(panel: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Largest gap between the distribution of a month's values and that of all earlier ones, per feature and month.

    This is the two-sample Kolmogorov-Smirnov distance over all values.  Distinct values carry one
    running count per month, so the rows are read once however many months there are.  They are dealt
    out by range, summed within each range, and shifted by the totals of the ranges before it: no task
    holds a whole feature.  The driver learns the list of months and nothing else.
    """
    month = F.trunc("hour_ts", "month")
    months = sorted(r[0] for r in panel.select(month).distinct().collect())
    counts = [f"upto_{i}" for i in range(len(months))]
    names = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.round(F.col(f).cast("double"), 9).alias("value"))
                                for f in features]))
    # Adding 0.0 makes one value of 0.0 and -0.0.
    values = panel.select(month.alias("month"), names.alias("_f")).select("month", "_f.feature", (F.col("_f.value") + 0.0).alias("value"))
    ranged = values.where("value is not null").groupBy("feature", "value") \
        .agg(*[F.count_if(F.col("month") <= F.lit(m)).alias(c) for c, m in zip(counts, months)]) \
        .repartitionByRange("feature", "value").withColumn("_range", F.spark_partition_id()).checkpoint()
    ranges = ranged.groupBy("feature", "_range").agg(*[F.sum(c).alias(c) for c in counts])
    earlier = Window.partitionBy("feature").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("feature")
    offsets = ranges.select("feature", "_range", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_before_{c}") for c in counts],
                            *[F.sum(c).over(whole).alias(f"_all_{c}") for c in counts])
    running = Window.partitionBy("feature", "_range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    placed = ranged.select("feature", "_range", *[F.sum(c).over(running).alias(c) for c in counts]).join(offsets, ["feature", "_range"])

    def of_month(i: int):
        here, past = (F.col(c) + F.col(f"_before_{c}") for c in (counts[i], counts[i - 1]))
        all_here, all_past = F.col(f"_all_{counts[i]}"), F.col(f"_all_{counts[i - 1]}")
        gap = F.abs(F.try_divide(here - past, all_here - all_past) - F.try_divide(past, all_past))
        return F.struct(F.lit(months[i]).alias("month"), F.max(all_here - all_past).alias("month_rows"),
                        F.max(all_past).alias("earlier_rows"), F.max(gap).alias("drift"))

    later = range(1, len(months))
    empty = "array<struct<month:date,month_rows:bigint,earlier_rows:bigint,drift:double>>"
    found = placed.groupBy("feature").agg(F.array(*map(of_month, later)).cast(empty).alias("_months")) \
        .select("feature", F.explode("_months").alias("_m")).select("feature", "_m.*")
    wanted = panel.sparkSession.createDataFrame([(months[i], f) for i in later for f in features], "month date, feature string")
    return wanted.join(found, ["month", "feature"], "left").fillna(0, ["month_rows", "earlier_rows"]) \
        .select("month", "feature", "month_rows", "earlier_rows", "drift")
