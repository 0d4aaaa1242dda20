"""Report tables: risk series, as-of anomaly, progress markers, layer counts and stored explanations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pumpsignal import schemas
from pumpsignal.operators.asof import asof_backward
from pumpsignal.operators.keyed import create_if_absent, upsert


def risk_series(boosted: DataFrame, coins: DataFrame) -> DataFrame:
    """Boosted q90_3h of the chosen coins (exact names, semi join) in time order, numbered per coin."""
    rows = boosted.join(coins.select("coin").distinct(), "coin", "left_semi")
    w = Window.partitionBy("coin").orderBy("hour_ts")
    return rows.select("coin", F.row_number().over(w).cast("bigint").alias("pos"), "hour_ts", "q90_3h") \
        .orderBy("coin", "hour_ts")


def risk_asof_anomaly(boosted: DataFrame, fused: DataFrame) -> DataFrame:
    """Each risk hour with the coin's latest if_score at or before it; a matched NULL stays NULL."""
    left = boosted.select("coin", "hour_ts", "q90_3h")
    return asof_backward(left, fused.select("coin", "hour_ts", "if_score"), ["coin"], "hour_ts", ["if_score"]) \
        .select("coin", "hour_ts", "q90_3h", "if_score")


def high_water_marks(social: DataFrame, bars: DataFrame) -> DataFrame:
    """Latest hour per coin (social), per coin and exchange (market), and per table overall."""
    s = social.groupBy("coin").agg(F.max("hour_ts").alias("last_hour")) \
        .select(F.lit("social").alias("layer"), "coin", F.lit(None).cast("string").alias("exchange"), "last_hour")
    m = bars.groupBy("coin", "exchange").agg(F.max("hour_ts").alias("last_hour")) \
        .select(F.lit("market").alias("layer"), "coin", "exchange", "last_hour")
    per = s.unionByName(m)
    overall = per.groupBy("layer").agg(F.max("last_hour").alias("last_hour")) \
        .select(F.lit("overall").alias("layer"), F.lit(None).cast("string").alias("coin"),
                F.lit(None).cast("string").alias("exchange"), "last_hour", F.col("layer").alias("of_layer"))
    return per.withColumn("of_layer", F.lit(None).cast("string")).unionByName(overall)


def layer_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per named layer, one small aggregate per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("layer"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column: its place, type, the table's rows and the column's missing values."""
    def listed(name: str, table: DataFrame) -> DataFrame:
        nulls = table.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_{i}")
                                                              for i, c in enumerate(table.columns)])
        columns = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                            F.lit(f.dataType.simpleString().upper()).alias("column_type"), F.col("_rows").alias("row_count"),
                            F.col(f"_{i}").alias("null_count")) for i, f in enumerate(table.schema)]
        return nulls.select(F.lit(name).alias("table_name"), F.inline(F.array(*columns)))

    return reduce(DataFrame.unionByName, [listed(name, table) for name, table in tables.items()])


def text_json(hours: DataFrame) -> DataFrame:
    """The strongest tokens of each coin-hour as a JSON list, by class and rank."""
    tokens = F.array_sort(F.collect_list(F.struct("label", "rank", "token", "weight", "messages")))
    return hours.groupBy("coin", "hour_ts").agg(F.to_json(tokens).alias("bert_explain"))


def explanation_rows(text: DataFrame, anomaly_weights: DataFrame, importance: DataFrame,
                     contributions: DataFrame) -> DataFrame:
    """Four JSON explanations per coin-hour (``text`` from ``text_json``), joined fully so any one of them creates the row."""
    anom = anomaly_weights.groupBy("coin", "hour_ts").agg(
        F.to_json(F.map_from_entries(F.array_sort(F.collect_list(F.struct("feature", "weight"))))).alias("if_explain"))
    lstm = importance.groupBy("coin", "hour_ts").agg(
        F.to_json(F.map_from_entries(F.array_sort(F.collect_list(F.struct("feature", "importance")))))
        .alias("lstm_explain"))
    fus = contributions.select("coin", "hour_ts", F.to_json(F.struct("lstm_contribution", "if_contribution",
                                                                     "social_contribution")).alias("fusion_explain"))
    out = text.join(anom, ["coin", "hour_ts"], "full").join(lstm, ["coin", "hour_ts"], "full") \
        .join(fus, ["coin", "hour_ts"], "full")
    return out.select(*schemas.EXPLAIN_GOLD.fieldNames())


def store_explanations(spark, explain_path: str, lstm_path: str, rows: DataFrame) -> DataFrame:
    """Upsert the explanation table and fill the risk explanation table from its risk part."""
    rows = rows.checkpoint()  # both tables are filled from them
    create_if_absent(spark, explain_path, schemas.EXPLAIN_GOLD)
    stored = upsert(spark, explain_path, rows, ["coin", "hour_ts"], schemas.EXPLAIN_GOLD)
    lstm = rows.filter(F.col("lstm_explain").isNotNull()) \
        .select("hour_ts", "coin", F.col("lstm_explain").alias("feature_importance"))
    create_if_absent(spark, lstm_path, schemas.LSTM_EXPLAIN_GOLD)
    upsert(spark, lstm_path, lstm, ["coin", "hour_ts"], schemas.LSTM_EXPLAIN_GOLD)
    return stored
