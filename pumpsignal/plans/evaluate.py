"""Forecast evaluation: pinball loss, coverage, extreme recall, rank agreement, fan-chart data, backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pumpsignal.constants import HEAD_HORIZON, HEAD_QUANTILE, HEADS, LOSS_WEIGHTS
from pumpsignal.operators.ordering import average_rank, exact_quantiles, global_row_number

HORIZONS = ["1h", "3h", "6h"]


def scored_windows(targets: DataFrame, risk: DataFrame, split: DataFrame) -> DataFrame:
    """Targets joined with predictions by (coin, hour_ts) and tagged with their split."""
    return targets.join(risk.select("coin", "hour_ts", *HEADS), ["coin", "hour_ts"]) \
        .join(split.select("coin", "hour_ts", "split"), ["coin", "hour_ts"])


def _long(scored: DataFrame) -> DataFrame:
    """One row per window and head with its quantile, target and prediction."""
    items = [F.struct(F.lit(h).alias("head"), F.lit(HEAD_QUANTILE[h]).alias("q"),
                      F.col(f"y_{HEAD_HORIZON[h]}").cast("double").alias("y"), F.col(h).alias("pred"))
             for h in HEADS]
    return scored.select("split", F.explode(F.array(*items)).alias("r")).select("split", "r.*")


def pinball_loss(scored: DataFrame) -> DataFrame:
    """Mean pinball loss per split and head, plus the weighted 'total' per split."""
    e = F.col("y") - F.col("pred")
    loss = F.greatest(F.col("q") * e, (F.col("q") - F.lit(1.0)) * e)
    per = _long(scored).groupBy("split", "head").agg(F.avg(loss).alias("loss"), F.count(F.lit(1)).alias("rows"))
    weights = F.create_map(*[x for h, w in zip(HEADS, LOSS_WEIGHTS) for x in (F.lit(h), F.lit(w))])
    total = per.groupBy("split").agg(F.sum(F.col("loss") * F.element_at(weights, F.col("head"))).alias("loss"),
                                     F.max("rows").alias("rows")) \
        .select("split", F.lit("total").alias("head"), "loss", "rows")
    return per.unionByName(total)


def quantile_coverage(scored: DataFrame) -> DataFrame:
    """Share of windows with y_h <= the named head, per split, horizon and quantile."""
    long = _long(scored).withColumn("horizon", F.element_at(F.split("head", "_"), 2)) \
        .withColumn("quantile", F.element_at(F.split("head", "_"), 1))
    return long.groupBy("split", "horizon", "quantile").agg(
        F.avg((F.col("y") <= F.col("pred")).cast("double")).alias("coverage"))


def extreme_recall(scored: DataFrame, horizon: str = "3h", p: float = 0.99) -> DataFrame:
    """Threshold t = p-quantile of y; share of rows with y >= t whose q90 reaches t, per split."""
    y, q90 = F.col(f"y_{horizon}").cast("double"), F.col(f"q90_{horizon}")
    t = exact_quantiles(scored.withColumn("_y", y), ["split"], "_y", {"threshold": p}, ["coin", "hour_ts"])
    df = scored.join(F.broadcast(t), "split").filter(y >= F.col("threshold"))
    return df.groupBy("split", "threshold").agg(F.count(F.lit(1)).alias("extreme_rows"),
                                                F.avg((q90 >= F.col("threshold")).cast("double")).alias("recall")) \
        .select("split", "threshold", "extreme_rows", "recall")


def rank_consistency(scored: DataFrame) -> DataFrame:
    """Tie-averaged global ranks of y_3h and q90_3h, each divided by N."""
    base = scored.select("coin", "hour_ts", F.col("y_3h").cast("double").alias("y_3h"), "q90_3h")
    t = average_rank(base, "y_3h", "true_rank", ["coin", "hour_ts"])
    p = average_rank(base, "q90_3h", "pred_rank", ["coin", "hour_ts"])
    return t.select("coin", "hour_ts", "true_rank").join(p.select("coin", "hour_ts", "pred_rank"),
                                                         ["coin", "hour_ts"])


def forecast_bands(scored: DataFrame, k: int = 300) -> DataFrame:
    """Truth, q50 and q90 per horizon for the first k windows in (coin, hour_ts) order."""
    first = scored.orderBy("coin", "hour_ts").limit(k)
    numbered = global_row_number(first, [F.col("coin"), F.col("hour_ts")], "pos", partitions=1)
    items = [F.struct(F.lit(h).alias("horizon"), F.col(f"y_{h}").cast("double").alias("truth"),
                      F.col(f"q50_{h}").alias("q50"), F.col(f"q90_{h}").alias("q90")) for h in HORIZONS]
    return numbered.select(F.col("pos").cast("int").alias("pos"), "coin", "hour_ts",
                           F.explode(F.array(*items)).alias("b")).select("pos", "coin", "hour_ts", "b.*")


def backtest_timeline(fused: DataFrame, risk: DataFrame, windows: DataFrame) -> DataFrame:
    """Fused rows with the q50_3h of backtest windows as lstm_risk (NULL where none)."""
    r = risk.join(windows.select("coin", "hour_ts"), ["coin", "hour_ts"], "left_semi") \
        .select("coin", "hour_ts", F.col("q50_3h").alias("lstm_risk"))
    return fused.select("coin", "hour_ts", "if_score").join(r, ["coin", "hour_ts"], "left")


def filter_time_range(df: DataFrame, start: str, end: str, col: str = "hour_ts") -> DataFrame:
    """Rows with start <= col <= end, both inclusive."""
    return df.filter(F.col(col).between(F.to_timestamp(F.lit(start)), F.to_timestamp(F.lit(end))))


def alert_thresholds(timeline: DataFrame) -> DataFrame:
    """Per coin: p95 of lstm_risk and p99 of if_score over the whole timeline (NULLs skipped)."""
    return timeline.groupBy("coin").agg(F.percentile("lstm_risk", 0.95).alias("risk_threshold"),
                                        F.percentile("if_score", 0.99).alias("if_threshold"))


def anomaly_alerts(timeline: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per coin and run of adjacent timeline rows in which risk or anomaly score is above the coin's line."""
    risk = F.coalesce(F.col("lstm_risk") - F.col("risk_threshold") > 1e-9, F.lit(False))
    anomaly = F.coalesce(F.col("if_score") - F.col("if_threshold") > 1e-9, F.lit(False))
    order = Window.partitionBy("coin").orderBy("hour_ts")
    rows = timeline.join(lines, "coin").withColumn("_risk", risk).withColumn("_anomaly", anomaly) \
        .withColumn("_quiet", F.count_if(~(F.col("_risk") | F.col("_anomaly"))).over(order)) \
        .where(F.col("_risk") | F.col("_anomaly"))
    cause = F.when(F.col("_risk") & F.col("_anomaly"), "both").when(F.col("_risk"), "risk").otherwise("anomaly")
    return rows.groupBy("coin", "_quiet").agg(
        F.min("hour_ts").alias("hour_ts"), F.max("hour_ts").alias("end_ts"), F.count(F.lit(1)).alias("alert_rows"),
        F.min_by(cause, "hour_ts").alias("trigger"), F.max("lstm_risk").alias("peak_risk"),
        F.max("if_score").alias("peak_if_score")).drop("_quiet")
