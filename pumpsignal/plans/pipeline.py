"""The whole chain from raw messages and candles to pump risk, one written table per step.

Each step reads the tables written before it, overwrites its own table and
is marked done by the writer's success file.  A rerun skips finished steps,
so a run stopped at any step resumes where it stopped and, on unchanged
input, yields the same tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpsignal.functions.scores import stand_in_anomaly
from pumpsignal.plans import anomaly, fused, labels, market, risk, silver, social
from pumpsignal.session import path_exists
from pumpsignal.sources import messages
from pumpsignal.sources.tables import Inputs


def _steps(spark: SparkSession, inputs: Inputs, read: Callable[[str], DataFrame]
           ) -> list[tuple[str, Callable[[], DataFrame], list[str]]]:
    def labelled():
        merged = labels.merge_label_results(labels.parse_label_responses(inputs.label_lines)[0], inputs.chat_messages)
        return labels.attach_labels(read("telegram_silver"), merged, labels.score_messages(inputs.message_logits))

    def selected():
        return market.select_exchange(read("candles"), silver.coin_universe(read("telegram_silver"), inputs.candles),
                                      market.listings(inputs.candles))

    def market_gold():
        bars = read("market_hourly_bars")
        base = market.market_base(bars, anomaly.liquidity_buckets(bars))
        return base.withColumn("if_score", stand_in_anomaly(F.col("hl_range"), F.col("log_return")))

    def boosted():
        return risk.hype_boost(read("risk_gold"), fused.recent_hype(read("fused_gold")))

    def pump():
        rows = risk.fusion_rows(read("fused_gold"), read("market_gold_hourly"), read("risk_boosted"))
        return risk.pump_risk(risk.robust_scores(rows))

    return [
        ("telegram_bronze", lambda: messages.bronze(inputs.chat_messages), ["hour"]),
        ("telegram_silver", lambda: silver.build_silver(read("telegram_bronze"), inputs.image_files,
                                                        inputs.ocr_fragments, inputs.coin_symbols), []),
        ("telegram_silver_labelled", labelled, []),
        ("social_gold_hourly", lambda: social.social_hourly(read("telegram_silver_labelled")), []),
        ("candles", lambda: market.ingest_candles(inputs.candles), []),
        ("selected_candles", selected, []),
        ("market_hourly_bars", lambda: market.hourly_bars(read("selected_candles")), []),
        ("market_features_hourly", lambda: market.market_features(read("market_hourly_bars")), []),
        ("market_gold_hourly", market_gold, []),
        ("fused_gold", lambda: fused.fused_panel(read("market_gold_hourly"), read("social_gold_hourly")), []),
        ("risk_gold", lambda: risk.stand_in_risk(read("fused_gold")), []),
        ("risk_boosted", boosted, []),
        ("fusion_gold", lambda: risk.linear_fusion(read("risk_boosted"), read("fused_gold")), []),
        ("pump_risk_gold", pump, []),
    ]


def run_pipeline(spark: SparkSession, base: str, folder: str, stop_after: str | None = None) -> DataFrame:
    """Run (or resume) every step under ``folder``; return (table_name, row_count) per table."""
    inputs = Inputs(spark, base)

    def read(name: str) -> DataFrame:
        return spark.read.parquet(f"{folder}/{name}")

    names = []
    for name, build, _ in _steps(spark, inputs, read):
        names.append(name)
        path = f"{folder}/{name}"
        if not path_exists(spark, f"{path}/_SUCCESS"):
            build().write.mode("overwrite").parquet(path)
        if name == stop_after:
            break
    counts = [read(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
              for n in names]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
