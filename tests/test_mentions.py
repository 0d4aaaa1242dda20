from types import SimpleNamespace

from pyspark.sql import functions as F

from pumpsignal.chain import Chain


def test_coins_are_detected_once_for_candles_and_social_signals(spark):
    chain = Chain(spark, "unused")
    calls = spark.sparkContext.accumulator(0)

    @F.udf("array<string>")
    def detected(text):
        calls.add(1)
        return text.split()

    rows = spark.createDataFrame([("a", 1, "AB CD"), ("a", 2, "AB")], "channel string, message_id long, text string")
    chain.silver = rows.withColumn("message_ts", F.timestamp_seconds("message_id")).withColumn("detected_coins", detected("text"))
    chain.inputs = SimpleNamespace(candles=spark.createDataFrame([("AB/USDT",)], "pair string"))
    probabilities = [F.lit(0.25).alias(f"p_{c}") for c in ("hype_signal", "coin_reveal", "outcome_reflection", "noise")]
    chain.scored = rows.select("channel", "message_id", *probabilities, F.lit("noise").alias("bert_label"), F.lit(1.0).alias("bert_entropy"))
    chain.merged_labels = rows.select("channel", "message_id", F.lit("noise").alias("label"), F.lit("").alias("reason"))
    assert {tuple(r) for r in chain.universe.collect()} == {("AB", 2, True), ("CD", 1, False)}
    assert {(r["coin"], r["total_msg_count"]) for r in chain.social.collect()} == {("AB", 2), ("CD", 1)}
    assert calls.value == 2
