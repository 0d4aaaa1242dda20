"""Hand-derived cases for the table jobs, on small rows built in the test."""

import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from pumpsignal import schemas
from pumpsignal.constants import FEATURES, HEADS
from pumpsignal.functions.text import fold_to_ascii
from pumpsignal.operators.asof import asof_backward
from pumpsignal.operators.keyed import insert_if_absent, rewrite_rows, upsert
from pumpsignal.operators.ordering import average_rank, exact_quantiles, global_row_number
from pumpsignal.plans import anomaly, evaluate, fused, labels, market, risk, sequences, silver, social
from pumpsignal.plans.pipeline import run_pipeline
from pumpsignal.session import lasting_folder, run_folder
from pumpsignal.sources.messages import parse_time

T0 = dt.datetime(2024, 5, 1)


def hours(n):
    return [T0 + dt.timedelta(hours=i) for i in range(n)]


def fused_rows(spark, coin_values):
    """Fused panel rows: {coin: [if_score...]} with hype equal to the score and other features 0.1*i."""
    rows = []
    for coin, vals in coin_values.items():
        for i, (h, v) in enumerate(zip(hours(len(vals)), vals)):
            rows.append(tuple([h, coin] + [float(v) if f in ("if_score", "hype_score") else 0.1 * i for f in FEATURES]))
    names = ["hour_ts", "coin"] + FEATURES
    return spark.createDataFrame(rows, schemas.struct(*[(n, schemas.FUSED_GOLD[n].dataType) for n in names]))


def test_silver_merges_ocr_text(spark):
    bronze = spark.createDataFrame([("c", 1, T0, T0, " hi ", "data/images/c_1.jpg", None, None, None, None)],
                                   schemas.BRONZE)
    images = spark.createDataFrame([("data/images/c_1.jpg", T0, 3, b"abc")], schemas.IMAGE_FILES)
    frags = spark.createDataFrame([("data/images/c_1.jpg", "engine2", 0, "buy"), ("data/images/c_1.jpg", "engine1", 0, "buy"),
                                   ("data/images/c_1.jpg", "engine1", 1, "  ")], schemas.OCR_FRAGMENTS)
    symbols = spark.createDataFrame([("BUY", None, None)], schemas.COIN_SYMBOLS)
    r = silver.build_silver(bronze, images, frags, symbols).collect()[0]
    assert r["merged_text"] == "hi\n\n[IMAGE_TEXT]\nBUY | BUY"
    assert r["has_image"] and r["detected_coins"] == ["BUY"] and r["clean_text"] == "hi"


def _labelled(spark, rows):
    probs = json.dumps({"hype_signal": 0.4, "coin_reveal": 0.3, "outcome_reflection": 0.2, "noise": 0.1})
    return spark.createDataFrame([(ts, coins, probs, 1.0) for ts, coins in rows],
                                 "message_ts timestamp, detected_coins array<string>, bert_probs string, bert_entropy double")


def test_social_counts_repeated_mentions(spark):
    r = social.social_hourly(_labelled(spark, [(T0, ["A", "A"])])).collect()[0]
    assert r["total_msg_count"] == 2 and round(r["msg_velocity"], 6) == 0.033333 and r["hype_score"] == 0.4


def test_refresh_social_reopens_last_hour_only(spark):
    path = f"{run_folder(spark, 'test-social')}/social"
    stored = social.social_hourly(_labelled(spark, [(T0 + dt.timedelta(hours=9, minutes=5), ["A"]),
                                                    (T0 + dt.timedelta(hours=10), ["A"])]))
    social.write_social_gold(spark, path, stored)
    new = _labelled(spark, [(T0 + dt.timedelta(hours=9, minutes=59), ["A"]), (T0 + dt.timedelta(hours=10), ["A"]),
                            (T0 + dt.timedelta(hours=10, minutes=30), ["A"]), (T0, ["B"])])
    out = {(r["coin"], r["hour_ts"].hour): r["total_msg_count"] for r in social.refresh_social(spark, path, new).collect()}
    assert out == {("A", 9): 1, ("A", 10): 2, ("B", 0): 1}
    again = {(r["coin"], r["hour_ts"].hour): r["total_msg_count"] for r in social.refresh_social(spark, path, new).collect()}
    assert again == out


def bars_df(spark, closes, volumes):
    return spark.createDataFrame([("X", "binance", h, c, c, c, c, v) for h, c, v in zip(hours(len(closes)), closes, volumes)],
                                 "coin string, exchange string, hour_ts timestamp, open_first double, high_max double, "
                                 "low_min double, close_last double, volume_sum double")


def test_market_features_first_load(spark):
    rows = market.market_features(bars_df(spark, [100.0, 110.0, 99.0], [10.0, 20.0, 30.0])).orderBy("hour_ts").collect()
    assert [round(r["log_return"], 6) for r in rows] == [0.09531, -0.105361]
    assert [round(r["volume_z"], 6) for r in rows] == [0.0, 1.0]


def test_refresh_market_features_keeps_stored_rows(spark):
    path = f"{run_folder(spark, 'test-market')}/features"
    all_bars = bars_df(spark, [100.0, 110.0, 99.0, 120.0], [10.0, 20.0, 30.0, 40.0])
    market.write_market_features(spark, path, market.market_features(all_bars.filter(F.col("hour_ts") < hours(3)[2])))
    out = market.refresh_market_features(spark, path, all_bars).orderBy("hour_ts").collect()
    assert len(out) == 3 and round(out[0]["volume_z"], 6) == 0.707107
    assert [r["hour_ts"] for r in market.refresh_market_features(spark, path, all_bars).orderBy("hour_ts").collect()] == \
        [r["hour_ts"] for r in out]


def test_hourly_bars_first_last(spark):
    c = spark.createDataFrame([("X", "b", T0 + dt.timedelta(minutes=m), o, o + 1, o - 1, o + 0.5, 1.0)
                               for m, o in [(5, 2.0), (1, 1.0), (59, 3.0)]] + [("X", "b", T0, None, 1.0, 1.0, 1.0, 1.0)],
                              "coin string, exchange string, ts timestamp, open double, high double, low double, close double, volume double")
    r = market.hourly_bars(c).collect()[0]
    assert (r["open_first"], r["close_last"], r["high_max"], r["low_min"], r["volume_sum"]) == (1.0, 3.5, 4.0, 0.0, 3.0)


def test_patch_late_social(spark):
    stored = fused_rows(spark, {"A": [0.0, 0.2]})
    stored = stored.withColumn("hype_score", F.when(F.col("hour_ts") == T0, 0.0).otherwise(0.2))
    late = spark.createDataFrame([(T0, "A", 0.7, 0.1, 0.3, 0.5), (hours(2)[1], "A", 0.7, 0.1, 0.3, 0.5)],
                                 "hour_ts timestamp, coin string, hype_score double, coin_reveal_score double, "
                                 "entropy_mean double, msg_velocity double")
    out = {r["hour_ts"]: (r["hype_score"], r["patched"]) for r in fused.patch_late_social(stored, late).collect()}
    assert out[T0] == (0.7, True) and out[hours(2)[1]] == (0.2, False)


def test_future_max_and_recent_hype(spark):
    f = fused_rows(spark, {"A": [1, 5, 2, 3, 4]})
    assert [r[0] for r in sequences.future_max(f).orderBy("hour_ts").select("future_if_max").collect()] == [5, 5, 0, 0, 0]
    h = fused_rows(spark, {"A": [0.9, 0, 0, 0, 0]})
    assert [r[0] for r in fused.recent_hype(h).orderBy("hour_ts").select("max_hype_last_3h").collect()] == \
        [0.9, 0.9, 0.9, 0.9, 0.0]


def test_expanding_zscore(spark):
    f = fused_rows(spark, {"A": [1, 2, 3]})
    z = [round(r[0], 6) for r in sequences.expanding_zscore(f).orderBy("hour_ts").select("z_if_score").collect()]
    assert z == [0.0, 0.707106, 0.999999]


def test_window_counts(spark):
    f = fused_rows(spark, {"A": list(range(28)), "B": list(range(29)), "C": list(range(30))})
    counts = {r["coin"]: r["count"] for r in sequences.training_sequences(f).groupBy("coin").count().collect()}
    assert counts == {"B": 1, "C": 2}
    seq = sequences.training_sequences(f).filter("coin = 'B'").collect()[0]
    assert len(seq["x"]) == 24 and len(seq["x"][0]) == 12 and seq["hour_ts"] == hours(24)[23]
    latest = {r["coin"] for r in sequences.latest_sequence(fused_rows(spark, {"A": [1] * 23, "B": [1] * 24})).collect()}
    assert latest == {"B"}


def test_robust_z_examples(spark):
    df = spark.createDataFrame([("A", hours(5)[i], float(v), 0.0, 0.0) for i, v in enumerate([1, 2, 3, 4, 100])] +
                               [("B", hours(4)[i], float(v), 0.0, 0.0) for i, v in enumerate([0, 0, 0, 1])],
                               "coin string, hour_ts timestamp, q90_3h double, if_score double, social_pressure double")
    z = {(r["coin"], r["hour_ts"]): r["z_lstm"] for r in risk.robust_scores(df).collect()}
    assert round(z[("A", hours(5)[3])], 6) == 0.67449
    assert round(z[("B", hours(4)[3])]) == 674491


def test_average_rank(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([10, 20, 20, 30])], "k int, v double")
    ranks = {r["k"]: r["r"] for r in average_rank(df, "v", "r", ["k"]).collect()}
    assert ranks == {0: 0.25, 1: 0.625, 2: 0.625, 3: 1.0}


def test_global_row_number_matches_sort(spark):
    df = spark.range(5000).select(((F.col("id") * 7919) % 1009).alias("a"), "id").repartition(7)
    got = [r["id"] for r in global_row_number(df, [F.col("a"), F.col("id")]).orderBy("row_no").collect()]
    want = [r["id"] for r in df.orderBy("a", "id").collect()]
    assert got == want


def test_linear_fusion_and_boost(spark):
    risk_rows = spark.createDataFrame([(T0, "A", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0), (hours(2)[1], "A", 1.0, 1.0, 1.0, 1.0, 0.8, 1.0)],
                                      "hour_ts timestamp, coin string, " + ", ".join(f"{h} double" for h in HEADS))
    hype = spark.createDataFrame([("A", T0, 0.5)], "coin string, hour_ts timestamp, max_hype_last_3h double")
    b = {r["hour_ts"]: r for r in risk.hype_boost(risk_rows, hype).collect()}
    assert [round(b[T0][h], 6) for h in HEADS] == [1.3, 1.35, 1.4, 1.4, 1.45, 1.5]
    assert b[hours(2)[1]]["q90_3h"] == 0.8
    f = spark.createDataFrame([(hours(2)[1], "A", 0.5, 0.1)], "hour_ts timestamp, coin string, if_score double, social_pressure double")
    assert round(risk.linear_fusion(risk.hype_boost(risk_rows, hype), f).collect()[0]["fusion_risk"], 6) == 0.57


def test_asof_example(spark):
    right = spark.createDataFrame([("A", T0 + dt.timedelta(hours=10), 0.2), ("A", T0 + dt.timedelta(hours=12), None)],
                                  "coin string, hour_ts timestamp, if_score double")
    left = spark.createDataFrame([("A", T0 + dt.timedelta(hours=h)) for h in (9, 10, 11, 13)], "coin string, hour_ts timestamp")
    out = {r["hour_ts"].hour: r["if_score"] for r in asof_backward(left, right, ["coin"], "hour_ts", ["if_score"]).collect()}
    assert out == {9: None, 10: 0.2, 11: 0.2, 13: None}


def test_sample_and_split_of_nine(spark):
    log = spark.createDataFrame([(f"c{i}", i, "2024-05-01T00:00:00+00:00", f"2024-05-01T00:00:0{i}.000000+00:00",
                                  None, "t", None, None, None, None) for i in range(9)], schemas.CHAT_MESSAGES)
    assert labels.label_sample(log).count() == 3
    windows = spark.createDataFrame([("A", h) for h in hours(9)], "coin string, hour_ts timestamp")
    split = {r["split"]: r["count"] for r in sequences.train_val_split(windows).groupBy("split").count().collect()}
    assert split == {"train": 7, "val": 2}


def test_keyed_writes_are_idempotent(spark):
    folder = run_folder(spark, "test-keyed")
    rows = spark.createDataFrame([(T0, "A", 1.0, 0.0, 0.0, 0.0, 0.0, 1, 0.1), (hours(30)[29], "B", 2.0, 0.0, 0.0, 0.0, 0.0, 1, 0.1)],
                                 schemas.SOCIAL_GOLD_HOURLY)
    first = sorted(upsert(spark, f"{folder}/u", rows, ["coin", "hour_ts"], schemas.SOCIAL_GOLD_HOURLY).collect())
    again = sorted(upsert(spark, f"{folder}/u", rows, ["coin", "hour_ts"], schemas.SOCIAL_GOLD_HOURLY).collect())
    assert first == again and len(first) == 2
    newer = rows.withColumn("hype_score", F.lit(9.0)).filter("coin = 'A'")
    out = {r["coin"]: r["hype_score"] for r in upsert(spark, f"{folder}/u", newer, ["coin", "hour_ts"],
                                                      schemas.SOCIAL_GOLD_HOURLY).collect()}
    assert out == {"A": 9.0, "B": 2.0}
    ins = insert_if_absent(spark, f"{folder}/i", rows, ["coin", "hour_ts"], schemas.SOCIAL_GOLD_HOURLY, "hour_ts")
    ins2 = insert_if_absent(spark, f"{folder}/i", newer, ["coin", "hour_ts"], schemas.SOCIAL_GOLD_HOURLY, "hour_ts")
    assert ins.count() == ins2.count() == 2 and {r["hype_score"] for r in ins2.collect()} == {1.0, 2.0}


def _line(cid, content=None, **kw):
    if "response" in kw:
        return json.dumps({"custom_id": cid, "response": kw["response"]})
    return json.dumps({"custom_id": cid, "response": {"status_code": 200, "body": {"choices": [
        {"index": 0, "message": {"role": "assistant", "content": content}}]}}})


def test_parse_label_rules(spark):
    # made-up batch output lines, one per parsing rule
    long_reason = "r" * 200
    lines = [
        _line("a_1", json.dumps({"label": "coin_reveal", "reason": "names it"})),
        _line("a_2", json.dumps({"label": "call_to_action", "reason": long_reason})),
        _line("a_3", "not json"),
        _line("a_4", json.dumps({"reason": "no label"})),
        _line("a_5", response={"body": {"choices": []}}),
        _line("a_6", response=None),
        _line("a_7", json.dumps(["list"])),
        _line("a_8", json.dumps({"label": "noise", "reason": None})),
        '{"custom_id": "a_9", "respo',
        "   ",
        _line("a_1", json.dumps({"label": "hype_signal", "reason": "later"})),
        _line("a_10", json.dumps({"label": None, "reason": "null label"})),
        _line("a_11", json.dumps({"label": "call_to_action", "reason": None})),
    ]
    df = spark.createDataFrame([(i, "b", l) for i, l in enumerate(lines)], schemas.LABEL_LINES)
    parsed, rejects = labels.parse_label_responses(df)
    got = {r["custom_id"]: (r["label"], r["reason"]) for r in parsed.collect()}
    assert got["a_1"] == ("hype_signal", "later")
    assert got["a_2"][0] == "hype_signal" and len(got["a_2"][1]) == 150
    assert got["a_2"][1].startswith("Merged into hype_signal. Original: r")
    assert got["a_3"] == ("noise", "Parse error") and got["a_4"] == ("noise", "no label")
    assert got["a_5"] == ("noise", "No response") and got["a_10"] == (None, "null label")
    assert got["a_11"] == ("hype_signal", "Merged into hype_signal. Original: None")
    assert {r["line_id"] for r in rejects.collect()} == {5, 6, 7, 8}
    remapped = {r["custom_id"]: (r["label"], r["reason"], r["changed"])
                for r in labels.remap_legacy_labels(labels.stored_raw_labels(df)).collect()}
    assert remapped["a_2"] == ("hype_signal", "Merged from call_to_action. Original: " + long_reason, True)
    assert remapped["a_11"] == ("hype_signal", "Merged from call_to_action. Original: None", True)
    assert remapped["a_8"] == ("noise", None, False)


def test_forest_draws_full_samples_whatever_the_partitions(spark):
    """Each tree has min(sample, bars) rows at its root, and the same bars in other partitions give the same nodes."""
    sizes = {"low": 300, "mid": 120, "high": 3}
    rows = [(b, f"C{i % 7}", "ex", dt.datetime(2024, 1, 1) + dt.timedelta(hours=i),
             float(i % 13), float(i % 5) - 2.0, float(i % 3), float(i) / 50.0)
            for b, n in sizes.items() for i in range(n)]
    scaled = spark.createDataFrame(rows, "liquidity_bucket string, coin string, exchange string, hour_ts timestamp, "
                                         + ", ".join(f"{c} double" for c in anomaly.SCALED))
    def nodes(df):
        return sorted(map(str, anomaly.fit_forest(df, trees=12, sample=16).collect()))
    found = nodes(scaled.repartition(5))
    assert found == nodes(scaled.orderBy(F.desc("hour_ts")).coalesce(1))
    roots = [r for r in found if " node=0," in r]
    assert len(roots) == 36 and all(f"size={min(16, sizes[b])})" in r for r in roots for b in sizes if f"'{b}'" in r)


def test_inserts_after_a_rewrite_keep_all_rows(spark):
    """Attaching labels rewrites stored rows; a later insert must leave rows and labels in place."""
    path = f"{run_folder(spark, 'rewrite')}/rows"
    schema = spark.createDataFrame([], "k long, at timestamp, label string").schema
    old = spark.createDataFrame([(1, dt.datetime(2024, 5, 1), None), (2, dt.datetime(2024, 5, 2), None)], schema)
    stored = insert_if_absent(spark, path, old, ["k"], schema, "at")
    rewrite_rows(path, stored.withColumn("label", F.lit("noise")), ["k"], "at")
    new = spark.createDataFrame([(2, dt.datetime(2024, 5, 2), None), (3, dt.datetime(2024, 5, 2), None)], schema)
    after = insert_if_absent(spark, path, new, ["k"], schema, "at")
    assert sorted((r.k, r.label) for r in after.collect()) == [(1, "noise"), (2, "noise"), (3, None)]


def test_times_need_a_date(spark):
    rows = spark.createDataFrame([("12:30",), ("2024-05-01T12:30:00",), ("x",)], "t string").select(parse_time(F.col("t")))
    assert [r[0] is None for r in rows.collect()] == [True, False, True]


def test_fold_covers_vietnamese_letters(spark):
    row = spark.createDataFrame([("Vi\u1ec7t",)], "t string").select(fold_to_ascii(F.col("t"))).first()
    assert row[0] == "Viet"


def test_detect_coins_matches_symbols_as_written_and_keeps_every_row(spark):
    rows = spark.createDataFrame([(None, 1, "BUY BTC AND ETH THEN BTC NOW"), ("a", 2, "nothing here"), ("a", 3, None)],
                                 "channel string, message_id long, text string")
    symbols = spark.createDataFrame([("BTC",), ("BTC",), ("ETH",), ("now",), (None,)], "symbol string")
    got = {r.message_id: r.coins for r in
           silver.detect_coins(rows, "text", symbols, "coins", ["channel", "message_id"]).collect()}
    assert got == {1: ["BTC", "ETH"], 2: [], 3: []}


def test_exact_quantiles_equal_the_sorted_list(spark):
    rows = [("a", i, float(v)) for i, v in enumerate([5, 1, 1, 1, 9, 2, 7])] + [("b", 0, 3.0), ("a", 99, None)]
    df = spark.createDataFrame(rows, "g string, k long, v double")
    got = {r.g: tuple(r)[1:] for r in exact_quantiles(df, ["g"], "v", {"q1": 0.25, "q2": 0.5, "q3": 0.99}, ["k"]).collect()}
    assert got["a"] == pytest.approx(tuple(np.quantile([5, 1, 1, 1, 9, 2, 7], [0.25, 0.5, 0.99])))
    assert got["b"] == (3.0, 3.0, 3.0)
    assert [tuple(r) for r in exact_quantiles(df.limit(0), [], "v", {"q": 0.5}, ["k"]).collect()] == [(None,)]


def test_unscored_messages_have_a_cause(spark):
    bronze = spark.createDataFrame([("c", i, T0) for i in range(4)], "channel string, message_id long, message_ts timestamp")
    logits = spark.createDataFrame([("c", 0, [1.0] * 4, T0), ("c", 1, None, T0), ("c", 2, [1.0, None, 1.0, 1.0], T0),
                                    ("other", 3, [1.0] * 4, T0)], schemas.MESSAGE_LOGITS)
    got = {r.message_id: r.cause for r in labels.unscored_messages(bronze, logits).collect()}
    assert got == {1: "failed", 2: "failed", 3: "missing"}


def test_label_agreement_and_drift(spark):
    merged = spark.createDataFrame([("a", 1, "noise"), ("a", 2, "noise"), ("b", 1, "hype_signal"), ("b", 2, "hype_signal"),
                                    ("b", 3, None), ("b", 4, "other")], "channel string, message_id long, label string")
    scored = spark.createDataFrame([("a", 1, "noise"), ("a", 2, "coin_reveal"), ("b", 1, "noise"), ("b", 2, "coin_reveal"),
                                    ("b", 3, "noise"), ("b", 4, "noise")], "channel string, message_id long, bert_label string")
    got = {r.channel: tuple(r)[1:] for r in labels.label_agreement(merged, scored).collect()}
    assert got == {"a": (2, 1, 0.5, 0.5, 0.0), "b": (2, 0, 0.0, 0.5, 0.0)}


def test_alerts_are_runs_of_adjacent_rows(spark):
    h = hours(8)
    rows = [("A", h[0], 0.9, None), ("A", h[1], 0.1, 0.9), ("A", h[2], 0.1, 0.1), ("A", h[4], 0.9, 0.9), ("A", h[7], 0.5, 0.95),
            ("B", h[0], 0.9, 0.9)]
    timeline = spark.createDataFrame(rows, "coin string, hour_ts timestamp, if_score double, lstm_risk double")
    lines = spark.createDataFrame([("A", 0.5, 0.5), ("B", None, None)], "coin string, risk_threshold double, if_threshold double")
    got = sorted(tuple(r[c] for c in schemas.ANOMALY_ALERTS.names) for r in evaluate.anomaly_alerts(timeline, lines).collect())
    assert got == [("A", h[0], h[1], 2, "anomaly", 0.9, 0.9), ("A", h[4], h[7], 2, "both", 0.95, 0.9)]


def test_refresh_goes_on_after_a_stop(spark, data_root, tmp_path):
    """A stopped run keeps its finished tables; the next call leaves them as they are and adds the rest."""
    base = f"{data_root}/sf0.001"
    first = run_pipeline(spark, base, str(tmp_path), stop_after="telegram_bronze").collect()
    before = (tmp_path / "telegram_bronze" / "_SUCCESS").stat().st_mtime_ns
    again = run_pipeline(spark, base, str(tmp_path), stop_after="telegram_silver").collect()
    assert (tmp_path / "telegram_bronze" / "_SUCCESS").stat().st_mtime_ns == before
    assert again[0] == first[0] and [r.table_name for r in again] == ["telegram_bronze", "telegram_silver"]
    inputs = [f"{base}/candles.parquet"]
    assert lasting_folder(spark, "x", inputs) == lasting_folder(spark, "x", inputs) \
        != lasting_folder(spark, "x", [f"{base}/chat_messages.parquet"])
