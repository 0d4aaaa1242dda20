"""Market history, warnings before pumps, prices around calls, and bursts across channels, on small hand-made rows."""

import datetime as dt

import pytest

from pumpsignal import schemas
from pumpsignal.plans import anomaly, coordination, market, outcomes
from pumpsignal.session import run_folder
from tests.compare import spark_rows

T0 = dt.datetime(2024, 5, 1)
BARS = "coin string, exchange string, hour_ts timestamp, open_first double, high_max double, low_min double, close_last double, volume_sum double"


def hour(n, minutes=0):
    return T0 + dt.timedelta(hours=n, minutes=minutes)


def bars(spark, rows):
    """Bars from (coin, exchange, hour, close), the high a tenth above the close."""
    return spark.createDataFrame([(c, e, hour(h), p, p * 1.1, p, p, 1.0) for c, e, h, p in rows], BARS)


def archived(spark, rows):
    """Archived candles from (pair, exchange, hour, close)."""
    stamp = lambda h: int(hour(h).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    return spark.createDataFrame([(p, e, stamp(h), c, c, c, c, 1.0) for p, e, h, c in rows], schemas.CANDLES)


def test_archive_fills_only_hours_without_minute_bars(spark):
    minute = bars(spark, [("A", "bybit", 2, 1.0)])
    rows = archived(spark, [("A/USDT", "bybit", 1, 5.0), ("A/USDT", "bybit", 1, 5.0), ("A/USDT", "bybit", 2, 6.0),
                            ("A/USDT", "binance", 0, 7.0), ("b/USDT", "kucoin", 1, 8.0), ("b/USDT", "bybit", 1, 9.0),
                            ("b/USDT", "kraken", 0, 9.5), ("C/BTC", "binance", 1, 1.0), ("D/USDT", "binance", 1, None)])
    got = market.with_archive(minute, market.archive_bars(rows))
    assert {(r["coin"], r["exchange"], r["hour_ts"], r["close_last"], r["volume_sum"], r["source"]) for r in got.collect()} == {
        ("A", "bybit", hour(2), 1.0, 1.0, "minute"), ("A", "bybit", hour(1), 5.0, 1.0, "archive"), ("b", "bybit", hour(1), 9.0, 1.0, "archive")}


def test_market_history_rerun_adds_no_rows(spark):
    both = market.with_archive(bars(spark, [("A", "bybit", 2, 2.0)]), market.archive_bars(archived(spark, [("A/USDT", "bybit", 1, 1.0)])))
    rows = market.market_base(both, anomaly.liquidity_buckets(both)).selectExpr("*", "0.5D if_score")
    path = f"{run_folder(spark, 'test-history')}/market"
    first = spark_rows(market.write_market_history(spark, path, rows))
    assert spark_rows(market.write_market_history(spark, path, rows)) == first
    assert {(r[1], r[8], r[14]) for r in first} == {("A", 0.0, "archive"), ("A", 1.0, "minute")}


def test_candle_files_follow_the_data_not_tasks_times_series(spark):
    candles = spark.range(4000).selectExpr("concat('C', id % 40) coin", "'USDT' quote", "'binance' exchange",
                                           "timestamp_seconds(id) ts", "1D open", "1D high", "1D low", "1D close", "1D volume")
    path = f"{run_folder(spark, 'test-candles')}/candles"
    market.write_candles(candles.repartition(8), path)
    stored = spark.read.parquet(path)
    assert stored.count() == 4000 and len(stored.inputFiles()) <= 48


def signals(spark, rows):
    return spark.createDataFrame([(c, hour(h), s, v, w) for c, h, s, v, w in rows],
                                 "coin string, hour_ts timestamp, signal string, value double, warns boolean")


def test_warning_leads_take_the_earliest_of_six_hours(spark):
    events = spark.createDataFrame([(1, "a", hour(10, 20), None), (2, "A", hour(10, 50), "community"), (3, "B", hour(10), None),
                                    (4, None, hour(10), None), (5, "C", None, None)], schemas.PUMP_EVENTS)
    found = signals(spark, [("A", 3, "anomaly", 9.0, True), ("A", 5, "anomaly", 9.0, True), ("A", 9, "anomaly", 9.0, True),
                            ("A", 10, "pump_risk", 9.0, True), ("A", 4, "pump_risk", 1.0, False), ("B", 9, "anomaly", None, False)])
    pumps = outcomes.pump_starts(events)
    leads = outcomes.warning_leads(found, pumps)
    assert {(r["coin"], r["start_hour"].hour, r["signal"]): (r["outcome"], r["lead_hours"]) for r in leads.collect()} == {
        ("A", 10, "anomaly"): ("warned", 5), ("A", 10, "pump_risk"): ("missed", None),
        ("B", 10, "anomaly"): ("not covered", None), ("B", 10, "pump_risk"): ("not covered", None)}
    summary = {r["signal"]: r for r in outcomes.warning_summary(leads, found, pumps).collect()}
    assert summary["anomaly"]["warned"] == 1 and summary["anomaly"]["not_covered"] == 1 and summary["anomaly"]["median_lead"] == 5
    assert summary["anomaly"]["idle_warning_share"] == pytest.approx(1 / 3)  # hour 3 is seven hours ahead
    assert summary["pump_risk"]["idle_warning_share"] == 1.0


def test_a_signal_warns_above_its_own_line_only(spark):
    panel = spark.createDataFrame([("A", hour(h), float(h)) for h in range(101)] + [("B", hour(0), 5.0), ("B", hour(1), None)],
                                  "coin string, hour_ts timestamp, if_score double")
    robust = spark.createDataFrame([("A", hour(h), 0.0, 0.0, float(h)) for h in range(101)] + [("A", hour(101), None, 1.0, 1.0)],
                                   "coin string, hour_ts timestamp, z_lstm double, z_if double, z_social double")
    got = outcomes.warning_signals(panel, robust).where("warns").collect()
    assert sorted((r["coin"], r["signal"], r["value"]) for r in got) == \
        [("A", "anomaly", 100.0)] + [("A", "pump_risk", float(v)) for v in range(96, 101)]


def test_call_outcomes_use_clock_hours(spark):
    silver = spark.createDataFrame([("c", 1, hour(7, 30), ["A", "B"], "coin_reveal"), ("c", 2, hour(7, 59), ["A"], "coin_reveal"),
                                    ("c", 3, hour(7), ["A"], "noise"), ("d", 4, hour(20), ["A"], "coin_reveal")],
                                   "channel string, message_id long, message_ts timestamp, detected_coins array<string>, bert_label string")
    prices = bars(spark, [("A", "x", 0, 5.0), ("A", "x", 6, 10.0), ("A", "x", 7, 20.0), ("A", "x", 8, 40.0), ("A", "x", 12, 30.0),
                          ("A", "x", 19, 0.0), ("A", "x", 20, 3.0)])
    calls = outcomes.call_outcomes(silver, prices)
    got = {(r["message_id"], r["coin"]): [None if v is None else round(v, 6) for v in r[4:]] for r in calls.collect()}
    moved = [10.0, 1.0, 1.0, None, 2.0, 3.4]  # no bar at hour 9, so no change after three hours
    assert got == {(1, "A"): moved, (2, "A"): moved, (1, "B"): [None] * 6, (4, "A"): [0.0, None, None, None, None, None]}
    summary = {r["channel"]: r for r in outcomes.call_summary(calls).collect()}
    assert summary["c"]["priced_calls"] == 2 and summary["c"]["median_run_up"] == 1.0
    assert summary["d"]["priced_calls"] == 1 and summary["d"]["median_peak_6h"] is None


def test_bursts_break_after_an_hour_of_silence(spark):
    posts = [("a", hour(1), "Buy  ZEC"), ("b", hour(2), "buy zec"), ("b", hour(2, 5), "BUY ZEC"), ("c", hour(3, 5), "buy zec"),
             ("a", hour(4, 6), "buy zec"), ("a", hour(4, 7), "buy zec"), ("z", hour(8), "sell zec"), ("y", hour(8), "sell zec"),
             ("y", hour(8), ""), ("z", hour(8), "")]
    silver = spark.createDataFrame([(c, t, x, ["ZEC"]) for c, t, x in posts] + [("q", hour(1), "buy zec", [])],
                                   "channel string, message_ts timestamp, clean_text string, detected_coins array<string>")
    want = {("buy zec", hour(1), hour(3, 5), 4, 3, "a"), ("sell zec", hour(8), hour(8), 2, 2, "y")}
    assert {tuple(r) for r in coordination.coordinated_calls(coordination.burst_posts(silver)).collect()} == want
    again = silver.orderBy("clean_text", "channel").repartition(5)
    assert {tuple(r) for r in coordination.coordinated_calls(coordination.burst_posts(again)).collect()} == want
