"""Thread coins, channel rings, price pumps, missing candles, feature drift and fitted weights, on small made-up rows."""

import datetime as dt
import random

import pytest

from pumpsignal.operators.components import components
from pumpsignal.plans import coordination, drift, market, outcomes, threads, tuning

T0 = dt.datetime(2024, 5, 1)
BARS = "coin string, exchange string, hour_ts timestamp, high_max double, close_last double, volume_sum double"


def hour(n, minutes=0):
    return T0 + dt.timedelta(hours=n, minutes=minutes)


def climbed(rows):
    """Inherited coins by walking every thread upwards."""
    by_key = {(c, m): (reply, coins) for c, m, reply, coins in rows}
    out = set()
    for (channel, message), (reply, coins) in by_key.items():
        at, depth, passed = message, 0, set()
        while (channel, at) in by_key and at not in passed and not by_key[channel, at][1]:
            passed.add(at)
            at, depth = by_key[channel, at][0], depth + 1
        if depth and by_key.get((channel, at), (None, None))[1]:
            out |= {(channel, message, coin, at, depth) for coin in by_key[channel, at][1]}
    return out


def test_replies_inherit_the_nearest_coins(spark):
    chain = [("a", i, i - 1, ["X", "Y"] if i == 1 else []) for i in range(1, 40)]
    odd = [("b", 1, None, None), ("b", 2, 1, []), ("b", 3, 3, []), ("b", 4, 5, []), ("b", 5, 4, []), ("b", 6, 4, []),
           ("b", 7, 99, []), ("b", 8, 7, None), ("A", 2, 1, [])]
    draw = random.Random(3)
    tree = [("c", i, draw.choice([None, draw.randrange(60), draw.randrange(60)]), draw.choice([[], [], [], ["Z"]])) for i in range(60)]
    rows = chain + odd + tree
    messages = spark.createDataFrame([(c, m, r, k, hour(m, 30)) for c, m, r, k in rows],
                                     "channel string, message_id long, reply_to_msg_id long, detected_coins array<string>, message_ts timestamp")
    inherited = threads.inherited_coins(messages)
    got = inherited.collect()
    assert {(r["channel"], r["message_id"], r["coin"], r["source_id"], r["depth"]) for r in got} == climbed(rows)
    assert len(got) == len(climbed(rows)) and all(r["hour_ts"] == hour(r["message_id"]) for r in got)
    both = {(r["channel"], r["message_id"]): r["detected_coins"] for r in threads.with_inherited(messages, inherited).collect()}
    assert both["a", 39] == ["X", "Y"] and both["b", 5] == [] and len(both) == len(rows)


def test_rings_join_channels_of_shared_bursts(spark):
    bursts = {0: "abm", 1: "abm", 2: "abm", 3: "bc", 4: "bc", 5: "bc", 6: "bx", 7: "de", 8: "de", 9: "xy", 10: "xy", 11: "xy",
              **{n: "yz" for n in range(12, 14)}, **{n: "xz" for n in range(14, 22)}, 22: "q"}
    posts = spark.createDataFrame([(f"t{n}", hour(n), c, hour(n, i), hour(n, i), 1) for n, cs in bursts.items() for i, c in enumerate(cs)],
                                  "text string, start_ts timestamp, channel string, first_ts timestamp, last_ts timestamp, messages long")
    got = {r["channel"]: tuple(r)[1:] for r in coordination.channel_rings(posts).collect()}
    assert got == {"a": ("a", 4, 3, 3), "b": ("a", 4, 7, 4), "m": ("a", 4, 3, 0), "c": ("a", 4, 3, 0),
                   "x": ("x", 3, 12, 11), "y": ("x", 3, 5, 2), "z": ("x", 3, 10, 0)}


def test_components_of_named_nodes(spark):
    edges = spark.createDataFrame([(f"n{i}", f"n{i + 1}") for i in range(10, 30)] + [("z", "y"), ("y", "y")], "a string, b string")
    assert {tuple(r) for r in components(edges).collect()} == {(f"n{i}", "n10") for i in range(10, 31)} | {("y", "y"), ("z", "y")}


def test_price_pumps_start_with_the_first_spike(spark):
    quiet = [("A", "x", hour(h), 1.0, 1.0, 10.0) for h in range(30) if h not in (8, 14, 21)]
    spikes = [("A", "x", hour(8), 3.0, 1.0, 100.0), ("A", "x", hour(14), 2.0, 1.0, 100.0), ("A", "x", hour(21), 4.0, 1.0, 100.0)]
    early = [("B", "x", hour(h), 9.0 ** h, 1.0, 9.0 ** h) for h in range(6)]  # too few bars before
    found = outcomes.price_pumps(spark.createDataFrame(quiet + spikes + early, BARS))
    listed = spark.createDataFrame([("A", hour(2)), ("A", hour(22)), ("B", hour(8))], "coin string, start_hour timestamp")
    assert {tuple(r) for r in outcomes.add_known(found, listed).collect()} == {
        ("A", hour(8), hour(14), 1.0, 2.0, True), ("A", hour(21), hour(21), 1.0, 3.0, False)}
    assert {tuple(r) for r in outcomes.doubtful_pumps(found, listed).collect()} == {("A", hour(22)), ("B", hour(8))}


def test_missing_candles_form_stretches_between_bars(spark):
    def of(rows):
        return spark.createDataFrame([(c, e, hour(h), 1.0, 1.0, float(v)) for c, e, h, v in rows], BARS)
    bars = of([("A", "bybit", 3, 1), ("A", "bybit", 1500, 1)])
    archive = of([("A", "bybit", h, 0 if h == 5 else 2) for h in range(8)] + [("A", "binance", 9, 2), ("B", "kucoin", 1, 4), ("C", "kucoin", 1, 4)])
    universe = spark.createDataFrame([("A",), ("B",), ("D",)], "coin string")
    newest = int(hour(60 * 24 + 1).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert {tuple(r) for r in market.refetch_list(bars, archive, universe, newest).select(
        "coin", "exchange", "from_hour", "to_hour", "missing_hours", "missed_volume").collect()} == {
        ("A", "bybit", hour(1), hour(2), 2, 4.0), ("A", "bybit", hour(4), hour(7), 3, 6.0), ("B", "kucoin", hour(1), hour(1), 1, 4.0)}
    assert market.refetch_list(bars, archive, universe, None).count() == 0


def test_drift_is_the_largest_gap_between_distributions(spark):
    draw = random.Random(5)
    rows = [(dt.datetime(2024, m, 1 + i % 28), draw.choice([None, -0.0, 0.0, round(draw.gauss(m, 2), 1)]), 1.0 if m == 2 else None)
            for m in (1, 2, 4) for i in range(70)]
    got = {(r["month"].month, r["feature"]): tuple(r)[2:] for r in drift.feature_drift(
        spark.createDataFrame(rows, "hour_ts timestamp, f double, g double"), ["f", "g"]).collect()}
    for month in (2, 4):
        own = [v for t, v, _ in rows if t.month == month and v is not None]
        past = [v for t, v, _ in rows if t.month < month and v is not None]
        gap = max(abs(sum(x <= v for x in own) / len(own) - sum(x <= v for x in past) / len(past)) for v in own + past)
        assert got[month, "f"] == (len(own), len(past), pytest.approx(gap))
    assert got[2, "g"] == (70, 0, None) and got[4, "g"] == (0, 70, None) and len(got) == 4


def test_fitted_weights_beat_the_others_on_training_rows(spark):
    draw = random.Random(7)
    pumps = spark.createDataFrame([("A", hour(h)) for h in range(20, 900, 40)], "coin string, start_hour timestamp")
    ahead = {h - lead for h in range(20, 900, 40) for lead in range(1, 7)}
    robust = spark.createDataFrame([("A", hour(h), draw.gauss(0, 1), draw.gauss(2.0 * (h in ahead), 1), None if h == 3 else draw.gauss(0, 1))
                                    for h in range(900)], "coin string, hour_ts timestamp, z_lstm double, z_if double, z_social double")
    rows = tuning.pump_targets(robust, pumps)
    got = {r["weighting"]: r for r in tuning.tune_weights(rows).collect()}
    assert set(got) == {"current", "constant", "tuned"}
    assert got["tuned"]["train_rows"] == 24 * 30 + 18 - 1 and got["tuned"]["test_rows"] == 900 - 24 * 31
    assert all(got["tuned"]["train_loss"] <= 1.001 * r["train_loss"] for r in got.values())
    assert got["tuned"]["test_loss"] < got["constant"]["test_loss"] and got["tuned"]["w_if"] > 1
    assert [r["weighting"] for r in tuning.tune_weights(rows.where("target = 0")).collect()] == ["current"]
