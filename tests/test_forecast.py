"""Forecast heads on panels made up for the test: what they learn, what they may see, scores and attributions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pumpsignal.constants import FEATURES, HEADS, LOSS_WEIGHTS
from pumpsignal.plans import forecast, sequences


def panel(spark, hours=1700, shock_from=None):
    """Two coins from 2024-04-10 on; the anomaly score follows a daily wave, so the coming hours can be foreseen."""
    rows = spark.range(2 * hours).selectExpr("concat('C', id % 2) coin", "timestamp_seconds(1712707200 + (id div 2) * 3600) hour_ts", "id div 2 h")
    wave = "0.5 + 0.3 * sin(h * 0.2618) + 0.1 * sin(h * 7.1)"
    score = f"if(h >= {shock_from}, 0.9, {wave})" if shock_from else wave
    others = [f"cos(h * 0.{i + 2}) {f}" for i, f in enumerate(FEATURES) if f != "if_score"]
    return rows.selectExpr("coin", "hour_ts", f"double({score}) if_score", *others).checkpoint()


def frame_of(rows):
    targets = sequences.horizon_targets(rows)
    return forecast.training_frame(sequences.training_sequences(rows), targets, sequences.train_val_split(targets)).checkpoint()


def test_heads_beat_the_constants_they_start_from(spark):
    weights, history = forecast.fit_quantile_heads(spark, frame_of(panel(spark, 400)), passes=12)
    losses = [r["val_loss"] for r in history.orderBy("pass").collect()]
    assert min(losses) < 0.9 * losses[0]
    assert weights.count() == 6 * 289 and weights.where("weight != 0").count() > 1000


def test_sums_in_spark_equal_one_array(spark):
    """Gradient and losses of one pass, however the rows are spread, equal those of all rows at once."""
    frame = frame_of(panel(spark, 60))
    weights = np.random.default_rng(0).normal(0, 0.01, (1, 6, forecast.DIM + 1))
    slopes, losses, rows = forecast._pass_sums(frame.repartition(5), weights)
    data = frame.toPandas()
    x = np.hstack([np.stack(data["v"]).astype(float), np.ones((len(data), 1))])
    q = np.array([0.5] * 3 + [0.9] * 3)
    error = data[["y_1h", "y_3h", "y_6h"] * 2].to_numpy(float) - x @ weights[0].T
    train = (data["part"] == 0).to_numpy()
    assert rows[0].tolist() == [train.sum(), (~train).sum(), 0]
    assert losses[0, 1] == pytest.approx(np.maximum(q * error, (q - 1) * error)[~train].sum(axis=0))
    assert slopes[0] == pytest.approx((np.where(error > 0, -q, 1 - q) * LOSS_WEIGHTS)[train].T @ x[train])


def test_a_month_never_learns_from_itself_or_later(spark):
    def run(rows):
        scores, weights = forecast.walk_forward(spark, rows, sequences.training_sequences(rows), sequences.horizon_targets(rows), passes=8)
        return scores.orderBy("month").collect(), {(str(r["month"]), r["head"], r["index"]): r["weight"] for r in weights.collect()}

    scores, weights = run(panel(spark))
    june = 52 * 24  # hours from the start to 2024-06-01 00:00
    shocked, other = run(panel(spark, shock_from=june))
    assert sorted({str(r["month"]) for r in scores}) == ["2024-05-01", "2024-06-01"]
    assert {k: w for k, w in weights.items() if k[0] <= "2024-06-01"} == pytest.approx(other)
    assert [r["test_loss"] for r in scores if str(r["month"]) == "2024-06-01"] != [r["test_loss"] for r in shocked if str(r["month"]) == "2024-06-01"]
    for month in ("2024-05-01", "2024-06-01"):
        loss, base = (sum(w * next(r[c] for r in scores if str(r["month"]) == month and r["head"] == h) for h, w in zip(HEADS, LOSS_WEIGHTS))
                      for c in ("train_loss", "train_baseline"))
        assert loss <= base
    may = next(r for r in scores if str(r["month"]) == "2024-05-01")
    assert may["train_rows"] == 2 * (21 * 24 - 23 - 6) and may["test_rows"] == 2 * 31 * 24


def test_scores_and_attributions_follow_the_weights(spark):
    rows = panel(spark, 40)
    weights = spark.createDataFrame([(h, i, (k + 1) * 0.001 * (i % 7) if i < 288 else 0.5) for k, h in enumerate(HEADS) for i in range(289)],
                                    "head string, index int, weight double")
    latest = sequences.latest_sequence(rows)
    scored = {r["coin"]: r for r in forecast.score_windows(latest, weights).collect()}
    for r in latest.collect():
        flat = np.array(r["x"], float).ravel()
        assert scored[r["coin"]]["q90_3h"] == pytest.approx(0.5 + flat @ (0.005 * (np.arange(288) % 7)))
    parts = forecast.explain_risk(latest, weights).groupBy("coin").agg(F.sum("weight").alias("w")).collect()
    assert {r["coin"]: pytest.approx(r["w"] + 0.5) for r in parts} == {c: r["q90_3h"] for c, r in scored.items()}
    importance = forecast.feature_importance(forecast.explain_risk(latest, weights))
    ranked = forecast.latest_explanation(importance).where("coin = 'C0'").orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, 13)) and sorted(r["feature"] for r in ranked) == sorted(FEATURES)
    assert [r["importance"] for r in ranked] == sorted(r["importance"] for r in ranked)
