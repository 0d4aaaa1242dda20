"""Six linear quantile heads on flattened 24 x 12 windows, their scores, tests by month and attributions.

Training is full-batch Adam on the weighted pinball loss.  Every pass is one
Spark job: each task sums its gradients and losses, Spark adds the sums up by
position, and one array reaches the driver, where only the weights live.  Heads
start at given constants with zero slopes.  The best pass by validation loss is
kept if its loss over all rows is no higher than that of the constants.

Several folds are fitted side by side.  A fold is a fit of its own that may learn
from some rows only, such as those before a month; all folds share each pass over the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pumpsignal.constants import FEATURES, HEAD_HORIZON, HEAD_QUANTILE, HEADS, LOSS_WEIGHTS, WINDOW_LENGTH
from pumpsignal.operators.ordering import exact_quantiles

DIM = WINDOW_LENGTH * len(FEATURES)
TARGETS = ["y_1h", "y_3h", "y_6h"]
_Q = np.array([HEAD_QUANTILE[h] for h in HEADS])
_W = np.array(LOSS_WEIGHTS)
_OWN_TARGET = [TARGETS.index(f"y_{HEAD_HORIZON[h]}") for h in HEADS]
_KEY = ["coin", "hour_ts"]
TRAIN, VALIDATE, TEST = range(3)


@dataclass
class HeadFit:
    """The best weights of each fold, and loss sums by fold, part (train, validate, test) and head."""

    weights: np.ndarray  # folds x heads x (DIM + 1), the bias last
    losses: np.ndarray   # folds x parts x heads, of these weights
    start: np.ndarray    # the same of the constants that the heads started from
    rows: np.ndarray     # folds x parts
    history: list[tuple[int, int, float, float, float]]  # pass, fold, train loss, validation loss, step size


def training_frame(seqs: DataFrame, targets: DataFrame, split: DataFrame) -> DataFrame:
    """Flattened windows with the three targets and their part of the split, for one fold."""
    return seqs.select(*_KEY, F.flatten("x").alias("v")).join(targets, _KEY).join(split.select(*_KEY, "split"), _KEY) \
        .select(*_KEY, "v", *TARGETS, F.when(F.col("split") == "train", TRAIN).otherwise(VALIDATE).alias("part"),
                F.lit(0).alias("learn_from"), F.lit(-1).alias("test_in"))


def _pass_sums(frame: DataFrame, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gradient sums of the training loss, loss sums and row counts of all folds under ``weights``."""
    folds = len(weights)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slopes, losses, rows = np.zeros_like(weights), np.zeros((folds, 3, len(HEADS))), np.zeros((folds, 3))
        for batch in batches:
            x = np.nan_to_num(batch["v"].flatten().to_numpy(zero_copy_only=False).reshape(-1, DIM).astype(float))
            x = np.hstack([x, np.ones((len(x), 1))])
            y = np.stack([batch[t].to_numpy(zero_copy_only=False) for t in TARGETS], axis=1)[:, _OWN_TARGET]
            own, first, tested = (batch[c].to_numpy() for c in ("part", "learn_from", "test_in"))
            for fold in range(folds):
                part = np.where(first <= fold, own, np.where(tested == fold, TEST, -1))
                error = y - x @ weights[fold].T
                loss = np.maximum(_Q * error, (_Q - 1) * error)
                for p in (TRAIN, VALIDATE, TEST):
                    losses[fold, p] += loss[part == p].sum(axis=0)
                    rows[fold, p] += (part == p).sum()
                learnt = part == TRAIN
                slopes[fold] += (np.where(error[learnt] > 0, -_Q, 1 - _Q) * _W).T @ x[learnt]
        sums = np.concatenate([slopes.ravel(), losses.ravel(), rows.ravel()])
        yield pa.record_batch([pa.array(np.arange(len(sums))), pa.array(sums)], ["place", "value"])

    summed = frame.drop(*_KEY).mapInArrow(partial, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")) \
        .toArrow().sort_by("place")["value"].to_numpy()
    slopes, losses, rows = np.split(summed, [weights.size, weights.size + folds * 3 * len(HEADS)])
    return slopes.reshape(weights.shape), losses.reshape(folds, 3, -1), rows.reshape(folds, 3)


def fit_heads(frame: DataFrame, start: np.ndarray, passes: int = 40, lr: float = 3e-4, patience: int = 6,
              decay_after: int = 3, min_lr: float = 1e-5) -> HeadFit:
    """Fit the heads of all folds, from the constants ``start`` (folds x heads).

    Fold f learns from the rows with ``learn_from`` <= f and is tested on those with ``test_in`` = f.
    A fold stops after ``patience`` passes without gain; its step is halved after every ``decay_after`` of them.
    """
    folds = len(start)
    w = np.zeros((folds, len(HEADS), DIM + 1))
    w[:, :, DIM] = start
    m, v, b1, b2, eps = np.zeros_like(w), np.zeros_like(w), 0.9, 0.999, 1e-8
    lr, stale, best, history, fit = np.full(folds, lr), np.zeros(folds, int), np.full(folds, np.inf), [], None
    for step in range(passes + 1):
        slopes, losses, rows = _pass_sums(frame, w)
        train, val = ((losses[:, p] @ _W) / np.maximum(rows[:, p], 1) for p in (TRAIN, VALIDATE))
        history += [(step, fold, float(train[fold]), float(val[fold]), float(lr[fold])) for fold in range(folds)]
        if fit is None:
            fit = HeadFit(w.copy(), losses.copy(), losses, rows, history)
        learnt = losses[:, :TEST].sum(axis=1) @ _W
        gain = (stale < patience) & (val < best - 1e-12) & (learnt <= fit.start[:, :TEST].sum(axis=1) @ _W)
        fit.weights[gain], fit.losses[gain], best[gain] = w[gain], losses[gain], val[gain]
        stale = np.where(gain, 0, stale + 1)
        lr = np.where((stale > 0) & (stale % decay_after == 0), np.maximum(lr / 2, min_lr), lr)
        if step == passes or (stale >= patience).all():
            break
        slopes = slopes / np.maximum(rows[:, TRAIN], 1)[:, None, None]
        m, v = b1 * m + (1 - b1) * slopes, b2 * v + (1 - b2) * slopes ** 2
        w = w - lr[:, None, None] * (m / (1 - b1 ** (step + 1))) / (np.sqrt(v / (1 - b2 ** (step + 1))) + eps)
    return fit


def _target_quantiles(rows: DataFrame, folds: int) -> np.ndarray:
    """The quantile of each head's target per fold; 0 for a fold without rows.  ``rows`` has a row per window and ``fold``."""
    out = np.zeros((folds, len(HEADS)))
    for target in TARGETS:
        own = {h: HEAD_QUANTILE[h] for h, t in zip(HEADS, _OWN_TARGET) if TARGETS[t] == target}
        for row in exact_quantiles(rows, ["fold"], target, own, _KEY).collect():
            for head in own:
                out[row["fold"], HEADS.index(head)] = row[head]
    return out


def fit_quantile_heads(spark: SparkSession, frame: DataFrame, **settings) -> tuple[DataFrame, DataFrame]:
    """(weights, history) of one fold: weights as (head, index, weight) rows, index DIM being the bias."""
    frame = frame.checkpoint()
    fit = fit_heads(frame, _target_quantiles(frame.where(F.col("part") == TRAIN).withColumn("fold", F.col("learn_from")), 1), **settings)
    rows = [(h, i, float(fit.weights[0, k, i])) for k, h in enumerate(HEADS) for i in range(DIM + 1)]
    history = [(step, train, val, lr) for step, _, train, val, lr in fit.history]
    return spark.createDataFrame(rows, "head string, index int, weight double"), \
        spark.createDataFrame(history, "pass int, train_loss double, val_loss double, step_size double")


def walk_forward(spark: SparkSession, panel: DataFrame, seqs: DataFrame, targets: DataFrame, **settings) -> tuple[DataFrame, DataFrame]:
    """(scores, weights) of a fit for each month, learnt from windows whose targets ended before it and tested on the month.

    The baseline is the quantile of the learnt targets.  A fifth of the weeks of each coin validate.  Months
    without windows to learn from or to test on are left out.
    """
    until = panel.select(*_KEY, F.trunc(F.lead("hour_ts", 6).over(Window.partitionBy("coin").orderBy("hour_ts")), "month").alias("_until"))
    windows = targets.join(seqs.select(*_KEY, F.flatten("x").alias("v")), _KEY).join(until, _KEY) \
        .withColumn("_month", F.trunc("hour_ts", "month")).checkpoint()
    months = sorted(r[0] for r in windows.select("_month").distinct().collect())
    listed = F.array(*map(F.lit, months)).cast("array<date>")
    validates = F.pmod(F.xxhash64("coin", F.date_trunc("week", "hour_ts")), F.lit(5)) == 0
    frame = windows.select(*_KEY, "v", *TARGETS, F.when(validates, VALIDATE).otherwise(TRAIN).alias("part"),
                           F.size(F.filter(listed, lambda m: m <= F.col("_until"))).alias("learn_from"),
                           (F.array_position(listed, F.col("_month")) - 1).cast("int").alias("test_in"))
    learnt = frame.where(F.col("learn_from") < len(months)).select(
        *_KEY, *TARGETS, F.explode(F.sequence("learn_from", F.lit(len(months) - 1))).alias("fold"))
    fit = fit_heads(frame, _target_quantiles(learnt, len(months)), **settings)
    scores, weights = [], []
    for fold, month in enumerate(months):
        train, test = int(fit.rows[fold, :TEST].sum()), int(fit.rows[fold, TEST])
        if train and test:
            for k, head in enumerate(HEADS):
                means = [float(x) for loss in (fit.losses[fold, :, k], fit.start[fold, :, k]) for x in (loss[:TEST].sum() / train, loss[TEST] / test)]
                scores.append((month, head, train, test, means[0], means[2], means[1], means[3]))
                weights += [(month, head, i, float(x)) for i, x in enumerate(fit.weights[fold, k])]
    figures = ", ".join(f"{part}_{kind} double" for part in ("train", "test") for kind in ("loss", "baseline"))
    return spark.createDataFrame(scores, f"month date, head string, train_rows long, test_rows long, {figures}"), \
        spark.createDataFrame(weights, "month date, head string, index int, weight double")


def head_arrays(weights: DataFrame) -> dict[str, tuple[list[float], float]]:
    """(slopes, bias) per head; the weight table has a fixed size of 6 x 289 rows."""
    by_head: dict[str, dict[int, float]] = {}
    for r in weights.collect():
        by_head.setdefault(r["head"], {})[r["index"]] = r["weight"]
    return {h: ([d.get(i, 0.0) for i in range(DIM)], d.get(DIM, 0.0)) for h, d in by_head.items()}


def score_windows(windows: DataFrame, weights: DataFrame) -> DataFrame:
    """Each head as bias plus the dot product of its slopes with the flattened window, one matrix product a batch."""
    heads = head_arrays(weights)
    slopes, biases = np.array([heads[h][0] for h in HEADS]), np.array([heads[h][1] for h in HEADS])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["v"].flatten().to_numpy(zero_copy_only=False).reshape(-1, DIM).astype(float)
            yield pa.record_batch([batch["hour_ts"], batch["coin"], *map(pa.array, biases[:, None] + slopes @ x.T)], ["hour_ts", "coin", *HEADS])

    return windows.select("hour_ts", "coin", F.flatten("x").alias("v")) \
        .mapInArrow(score, f"hour_ts timestamp, coin string, {', '.join(f'{h} double' for h in HEADS)}") \
        .withColumn("created_at", F.current_timestamp())


def explain_risk(latest: DataFrame, weights: DataFrame, head: str = "q90_3h") -> DataFrame:
    """Shapley value of each window cell for a linear head against a zero window: slope x value."""
    slopes, _ = head_arrays(weights.filter(F.col("head") == head))[head]
    lit = F.array(*[F.lit(float(s)) for s in slopes])
    feats = F.array(*[F.lit(f) for f in FEATURES])
    cells = latest.select("coin", "hour_ts", F.posexplode(F.flatten("x")).alias("i", "value"))
    k = len(FEATURES)
    return cells.select("coin", "hour_ts", (F.col("i") / k).cast("int").alias("step"),
                        F.element_at(feats, (F.col("i") % k).cast("int") + 1).alias("feature"),
                        (F.col("value").cast("double") * F.element_at(lit, F.col("i") + 1)).alias("weight"))


def feature_importance(attributions: DataFrame) -> DataFrame:
    """Mean absolute attribution over the steps, per explained window and feature."""
    return attributions.groupBy("coin", "hour_ts", "feature").agg(F.avg(F.abs("weight")).alias("importance"))


def importance_json(importance: DataFrame) -> DataFrame:
    """One JSON object feature -> importance per coin-hour (the risk explanation table)."""
    return importance.groupBy("coin", "hour_ts").agg(
        F.to_json(F.map_from_entries(F.array_sort(F.collect_list(F.struct("feature", "importance")))))
        .alias("feature_importance")).select("hour_ts", "coin", "feature_importance")


def latest_explanation(importance: DataFrame) -> DataFrame:
    """Each coin's newest explanation as features ranked by importance ascending (ties by name)."""
    newest = importance.groupBy("coin").agg(F.max("hour_ts").alias("hour_ts"))
    rows = importance.join(newest, ["coin", "hour_ts"], "left_semi")
    w = Window.partitionBy("coin").orderBy("importance", "feature")
    return rows.select("coin", "hour_ts", F.row_number().over(w).cast("int").alias("rank"), "feature", "importance")
