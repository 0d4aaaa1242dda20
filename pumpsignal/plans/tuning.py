"""Fit the weights of the pump probability to known pumps, and compare them with the hand-set ones on later hours."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpsignal.constants import PUMP_WEIGHTS
from pumpsignal.plans.outcomes import hours_before

SCORES = list(PUMP_WEIGHTS)
TRAIN_BEFORE = "2024-05-31 18:00:00"
TEST_FROM = "2024-06-01 00:00:00"


def pump_targets(robust: DataFrame, pumps: DataFrame, train_before: str = TRAIN_BEFORE, test_from: str = TEST_FROM) -> DataFrame:
    """Complete score rows with ``target`` (a pump starts within six hours) and ``part``: train or test.

    The hours between the two parts are left out, as their targets reach into the test hours.
    """
    ahead = hours_before(pumps).select("coin", "hour_ts", F.lit(1.0).alias("target")).distinct()
    part = F.when(F.col("hour_ts") < F.to_timestamp(F.lit(train_before)), "train") \
        .when(F.col("hour_ts") >= F.to_timestamp(F.lit(test_from)), "test")
    return robust.select("coin", "hour_ts", *SCORES, part.alias("part")).na.drop(subset=[*SCORES, "part"]) \
        .join(ahead, ["coin", "hour_ts"], "left").fillna(0.0, ["target"])


def tune_weights(rows: DataFrame) -> DataFrame:
    """One row per weighting (current, constant, tuned) with its weights and its mean log loss in both parts.

    Without both targets among the training rows there is nothing to fit, and only ``current`` is returned.
    """
    rows = rows.checkpoint()
    counts = {r["part"]: (r["n"], int(r["hits"])) for r in rows.groupBy("part").agg(
        F.count(F.lit(1)).alias("n"), F.sum("target").alias("hits")).collect()}
    (n, hits), (test_n, test_hits) = counts.get("train", (0, 0)), counts.get("test", (0, 0))
    weightings = {"current": (0.0, *PUMP_WEIGHTS.values())}
    if 0 < hits < n:
        weightings["constant"] = (math.log(hits / (n - hits)), 0.0, 0.0, 0.0)
        train = rows.where("part = 'train'").select("target", array_to_vector(F.array(*SCORES)).alias("scores"))
        fitted = LogisticRegression(featuresCol="scores", labelCol="target", maxIter=200, tol=1e-9).fit(train)
        weightings["tuned"] = (fitted.intercept, *map(float, fitted.coefficients))

    def loss(weights: tuple, part: str):
        logit = sum((F.col(c) * w for c, w in zip(SCORES, weights[1:])), F.lit(weights[0]))
        chance = F.greatest(F.least(1 / (1 + F.exp(-logit)), F.lit(1 - 1e-15)), F.lit(1e-15))
        return F.avg(F.when(F.col("part") == part, -F.log(F.when(F.col("target") == 1, chance).otherwise(1 - chance))))

    losses = rows.agg(*[loss(w, part).alias(f"{name}_{part}") for name, w in weightings.items() for part in ("train", "test")]).first()
    return rows.sparkSession.createDataFrame(
        [(name, *w, n, hits, test_n, test_hits, losses[f"{name}_train"], losses[f"{name}_test"]) for name, w in weightings.items()],
        "weighting string, intercept double, w_lstm double, w_if double, w_social double, train_rows bigint, train_targets bigint, "
        "test_rows bigint, test_targets bigint, train_loss double, test_loss double")
