"""Liquidity buckets, per-bucket scaling and an isolation forest for hourly bars.

The forest follows Liu, Ting and Zhou (2008).  Each tree's sample is drawn by
a seeded choice of row numbers and grown as one pandas group of at most 256 rows; the node
table it yields has a fixed upper bound (buckets x trees x 511 nodes), which
is what makes it safe to ship to every task for scoring.
"""

from __future__ import annotations

import math
import zlib
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pumpsignal.constants import ANOMALY_FEATURES, FOREST_SAMPLE, FOREST_TREES, LIQUIDITY_BUCKETS
from pumpsignal.operators.ordering import global_row_number

SCALED = [f"{f}_s" for f in ANOMALY_FEATURES]
EULER = 0.5772156649
NODE_SCHEMA = T.StructType([
    T.StructField("liquidity_bucket", T.StringType()), T.StructField("tree", T.IntegerType()),
    T.StructField("node", T.IntegerType()), T.StructField("feature", T.StringType()),
    T.StructField("threshold", T.DoubleType()), T.StructField("left", T.IntegerType()),
    T.StructField("right", T.IntegerType()), T.StructField("size", T.LongType())])


def average_path(n: np.ndarray | float) -> np.ndarray:
    """c(n): mean path length of an unsuccessful search in a binary search tree of n points."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


def liquidity_buckets(bars: DataFrame) -> DataFrame:
    """Coins cut into low/mid/high terciles of their median hourly traded value.

    Groups are consecutive in (median_value, coin) order with sizes differing
    by at most one, larger groups first.  Coins are numbered by a range
    partitioned global order instead of a single-task window.
    """
    med = bars.groupBy("coin").agg(F.median(F.col("close_last") * F.col("volume_sum")).alias("median_value"))
    numbered = global_row_number(med, [F.col("median_value").asc_nulls_first(), F.col("coin")], "_i")
    n = numbered.count()
    k = len(LIQUIDITY_BUCKETS)
    q, r = divmod(n, k)
    big = r * (q + 1)
    idx = F.when(F.col("_i") <= F.lit(big), F.floor((F.col("_i") - 1) / F.lit(max(q + 1, 1)))) \
        .otherwise(F.lit(r) + F.floor((F.col("_i") - 1 - F.lit(big)) / F.lit(max(q, 1))))
    names = F.array(*[F.lit(b) for b in LIQUIDITY_BUCKETS])
    return numbered.select("coin", "median_value",
                           F.element_at(names, idx.cast("int") + 1).alias("liquidity_bucket"))


def scaler_params(rows: DataFrame) -> DataFrame:
    """(bucket, feature, mean, deviation): population statistics, a zero deviation counted as 1."""
    aggs = []
    for f in ANOMALY_FEATURES:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")]
    wide = rows.groupBy("liquidity_bucket").agg(*aggs)
    longs = [F.struct(F.lit(f).alias("feature"), F.col(f"m_{f}").alias("mean"),
                      F.when(F.col(f"s_{f}") == 0, F.lit(1.0)).otherwise(F.col(f"s_{f}")).alias("deviation"))
             for f in ANOMALY_FEATURES]
    return wide.select("liquidity_bucket", F.explode(F.array(*longs)).alias("p")) \
        .select("liquidity_bucket", "p.feature", "p.mean", "p.deviation")


def scale_by_bucket(rows: DataFrame, params: DataFrame) -> DataFrame:
    """Standardise the four anomaly features with their bucket's parameters.

    The parameter table has one row per bucket and feature, a fixed bound, so
    it is broadcast.
    """
    wide = params.groupBy("liquidity_bucket").agg(
        *[F.first(F.when(F.col("feature") == f, F.struct("mean", "deviation")), ignorenulls=True).alias(f"_{f}")
          for f in ANOMALY_FEATURES])
    joined = rows.join(F.broadcast(wide), "liquidity_bucket", "left")
    return joined.select("coin", "exchange", "hour_ts", "liquidity_bucket",
                         *[((F.col(f) - F.col(f"_{f}.mean")) / F.col(f"_{f}.deviation")).alias(f"{f}_s")
                           for f in ANOMALY_FEATURES])


def _grow_tree(pdf: pd.DataFrame, seed: int, depth_limit: int) -> pd.DataFrame:
    bucket = pdf["liquidity_bucket"].iloc[0]
    tree = int(pdf["tree"].iloc[0])
    rng = np.random.default_rng([seed, tree, zlib.crc32(str(bucket).encode())])
    x = pdf.sort_values("row")[SCALED].to_numpy(dtype=float)
    nodes = []
    stack = [(0, np.arange(len(x)), 0)]
    next_id = 1
    while stack:
        node, idx, depth = stack.pop()
        sub = x[idx]
        spread = sub.max(axis=0) - sub.min(axis=0) if len(idx) else np.zeros(len(SCALED))
        usable = np.flatnonzero(spread > 0)
        if len(idx) <= 1 or depth >= depth_limit or len(usable) == 0:
            nodes.append((bucket, tree, node, None, float("nan"), -1, -1, len(idx)))
            continue
        f = int(rng.choice(usable))
        lo, hi = sub[:, f].min(), sub[:, f].max()
        thr = float(rng.uniform(lo, hi))
        left, right = next_id, next_id + 1
        next_id += 2
        nodes.append((bucket, tree, node, ANOMALY_FEATURES[f], thr, left, right, len(idx)))
        goes_left = sub[:, f] < thr
        stack.append((right, idx[~goes_left], depth + 1))
        stack.append((left, idx[goes_left], depth + 1))
    return pd.DataFrame(nodes, columns=NODE_SCHEMA.fieldNames())


def _draws(bars: DataFrame, seed: int, trees: int, sample: int) -> DataFrame:
    """(row, tree) for the rows that each tree draws; at most buckets x trees x sample rows, however many bars there are."""
    spans = bars.groupBy("liquidity_bucket").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n")).collect()
    drawn = [pd.DataFrame({"row": s["first"] + np.random.default_rng([seed, tree, s["first"]])
                           .choice(s["n"], min(sample, s["n"]), replace=False), "tree": tree})
             for s in spans for tree in range(trees)]
    return bars.sparkSession.createDataFrame(pd.concat(drawn) if drawn else [], "row long, tree int")


def fit_forest(scaled: DataFrame, seed: int = 7, trees: int = FOREST_TREES, sample: int = FOREST_SAMPLE) -> DataFrame:
    """One node row per tree node per bucket.

    Bars are numbered by bucket and key.  Each tree draws ``sample`` numbers of its bucket without
    replacement, and only the drawn bars are joined and moved.  The numbers do not depend on the
    partitions, so the same bars always give the same forest.
    """
    depth_limit = int(math.ceil(math.log2(sample)))
    bars = global_row_number(scaled, [F.col(c) for c in ("liquidity_bucket", "coin", "exchange", "hour_ts")], "row")
    picked = bars.join(F.broadcast(_draws(bars, seed, trees, sample)), "row").select("liquidity_bucket", "tree", "row", *SCALED)
    return picked.groupBy("liquidity_bucket", "tree").applyInPandas(
        lambda pdf: _grow_tree(pdf, seed, depth_limit), NODE_SCHEMA)


def _forest_arrays(nodes: pd.DataFrame) -> dict:
    """Per bucket: arrays (trees x max_nodes) of feature index, threshold, children and size."""
    out = {}
    for bucket, g in nodes.groupby("liquidity_bucket"):
        n_trees = int(g["tree"].max()) + 1
        width = int(g["node"].max()) + 1
        feat = np.full((n_trees, width), -1, dtype=np.int64)
        thr = np.zeros((n_trees, width))
        left = np.zeros((n_trees, width), dtype=np.int64)
        right = np.zeros((n_trees, width), dtype=np.int64)
        size = np.zeros((n_trees, width))
        t, nd = g["tree"].to_numpy(), g["node"].to_numpy()
        fidx = g["feature"].map({f: i for i, f in enumerate(ANOMALY_FEATURES)}).fillna(-1).astype(int)
        feat[t, nd] = fidx.to_numpy()
        thr[t, nd] = g["threshold"].fillna(0.0).to_numpy()
        left[t, nd] = g["left"].to_numpy()
        right[t, nd] = g["right"].to_numpy()
        size[t, nd] = g["size"].to_numpy()
        out[bucket] = (feat, thr, left, right, size)
    return out


def _path_scores(x: np.ndarray, arrays, sample: int) -> np.ndarray:
    feat, thr, left, right, size = arrays
    n_trees = feat.shape[0]
    total = np.zeros(len(x))
    rows = np.arange(len(x))
    for t in range(n_trees):
        node = np.zeros(len(x), dtype=np.int64)
        depth = np.zeros(len(x))
        for _ in range(feat.shape[1]):
            f = feat[t, node]
            active = f >= 0
            if not active.any():
                break
            fx = x[rows, np.where(active, f, 0)]
            nxt = np.where(fx < thr[t, node], left[t, node], right[t, node])
            node = np.where(active, nxt, node)
            depth += active
        total += depth + average_path(size[t, node])
    h = total / n_trees
    return np.power(2.0, -h / float(average_path(np.array([sample]))[0]))


def _load_forest(nodes: DataFrame, limit: int) -> dict:
    count = nodes.count()
    if count > limit:
        raise ValueError(f"forest has {count} nodes, above the bound {limit}")
    return _forest_arrays(nodes.toPandas())


def score_anomalies(scaled: DataFrame, nodes: DataFrame, sample: int = FOREST_SAMPLE,
                    trees: int = FOREST_TREES) -> DataFrame:
    """if_score = 2^(-mean path length / c(sample)) under the row's bucket forest."""
    bound = len(LIQUIDITY_BUCKETS) * trees * (2 ** (int(math.ceil(math.log2(sample))) + 1) - 1)
    forest = _load_forest(nodes, bound)

    def score(batches):
        for pdf in batches:
            out = np.full(len(pdf), np.nan)
            for bucket, arrays in forest.items():
                m = (pdf["liquidity_bucket"] == bucket).to_numpy()
                if m.any():
                    out[m] = _path_scores(pdf.loc[m, SCALED].to_numpy(dtype=float), arrays, sample)
            yield pd.DataFrame({"coin": pdf["coin"], "exchange": pdf["exchange"],
                                "hour_ts": pdf["hour_ts"], "if_score": out})

    return scaled.mapInPandas(score, "coin string, exchange string, hour_ts timestamp, if_score double")


def explain_anomalies(scaled: DataFrame, nodes: DataFrame, sample: int = FOREST_SAMPLE,
                      trees: int = FOREST_TREES) -> DataFrame:
    """Exact Shapley values of the four scaled features; absent features are set to 0."""
    bound = len(LIQUIDITY_BUCKETS) * trees * (2 ** (int(math.ceil(math.log2(sample))) + 1) - 1)
    forest = _load_forest(nodes, bound)
    k = len(SCALED)
    subsets = [frozenset(c) for r in range(k + 1) for c in combinations(range(k), r)]
    index = {s: i for i, s in enumerate(subsets)}
    masks = np.array([[1.0 if j in s else 0.0 for j in range(k)] for s in subsets])
    fact = math.factorial

    def explain(batches):
        for pdf in batches:
            n = len(pdf)
            x = pdf[SCALED].to_numpy(dtype=float)
            values = np.full((n, len(subsets)), np.nan)
            for bucket, arrays in forest.items():
                m = (pdf["liquidity_bucket"] == bucket).to_numpy()
                if not m.any():
                    continue
                xb = x[m]
                stacked = np.where(masks[None, :, :] > 0, xb[:, None, :], 0.0).reshape(-1, k)  # missing values stay, as in scoring
                values[m] = _path_scores(stacked, arrays, sample).reshape(-1, len(subsets))
            weights = np.zeros((n, k))
            for i in range(k):
                for s in subsets:
                    if i in s:
                        continue
                    wgt = fact(len(s)) * fact(k - len(s) - 1) / fact(k)
                    weights[:, i] += wgt * (values[:, index[s | {i}]] - values[:, index[s]])
            for i, f in enumerate(ANOMALY_FEATURES):
                yield pd.DataFrame({"coin": pdf["coin"], "exchange": pdf["exchange"],
                                    "hour_ts": pdf["hour_ts"], "feature": f, "weight": weights[:, i]})

    return scaled.mapInPandas(explain, "coin string, exchange string, hour_ts timestamp, "
                                       "feature string, weight double")
