"""Per-coin risk scoring as fused hours arrive on a stream.

State per coin holds its newest 24 (hour, if_score) rows and the newest hour
seen, so memory is bounded per coin.  Each arriving row newer than that hour
extends the window; once the coin has 24 rows the window ending at the row is
scored with the stand-in scorer.  Results go to a Parquet sink whose commit
log makes the output exactly-once across restarts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from pumpsignal import schemas
from pumpsignal.constants import HEADS, WINDOW_LENGTH

FUSED_STREAM = schemas.FUSED_GOLD
OUTPUT = T.StructType([T.StructField("hour_ts", T.TimestampType()), T.StructField("coin", T.StringType())]
                      + [T.StructField(h, T.DoubleType()) for h in HEADS])
STATE = T.StructType([T.StructField("hours", T.ArrayType(T.TimestampType())),
                      T.StructField("scores", T.ArrayType(T.DoubleType()))])


def _scores(window: list) -> list[float]:
    vals = np.array([np.nan if v is None else v for v in window], dtype=float)
    out = []
    for n in (1, 3, 6):
        tail = vals[-n:]
        ok = tail[~np.isnan(tail)]
        out += [float(ok.mean()) if len(ok) else None, float(ok.max()) + 0.1 if len(ok) else None]
    # reorder to HEADS: q50_1h, q50_3h, q50_6h, q90_1h, q90_3h, q90_6h
    return [out[0], out[2], out[4], out[1], out[3], out[5]]


def _update(key, batches, state, length: int = WINDOW_LENGTH):
    coin = key[0]
    if state.exists:
        hours, scores = state.get
        hours, scores = list(hours), list(scores)
    else:
        hours, scores = [], []
    rows = []
    pdf = pd.concat(list(batches), ignore_index=True).sort_values("hour_ts")
    for ts, score in zip(pdf["hour_ts"], pdf["if_score"]):
        ts = pd.Timestamp(ts).to_pydatetime()
        if hours and ts <= hours[-1]:
            continue
        hours.append(ts)
        scores.append(None if pd.isna(score) else float(score))
        hours, scores = hours[-length:], scores[-length:]
        if len(hours) == length:
            rows.append([ts, coin, *_scores(scores)])
    state.update((hours, scores))
    yield pd.DataFrame(rows, columns=OUTPUT.fieldNames())


def stream_risk(spark: SparkSession, landing: str, output: str, checkpoint: str,
                files_per_batch: int = 1) -> DataFrame:
    """Drain landed fused rows (available-now) into the risk sink and return it."""
    stream = spark.readStream.schema(FUSED_STREAM).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    scored = stream.select("coin", "hour_ts", "if_score").groupBy("coin").applyInPandasWithState(
        _update, OUTPUT, STATE, "append", GroupStateTimeout.NoTimeout)
    query = scored.writeStream.format("parquet").option("path", output) \
        .option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start()
    query.awaitTermination()
    return spark.read.schema(OUTPUT).parquet(output)
