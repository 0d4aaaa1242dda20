"""Robust per-group statistics: median and median absolute deviation z-scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def robust_z(df: DataFrame, group: str, columns: dict[str, str], mad_floor: float | None = None,
             scale: float = 1.4826, eps: float = 1e-6) -> DataFrame:
    """Add ``z = (x - median)/(scale*(MAD + eps))`` per group for each ``source: target`` pair.

    Two grouped exact medians (NULLs skipped), joined back by group; the
    optional floor keeps a near-zero MAD from saturating the score.
    """
    medians = df.groupBy(group).agg(*[F.median(src).alias(f"_med_{src}") for src in columns])
    with_med = df.join(medians, group, "left")
    dev = with_med.groupBy(group).agg(
        *[F.median(F.abs(F.col(src) - F.col(f"_med_{src}"))).alias(f"_mad_{src}") for src in columns])
    out = with_med.join(dev, group, "left")
    for src, target in columns.items():
        mad = F.col(f"_mad_{src}")
        if mad_floor is not None:
            mad = F.greatest(mad, F.lit(mad_floor))
        out = out.withColumn(target, (F.col(src) - F.col(f"_med_{src}")) / (F.lit(scale) * (mad + F.lit(eps))))
    return out.drop(*[f"_med_{s}" for s in columns], *[f"_mad_{s}" for s in columns])
