"""A bounded sample of labelled documents for fitting a model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTS = 1 << 20


def labelled_sample(labelled: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` rows of ``labelled``, or all if there are fewer, chosen by a hash of ``text``.

    The choice depends on the texts alone, so a rerun fits the same model.
    """
    share = min(1.0, rows / max(1, labelled.count()))
    return labelled.where(F.pmod(F.xxhash64("text"), F.lit(_PARTS)) < int(share * _PARTS) + 1)


def sample_of_each(labelled: DataFrame, label: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``labelled``, or all if there are fewer, in equal parts for each value of ``label``.

    What a value with few rows leaves free goes to the others.  The choice within a value
    is that of :func:`labelled_sample`.
    """
    counts = labelled.groupBy(label).count().collect()
    shares, free = [], rows
    for i, (value, count) in enumerate(sorted(counts, key=lambda r: r[1])):
        part = min(count, max(1, free // (len(counts) - i)))
        shares.append((value, int(part / count * _PARTS) + 1))
        free -= part
    below = labelled.sparkSession.createDataFrame(shares, f"{label} {labelled.schema[label].dataType.simpleString()}, _below long")
    return labelled.join(F.broadcast(below), label).where(F.pmod(F.xxhash64("text"), F.lit(_PARTS)) < F.col("_below")) \
        .select(*labelled.columns)
