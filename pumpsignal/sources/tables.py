"""Typed readers for the raw input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pumpsignal import schemas
from pumpsignal.session import configure


def read_input(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``{base}/{name}.parquet`` with its declared schema (column pruning still applies)."""
    configure(spark)
    return spark.read.schema((schemas.INPUTS | schemas.HISTORY_INPUTS)[name]).parquet(f"{base.rstrip('/')}/{name}.parquet")


class Inputs:
    """The raw tables of one data folder, read lazily by name."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = configure(spark)
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.INPUTS or name in schemas.HISTORY_INPUTS:
            return read_input(self.spark, self.base, name)
        raise AttributeError(name)
