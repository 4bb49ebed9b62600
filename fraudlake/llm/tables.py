"""Reading the text tables and telling their rows apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def row_key(*columns: str) -> Column:
    """A 64-bit key of the given columns; equal rows share it, whatever their order."""
    return F.xxhash64(*columns)
