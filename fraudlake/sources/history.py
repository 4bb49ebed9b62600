"""The raw transaction history: reading it, typing it into Bronze, exporting it.

The raw record carries the time as epoch milliseconds and the amount as a
float.  Bronze keeps every delivered row, repeated and invalid ones included,
and only changes types: a timestamp for the time and decimal(12,2) for the
amount.  It is partitioned by the UTC event date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlake.functions.columns import utc_date
from fraudlake.schema import AMOUNT_TYPE, RAW_HISTORY_SCHEMA, TXN_COLUMNS


def read_transactions(spark: SparkSession, path: str, fmt: str = "parquet",
                      schema=RAW_HISTORY_SCHEMA) -> DataFrame:
    """Scan the raw history (Parquet or JSON Lines) with a declared schema.

    Passing ``schema=None`` lets Spark infer it, which costs an extra pass and
    is only meant for exploring unknown files.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def to_bronze(raw: DataFrame) -> DataFrame:
    """Type raw history rows: event_ts from epoch ms, amount as decimal(12,2).

    The amount is rounded half up; a value that does not fit becomes null.
    Nothing is trimmed, fixed or dropped.
    """
    typed = []
    for name in TXN_COLUMNS:
        if name == "event_ts":
            typed.append(F.timestamp_millis(F.col("event_time_ms")).alias("event_ts"))
        elif name == "amount":
            typed.append(F.col("amount").try_cast(AMOUNT_TYPE).alias("amount"))
        else:
            typed.append(F.col(name))
    return raw.select(*typed).withColumn("event_date", utc_date("event_ts"))


def export_jsonl(silver: DataFrame, path: str) -> None:
    """Write rows as JSON Lines in global event-time order, nulls written as null.

    The range-partitioned sort gives part files whose concatenation in name
    order is the time order; no single task sees all rows.
    """
    out = silver.select(
        "txn_id",
        F.unix_millis("event_ts").alias("event_time_ms"),
        *[F.col(c) for c in TXN_COLUMNS[2:7]],
        F.col("amount").cast("double").alias("amount"),
        *[F.col(c) for c in TXN_COLUMNS[8:]],
    )
    (out.orderBy("event_time_ms", "txn_id")
        .write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .json(path))


def read_jsonl_history(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported history back with the raw schema."""
    return spark.read.schema(RAW_HISTORY_SCHEMA).json(path)
