"""Training data as it looked on a past day: labels count from when a fraud was confirmed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlake.operators.features import (
    HISTORY_CTE, customer_history, feature_columns, pit_zscore, with_movement)
from fraudlake.sources.tables import stored


def known_fraud_rate(rows: DataFrame, key: str = "merchant_id", bucket_us: int = 3_600_000_000) -> DataFrame:
    """Per row: share of the key's strictly earlier rows whose fraud was known by then (0 if none).

    A fraud enters the count at ``known_at``, though never before its own transaction
    is in the past.  Windows run per key and hour; sums of earlier hours are added.
    """
    us = F.unix_micros("event_ts")
    seen = rows.select("txn_id", key, us.alias("_us"), F.lit(1).alias("_row"), F.lit(0).alias("_fraud"))
    known = (rows.filter(F.col("known_at").isNotNull())
             .select(F.lit(None).cast("string").alias("txn_id"), key,
                     F.greatest(us + 1, F.unix_micros("known_at")).alias("_us"),
                     F.lit(0).alias("_row"), F.lit(1).alias("_fraud")))
    events = seen.unionByName(known).withColumn("_b", F.floor(F.col("_us") / bucket_us))
    by_time = Window.partitionBy(key, "_b").orderBy("_us")
    within = events.select(
        "txn_id", key, "_b",
        F.sum("_row").over(by_time.rangeBetween(Window.unboundedPreceding, -1)).alias("_rows"),
        F.sum("_fraud").over(by_time.rangeBetween(Window.unboundedPreceding, 0)).alias("_frauds"),
    ).filter(F.col("txn_id").isNotNull())
    earlier = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    before = (events.groupBy(key, "_b").agg(F.sum("_row").alias("_row"), F.sum("_fraud").alias("_fraud"))
              .select(key, "_b", F.sum("_row").over(earlier).alias("_rows_before"),
                      F.sum("_fraud").over(earlier).alias("_frauds_before")))
    n = F.coalesce("_rows", F.lit(0)) + F.coalesce("_rows_before", F.lit(0))
    frauds = F.coalesce("_frauds", F.lit(0)) + F.coalesce("_frauds_before", F.lit(0))
    return (within.join(before, [key, "_b"])
            .select("txn_id", F.when(n > 0, frauds / n).otherwise(F.lit(0.0)).alias("known_rate")))


def first_confirmations(confirmations: DataFrame) -> DataFrame:
    """(txn_id, known_at): when each fraud was first confirmed."""
    return (confirmations.filter(F.col("confirmed_at").isNotNull())
            .groupBy("txn_id").agg(F.min("confirmed_at").alias("known_at")))


def known_label_features(silver: DataFrame, confirmations: DataFrame) -> DataFrame:
    """The nine features from what was known at each transaction, with ``known_at`` and ``is_fraud``.

    ``known_at`` is the time of the first confirmation of the fraud, null without one.
    No row depends on later transactions or, but for ``known_at``, on later confirmations.
    """
    rows = stored(silver.select("txn_id", "customer_id", "merchant_id", "event_ts", "amount", "lat", "lon",
                                "device_id", "is_fraud").join(first_confirmations(confirmations), "txn_id", "left"))
    hist = with_movement(customer_history(rows, carry=("device_id", "is_fraud", "known_at")))
    z = pit_zscore(F.col("amount"), F.col("before_n"), F.col("before_s1"), F.col("before_s2"))
    return (hist.join(known_fraud_rate(rows), "txn_id")
            .select("txn_id", "event_ts", *feature_columns(z, F.col("known_rate")), "known_at", "is_fraud"))


def known_by(day: str):
    """Whether a fraud was confirmed by midnight UTC of ``day``."""
    return F.coalesce(F.col("known_at") <= F.lit(f"{day} 00:00:00+00:00").cast("timestamp"), F.lit(False))


TRAINING_SET_SQL = HISTORY_CTE + """,
known AS (SELECT txn_id, min(confirmed_at) AS known_at FROM fraud_confirmations GROUP BY 1),
past AS (SELECT s.*, CAST(known_at AS TIMESTAMP) AS known_at FROM silver s LEFT JOIN known USING (txn_id)),
rates AS (
  SELECT a.txn_id, avg(CASE WHEN b.known_at <= a.event_ts THEN 1.0 ELSE 0.0 END) AS rate
  FROM past a JOIN past b ON a.merchant_id = b.merchant_id AND b.event_ts < a.event_ts GROUP BY 1),
spread AS (
  SELECT txn_id, amount, count(*) OVER c AS n, avg(CAST(amount AS DOUBLE)) OVER c AS m,
    stddev_samp(CAST(amount AS DOUBLE)) OVER c AS s
  FROM silver WINDOW c AS (PARTITION BY customer_id ORDER BY epoch_ms(event_ts)
                           RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT txn_id, g.event_ts, log_amount, txn_count_5m, amount_sum_60m,
  CASE WHEN n < 2 THEN 0.0 ELSE (CAST(spread.amount AS DOUBLE) - m) / (s + 0.001) END AS amount_z,
  geo_distance_km, geo_speed_kmh, coalesce(rate, 0.0) AS merchant_fraud_rate, new_device, odd_hour,
  coalesce(known_at <= TIMESTAMP '2026-03-01', false) AS known_fraud
FROM gold g JOIN spread USING (txn_id) JOIN past p USING (txn_id) LEFT JOIN rates USING (txn_id)
WHERE g.event_ts < TIMESTAMP '2026-03-01'
"""
