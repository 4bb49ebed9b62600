"""Live scoring: features for streamed events, the saved classifier, alerts.

Streams allow neither ``lag`` nor range frames, so the per-customer parts of the
features come from keyed state (``transformWithState``): the customer's profile, last
position and time, and events of the last hour.  The stream starts with the state that
the stored history leaves (``starting_state``), so the first streamed event of a customer
who was active just before has the features that a batch run would give it, and no
micro-batch reads the profiles again.  Each micro-batch's events of a customer are taken
in time order; an event that arrives after later ones is still scored, against the state
as it stands, and does not revise rows already emitted.  Producer retries are to be
dropped before (``ingest.dedup_stream``), as they would count twice.

The last hour's events are the only part that grows with a customer's activity.  A timer
drops them once the customer has been quiet for some hours.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor

from fraudlake.functions.columns import log_amount, new_device, odd_hour
from fraudlake.operators.alerts import raise_alerts
from fraudlake.operators.features import COUNT_WINDOW_MS, SUM_WINDOW_MS, customer_profiles
from fraudlake.operators.joins import checked_broadcast
from fraudlake.operators.model import score
from fraudlake.session import session_setting
from fraudlake.streaming.ingest import state_by_cores

# The stateful step travels with its tasks, so executors need no copy of this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EARTH_RADIUS_KM = 6371.0
# How long after a customer was last seen the events of their last hour are kept for late ones.
QUIET_MS = 4 * 3_600_000
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

# What is known of a customer: profile, and position of the last event.
CUSTOMER = "n long, mean double, std double, ms long, txn string, lat double, lon double"
RECENT = "ms long, cents long"

# Columns passed through the stateful step unchanged.
CARRIED = T.StructType([
    T.StructField("amount_d", T.DoubleType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("is_fraud", T.BooleanType()),
    T.StructField("merchant_fraud_rate", T.DoubleType()),
])

LIVE_SCHEMA = T.StructType([
    T.StructField("txn_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("ms", T.LongType()),
    T.StructField("txn_count_5m", T.IntegerType()),
    T.StructField("sum_60m_cents", T.LongType()),
    T.StructField("geo_distance_km", T.DoubleType()),
    T.StructField("geo_speed_kmh", T.DoubleType()),
    T.StructField("prof_n", T.LongType()),
    T.StructField("prof_mean", T.DoubleType()),
    T.StructField("prof_std", T.DoubleType()),
    *CARRIED.fields,
])


def _haversine(lat1, lon1, lat2, lon2):
    p1, p2 = np.radians(lat1), np.radians(lat2)
    a = (np.sin(np.radians(lat2 - lat1) / 2) ** 2
         + np.cos(p1) * np.cos(p2) * np.sin(np.radians(lon2 - lon1) / 2) ** 2)
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(np.sqrt(a), 1.0))


def _optional(value):
    return None if pd.isna(value) else value.item() if hasattr(value, "item") else value


class LiveCustomer(StatefulProcessor):
    """Features of one customer's streamed events from what the events before left."""

    def init(self, handle) -> None:
        self.handle = handle
        self.customer = handle.getValueState("customer", CUSTOMER)
        self.recent = handle.getListState("recent", RECENT)

    def handleInitialState(self, key, initialState, timerValues) -> None:
        row = initialState.iloc[0]
        self.customer.update(tuple(_optional(row[c]) for c in ("n", "mean", "std", "ms", "txn", "lat", "lon")))
        recent = [(int(ms), int(cents)) for ms, cents in zip(row["recent_ms"], row["recent_cents"])]
        if recent:
            self.recent.put(recent)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True).sort_values(["ms", "txn_id"])
        count, mean, std, *last = self.customer.get() if self.customer.exists() else (None,) * 7
        ms, cents = (pdf[c].to_numpy(dtype=np.int64) for c in ("ms", "cents"))
        before = np.array(list(self.recent.get()) if self.recent.exists() else [], np.int64).reshape(-1, 2)
        all_ms, all_cents = np.concatenate([before[:, 0], ms]), np.concatenate([before[:, 1], cents])
        order = np.argsort(all_ms, kind="stable")
        all_ms, all_cents = all_ms[order], all_cents[order]
        sums = np.concatenate([[0], np.cumsum(all_cents)])
        end = np.searchsorted(all_ms, ms, side="right")
        counts = end - np.searchsorted(all_ms, ms - COUNT_WINDOW_MS, side="left")
        total = sums[end] - sums[np.searchsorted(all_ms, ms - SUM_WINDOW_MS, side="left")]

        previous, last = _previous(pdf, last)
        distance = _haversine(previous[:, 1], previous[:, 2], pdf["lat"].to_numpy(float), pdf["lon"].to_numpy(float))
        distance = np.where(np.isnan(distance), 0.0, distance)
        hours = (ms - previous[:, 0]) / 3_600_000.0
        with np.errstate(divide="ignore", invalid="ignore"):
            speed = np.where(hours > 0, distance / hours, 0.0)

        self.customer.update((count, mean, std, *last))
        kept = all_ms >= all_ms.max() - SUM_WINDOW_MS
        self.recent.put(list(zip(all_ms[kept].tolist(), all_cents[kept].tolist())))
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        self.handle.registerTimer(max(timerValues.getCurrentWatermarkInMs(), int(pdf["seen_ms"].max())) + QUIET_MS)
        yield pd.DataFrame({
            "txn_id": pdf["txn_id"], "customer_id": pdf["customer_id"], "ms": ms, "txn_count_5m": counts.astype(np.int32),
            "sum_60m_cents": total, "geo_distance_km": distance, "geo_speed_kmh": speed,
            "prof_n": pd.array([count] * len(pdf), "Int64"), "prof_mean": np.full(len(pdf), mean, float),
            "prof_std": np.full(len(pdf), std, float), **{c: pdf[c] for c in CARRIED.fieldNames()}})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self.recent.clear()
        return iter([])

    def close(self) -> None:
        pass


def _previous(pdf: pd.DataFrame, last: list) -> tuple[np.ndarray, list]:
    """Time and position before each event (nan if unknown), and the newest event's (ms, txn, lat, lon)."""
    out = []
    for ms, txn, lat, lon in zip(pdf["ms"].tolist(), pdf["txn_id"].tolist(), pdf["lat"].tolist(), pdf["lon"].tolist()):
        out.append([np.nan if last[i] is None else last[i] for i in (0, 2, 3)])
        if last[0] is None or (ms, txn) > (last[0], last[1]):
            last = [ms, txn, _optional(lat), _optional(lon)]
    return np.array(out, float), last


def starting_state(silver: DataFrame) -> DataFrame:
    """What the stored history says of each customer: profile, last event, and the hour before it."""
    profiles = customer_profiles(silver)
    ends = profiles.select("customer_id", F.col("last_event_ts").alias("last"))
    recent = (silver.select("customer_id", "event_ts", "txn_id", "amount").join(ends, "customer_id")
              .where(F.unix_millis("event_ts") >= F.unix_millis("last") - SUM_WINDOW_MS)
              .groupBy("customer_id").agg(
                  F.collect_list(F.unix_millis("event_ts")).alias("recent_ms"),
                  F.collect_list((F.col("amount") * 100).cast("bigint")).alias("recent_cents"),
                  F.max(F.struct("event_ts", "txn_id"))["txn_id"].alias("txn")))
    return profiles.join(recent, "customer_id").select(
        "customer_id", F.col("txn_count").alias("n"), F.col("amount_mean").alias("mean"),
        F.col("amount_stddev").alias("std"), F.unix_millis("last_event_ts").alias("ms"), "txn",
        F.col("last_lat").alias("lat"), F.col("last_lon").alias("lon"), "recent_ms", "recent_cents")


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, which live scoring needs, a part per core at most."""
    store = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    with session_setting(spark, STATE_STORE, store), state_by_cores(spark):
        yield


def live_features(events: DataFrame, state: DataFrame, merchant_rates: DataFrame,
                  appended: str | None = None) -> DataFrame:
    """The nine Gold features for a stream of decoded events; start it in ``rocksdb_state``.

    ``state`` is the ``starting_state`` of the history, read once when the stream first
    starts; store it before.  ``merchant_rates`` has ``merchant_id, merchant_fraud_rate``
    (a checked broadcast).  Timers run on the watermark of the ``appended`` column, which
    deduplicated events have, or else on one over the micro-batch time.  They never run on
    the event time, so no event is dropped for happening before others.
    """
    rates = checked_broadcast(merchant_rates.select("merchant_id", "merchant_fraud_rate"))
    if appended is None:
        appended = "_seen"
        events = events.withColumn("_seen", F.current_timestamp()).withWatermark("_seen", "1 minute")
    keyed = events.join(rates, "merchant_id", "left").select(
        "txn_id", "customer_id", F.unix_millis("event_ts").alias("ms"),
        (F.col("amount") * 100).cast("bigint").alias("cents"), "lat", "lon",
        F.col(appended).alias("_seen"), F.unix_millis(appended).alias("seen_ms"),
        F.col("amount").cast("double").alias("amount_d"), "device_id", "is_fraud", "merchant_fraud_rate")
    stateful = keyed.groupBy("customer_id").transformWithStateInPandas(
        LiveCustomer(), LIVE_SCHEMA, "Append", "EventTime", state.groupBy("customer_id"))
    amount = F.col("amount_d")
    std = F.col("prof_std")
    z = (F.when(F.col("prof_n").isNull() | (F.col("prof_n") <= 1) | std.isNull() | (std == 0),
                F.lit(0.0))
         .otherwise((amount - F.col("prof_mean")) / (std + F.lit(0.001))))
    event_ts = F.timestamp_millis("ms")
    return stateful.select(
        "txn_id", "customer_id", event_ts.alias("event_ts"), "is_fraud",
        F.round(log_amount("amount_d"), 4).alias("log_amount"),
        F.col("txn_count_5m"),
        (F.col("sum_60m_cents").cast("decimal(20,0)") / 100).try_cast("decimal(12,2)")
        .alias("amount_sum_60m"),
        F.round(z, 4).alias("amount_z"),
        F.round("geo_distance_km", 2).alias("geo_distance_km"),
        F.round("geo_speed_kmh", 2).alias("geo_speed_kmh"),
        F.round("merchant_fraud_rate", 4).alias("merchant_fraud_rate"),
        new_device("device_id").alias("new_device"),
        odd_hour(event_ts).alias("odd_hour"))


def score_stream(events: DataFrame, model: PipelineModel, state: DataFrame,
                 merchant_rates: DataFrame, threshold: float = 0.55,
                 appended: str | None = None) -> DataFrame:
    """Alerts (Gold alert columns) for streamed events whose score reaches ``threshold``."""
    scored = score(model, live_features(events, state, merchant_rates, appended))
    return raise_alerts(scored, threshold)
