"""Merges, sampling, the classifier and the streaming jobs."""

from __future__ import annotations

import datetime as dt
import math
import os
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from fraudlake.operators import quality as q
from fraudlake.operators.features import feature_table
from fraudlake.plans.inputs import Inputs
from fraudlake.schema import SILVER_COLUMNS, TXN_SCHEMA

UTC = dt.timezone.utc


def _row(txn_id, ts, amount="10.00", customer="C1", channel="POS", lat=-12.0):
    # a transaction made up for the test
    return (txn_id, ts, customer, "M1", None, channel, "H", Decimal(amount), "PEN", 5411, True,
            "PE", lat, -77.0, "DEV-1", "1.1.1.1", False)


def _bronze(spark, rows):
    return (spark.createDataFrame(rows, TXN_SCHEMA)
            .withColumn("event_date", F.to_date("event_ts")).select(*SILVER_COLUMNS))


def test_merge_equals_silver_of_union_and_is_idempotent(spark, scratch_dir):
    t = dt.datetime(2026, 3, 1, 12, tzinfo=UTC)
    old = [_row("a", t), _row("b", t), _row("c", t + dt.timedelta(days=1))]
    batch = [_row("a", t - dt.timedelta(hours=1), "11.00"),      # earlier: replaces the stored row
             _row("b", t + dt.timedelta(hours=1)),               # later: loses
             _row("d", t + dt.timedelta(days=3)),                # new
             _row("e", t, "-5.00"), _row("d", t + dt.timedelta(days=3))]  # rejected; a retry
    path = os.path.join(scratch_dir, "silver")
    silver, _ = q.build_silver(_bronze(spark, old))
    silver.write.partitionBy("event_date").parquet(path)
    first = q.merge_increment(spark, path, _bronze(spark, batch), os.path.join(scratch_dir, "qr"))
    assert first["winners"] == 2 and first["rejected"] == 1
    merged = spark.read.parquet(path).select(*SILVER_COLUMNS)
    want = q.build_silver(_bronze(spark, old + batch))[0]
    assert sorted(merged.collect()) == sorted(want.collect())
    again = q.merge_increment(spark, path, _bronze(spark, batch))
    assert again["winners"] == 0
    assert sorted(spark.read.parquet(path).select(*SILVER_COLUMNS).collect()) == sorted(want.collect())


_SCHEMA_DOC = {"type": "record", "name": "CardTransaction", "fields": [
    {"name": "txn_id", "type": "string"},
    {"name": "event_ts", "type": {"type": "long", "logicalType": "timestamp-millis"}},
    {"name": "customer_id", "type": "string"}, {"name": "merchant_id", "type": "string"},
    {"name": "terminal_id", "type": ["null", "string"], "default": None},
    {"name": "channel", "type": {"type": "enum", "name": "Channel",
                                 "symbols": ["POS", "ECOMMERCE", "APP_MOVIL"]}},
    {"name": "card_hash", "type": "string"},
    {"name": "amount", "type": {"type": "bytes", "logicalType": "decimal", "precision": 12,
                                "scale": 2}},
    {"name": "currency", "type": "string"}, {"name": "mcc", "type": "int"},
    {"name": "card_present", "type": "boolean"}, {"name": "country", "type": "string"},
    {"name": "lat", "type": ["null", "double"], "default": None},
    {"name": "lon", "type": ["null", "double"], "default": None},
    {"name": "device_id", "type": ["null", "string"], "default": None},
    {"name": "source_ip", "type": ["null", "string"], "default": None},
    {"name": "is_fraud", "type": "boolean", "default": False}]}


def test_layers_are_created_once_and_registered(spark, scratch_dir):
    from fraudlake.sources.tables import create_layers, register_tables, write_tables
    root = os.path.join(scratch_dir, "lake")
    first = create_layers(spark, root)
    assert create_layers(spark, root) == first
    assert "gold.alerts" in first and spark.catalog.tableExists("silver.transactions")
    counts = write_tables({"alerts": spark.createDataFrame(
        [("a", "t", "c", None, 0.9, "ALTO")],
        "alert_id string, txn_id string, customer_id string, alert_ts timestamp, "
        "probability double, risk_tier string")}, root)
    assert counts == {"alerts": 1}
    silver = Inputs(spark, data_dir("sf0.001")).silver()
    for rows in (silver, silver.filter("event_date < '2026-02-01'")):  # the second write drops partitions
        assert spark.table("silver.transactions").count() != rows.count()
        write_tables({"transactions": rows}, root, "silver")
        assert spark.table("silver.transactions").count() == rows.count() > 0
    missing = register_tables(spark, root, {"alertas": "gold/alerts", "nada": "gold/none"})
    assert missing == ["nada"] and spark.table("alertas").count() == 1
    for layer in ("bronze", "silver", "gold"):
        spark.sql(f"DROP DATABASE IF EXISTS {layer} CASCADE")


def test_tables_without_rows_can_be_written(spark, scratch_dir):
    from fraudlake.sources.tables import write_table
    silver = Inputs(spark, data_dir("sf0.001")).silver().filter("event_date < '1990-01-01'")
    for i, partitions in enumerate((None, ["event_date"])):
        assert write_table(silver, os.path.join(scratch_dir, str(i)), partitions) == 0


def _write_stream(spark, rows, out):
    from fraudlake.streaming.scoring import rocksdb_state
    with rocksdb_state(spark):
        query = (rows.writeStream.format("parquet").option("checkpointLocation", out + "_ckpt")
                     .trigger(availableNow=True).start(out))
    query.awaitTermination()


def test_first_streamed_event_knows_the_hour_before(spark, scratch_dir):
    from fraudlake.streaming.scoring import live_features, starting_state
    day = dt.datetime(2026, 4, 1, 10, tzinfo=UTC)
    rows = [_row(f"T{i}", day + dt.timedelta(minutes=m), customer="A") for i, m in enumerate([0, 48, 56, 57, 60, 61])]
    silver = q.build_silver(_bronze(spark, rows))[0]
    hist, live = silver.filter("txn_id < 'T4'"), silver.filter("txn_id >= 'T4'")
    src, out = os.path.join(scratch_dir, "events"), os.path.join(scratch_dir, "out")
    live.coalesce(1).write.parquet(src)
    rates = spark.createDataFrame([("M1", 0.0)], "merchant_id string, merchant_fraud_rate double")
    _write_stream(spark, live_features(spark.readStream.schema(silver.schema).parquet(src), starting_state(hist), rates), out)
    columns = ["txn_id", "txn_count_5m", "amount_sum_60m", "geo_distance_km", "geo_speed_kmh"]
    got = spark.read.parquet(out).select(columns).collect()
    assert sorted(got) == sorted(feature_table(silver).filter("txn_id >= 'T4'").select(columns).collect())
    assert {r.txn_id: r.txn_count_5m for r in got} == {"T4": 3, "T5": 4}


def test_live_features_equal_batch_features(spark, scratch_dir):
    from fraudlake.operators.features import merchant_label_rate
    from fraudlake.streaming.scoring import live_features, starting_state
    silver = Inputs(spark, data_dir("sf0.001")).silver(materialize=True)
    cut = F.lit("2026-03-01 00:00:00").cast("timestamp")
    hist, live = silver.filter(F.col("event_ts") < cut), silver.filter(F.col("event_ts") >= cut)
    src = os.path.join(scratch_dir, "events")
    live.orderBy("event_ts").coalesce(1).write.parquet(src)
    stream = spark.readStream.schema(silver.schema).parquet(src)
    feats = live_features(stream, starting_state(hist), merchant_label_rate(hist))
    out = os.path.join(scratch_dir, "live")
    _write_stream(spark, feats, out)
    got = spark.read.parquet(out)
    assert got.count() == live.count()
    want = feature_table(silver)
    pair = got.alias("g").join(want.alias("w"), "txn_id")
    for c in ["txn_count_5m", "amount_sum_60m", "geo_distance_km", "geo_speed_kmh",
              "new_device", "odd_hour", "log_amount"]:
        assert pair.filter(~F.col("g." + c).eqNullSafe(F.col("w." + c))).count() == 0, c


def test_live_scoring_keeps_late_events(spark, scratch_dir):
    from fraudlake.streaming.scoring import live_features, starting_state
    day = dt.datetime(2026, 4, 1, tzinfo=UTC)
    rows = [_row("T0", day.replace(hour=10), customer="A"),
            _row("T1", day.replace(hour=12), customer="B"),
            _row("T2", day.replace(hour=9), customer="C")]  # two hours behind the others
    src = os.path.join(scratch_dir, "late_events")
    for r in rows:
        _bronze(spark, [r]).coalesce(1).write.mode("append").parquet(src)
        time.sleep(0.05)
    stream = spark.readStream.schema(_bronze(spark, rows[:1]).schema) \
        .option("maxFilesPerTrigger", 1).parquet(src)
    state = starting_state(_bronze(spark, rows[:1]).limit(0))
    rates = spark.createDataFrame([("M1", 0.1)], "merchant_id string, merchant_fraud_rate double")
    out = os.path.join(scratch_dir, "late_out")
    _write_stream(spark, live_features(stream, state, rates), out)
    assert sorted(r.txn_id for r in spark.read.parquet(out).collect()) == ["T0", "T1", "T2"]
