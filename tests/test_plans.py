"""Physical plans and invariance properties of the feature and report jobs."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from compare import data_dir
from fraudlake.operators import features as ft
from fraudlake.operators import reports as rp
from fraudlake.plans.inputs import Inputs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas",
                "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _stored_silver(spark, scratch_dir):
    path = os.path.join(scratch_dir, "silver")
    Inputs(spark, data_dir("sf0.001")).silver().write.partitionBy("event_date").parquet(path)
    return Inputs(spark, data_dir("sf0.001"), silver_path=path)


def test_report_filters_reach_the_scan(spark, scratch_dir):
    inp = _stored_silver(spark, scratch_dir)
    plan = _plan(rp.fraud_rate_by_category(inp.silver(), inp.merchants(), "2026-03-31", 30))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line and "silver" in line]
    assert scan, plan
    assert "PartitionFilters: [isnotnull(event_date" in scan[0]
    assert "event_date" in scan[0] and "PushedFilters: [IsNotNull(event_ts), GreaterThanOrEqual(event_ts" in scan[0]
    assert "ReadSchema: struct<event_ts:timestamp,merchant_id:string,is_fraud:boolean>" in scan[0]


def test_features_and_reports_stay_in_the_jvm(spark, scratch_dir):
    inp = _stored_silver(spark, scratch_dir)
    silver = inp.silver()
    for df in (ft.feature_table(silver), ft.feature_table(silver, point_in_time=True),
               rp.merchant_daily_volume(silver), rp.hourly_distribution(silver, "2026-03-31")):
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES), plan
    report = rp.merchant_daily_volume(silver)
    report.collect()
    final = _plan(report)  # the adaptive plan after execution shows the codegen stages
    assert "isFinalPlan=true" in final and "*(" in final


def test_full_rows_are_shuffled_once_by_customer_and_bucket(spark, scratch_dir):
    inp = _stored_silver(spark, scratch_dir)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = _plan(ft.feature_table(inp.silver())).split("\n")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # an exchange fed by an aggregate or a window moves one row per group, not the rows
    row_exchanges = [line for i, line in enumerate(lines)
                     if "Exchange hashpartitioning" in line
                     and not any(k in below for below in lines[i + 1:i + 4]
                                 for k in ("Aggregate", "Window"))]
    assert len(row_exchanges) == 1, row_exchanges
    assert "customer_id" in row_exchanges[0] and "_b" in row_exchanges[0]


def test_features_survive_repartitioning(spark):
    silver = Inputs(spark, data_dir("sf0.001")).silver(materialize=True)
    a = sorted(ft.feature_table(silver).collect())
    b = sorted(ft.feature_table(silver.repartition(7, "txn_id")).collect())
    assert a == b


def test_point_in_time_features_ignore_appended_future_rows(spark):
    silver = Inputs(spark, data_dir("sf0.001")).silver(materialize=True)
    last = silver.agg(F.max("event_ts")).first()[0]
    future = (silver.limit(50)
              .withColumn("txn_id", F.concat(F.lit("FUT-"), F.col("txn_id")))
              .withColumn("event_ts", F.lit(last + dt.timedelta(days=1)).cast("timestamp"))
              .withColumn("is_fraud", F.lit(True)))
    before = {r.txn_id: r for r in ft.point_in_time_features(silver).collect()}
    after = {r.txn_id: r for r in ft.point_in_time_features(silver.unionByName(future)).collect()
             if not r.txn_id.startswith("FUT-")}
    assert before == after


def test_deduplication_limits_each_map_task_before_the_shuffle(spark):
    inp = Inputs(spark, data_dir("sf0.001"))
    lines = _plan(inp.silver()).split("\n")
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(txn_id" in line)
    assert any("WindowGroupLimit" in line for line in lines[exchange - 3:exchange])  # final limit
    assert "WindowGroupLimit" in lines[exchange + 1]  # partial limit inside each map task


def test_nightly_flow_writes_every_layer(spark, scratch_dir):
    from fraudlake.plans.nightly import run_nightly
    folder = data_dir("sf0.001")
    counts = run_nightly(spark, folder, "2026-03-31", root=os.path.join(scratch_dir, "lake"))
    silver = Inputs(spark, folder).silver().count()
    assert counts["silver"] == silver == counts["feature_rows"]
    assert counts["bronze"] == Inputs(spark, folder).raw_history().count()
    assert counts["bronze"] >= counts["silver"] + counts["quarantine"]  # extra copies dropped
    assert counts["daily_rows"] == 30 and counts["report:hourly_fraud_distribution"] > 0


def test_stored_silver_is_read_by_column(spark):
    silver = Inputs(spark, data_dir("sf0.001")).silver(materialize=True)
    assert "ReadSchema: struct<merchant_id:string,is_fraud:boolean>" in _plan(ft.merchant_label_rate(silver))
    assert "ReadSchema: struct<txn_id:string,merchant_id:string>" in _plan(ft.merchant_fraud_rate(silver))
