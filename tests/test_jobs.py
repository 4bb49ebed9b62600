"""Jobs without a reference statement, checked against brute-force versions,
exact round trips or stated error bounds."""

from __future__ import annotations

import glob
import json
import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, data_dir, duck, spark_rows
from fraudlake.operators.features import customer_window_stats
from fraudlake.plans import jobs
from fraudlake.plans.inputs import Inputs
from fraudlake.session import lake_root

SCALE = "sf0.001"


@pytest.fixture(scope="module")
def folder():
    return data_dir(SCALE)


def test_export_is_time_ordered_json_with_explicit_nulls(spark, folder):
    back = jobs.export_history_jsonl(spark, folder)
    path = f"{lake_root(spark, folder)}/export/history_jsonl"
    lines = []
    for part in sorted(glob.glob(os.path.join(path.replace("file:", ""), "part-*"))):
        with open(part) as fh:
            lines += [json.loads(line) for line in fh]
    assert len(lines) == back.count() == Inputs(spark, folder).silver().count()
    keys = [(d["event_time_ms"], d["txn_id"]) for d in lines]
    assert keys == sorted(keys)
    assert all(len(d) == 17 for d in lines)
    assert any(d["terminal_id"] is None for d in lines)


def _exact(folder, sql):
    return duck(folder).execute(sql).fetchall()


def test_approximate_distinct_counts_within_bounds(spark, folder):
    from fraudlake.operators.quality import SILVER_CTE
    exact = dict(((m, d), n) for m, d, n in _exact(folder, SILVER_CTE + """
        SELECT merchant_id, date_trunc('month', event_ts)::DATE, count(DISTINCT customer_id)
        FROM silver GROUP BY 1, 2"""))
    for r in jobs.approx_customers_per_merchant(spark, folder).collect():
        n = exact[(r.merchant_id, r.month)]
        assert abs(r.approx_customers - n) <= max(math.ceil(0.15 * n), 1 if n <= 50 else 0)
    cards = dict((d, (c, v)) for d, c, v in _exact(folder, SILVER_CTE + """
        SELECT event_date, count(DISTINCT card_hash), count(DISTINCT device_id) FROM silver
        GROUP BY 1"""))
    for r in jobs.approx_daily_distinct_cards(spark, folder).collect():
        c, v = cards[r.event_date]
        assert abs(r.approx_cards - c) <= 0.15 * c and abs(r.approx_devices - v) <= 0.15 * v


def test_amount_quantiles_are_ranked_values(spark, folder):
    from fraudlake.operators.quality import SILVER_CTE
    amounts = {}
    for mcc, a in _exact(folder, SILVER_CTE + "SELECT mcc, amount FROM silver"):
        amounts.setdefault(mcc, []).append(a)
    for r in jobs.amount_quantiles_by_mcc(spark, folder).collect():
        vals = sorted(amounts[r.mcc])
        n = len(vals)
        assert r.transactions == n
        for qv, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            target = math.ceil(qv * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_binned_pr_area_is_close_to_exact(spark, folder):
    exact = jobs.auc_pr(spark, folder).first()
    binned = jobs.auc_pr_binned(spark, folder).first()
    assert (binned.rows, binned.frauds) == (exact.rows, exact.frauds)
    assert abs(binned.auc_pr_binned - exact.auc_pr) <= 0.02


def test_sampling_jobs_are_consistent(spark, folder):
    kept = jobs.undersample_majority(spark, folder)
    bal = jobs.rebalance_classes(spark, folder)
    assert kept.filter(F.col("is_fraud")).count() == 0
    assert bal.subtract(kept).filter(~F.col("is_fraud")).count() == 0
    weights = jobs.class_weights(spark, folder).groupBy("is_fraud").agg(F.sum("weight").alias("w"))
    n = jobs.class_weights(spark, folder).count()
    assert all(abs(r.w - n / 2) < 1e-6 * n for r in weights.collect())
    split = jobs.stratified_holdout(spark, folder)
    assert split.count() == split.select("txn_id").distinct().count() == n


def test_model_jobs_meet_their_bars(spark):
    sf = data_dir("sf0.01")
    summary = jobs.train_fraud_model(spark, sf).first()
    prevalence = summary.test_frauds / summary.test_rows
    assert summary.auc_roc >= 0.85 and summary.auc_pr >= 10 * prevalence
    scored = jobs.score_transactions(spark, sf)
    labels = Inputs(spark, sf).silver().select("txn_id", "is_fraud")
    means = {r.is_fraud: r.p for r in scored.join(labels, "txn_id")
             .groupBy("is_fraud").agg(F.avg("probability").alias("p")).collect()}
    assert means[True] > means[False]
    trip = jobs.model_roundtrip(spark, sf)
    assert trip.filter(F.col("probability") != F.col("probability_loaded")).count() == 0
    assert trip.count() == Inputs(spark, sf).silver().count()


def test_duckdb_is_available():
    assert duckdb.sql("SELECT 1").fetchall() == [(1,)]


def test_results_do_not_depend_on_the_session_time_zone(spark, folder):
    names = [jobs.hourly_fraud_distribution, jobs.daily_fraud_trend, jobs.build_model_daily]
    utc = [sorted(map(tuple, job(spark, folder).collect())) for job in names]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        other = [sorted(map(tuple, job(spark, folder).collect())) for job in names]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc


def test_nightly_figures_come_from_the_stored_reports_and_repeat(spark):
    folder = data_dir("sf0.001")
    first = sorted(jobs.nightly_run(spark, folder).collect(), key=str)
    silver = jobs.build_silver(spark, folder)
    assert spark.table("silver.transactions").count() == silver.count()
    assert spark.table("silver.merchants").count() == jobs.build_merchant_dimension(spark, folder).count()
    for number, job, item, measure in [(1, jobs.fraud_rate_by_category, "mcc", "fraud_rate_pct"),
                                       (3, jobs.hourly_fraud_distribution, "hour", "fraudulent"),
                                       (5, jobs.daily_detection_metrics, "day", "recall_pct")]:
        want = {(str(r[item]), r[measure] if r[measure] is None else float(r[measure])) for r in job(spark, folder).collect()}
        assert {(r.item, r.measure) for r in first if r.report == number} == want
    jobs.nightly_run(spark, data_dir("odd")).count()  # the names now show another folder's tables
    assert spark.table("silver.transactions").count() != silver.count()
    assert sorted(jobs.nightly_run(spark, folder).collect(), key=str) == first
    assert spark.table("silver.transactions").count() == silver.count()
    for layer in ("bronze", "silver", "gold"):
        spark.sql(f"DROP DATABASE {layer} CASCADE")
