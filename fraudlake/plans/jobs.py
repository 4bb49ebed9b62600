"""End-to-end jobs: each reads a folder of input tables and returns a DataFrame.

Every job takes ``(spark, folder)``.  Jobs that maintain a table (Bronze,
Silver, Gold) write it under the lake root of the session (see
``fraudlake.session.lake_root``) and return what was written, read back.
Parameters default to the values the fraud team runs with: the history ends
on 2026-03-31, alerts start at probability 0.55, reports look back a year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlake.operators import alerts as al
from fraudlake.operators import quality as q
from fraudlake.operators import reports as rp
from fraudlake.plans.inputs import Inputs
from fraudlake.schema import BRONZE_COLUMNS, BRONZE_SCHEMA
from fraudlake.session import lake_root
from fraudlake.sources.scores import latest_scores
from fraudlake.sources.tables import read_table, stored, table_path, write_table

AS_OF = "2026-03-31"
ALERT_THRESHOLD = 0.55
BRONZE_READERS = 5


def _inputs(spark: SparkSession, folder: str) -> Inputs:
    return Inputs(spark, folder)


def _lake(spark: SparkSession, folder: str) -> str:
    return lake_root(spark, folder)


# ------------------------------------------------------------------ ingestion and quality
def ingest_history_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Type the raw history into Bronze, partitioned by event date; rerun overwrites."""
    path = table_path(_lake(spark, folder), "bronze", "transactions")
    write_table(_inputs(spark, folder).bronze(), path, ["event_date"])
    return read_table(spark, path).select(*BRONZE_COLUMNS)


def build_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, validate and deduplicate Bronze into Silver; rejected rows go to quarantine."""
    root = _lake(spark, folder)
    silver, rejected = q.build_silver(_inputs(spark, folder).bronze())
    write_table(rejected, table_path(root, "silver", "quarantine"))
    path = table_path(root, "silver", "transactions")
    write_table(silver, path, ["event_date"])
    return read_table(spark, path).select(*BRONZE_COLUMNS)


def silver_quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected Bronze rows per event date and reason, for data-quality monitoring."""
    return q.quarantine_summary(_inputs(spark, folder).bronze())


def duplicate_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Ids delivered more than once, telling exact redeliveries from conflicting re-sends."""
    return q.duplicate_delivery_audit(_inputs(spark, folder).raw_history())


def apply_channel_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Remote channels lose their terminal and card-present flag."""
    return (q.apply_channel_rules(_inputs(spark, folder).silver())
            .select("txn_id", "channel", "terminal_id", "card_present"))


def build_merchant_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the Silver merchant table from Silver transactions and overwrite it."""
    path = table_path(_lake(spark, folder), "silver", "merchants")
    write_table(q.merchant_dimension(_inputs(spark, folder).silver()), path)
    return read_table(spark, path)


# ------------------------------------------------------------------ scores and alerts
def latest_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """One current score per transaction from the model's score log."""
    return latest_scores(_inputs(spark, folder).scores())


def _alerts(spark: SparkSession, folder: str, keep_label: bool = False) -> DataFrame:
    return al.raise_alerts(_inputs(spark, folder).scored_silver(), ALERT_THRESHOLD, keep_label)


def build_gold_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Raise tiered alerts and overwrite the Gold alert table."""
    path = table_path(_lake(spark, folder), "gold", "alerts")
    write_table(_alerts(spark, folder), path)
    return read_table(spark, path)


def repeat_customer_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Every Silver row, flagged when its customer has at least three alerts."""
    scored = _inputs(spark, folder).scored_silver()
    return al.repeat_customer_flags(scored, al.raise_alerts(scored, ALERT_THRESHOLD))


def build_model_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily TP/FP/FN of the alert threshold over 30 days; overwrites the Gold table."""
    daily = al.daily_confusion(spark, _inputs(spark, folder).scored_silver(), AS_OF, 30,
                               ALERT_THRESHOLD)
    path = table_path(_lake(spark, folder), "gold", "model_daily")
    write_table(daily, path)
    return read_table(spark, path)


def daily_detection_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Report 5: daily counts with recall and precision in percent, newest first."""
    daily = al.daily_confusion(spark, _inputs(spark, folder).scored_silver(), AS_OF, 30,
                               ALERT_THRESHOLD)
    return al.detection_metrics(daily)


def repeat_alert_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Report 4: customers with at least three alerts in the last seven days."""
    return al.repeat_alert_customers(_alerts(spark, folder), AS_OF, 7, 3)


def alert_tier_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily alert volume and distinct customers per risk tier."""
    return al.alert_tier_daily(_alerts(spark, folder))


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and recall at thresholds 0.05 to 0.95, to choose the alert threshold."""
    return al.threshold_sweep(_inputs(spark, folder).scored_silver())


def customer_alert_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per alerted customer: alerts by tier, first and last alert, confirmed frauds."""
    return al.customer_alert_history(_alerts(spark, folder, keep_label=True))


def score_coverage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per event date: Silver rows, scored rows and rows scored more than once."""
    inp = _inputs(spark, folder)
    return al.score_coverage(inp.silver(), inp.scores())


# ------------------------------------------------------------------ reports
def fraud_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Report 1: fraud rate per merchant category over the last year."""
    inp = _inputs(spark, folder)
    return rp.fraud_rate_by_category(inp.silver(), inp.merchants(), AS_OF, 365)


def top_fraud_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """Report 2: the ten merchants with the largest fraudulent amount."""
    inp = _inputs(spark, folder)
    return rp.top_fraud_merchants(inp.silver(), inp.merchants(), 10)


def hourly_fraud_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Report 3: legitimate and fraudulent counts per UTC hour over the last year."""
    return rp.hourly_distribution(_inputs(spark, folder).silver(), AS_OF, 365)


def channel_fraud_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud counts, amounts and rates per channel and card-present flag."""
    return rp.channel_fraud_breakdown(_inputs(spark, folder).silver())


def new_device_fraud_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud rates of never-seen against known devices per channel and month."""
    return rp.new_device_fraud_lift(_inputs(spark, folder).silver())


def common_point_of_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Merchants where cards were used shortly before their first fraud."""
    return rp.common_point_of_purchase(_inputs(spark, folder).silver())


def daily_fraud_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily volume, spend, distinct customers, frauds and fraud amount."""
    return rp.daily_fraud_trend(_inputs(spark, folder).silver())


def merchant_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Per merchant and day: transactions, spend, frauds and distinct customers."""
    return rp.merchant_daily_volume(_inputs(spark, folder).silver())


def unknown_merchant_txns(spark: SparkSession, folder: str) -> DataFrame:
    """Merchants seen in transactions but missing from the merchant master."""
    inp = _inputs(spark, folder)
    return rp.unknown_merchant_txns(inp.silver(), inp.merchants())


def merchant_mcc_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Merchants listed under several categories, with their transaction counts."""
    inp = _inputs(spark, folder)
    return rp.merchant_mcc_conflicts(inp.silver(), inp.merchants())


def txn_mcc_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions whose category matches none of their merchant's listed categories."""
    inp = _inputs(spark, folder)
    return rp.txn_mcc_mismatch(inp.silver(), inp.merchants())


def approx_customers_per_merchant(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct customers per merchant and month."""
    return rp.approx_customers_per_merchant(_inputs(spark, folder).silver())


def amount_quantiles_by_mcc(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile amounts per category."""
    return rp.amount_quantiles_by_mcc(_inputs(spark, folder).silver())


def approx_daily_distinct_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct cards and devices per day."""
    return rp.approx_daily_distinct_cards(_inputs(spark, folder).silver())


def class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per fraud label and their share."""
    from fraudlake.operators.sampling import class_counts as counts
    return counts(_inputs(spark, folder).silver())


def inject_fraud_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Stand-in labels: a hashed 0.4% of rows rewritten with one of three fraud patterns."""
    from fraudlake.operators.sampling import inject_fraud_patterns as inject
    return inject(_inputs(spark, folder).silver(), rate=0.004)


def card_testing_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Cards used at three or more merchants within ten minutes, with the burst's amounts."""
    from fraudlake.operators.bursts import card_testing_bursts as bursts
    return bursts(_inputs(spark, folder).silver())


# ------------------------------------------------------------------ features
def _history(spark: SparkSession, folder: str):
    from fraudlake.operators.features import customer_history, with_movement
    silver = _inputs(spark, folder).silver()
    return silver, with_movement(customer_history(silver, carry=("is_fraud",)))


def previous_event(spark: SparkSession, folder: str) -> DataFrame:
    """Each transaction's previous position of the same customer and the hours since."""
    from fraudlake.operators.features import previous_event as op
    return op(_inputs(spark, folder).silver())


def geo_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Kilometres from the customer's previous transaction."""
    from fraudlake.operators.features import geo_distance as op
    return op(_inputs(spark, folder).silver())


def geo_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Implied km/h from the customer's previous transaction."""
    from fraudlake.operators.features import geo_speed as op
    return op(_inputs(spark, folder).silver())


def trailing_count_5m(spark: SparkSession, folder: str) -> DataFrame:
    """The customer's transactions in the five minutes up to each one."""
    from fraudlake.operators.features import trailing_count
    return trailing_count(_inputs(spark, folder).silver())


def trailing_sum_60m(spark: SparkSession, folder: str) -> DataFrame:
    """The customer's spend in the sixty minutes up to each transaction."""
    from fraudlake.operators.features import trailing_sum
    return trailing_sum(_inputs(spark, folder).silver())


def amount_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Each amount standardised against the customer's whole history."""
    from fraudlake.operators.features import amount_zscore as op
    return op(_inputs(spark, folder).silver())


def merchant_fraud_rate(spark: SparkSession, folder: str) -> DataFrame:
    """The merchant's share of fraud labels, on each of its transactions."""
    from fraudlake.operators.features import merchant_fraud_rate as op
    return op(_inputs(spark, folder).silver(materialize=True))


def point_in_time_features(spark: SparkSession, folder: str) -> DataFrame:
    """Leak-free z-score and merchant fraud rate from strictly earlier rows."""
    from fraudlake.operators.features import point_in_time_features as pit
    return pit(_inputs(spark, folder).silver(materialize=True))


def _features(spark: SparkSession, folder: str) -> DataFrame:
    from fraudlake.operators.features import feature_table
    return feature_table(_inputs(spark, folder).silver(materialize=True))


def build_gold_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the Gold feature table and overwrite it."""
    path = table_path(_lake(spark, folder), "gold", "features")
    write_table(_features(spark, folder), path)
    return read_table(spark, path)


def customer_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per-customer profile for live scoring; overwrites the Gold profile table."""
    from fraudlake.operators.features import customer_profiles as profiles
    path = table_path(_lake(spark, folder), "gold", "customer_profiles")
    write_table(profiles(_inputs(spark, folder).silver()), path)
    return read_table(spark, path)


def customer_window_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer and 5-minute window sliding by a minute: count, sum, mean, spread."""
    from fraudlake.operators.features import customer_window_stats as stats
    return stats(_inputs(spark, folder).silver())


def burst_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with three or more transactions within five minutes."""
    from fraudlake.operators.features import burst_customers as bursts
    _, hist = _history(spark, folder)
    return bursts(hist, 3)


def feature_drift_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily means of the Gold features, to watch for drift."""
    from fraudlake.operators.features import feature_drift_daily as drift
    return drift(_features(spark, folder))


def impossible_travel(spark: SparkSession, folder: str) -> DataFrame:
    """Report 6: transactions implying more than 900 km/h, fastest first."""
    from fraudlake.operators.features import customer_history, impossible_travel as travel, with_movement
    moves = with_movement(customer_history(_inputs(spark, folder).silver(materialize=True)))
    return travel(moves.withColumns({c: F.round(c, 2) for c in ("geo_distance_km", "geo_speed_kmh")}), 900.0)


# ------------------------------------------------------------------ message feed
def _schema_json(inp: Inputs) -> str:
    from fraudlake.sources.messages import TXN_SCHEMA_ID, registered_schema
    return registered_schema(inp.avro_schemas(), TXN_SCHEMA_ID)


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The decodable feed messages as typed transactions with partition and offset."""
    from fraudlake.sources.messages import decode_events
    inp = _inputs(spark, folder)
    return decode_events(inp.messages(), _schema_json(inp))


def message_decode_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Undecodable feed messages with the first failing reason."""
    from fraudlake.sources.messages import decode_rejects
    inp = _inputs(spark, folder)
    return decode_rejects(inp.messages(), _schema_json(inp))


def late_arrival_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition and append hour: messages, late ones and the largest delay."""
    from fraudlake.sources.messages import late_arrivals
    inp = _inputs(spark, folder)
    return late_arrivals(inp.messages(), _schema_json(inp))


def publish_events(spark: SparkSession, folder: str) -> DataFrame:
    """Encode Silver as framed Avro messages and publish them to a six-partition topic folder."""
    from fraudlake.sources.messages import encode_events, publish_events as publish
    inp = _inputs(spark, folder)
    target = f"{_lake(spark, folder)}/topics/card-txn-raw"
    publish(encode_events(inp.silver(), _schema_json(inp)), target)
    return read_table(spark, target).select("txn_id", "key", "value", "partition")


def merge_silver_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the decoded feed into a Silver table built from the history, twice.

    The second merge of the same batch finds nothing to change.
    """
    from fraudlake.sources.messages import bronze_from_events, decode_events
    inp = _inputs(spark, folder)
    root = f"{_lake(spark, folder)}/merge"
    silver_path = table_path(root, "silver", "transactions")
    q.finish_merge(spark, silver_path)
    write_table(inp.silver(), silver_path, ["event_date"])
    batch = bronze_from_events(decode_events(inp.messages(), _schema_json(inp)))
    quarantine = table_path(root, "silver", "quarantine_increment")
    q.merge_increment(spark, silver_path, batch, quarantine)
    q.merge_increment(spark, silver_path, batch, quarantine)
    return read_table(spark, silver_path).select(*BRONZE_COLUMNS)


def close_day(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed into Silver and bring three reports up to date from stored daily counts."""
    from fraudlake.operators import daily_counts as dc
    from fraudlake.sources.messages import bronze_from_events, decode_events
    inp, as_of = _inputs(spark, folder), "2026-04-02"
    root = f"{_lake(spark, folder)}/close_day"
    silver_path, counts_path = table_path(root, "silver", "transactions"), table_path(root, "gold", "daily_counts")
    q.finish_merge(spark, silver_path)
    write_table(inp.silver(), silver_path, ["event_date"])
    write_table(dc.count_days(read_table(spark, silver_path), inp.scores(), ALERT_THRESHOLD), counts_path, ["event_date"])
    batch = bronze_from_events(decode_events(inp.messages(), _schema_json(inp)))
    dc.close_days(spark, silver_path, counts_path, batch, inp.scores(), ALERT_THRESHOLD,
                  table_path(root, "silver", "quarantine_increment"))
    reports = dc.reports(spark, read_table(spark, counts_path), inp.merchants(), as_of)
    for name, report in reports.items():
        write_table(report, f"{root}/reports/{name}")
    return dc.report_counts({name: read_table(spark, f"{root}/reports/{name}") for name in reports})


def export_history_jsonl(spark: SparkSession, folder: str) -> DataFrame:
    """Export Silver as time-ordered JSON Lines and return the export read back."""
    from fraudlake.sources.history import export_jsonl, read_jsonl_history
    path = f"{_lake(spark, folder)}/export/history_jsonl"
    export_jsonl(_inputs(spark, folder).silver(), path)
    return read_jsonl_history(spark, path)


# ------------------------------------------------------------------ streaming
def _staged_feed(spark: SparkSession, folder: str, messages: DataFrame | None = None,
                 max_per_file: int = 2000, readers: int | None = None) -> tuple[str, str, str]:
    """The feed (or ``messages``) as a file-stream source: (feed folder, schema, root of its outputs).

    With ``readers`` the feed folder has a source for each of them (see ``stage_feed``).

    A feed is staged once, and again when its messages have changed; what is
    streamed from it then starts anew.  Each staging run writes into its own folder
    and marks it done at the end, so a run that fails half way is never read.
    """
    import uuid

    from fraudlake.session import checkpoint_dir
    from fraudlake.sources.messages import stage_feed
    from fraudlake.sources.tables import list_names, touch
    inp = _inputs(spark, folder)
    messages = inp.messages() if messages is None else messages
    n, content = messages.agg(
        F.count("*"), F.bit_xor(F.xxhash64("partition", "offset", "timestamp", "value"))).first()
    root = f"{_lake(spark, folder)}/stream/{n}-{(content or 0) & (2**64 - 1):016x}"
    base = f"{root}/feed" if readers is None else f"{root}/feed_for_{readers}"
    done = list_names(spark, base, "_DONE-")
    if done:
        return f"{base}/run-{done[0][len('_DONE-'):]}", _schema_json(inp), root
    run = uuid.uuid4().hex[:12]
    checkpoint_dir(spark)
    stage_feed(messages, f"{base}/run-{run}", max_per_file, readers)
    touch(spark, f"{base}/_DONE-{run}")
    return f"{base}/run-{run}", _schema_json(inp), root


def stream_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed into Bronze (and its quarantine) until all messages are in.

    Small micro-batches leave most cores idle, so several readers work side by side, each
    on its own share of the feed.  Each appends to its own ``reader=<n>`` part of Bronze and
    goes on from its own checkpoint after a stop.
    """
    from functools import reduce

    from fraudlake.sources.tables import list_names
    from fraudlake.streaming.ingest import read_event_stream, start_bronze_ingestion
    feed, schema, root = _staged_feed(spark, folder, readers=BRONZE_READERS)
    readers = list_names(spark, feed, "reader=")
    queries = [query for reader in readers for query in start_bronze_ingestion(
        read_event_stream(spark, f"{feed}/{reader}", 2000), schema, f"{root}/bronze/{reader}",
        f"{root}/quarantine/{reader}", f"{root}/_checkpoints/bronze/{reader}")]
    for query in queries:
        query.awaitTermination()
    # each part lists its finished files, so what a stopped task left behind is not read
    parts = [spark.read.schema(BRONZE_SCHEMA).parquet(f"{root}/bronze/{reader}") for reader in readers]
    return reduce(DataFrame.unionByName, parts, spark.createDataFrame([], BRONZE_SCHEMA)).select(*BRONZE_COLUMNS)


def live_ingestion(spark: SparkSession, folder: str) -> DataFrame:
    """Read the feed once into Bronze, Silver, the quarantines and the spending windows; returns Silver."""
    from fraudlake.streaming import live
    from fraudlake.streaming.ingest import read_event_stream
    feed, schema, root = _staged_feed(spark, folder)
    root = f"{root}/live"
    live.start_from_history(spark, _inputs(spark, folder).bronze(), root)
    live.start_live_ingestion(read_event_stream(spark, feed, 2000), schema, root).awaitTermination()
    live.merge_rest(spark, root)
    return read_table(spark, live.silver_path(root)).select(*BRONZE_COLUMNS)


def _window_monitor(spark: SparkSession, folder: str) -> DataFrame:
    from fraudlake.streaming.ingest import (
        decoded_stream, latest_window_versions, read_event_stream, start_window_monitor,
        window_stats_stream)
    feed, schema, root = _staged_feed(spark, folder)
    events = decoded_stream(read_event_stream(spark, feed, 2000), schema).filter(
        F.col("reason").isNull())
    out = f"{root}/window_monitor"
    query = start_window_monitor(window_stats_stream(events), sink="table", path=out,
                                 checkpoint=f"{root}/_checkpoints/window_monitor")
    query.awaitTermination()
    return latest_window_versions(read_table(spark, out))


def stream_window_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Final version of each customer window emitted by the streaming monitor."""
    return _window_monitor(spark, folder)


def enrich_stream_with_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Each streamed event with its customer's spending in the window that ends after it.

    Windows come out when later events have moved the watermark past them.  At the end
    of the feed there are none, so a heartbeat an hour after the last message follows.
    """
    from fraudlake.sources.tables import path_exists
    from fraudlake.streaming.ingest import decoded_stream, read_event_stream, start_enrichment
    feed, schema, root = _staged_feed(spark, folder)
    heartbeats, out = f"{root}/heartbeats", f"{root}/enriched"
    beat = "customer_id string, event_ts timestamp"
    if not path_exists(spark, heartbeats):
        spark.createDataFrame([], beat).write.parquet(heartbeats)
    events = decoded_stream(read_event_stream(spark, feed, 2000), schema).filter(F.col("reason").isNull())
    beats = spark.readStream.schema(beat).parquet(heartbeats)
    events = events.unionByName(beats, allowMissingColumns=True)

    def process() -> None:
        start_enrichment(events, out, f"{root}/_checkpoints/enriched").awaitTermination()

    process()
    # of a customer of its own: Spark drops rows that cannot be joined before it sets the watermark
    last = read_table(spark, feed).agg(F.lit("").alias("customer_id"),
                                       (F.max("timestamp") + F.expr("INTERVAL 1 HOUR")).alias("event_ts"))
    last.write.mode("append").parquet(heartbeats)
    process()
    return read_table(spark, out).filter(F.col("txn_id").isNotNull())


def stream_dedup_events(spark: SparkSession, folder: str) -> DataFrame:
    """The streamed events without producer retries, within the watermark."""
    from fraudlake.streaming.ingest import decoded_stream, read_event_stream, start_dedup
    feed, schema, root = _staged_feed(spark, folder)
    events = decoded_stream(read_event_stream(spark, feed, 2000), schema).filter(
        F.col("reason").isNull())
    out = f"{root}/deduplicated"
    start_dedup(events, out, f"{root}/_checkpoints/deduplicated").awaitTermination()
    from fraudlake.schema import TXN_COLUMNS
    return read_table(spark, out).select(*TXN_COLUMNS)


def replay_history(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the history as messages, ingest them as a stream and rebuild Silver from that.

    Messages are replayed in event order, in larger micro-batches than the live feed.
    The window monitor runs on the same messages.  A replay that was stopped goes on
    from its checkpoints.
    """
    from fraudlake.sources.messages import encode_events, published_messages
    from fraudlake.sources.messages import publish_events as publish
    from fraudlake.streaming.ingest import (
        decoded_stream, read_event_stream, start_bronze_ingestion, start_window_monitor, window_stats_stream)
    inp = _inputs(spark, folder)
    topic = f"{_lake(spark, folder)}/replay/topic"
    publish(encode_events(inp.silver(), _schema_json(inp)), topic)
    feed, schema, root = _staged_feed(spark, folder, published_messages(read_table(spark, topic)), 5_000)
    root = f"{root}/replay"
    messages = read_event_stream(spark, feed, 50_000, files_per_trigger=10)
    queries = start_bronze_ingestion(messages, schema, f"{root}/bronze",
                                     f"{root}/quarantine", f"{root}/_checkpoints")
    events = decoded_stream(messages, schema).filter(F.col("reason").isNull())
    queries.append(start_window_monitor(window_stats_stream(events), sink="table", name="replay_monitor",
                                        path=f"{root}/window_monitor",
                                        checkpoint=f"{root}/_checkpoints/window_monitor"))
    for query in queries:
        query.awaitTermination()
    silver, _ = q.build_silver(read_table(spark, f"{root}/bronze"))
    write_table(silver, f"{root}/silver", ["event_date"])
    return read_table(spark, f"{root}/silver").select(*BRONZE_COLUMNS)


# ------------------------------------------------------------------ sampling and model
def _labelled(spark: SparkSession, folder: str) -> DataFrame:
    from fraudlake.operators.sampling import labelled
    return labelled(_inputs(spark, folder).silver()).select("txn_id", "is_fraud")


def undersample_majority(spark: SparkSession, folder: str) -> DataFrame:
    """Legitimate rows kept with probability 9 x frauds / legitimate."""
    from fraudlake.operators.sampling import undersample_majority as undersample
    return undersample(_labelled(spark, folder), 9.0, 42).select("txn_id", "is_fraud")


def rebalance_classes(spark: SparkSession, folder: str) -> DataFrame:
    """All frauds plus the undersampled legitimate rows."""
    from fraudlake.operators.sampling import rebalance
    return rebalance(_labelled(spark, folder), 9.0, 42).select("txn_id", "is_fraud")


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Per-row class weight N / (2 x rows of its class)."""
    from fraudlake.operators.sampling import class_weights as weights
    return weights(_labelled(spark, folder)).select("txn_id", "is_fraud", "weight")


def stratified_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """A stable 20% test / 80% train split per class."""
    from fraudlake.operators.sampling import stratified_holdout as holdout
    return holdout(_labelled(spark, folder), 0.2, 42).select("txn_id", "is_fraud", "split")


def _model_path(spark: SparkSession, folder: str) -> str:
    return f"{_lake(spark, folder)}/models/fraud_gbt"


def _train(spark: SparkSession, folder: str):
    """Train and save the classifier; returns the result, with Silver and its history features for further use."""
    from fraudlake.operators.features import history_features, with_merchant_rate
    from fraudlake.operators.model import save_model, train_model
    silver = _inputs(spark, folder).silver(materialize=True)
    history = stored(history_features(silver))
    # fitting and evaluation read the features several times
    feats = stored(with_merchant_rate(history, silver, point_in_time=True, with_label=True))
    result, _ = train_model(feats)
    save_model(result.model, _model_path(spark, folder))
    return result, silver, history


def train_fraud_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train, evaluate on the held-out part and save the classifier; one summary row."""
    r, _, _ = _train(spark, folder)
    return spark.createDataFrame(
        [(r.train_rows, r.test_rows, r.test_frauds, r.auc_pr, r.auc_roc)],
        "train_rows bigint, test_rows bigint, test_frauds bigint, auc_pr double, auc_roc double")


def _saved_model(spark: SparkSession, folder: str):
    from fraudlake.operators.model import load_model
    from fraudlake.sources.tables import path_exists
    path = _model_path(spark, folder)
    if not path_exists(spark, f"{path}/metadata"):
        _train(spark, folder)
    return load_model(path)


def _saved_model_and_features(spark: SparkSession, folder: str):
    """The saved classifier and the Gold features; a classifier trained for it shares its pass over the history."""
    from fraudlake.operators.features import with_merchant_rate
    from fraudlake.operators.model import load_model
    from fraudlake.sources.tables import path_exists
    path = _model_path(spark, folder)
    if path_exists(spark, f"{path}/metadata"):
        return load_model(path), _features(spark, folder)
    _, silver, history = _train(spark, folder)
    return load_model(path), with_merchant_rate(history, silver)


def score_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Score the Gold features with the saved classifier."""
    from fraudlake.operators.model import score
    return score(*_saved_model_and_features(spark, folder)).select("txn_id", "probability", "prediction")


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Save the model, load it back and score the Gold features with both copies.

    The feature vector is assembled once; both fitted tree ensembles read it in
    the same pass, so the two probabilities are compared without a join.
    """
    from pyspark.ml.functions import vector_to_array
    from fraudlake.operators.features import with_merchant_rate
    from fraudlake.operators.model import fill_features, load_model, save_model
    result, silver, history = _train(spark, folder)
    model = result.model
    copy_path = f"{_lake(spark, folder)}/models/fraud_gbt_roundtrip"
    save_model(model, copy_path)
    loaded = load_model(copy_path)
    vectors = model.stages[0].transform(fill_features(with_merchant_rate(history, silver)))
    first = (model.stages[-1].transform(vectors)
             .select("txn_id", "features", vector_to_array("probability")[1].alias("p1")))
    second = loaded.stages[-1].transform(first)
    return second.select("txn_id", F.col("p1").alias("probability"),
                         vector_to_array("probability")[1].alias("probability_loaded"))


def _scored_labelled(spark: SparkSession, folder: str) -> DataFrame:
    return (_inputs(spark, folder).scored_silver()
            .filter(F.col("is_fraud").isNotNull() & F.col("probability").isNotNull()))


def auc_pr(spark: SparkSession, folder: str) -> DataFrame:
    """Exact area under the precision-recall curve of the current scores."""
    from fraudlake.operators.evaluation import auc_pr as area
    return area(_scored_labelled(spark, folder))


def auc_roc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact area under the ROC curve of the current scores."""
    from fraudlake.operators.evaluation import auc_roc as area
    return area(_scored_labelled(spark, folder))


def auc_pr_binned(spark: SparkSession, folder: str) -> DataFrame:
    """Precision-recall area from at most 1,000 score bins."""
    from fraudlake.operators.evaluation import auc_pr_binned as area
    return area(_scored_labelled(spark, folder), 1000)


def compare_model_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The fraud model against its successor on the transactions both have scored."""
    from fraudlake.operators.evaluation import compare_versions
    inp = _inputs(spark, folder)
    return compare_versions(inp.silver(), inp.scores(), ["fraud-gbt-v3", "fraud-gbt-v4"], ALERT_THRESHOLD)


def training_set_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Write the training table of 2026-03-01 from the frauds confirmed by that day."""
    from fraudlake.operators.known_labels import known_by, known_label_features
    from fraudlake.schema import FEATURE_COLUMNS
    day = "2026-03-01"
    inp = _inputs(spark, folder)
    rows = known_label_features(inp.silver().filter(F.col("event_date") < day), inp.confirmations())
    path = table_path(_lake(spark, folder), "gold", "training_set")
    write_table(rows.select("txn_id", "event_ts", *FEATURE_COLUMNS, known_by(day).alias("known_fraud")), path)
    return read_table(spark, path)


def backtest_retraining(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain monthly with the labels known at the time and test on the month after."""
    from fraudlake.operators.known_labels import known_label_features
    from fraudlake.operators.model import backtest
    inp = _inputs(spark, folder)
    features = stored(known_label_features(inp.silver().filter(F.col("event_date") < "2026-04-01"),
                                           inp.confirmations()))
    return spark.createDataFrame(
        backtest(features, ["2026-02-01", "2026-03-01"], f"{_lake(spark, folder)}/models/backtest"),
        "retrain_date date, train_rows bigint, known_frauds bigint, test_rows bigint, "
        "test_frauds bigint, auc_pr double, auc_roc double")


def refresh_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Write Silver, rebuild every Gold table from it and return the counts."""
    from fraudlake.plans.gold import refresh_gold as refresh
    silver = build_silver(spark, folder)
    counts = refresh(spark, silver, _inputs(spark, folder).scores(), _lake(spark, folder),
                     AS_OF, ALERT_THRESHOLD)
    cols = ["feature_rows", "alert_rows", "daily_rows", "impossible_travel_rows", "repeat_customers"]
    return spark.createDataFrame([tuple(counts[c] for c in cols)],
                                 ", ".join(f"{c} bigint" for c in cols))


def nightly_run(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the stored layers, run the six reports on them and return their main figures."""
    from fraudlake.plans.nightly import report_figures, run_nightly
    root = f"{_lake(spark, folder)}/nightly"
    run_nightly(spark, folder, AS_OF, root)
    return report_figures(spark, f"{root}/reports")


def live_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Score the message feed as a stream with the saved model and raise alerts.

    The stream starts with what the Silver history says of every customer, the last
    hour included, and with the merchants' fraud rates.  Producer retries raise no
    second alert.
    """
    from fraudlake.operators.features import merchant_label_rate
    from fraudlake.streaming.ingest import decoded_stream, dedup_stream, read_event_stream
    from fraudlake.streaming.scoring import rocksdb_state, score_stream, starting_state
    model = _saved_model(spark, folder)
    silver = _inputs(spark, folder).silver(materialize=True)
    # stored before the stream starts, so that no micro-batch computes them again
    state, rates = stored(starting_state(silver)), stored(merchant_label_rate(silver))
    feed, schema, root = _staged_feed(spark, folder)
    events = decoded_stream(read_event_stream(spark, feed, 2000), schema).filter(
        F.col("reason").isNull())
    alerts = score_stream(dedup_stream(events), model, state, rates, ALERT_THRESHOLD, "timestamp")
    out = f"{root}/live_alerts"
    with rocksdb_state(spark):
        query = (alerts.writeStream.format("parquet")
                 .option("checkpointLocation", f"{root}/_checkpoints/live_alerts")
                 .trigger(availableNow=True).start(out))
    query.awaitTermination()
    return read_table(spark, out)


def alert_precision_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Per risk tier and week: alerts, confirmed frauds and the confirmed share."""
    return al.alert_precision_by_tier(_alerts(spark, folder, keep_label=True))


def merchant_risk_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Merchants by fraud rate over the last 30 days, with the 30 days before."""
    return rp.merchant_risk_ranking(_inputs(spark, folder).silver(), AS_OF, 30, 50)


def simulate_card_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """What blocking cards after an alert stops and refuses, by tier and length of the block."""
    from fraudlake.operators.card_blocks import simulate_blocks
    scored = _inputs(spark, folder).scored_silver()
    return simulate_blocks(stored(scored.select("txn_id", "card_hash", "event_ts", "amount", "is_fraud", "probability")),
                           [1, 24, 168], ALERT_THRESHOLD)


def explain_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """How much each feature raised or lowered the fraud probability of the saved model's alerts."""
    from fraudlake.operators.explanations import explain_alerts as explain
    return explain(*_saved_model_and_features(spark, folder), ALERT_THRESHOLD)


def calibrate_scores(spark: SparkSession, folder: str) -> DataFrame:
    """March's scores as fraud probabilities learned from the months before, with the expected loss."""
    from fraudlake.operators.calibration import calibrate
    scored = _inputs(spark, folder).scored_silver()
    return calibrate(stored(scored.select("txn_id", "event_date", "amount", "is_fraud", "probability")), "2026-03-01")


def estimate_unreported_frauds(spark: SparkSession, folder: str) -> DataFrame:
    """Per week, the frauds reported so far and those to be expected in the end."""
    from fraudlake.operators.reporting_delay import expected_frauds
    inp = _inputs(spark, folder)
    return expected_frauds(inp.silver(), inp.confirmations(), "2026-03-23")
