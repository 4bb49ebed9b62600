"""Data quality: Bronze to Silver, quarantine, delivery audits and merges.

Silver is the cleaned, validated and deduplicated transaction table that every
report, feature and model job reads.  The rules:

* channel, currency and country are trimmed and upper-cased;
* a row is rejected with the first reason that applies: ``missing_field``
  (txn_id, event_ts, customer_id, merchant_id or amount null), ``bad_channel``
  (not POS, ECOMMERCE or APP_MOVIL), ``negative_amount`` and ``bad_position``
  (lat outside [-90, 90] or lon outside [-180, 180]; a missing position is
  valid);
* among the remaining rows one per txn_id is kept: earliest event time, then
  smallest amount, then the smallest of the other columns in record order,
  nulls first.  Extra copies are dropped silently.

Because the keep rule is a total order, keeping the minimum of a union equals
keeping the minimum of the per-part minima; merges rely on that.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlake.functions.columns import utc_date
from fraudlake.schema import CHANNELS, REMOTE_CHANNELS, SILVER_COLUMNS, TXN_COLUMNS

REASONS = ["missing_field", "bad_channel", "negative_amount", "bad_position"]
REQUIRED = ["txn_id", "event_ts", "customer_id", "merchant_id", "amount"]
KEEP_ORDER = ["event_ts", "amount"] + [
    c for c in TXN_COLUMNS if c not in ("txn_id", "event_ts", "amount")]


def normalize_codes(df: DataFrame) -> DataFrame:
    """Trim and upper-case channel, currency and country."""
    return df.select(*[
        F.upper(F.trim(F.col(c))).alias(c) if c in ("channel", "currency", "country") else F.col(c)
        for c in df.columns
    ])


def reject_reason() -> Column:
    """The first failing validation rule of a normalized row, or null."""
    missing = F.lit(False)
    for c in REQUIRED:
        missing = missing | F.col(c).isNull()
    bad_channel = ~F.coalesce(F.col("channel").isin(*CHANNELS), F.lit(False))
    bad_position = ((F.col("lat") < -90) | (F.col("lat") > 90)
                    | (F.col("lon") < -180) | (F.col("lon") > 180))
    return (F.when(missing, F.lit("missing_field"))
            .when(bad_channel, F.lit("bad_channel"))
            .when(F.col("amount") < 0, F.lit("negative_amount"))
            .when(F.coalesce(bad_position, F.lit(False)), F.lit("bad_position")))


def keep_first(df: DataFrame) -> DataFrame:
    """One row per txn_id by the Silver keep rule.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so a txn_id repeated millions of times leaves each map task as a
    single row and never lands whole in one reducer.
    """
    w = Window.partitionBy("txn_id").orderBy(*[F.col(c).asc_nulls_first() for c in KEEP_ORDER])
    return (df.withColumn("_rank", F.row_number().over(w))
              .filter(F.col("_rank") == 1).drop("_rank"))


def check_rows(bronze: DataFrame) -> DataFrame:
    """Normalized Bronze rows with their ``reason`` (null when valid)."""
    return normalize_codes(bronze.select(*SILVER_COLUMNS)).withColumn("reason", reject_reason())


def build_silver(bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split Bronze into (Silver rows, rejected rows with a ``reason``)."""
    checked = check_rows(bronze)
    valid = checked.filter(F.col("reason").isNull()).drop("reason")
    rejected = checked.filter(F.col("reason").isNotNull())
    return keep_first(valid).select(*SILVER_COLUMNS), rejected


def silver_rows(bronze: DataFrame) -> DataFrame:
    return build_silver(bronze)[0]


def quarantine_summary(bronze: DataFrame) -> DataFrame:
    """Rejected rows per (event_date, reason); repeated rows count each time."""
    rejected = build_silver(bronze)[1]
    return (rejected.groupBy(utc_date("event_ts").alias("event_date"), "reason")
                    .agg(F.count(F.lit(1)).alias("rejected")))


def duplicate_delivery_audit(raw: DataFrame) -> DataFrame:
    """txn_ids delivered more than once: copies, distinct versions, conflict flag.

    Two-level aggregation: identical rows collapse map-side in the first
    level, so even one id repeated across a third of the table is cheap.
    """
    cols = raw.columns
    versions = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    return (versions.groupBy("txn_id")
                    .agg(F.sum("_copies").alias("copies"), F.count(F.lit(1)).alias("versions"))
                    .filter(F.col("copies") > 1)
                    .withColumn("conflicting", F.col("versions") > 1))


def apply_channel_rules(df: DataFrame) -> DataFrame:
    """Remote channels (ECOMMERCE, APP_MOVIL) have no terminal and no card present."""
    remote = F.coalesce(F.col("channel").isin(*REMOTE_CHANNELS), F.lit(False))
    return (df.withColumn("terminal_id", F.when(remote, F.lit(None).cast("string"))
                          .otherwise(F.col("terminal_id")))
              .withColumn("card_present", F.when(remote, F.lit(False))
                          .otherwise(F.col("card_present"))))


def merchant_dimension(silver: DataFrame) -> DataFrame:
    """Distinct (merchant_id, mcc, country) of Silver, named by the id."""
    return (silver.select("merchant_id", "mcc", "country").distinct()
                  .select("merchant_id", F.col("merchant_id").alias("merchant_name"),
                          "mcc", "country"))


def _keep_struct(prefix: str = "") -> Column:
    return F.struct(*[F.col(prefix + c).alias(c) for c in KEEP_ORDER])


def _redo_path(silver_path: str) -> str:
    return f"{silver_path.rstrip('/')}_redo"


def finish_merge(spark: SparkSession, silver_path: str) -> bool:
    """Put the partitions of a stopped merge in place; returns whether there were any.

    Whole partitions are replaced, so doing it twice changes nothing.  Call it before
    writing the table anew, or the next merge would bring old partitions back.
    """
    from fraudlake.sources.tables import path_exists, replace_days, touch

    redo = _redo_path(silver_path)
    if not path_exists(spark, f"{redo}/rows/_READY") or path_exists(spark, f"{redo}/rows/_DONE"):
        return False
    rows = spark.read.parquet(f"{redo}/rows")
    replace_days(rows, silver_path, [day for (day,) in spark.read.parquet(f"{redo}/dates").collect()])
    touch(spark, f"{redo}/rows/_DONE")
    return True


@contextmanager
def changed_days(spark: SparkSession, silver_path: str, reader: str) -> Iterator[list]:
    """The days that the last merge changed, once for every ``reader``; none if it has seen them.

    They count as seen when the block ends, so a reader that was stopped gets them again.
    """
    from fraudlake.sources.tables import path_exists, touch

    finish_merge(spark, silver_path)
    redo = _redo_path(silver_path)
    if not path_exists(spark, f"{redo}/rows/_DONE") or path_exists(spark, f"{redo}/rows/_SEEN-{reader}"):
        yield []
        return
    yield [day for (day,) in spark.read.parquet(f"{redo}/dates").collect()]
    touch(spark, f"{redo}/rows/_SEEN-{reader}")


def merge_increment(spark: SparkSession, silver_path: str, batch_bronze: DataFrame,
                    quarantine_path: str | None = None) -> dict[str, int]:
    """Upsert a batch of Bronze-shaped rows into the Silver table at ``silver_path``.

    A batch row wins when its txn_id is absent from Silver or it precedes the
    stored row in the keep order, so merging the same batch again finds no
    winner and writes nothing.  Only event-date partitions that gain or lose
    a row are rewritten.  The batch side (its
    ids, the winners, the touched dates) is broadcast when its checked size
    allows, so the stored table is scanned, never shuffled, and the date
    filter prunes its partitions.  Returns counts of the batch's winners,
    rewritten partitions and rejected rows.

    A merge can be stopped at any moment: the new partitions are complete in the folder
    ``<silver_path>_redo`` before the first old one goes, and the next merge (or
    ``finish_merge``) puts them in place.
    """
    from fraudlake.operators.joins import checked_broadcast
    from fraudlake.session import checkpoint_dir
    from fraudlake.sources.tables import touch, write_table

    checkpoint_dir(spark)
    finish_merge(spark, silver_path)
    batch_checked = check_rows(batch_bronze)
    n_rejected = 0
    if quarantine_path:
        n_rejected = write_table(batch_checked.filter(F.col("reason").isNotNull()), quarantine_path)
    batch = (keep_first(batch_checked.filter(F.col("reason").isNull()).drop("reason"))
             .checkpoint(eager=True))

    existing = spark.read.parquet(silver_path)
    ids = checked_broadcast(batch.select("txn_id"))
    # whole rows are read only of the days that hold one of these ids
    held = [r[0] for r in existing.join(ids, "txn_id", "left_semi").select("event_date").distinct().collect()]
    stored = (existing.filter(F.col("event_date").isin(held)).join(ids, "txn_id", "left_semi")
                      .select("txn_id", _keep_struct().alias("_old"),
                              F.col("event_date").alias("_old_date")))
    winners = (batch.join(stored, "txn_id", "left")
                    .filter(F.col("_old").isNull() | (_keep_struct() < F.col("_old")))
                    .checkpoint(eager=True))
    n_winners = winners.count()
    if n_winners == 0:
        return {"winners": 0, "partitions": 0, "rejected": n_rejected}

    # as literals, so that the scan reads these partitions only
    dates = [r[0] for r in winners.select("event_date").union(winners.select("_old_date"))
             .dropna().distinct().collect()]
    touched = existing.filter(F.col("event_date").isin(dates))
    keep = touched.join(checked_broadcast(winners.select("txn_id")), "txn_id", "left_anti")
    redo = _redo_path(silver_path)
    spark.createDataFrame([(d,) for d in dates], "event_date date").coalesce(1).write.mode("overwrite").parquet(f"{redo}/dates")
    (keep.select(*SILVER_COLUMNS).unionByName(winners.select(*SILVER_COLUMNS))
     .write.mode("overwrite").parquet(f"{redo}/rows"))
    touch(spark, f"{redo}/rows/_READY")
    finish_merge(spark, silver_path)
    return {"winners": n_winners, "partitions": len(dates), "rejected": n_rejected}


# ------------------------------------------------------------------ DuckDB statements
# DuckDB statement of the Silver rows over the raw ``txn_events`` view; the
# other statements build on it.
SILVER_CTE = """
WITH bronze AS (
  SELECT txn_id, make_timestamp(event_time_ms * 1000) AS event_ts, customer_id, merchant_id,
         terminal_id, channel, card_hash, TRY_CAST(amount AS DECIMAL(12,2)) AS amount, currency,
         mcc, card_present, country, lat, lon, device_id, source_ip, is_fraud
  FROM txn_events),
checked AS (
  SELECT txn_id, event_ts, customer_id, merchant_id, terminal_id, upper(trim(channel)) AS channel,
         card_hash, amount, upper(trim(currency)) AS currency, mcc, card_present,
         upper(trim(country)) AS country, lat, lon, device_id, source_ip, is_fraud,
         CAST(event_ts AS DATE) AS event_date,
         CASE WHEN txn_id IS NULL OR event_ts IS NULL OR customer_id IS NULL
                   OR merchant_id IS NULL OR amount IS NULL THEN 'missing_field'
              WHEN coalesce(upper(trim(channel)) NOT IN ('POS', 'ECOMMERCE', 'APP_MOVIL'), true)
                   THEN 'bad_channel'
              WHEN amount < 0 THEN 'negative_amount'
              WHEN lat < -90 OR lat > 90 OR lon < -180 OR lon > 180 THEN 'bad_position'
         END AS reason
  FROM bronze),
silver AS (
  SELECT * EXCLUDE (reason, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY
        event_ts NULLS FIRST, amount NULLS FIRST, customer_id NULLS FIRST,
        merchant_id NULLS FIRST, terminal_id NULLS FIRST, channel NULLS FIRST,
        card_hash NULLS FIRST, currency NULLS FIRST, mcc NULLS FIRST,
        card_present NULLS FIRST, country NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST,
        device_id NULLS FIRST, source_ip NULLS FIRST, is_fraud NULLS FIRST) AS rn
    FROM checked WHERE reason IS NULL) WHERE rn = 1)
"""

SILVER_ROWS_SQL = SILVER_CTE + "SELECT * FROM silver"

# Messages carry no null label, so a replayed history has false there.
REPLAYED_SILVER_SQL = SILVER_CTE + "SELECT * REPLACE (coalesce(is_fraud, false) AS is_fraud) FROM silver"

QUARANTINE_SUMMARY_SQL = SILVER_CTE + """
SELECT event_date, reason, count(*) AS rejected
FROM checked WHERE reason IS NOT NULL GROUP BY 1, 2
"""

DUPLICATE_DELIVERY_SQL = """
SELECT txn_id, sum(n) AS copies, count(*) AS versions, count(*) > 1 AS conflicting
FROM (SELECT txn_id, event_time_ms, customer_id, merchant_id, terminal_id, channel, card_hash,
             amount, currency, mcc, card_present, country, lat, lon, device_id, source_ip,
             is_fraud, count(*) AS n
      FROM txn_events GROUP BY ALL)
GROUP BY txn_id HAVING sum(n) > 1
"""

CHANNEL_RULES_SQL = SILVER_CTE + """
SELECT txn_id, channel,
       CASE WHEN channel IN ('ECOMMERCE', 'APP_MOVIL') THEN NULL ELSE terminal_id END AS terminal_id,
       CASE WHEN channel IN ('ECOMMERCE', 'APP_MOVIL') THEN false ELSE card_present END AS card_present
FROM silver
"""

MERCHANT_DIMENSION_SQL = SILVER_CTE + """
SELECT DISTINCT merchant_id, merchant_id AS merchant_name, mcc, country FROM silver
"""

BRONZE_ROWS_SQL = """
SELECT txn_id, make_timestamp(event_time_ms * 1000) AS event_ts, customer_id, merchant_id,
       terminal_id, channel, card_hash, TRY_CAST(amount AS DECIMAL(12,2)) AS amount, currency,
       mcc, card_present, country, lat, lon, device_id, source_ip, is_fraud,
       CAST(make_timestamp(event_time_ms * 1000) AS DATE) AS event_date
FROM txn_events
"""

EXPORT_HISTORY_SQL = SILVER_CTE + """
SELECT txn_id, epoch_ms(event_ts) AS event_time_ms, customer_id, merchant_id, terminal_id,
       channel, card_hash, CAST(amount AS DOUBLE) AS amount, currency, mcc, card_present,
       country, lat, lon, device_id, source_ip, is_fraud
FROM silver
"""
