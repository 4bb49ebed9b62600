"""Fraud reports over Silver and the merchant master.

All reports aggregate with Spark's partial (map-side) aggregation, so the
marketplace merchant that holds about a tenth of all rows is combined inside
each map task before any shuffle.  The merchant master is a small file table:
Spark's planner broadcasts it on its file-size statistics (below
``spark.sql.autoBroadcastJoinThreshold``) and shuffles it otherwise; derived
per-merchant tables are counted before they are broadcast (see
``operators.joins``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlake.functions.columns import (
    new_device, ratio_pct_half_up, safe_ratio, since_midnight, utc_hour,
    utc_month_start,
)
from fraudlake.operators.quality import SILVER_CTE

MONEY = "decimal(22,2)"


def _fraud() -> F.Column:
    return F.coalesce(F.col("is_fraud"), F.lit(False))


def within_last_days(df: DataFrame, column: str, as_of: str, days: int) -> DataFrame:
    """Rows at or after midnight UTC of ``as_of - days``; no upper bound.

    The bare column is compared with a literal so the filter reaches the
    Parquet scan (and the event-date partitions when the column is event_ts).
    """
    cond = F.col(column) >= since_midnight(as_of, days)
    if column == "event_ts" and "event_date" in df.columns:
        cond = cond & (F.col("event_date") >= F.date_sub(F.lit(as_of).cast("date"), days))
    return df.filter(cond)


def filter_by_label(df: DataFrame, fraud: bool) -> DataFrame:
    """The fraudulent (or legitimate) rows; a null label is in neither."""
    return df.filter(F.col("is_fraud") == F.lit(fraud))


def top_k(df: DataFrame, by: list, k: int = 10, tie_break: list | None = None) -> DataFrame:
    """The k first rows by ``by`` (then ``tie_break``), planned as a top-k, not a sort."""
    return df.orderBy(*by, *(tie_break or [])).limit(k)


def distinct_customers(txns: DataFrame) -> DataFrame:
    """One row per customer id."""
    return txns.select("customer_id").distinct()


def fraud_rate_by_category(silver: DataFrame, merchants: DataFrame, as_of: str,
                           days: int = 365) -> DataFrame:
    """Report 1: per master MCC, transactions, frauds and rate in percent (3 decimals)."""
    pairs = merchants.select("merchant_id", "mcc").distinct()
    recent = within_last_days(silver, "event_ts", as_of, days).select("merchant_id", "is_fraud")
    return (recent.join(pairs, "merchant_id")
                  .groupBy("mcc")
                  .agg(F.count(F.lit(1)).alias("total_transactions"),
                       F.count_if(_fraud()).alias("total_fraud"))
                  .withColumn("fraud_rate_pct",
                              ratio_pct_half_up("total_fraud", "total_transactions", 3))
                  .orderBy(F.col("fraud_rate_pct").desc(), "mcc"))


def top_fraud_merchants(silver: DataFrame, merchants: DataFrame, k: int = 10) -> DataFrame:
    """Report 2: the k merchants (id, name) with the largest fraudulent amount.

    ``orderBy`` next to ``limit`` plans as a top-k (TakeOrderedAndProject), so
    no full sort happens.
    """
    names = merchants.select("merchant_id", "merchant_name").distinct()
    frauds = silver.filter(F.col("is_fraud")).select("merchant_id", "amount")
    return (frauds.join(names, "merchant_id")
                  .groupBy("merchant_id", "merchant_name")
                  .agg(F.count(F.lit(1)).alias("fraud_transactions"),
                       F.sum("amount").cast(MONEY).alias("fraud_amount"))
                  .orderBy(F.col("fraud_amount").desc(), F.col("merchant_id").asc(),
                           F.col("merchant_name").asc_nulls_first())
                  .limit(k))


def hourly_distribution(silver: DataFrame, as_of: str, days: int = 365) -> DataFrame:
    """Report 3: legitimate and fraudulent counts per UTC hour of day."""
    recent = within_last_days(silver, "event_ts", as_of, days)
    return (recent.groupBy(utc_hour("event_ts").alias("hour"))
                  .agg(F.count_if(~_fraud()).alias("legitimate"),
                       F.count_if(_fraud()).alias("fraudulent"))
                  .orderBy("hour"))


def channel_fraud_breakdown(silver: DataFrame) -> DataFrame:
    """Fraud counts, amounts and rates per (channel, card_present)."""
    return (silver.groupBy("channel", "card_present")
                  .agg(F.count(F.lit(1)).alias("transactions"),
                       F.count_if(_fraud()).alias("frauds"),
                       F.coalesce(F.sum(F.when(_fraud(), F.col("amount"))),
                                  F.lit(0)).cast(MONEY).alias("fraud_amount"))
                  .withColumn("fraud_rate_pct", ratio_pct_half_up("frauds", "transactions", 3)))


def new_device_fraud_lift(silver: DataFrame) -> DataFrame:
    """Fraud rates of never-seen and known devices per channel and month, and their quotient."""
    rows = silver.filter(F.col("is_fraud").isNotNull()).withColumn("new", new_device("device_id") == 1)
    counts = rows.groupBy("channel", utc_month_start("event_ts").cast("date").alias("month")).agg(
        F.count_if("new").alias("new_transactions"),
        F.count_if(F.col("new") & _fraud()).alias("new_frauds"),
        F.count_if(~F.col("new")).alias("known_transactions"),
        F.count_if(~F.col("new") & _fraud()).alias("known_frauds"))
    return (counts.withColumn("new_fraud_rate", F.try_divide("new_frauds", "new_transactions"))
                  .withColumn("known_fraud_rate", F.try_divide("known_frauds", "known_transactions"))
                  .withColumn("lift", F.try_divide("new_fraud_rate", "known_fraud_rate")))


def common_point_of_purchase(silver: DataFrame, days: int = 30) -> DataFrame:
    """Merchants where cards were used in the ``days`` before their first fraud.

    Rows are reduced to one per merchant and card before merchants are counted, so
    a marketplace's cards are never gathered in one task.
    """
    first = silver.filter("is_fraud").groupBy("card_hash").agg(F.min("event_ts").alias("first_fraud"))
    wait = F.unix_millis("first_fraud") - F.unix_millis("event_ts")
    exposed = F.when((wait > 0) & (wait <= days * 86_400_000), F.col("event_ts"))
    cards = (silver.filter(~F.coalesce("is_fraud", F.lit(False)))
                   .select("merchant_id", "card_hash", "event_ts").join(first, "card_hash", "left")
                   .groupBy("merchant_id", "card_hash")
                   .agg(F.min(exposed).alias("first_ts"), F.max(exposed).alias("last_ts")))
    return (cards.groupBy("merchant_id")
                 .agg(F.count("*").alias("cards"), F.count("first_ts").alias("defrauded_cards"),
                      F.min("first_ts").alias("first_exposed_ts"), F.max("last_ts").alias("last_exposed_ts"))
                 .filter("defrauded_cards > 0")
                 .select("merchant_id", "cards", "defrauded_cards",
                         (F.col("defrauded_cards") / F.col("cards")).alias("defrauded_share"),
                         "first_exposed_ts", "last_exposed_ts"))


def daily_fraud_trend(silver: DataFrame) -> DataFrame:
    """Per UTC event date: volume, distinct customers, spend, frauds and fraud amount."""
    return (silver.groupBy("event_date")
                  .agg(F.count(F.lit(1)).alias("transactions"),
                       F.countDistinct("customer_id").alias("customers"),
                       F.sum("amount").cast(MONEY).alias("total_amount"),
                       F.count_if(_fraud()).alias("frauds"),
                       F.coalesce(F.sum(F.when(_fraud(), F.col("amount"))),
                                  F.lit(0)).cast(MONEY).alias("fraud_amount")))


def merchant_daily_volume(silver: DataFrame) -> DataFrame:
    """Per (merchant, UTC event date): transactions, spend, frauds, distinct customers."""
    return (silver.groupBy("merchant_id", "event_date")
                  .agg(F.count(F.lit(1)).alias("transactions"),
                       F.sum("amount").cast(MONEY).alias("amount"),
                       F.count_if(_fraud()).alias("frauds"),
                       F.countDistinct("customer_id").alias("customers")))


def unknown_merchant_txns(silver: DataFrame, merchants: DataFrame) -> DataFrame:
    """Merchants of Silver missing from the master, with volume and first/last seen."""
    known = merchants.select("merchant_id").distinct()
    return (silver.join(known, "merchant_id", "left_anti")
                  .groupBy("merchant_id")
                  .agg(F.count(F.lit(1)).alias("transactions"),
                       F.sum("amount").cast(MONEY).alias("amount"),
                       F.count_if(_fraud()).alias("frauds"),
                       F.min("event_ts").alias("first_seen"),
                       F.max("event_ts").alias("last_seen")))


def master_mccs(merchants: DataFrame) -> DataFrame:
    """Per merchant id, its distinct master MCCs in ascending order."""
    return (merchants.groupBy("merchant_id")
                     .agg(F.array_sort(F.collect_set("mcc")).alias("mccs")))


def merchant_mcc_conflicts(silver: DataFrame, merchants: DataFrame) -> DataFrame:
    """Merchants listed under two or more MCCs, with their Silver row count."""
    conflicts = master_mccs(merchants).filter(F.size("mccs") >= 2)
    volume = silver.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("silver_transactions"))
    return (conflicts.join(volume, "merchant_id", "left")
                     .select("merchant_id", "mccs",
                             F.coalesce("silver_transactions", F.lit(0)).cast("long")
                             .alias("silver_transactions")))


def txn_mcc_mismatch(silver: DataFrame, merchants: DataFrame) -> DataFrame:
    """Silver rows whose MCC is none of the master MCCs of their (listed) merchant."""
    listed = master_mccs(merchants).withColumnRenamed("mccs", "master_mccs")
    return (silver.select("txn_id", "merchant_id", F.col("mcc").alias("txn_mcc"))
                  .join(listed, "merchant_id")
                  .filter(~F.array_contains("master_mccs", F.col("txn_mcc")))
                  .select("txn_id", "merchant_id", "txn_mcc", "master_mccs"))


def merchant_risk_ranking(silver: DataFrame, as_of: str, days: int = 30,
                          min_transactions: int = 50) -> DataFrame:
    """Merchants by fraud rate over the last ``days`` days up to ``as_of``, with the
    rate of the ``days`` before for comparison; merchants below
    ``min_transactions`` in the recent window are left out, riskiest first.

    One pass: each row is tagged with its window and both windows are
    aggregated together per merchant.
    """
    recent_start, prev_start = since_midnight(as_of, days - 1), since_midnight(as_of, 2 * days - 1)
    end = since_midnight(as_of, -1)
    ts = F.col("event_ts")
    recent = (ts >= recent_start) & (ts < end)
    rows = silver.filter((ts >= prev_start) & (ts < end))
    out = (rows.groupBy("merchant_id")
               .agg(F.count_if(recent).alias("transactions"),
                    F.count_if(recent & _fraud()).alias("frauds"),
                    F.count_if(~recent).alias("prev_transactions"),
                    F.count_if(~recent & _fraud()).alias("prev_frauds"))
               .filter(F.col("transactions") >= min_transactions))
    rate = safe_ratio("frauds", "transactions")
    prev_rate = safe_ratio("prev_frauds", "prev_transactions")
    return (out.select("merchant_id", "transactions", "frauds", rate.alias("fraud_rate"),
                       prev_rate.alias("prev_fraud_rate"),
                       (rate - prev_rate).alias("rate_change"))
               .orderBy(F.col("fraud_rate").desc(), F.col("frauds").desc(), "merchant_id"))


def approx_customers_per_merchant(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers (HyperLogLog++) per merchant and UTC month.

    A 1% relative standard error keeps even small counts (where two values
    sharing a register would show) well inside a 15% tolerance, at 16 KB of
    sketch per group.
    """
    return (silver.groupBy("merchant_id", utc_month_start("event_ts").alias("month"))
                  .agg(F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
                       F.count(F.lit(1)).alias("transactions")))


def amount_quantiles_by_mcc(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 of the amount per MCC (Greenwald-Khanna sketch)."""
    q = F.percentile_approx("amount", [0.5, 0.95, 0.99], accuracy)
    return (silver.groupBy("mcc")
                  .agg(F.count(F.lit(1)).alias("transactions"), q.alias("_q"))
                  .select("mcc", "transactions",
                          *[F.col("_q")[i].cast("decimal(12,2)").alias(name)
                            for i, name in enumerate(["p50", "p95", "p99"])]))


def approx_daily_distinct_cards(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC event date: transactions and approximate distinct cards and devices."""
    return (silver.groupBy("event_date")
                  .agg(F.count(F.lit(1)).alias("transactions"),
                       F.approx_count_distinct("card_hash", rsd).alias("approx_cards"),
                       F.approx_count_distinct("device_id", rsd).alias("approx_devices")))


# ------------------------------------------------------------------ DuckDB statements
# DuckDB statements over the ``txn_events`` and ``merchants`` views.
FRAUD_RATE_BY_CATEGORY_SQL = SILVER_CTE + """
SELECT m.mcc, count(*) AS total_transactions,
       count(*) FILTER (WHERE s.is_fraud) AS total_fraud,
       ((200000 * count(*) FILTER (WHERE s.is_fraud) + count(*)) // (2 * count(*))) / 1000.0
         AS fraud_rate_pct
FROM silver s JOIN (SELECT DISTINCT merchant_id, mcc FROM merchants) m USING (merchant_id)
WHERE s.event_ts >= TIMESTAMP '2025-03-31 00:00:00'
GROUP BY m.mcc ORDER BY fraud_rate_pct DESC, m.mcc
"""

TOP_FRAUD_MERCHANTS_SQL = SILVER_CTE + """
SELECT merchant_id, merchant_name, count(*) AS fraud_transactions,
       CAST(sum(amount) AS DECIMAL(22,2)) AS fraud_amount
FROM silver s JOIN (SELECT DISTINCT merchant_id, merchant_name FROM merchants) m USING (merchant_id)
WHERE s.is_fraud
GROUP BY merchant_id, merchant_name
ORDER BY fraud_amount DESC, merchant_id ASC, merchant_name ASC NULLS FIRST
LIMIT 10
"""

HOURLY_DISTRIBUTION_SQL = SILVER_CTE + """
SELECT CAST(hour(event_ts) AS INTEGER) AS hour,
       count(*) FILTER (WHERE NOT coalesce(is_fraud, false)) AS legitimate,
       count(*) FILTER (WHERE is_fraud) AS fraudulent
FROM silver WHERE event_ts >= TIMESTAMP '2025-03-31 00:00:00'
GROUP BY 1 ORDER BY 1
"""

CHANNEL_FRAUD_BREAKDOWN_SQL = SILVER_CTE + """
SELECT channel, card_present, count(*) AS transactions,
       count(*) FILTER (WHERE is_fraud) AS frauds,
       CAST(coalesce(sum(amount) FILTER (WHERE is_fraud), 0) AS DECIMAL(22,2)) AS fraud_amount,
       ((200000 * count(*) FILTER (WHERE is_fraud) + count(*)) // (2 * count(*))) / 1000.0
         AS fraud_rate_pct
FROM silver GROUP BY 1, 2
"""

DAILY_FRAUD_TREND_SQL = SILVER_CTE + """
SELECT event_date, count(*) AS transactions, count(DISTINCT customer_id) AS customers,
       CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount,
       count(*) FILTER (WHERE is_fraud) AS frauds,
       CAST(coalesce(sum(amount) FILTER (WHERE is_fraud), 0) AS DECIMAL(22,2)) AS fraud_amount
FROM silver GROUP BY 1
"""

MERCHANT_DAILY_VOLUME_SQL = SILVER_CTE + """
SELECT merchant_id, event_date, count(*) AS transactions,
       CAST(sum(amount) AS DECIMAL(22,2)) AS amount,
       count(*) FILTER (WHERE is_fraud) AS frauds, count(DISTINCT customer_id) AS customers
FROM silver GROUP BY 1, 2
"""

UNKNOWN_MERCHANT_TXNS_SQL = SILVER_CTE + """
SELECT merchant_id, count(*) AS transactions, CAST(sum(amount) AS DECIMAL(22,2)) AS amount,
       count(*) FILTER (WHERE is_fraud) AS frauds, min(event_ts) AS first_seen,
       max(event_ts) AS last_seen
FROM silver WHERE merchant_id NOT IN (SELECT merchant_id FROM merchants)
GROUP BY 1
"""

MERCHANT_MCC_CONFLICTS_SQL = SILVER_CTE + """
SELECT c.merchant_id, c.mccs, coalesce(v.n, 0) AS silver_transactions
FROM (SELECT merchant_id, list_sort(list_distinct(list(mcc))) AS mccs
      FROM merchants GROUP BY 1 HAVING count(DISTINCT mcc) >= 2) c
LEFT JOIN (SELECT merchant_id, count(*) AS n FROM silver GROUP BY 1) v USING (merchant_id)
"""

TXN_MCC_MISMATCH_SQL = SILVER_CTE + """
SELECT s.txn_id, s.merchant_id, s.mcc AS txn_mcc, m.mccs AS master_mccs
FROM silver s JOIN (SELECT merchant_id, list_sort(list_distinct(list(mcc))) AS mccs
                    FROM merchants GROUP BY 1) m USING (merchant_id)
WHERE NOT list_contains(m.mccs, s.mcc)
"""

MERCHANT_RISK_RANKING_SQL = SILVER_CTE + """,
w AS (SELECT merchant_id, event_ts >= TIMESTAMP '2026-03-02 00:00:00' AS recent, is_fraud
      FROM silver WHERE event_ts >= TIMESTAMP '2026-01-31 00:00:00'
                    AND event_ts < TIMESTAMP '2026-04-01 00:00:00'),
m AS (SELECT merchant_id, count(*) FILTER (WHERE recent) AS transactions,
             count(*) FILTER (WHERE recent AND is_fraud) AS frauds,
             count(*) FILTER (WHERE NOT recent) AS prev_transactions,
             count(*) FILTER (WHERE NOT recent AND is_fraud) AS prev_frauds
      FROM w GROUP BY 1)
SELECT merchant_id, transactions, frauds, frauds / transactions AS fraud_rate,
       CASE WHEN prev_transactions > 0 THEN prev_frauds / prev_transactions END AS prev_fraud_rate,
       frauds / transactions
         - CASE WHEN prev_transactions > 0 THEN prev_frauds / prev_transactions END AS rate_change
FROM m WHERE transactions >= 50
ORDER BY fraud_rate DESC, frauds DESC, merchant_id
"""

COMMON_POINT_OF_PURCHASE_SQL = SILVER_CTE + """,
first AS (SELECT card_hash, min(event_ts) AS first_fraud FROM silver WHERE is_fraud GROUP BY card_hash),
purchases AS (
  SELECT s.merchant_id, s.card_hash, s.event_ts,
         coalesce(f.first_fraud > s.event_ts AND f.first_fraud <= s.event_ts + INTERVAL 30 DAY, false) AS exposed
  FROM silver s LEFT JOIN first f USING (card_hash) WHERE s.is_fraud IS NOT TRUE)
SELECT merchant_id, count(DISTINCT card_hash) AS cards,
       count(DISTINCT card_hash) FILTER (exposed) AS defrauded_cards,
       count(DISTINCT card_hash) FILTER (exposed) / count(DISTINCT card_hash) AS defrauded_share,
       min(event_ts) FILTER (exposed) AS first_exposed_ts, max(event_ts) FILTER (exposed) AS last_exposed_ts
FROM purchases GROUP BY merchant_id HAVING count(*) FILTER (exposed) > 0
"""

NEW_DEVICE_FRAUD_LIFT_SQL = SILVER_CTE + """,
counts AS (
  SELECT channel, date_trunc('month', event_ts)::DATE AS month,
         count(*) FILTER (coalesce(contains(device_id, 'NUEVO'), false)) AS new_transactions,
         count(*) FILTER (coalesce(contains(device_id, 'NUEVO'), false) AND is_fraud) AS new_frauds,
         count(*) FILTER (NOT coalesce(contains(device_id, 'NUEVO'), false)) AS known_transactions,
         count(*) FILTER (NOT coalesce(contains(device_id, 'NUEVO'), false) AND is_fraud) AS known_frauds
  FROM silver WHERE is_fraud IS NOT NULL GROUP BY ALL)
SELECT *, new_frauds / nullif(new_transactions, 0) AS new_fraud_rate,
       known_frauds / nullif(known_transactions, 0) AS known_fraud_rate,
       (new_frauds / nullif(new_transactions, 0)) / nullif(known_frauds / nullif(known_transactions, 0), 0) AS lift
FROM counts
"""
