"""Card testing: one card tried at several merchants within minutes.

A burst is found from *hot* rows: those with at least three distinct merchants among
the card's rows of the last ten minutes.  Every row at most ten minutes before a hot
row belongs to a burst, and a burst ends where the next hot row is more than ten
minutes away.  Like the feature windows, windows run per card and time bucket, each
bucket with the neighbouring ten minutes on both sides, so that a card with a large
share of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlake.operators.features import BUCKET_MS
from fraudlake.operators.quality import SILVER_CTE
from fraudlake.sources.tables import stored


def card_testing_bursts(silver: DataFrame, span_ms: int = 600_000, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """One row per burst: a card at three or more merchants within ``span_ms``, chained.

    Rows without a card take no part.  ``amounts`` lists the burst's amounts in time
    order, so a burst must fit into one row.
    """
    if bucket_ms < span_ms:
        raise ValueError("bucket_ms must be at least span_ms")
    ms, home = F.col("_ms"), F.col("_home")
    rows = (silver.filter(F.col("card_hash").isNotNull())
            .select("card_hash", "txn_id", "event_ts", "merchant_id", "amount",
                    F.unix_millis("event_ts").alias("_ms"))
            .withColumn("_home", F.floor(ms / bucket_ms))
            .withColumn("_b", F.explode(F.array_compact(F.array(
                home,
                F.when(ms >= (home + 1) * bucket_ms - span_ms, home + 1),
                F.when(ms < home * bucket_ms + span_ms, home - 1))))))
    seq = Window.partitionBy("card_hash", "_b").orderBy("_ms", "txn_id")
    so_far = seq.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    from_here = Window.partitionBy("card_hash", "_b").orderBy(ms.desc())

    # the latest time of the last merchant but one, then of the last but two: running
    # values, where a count of distinct merchants would read the ten minutes for every row
    changed = F.col("merchant_id") != F.col("_before")
    another = changed & (F.col("merchant_id") != F.col("_second_before"))
    seen = (rows.withColumn("_before", F.lag("merchant_id").over(seq))
            .withColumn("_before_ms", F.lag("_ms").over(seq))
            .withColumn("_second", F.last(F.when(changed, F.col("_before")), True).over(so_far))
            .withColumn("_second_ms", F.last(F.when(changed, F.col("_before_ms")), True).over(so_far))
            .withColumn("_second_before", F.lag("_second").over(seq))
            .withColumn("_second_before_ms", F.lag("_second_ms").over(seq))
            .withColumn("_third_ms", F.last(F.when(another, F.col("_second_before_ms")), True).over(so_far)))
    hot = F.col("_third_ms") >= ms - span_ms
    inside = (F.col("_b") == home) & (F.col("_hot_ms") - ms <= span_ms)
    opens = inside & F.coalesce(F.col("_hot_ms") - F.col("_before_ms") > span_ms, F.lit(True))
    members = stored(
        seen.withColumn("_hot_ms", F.min(F.when(hot, ms)).over(from_here))
        .withColumn("_burst", F.max(F.when(opens, ms)).over(so_far))
        .filter(inside)
        .select("card_hash", "_b", "txn_id", "event_ts", "merchant_id", "amount", "_burst"))

    # a burst that began in an earlier bucket
    earlier = Window.partitionBy("card_hash").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    begun = (members.groupBy("card_hash", "_b").agg(F.max("_burst").alias("_last"))
             .select("card_hash", "_b", F.max("_last").over(earlier).alias("_begun")))
    by_time = F.sort_array(F.collect_list(F.struct("event_ts", "txn_id", "amount")))
    return (members.join(begun, ["card_hash", "_b"])
            .groupBy("card_hash", F.coalesce("_burst", "_begun").alias("_burst"))
            .agg(F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"),
                 F.count("*").alias("transactions"),
                 F.size(F.collect_set("merchant_id")).cast("long").alias("merchants"),
                 F.sum("amount").cast("decimal(22,2)").alias("total_amount"),
                 by_time["amount"].alias("amounts"))
            .drop("_burst"))


# The same bursts from the spans of hot rows: overlapping spans are merged, and every
# row within a merged span belongs to it.
CARD_TESTING_BURSTS_SQL = SILVER_CTE + """,
card AS (SELECT *, epoch_ms(event_ts) AS ms FROM silver WHERE card_hash IS NOT NULL),
hot AS (
  SELECT DISTINCT a.card_hash, a.ms FROM card a JOIN card b
    ON a.card_hash = b.card_hash AND b.ms BETWEEN a.ms - 600000 AND a.ms
  GROUP BY a.card_hash, a.ms, a.txn_id HAVING count(DISTINCT b.merchant_id) >= 3),
islands AS (
  SELECT *, sum(CASE WHEN gap <= 600000 THEN 0 ELSE 1 END) OVER (PARTITION BY card_hash ORDER BY ms) AS island
  FROM (SELECT *, ms - lag(ms) OVER (PARTITION BY card_hash ORDER BY ms) AS gap FROM hot)),
spans AS (SELECT card_hash, island, min(ms) - 600000 AS lo, max(ms) AS hi FROM islands GROUP BY 1, 2)
SELECT c.card_hash, min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(*) AS transactions,
  count(DISTINCT merchant_id) AS merchants, sum(amount) AS total_amount,
  list(amount ORDER BY event_ts, txn_id) AS amounts
FROM spans s JOIN card c ON c.card_hash = s.card_hash AND c.ms BETWEEN s.lo AND s.hi
GROUP BY c.card_hash, island
"""
