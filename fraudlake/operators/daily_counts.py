"""Reports from stored daily counts.

The category, hourly and detection reports need no more of a transaction than its day,
hour, merchant, label and whether its score raised an alert.  Counts of these are stored
per day.  When transactions arrive, only the days that the merge changed are counted
again, and the reports add up a table that does not grow with the transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlake.functions.columns import ratio_pct_half_up, utc_hour
from fraudlake.operators.alerts import date_spine, detection_metrics
from fraudlake.operators.quality import changed_days, merge_increment
from fraudlake.sources.scores import latest_scores
from fraudlake.sources.tables import replace_days

COUNTS = ["transactions", "frauds", "true_positives", "false_positives", "false_negatives"]


def count_days(silver: DataFrame, scores: DataFrame, threshold: float) -> DataFrame:
    """(event_date, merchant_id, hour) and the counts of Silver rows.

    Frauds have a true label; the detection counts leave rows without a label out.
    """
    ids = silver.select("txn_id")
    current = latest_scores(scores.join(ids, "txn_id", "left_semi")).select("txn_id", "probability")
    rows = silver.select("txn_id", "event_date", "merchant_id", utc_hour("event_ts").alias("hour"), "is_fraud")
    alert = F.coalesce(F.col("probability") >= threshold, F.lit(False))
    fraud = F.col("is_fraud")
    return (rows.join(current, "txn_id", "left").groupBy("event_date", "merchant_id", "hour")
            .agg(F.count("*").alias("transactions"), F.count_if(fraud).alias("frauds"),
                 F.count_if(fraud & alert).alias("true_positives"), F.count_if(~fraud & alert).alias("false_positives"),
                 F.count_if(fraud & ~alert).alias("false_negatives")))


def close_days(spark: SparkSession, silver_path: str, counts_path: str, arrivals: DataFrame, scores: DataFrame,
               threshold: float, quarantine_path: str | None = None) -> list:
    """Merge ``arrivals`` into Silver and count the days anew that changed; returns these days.

    If it was stopped between the two, the next call counts the days of that merge first.
    """
    def recount() -> list:
        with changed_days(spark, silver_path, "daily_counts") as days:
            if days:
                silver = spark.read.parquet(silver_path).where(F.col("event_date").isin(days))
                replace_days(count_days(silver, scores, threshold), counts_path, days)
        return days

    recount()
    merge_increment(spark, silver_path, arrivals, quarantine_path)
    return recount()


def reports(spark: SparkSession, counts: DataFrame, merchants: DataFrame, as_of: str) -> dict[str, DataFrame]:
    """The three reports with their rates and in their own order, equal to those over all transactions."""
    recent = counts.where(F.col("event_date") >= F.date_sub(F.lit(as_of).cast("date"), 365))
    totals = recent.groupBy("merchant_id").agg(F.sum("transactions").alias("t"), F.sum("frauds").alias("f"))
    by_category = (totals.join(merchants.select("merchant_id", "mcc").distinct(), "merchant_id").groupBy("mcc")
                   .agg(F.sum("t").alias("total_transactions"), F.sum("f").alias("total_fraud"))
                   .withColumn("fraud_rate_pct", ratio_pct_half_up("total_fraud", "total_transactions", 3))
                   .orderBy(F.col("fraud_rate_pct").desc(), "mcc"))
    by_hour = (recent.groupBy("hour").agg((F.sum("transactions") - F.sum("frauds")).alias("legitimate"),
                                          F.sum("frauds").alias("fraudulent")).orderBy("hour"))
    days = date_spine(spark, as_of, 30)
    by_day = counts.groupBy(F.col("event_date").alias("day")).agg(*[F.sum(c).alias(c) for c in COUNTS[2:]])
    daily = days.join(by_day, "day", "left").na.fill(0)
    return {"fraud_rate_by_category": by_category, "hourly_fraud_distribution": by_hour,
            "daily_detection_metrics": detection_metrics(daily)}


def report_counts(written: dict[str, DataFrame]) -> DataFrame:
    """(report number, item, counts) of the three reports in one table."""
    shown = [(1, "fraud_rate_by_category", "mcc", ["total_transactions", "total_fraud"]),
             (3, "hourly_fraud_distribution", "hour", ["legitimate", "fraudulent"]),
             (5, "daily_detection_metrics", "day", COUNTS[2:])]
    parts = [written[name].select(F.lit(number).alias("report"), F.col(item).cast("string").alias("item"),
                                  F.array(*[F.col(c).cast("bigint") for c in columns]).alias("counts"))
             for number, name, item, columns in shown]
    return parts[0].unionAll(parts[1]).unionAll(parts[2])
