"""Rebuilding the Gold layer from Silver and the score log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlake.operators.alerts import daily_confusion, raise_alerts
from fraudlake.operators.features import feature_table
from fraudlake.sources.scores import with_chosen_score
from fraudlake.sources.tables import refresh_catalog, stored, table_path, write_measured, write_table


def pipeline_summary(features: DataFrame, alerts: DataFrame, max_kmh: float = 900.0,
                     min_alerts: int = 3) -> dict[str, int]:
    """The two summary counts of stored Gold tables; ``refresh_gold`` takes them while writing."""
    fast = features.filter(F.col("geo_speed_kmh") > max_kmh).count()
    repeat = (alerts.groupBy("customer_id").count()
                    .filter(F.col("count") >= min_alerts).count())
    return {"impossible_travel_rows": int(fast), "repeat_customers": int(repeat)}


def refresh_gold(spark: SparkSession, silver: DataFrame, scores: DataFrame, root: str,
                 as_of: str, threshold: float = 0.55, max_kmh: float = 900.0,
                 min_alerts: int = 3) -> dict[str, int]:
    """Overwrite Gold features, alerts and model-daily tables; return their counts.

    All counts are taken while the tables are written: rows, transactions above
    ``max_kmh`` (rounded speed), and customers with ``min_alerts`` alerts or more.
    """
    scored = stored(with_chosen_score(silver, scores).select(
        "txn_id", "customer_id", "event_ts", "is_fraud", "probability"))
    features = write_measured(feature_table(silver), table_path(root, "gold", "features"),
                              {"fast": F.count_if(F.col("geo_speed_kmh") > max_kmh)})
    alerts = raise_alerts(scored, threshold)
    # every customer with enough alerts has exactly one of this number
    number = F.row_number().over(Window.partitionBy("customer_id").orderBy("txn_id"))
    alert_counts = write_measured(alerts.withColumn("number", number), table_path(root, "gold", "alerts"),
                                  {"repeat": F.count_if(F.col("number") == min_alerts)}, columns=alerts.columns)
    days = write_table(daily_confusion(spark, scored, as_of, 30, threshold), table_path(root, "gold", "model_daily"))
    refresh_catalog(spark, root)
    return {"feature_rows": features["rows"], "alert_rows": alert_counts["rows"], "daily_rows": days,
            "impossible_travel_rows": features["fast"], "repeat_customers": alert_counts["repeat"]}
