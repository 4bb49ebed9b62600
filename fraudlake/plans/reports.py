"""The six fraud reports over Silver and Gold, each in its own order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudlake.operators import alerts as al
from fraudlake.operators import features as ft
from fraudlake.operators import reports as rp


def run_reports(spark: SparkSession, silver: DataFrame, merchants: DataFrame, features: DataFrame,
                alerts: DataFrame, model_daily: DataFrame, as_of: str,
                limit: int | None = None) -> dict[str, DataFrame]:
    """Report name to DataFrame; ``limit`` keeps the first rows of each (a preview)."""
    reports = {
        "fraud_rate_by_category": rp.fraud_rate_by_category(silver, merchants, as_of, 365),
        "top_fraud_merchants": rp.top_fraud_merchants(silver, merchants, 10),
        "hourly_fraud_distribution": rp.hourly_distribution(silver, as_of, 365),
        "repeat_alert_customers": al.repeat_alert_customers(alerts, as_of, 7, 3),
        "daily_detection_metrics": al.detection_metrics(model_daily),
        "impossible_travel": ft.impossible_travel(features, 900.0),
    }
    if limit is not None:
        reports = {name: df.limit(limit) for name, df in reports.items()}
    return reports
