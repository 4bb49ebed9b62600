"""The nightly batch flow: history to Bronze, Silver, Gold and the six reports.

Each layer is written once and the next one reads the stored table, so the
deduplication shuffle runs once per night, the feature and alert jobs scan
Silver's event-date partitions, and every report prunes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlake.operators import quality as q
from fraudlake.plans.gold import refresh_gold
from fraudlake.plans.inputs import Inputs
from fraudlake.plans.reports import run_reports
from fraudlake.session import lake_root
from fraudlake.sources.tables import create_layers, read_table, refresh_catalog, table_path, write_table

# Of each report, in its numbered order: the column that names a row and its main figure.
REPORT_FIGURES = {
    "fraud_rate_by_category": ("mcc", "fraud_rate_pct"),
    "top_fraud_merchants": ("merchant_id", "fraud_amount"),
    "hourly_fraud_distribution": ("hour", "fraudulent"),
    "repeat_alert_customers": ("customer_id", "avg_probability"),
    "daily_detection_metrics": ("day", "recall_pct"),
    "impossible_travel": ("txn_id", "geo_speed_kmh"),
}


def run_nightly(spark: SparkSession, folder: str, as_of: str, root: str | None = None,
                report_root: str | None = None) -> dict[str, int]:
    """Rebuild every layer from the tables in ``folder``; returns written row counts.

    The layers are declared in the catalog, so SQL finds every stored table by name.
    Reports are written as Parquet under ``report_root`` (default
    ``<root>/reports``), one folder per report.
    """
    root = root or lake_root(spark, folder)
    create_layers(spark, root)
    inp = Inputs(spark, folder)
    counts = {"bronze": write_table(inp.bronze(), table_path(root, "bronze", "transactions"),
                                    ["event_date"])}
    bronze = read_table(spark, table_path(root, "bronze", "transactions"))
    silver, rejected = q.build_silver(bronze)
    counts["quarantine"] = write_table(rejected, table_path(root, "silver", "quarantine"))
    counts["silver"] = write_table(silver, table_path(root, "silver", "transactions"),
                                   ["event_date"])
    stored = Inputs(spark, folder, silver_path=table_path(root, "silver", "transactions"))
    counts["merchants"] = write_table(q.merchant_dimension(stored.silver()),
                                      table_path(root, "silver", "merchants"))
    refresh_catalog(spark, root)
    counts.update(refresh_gold(spark, stored.silver(), stored.scores(), root, as_of))
    reports = run_reports(
        spark, stored.silver(), stored.merchants(),
        read_table(spark, table_path(root, "gold", "features")),
        read_table(spark, table_path(root, "gold", "alerts")),
        read_table(spark, table_path(root, "gold", "model_daily")), as_of)
    out = report_root or f"{root.rstrip('/')}/reports"
    for name, df in reports.items():
        counts[f"report:{name}"] = write_table(df, f"{out}/{name}")
    return counts


def report_figures(spark: SparkSession, report_root: str) -> DataFrame:
    """The written reports in one table: report number, item and measure, one row per report row."""
    parts = []
    for number, (name, (item, measure)) in enumerate(REPORT_FIGURES.items(), 1):
        parts.append(read_table(spark, f"{report_root}/{name}").select(
            F.lit(number).alias("report"), F.col(item).cast("string").alias("item"),
            F.col(measure).cast("double").alias("measure")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
