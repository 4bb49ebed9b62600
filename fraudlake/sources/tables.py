"""Reading the input tables and writing the Bronze, Silver and Gold tables."""

from __future__ import annotations

import logging
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fraudlake.session import checkpoint_dir

log = logging.getLogger("fraudlake")

# Databases and tables of the three layers; the locations are relative to the
# lake root and Bronze/Silver are partitioned by event date.
LAYER_TABLES = {
    "bronze": {"transactions": ["event_date"]},
    "silver": {"transactions": ["event_date"], "merchants": [], "quarantine": []},
    "gold": {"features": [], "alerts": [], "model_daily": [], "customer_profiles": []},
}


def table_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def read_input(spark: SparkSession, folder: str, name: str, schema=None) -> DataFrame:
    """Read one input table ``name`` stored as Parquet in ``folder``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                fmt: str = "parquet") -> int:
    """Overwrite the table at ``path`` and return the number of rows written."""
    return write_measured(df, path, {}, partition_by, fmt)["rows"]


def write_measured(df: DataFrame, path: str, measures: dict[str, Column], partition_by: list[str] | None = None,
                   fmt: str = "parquet", columns: list[str] | None = None) -> dict[str, int]:
    """Overwrite the table at ``path``; returns its ``rows`` and further counts, taken while writing.

    ``measures`` are aggregates over the written rows, and ``columns`` are those to
    write, if a measure needs others too.
    """
    counts = Observation()
    df = df.observe(counts, F.count(F.lit(1)).alias("rows"), *[m.alias(name) for name, m in measures.items()])
    df = df.select(*columns) if columns else df
    if partition_by:
        # cluster rows by the partition columns, so each task writes a few
        # partition folders instead of a small file into every folder;
        # adaptive execution splits a large partition value into
        # advisory-size tasks and merges small ones
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "parquet":
        writer = writer.option("compression", "zstd")  # about a third smaller than Spark's default
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    try:
        found = counts.get
    except Py4JJavaError:  # Spark takes no measures where it knows beforehand that there are no rows
        found = {"rows": 0, **dict.fromkeys(measures, 0)}
    log.info("wrote %d rows to %s", found["rows"], path)
    return found


def replace_days(rows: DataFrame, path: str, days: list) -> None:
    """Replace the ``event_date`` partitions of ``days`` by ``rows``; doing it twice changes nothing.

    A day without rows is overwritten with an empty file.
    """
    (rows.hint("rebalance", "event_date").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(path))
    filled = {r[0] for r in rows.select("event_date").distinct().collect()}
    for day in set(days) - filled:
        rows.limit(0).drop("event_date").write.mode("overwrite").parquet(f"{path.rstrip('/')}/event_date={day}")


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet to the shared checkpoint folder and read back.

    For results that several branches of a job read: each reads only the columns it
    needs, and a lost executor costs no more than reading again.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_tables(tables: dict[str, DataFrame], root: str, layer: str = "gold",
                 fmt: str = "parquet") -> dict[str, int]:
    """Overwrite each table under ``root/layer`` and return the written row counts."""
    counts = {name: write_table(df, table_path(root, layer, name),
                                LAYER_TABLES.get(layer, {}).get(name), fmt)
              for name, df in tables.items()}
    if tables:
        refresh_catalog(next(iter(tables.values())).sparkSession, root)
    return counts


def refresh_catalog(spark: SparkSession, root: str) -> None:
    """Let the tables of ``create_layers`` see what is stored under ``root``, new partitions included."""
    for layer, tables in LAYER_TABLES.items():
        for name, partitions in tables.items():
            table = f"{layer}.{name}"
            if spark.catalog.tableExists(table) and path_exists(spark, table_path(root, layer, name)):
                if partitions:
                    spark.sql(f"MSCK REPAIR TABLE {table} SYNC PARTITIONS")
                spark.catalog.refreshTable(table)


def register_tables(spark: SparkSession, root: str, names: dict[str, str],
                    fmt: str = "parquet") -> list[str]:
    """Expose stored tables as temporary views; returns the names that are missing.

    ``names`` maps a view name to a ``layer/table`` location under ``root``.
    """
    missing = []
    for view, rel in names.items():
        path = f"{root.rstrip('/')}/{rel}"
        if path_exists(spark, path):
            spark.read.format(fmt).load(path).createOrReplaceTempView(view)
        else:
            missing.append(view)
    return missing


def create_layers(spark: SparkSession, root: str, fmt: str = "parquet") -> list[str]:
    """Idempotently create the bronze/silver/gold databases and their tables.

    Each table is an external table at ``root/layer/name`` and shows the rows that
    are stored there already; creating twice changes nothing.  External tables that
    were declared for another root are declared anew for this one, and the files of
    the other root stay.  Returns the qualified table names.
    """
    from fraudlake.schema import TXN_SCHEMA

    txn_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in TXN_SCHEMA.fields)
    ddl = {
        ("bronze", "transactions"): txn_ddl + ", event_date date",
        ("silver", "transactions"): txn_ddl + ", event_date date",
        ("silver", "merchants"): "merchant_id string, merchant_name string, mcc int, country string",
        ("silver", "quarantine"): txn_ddl + ", event_date date, reason string",
        ("gold", "features"): ("txn_id string, customer_id string, event_ts timestamp, "
                               "log_amount double, txn_count_5m int, amount_sum_60m decimal(12,2), "
                               "amount_z double, geo_distance_km double, geo_speed_kmh double, "
                               "merchant_fraud_rate double, new_device int, odd_hour int"),
        ("gold", "alerts"): ("alert_id string, txn_id string, customer_id string, "
                             "alert_ts timestamp, probability double, risk_tier string"),
        ("gold", "model_daily"): ("day date, true_positives int, false_positives int, "
                                  "false_negatives int"),
        ("gold", "customer_profiles"): ("customer_id string, txn_count bigint, amount_mean double, "
                                        "amount_stddev double, last_event_ts timestamp, last_lat double, "
                                        "last_lon double, device_count bigint"),
    }
    created = []
    for layer, tables in LAYER_TABLES.items():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
        for name, parts in tables.items():
            part = f" PARTITIONED BY ({', '.join(parts)})" if parts else ""
            if _declared_elsewhere(spark, f"{layer}.{name}", table_path(root, layer, name)):
                spark.sql(f"DROP TABLE {layer}.{name}")
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {layer}.{name} ({ddl[(layer, name)]}) "
                f"USING {fmt}{part} LOCATION '{table_path(root, layer, name)}'")
            created.append(f"{layer}.{name}")
    refresh_catalog(spark, root)
    return created


def _declared_elsewhere(spark: SparkSession, table: str, path: str) -> bool:
    """Whether ``table`` is an external table at another location (dropping it keeps its files)."""
    if not spark.catalog.tableExists(table):
        return False
    about = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    here = jpath.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(jpath)
    there = spark._jvm.org.apache.hadoop.fs.Path(about["Location"])
    return about["Type"] == "EXTERNAL" and here.toUri().getPath() != there.toUri().getPath()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly distributed) file system."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def set_file_order(spark: SparkSession, folder: str) -> None:
    """Set the modification times of the folder's part files to follow their numbers, a second apart."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    parts = sorted((s for s in fs.listStatus(jpath) if s.getPath().getName().startswith("part-")),
                   key=lambda s: s.getPath().getName())
    if parts:
        first = max(s.getModificationTime() for s in parts) - 1000 * len(parts)
        for i, status in enumerate(parts):
            fs.setTimes(status.getPath(), first + 1000 * i, -1)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file at ``path``."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.create(jpath, True).close()


def list_names(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Names of the entries of ``folder`` that start with ``prefix`` (none if it is missing)."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(jpath)]
    return sorted(n for n in names if n.startswith(prefix))
