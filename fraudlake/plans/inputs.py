"""Loading the input tables of a job from a folder of Parquet files.

A folder holds ``txn_events`` (the raw history), ``txn_messages`` (the framed
Avro feed), ``model_scores``, ``merchants``, ``fraud_confirmations`` and
``avro_schemas``, one Parquet file or directory each.  Derived inputs (Bronze, Silver, scored Silver) are
built lazily, so Catalyst prunes the columns and pushes filters of each job
down to the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fraudlake.operators.quality import build_silver
from fraudlake.schema import (
    CONFIRMATION_SCHEMA, MERCHANT_SCHEMA, MESSAGE_SCHEMA, RAW_HISTORY_SCHEMA, SCORE_SCHEMA, SILVER_COLUMNS,
)
from fraudlake.sources.history import read_transactions, to_bronze
from fraudlake.sources.scores import with_chosen_score
from fraudlake.sources.tables import read_input, stored


@dataclass
class Inputs:
    """Input tables of one data set.

    ``silver_path`` points at a stored Silver table (as ``build_silver``
    writes it); without it, Silver is derived from the raw history.
    """

    spark: SparkSession
    folder: str
    silver_path: str | None = None

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def raw_history(self) -> DataFrame:
        return read_transactions(self.spark, self.path("txn_events"), "parquet", RAW_HISTORY_SCHEMA)

    def bronze(self) -> DataFrame:
        return to_bronze(self.raw_history())

    def silver(self, materialize: bool = False) -> DataFrame:
        """Silver rows; ``materialize`` writes them once, as Parquet.

        Jobs that read Silver in several branches materialize it, so the
        deduplication shuffle runs once and every branch scans the result.
        """
        if self.silver_path:
            return self.spark.read.parquet(self.silver_path).select(*SILVER_COLUMNS)
        silver = build_silver(self.bronze())[0]
        if materialize:
            silver = stored(silver)
        return silver

    def rejected(self) -> DataFrame:
        return build_silver(self.bronze())[1]

    def scores(self) -> DataFrame:
        return read_input(self.spark, self.folder, "model_scores", SCORE_SCHEMA)

    def confirmations(self) -> DataFrame:
        return read_input(self.spark, self.folder, "fraud_confirmations", CONFIRMATION_SCHEMA)

    def scored_silver(self) -> DataFrame:
        return with_chosen_score(self.silver(), self.scores())

    def merchants(self) -> DataFrame:
        return read_input(self.spark, self.folder, "merchants", MERCHANT_SCHEMA)

    def messages(self) -> DataFrame:
        return read_input(self.spark, self.folder, "txn_messages", MESSAGE_SCHEMA)

    def avro_schemas(self) -> DataFrame:
        return read_input(self.spark, self.folder, "avro_schemas")
