"""Results that must stay whole when data spans several partitions, dates or micro-batches."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import data_dir
from fraudlake.operators.quality import merge_increment
from fraudlake.plans.inputs import Inputs


def test_merge_leaves_no_row_in_an_emptied_date(spark, scratch_dir):
    row = Inputs(spark, data_dir("sf0.001")).silver().limit(1)
    moved = row.withColumn("event_ts", F.col("event_ts") - F.expr("INTERVAL 2 DAYS")).withColumn(
        "event_date", F.date_sub("event_date", 2))
    path = os.path.join(scratch_dir, "silver")
    row.write.partitionBy("event_date").parquet(path)
    merge_increment(spark, path, moved)
    assert [r.event_ts for r in spark.read.parquet(path).collect()] == [moved.first().event_ts]
