"""What the nightly tables and the features keep small."""

from __future__ import annotations

import os

from fraudlake.operators import features
from fraudlake.sources.tables import write_table


def test_stored_tables_are_compressed_with_zstd(spark, tmp_path):
    assert write_table(spark.range(10), str(tmp_path / "t")) == 10
    parts = [name for name in os.listdir(tmp_path / "t") if name.startswith("part-")]
    assert parts and all(name.endswith(".zstd.parquet") for name in parts)


def test_previous_bucket_is_passed_on_without_the_transaction_id(spark):
    home = spark.createDataFrame([], "txn_id string, customer_id string, amount decimal(12,2), lat double, lon double, "
                                     "_ms bigint, _b bigint")
    assert features._bucket_summary(home).schema["_prev"].dataType.names == ["ms", "lat", "lon"]
