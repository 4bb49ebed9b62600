"""Reports from daily counts equal those over all transactions."""

from __future__ import annotations

from pathlib import Path

from compare import assert_same_rows, data_dir, spark_rows
from fraudlake.operators import daily_counts as dc
from fraudlake.operators import quality as q
from fraudlake.plans.inputs import Inputs
from fraudlake.sources.tables import write_table


def files(folder):
    return {str(p) for p in Path(folder).rglob("part-*")}


def test_counting_goes_on_after_a_stop(spark, tmp_path):
    inp = Inputs(spark, data_dir("sf0.001"))
    silver, counts = f"{tmp_path}/silver", f"{tmp_path}/counts"
    rows = inp.silver()
    write_table(rows.where("event_date < '2026-03-20'"), silver, ["event_date"])
    write_table(dc.count_days(spark.read.parquet(silver), inp.scores(), 0.55), counts, ["event_date"])
    q.merge_increment(spark, silver, rows.where("event_date = '2026-03-20'"))  # merged, but stopped before counting
    dc.close_days(spark, silver, counts, rows.where("event_date > '2026-03-20'"), inp.scores(), 0.55)
    want = dc.count_days(spark.read.parquet(silver), inp.scores(), 0.55)
    assert_same_rows(spark_rows(spark.read.parquet(counts).select(want.columns)), spark_rows(want))
