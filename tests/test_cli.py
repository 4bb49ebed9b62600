"""The command-line runner lists the jobs and runs one."""

from __future__ import annotations

import sys

from compare import data_dir
from fraudlake.__main__ import available, main


def test_every_job_is_runnable_from_the_command_line():
    jobs = available()
    assert {"build_silver", "fraud_rate_by_category", "train_fraud_model", "live_alerts",
            "stream_to_bronze", "refresh_gold"} <= set(jobs)
    assert not any(name.startswith("_") for name in jobs)


def test_runner_writes_a_result(spark, scratch_dir, monkeypatch):
    out = f"{scratch_dir}/report"
    monkeypatch.setattr(sys, "argv", ["fraudlake", "hourly_fraud_distribution",
                                      data_dir("sf0.001"), "--out", out])
    main()
    assert spark.read.parquet(out).count() > 0
