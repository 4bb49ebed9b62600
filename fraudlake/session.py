"""Session settings and shared storage locations.

Jobs never assume a machine-local scratch folder on a cluster: intermediate
tables and Silver/Gold outputs live under the shared folder that the cluster
names in ``spark.checkpoint.dir`` (or under ``spark.fraudlake.lakeRoot`` when a
team wants its tables elsewhere).  Only a local-mode session without any
setting gets a fresh private folder, as in tests.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

LAKE_ROOT_CONF = "spark.fraudlake.lakeRoot"

# Settings the jobs are designed for; AQE coalesces small shuffles, converts
# joins whose runtime side is small into broadcasts and splits skewed join
# partitions (one marketplace merchant holds about a tenth of all rows).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # remove checkpoint files of DataFrames that are no longer referenced
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "fraudlake",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """``key`` set to ``value`` inside, and as it was before afterwards."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up on first use.

    The cluster's ``spark.checkpoint.dir`` wins.  Without it, a local-mode
    session gets a private folder; any other master must name one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="fraudlake-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def lake_root(spark: SparkSession, source_dir: str | None = None) -> str:
    """Root folder of the Bronze/Silver/Gold tables built from ``source_dir``.

    Outputs of different inputs never share a folder, so jobs over two data
    sets can run side by side.
    """
    base = spark.conf.get(LAKE_ROOT_CONF, None)
    if not base:
        base = checkpoint_dir(spark).rstrip("/") + "/lake"
    if source_dir is None:
        return base
    token = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/{token}"
