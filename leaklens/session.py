"""Session helpers: shared storage locations and local sessions for tools and tests."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder that the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage, save models or keep stream checkpoints write below it,
    so that every executor (and a restarted driver) sees the same files.  There is
    no fallback: a folder that only one machine sees would lose data on a cluster.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        raise ValueError(
            f"{CHECKPOINT_CONF} is not set: start the session with it naming a folder that the driver and all "
            "executors share (leaklens.session.local_session sets one for a single machine)"
        )
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared root."""
    return "/".join([shared_root(spark), *parts])


def new_run_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder below the shared root for one run of ``name``."""
    return shared_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def local_session(
    cores: str = "*", shuffle_partitions: int = 8, app: str = "leaklens", storage: str | None = None
) -> SparkSession:
    """A single-machine session with the settings the analytics assume.

    ``storage`` is the folder for stored tables, models and checkpoints; without
    it a new temporary folder is made (on one machine every task sees it).

    ANSI mode stays on; the session time zone is pinned to UTC because all
    test times are zone-less; AQE is on so that small shuffles coalesce and
    skewed joins split at run time.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config(CHECKPOINT_CONF, storage or tempfile.mkdtemp(prefix="leaklens-"))
        .getOrCreate()
    )
