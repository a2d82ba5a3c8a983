"""Session helpers for stand-alone jobs and tests."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def get_session(app_name: str = "eventlens", master: str | None = None) -> SparkSession:
    """Return the active session, or build one with settings the jobs rely on.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time; skew-join handling splits oversized join partitions.  Times are
    computed as epoch integers throughout, so results do not depend on the
    session time zone; UTC is set only so displayed timestamps read as UTC.
    """
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints: ``spark.checkpoint.dir`` when the cluster names one.

    Only when the setting is absent is a fresh folder named, in the warehouse,
    which a cluster shares too, and recorded so that later calls agree.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints-{uuid.uuid4().hex}"
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root

