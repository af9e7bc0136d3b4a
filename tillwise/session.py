"""Session construction and the shared work folder.

Jobs that persist state (models, stage outputs, streaming checkpoints,
incremental tables) place it under the cluster's shared checkpoint folder,
read from the session (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import hashlib
import json
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "tillwise", extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are written for.

    ANSI mode stays on, AQE re-plans joins and coalesces partitions, and the
    session time zone is pinned so timestamp-without-zone arithmetic is stable.
    Without ``shuffle_partitions`` the cluster's own setting applies.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        # Remove reliable checkpoints once their DataFrames are garbage-collected.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    When the session names none and runs in local mode (tests, a laptop), a
    fresh folder is created and registered; on a cluster a missing setting is
    an error, because a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillwise-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")


def work_folder(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder for one job's outputs under the shared checkpoint folder.

    With ``fresh`` each call gets a new, unused folder so that runs never
    overwrite each other.
    """
    root = checkpoint_root(spark)
    suffix = f"-{uuid.uuid4().hex[:12]}" if fresh else ""
    return f"{root}/tillwise/{name}{suffix}"


def stable_folder(spark: SparkSession, name: str, identity: dict) -> str:
    """A folder under the shared checkpoint folder named by ``identity``.

    Jobs that resume (staged runs, incremental stores) use it so that a
    restart with the same inputs and settings finds its earlier state.
    """
    digest = hashlib.sha1(json.dumps(identity, sort_keys=True, default=str)
                          .encode()).hexdigest()[:16]
    return work_folder(spark, f"{name}/{digest}", fresh=False)
