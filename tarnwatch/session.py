"""Session helpers: shared scratch locations and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Row bound under which a narrow dimension side (ids, coordinates, a few
# values) is broadcast explicitly, a few tens of MB at most.  Above it the join
# is left to the planner: a sort-merge join whose skewed keys adaptive
# execution splits, or an adaptive broadcast when the runtime size is small.
BROADCAST_ROW_LIMIT = 500_000


def cluster_settings(cores: int | None = None) -> dict[str, str]:
    """Session settings the jobs are written for; callers may override any of them.

    Adaptive execution re-plans at shuffle boundaries: it coalesces small
    shuffle partitions to ~128 MB, splits skewed join partitions (a pond or
    station holding a large share of rows), and turns joins into broadcasts
    when a side turns out small at run time.  Shuffles start with many
    partitions so that coalescing, not spilling, decides the final count.
    Time is UTC so dates parsed from text do not shift.
    """
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": "128m",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Checkpoint files of DataFrames that are no longer referenced are removed by Spark itself.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if cores:
        settings["spark.sql.shuffle.partitions"] = str(max(200, 4 * cores))
    return settings


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh private folder, which is
    then registered as the session's checkpoint directory.  On a cluster the
    setting is required, because a machine-local folder is not visible to
    executors.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc = spark.sparkContext
    ctx_dir = sc.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder when running on a cluster"
        )
    local = tempfile.mkdtemp(prefix="tarnwatch-")
    sc.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def join_path(base: str, *parts: str) -> str:
    if "://" in base:
        return "/".join([base.rstrip("/")] + [p.strip("/") for p in parts])
    return os.path.join(base, *parts)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when it provably holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the side turns out large; in that case the frame is returned unhinted and
    the planner shuffles both sides.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably (to the checkpoint root) and return it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
