"""Session construction and shared scratch space.

Settings favour runtime re-planning: adaptive execution coalesces small
shuffle partitions, splits skewed join partitions and turns a sort-merge join
into a broadcast join only once the real size of a side is known to be below
the broadcast threshold.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str = "marquee", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution and a UTC clock."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false").config(
        "spark.ui.showConsoleProgress", "false")
    for key, value in ADAPTIVE_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder.

    On a cluster this is `spark.checkpoint.dir`, a folder every executor can
    reach; a cluster session that names none is refused, since its executors
    could not read each other's files. In a local session a fresh private
    folder is created and registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="marquee-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def checkpointed(df):
    """Materialise a DataFrame once in the shared checkpoint folder and cut its lineage.

    Used for small intermediate results that feed several branches (a ranked
    list, a metric table) and for the per-round state of iterative jobs, so
    later steps never recompute them and a lost executor never replays a long
    lineage.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared checkpoint folder.

    Jobs that must materialise data (model folders, stream checkpoints,
    exported copies of tables) write below this path, which is unique per call, so a run
    never touches data it did not create.
    """
    base = ensure_checkpoint_dir(spark)
    return base.rstrip("/") + "/marquee-" + label + "-" + uuid.uuid4().hex[:12]
