"""Session-level settings that the jobs share: the work folder and the run clock."""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

#: Session setting that fixes the ingestion timestamp of a run (ISO-8601 text).
RUN_CLOCK_CONF = "spark.feedlake.runClock"

#: Session setting that overrides the folder jobs write their tables under.
WORK_DIR_CONF = "spark.feedlake.workDir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage (HDFS, S3, ABFS, ...): jobs
    write their tables and lineage checkpoints there so that they survive a lost
    executor. Only a local session without the setting gets a folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for checkpoints "
                "and job tables"
            )
        root = tempfile.mkdtemp(prefix="feedlake-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for the tables one job run writes.

    Each call gets a new folder under the shared checkpoint root (or under the
    ``spark.feedlake.workDir`` setting), so runs never collide and nothing has to
    be cleared first.
    """
    base = spark.conf.get(WORK_DIR_CONF, None) or f"{checkpoint_root(spark)}/feedlake-work"
    return f"{base.rstrip('/')}/{name}/{uuid.uuid4().hex}"


def run_clock(spark: SparkSession, at: datetime | str | None = None) -> datetime:
    """The one ingestion timestamp stamped on every row a run writes.

    An explicit ``at`` wins, then the ``spark.feedlake.runClock`` setting, then the
    current time. The value is fixed once per run, so every action of the run sees
    the same stamp (``current_timestamp`` would change between actions).
    """
    if at is None:
        at = spark.conf.get(RUN_CLOCK_CONF, None)
    if at is None:
        return datetime.now(timezone.utc).replace(microsecond=0)
    if isinstance(at, str):
        at = datetime.fromisoformat(at)
    if at.tzinfo is None:
        at = at.replace(tzinfo=timezone.utc)
    return at
