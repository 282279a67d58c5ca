"""Session settings every job relies on, and the shared folder jobs write to."""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Business timestamps carry no zone and are read as UTC; hours, weekdays and
# day boundaries are therefore taken in UTC whatever the machine's zone is.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings above on the session (cheap; safe to call often)."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (it is the shared store for checkpoints and
    intermediate tables).  Only a local-mode session without the setting gets
    a fresh private folder, as tests do.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master or ""
        if master != "local" and not master.startswith("local["):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every "
                "executor can reach"
            )
        path = tempfile.mkdtemp(prefix="cartlake-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_run_root(spark: SparkSession, label: str = "lake") -> str:
    """A fresh folder under the shared folder for one run's tables."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return os.path.join(shared_dir(spark), f"{label}-{stamp}-{uuid.uuid4().hex[:8]}")


def run_timestamp() -> _dt.datetime:
    """Processing time of a run, whole seconds, with its zone (UTC): Spark reads a time without one in the machine's."""
    return _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)


def iso_text(moment: _dt.datetime) -> str:
    """A moment as text in UTC, without a zone, as the extracts write theirs."""
    return moment.astimezone(_dt.timezone.utc).replace(tzinfo=None).isoformat() if moment.tzinfo else moment.isoformat()


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is none; any other failure to read it is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def new_batch_id() -> str:
    """Eight-character id shared by every table a run writes."""
    return uuid.uuid4().hex[:8]
