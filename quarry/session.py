"""Session helpers: building a session and finding the shared working folder.

Jobs that save models, write result tables or cut lineage need a folder that every executor can
reach. On a cluster that folder is the one named by ``spark.checkpoint.dir``; it is read from the
session and never invented. Only a local-mode session without that setting (a laptop or a test)
gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

_LOCAL_DIRS: dict[str, str] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "quarry",
                  extra: dict[str, str] | None = None, driver_memory: str = "8g") -> SparkSession:
    """A session with adaptive execution on, the UI off and UTC timestamps."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, models and written tables.

    Taken from ``spark.checkpoint.dir``. A local-mode session without it gets one temporary
    folder per application, which also becomes the checkpoint folder. A cluster session without
    it is an error: a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    app = sc.applicationId
    if app not in _LOCAL_DIRS:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running quarry jobs on a cluster")
        folder = tempfile.mkdtemp(prefix="quarry-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(os.path.join(folder, "checkpoints"))
        _LOCAL_DIRS[app] = folder
    return _LOCAL_DIRS[app]


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a DataFrame without lineage.

    Iterative jobs call this (directly or through ``RoundKeeper``) so plans stay small and a lost
    executor recomputes a few rounds, not the whole history.
    """
    shared_dir(df.sparkSession)
    # Persist first: a reliable checkpoint otherwise computes the plan twice, once for the
    # triggering job and once more to write the files.
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


class RoundKeeper:
    """Holds the state tables of an iterative job.

    ``keep`` persists the new round's table; the caller's next action materialises it, after which
    ``settle`` releases the tables of earlier rounds. Every ``every`` rounds the table is instead
    checkpointed to the shared folder, so a lost executor recomputes at most ``every`` rounds and
    plans stay short. Only the latest table stays cached.
    """

    def __init__(self, every: int = 5):
        self.every = every
        self.rounds = 0
        self._held: list[DataFrame] = []

    def keep(self, df: DataFrame) -> DataFrame:
        self.rounds += 1
        if self.rounds % self.every == 0:
            out = cut_lineage(df)
        else:
            out = df.persist(StorageLevel.MEMORY_AND_DISK)
            self._held.append(out)
        return out

    def settle(self, current: DataFrame) -> None:
        """Release every held table except ``current`` (which must already be materialised)."""
        keep = []
        for df in self._held:
            if df is current:
                keep.append(df)
            else:
                df.unpersist()
        self._held = keep

    def finish(self, df: DataFrame) -> DataFrame:
        """Checkpoint the final table and release everything else."""
        out = cut_lineage(df)
        self.settle(out)
        return out
