"""Session helpers: the shared work folder and lineage cuts.

Stored stages, side reports and streaming checkpoints live under one work
folder. It is read from the session: ``spark.tabloom.workDir`` when set,
otherwise a ``tabloom`` folder inside ``spark.checkpoint.dir`` (the folder a
cluster shares between executors). Only a local-mode session without either
setting gets a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spark.tabloom.workDir"


def _checkpoint_base(spark: SparkSession) -> str | None:
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    return None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, setting one only for local sessions without it."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        base = _checkpoint_base(spark)
        if base is None:
            if not sc.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
            base = tempfile.mkdtemp(prefix="tabloom-ckpt-")
        sc.setCheckpointDir(base)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for stored stages and reports."""
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = _checkpoint_base(spark)
    if base is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {WORK_DIR_CONF} or spark.checkpoint.dir to a shared folder")
        base = tempfile.mkdtemp(prefix="tabloom-work-")
        spark.conf.set(WORK_DIR_CONF, base)
        return base
    return base + "/tabloom"


def source_tag(path: str) -> str:
    """Short stable tag of an input folder, so stages of different inputs never mix."""
    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:12]


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Stable folder of one job over one input folder (stages that are reused)."""
    return f"{work_dir(spark)}/{job}/{source_tag(source)}"


def run_dir(spark: SparkSession, job: str, source: str) -> str:
    """Fresh folder for the side outputs of one run of a job."""
    return f"{job_dir(spark, job, source)}/runs/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: survives executor loss, unlike a local checkpoint."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store_spread(df: DataFrame) -> DataFrame:
    """``cut_lineage`` with the rows dealt evenly to all cores, for tables that a fit reads many times.

    A file gives no more tasks than it has row groups, each often a million rows, and every later pass would keep to those few.
    """
    return cut_lineage(df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, 1)))
