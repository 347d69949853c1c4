"""Session-level settings the jobs rely on, and where jobs keep their files.

Jobs that write (tables, streaming checkpoints, RDD checkpoints of iterative algorithms) put their files
under the shared folder named by ``spark.checkpoint.dir``. It is read from the session, never invented:
on a cluster it must be a location every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output and checkpoints, from ``spark.checkpoint.dir``.

    Only a single-machine ``local`` master without the setting gets a private temporary folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    try:
        sc = spark.sparkContext
    except PySparkNotImplementedError:  # Spark Connect: only the session setting is visible
        sc = None
    if not root and sc is not None:
        root = sc.getCheckpointDir()
    if not root and sc is not None and sc.master.startswith("local"):
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ingestflow-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set: point it at a shared folder (for example an object store "
            "prefix) where jobs may keep tables and checkpoints"
        )
    return root.rstrip("/")


def new_job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/ingestflow/{job}/{uuid.uuid4().hex}"


def job_home(spark: SparkSession, job: str, *source: str) -> str:
    """The folder under the shared root where every run of ``job`` on the same ``source`` keeps its progress."""
    return f"{shared_root(spark)}/ingestflow/{job}/{uuid.uuid5(uuid.NAMESPACE_URL, chr(10).join(source)).hex}"


def ensure_rdd_checkpoints(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write to the shared root when the context has no folder yet."""
    try:
        sc = spark.sparkContext
    except PySparkNotImplementedError:  # Spark Connect checkpoints on the server
        return
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_root(spark)}/ingestflow/rdd-checkpoints")


def land(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared root and read it back: later steps neither repeat
    its work nor depend on the executors that did it."""
    path = new_job_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def use_last_duplicate_json_key(spark: SparkSession) -> None:
    """Parse JSON objects with repeated keys the way Python and ``from_json`` do: the last value wins.

    Spark's variant parser refuses such objects by default; responses in the wild do carry them.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
