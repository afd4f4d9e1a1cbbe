"""Session helpers: the shared work folder and fresh output folders.

Jobs that write intermediate tables, checkpoints or outputs put them under
the folder named by the session setting ``spark.checkpoint.dir``, which on a
cluster points to shared storage that every executor can reach.  A folder is
only created here when the session has none, as in local tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """Return the shared work folder, making the checkpoint directory usable.

    The folder comes from ``spark.checkpoint.dir``, else from a checkpoint
    directory already registered on the context.  Only a local-mode session
    without either gets a new temporary folder; on a cluster the setting must
    name shared storage.
    """
    sc = spark.sparkContext
    base = sc.getConf().get(_CHECKPOINT_KEY, None)
    if not base:
        registered = sc.getCheckpointDir()
        if registered:
            base = registered.rsplit("/", 1)[0]
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder on shared storage")
        base = tempfile.mkdtemp(prefix="basketlab-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the work folder for one job run."""
    return f"{work_dir(spark)}/basketlab/{name}-{uuid.uuid4().hex[:12]}"


def stored(df, name: str = "stage"):
    """Cut the lineage of ``df`` by writing it as a Parquet table under the work folder and reading it back.

    Unlike a checkpoint this computes ``df`` once, which matters where its
    last stage is costly, and later reads take only the columns they need.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df):
    """Cut the lineage of ``df`` by writing it to the reliable checkpoint folder."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
