"""Session settings and the shared work folder.

Jobs that write intermediate or result tables put them under the folder that
the cluster names in ``spark.checkpoint.dir`` (a shared file system on a real
cluster).  The library never invents a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the library relies on; build_session applies them, and callers with
# their own session should apply them too.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # let Spark remove the checkpoint files of intermediates once unused
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# Rows per chunk when a series is split for order-dependent work.
CHUNK_ROWS_CONF = "candlewick.series.chunkRows"
DEFAULT_CHUNK_ROWS = 65536


def build_session(app_name: str = "candlewick", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the recommended settings plus any overrides in ``conf``."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        b = b.config(k.replace("__", "."), v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required, since results must land on storage
    every executor can reach.  A local-mode session without one (a single
    machine, as in tests) gets a fresh folder of its own.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder on shared storage"
            )
        d = tempfile.mkdtemp(prefix="candlewick-checkpoints-")
        spark.sparkContext.setCheckpointDir(d)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the checkpoint folder for one run of a job."""
    return f"{checkpoint_dir(spark)}/candlewick/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Compute ``df`` once and keep it in the checkpoint folder.

    Used where one intermediate result feeds two branches of a plan (a
    summary and the rows it is joined back to); without it Spark would
    recompute everything upstream for each branch.  The reliable checkpoint
    survives executor loss and keeps the partitioning, so later windows on
    the same keys need no new shuffle.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def chunk_rows(spark: SparkSession) -> int:
    """Rows per series chunk (``candlewick.series.chunkRows``, default 65536)."""
    return int(spark.conf.get(CHUNK_ROWS_CONF, str(DEFAULT_CHUNK_ROWS)))
