"""Where jobs keep checkpoints and the tables they write.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
(or the context's checkpoint directory). Each run takes a fresh sub-folder, so
a run never touches the output of another. Only a local-mode session without
such a setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to a fresh temporary one only in local mode when unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:  # a remote session: only its configuration is visible
        sc = None
    if sc is not None:
        root = sc.getCheckpointDir() or root
    if root:
        return root.rstrip("/")
    if sc is None or not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tradewind-"))
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/{job}/{uuid.uuid4().hex}"


def small_enough_to_broadcast(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1`` of them."""
    return df.limit(max_rows + 1).count() <= max_rows


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and written under the shared checkpoint folder, its lineage cut.

    For a small intermediate result that feeds both a scalar and the final
    output, so the work behind it runs once. Needs a checkpoint folder every
    executor can reach (see ``shared_root``).
    """
    root = shared_root(df.sparkSession)
    try:
        sc = df.sparkSession.sparkContext
    except Exception:  # a remote session checkpoints where its server is configured to
        sc = None
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return df.checkpoint(eager=True)
