"""Spark session helpers.

Jobs never create their own session; they receive one.  ``configure`` sets
the few SQL options the jobs rely on, and ``checkpoint_root`` returns the
shared folder that the cluster names for checkpoints.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# SQL options the jobs depend on.  Repeated JSON keys resolve to the last
# value, the session clock is UTC, and Arrow batches stay small because a
# batch of captured pages carries whole HTML documents.  Typed JSON items are
# a hundred-odd columns wide, above the default field limit of whole-stage
# code generation; the higher limit keeps them compiled (Spark falls back to
# interpreted evaluation on its own if a generated method grows too large).
JOB_SETTINGS = {
    "spark.sql.codegen.maxFields": "1000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``JOB_SETTINGS`` to a running session and return it."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def local_session(app: str = "tianguis", cores: str = "*", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Build a local session for tests and single-machine runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    It comes from ``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``.
    Jobs that cut lineage or keep streaming state need it.  A session that runs on one
    machine (``local[...]``) gets a temporary folder where none is set; on a cluster the
    jobs fail early instead of writing to a machine-local folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[[^-]*\])?", sc.master):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tianguis-checkpoints-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "this job needs a shared checkpoint folder: set spark.checkpoint.dir "
            "or call SparkContext.setCheckpointDir")
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{purpose}-{uuid.uuid4().hex}") if "://" not in root else \
        f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def has_checkpoint_root(spark: SparkSession) -> bool:
    try:
        checkpoint_root(spark)
    except RuntimeError:
        return False
    return True


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Jobs whose branches all read one expensive input (parsed pages) cut its
    lineage here, so it is computed once and a lost executor does not redo it.
    Without a shared checkpoint folder the lineage is kept: the result is the
    same, and each branch recomputes its input.
    """
    if not has_checkpoint_root(df.sparkSession):
        return df
    return df.checkpoint(eager=True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet in the session's shared checkpoint folder and read it back.

    Later steps read the file, so the plan stays short and a lost executor does not bring
    back earlier work.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
