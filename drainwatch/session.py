"""Session settings and the shared folder used for checkpoints and written tables."""

from __future__ import annotations

import os
import tempfile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "drainwatch") -> SparkSession:
    """A session with the settings the jobs assume (UTC, ANSI, AQE)."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Folder for reliable checkpoints and written tables.

    Uses the checkpoint folder the session already has (spark.checkpoint.dir). When it is unset, only a
    local-mode session gets a fresh folder of its own; a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    if not (sc.master or "").startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="drainwatch-"))
    return sc.getCheckpointDir()


def never_broadcast(rows: DataFrame) -> DataFrame:
    """``rows`` for joins that sort and merge, for tables that grow with the launches.

    Spark goes by the size of the compressed files, or of what a checkpoint was computed from. Both can be far below the size
    of the rows, which would then all go through the driver, once for each join.
    """
    return rows.hint("merge")


def read_if_there(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is none yet; any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def output_path(spark: SparkSession, name: str) -> str:
    """Folder of a written table or model below the shared root (drainwatch.output.dir overrides)."""
    root = spark.conf.get("drainwatch.output.dir", None)
    if not root:
        root = os.path.join(checkpoint_root(spark), "drainwatch-tables")
    return root.rstrip("/") + "/" + name
