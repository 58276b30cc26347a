"""Tables that are replaced in one step: each write is a version of its own, and readers take the last one published.

A version is published by one more small file in the list of versions, once all of its data is written. A run that stops
before leaves the table as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drainwatch.session import read_if_there

_LIST = "version string, number bigint"


def _last(spark: SparkSession, root: str) -> tuple[str | None, int]:
    versions = read_if_there(spark, root + "/versions", _LIST)
    last = versions and versions.agg(F.max(F.struct("number", "version")).alias("v")).select("v.version", "v.number").first()
    return (last["version"], last["number"]) if last and last["version"] else (None, 0)


def publish(table: DataFrame, root: str) -> None:
    """Write ``table`` as the new version below ``root``; it may be computed from the version before."""
    spark, version = table.sparkSession, uuid.uuid4().hex
    table.write.parquet(f"{root}/data/{version}")
    spark.createDataFrame([(version, _last(spark, root)[1] + 1)], _LIST).coalesce(1).write.mode("append").parquet(root + "/versions")


def read_published(spark: SparkSession, root: str) -> DataFrame | None:
    """The last published version, or None if there is none yet."""
    version, _ = _last(spark, root)
    return spark.read.parquet(f"{root}/data/{version}") if version else None
