"""Operations checks over the stored tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from drainwatch.operators import quality as Q
from drainwatch.plans.labels_job import _folder_tag
from drainwatch.session import output_path
from drainwatch.sources.tables import Tables

BACKFILL_START = datetime(2024, 2, 1)
BACKFILL_END = datetime(2024, 3, 1)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per declared ledger rule, the number of stored rows that break it."""
    t = Tables(spark, data_dir)
    names = ["pools", "tokens", "pool_events", "lp_transfers", "token_transfers", "contract_flags"]
    return Q.constraint_violations({n: getattr(t, n) for n in names})


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events and pools touched per event type."""
    return Q.event_type_counts(Tables(spark, data_dir).pool_events)


def merge_pool_events(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Merge the landed events (as batch) into the event table (as existing) and write the result."""
    t = Tables(spark, data_dir)
    path = out_path or output_path(spark, "merged-pool-events-" + _folder_tag(data_dir))
    Q.merge_pool_events(t.pool_events, t.pool_events).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def slice_created_window(spark: SparkSession, data_dir: str, start: datetime = BACKFILL_START, end: datetime = BACKFILL_END) -> DataFrame:
    """Pools created inside one backfill window (start, end]."""
    return Q.slice_created_window(Tables(spark, data_dir).pools, start, end)


def slice_events_after_creation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events a launch study fetches: swaps within 31 days after pool creation, all mints and burns."""
    t = Tables(spark, data_dir)
    return Q.slice_events_after_creation(t.pool_events, t.pools)


def normalize_lp_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """LP transfers of known v2 pools in the ledger's typed shape."""
    t = Tables(spark, data_dir)
    return Q.normalize_lp_transfers(t.lp_transfers, t.pools)
