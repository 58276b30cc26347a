"""Streaming jobs of a data folder: the folder's table files are read as landing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from drainwatch.plans.labels_job import _folder_tag
from drainwatch.session import output_path
from drainwatch.sources.tables import Tables
from drainwatch.streaming import jobs as SJ


def _root(spark: SparkSession, name: str, data_dir: str) -> str:
    return output_path(spark, f"stream-{name}-{_folder_tag(data_dir)}")


def _landing(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """The stream of a table that is a folder of part files, or a single file beside those of other tables."""
    name = f"{table}.parquet"
    files = spark.read.parquet(f"{data_dir}/{name}").inputFiles()
    if files and files[0].endswith("/" + name):
        return SJ.file_stream(spark, data_dir, table, glob=name)
    return SJ.file_stream(spark, f"{data_dir}/{name}", table)


def stream_pool_reserves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool reserves and event counts maintained as pool events stream in (repeats ignored)."""
    root = _root(spark, "reserves", data_dir)
    events = _landing(spark, data_dir, "pool_events")
    return SJ.run_aggregate(spark, SJ.pool_reserves_stream(events), root + "/result", root + "/checkpoint")


def stream_hourly_pool_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly per-pool swaps, mints, burns and quote volume kept current as events stream in."""
    root = _root(spark, "hourly", data_dir)
    events = _landing(spark, data_dir, "pool_events")
    return SJ.run_aggregate(spark, SJ.hourly_activity_stream(events), root + "/result", root + "/checkpoint")


def stream_removal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for privileged removals as pool events stream in; each alert emitted once."""
    root = _root(spark, "alerts", data_dir)
    t = Tables(spark, data_dir)
    events = _landing(spark, data_dir, "pool_events")
    return SJ.removal_alerts(spark, events, t.pools, t.quote_assets, t.tokens, t.lp_transfers, root)


def stream_subgraph_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw indexer records ingested continuously as snapshot files land."""
    root = _root(spark, "ingest", data_dir)
    records = _landing(spark, data_dir, "subgraph_records")
    return SJ.subgraph_ingest(spark, records, root)
