"""Jobs that land raw indexer records as typed tables, and operations checks of the stored ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from drainwatch.operators import ingest as IN
from drainwatch.plans.labels_job import _folder_tag
from drainwatch.session import output_path
from drainwatch.sources.versions import publish, read_published
from drainwatch.sources.tables import Tables


def snapshot_record_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path parts, parse status and content kind of every landed raw record."""
    return IN.snapshot_record_inventory(Tables(spark, data_dir).subgraph_records)


def record_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content fingerprint of every readable raw record."""
    return IN.record_fingerprints(Tables(spark, data_dir).subgraph_records)


def latest_record_per_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy per distinct raw record, the latest fetched, with its number of copies."""
    return IN.latest_record_per_fingerprint(Tables(spark, data_dir).subgraph_records)


def normalize_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed pools from raw pairs/pools records, latest fetch per pool."""
    return IN.normalize_pools(Tables(spark, data_dir).subgraph_records)


def normalize_mint_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed liquidity events from raw mints and burns records."""
    return IN.normalize_mint_burn(Tables(spark, data_dir).subgraph_records)


def normalize_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed swap deltas from raw swaps records of both versions."""
    return IN.normalize_swaps(Tables(spark, data_dir).subgraph_records)


def ingest_subgraph_records(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Land raw records: quarantine unreadable ones, write normalised pools and the event table.

    Tables are overwritten, so a rerun after a stop gives the same tables without duplicates.
    """
    root = out_root or output_path(spark, "ingest-" + _folder_tag(data_dir))
    raw = Tables(spark, data_dir).subgraph_records
    IN.quarantined_records(raw).write.mode("overwrite").parquet(root + "/quarantine")
    IN.normalize_pools(raw).write.mode("overwrite").parquet(root + "/pools")
    IN.ingest_pool_events(raw).write.mode("overwrite").parquet(root + "/pool_events")
    return spark.read.parquet(root + "/pool_events")


def normalize_tokens(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Typed tokens from raw explorer answers; unreadable answers are written to a table of their own."""
    root = out_root or output_path(spark, "tokens-" + _folder_tag(data_dir))
    raw = Tables(spark, data_dir).explorer_records
    IN.quarantined_records(raw).write.mode("overwrite").parquet(root + "/quarantine")
    return IN.normalize_tokens(raw)


def refresh_pool_catalog(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The stored pools with newly landed pool records merged in, published as a new version of the pool catalog."""
    root = out_root or output_path(spark, "pool-catalog-" + _folder_tag(data_dir))
    t = Tables(spark, data_dir)
    publish(IN.merge_pools(t.pools, IN.fetched_pools(t.subgraph_records)), root)
    return read_published(spark, root)
