"""Jobs around a study of launches: its sample, the damage of drains, the operators, and tables published by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drainwatch.operators import study as S
from drainwatch.plans.chain import LaunchChain
from drainwatch.plans.features_job import build_features
from drainwatch.plans.labels_job import _folder_tag, labels_table
from drainwatch.session import output_path


def study_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launches with their peak liquidity in dollars and whether the study takes them in."""
    c = LaunchChain(spark, data_dir)
    return S.study_sample(c.first_pools, c.reserves, c.t.pools, c.t.pool_events, c.t.asset_prices)


def drain_damage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dollars taken and outside holders left behind, for every drained token."""
    c = LaunchChain(spark, data_dir)
    labels = labels_table(spark, data_dir)
    return S.drain_damage(labels, c.t.pools, c.t.pool_events, c.token_deltas, c.privileged, c.t.asset_prices)


def operator_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launch deployers grouped by who first funded them, with each group's launches and drains."""
    c = LaunchChain(spark, data_dir)
    t = c.t
    return S.operator_clusters(t.tokens, c.first_pools, t.native_transfers, t.known_addresses, t.pools, labels_table(spark, data_dir))


def write_months(table: DataFrame, path: str, whole: bool = True) -> DataFrame:
    """Write ``table`` in parts by the month of ``t0`` and return what is stored, with the column ``launch_month``.

    The ``whole`` table replaces all parts; otherwise only the months that it holds are replaced. Rows without t0 are a part, too.
    """
    parted = table.withColumn("launch_month", F.date_format("t0", "yyyy-MM"))
    mode = "static" if whole else "dynamic"
    parted.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy("launch_month").parquet(path)
    return table.sparkSession.read.schema(parted.schema).parquet(path)


def publish_launch_months(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Publish labels and features split by launch month; returns the rows stored in each part."""
    root = out_root or output_path(spark, "months-" + _folder_tag(data_dir))
    tables = {"labels": labels_table(spark, data_dir), "features": build_features(spark, data_dir)}
    stored = [write_months(table, f"{root}/{name}").select(F.lit(name).alias("table_name"), "launch_month") for name, table in tables.items()]
    return stored[0].union(stored[1]).groupBy("table_name", "launch_month").agg(F.count("*").alias("n_rows"))
