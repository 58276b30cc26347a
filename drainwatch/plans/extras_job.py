"""Jobs of the further launch signals and filters."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from drainwatch.operators import extras as X
from drainwatch.operators import features as FE
from drainwatch.plans.chain import LaunchChain
from drainwatch.plans.labels_job import labels_table
from drainwatch.sources.tables import Tables

HISTORY_CUTOFF = datetime(2024, 5, 1)


def min_peak_liquidity(spark: SparkSession, data_dir: str, min_reserve: float = 2.0) -> DataFrame:
    """Pools whose token1 reserve ever reached the minimum size."""
    return X.min_peak_liquidity(LaunchChain(spark, data_dir).reserves, min_reserve)


def min_history(spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_CUTOFF) -> DataFrame:
    """Launches at least 30 days before the data cut-off."""
    return X.min_history(LaunchChain(spark, data_dir).first_pools, as_of)


def deployer_tx_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct transactions of each deployer in token transfers before its launch."""
    c = LaunchChain(spark, data_dir)
    return X.deployer_tx_count(c.t.tokens, c.t.token_transfers, c.first_pools)


def first_funder(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first address that sent tokens to each deployer before the launch."""
    c = LaunchChain(spark, data_dir)
    return X.first_funder(c.t.tokens, c.t.token_transfers, c.first_pools)


def funding_source_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """What kind of address first funded each launch's deployer."""
    c = LaunchChain(spark, data_dir)
    t = c.t
    return X.funding_source_category(t.tokens, c.first_pools, t.native_transfers, t.known_addresses, t.pools)


def lp_lock_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days each launch's LP shares are held by lock contracts."""
    c = LaunchChain(spark, data_dir)
    return X.lp_lock_duration(c.first_pools, c.t.lp_locks)


def initial_liquidity_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """First mint's quote amount in dollars at launch (quote priced as of t0)."""
    c = LaunchChain(spark, data_dir)
    t = c.t
    return X.initial_liquidity_usd(c.first_pools, FE.first_mint(t.pool_events), t.asset_prices, t.pools)


def gas_price_at_launch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The network's fee level at each launch."""
    c = LaunchChain(spark, data_dir)
    return X.gas_price_at_launch(c.first_pools, c.t.network_fees)


def external_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of labels against the incident lists of others."""
    return X.external_overlap(labels_table(spark, data_dir), Tables(spark, data_dir).incident_reports)


def approx_holder_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct receivers of every token, counted exactly."""
    return X.holder_counts(Tables(spark, data_dir).token_transfers)


def approx_swap_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of quote-side swap size per pool."""
    return X.approx_swap_size_quantiles(LaunchChain(spark, data_dir).t.pool_events)
