"""Jobs of the point-in-time feature families and the model input frame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from drainwatch.operators import features as FE
from drainwatch.plans.chain import LaunchChain
from drainwatch.plans.labels_job import _folder_tag, folder_state, labels_table
from drainwatch.session import never_broadcast, output_path


def deployer_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each token's deployer first appears in token transfers before deploying, and its age at launch."""
    c = LaunchChain(spark, data_dir)
    return FE.deployer_first_seen(c.tokens, c.t.token_transfers, c.first_pools)


def prior_deployments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Other tokens the deployer deployed before each launch."""
    c = LaunchChain(spark, data_dir)
    return FE.prior_deployments(c.tokens, c.first_pools)


def prior_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deployer's earlier tokens already drained before each launch."""
    c = LaunchChain(spark, data_dir)
    return FE.prior_positives(c.tokens, c.first_pools, labels_table(spark, data_dir))


def bytecode_clones_of_prior_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier-drained tokens sharing each launched token's exact bytecode."""
    c = LaunchChain(spark, data_dir)
    return FE.bytecode_clones_of_prior_positives(c.tokens, c.first_pools, labels_table(spark, data_dir))


def first_mint(spark: SparkSession, data_dir: str) -> DataFrame:
    """First liquidity mint of every pool."""
    return FE.first_mint(LaunchChain(spark, data_dir).t.pool_events)


def lp_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """LP-share concentration just after launch over running balances."""
    c = LaunchChain(spark, data_dir)
    return FE.lp_concentration(c.first_pools, c.lp_balances)


def lp_concentration_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """LP-share concentration just after launch from each holder's latest balance."""
    c = LaunchChain(spark, data_dir)
    return FE.lp_concentration_latest(c.first_pools, c.lp_balances)


def pool_launch_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """First mint's quote amount, launch hour and weekday, quote asset, version and LP concentration."""
    c = LaunchChain(spark, data_dir)
    return FE.pool_launch_features(
        c.first_pools, FE.first_mint(c.t.pool_events), FE.lp_concentration(c.first_pools, c.lp_balances)
    )


def holder_concentration_at_t0(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log supply, top-5 share, holder count and pool share of supply at launch."""
    c = LaunchChain(spark, data_dir)
    return FE.holder_concentration_at_t0(c.tokens, c.first_pools, c.balances_at_t0)


def contract_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract risk flags of each launched token, unknown counting as false."""
    c = LaunchChain(spark, data_dir)
    return FE.contract_features(c.tokens, c.t.contract_flags, c.first_pools)


def concurrent_deployments_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Other tokens deployed in the 24 hours up to each launch."""
    c = LaunchChain(spark, data_dir)
    return FE.concurrent_deployments_24h(c.tokens, c.first_pools)


def compose_features(chain: LaunchChain, label_rows: DataFrame) -> DataFrame:
    """The feature families side by side. Each is stored first, so that no task has to sort the inputs of all of them at once."""
    c = chain
    t = c.t
    families = (
        FE.deployer_first_seen(c.tokens, t.token_transfers, c.first_pools),
        FE.prior_deployments(c.tokens, c.first_pools),
        FE.prior_positives(c.tokens, c.first_pools, label_rows),
        FE.pool_launch_features(c.first_pools, FE.first_mint(t.pool_events), FE.lp_concentration(c.first_pools, c.lp_balances)),
        FE.holder_concentration_at_t0(c.tokens, c.first_pools, c.balances_at_t0),
        FE.contract_features(c.tokens, t.contract_flags, c.first_pools),
        FE.concurrent_deployments_24h(c.tokens, c.first_pools),
    )
    return FE.feature_table(c.first_pools, *map(c.stored, families))


def build_features(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Build and write the feature table (labels are built first); a rerun replaces the table."""
    path = out_path or output_path(spark, "features-" + _folder_tag(data_dir))
    compose_features(LaunchChain(spark, data_dir), labels_table(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written feature table of a folder, built once per session and state of the folder's files."""
    path = output_path(spark, "features-" + _folder_tag(data_dir))
    key, state = "drainwatch.features." + data_dir, path + " " + folder_state(spark, data_dir)
    if spark.conf.get(key, None) != state:
        build_features(spark, data_dir, path)
        spark.conf.set(key, state)
    return never_broadcast(spark.read.parquet(path))


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features joined with labels, booleans as nullable integers: the model's input frame."""
    return FE.training_frame(features_table(spark, data_dir), labels_table(spark, data_dir))


def name_similarity_to_prior_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greatest name similarity of each launched token to tokens drained before its launch."""
    from drainwatch.operators.similarity import name_similarity_to_prior_positives as similarity

    c = LaunchChain(spark, data_dir)
    return similarity(c.first_pools, c.tokens, labels_table(spark, data_dir))
