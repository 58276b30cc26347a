"""Jobs of the pool foundation, the ledgers and the drain label."""

from __future__ import annotations

import hashlib
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drainwatch.operators import labels as L
from drainwatch.operators import pools
from drainwatch.params import DEFAULT_PARAMS
from drainwatch.plans.chain import LaunchChain
from drainwatch.session import never_broadcast, output_path
from drainwatch.sources.tables import Tables


def orient_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pools trading against a quote asset, with the launched (subject) token and the quote token named."""
    c = LaunchChain(spark, data_dir)
    return c.oriented.select(
        "pool_address", "token0", "token1", "version", "creation_time", "pool_deployer", "fee_tier", "subject_token", "quote_token"
    )


def first_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each launched token's first quote-asset pool and its launch time t0."""
    return pools.first_pool(LaunchChain(spark, data_dir).oriented)


def pool_reserves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running reserves after every event, netting each transaction, and the reserves just before."""
    return LaunchChain(spark, data_dir).reserves.select(
        "pool_address",
        "block_time",
        "tx_hash",
        "log_index",
        "event_type",
        "sender",
        "amount0_delta",
        "amount1_delta",
        "token0_reserve",
        "token1_reserve",
        "token0_reserve_before",
        "token1_reserve_before",
    )


def token_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token address on either side of any pool, quote assets included."""
    return pools.token_universe(LaunchChain(spark, data_dir).t.pools)


def lp_ledger_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit and debit rows of every liquidity-share transfer."""
    return LaunchChain(spark, data_dir).lp_deltas


def token_ledger_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit and debit rows of every distinct token transfer."""
    return LaunchChain(spark, data_dir).token_deltas


def lp_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running liquidity-share balance of every holder after each of its transfers."""
    return LaunchChain(spark, data_dir).lp_balances


def peak_lp_holder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per launched token, the LP holder with the highest running balance in the first 30 days."""
    return LaunchChain(spark, data_dir).peak_holders


def privileged_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool deployer, token deployer and peak LP holder of every launched token."""
    return LaunchChain(spark, data_dir).privileged


def token_balances_at_t0(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive token balances as of each token's launch."""
    return LaunchChain(spark, data_dir).balances_at_t0


def removal_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Privileged burns taking most of a launch pool's quote reserve within 30 days of launch."""
    return LaunchChain(spark, data_dir).candidates


def removal_price_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swap price just before and in the day after each candidate removal, and the drop between them."""
    return LaunchChain(spark, data_dir).prices.select(
        "pool_address", "tx_hash", "removal_time", "price_before", "price_after", "price_drop_pct"
    )


def price_collapse_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate removals followed by a price collapse or by no trading at all."""
    return LaunchChain(spark, data_dir).collapsed


def labeled_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapsed removals with no privileged re-add within 30 days."""
    return LaunchChain(spark, data_dir).kept


def first_removal_per_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each token's earliest kept removal."""
    return LaunchChain(spark, data_dir).first_removals


def write_label_tables(chain: LaunchChain, out_root: str | None = None) -> str:
    """Write kept removals, first removal per token and labels (replacing earlier runs); returns the labels path."""
    spark = chain.spark
    root = out_root or _labels_root(spark, chain.data_dir)
    chain.kept.write.mode("overwrite").parquet(root + "/labeled_rugs")
    kept = spark.read.parquet(root + "/labeled_rugs")
    first = L.first_removal_per_token(kept)
    first.write.mode("overwrite").parquet(root + "/first_rug_per_token")
    first = spark.read.parquet(root + "/first_rug_per_token")
    L.labels(chain.first_pools, first).write.mode("overwrite").parquet(root + "/labels")
    return root + "/labels"


def build_labels(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Label every launched token, writing the kept removals, first removals and labels tables.

    A rerun overwrites the tables. The returned frame reads the written labels table.
    """
    path = write_label_tables(LaunchChain(spark, data_dir), out_root)
    return spark.read.parquet(path)


def _labels_root(spark: SparkSession, data_dir: str) -> str:
    return output_path(spark, "labels_build-" + _folder_tag(data_dir))


def folder_state(spark: SparkSession, data_dir: str) -> str:
    """A digest of the names, sizes and times of a folder's files: it changes when the data does."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(data_dir)
    files = files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return f"{files[0]}-{files[1]}"


def _folder_tag(data_dir: str) -> str:
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def labels_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labels of a folder, built and written once per session, output root and state of the folder's files."""
    path = _labels_root(spark, data_dir) + "/labels"
    key, state = "drainwatch.labels." + data_dir, path + " " + folder_state(spark, data_dir)
    if spark.conf.get(key, None) != state:
        write_label_tables(LaunchChain(spark, data_dir), path.rsplit("/", 1)[0])
        spark.conf.set(key, state)
    return never_broadcast(spark.read.parquet(path))


def label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens, positives, base rate and median days from launch to drain."""
    return L.label_summary(labels_table(spark, data_dir))


def base_rate_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base rate per launch month and exchange version with a 95 % Wilson interval."""
    return L.base_rate_by_group(labels_table(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Reproducible sample of up to 100 positive tokens for manual review."""
    return L.review_sample(labels_table(spark, data_dir), 100, seed)


def ever_top1_lp_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every holder that was at some moment the largest LP holder of a token's first pool in its first 30 days."""
    from drainwatch.operators.ledger import ever_top1_lp_holders as top1

    c = LaunchChain(spark, data_dir)
    return top1(c.first_pools, c.t.lp_transfers)


def label_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens and positive rate at every point of a grid of removal share, price drop and re-add window.

    Shows how sensitive the drain label is to its thresholds. Candidates are found once at the loosest
    removal share of the grid; every other threshold is applied per grid point in the same plan.
    """
    loose = replace(DEFAULT_PARAMS, removal_share=min(L.SWEEP_REMOVAL_SHARES))
    c = LaunchChain(spark, data_dir, params=loose)
    readds = L.privileged_readds(c.t.pool_events, c.t.pools, c.privileged)
    return L.threshold_sweep(c.candidates, c.prices, readds, c.first_pools)


def deployer_label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per deployer: launches, drained launches, spacing of launches, days to drain and launches after the
    first drain, a profile of repeat drainers for review."""
    return L.deployer_label_history(labels_table(spark, data_dir), Tables(spark, data_dir).tokens)


def oriented_removal_price_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drain rule read on the side that really holds the quote asset, next to the stored label.

    The stored rule measures the removed share and the price on side 1 of every pool; in pools whose quote
    asset is token0 that is the launched token's side. Here the amounts are swapped in such pools before the
    same rule runs, and both labels are listed per token with whether they agree.
    """
    c = LaunchChain(spark, data_dir)
    events = L.quote_side_events(c.t.pool_events, c.oriented)
    params = c.params
    candidates = L.removal_candidates(pools.pool_reserves(events), c.first_pools, c.privileged, params)
    prices = L.removal_price_drop(candidates, events, params)
    collapsed = L.price_collapse_removals(candidates, prices, params)
    kept = L.labeled_removals(collapsed, L.privileged_readds(c.t.pool_events, c.t.pools, c.privileged), params)
    oriented = L.labels(c.first_pools, L.first_removal_per_token(kept))
    return L.compare_label_variants(labels_table(spark, data_dir), oriented, c.oriented)
