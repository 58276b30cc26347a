"""Which launches a study takes in, what drains cost, and who stands behind the deployers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drainwatch.functions.as_of import last_reading
from drainwatch.functions.components import smallest_reachable
from drainwatch.functions.exprs import attach_scalars, days, zero_if_missing
from drainwatch.operators.extras import funding_source_category


def _on_quote_side(side1: str, side0: str) -> Column:
    return F.when(F.col("token1") == F.col("quote_token"), F.col(side1)).otherwise(F.col(side0))


def _with_token1(rows: DataFrame, pools: DataFrame) -> DataFrame:
    return rows.join(pools.groupBy("pool_address").agg(F.max("token1").alias("token1")), "pool_address", "left")


def _prices(asset_prices: DataFrame) -> DataFrame:
    return asset_prices.withColumnRenamed("asset_address", "quote_token")


def study_sample(
    first_pools: DataFrame, reserves: DataFrame, pools: DataFrame, pool_events: DataFrame, asset_prices: DataFrame,
    least_usd: float = 5000.0, history_days: int = 30,
) -> DataFrame:
    """Every launch, its peak liquidity in dollars and whether it is large and old enough to be studied.

    Liquidity is twice the quote side's reserve at the last price known when an event happened. A launch has its history if
    events were collected for so many days after it.
    """
    launches = _with_token1(first_pools.select("token_address", "pool_address", "t0", "quote_token"), pools)
    side = _on_quote_side("token1_reserve", "token0_reserve").alias("reserve")
    held = reserves.join(launches, "pool_address").select("pool_address", "quote_token", "block_time", side)
    priced = last_reading(held, _prices(asset_prices), "quote_token", "block_time", "priced_at", "usd_price")
    peaks = priced.groupBy("pool_address").agg(F.max(2 * F.col("reserve") * F.col("usd_price")).alias("peak_liquidity_usd"))
    rows = attach_scalars(launches.join(peaks, "pool_address", "left"), pool_events.agg(F.max("block_time").alias("__last")))
    has_history = F.coalesce(F.col("t0") + days(history_days) <= F.col("__last"), F.lit(False))
    return rows.select("token_address", "pool_address", "t0", "peak_liquidity_usd", has_history.alias("has_history")).withColumn(
        "included", F.col("has_history") & F.coalesce(F.col("peak_liquidity_usd") >= least_usd, F.lit(False))
    )


def drain_damage(
    labels: DataFrame, pools: DataFrame, pool_events: DataFrame, token_deltas: DataFrame, privileged: DataFrame, asset_prices: DataFrame
) -> DataFrame:
    """For every drained token what its removal took out of the pool, in dollars too, and how many outsiders still held it."""
    drained = labels.where("is_rug").select("token_address", "pool_address", "quote_token", "removal_time", F.col("rug_tx_hash").alias("tx_hash"))
    drained = _with_token1(drained, pools)
    at_removal = ["pool_address", "tx_hash", "removal_time"]
    burns = pool_events.where("event_type = 'burn'").withColumnRenamed("block_time", "removal_time")
    burns = burns.join(drained.select(at_removal), at_removal, "left_semi")
    removed = burns.dropDuplicates().groupBy(at_removal).agg(
        F.sum(zero_if_missing("amount0_delta")).alias("burned0"), F.sum(zero_if_missing("amount1_delta")).alias("burned1")
    )
    rows = drained.join(removed, at_removal, "left").withColumn("quote_removed", -F.coalesce(_on_quote_side("burned1", "burned0"), F.lit(0.0)))
    rows = last_reading(rows, _prices(asset_prices), "quote_token", "removal_time", "priced_at", "usd_price")

    held = token_deltas.join(drained.select("token_address", "removal_time"), "token_address").where("block_time <= removal_time")
    held = held.groupBy("token_address", "holder").agg(F.sum("delta").alias("balance")).where("balance > 0")
    outside = held.join(privileged.select("token_address", F.col("addr").alias("holder")), ["token_address", "holder"], "left_anti")
    outside = outside.join(pools.select(F.col("pool_address").alias("holder")), "holder", "left_anti")
    left = outside.groupBy("token_address").agg(F.count("*").alias("holders_left"))
    return rows.join(left, "token_address", "left").select(
        "token_address", "removal_time", "quote_removed", (F.col("quote_removed") * F.col("usd_price")).alias("usd_removed"),
        F.coalesce("holders_left", F.lit(0)).cast("bigint").alias("holders_left"),
    )


def operator_clusters(
    tokens: DataFrame, first_pools: DataFrame, native_transfers: DataFrame, known_addresses: DataFrame, pools: DataFrame, labels: DataFrame
) -> DataFrame:
    """Every launch deployer with its operator: all who got their first coins from each other or from the same private address.

    Exchanges, mixers and contracts fund anyone, so they connect nobody. The operator is named by its smallest address.
    """
    ever = first_pools.withColumn("t0", F.lit("9999-01-01").cast("timestamp_ntz"))
    funded = funding_source_category(tokens, ever, native_transfers, known_addresses, pools).where("deployer is not null")
    links = funded.where("category = 'direct'").select(F.col("deployer").alias("a"), F.col("funder").alias("b")).distinct()
    groups = smallest_reachable(links).select(F.col("node").alias("deployer"), F.col("smallest").alias("operator"))
    drained = labels.where("is_rug").select("token_address").distinct().withColumn("drained", F.lit(1))
    launches = funded.select("token_address", "deployer").distinct().join(drained, "token_address", "left")
    deployers = launches.groupBy("deployer").agg(F.count("*").alias("launches"), F.count("drained").alias("drained"))
    named = deployers.join(groups, "deployer", "left").withColumn("operator", F.coalesce("operator", "deployer"))
    sums = named.groupBy("operator").agg(
        F.count("*").alias("n_deployers"), F.sum("launches").alias("n_launches"), F.sum("drained").alias("n_drained")
    )
    return named.select("deployer", "operator").join(sums, "operator").select("deployer", "operator", "n_deployers", "n_launches", "n_drained")
