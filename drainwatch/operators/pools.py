"""Pool foundation: orient pairs against quote assets, find each token's first pool, rebuild reserves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drainwatch.functions.exprs import blank_as_null, zero_if_missing
from drainwatch.functions.ranking import keyed_running_totals

EVENT_COLUMNS = [
    "pool_address",
    "block_number",
    "block_time",
    "tx_hash",
    "log_index",
    "event_type",
    "sender",
    "recipient",
    "amount0_delta",
    "amount1_delta",
]


TRANSACTION = ["pool_address", "block_time", "tx_hash"]


def quote_list(quote_assets: DataFrame) -> DataFrame:
    """Distinct quote asset addresses. The quote list is a handful of assets by design, so it is broadcast."""
    return F.broadcast(quote_assets.select(F.col("asset_address").alias("quote_address")).distinct())


def orient_pairs(pools: DataFrame, quote_assets: DataFrame) -> DataFrame:
    """Keep pools with a quote asset on either side and name subject and quote token.

    token1 wins when both sides are quote assets. All pool columns are kept.
    """
    q = quote_list(quote_assets)
    q1 = q.select(F.col("quote_address").alias("__q1"))
    q0 = q.select(F.col("quote_address").alias("__q0"))
    oriented = (
        pools.join(q1, pools["token1"] == q1["__q1"], "left")
        .join(q0, pools["token0"] == q0["__q0"], "left")
        .where(F.col("__q1").isNotNull() | F.col("__q0").isNotNull())
    )
    one_is_quote = F.col("__q1").isNotNull()
    return oriented.withColumn(
        "subject_token", F.when(one_is_quote, F.col("token0")).otherwise(F.col("token1"))
    ).withColumn("quote_token", F.when(one_is_quote, F.col("token1")).otherwise(F.col("token0"))).drop("__q1", "__q0")


def first_pool(oriented: DataFrame) -> DataFrame:
    """Earliest oriented pool per subject token (null creation_time last, ties by pool_address); t0 = its creation_time."""
    w = Window.partitionBy("subject_token").orderBy(F.col("creation_time").asc_nulls_last(), F.col("pool_address"))
    return (
        oriented.withColumn("__rn", F.row_number().over(w))
        .where(F.col("__rn") == 1)
        .select(
            F.col("subject_token").alias("token_address"),
            "pool_address",
            F.col("creation_time").alias("t0"),
            blank_as_null("pool_deployer").alias("pool_deployer"),
            "quote_token",
            "version",
            "fee_tier",
        )
    )


def distinct_events(pool_events: DataFrame) -> DataFrame:
    """Stored events with exact repeats (overlapping fetches) counted once."""
    return pool_events.select(*EVENT_COLUMNS).dropDuplicates()


def clean_events(pool_events: DataFrame) -> DataFrame:
    """Distinct events with null/NaN deltas read as 0, dealt out by transaction."""
    dealt = pool_events.repartition(*TRANSACTION)
    return distinct_events(dealt).withColumn("amount0_delta", zero_if_missing("amount0_delta")).withColumn(
        "amount1_delta", zero_if_missing("amount1_delta")
    )


def pool_reserves(pool_events: DataFrame) -> DataFrame:
    """Running reserves after every event, plus the reserves just before it.

    All events of one transaction see the transaction's net total, so the events are first netted per
    (pool, block_time, tx_hash) and the running sums run over transactions. The per-pool running sum is
    range-partitioned rather than a window per pool, so a pool with a large share of all events does not
    land in one task. The first event of a transaction (in a full deterministic order) sees the previous
    transaction's reserves as "before"; a later event of the same transaction has before = after.

    The events are dealt out by transaction once, which serves repeats, net totals and the join alike.
    """
    ev = clean_events(pool_events)
    tx_key = TRANSACTION
    per_tx = ev.groupBy(*tx_key).agg(F.sum("amount0_delta").alias("__net0"), F.sum("amount1_delta").alias("__net1"))
    running = keyed_running_totals(
        per_tx, ["pool_address"], [F.col("block_time"), F.col("tx_hash")], {"__r0": F.col("__net0"), "__r1": F.col("__net1")}
    ).select(*tx_key, "__r0", "__r1", "__r0_before", "__r1_before")
    in_tx = Window.partitionBy(*tx_key).orderBy(
        "log_index", "event_type", "amount0_delta", "amount1_delta", F.col("sender").asc_nulls_last()
    )
    first = F.row_number().over(in_tx) == 1
    return (
        ev.join(running, tx_key)
        .withColumn("__first", first)
        .select(
            *ev.columns,
            F.col("__r0").alias("token0_reserve"),
            F.col("__r1").alias("token1_reserve"),
            F.when(F.col("__first"), F.col("__r0_before")).otherwise(F.col("__r0")).alias("token0_reserve_before"),
            F.when(F.col("__first"), F.col("__r1_before")).otherwise(F.col("__r1")).alias("token1_reserve_before"),
        )
    )


def token_universe(pools: DataFrame) -> DataFrame:
    """Every token on either side of any pool, quote assets included."""
    side = F.explode(F.array("token0", "token1")).alias("token_address")
    return pools.select(side).where(F.col("token_address").isNotNull()).distinct()
