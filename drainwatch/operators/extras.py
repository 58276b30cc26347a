"""Further launch signals: liquidity and history filters, deployer funding, LP locks, dollar liquidity,
network fees, overlap with outside lists, sketches."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drainwatch.functions.counting import count_preceding
from drainwatch.functions.cutoffs import rows_until
from drainwatch.functions.exprs import blank_as_null, days, is_real_address
from drainwatch.functions.intervals import epoch_seconds
from drainwatch.operators.features import address_activity
from drainwatch.params import ZERO_ADDRESS


def min_peak_liquidity(reserves: DataFrame, min_reserve: float = 2.0) -> DataFrame:
    """Pools whose token1 reserve ever reached ``min_reserve``, with that peak."""
    return reserves.groupBy("pool_address").agg(F.max("token1_reserve").alias("peak_token1_reserve")).where(
        F.col("peak_token1_reserve") >= F.lit(min_reserve)
    )


def min_history(first_pools: DataFrame, as_of: datetime, min_days: int = 30) -> DataFrame:
    """Launches at least ``min_days`` before the cut-off."""
    return first_pools.where(F.col("t0") <= F.lit(as_of) - days(min_days)).select("token_address", "pool_address", "t0")


def _deployers_of_launches(tokens: DataFrame, first_pools: DataFrame) -> DataFrame:
    tk = tokens.select("token_address", blank_as_null("deployer").alias("deployer"))
    return first_pools.select("token_address", "t0").join(tk, "token_address")


def deployer_tx_count(tokens: DataFrame, token_transfers: DataFrame, first_pools: DataFrame) -> DataFrame:
    """Distinct transactions touching the deployer strictly before t0.

    A transaction counts when its earliest transfer touching the address is before t0, so the count is a
    pair-free running count over (address, tx) first-seen times. Other addresses, and what follows an address's last
    launch, are left out before anything is moved.
    """
    q = _deployers_of_launches(tokens, first_pools)
    active = rows_until(address_activity(token_transfers), "address", "block_time", q.select("deployer", "t0"))
    first_tx = active.groupBy(F.col("address").alias("deployer"), "tx_hash").agg(F.min("block_time").alias("__first"))
    counts = count_preceding(first_tx, q, ["deployer"], "__first", "t0", "token_address", inclusive=False)
    return q.join(counts, "token_address").select("token_address", F.col("n").cast("bigint").alias("n_tx"))


def first_funder(tokens: DataFrame, token_transfers: DataFrame, first_pools: DataFrame, zero: str = ZERO_ADDRESS) -> DataFrame:
    """The sender of the earliest transfer into the deployer before t0 (ties: tx_hash, log_index, funder).

    The earliest incoming transfer of an address overall answers every launch whose t0 is later than it,
    so one min_by per address replaces a deployer x transfer join.
    """
    incoming = token_transfers.where(is_real_address("from_address", zero) & F.col("to_address").isNotNull()).where(
        F.col("from_address") != F.col("to_address")
    )
    order = F.struct("block_time", "tx_hash", "log_index", "from_address")
    first_in = incoming.groupBy(F.col("to_address").alias("deployer")).agg(F.min(order).alias("__f"))
    q = _deployers_of_launches(tokens, first_pools)
    return (
        q.join(first_in, "deployer")
        .where(F.col("__f.block_time") < F.col("t0"))
        .select("token_address", "deployer", F.col("__f.from_address").alias("funder"), F.col("__f.block_time").alias("funded_at"))
    )


def funding_source_category(
    tokens: DataFrame, first_pools: DataFrame, native_transfers: DataFrame, known_addresses: DataFrame, pools: DataFrame
) -> DataFrame:
    """Who gave each launch's deployer its first coins before t0, and what kind of address that is.

    Empty transfers and those to oneself don't fund anyone. ``category`` is exchange or mixer for addresses known as such,
    contract for other known addresses, pools and tokens, direct for anyone else, and unknown for deployers that
    received nothing before the launch.
    """
    real = is_real_address("from_address") & (F.col("from_address") != F.col("to_address")) & (F.col("amount") > 0)
    first_in = native_transfers.where(real).groupBy(F.col("to_address").alias("deployer")).agg(
        F.min(F.struct("block_time", "tx_hash", "from_address")).alias("__f")
    )
    early = F.col("__f.block_time") < F.col("t0")
    funded = _deployers_of_launches(tokens, first_pools).join(first_in, "deployer", "left").select(
        "token_address", "deployer", F.when(early, F.col("__f.from_address")).alias("funder"), F.when(early, F.col("__f.block_time")).alias("funded_at")
    )
    known = known_addresses.select(F.col("address").alias("funder"), F.col("category").alias("__known"))
    contracts = pools.select("pool_address").union(tokens.select("token_address")).distinct().toDF("funder").withColumn("__contract", F.lit(True))
    category = (
        F.when(F.col("funder").isNull(), "unknown")
        .when(F.col("__known").isin("exchange", "mixer"), F.col("__known"))
        .when(F.col("__known").isNotNull() | F.col("__contract"), "contract")
        .otherwise("direct")
    )
    return funded.join(known, "funder", "left").join(contracts, "funder", "left").select(
        "token_address", "deployer", "funder", "funded_at", category.alias("category")
    )


def lp_lock_duration(first_pools: DataFrame, lp_locks: DataFrame) -> DataFrame:
    """Days for which the launch pool's liquidity shares are locked: the longest lock of the pool.

    A lock is what one owner keeps with one locker, from the first deposit to the latest unlock time, so later rows
    prolong it. Launches without a lock get 0; where no unlock time is known the days are null.
    """
    locks = lp_locks.groupBy("pool_address", "locker", "owner").agg(
        F.min("block_time").alias("__from"), F.max("unlock_time").alias("__until")
    )
    held = F.greatest(F.lit(0.0), (epoch_seconds("__until") - epoch_seconds("__from")) / 86400.0)
    held = F.when(F.col("__until").isNotNull(), held).alias("days")
    longest = locks.groupBy("pool_address").agg(F.max(F.struct(held, F.col("locker"))).alias("__lock"))
    return first_pools.select("token_address", "pool_address").join(longest, "pool_address", "left").select(
        "token_address",
        "pool_address",
        F.when(F.col("__lock").isNull(), 0.0).otherwise(F.col("__lock.days")).alias("lock_duration_days"),
        F.col("__lock.locker").alias("locker"),
    )


def latest_reading(
    rows: DataFrame, series: DataFrame, at: str, measured: str, value: str, key: str | None = None, max_hours: int = 24
) -> DataFrame:
    """``rows`` with the column ``value``: the latest reading of a time series at or before the time ``at``, or null.

    ``key`` is a column of both that tells several series apart. A reading holds until the next one, but no longer than
    ``max_hours``; null readings don't count, and of several at one time the largest does. Readings are laid out over the
    hours in which they hold, so that rows meet them by an equality join, however many rows fall into an hour. The
    window runs over the readings alone, whose number grows with time and not with the rows.
    """
    own = F.col(key) if key else F.lit("")
    follows = F.lead("__from").over(Window.partitionBy("__series").orderBy("__from", value))
    held = (
        series.where(F.col(value).isNotNull())
        .select(own.alias("__series"), epoch_seconds(measured).alias("__from"), value)
        .withColumn("__until", F.least(follows, F.col("__from") + max_hours * 3600))
        .withColumn("__hour", F.explode(F.sequence(F.floor(F.col("__from") / 3600), F.floor(F.col("__until") / 3600))))
    )
    asked = rows.withColumns({"__own": own, "__at": epoch_seconds(at), "__in": F.floor(epoch_seconds(at) / 3600)})
    met = (F.col("__own") == F.col("__series")) & (F.col("__in") == F.col("__hour"))
    met = met & (F.col("__at") >= F.col("__from")) & (F.col("__at") < F.col("__until"))
    return asked.join(held, met, "left").select(*rows.columns, value)


def initial_liquidity_usd(first_pools: DataFrame, first_mints: DataFrame, asset_prices: DataFrame, pools: DataFrame) -> DataFrame:
    """The quote asset put into the launch pool by its first mint, valued at the asset's dollar price at t0.

    The value is null where the pool has no mint, or the asset no price within the day before the launch.
    """
    amount = F.when(F.col("token1") == F.col("quote_token"), F.col("amount1_delta")).otherwise(F.col("amount0_delta"))
    launches = (
        first_pools.join(pools.select("pool_address", "token1"), "pool_address", "left")
        .join(first_mints.select("pool_address", "amount0_delta", "amount1_delta"), "pool_address", "left")
        .select("token_address", "pool_address", "quote_token", "t0", amount.alias("quote_amount"))
    )
    prices = asset_prices.withColumnRenamed("asset_address", "quote_token")
    priced = latest_reading(launches, prices, "t0", "priced_at", "usd_price", key="quote_token")
    return priced.select(
        "token_address", "pool_address", "quote_token", "quote_amount", F.col("usd_price").alias("quote_usd_price"),
        (F.abs("quote_amount") * F.col("usd_price")).alias("initial_liquidity_usd"),
    )


def gas_price_at_launch(first_pools: DataFrame, network_fees: DataFrame) -> DataFrame:
    """The network's fee level at each launch, as last measured in the day before; null if it wasn't."""
    return latest_reading(first_pools.select("token_address", "t0"), network_fees, "t0", "measured_at", "gas_price_gwei")


def external_overlap(label_rows: DataFrame, external: DataFrame) -> DataFrame:
    """Confusion counts of labels against outside lists; listed tokens without a label row count apart.

    Addresses on the lists may be in mixed case, padded or repeated.
    """
    ext = external.select(F.lower(F.trim("token_address")).alias("token_address")).distinct().withColumn("__listed", F.lit(True))
    lab = label_rows.select("token_address", F.col("is_rug").alias("__rug"))
    j = lab.join(ext, "token_address", "full")
    cell = (
        F.when(F.col("__rug").isNull(), "listed_without_label")
        .when(F.col("__rug") & F.col("__listed").isNotNull(), "both")
        .when(F.col("__rug"), "label_only")
        .when(F.col("__listed").isNotNull(), "list_only")
        .otherwise("neither")
    )
    return j.groupBy(cell.alias("cell")).agg(F.count("*").cast("bigint").alias("n"))


def holder_counts(token_transfers: DataFrame, zero: str = ZERO_ADDRESS) -> DataFrame:
    """Distinct receivers of every token. Pairs are made distinct first, so a token held by many is spread over tasks."""
    received = token_transfers.where(is_real_address("to_address", zero)).select("token_address", "to_address").distinct()
    return received.groupBy("token_address").agg(F.count("*").cast("bigint").alias("n_holders"))


def approx_swap_size_quantiles(pool_events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantile sketch of |amount1| over distinct swaps per pool (rank error 1/accuracy)."""
    sw = pool_events.dropDuplicates().where(
        (F.col("event_type") == "swap") & F.col("amount1_delta").isNotNull() & ~F.isnan("amount1_delta")
    )
    q = F.percentile_approx(F.abs("amount1_delta"), [0.5, 0.9, 0.99], accuracy)
    return sw.groupBy("pool_address").agg(q.alias("__q"), F.count("*").cast("bigint").alias("n_swaps")).select(
        "pool_address", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99"), "n_swaps"
    )
