"""Rule-based drain label: large privileged liquidity removal, price collapse, no re-add."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drainwatch.functions.cutoffs import rows_until
from drainwatch.functions.exprs import blank_as_null, day_diff, days, hours
from drainwatch.functions.intervals import interval_join
from drainwatch.functions.ranking import exact_quantiles
from drainwatch.operators.pools import distinct_events
from drainwatch.params import DEFAULT_PARAMS, LabelParams

REMOVAL_KEY = ["pool_address", "tx_hash", "removal_time"]


def suspect_events(pool_events: DataFrame, privileged: DataFrame, params: LabelParams = DEFAULT_PARAMS) -> DataFrame:
    """The pool events that can bear on a removal, which are a small part of all.

    They are those of launch pools with a privileged burn in the removal window, up to the end of the price window after
    the last one. Reserves and prices at such burns are the same over these events as over all. A few others are kept too.
    """
    burns = pool_events.where(F.col("event_type") == "burn").select("pool_address", blank_as_null("sender").alias("addr"), "block_time")
    last = (
        burns.join(privileged.select("pool_address", "addr", "t0"), ["pool_address", "addr"])
        .where((F.col("block_time") >= F.col("t0")) & (F.col("block_time") <= F.col("t0") + days(params.removal_window_days)))
        .groupBy("pool_address")
        .agg((F.max("block_time") + hours(params.price_after_hours)).alias("until"))
    )
    return rows_until(pool_events, "pool_address", "block_time", last)


def removal_candidates(reserves: DataFrame, first_pools: DataFrame, privileged: DataFrame, params: LabelParams = DEFAULT_PARAMS) -> DataFrame:
    """Burns of a token's first pool by one of its privileged addresses, within the removal window after t0,
    taking at least ``removal_share`` of the token1 reserve. One row per (removal event, role)."""
    burns = reserves.where(F.col("event_type") == "burn").withColumn("remover", blank_as_null("sender")).where(
        F.col("remover").isNotNull()
    )
    fp = first_pools.where(F.col("t0").isNotNull()).select("token_address", "pool_address", "t0")
    in_window = burns.join(fp, "pool_address").where(
        (F.col("block_time") >= F.col("t0")) & (F.col("block_time") <= F.col("t0") + days(params.removal_window_days))
    )
    priv = privileged.select("token_address", F.col("addr").alias("remover"), "role")
    share = F.try_divide(F.col("token1_reserve_before") - F.col("token1_reserve"), F.col("token1_reserve_before"))
    return (
        in_window.join(priv, ["token_address", "remover"])
        .where(F.col("token1_reserve_before") > 0)
        .withColumn("liquidity_removed_pct", share)
        .where(F.col("liquidity_removed_pct") >= F.lit(params.removal_share))
        .select(
            "token_address",
            "pool_address",
            "t0",
            F.col("block_time").alias("removal_time"),
            "tx_hash",
            "log_index",
            "remover",
            "role",
            "token1_reserve_before",
            "token1_reserve",
            "liquidity_removed_pct",
        )
    )


def priced_swaps(pool_events: DataFrame) -> DataFrame:
    """Distinct swaps usable for a price: both amounts present, finite and non-zero; price = |amount1/amount0|."""
    sw = distinct_events(pool_events).where(F.col("event_type") == "swap")
    ok = (
        F.col("amount0_delta").isNotNull()
        & F.col("amount1_delta").isNotNull()
        & ~F.isnan("amount0_delta")
        & ~F.isnan("amount1_delta")
        & (F.col("amount0_delta") != 0)
        & (F.col("amount1_delta") != 0)
    )
    return sw.where(ok).select(
        "pool_address",
        F.col("block_time").alias("swap_time"),
        F.ln(F.abs(F.try_divide(F.col("amount1_delta"), F.col("amount0_delta")))).alias("log_price"),
    )


def removal_price_drop(candidates: DataFrame, pool_events: DataFrame, params: LabelParams = DEFAULT_PARAMS) -> DataFrame:
    """Geometric-mean swap price before ([r - before, r]) and after ([r, r + after]) each distinct removal.

    Both windows come from one bucketed band join over [r - before, r + after]; a swap exactly at the
    removal counts in both.
    """
    removals = candidates.select(*REMOVAL_KEY).distinct()
    before_s = params.price_before_hours * 3600
    after_s = params.price_after_hours * 3600
    pairs = interval_join(
        removals, priced_swaps(pool_events), "pool_address", "removal_time", "swap_time", -before_s, after_s, 3600
    )
    pre_sel = F.when(F.col("swap_time") <= F.col("removal_time"), F.col("log_price"))
    post_sel = F.when(F.col("swap_time") >= F.col("removal_time"), F.col("log_price"))
    prices = pairs.groupBy(*REMOVAL_KEY).agg(F.exp(F.avg(pre_sel)).alias("price_before"), F.exp(F.avg(post_sel)).alias("price_after"))
    out = removals.join(prices, REMOVAL_KEY, "left")
    drop = (
        F.when(F.col("price_before").isNull() | (F.col("price_before") == 0), F.lit(None).cast("double"))
        .when(F.col("price_after").isNull(), F.lit(1.0))
        .otherwise(1 - F.try_divide(F.col("price_after"), F.col("price_before")))
    )
    return out.withColumn("price_drop_pct", drop)


def price_collapse_removals(candidates: DataFrame, prices: DataFrame, params: LabelParams = DEFAULT_PARAMS) -> DataFrame:
    """Candidates followed by a collapse (post/pre <= 1 - price_drop) or by no swap at all after the removal.
    A removal with no swap in the window before is never kept."""
    max_ratio = round(1.0 - params.price_drop, 12)
    kept = candidates.join(prices, REMOVAL_KEY).where(
        F.col("price_before").isNotNull()
        & (F.col("price_after").isNull() | (F.try_divide(F.col("price_after"), F.col("price_before")) <= F.lit(max_ratio)))
    )
    return kept.select(
        "token_address", "pool_address", "removal_time", "tx_hash", "remover", "role", "liquidity_removed_pct", "price_drop_pct"
    )


def privileged_readds(pool_events: DataFrame, pools: DataFrame, privileged: DataFrame) -> DataFrame:
    """Mints by a privileged address of a token in any pool holding that token on either side."""
    mints = (
        distinct_events(pool_events)
        .where(F.col("event_type") == "mint")
        .withColumn("addr", blank_as_null("sender"))
        .where(F.col("addr").isNotNull())
        .select("pool_address", "addr", F.col("block_time").alias("mint_time"))
    )
    pool_tokens = pools.select("pool_address", F.explode(F.array_distinct(F.array("token0", "token1"))).alias("token_address"))
    priv = privileged.select("token_address", "addr").distinct()
    return mints.join(pool_tokens, "pool_address").join(priv, ["token_address", "addr"]).select("token_address", "mint_time")


def labeled_removals(collapsed: DataFrame, readds: DataFrame, params: LabelParams = DEFAULT_PARAMS) -> DataFrame:
    """Collapsed removals not undone by a privileged re-add within [removal, removal + readd window]."""
    r = readds.alias("m")
    c = collapsed.alias("c")
    undone = (F.col("c.token_address") == F.col("m.token_address")) & (
        (F.col("m.mint_time") >= F.col("c.removal_time"))
        & (F.col("m.mint_time") <= F.col("c.removal_time") + days(params.readd_window_days))
    )
    return c.join(r, undone, "left_anti")


def first_removal_per_token(kept: DataFrame) -> DataFrame:
    """Earliest kept removal per token (ties: smaller tx_hash, then smaller role)."""
    w = Window.partitionBy("token_address").orderBy("removal_time", "tx_hash", "role")
    return kept.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def labels(first_pools: DataFrame, first_removals: DataFrame) -> DataFrame:
    """Every first-pool token with is_rug and the evidence of its first kept removal."""
    fr = first_removals.select(
        "token_address",
        F.col("removal_time"),
        F.col("tx_hash").alias("rug_tx_hash"),
        F.col("remover").alias("rug_remover"),
        F.col("role").alias("rug_remover_role"),
        "liquidity_removed_pct",
        "price_drop_pct",
        F.lit(True).alias("__hit"),
    )
    return (
        first_pools.select("token_address", "pool_address", "t0", "quote_token", "version")
        .join(fr, "token_address", "left")
        .withColumn("is_rug", F.coalesce(F.col("__hit"), F.lit(False)))
        .select(
            "token_address",
            "pool_address",
            "t0",
            "quote_token",
            "version",
            "is_rug",
            "removal_time",
            "rug_tx_hash",
            "rug_remover",
            "rug_remover_role",
            "liquidity_removed_pct",
            "price_drop_pct",
        )
    )


def label_summary(label_rows: DataFrame) -> DataFrame:
    """One row: tokens, positives, base rate (0 when empty) and exact median days from t0 to removal."""
    counts = label_rows.agg(
        F.count("*").alias("n_tokens"), F.sum(F.col("is_rug").cast("bigint")).alias("n_positive")
    ).select(
        F.col("n_tokens").cast("bigint").alias("n_tokens"),
        F.coalesce(F.col("n_positive"), F.lit(0)).cast("bigint").alias("n_positive"),
    )
    gaps = label_rows.where(F.col("is_rug")).select(day_diff("removal_time", "t0").cast("double").alias("gap"))
    med = exact_quantiles(gaps, [], "gap", [0.5]).select(F.col("quantile").alias("median_days"))
    out = counts.withColumn("median_days", med.select("median_days").scalar())
    return out.select(
        "n_tokens",
        "n_positive",
        F.when(F.col("n_tokens") > 0, F.col("n_positive") / F.col("n_tokens")).otherwise(F.lit(0.0)).alias("base_rate"),
        F.col("median_days").cast("double").alias("median_days"),
    )


def base_rate_by_group(label_rows: DataFrame, z: float = 1.96) -> DataFrame:
    """Base rate per launch month and version with a Wilson score interval."""
    g = label_rows.groupBy(F.date_format("t0", "yyyy-MM").alias("period"), "version").agg(
        F.count("*").cast("bigint").alias("n"), F.sum(F.col("is_rug").cast("bigint")).cast("bigint").alias("positives")
    )
    n = F.col("n").cast("double")
    rate = F.col("positives") / n
    z2 = z * z
    centre = (rate + F.lit(z2) / (2 * n)) / (1 + F.lit(z2) / n)
    half = F.lit(z) * F.sqrt(rate * (1 - rate) / n + F.lit(z2) / (4 * n * n)) / (1 + F.lit(z2) / n)
    return g.select("period", "version", "n", "positives", rate.alias("rate"), (centre - half).alias("lo"), (centre + half).alias("hi"))


def review_sample(label_rows: DataFrame, n: int = 100, seed: int = 42) -> DataFrame:
    """Reproducible uniform sample of ``n`` positive tokens: rank by a seeded hash of the token address.

    The hash does not depend on partitioning, and orderBy + limit is a distributed top-k.
    """
    pos = label_rows.where(F.col("is_rug"))
    return (
        pos.withColumn("__h", F.xxhash64(F.col("token_address"), F.lit(seed)))
        .orderBy("__h", "token_address")
        .limit(n)
        .select("token_address", "pool_address", "removal_time", "rug_tx_hash", "rug_remover_role")
    )


# Grid of the label sensitivity report: removal shares, price drops and re-add windows (days) it varies.
SWEEP_REMOVAL_SHARES = (0.5, 0.8, 0.9)
SWEEP_PRICE_DROPS = (0.5, 0.75, 0.9)
SWEEP_READD_DAYS = (7, 30, 90)


def next_readd_after(removals: DataFrame, readds: DataFrame) -> DataFrame:
    """Each removal with ``next_readd``: the earliest privileged re-add of its token at or after it (or null).

    Removals and re-adds of a token are merged into one time line and scanned backwards with a running
    minimum (a linear frame), so no removal is paired with the re-adds of its token. At equal times the
    re-add is met first, so a re-add at the removal's instant counts.
    """
    r = removals.withColumn("__t", F.col("removal_time")).withColumn("__kind", F.lit(0))
    m = readds.select("token_address", F.col("mint_time").alias("__t"), F.lit(1).alias("__kind"), F.col("mint_time").alias("__mint"))
    merged = r.unionByName(m, allowMissingColumns=True)
    w = (
        Window.partitionBy("token_address")
        .orderBy(F.col("__t").desc(), F.col("__kind").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        merged.withColumn("next_readd", F.min("__mint").over(w))
        .where(F.col("__kind") == 0)
        .drop("__t", "__kind", "__mint")
    )


def threshold_sweep(
    candidates: DataFrame,
    prices: DataFrame,
    readds: DataFrame,
    first_pools: DataFrame,
    removal_shares=SWEEP_REMOVAL_SHARES,
    price_drops=SWEEP_PRICE_DROPS,
    readd_days=SWEEP_READD_DAYS,
    params: LabelParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Tokens labelled drained at every point of a threshold grid, in one pass.

    ``candidates`` must come from the loosest removal share of the grid. Every candidate removal gets its
    share, its prices and its next privileged re-add once; the grid is then a fixed fan-out of each
    candidate row (len(grid) copies), and a token counts at a grid point when any of its removals passes
    all three thresholds there. Points with no positive token are reported with 0.
    """
    points = [(float(s), float(d), int(w)) for s in removal_shares for d in price_drops for w in readd_days]
    grid = F.explode(
        F.array(
            *[
                F.struct(F.lit(s).alias("removal_share"), F.lit(d).alias("price_drop"), F.lit(w).alias("readd_window_days"))
                for s, d, w in points
            ]
        )
    )
    keys = ["removal_share", "price_drop", "readd_window_days"]
    removals = (
        candidates.groupBy("token_address", *REMOVAL_KEY)
        .agg(F.max("liquidity_removed_pct").alias("share"))
        .join(prices.select(*REMOVAL_KEY, "price_before", "price_after"), REMOVAL_KEY)
        .where(F.col("price_before").isNotNull())
    )
    timed = next_readd_after(removals, readds)
    fanned = timed.select("*", grid.alias("__g")).select("*", "__g.*").drop("__g")
    ratio = F.try_divide(F.col("price_after"), F.col("price_before"))
    passes = (
        (F.col("share") >= F.col("removal_share"))
        & (F.col("price_after").isNull() | (ratio <= F.round(F.lit(1.0) - F.col("price_drop"), 12)))
        & (F.col("next_readd").isNull() | (F.col("next_readd") > F.col("removal_time") + F.make_dt_interval(days=F.col("readd_window_days"))))
    )
    positives = (
        fanned.where(passes)
        .select(*keys, "token_address")
        .distinct()
        .groupBy(*keys)
        .agg(F.count("*").cast("bigint").alias("n_positive"))
    )
    all_points = first_pools.agg(F.count("*").cast("bigint").alias("n_tokens")).select("n_tokens", grid.alias("__g")).select(
        "n_tokens", "__g.*"
    )
    default = (
        (F.col("removal_share") == F.lit(params.removal_share))
        & (F.col("price_drop") == F.lit(params.price_drop))
        & (F.col("readd_window_days") == F.lit(params.readd_window_days))
    )
    return (
        all_points.join(F.broadcast(positives), keys, "left")
        .select(
            *keys,
            "n_tokens",
            F.coalesce(F.col("n_positive"), F.lit(0).cast("bigint")).alias("n_positive"),
        )
        .withColumn(
            "positive_rate",
            F.when(F.col("n_tokens") > 0, F.col("n_positive") / F.col("n_tokens")).otherwise(F.lit(0.0)),
        )
        .withColumn("is_default", default)
    )


def _micros_between(earlier: str, later: str):
    """Microseconds from one time to another, as double (times read in the session time zone)."""
    return (F.unix_micros(F.col(later).cast("timestamp")) - F.unix_micros(F.col(earlier).cast("timestamp"))).cast("double")


def deployer_label_history(label_rows: DataFrame, tokens: DataFrame) -> DataFrame:
    """Per deployer: launches, drained launches, their span and spacing, the median days to drain and how many
    launches came after the deployer's first drain. Tokens without a known deployer are left out.

    Counts and times are one partial+final aggregation per deployer; the median comes from global ranks,
    so a deployer owning a large share of the tokens is never gathered into one task.
    """
    launched = label_rows.where(F.col("t0").isNotNull()).select("token_address", "t0", "is_rug", "removal_time")
    owners = tokens.select("token_address", blank_as_null("deployer").alias("deployer")).where(
        F.col("deployer").isNotNull()
    )
    rows = launched.join(owners, "token_address")
    per = rows.groupBy("deployer").agg(
        F.count("*").cast("bigint").alias("launches"),
        F.sum(F.col("is_rug").cast("bigint")).cast("bigint").alias("drained_launches"),
        F.min("t0").alias("first_launch"),
        F.max("t0").alias("last_launch"),
        F.min(F.when(F.col("is_rug"), F.col("removal_time"))).alias("first_drain_time"),
    )
    after = (
        rows.join(per.select("deployer", "first_drain_time").where(F.col("first_drain_time").isNotNull()), "deployer")
        .where(F.col("t0") > F.col("first_drain_time"))
        .groupBy("deployer")
        .agg(F.count("*").cast("bigint").alias("launches_after_first_drain"))
    )
    gaps = rows.where(F.col("is_rug")).select(
        "deployer", _micros_between("t0", "removal_time").alias("__gap_us")
    )
    med = exact_quantiles(gaps, ["deployer"], "__gap_us", [0.5]).select(
        "deployer", (F.col("quantile") / F.lit(86_400_000_000.0)).alias("median_days_to_drain")
    )
    span_days = _micros_between("first_launch", "last_launch") / F.lit(86_400_000_000.0)
    return (
        per.join(after, "deployer", "left")
        .join(med, "deployer", "left")
        .select(
            "deployer",
            "launches",
            "drained_launches",
            (F.col("drained_launches") / F.col("launches")).alias("drain_rate"),
            "first_launch",
            "last_launch",
            F.when(F.col("launches") > 1, span_days / (F.col("launches") - 1)).alias("mean_days_between_launches"),
            "first_drain_time",
            "median_days_to_drain",
            F.coalesce(F.col("launches_after_first_drain"), F.lit(0).cast("bigint")).alias("launches_after_first_drain"),
        )
    )


def quote_side_events(pool_events: DataFrame, oriented_pools: DataFrame) -> DataFrame:
    """Pool events with the quote asset always on side 1: the two amounts are swapped in pools whose quote
    asset is token0, so reserves, removal shares and prices read the quote side of every pool."""
    flipped = (
        oriented_pools.where((F.col("quote_token") == F.col("token0")) & (F.col("token0") != F.col("token1")))
        .select("pool_address", F.lit(True).alias("__flip"))
        .distinct()
    )
    ev = pool_events.join(flipped, "pool_address", "left")
    flip = F.coalesce(F.col("__flip"), F.lit(False))
    return ev.select(
        *[
            F.when(flip, F.col("amount1_delta")).otherwise(F.col("amount0_delta")).alias(c)
            if c == "amount0_delta"
            else F.when(flip, F.col("amount0_delta")).otherwise(F.col("amount1_delta")).alias(c)
            if c == "amount1_delta"
            else F.col(c)
            for c in pool_events.columns
        ]
    )


def compare_label_variants(stored: DataFrame, oriented: DataFrame, oriented_pools: DataFrame) -> DataFrame:
    """Token by token, the stored label (side-1 reading) next to the quote-side label, and whether they agree."""
    side = oriented_pools.select(
        "pool_address", F.when(F.col("quote_token") == F.col("token1"), "token1").otherwise("token0").alias("quote_side")
    )
    o = oriented.select(
        "token_address",
        F.col("is_rug").alias("is_rug_oriented"),
        F.col("removal_time").alias("removal_time_oriented"),
        F.col("liquidity_removed_pct").alias("liquidity_removed_pct_oriented"),
        F.col("price_drop_pct").alias("price_drop_pct_oriented"),
    )
    return (
        stored.select("token_address", "pool_address", "t0", "is_rug", "removal_time", "liquidity_removed_pct", "price_drop_pct")
        .join(o, "token_address")
        .join(side, "pool_address", "left")
        .withColumn("agree", F.col("is_rug") == F.col("is_rug_oriented"))
    )
