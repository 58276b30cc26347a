"""Point-in-time features of launched tokens. Every family filters on t0 before aggregating, so rows dated
after a token's launch (other than labels of earlier drains) never change its features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drainwatch.functions.counting import count_preceding
from drainwatch.functions.cutoffs import rows_until
from drainwatch.functions.exprs import blank_as_null, day_diff, hours, minutes, weekday_sunday0
from drainwatch.functions.ranking import top_k_per_key
from drainwatch.operators.pools import distinct_events
from drainwatch.params import ZERO_ADDRESS

CONTRACT_FLAG_COLUMNS = {
    "has_mintable_owner": "contract_has_mintable_owner",
    "has_pausable": "contract_has_pausable",
    "has_blacklist": "contract_has_blacklist",
    "owner_renounced": "contract_owner_renounced",
    "has_proxy_pattern": "contract_proxy_pattern",
}


def _tokens_with_deployer(tokens: DataFrame) -> DataFrame:
    return tokens.select("token_address", blank_as_null("deployer").alias("deployer"), "deployment_time", "bytecode_hash")


def address_activity(token_transfers: DataFrame) -> DataFrame:
    """(address, block_time, tx_hash) for both sides of every transfer: one scan, one explode."""
    side = F.explode(F.array("from_address", "to_address")).alias("address")
    return token_transfers.select(side, "block_time", "tx_hash").where(F.col("address").isNotNull())


def deployer_first_seen(tokens: DataFrame, token_transfers: DataFrame, first_pools: DataFrame) -> DataFrame:
    """Earliest transfer touching the deployer strictly before its deployment, and wallet age at launch.

    The earliest transfer of an address before a time is its overall earliest transfer when that one is
    earlier, else none - so one min per address replaces a deployer x transfer join.
    """
    tk = _tokens_with_deployer(tokens)
    active = rows_until(address_activity(token_transfers), "address", "block_time", tk.select("deployer", "deployment_time"))
    first_by_address = active.groupBy("address").agg(F.min("block_time").alias("__first"))
    seen = tk.join(first_by_address, tk["deployer"] == first_by_address["address"], "left").withColumn(
        "first_seen",
        F.when(F.col("__first") < F.col("deployment_time"), F.col("__first")),
    )
    fp = first_pools.select("token_address", "t0")
    return seen.join(fp, "token_address", "left").select(
        "token_address", "deployer", "first_seen", day_diff("t0", "first_seen").alias("wallet_age_days")
    )


def prior_deployments(tokens: DataFrame, first_pools: DataFrame) -> DataFrame:
    """Other tokens of the same deployer deployed strictly before t0 (pair-free running count)."""
    tk = _tokens_with_deployer(tokens)
    q = first_pools.select("token_address", "t0").join(tk, "token_address")
    counts = count_preceding(tk, q, ["deployer"], "deployment_time", "t0", "token_address", inclusive=False)
    own_before = F.when(F.col("deployer").isNotNull() & (F.col("deployment_time") < F.col("t0")), 1).otherwise(0)
    return q.join(counts, "token_address").select(
        "token_address", (F.col("n") - own_before).cast("bigint").alias("n_prior")
    )


def positive_tokens(label_rows: DataFrame, tokens: DataFrame) -> DataFrame:
    """Positive tokens with their deployer, bytecode hash, deployment and removal times."""
    pos = label_rows.where(F.col("is_rug")).select("token_address", "removal_time")
    return pos.join(_tokens_with_deployer(tokens), "token_address")


def prior_positives(tokens: DataFrame, first_pools: DataFrame, label_rows: DataFrame) -> DataFrame:
    """Other tokens of the same deployer deployed and drained strictly before t0."""
    tk = _tokens_with_deployer(tokens)
    q = first_pools.select("token_address", "t0").join(tk, "token_address")
    ev = positive_tokens(label_rows, tokens).withColumn("__at", F.greatest("deployment_time", "removal_time")).where(
        F.col("deployment_time").isNotNull() & F.col("removal_time").isNotNull()
    )
    counts = count_preceding(ev, q, ["deployer"], "__at", "t0", "token_address", inclusive=False)
    own = ev.select("token_address", F.col("__at").alias("__own_at"))
    return (
        q.join(counts, "token_address")
        .join(own, "token_address", "left")
        .select(
            "token_address",
            (F.col("n") - F.when(F.col("deployer").isNotNull() & (F.col("__own_at") < F.col("t0")), 1).otherwise(0))
            .cast("bigint")
            .alias("n_prior_rugs"),
        )
    )


def bytecode_clones_of_prior_positives(tokens: DataFrame, first_pools: DataFrame, label_rows: DataFrame) -> DataFrame:
    """Other positive tokens with the same bytecode hash drained strictly before t0."""
    tk = _tokens_with_deployer(tokens).select("token_address", "bytecode_hash")
    q = first_pools.select("token_address", "t0").join(tk, "token_address", "left")
    ev = positive_tokens(label_rows, tokens).where(F.col("bytecode_hash").isNotNull())
    counts = count_preceding(ev, q, ["bytecode_hash"], "removal_time", "t0", "token_address", inclusive=False)
    own = ev.select("token_address", F.col("removal_time").alias("__own_at"))
    return (
        q.join(counts, "token_address")
        .join(own, "token_address", "left")
        .select(
            "token_address",
            (F.col("n") - F.when(F.col("bytecode_hash").isNotNull() & (F.col("__own_at") < F.col("t0")), 1).otherwise(0))
            .cast("bigint")
            .alias("n_clone_rugs"),
        )
    )


def _nulls_last(c: str):
    """A sort key that orders a nullable column ascending with nulls last."""
    return F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v"))


def first_mint(pool_events: DataFrame) -> DataFrame:
    """First mint of every pool by (block_number, log_index, block_time, tx_hash, amount1, amount0), nulls last.

    An arg-min per pool as one partial+final aggregation (no sort of a pool's mints in one task).
    """
    mints = distinct_events(pool_events).where(F.col("event_type") == "mint")
    order = F.struct(
        "block_number", "log_index", "block_time", "tx_hash", _nulls_last("amount1_delta").alias("a1"), _nulls_last("amount0_delta").alias("a0"),
        _nulls_last("sender").alias("s"),
    )
    row = F.struct("block_time", "tx_hash", "sender", "amount0_delta", "amount1_delta")
    return mints.groupBy("pool_address").agg(F.min_by(row, order).alias("__m")).select("pool_address", "__m.*")


def lp_concentration(first_pools: DataFrame, balances: DataFrame, after_minutes: int = 5) -> DataFrame:
    """max(balance) / sum(balance) over all running-balance rows up to t0 + 5 minutes (running rows summed)."""
    fp = first_pools.select("token_address", "pool_address", "t0")
    rows = balances.join(fp.where(F.col("t0").isNotNull()), "pool_address").where(
        F.col("block_time") <= F.col("t0") + minutes(after_minutes)
    )
    agg = rows.groupBy("token_address").agg(F.max("balance").alias("__mx"), F.sum("balance").alias("__sm"))
    return fp.join(agg, "token_address", "left").select(
        "token_address",
        F.when(F.col("__sm") != 0, F.try_divide(F.col("__mx"), F.col("__sm"))).alias("lp_holder_concentration_t0"),
    )


def lp_concentration_latest(first_pools: DataFrame, balances: DataFrame, after_minutes: int = 5) -> DataFrame:
    """max / sum over each holder's latest balance up to t0 + 5 minutes, positive balances only."""
    fp = first_pools.where(F.col("t0").isNotNull()).select("token_address", "pool_address", "t0")
    rows = balances.join(fp, "pool_address").where(F.col("block_time") <= F.col("t0") + minutes(after_minutes))
    order = F.struct("block_number", "log_index", "tx_hash", "delta")
    latest = rows.groupBy("token_address", "holder").agg(F.max_by("balance", order).alias("__bal"))
    agg = latest.where(F.col("__bal") > 0).groupBy("token_address").agg(
        F.max("__bal").alias("__mx"), F.sum("__bal").alias("__sm")
    )
    return fp.join(agg, "token_address", "left").select(
        "token_address", F.try_divide(F.col("__mx"), F.col("__sm")).alias("lp_concentration_latest")
    )


def pool_launch_features(first_pools: DataFrame, first_mints: DataFrame, lp_conc: DataFrame) -> DataFrame:
    """First mint's token1 amount, launch hour and weekday (Sunday 0), quote asset, version, LP concentration."""
    fm = first_mints.select("pool_address", F.col("amount1_delta").alias("initial_liquidity_quote"))
    return (
        first_pools.join(fm, "pool_address", "left")
        .join(lp_conc, "token_address", "left")
        .select(
            "token_address",
            "initial_liquidity_quote",
            F.hour("t0").cast("int").alias("pool_creation_hour_utc"),
            weekday_sunday0("t0").alias("pool_creation_dow"),
            "quote_token",
            "version",
            "lp_holder_concentration_t0",
        )
    )


def holder_concentration_at_t0(
    tokens: DataFrame, first_pools: DataFrame, balances_t0: DataFrame, top_n: int = 5, zero: str = ZERO_ADDRESS
) -> DataFrame:
    """Log supply, top-5 holder share, holder count and the share of supply held by the launch pool."""
    fp = first_pools.select("token_address", "pool_address")
    tk = tokens.select("token_address", F.expr("try_cast(total_supply AS DOUBLE)").alias("__supply"))
    base = fp.join(tk, "token_address")
    pool_addresses = first_pools.select(F.col("pool_address").alias("holder")).distinct()
    holders = balances_t0.where(F.col("holder") != F.lit(zero)).join(pool_addresses, "holder", "left_anti")
    top = (
        top_k_per_key(holders, ["token_address"], [F.col("balance").desc(), F.col("holder")], top_n, spread_by="holder")
        .groupBy("token_address")
        .agg(F.sum("balance").alias("__top"))
    )
    tot = holders.groupBy("token_address").agg(F.sum("balance").alias("__all"), F.count("*").alias("__n"))
    in_pool = balances_t0.join(fp.withColumnRenamed("pool_address", "holder"), ["token_address", "holder"]).select(
        "token_address", F.col("balance").alias("__pool_bal")
    )
    return (
        base.join(top, "token_address", "left")
        .join(tot, "token_address", "left")
        .join(in_pool, "token_address", "left")
        .select(
            "token_address",
            F.coalesce(F.ln(F.greatest(F.col("__supply"), F.lit(1.0))), F.lit(0.0)).alias("log_total_supply"),
            F.when(F.col("__all") != 0, F.try_divide(F.col("__top"), F.col("__all"))).alias("top5_holder_concentration"),
            F.col("__n").cast("bigint").alias("holder_count_t0"),
            F.when(F.col("__supply") != 0, F.try_divide(F.col("__pool_bal"), F.col("__supply"))).alias("share_supply_in_pool"),
        )
    )


def contract_features(tokens: DataFrame, contract_flags: DataFrame, first_pools: DataFrame) -> DataFrame:
    """Verified flag and bytecode as stored; the five scanner flags with unknown or unscanned as false."""
    flags = contract_flags.select("token_address", *CONTRACT_FLAG_COLUMNS)
    base = first_pools.select("token_address").join(tokens.select("token_address", "contract_verified", "bytecode_hash"), "token_address")
    out = base.join(flags, "token_address", "left")
    return out.select(
        "token_address",
        "contract_verified",
        *[F.coalesce(F.col(src), F.lit(False)).alias(dst) for src, dst in CONTRACT_FLAG_COLUMNS.items()],
        "bytecode_hash",
    )


def concurrent_deployments_24h(tokens: DataFrame, first_pools: DataFrame, window_hours: int = 24) -> DataFrame:
    """Other tokens deployed in [t0 - 24 h, t0], as a difference of two pair-free running counts."""
    dep = tokens.select("token_address", "deployment_time", F.lit(0).alias("__all"))
    fp = first_pools.select("token_address", "t0", F.lit(0).alias("__all"))
    upto = count_preceding(dep, fp, ["__all"], "deployment_time", "t0", "token_address", inclusive=True)
    lower = fp.withColumn("__lo", F.col("t0") - hours(window_hours))
    before = count_preceding(dep, lower, ["__all"], "deployment_time", "__lo", "token_address", inclusive=False)
    own = tokens.select("token_address", F.col("deployment_time").alias("__own"))
    return (
        fp.join(upto.withColumnRenamed("n", "__upto"), "token_address")
        .join(before.withColumnRenamed("n", "__before"), "token_address")
        .join(own, "token_address", "left")
        .select(
            "token_address",
            (
                F.col("__upto")
                - F.col("__before")
                - F.when(
                    (F.col("__own") >= F.col("t0") - hours(window_hours)) & (F.col("__own") <= F.col("t0")), 1
                ).otherwise(0)
            )
            .cast("bigint")
            .alias("concurrent_token_deployments_24h"),
        )
    )


FEATURE_COLUMNS = [
    "token_address",
    "t0",
    "deployer_wallet_age_days",
    "deployer_prior_token_deployments",
    "deployer_prior_rugs",
    "initial_liquidity_quote",
    "pool_creation_hour_utc",
    "pool_creation_dow",
    "quote_token",
    "version",
    "lp_holder_concentration_t0",
    "log_total_supply",
    "top5_holder_concentration",
    "holder_count_t0",
    "share_supply_in_pool",
    "contract_verified",
    "contract_has_mintable_owner",
    "contract_has_pausable",
    "contract_has_blacklist",
    "contract_owner_renounced",
    "contract_proxy_pattern",
    "bytecode_hash",
    "concurrent_token_deployments_24h",
]

BOOLEAN_FEATURES = [
    "contract_verified",
    "contract_has_mintable_owner",
    "contract_has_pausable",
    "contract_has_blacklist",
    "contract_owner_renounced",
    "contract_proxy_pattern",
]


def feature_table(
    first_pools: DataFrame,
    first_seen: DataFrame,
    prior_deploys: DataFrame,
    prior_rugs: DataFrame,
    launch: DataFrame,
    holding: DataFrame,
    contract: DataFrame,
    concurrent: DataFrame,
) -> DataFrame:
    """One row per launched token: the feature families left-joined on token_address."""
    out = (
        first_pools.select("token_address", "t0")
        .join(first_seen.select("token_address", F.col("wallet_age_days").alias("deployer_wallet_age_days")), "token_address", "left")
        .join(prior_deploys.select("token_address", F.col("n_prior").alias("deployer_prior_token_deployments")), "token_address", "left")
        .join(prior_rugs.select("token_address", F.col("n_prior_rugs").alias("deployer_prior_rugs")), "token_address", "left")
        .join(launch, "token_address", "left")
        .join(holding, "token_address", "left")
        .join(contract, "token_address", "left")
        .join(concurrent, "token_address", "left")
    )
    return out.select(*FEATURE_COLUMNS)


def training_frame(features: DataFrame, label_rows: DataFrame) -> DataFrame:
    """Features with is_rug (1/0, null without a label row) and removal_time; booleans as nullable ints."""
    lab = label_rows.select("token_address", F.col("is_rug").cast("int").alias("is_rug"), "removal_time")
    out = features.join(lab, "token_address", "left")
    return out.select(
        *[F.col(c).cast("int").alias(c) if c in BOOLEAN_FEATURES else F.col(c) for c in FEATURE_COLUMNS], "is_rug", "removal_time"
    )
