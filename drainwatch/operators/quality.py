"""Operations checks of the stored ledger: declared constraints, per-type counts, idempotent merge, slices."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drainwatch.functions.exprs import days
from drainwatch.operators.pools import EVENT_COLUMNS

NOT_NULL_RULES = {
    "pools": ["token0", "token1", "version"],
    "pool_events": ["pool_address", "block_number", "block_time", "tx_hash", "log_index", "event_type"],
    "lp_transfers": ["pool_address", "block_number", "block_time", "tx_hash", "log_index"],
    "token_transfers": ["token_address", "block_number", "block_time", "tx_hash", "log_index"],
}

CHECK_RULES = {
    "pools": ("version", ["v2", "v3"]),
    "pool_events": ("event_type", ["mint", "burn", "swap"]),
}

UNIQUE_RULES = {
    "pools": ["pool_address"],
    "tokens": ["token_address"],
    "contract_flags": ["token_address"],
    "pool_events": ["tx_hash", "log_index"],
    "lp_transfers": ["tx_hash", "log_index"],
    "token_transfers": ["tx_hash", "log_index"],
}


def _violation(table: str, rule: str, columns, n: F.Column) -> F.Column:
    return F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(",".join(columns)).alias("columns"), n.cast("bigint").alias("n"))


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking each declared rule (not_null per column, check, unique key); rules with n > 0 only.

    Not-null and check rules of a table share one scan; each unique rule is one aggregation by its key.
    """
    parts = []
    for name in sorted(set(NOT_NULL_RULES) | set(CHECK_RULES)):
        if name not in tables:
            continue
        structs = [_violation(name, "not_null", [c], F.sum(F.when(F.col(c).isNull(), 1).otherwise(0))) for c in NOT_NULL_RULES.get(name, [])]
        if name in CHECK_RULES:
            col, allowed = CHECK_RULES[name]
            bad = F.col(col).isNotNull() & ~F.col(col).isin(*allowed)
            structs.append(_violation(name, "check", [col], F.sum(F.when(bad, 1).otherwise(0))))
        parts.append(tables[name].agg(F.array(*structs).alias("v")).select(F.explode("v").alias("v")).select("v.*"))
    for name, key in UNIQUE_RULES.items():
        if name not in tables:
            continue
        df = tables[name]
        has_key = F.lit(True)
        for k in key:
            has_key = has_key & F.col(k).isNotNull()
        dup = df.where(has_key).groupBy(*key).agg(F.count("*").alias("__c")).where(F.col("__c") > 1)
        parts.append(dup.agg(_violation(name, "unique", key, F.coalesce(F.sum("__c"), F.lit(0))).alias("v")).select("v.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("n") > 0)


def event_type_counts(pool_events: DataFrame) -> DataFrame:
    """Stored events (repeats counted) and distinct pools per event type."""
    return pool_events.groupBy("event_type").agg(
        F.count("*").cast("bigint").alias("n_events"), F.countDistinct("pool_address").cast("bigint").alias("n_pools")
    )


def merge_pool_events(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Existing table and a landed batch with every distinct event stored once (nulls and NaN compare equal)."""
    return existing.select(*EVENT_COLUMNS).unionByName(batch.select(*EVENT_COLUMNS)).dropDuplicates()


def slice_created_window(pools: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Pools created in the window (start, end]; null creation_time never selected (prunable filter)."""
    return pools.where((F.col("creation_time") > F.lit(start)) & (F.col("creation_time") <= F.lit(end)))


def slice_events_after_creation(pool_events: DataFrame, pools: DataFrame, window_days: int = 31) -> DataFrame:
    """All mints and burns of known pools, and swaps in (creation, creation + 31 days]."""
    created = pools.select("pool_address", "creation_time")
    joined = pool_events.join(created, "pool_address")
    keep = F.col("event_type").isin("mint", "burn") | (
        (F.col("event_type") == "swap")
        & (F.col("block_time") > F.col("creation_time"))
        & (F.col("block_time") <= F.col("creation_time") + days(window_days))
    )
    return joined.where(keep).select(*EVENT_COLUMNS)


def normalize_lp_transfers(lp_transfers: DataFrame, pools: DataFrame) -> DataFrame:
    """LP transfers of known v2 pools, addresses lower-cased; repeats kept."""
    v2 = pools.where(F.col("version") == "v2").select("pool_address").distinct()
    return lp_transfers.join(v2, "pool_address", "left_semi").select(
        "pool_address",
        "block_number",
        "block_time",
        "tx_hash",
        "log_index",
        F.lower("from_address").alias("from_address"),
        F.lower("to_address").alias("to_address"),
        "amount",
    )
