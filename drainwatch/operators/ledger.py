"""Double-entry ledgers over transfer tables, running balances, the privileged set and as-of snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drainwatch.functions.cutoffs import rows_until
from drainwatch.functions.exprs import blank_as_null, days, is_real_address
from drainwatch.functions.ranking import keyed_running_totals
from drainwatch.params import ZERO_ADDRESS

LEDGER_TIME_COLUMNS = ["block_time", "block_number", "log_index", "tx_hash"]


def ledger_deltas(transfers: DataFrame, entity_col: str, zero: str = ZERO_ADDRESS) -> DataFrame:
    """Each transfer becomes a credit (+amount) for to_address and a debit (-amount) for from_address.

    Legs whose address is null or the zero address are dropped. One pass: both legs come from one
    explode, so the table is scanned once.
    """
    legs = F.explode(
        F.array(
            F.struct(F.col("to_address").alias("holder"), F.col("amount").alias("delta")),
            F.struct(F.col("from_address").alias("holder"), (-F.col("amount")).alias("delta")),
        )
    ).alias("leg")
    return (
        transfers.select(entity_col, *LEDGER_TIME_COLUMNS, legs)
        .select(entity_col, F.col("leg.holder").alias("holder"), *LEDGER_TIME_COLUMNS, F.col("leg.delta").alias("delta"))
        .where(is_real_address("holder", zero))
        .select(entity_col, "holder", "block_time", "block_number", "log_index", "tx_hash", "delta")
    )


def lp_deltas(lp_transfers: DataFrame, zero: str = ZERO_ADDRESS) -> DataFrame:
    return ledger_deltas(lp_transfers, "pool_address", zero)


def token_deltas(token_transfers: DataFrame, zero: str = ZERO_ADDRESS) -> DataFrame:
    """Token ledger; exact repeated transfer rows from overlapping fetches count once."""
    return ledger_deltas(token_transfers.dropDuplicates(), "token_address", zero)


def lp_balances(deltas: DataFrame) -> DataFrame:
    """Running balance of every (pool, holder) after each of its deltas.

    Rows in (block_number, log_index, tx_hash, delta) order; the multiset of (pool, holder, balance) does not
    depend on how exact ties are ordered. The running sum is range-partitioned, so a holder with a large share
    of all transfers (a router, a locker) is spread over many tasks.
    """
    order = [F.col("block_number"), F.col("log_index"), F.col("tx_hash"), F.col("delta")]
    return keyed_running_totals(deltas, ["pool_address", "holder"], order, {"balance": F.col("delta")}).drop("balance_before")


def peak_lp_holder(first_pools: DataFrame, balances: DataFrame, window_days: int = 30) -> DataFrame:
    """Per launched token, the holder whose running LP balance peaked highest in [t0, t0 + window].

    The launch pool's own address is not a holder. Ties go to the smaller address. Equi-join on the pool
    plus a range filter (no lateral top-1, so no cartesian product).
    """
    fp = first_pools.where(F.col("t0").isNotNull()).select("token_address", "pool_address", "t0")
    rows = (
        balances.join(fp, "pool_address")
        .where(
            (F.col("block_time") >= F.col("t0"))
            & (F.col("block_time") <= F.col("t0") + days(window_days))
            & (F.col("holder") != F.col("pool_address"))
        )
        .groupBy("token_address", "pool_address", "holder")
        .agg(F.max("balance").alias("peak"))
    )
    best = rows.groupBy("token_address", "pool_address").agg(
        F.min_by(F.struct("holder", "peak"), F.struct(-F.col("peak"), F.col("holder"))).alias("b")
    )
    return best.select("token_address", "pool_address", F.col("b.holder").alias("holder"), F.col("b.peak").alias("peak"))


def privileged_set(first_pools: DataFrame, tokens: DataFrame, peak_holders: DataFrame) -> DataFrame:
    """Addresses able to pull a token's launch liquidity, one row per (token, address, role)."""
    fp = first_pools.select("token_address", "pool_address", "t0", "pool_deployer")
    by_pool = fp.select("token_address", "pool_address", "t0", F.col("pool_deployer").alias("addr"), F.lit("pool_deployer").alias("role"))
    by_token = fp.join(tokens.select("token_address", "deployer"), "token_address").select(
        "token_address", "pool_address", "t0", F.col("deployer").alias("addr"), F.lit("token_deployer").alias("role")
    )
    by_lp = fp.join(peak_holders.select("token_address", "holder"), "token_address").select(
        "token_address", "pool_address", "t0", F.col("holder").alias("addr"), F.lit("top_lp_holder").alias("role")
    )
    return (
        by_pool.unionByName(by_token)
        .unionByName(by_lp)
        .withColumn("addr", blank_as_null("addr"))
        .where(F.col("addr").isNotNull())
        .distinct()
    )


def balances_as_of(deltas: DataFrame, first_pools: DataFrame) -> DataFrame:
    """Positive token balances as of each token's launch (transfers at or before t0 only).

    The last running balance equals the plain sum of the deltas, so this is one partial+final
    aggregation - no window and no sort.
    """
    fp = first_pools.where(F.col("t0").isNotNull()).select("token_address", "t0")
    return (
        deltas.join(fp, "token_address")
        .where(F.col("block_time") <= F.col("t0"))
        .groupBy("token_address", "holder")
        .agg(F.sum("delta").alias("balance"))
        .where(F.col("balance") > 0)
    )


def balances_at_launch(token_transfers: DataFrame, first_pools: DataFrame) -> DataFrame:
    """``balances_as_of`` over the transfers themselves; those after a token's launch are left out before repeats are sought."""
    before = rows_until(token_transfers, "token_address", "block_time", first_pools.select("token_address", "t0"))
    return balances_as_of(token_deltas(before), first_pools)


def _canonical_nodes(start: str, end: str, levels: str) -> F.Column:
    """Dyadic nodes (level k, index j), node covering [j*2^k, (j+1)*2^k), that exactly tile [start, end).

    Only the two boundary nodes of the fully covered range of a level can be canonical, so each level
    contributes at most two nodes and a segment at most 2 * levels.
    """
    return F.expr(
        f"""
        flatten(transform(sequence(0, {levels}), k -> filter(
            array_distinct(array(
                named_struct('k', k, 'j', shiftright({start} + shiftleft(1L, k) - 1, k)),
                named_struct('k', k, 'j', shiftright({end}, k) - 1))),
            n -> n.j >= shiftright({start} + shiftleft(1L, k) - 1, k)
                 AND n.j <= shiftright({end}, k) - 1
                 AND NOT (shiftright(n.j, 1) >= shiftright({start} + shiftleft(1L, k + 1) - 1, k + 1)
                          AND shiftright(n.j, 1) <= shiftright({end}, k + 1) - 1))))
        """
    )


def ever_top1_lp_holders(first_pools: DataFrame, lp_transfers: DataFrame, window_days: int = 30, zero: str = ZERO_ADDRESS) -> DataFrame:
    """Every holder that was the largest LP holder of a token's first pool after some transfer in
    [t0, t0 + window] (ties: smaller address; positive balances only; the pool itself ignored).

    Exact without replaying a pool's history in one task: each holder's balance is a step function over
    the pool's transfer sequence; its positive steps are segments [i, next change). A segment tree over
    transfer positions is expressed as joins: segments are cut into canonical dyadic nodes, the best
    (balance, address) per node is a grouped min_by, and the top holder after transfer i is the best over
    the ancestors of leaf i. Work is O((transfers + segments) log transfers) and no group is gathered.
    """
    fp = first_pools.where(F.col("t0").isNotNull()).select("token_address", "pool_address", "t0")
    tr = lp_transfers.join(fp, "pool_address")
    # Position of each transfer in its pool's sequence, as a range-partitioned running count.
    seq = [F.col("block_number"), F.col("log_index"), F.col("tx_hash")]
    tr = keyed_running_totals(tr, ["pool_address"], seq, {"__i": F.lit(1).cast("bigint")}).drop("__i_before")
    sizes = tr.groupBy("pool_address").agg(F.max("__i").alias("__n"))
    legs = F.explode(
        F.array(
            F.struct(F.col("to_address").alias("holder"), F.col("amount").alias("delta")),
            F.struct(F.col("from_address").alias("holder"), (-F.col("amount")).alias("delta")),
        )
    ).alias("leg")
    steps = (
        tr.select("pool_address", "__i", legs)
        .select("pool_address", "__i", "leg.holder", "leg.delta")
        .where(is_real_address("holder", zero) & (F.col("holder") != F.col("pool_address")))
        .groupBy("pool_address", "holder", "__i")
        .agg(F.sum("delta").alias("__d"))
    )
    # Balance after each step and the holder's next step, without a window over one (pool, holder): running
    # sums are range-partitioned, and the next step is the one whose running count is one higher.
    holder_key = ["pool_address", "holder"]
    run = keyed_running_totals(steps, holder_key, [F.col("__i")], {"__bal": F.col("__d"), "__c": F.lit(1).cast("bigint")})
    run = run.drop("__bal_before", "__c_before")
    following = run.select(*holder_key, (F.col("__c") - 1).alias("__c"), F.col("__i").alias("__next"))
    segs = (
        run.join(following, [*holder_key, "__c"], "left")
        .join(sizes, "pool_address")
        .withColumn("__end", F.coalesce(F.col("__next"), F.col("__n") + 1))
        .where(F.col("__bal") > 0)
        .withColumn("__levels", F.ceil(F.log2(F.col("__n") + 2)).cast("int"))
    )
    nodes = segs.select(
        "pool_address", "holder", "__bal", F.explode(_canonical_nodes("__i", "__end", "__levels")).alias("node")
    ).select("pool_address", "holder", "__bal", F.col("node.k").alias("k"), F.col("node.j").alias("j"))
    best = nodes.groupBy("pool_address", "k", "j").agg(
        F.min_by(F.struct("holder", "__bal"), F.struct(-F.col("__bal"), F.col("holder"))).alias("b")
    )
    points = (
        tr.where((F.col("block_time") >= F.col("t0")) & (F.col("block_time") <= F.col("t0") + days(window_days)))
        .join(sizes, "pool_address")
        .select(
            "token_address",
            "pool_address",
            "__i",
            F.explode(F.sequence(F.lit(0), F.ceil(F.log2(F.col("__n") + 2)).cast("int"))).alias("k"),
        )
        .withColumn("j", F.expr("shiftright(__i, k)"))
    )
    tops = points.join(best, ["pool_address", "k", "j"]).groupBy("token_address", "pool_address", "__i").agg(
        F.min_by(F.col("b.holder"), F.struct(-F.col("b.__bal"), F.col("b.holder"))).alias("holder")
    )
    return tops.select("token_address", "holder").distinct()
