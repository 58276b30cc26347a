"""Exact global order statistics without a single-partition window.

A global running sum (row position, cumulative counts) is built in three distributed steps:
range-partition the rows on the order key and checkpoint them so the partition bounds stay fixed,
total each partition (one row per partition), then add the prefix of earlier partitions to a running
sum inside each partition. Only the per-partition totals - as many rows as partitions - are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drainwatch.session import checkpoint_root

_PART = "__part"


def _num_partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def running_totals(
    df: DataFrame,
    order: Sequence[Column],
    sums: dict[str, Column],
    position: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add, per row, the sum of each expression in ``sums`` over all rows up to and including it.

    ``order`` must be a total order (unique keys) for the result to be deterministic. ``position`` names an
    optional 1-based row position column.
    """
    checkpoint_root(df.sparkSession)
    n = num_partitions or _num_partitions(df)
    staged = df
    for name, expr in sums.items():
        staged = staged.withColumn("__v_" + name, expr)
    if position:
        staged = staged.withColumn("__v_" + position, F.lit(1).cast("bigint"))
    names = list(sums) + ([position] if position else [])
    ranged = (
        staged.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = ranged.groupBy(_PART).agg(*[F.sum("__v_" + c).alias("__t_" + c) for c in names])
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_PART, *[F.coalesce(F.sum("__t_" + c).over(before), F.lit(0)).alias("__o_" + c) for c in names])
    within = Window.partitionBy(_PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = ranged.join(F.broadcast(offsets), _PART)
    for c in names:
        out = out.withColumn(c, F.col("__o_" + c) + F.sum("__v_" + c).over(within))
    return out.drop(_PART, *["__v_" + c for c in names], *["__o_" + c for c in names])


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    probs: Sequence[float],
) -> DataFrame:
    """Exact quantiles per group with linear interpolation between order statistics (type-7, as numpy).

    Returns group_cols + (q_index int, q double, quantile double). Null values are ignored; a group with no
    value gives no rows. No group is ever gathered into one task: order statistics are found from global
    row positions and fetched with an equi-join on (group, position).
    """
    vals = df.select(*group_cols, F.col(value).alias("__x")).where(F.col("__x").isNotNull() & ~F.isnan("__x"))
    # A unique tie-breaker keeps the total order deterministic; ties in the value give the same answer anyway.
    vals = vals.withColumn("__id", F.monotonically_increasing_id())
    order = [F.col(c).asc_nulls_last() for c in group_cols] + [F.col("__x"), F.col("__id")]
    ranked = running_totals(vals, order, {}, position="__pos")
    bounds = ranked.groupBy(*group_cols).agg(F.min("__pos").alias("__start"), F.count("*").alias("__n"))
    qs = F.array(*[F.struct(F.lit(i).alias("q_index"), F.lit(float(q)).alias("q")) for i, q in enumerate(probs)])
    # h = (n - 1) q ; need order statistics floor(h) and floor(h)+1 (0-based within the group)
    wanted = bounds.select("*", F.explode(qs).alias("__qs")).select("*", "__qs.*").drop("__qs")
    wanted = wanted.withColumn("__h", (F.col("__n") - 1) * F.col("q"))
    wanted = wanted.withColumn("__lo", F.floor("__h").cast("bigint"))
    wanted = wanted.withColumn("__hi", F.least(F.col("__lo") + 1, F.col("__n") - 1))
    wanted = wanted.withColumn("__frac", F.col("__h") - F.col("__lo"))
    picks = ranked.select(*group_cols, "__pos", "__x")
    keys = [F.col("w." + c).eqNullSafe(F.col("lo." + c)) for c in group_cols]
    lo = wanted.alias("w").join(
        picks.alias("lo"), [*keys, F.col("lo.__pos") == F.col("w.__start") + F.col("w.__lo")]
    ).select(*[F.col("w." + c) for c in group_cols], "w.q_index", "w.q", "w.__hi", "w.__start", "w.__frac", F.col("lo.__x").alias("__xlo"))
    keys2 = [F.col("w." + c).eqNullSafe(F.col("hi." + c)) for c in group_cols]
    both = lo.alias("w").join(
        picks.alias("hi"), [*keys2, F.col("hi.__pos") == F.col("w.__start") + F.col("w.__hi")]
    ).select(
        *[F.col("w." + c) for c in group_cols],
        "w.q_index",
        "w.q",
        (F.col("w.__xlo") + F.col("w.__frac") * (F.col("hi.__x") - F.col("w.__xlo"))).alias("quantile"),
    )
    return both


def keyed_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    sums: dict[str, Column],
    num_partitions: int | None = None,
) -> DataFrame:
    """Per-key running sums: for each expression in ``sums``, the sum over the key's rows up to and including
    this row (``<name>``) and over the rows strictly before it (``<name>_before``, null for the key's first row).

    A window partitioned by the key would put all rows of a key in one task, so a key holding a large share
    of the data would stall one executor. Here the rows are range-partitioned on (keys, order) instead, so
    such a key spreads over many partitions; each partition sums its own rows, and only a key that started
    in an earlier partition needs an offset. At most one key per partition can do so, so the offsets table
    has at most as many rows as there are partitions and is broadcast.
    """
    checkpoint_root(df.sparkSession)
    n = num_partitions or _num_partitions(df)
    key_cols = [F.col(k) for k in keys]
    staged = df.select("*", *[expr.alias("__v_" + name) for name, expr in sums.items()])
    ranged = (
        staged.repartitionByRange(n, *key_cols, *order)
        .sortWithinPartitions(*key_cols, *order)
        .withColumn(_PART, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = ranged.groupBy(_PART, *keys).agg(
        F.count("*").alias("__cnt"), *[F.sum("__v_" + c).alias("__t_" + c) for c in sums]
    )
    earlier = Window.partitionBy(*keys).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _PART, *keys, F.sum("__cnt").over(earlier).alias("__ocnt"), *[F.sum("__t_" + c).over(earlier).alias("__o_" + c) for c in sums]
    ).where(F.col("__ocnt") > 0)
    upto = Window.partitionBy(_PART, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    prior = Window.partitionBy(_PART, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    out = ranged.join(F.broadcast(offsets), [_PART, *keys], "left")
    for c in sums:
        local = F.sum("__v_" + c).over(upto)
        local_before = F.sum("__v_" + c).over(prior)
        out = out.withColumn(c, F.coalesce(F.col("__o_" + c), F.lit(0)) + local).withColumn(
            c + "_before",
            F.when(F.col("__ocnt").isNull(), local_before).otherwise(F.col("__o_" + c) + F.coalesce(local_before, F.lit(0))),
        )
    return out.drop(_PART, "__ocnt", *["__v_" + c for c in sums], *["__o_" + c for c in sums])


def top_k_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, spread_by: str, buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of each key in ``order`` (a total order), with their rank as ``rank``.

    A window over a whole key would sort all its rows in one task. Rows are first ranked within
    (key, hash(spread_by) mod buckets); the key's top k is then among the at most buckets * k survivors,
    which are ranked once more per key. The result is exact.
    """
    salted = df.withColumn("__b", F.pmod(F.xxhash64(F.col(spread_by)), F.lit(buckets)))
    first = Window.partitionBy(*keys, "__b").orderBy(*order)
    survivors = salted.withColumn("__r", F.row_number().over(first)).where(F.col("__r") <= k).drop("__r", "__b")
    final = Window.partitionBy(*keys).orderBy(*order)
    return survivors.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k)
