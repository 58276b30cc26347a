"""Ranking and calibration metrics of a scored frame (id, y in {0,1}, p), computed without gathering rows.

Ties are handled by first grouping rows per distinct score; running totals over the distinct scores come
from the range-partitioned prefix sums in functions.ranking, never from a single-partition window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drainwatch.functions.exprs import attach_scalars
from drainwatch.functions.ranking import exact_quantiles, running_totals


def _by_score(scored: DataFrame, y: str, p: str) -> DataFrame:
    return scored.where(F.col(p).isNotNull()).groupBy(F.col(p).alias("__p")).agg(
        F.count("*").alias("__n"), F.sum(F.col(y).cast("bigint")).alias("__pos")
    )


def average_precision(scored: DataFrame, y: str = "y", p: str = "p") -> DataFrame:
    """Step-wise AP: sum over distinct thresholds (descending) of (R(t) - R(prev)) * P(t); no interpolation."""
    groups = _by_score(scored, y, p)
    cum = running_totals(groups, [F.col("__p").desc()], {"__cn": F.col("__n"), "__cpos": F.col("__pos")})
    totals = scored.agg(F.count("*").cast("bigint").alias("n"), F.coalesce(F.sum(F.col(y).cast("bigint")), F.lit(0)).cast("bigint").alias("n_pos"))
    ap = cum.agg(F.sum(F.col("__pos") * F.col("__cpos") / F.col("__cn")).alias("__s"))
    out = attach_scalars(totals, ap)
    return out.select(
        F.when(F.col("n_pos") > 0, F.col("__s") / F.col("n_pos")).alias("average_precision"), "n", "n_pos"
    )


def roc_auc(scored: DataFrame, y: str = "y", p: str = "p") -> DataFrame:
    """P(score of a random positive > that of a random negative), ties counted one half."""
    groups = _by_score(scored, y, p).withColumn("__neg", F.col("__n") - F.col("__pos"))
    cum = running_totals(groups, [F.col("__p").asc()], {"__cneg": F.col("__neg")})
    agg = cum.agg(
        F.sum(F.col("__pos") * (F.col("__cneg") - F.col("__neg") + 0.5 * F.col("__neg"))).alias("__s"),
        F.sum("__pos").alias("__P"),
        F.sum("__neg").alias("__N"),
    )
    return agg.select(
        F.when((F.col("__P") > 0) & (F.col("__N") > 0), F.col("__s") / (F.col("__P") * F.col("__N"))).alias("roc_auc")
    )


def brier_score(scored: DataFrame, y: str = "y", p: str = "p") -> DataFrame:
    return scored.agg(F.avg(F.pow(F.col(p) - F.col(y), 2)).alias("brier"), F.count("*").cast("bigint").alias("n"))


def precision_at_k(scored: DataFrame, ks: Sequence[int] = (10, 50, 100), y: str = "y", p: str = "p", id_col: str = "id") -> DataFrame:
    """Share of positives among the k best-scored rows (ties by smaller id); k above the row count gives no row.

    orderBy + limit is a distributed top-k; only max(ks) rows reach the final window.
    """
    kmax = max(ks)
    top = scored.orderBy(F.col(p).desc(), F.col(id_col).asc()).limit(kmax)
    ranked = top.withColumn("__rk", F.row_number().over(Window.orderBy(F.col(p).desc(), F.col(id_col).asc())))
    per_k = ranked.agg(*[F.avg(F.when(F.col("__rk") <= k, F.col(y).cast("double"))).alias(f"k{k}") for k in ks])
    n = scored.agg(F.count("*").alias("__n"))
    wide = attach_scalars(per_k, n)
    rows = F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"k{k}").alias("precision")) for k in ks]))
    return wide.select(rows.alias("r"), "__n").where(F.col("r.k") <= F.col("__n")).select(
        F.col("r.k").cast("int").alias("k"), F.col("r.precision").alias("precision")
    )


def calibration_by_decile(scored: DataFrame, bins: int = 10, y: str = "y", p: str = "p") -> DataFrame:
    """Mean score vs observed rate per quantile bin (right-closed, lowest included, repeated edges dropped)."""
    probs = [i / bins for i in range(bins + 1)]
    edges = exact_quantiles(scored, [], p, probs).agg(F.array_sort(F.collect_set("quantile")).alias("__edges"))
    rows = attach_scalars(scored.where(F.col(p).isNotNull()), edges)
    binned = rows.withColumn("__bin", F.expr(f"size(filter(slice(__edges, 2, size(__edges)), e -> e < `{p}`))"))
    agg = binned.groupBy("__bin").agg(
        F.avg(p).alias("predicted"), F.avg(F.col(y).cast("double")).alias("actual"), F.count("*").cast("bigint").alias("n")
    )
    # at most `bins` rows: renumber the non-empty bins 0, 1, ...
    return agg.select(
        (F.row_number().over(Window.orderBy("__bin")) - 1).cast("int").alias("decile"), "predicted", "actual", "n"
    )


def risk_decile(scored: DataFrame, p: str = "p") -> DataFrame:
    return scored.withColumn("decile", F.least(F.greatest(F.floor(F.col(p) * 10) + 1, F.lit(1)), F.lit(10)).cast("int"))


# Risk bands by decile: 1-4 low, 5-7 medium, 8-10 high.
BAND_CUTS = (4, 7)


def risk_band(with_decile: DataFrame, cuts: tuple[int, int] = BAND_CUTS) -> DataFrame:
    low, mid = cuts
    return with_decile.withColumn(
        "band", F.when(F.col("decile") <= low, "low").when(F.col("decile") <= mid, "medium").otherwise("high")
    )
