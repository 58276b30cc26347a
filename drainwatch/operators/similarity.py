"""Name similarity of a launched token to tokens drained before its launch.

Name sets are the distinct 3-character substrings of the normalised name (Unicode NFC, lower case, trimmed). The greatest
Jaccard similarity is exact. It is searched for between distinct name sets, so a crowd of clones with one name is compared
once, and from high to low similarities, so that only names unlike all others are compared with many.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from drainwatch.functions.counting import count_preceding
from drainwatch.session import checkpoint_root, never_broadcast

#: Least similarities to search for in turn. Names that have found one as great are done; the last level finds all others.
LEVELS = (1.0, 0.7, 0.5, 0.3, 0.0)


@pandas_udf("string")
def normalise_name(names: pd.Series) -> pd.Series:
    """NFC, lower case and trimmed; the only per-row Python step (Spark has no Unicode normaliser)."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).lower().strip())


def name_sets(tokens: DataFrame) -> DataFrame:
    """(token_address, shingles array, set_id) with set_id a hash of the sorted shingle set."""
    norm = tokens.select("token_address", normalise_name(F.col("name")).alias("__n"))
    shingles = F.when(
        F.length("__n") >= 3,
        F.array_sort(F.array_distinct(F.expr("transform(sequence(1, length(__n) - 2), i -> substring(__n, i, 3))"))),
    ).otherwise(F.array().cast("array<string>"))
    return norm.select("token_address", shingles.alias("shingles")).withColumn("set_id", F.xxhash64(F.col("shingles")))


def rarest_first(sets: DataFrame) -> DataFrame:
    """(set_id, shingles, size) of every non-empty set, its shingles ordered by how few sets hold them."""
    cells = sets.select("set_id", F.explode("shingles").alias("s"))
    held = cells.groupBy("s").agg(F.count("*").alias("held"))
    ordered = F.array_sort(F.collect_list(F.struct("held", "s")))["s"]
    return cells.join(held, "s").groupBy("set_id").agg(ordered.alias("shingles")).withColumn("size", F.size("shingles"))


def similarity_steps(names: DataFrame, drained: DataFrame, least: float) -> DataFrame:
    """(set_id, similarity, since): the similarities of ``names`` to ``drained`` names, and when each was first reached.

    Every similarity from ``least`` on is found, and some smaller ones. Sets of that similarity share one of their rarest
    shingles: of n shingles, the ceil(least * n) - 1 most frequent ones needn't be looked at.
    """

    def rarest(sets: DataFrame, at: str) -> DataFrame:
        looked_at = (F.col("size") - F.ceil(F.col("size") * least - 1e-9) + 1).cast("int")
        return sets.select("*", F.posexplode(F.slice("shingles", 1, looked_at)).alias(at, "s"))

    a, b = rarest(names, "at").alias("a"), rarest(drained, "at").alias("b")
    total = F.col("a.size") + F.col("b.size")
    # what two sets can share from their first common shingle on
    room = F.least(F.col("a.size") - F.col("a.at"), F.col("b.size") - F.col("b.at"))
    pairs = a.join(
        b, (F.col("a.s") == F.col("b.s")) & (F.col("b.first_removal") < F.col("a.latest")) & (room * (1 + least) >= total * least - 1e-9)
    )
    shared = F.size(F.array_intersect("a.shingles", "b.shingles"))
    steps = pairs.groupBy("a.set_id", total.alias("total"), shared.alias("shared")).agg(F.min("b.first_removal").alias("since"))
    return steps.select("set_id", (F.col("shared") / (F.col("total") - F.col("shared"))).alias("similarity"), "since")


def greatest_similarity(launches: DataFrame, sets: DataFrame, drained: DataFrame) -> DataFrame:
    """(token_address, best) of the ``launches`` (token_address, t0, set_id) that share a shingle with a name in ``drained``
    (set_id, first_removal) from before their t0."""
    checkpoint_root(launches.sparkSession)
    sets = never_broadcast(rarest_first(sets).checkpoint())
    drained = drained.join(sets, "set_id")
    found = []
    for least in LEVELS:
        names = launches.groupBy("set_id").agg(F.max("t0").alias("latest")).join(sets, "set_id")
        reached = F.max(F.when(F.col("since") < F.col("t0"), F.col("similarity")))
        steps = similarity_steps(names, drained, least)
        tried = launches.join(steps, "set_id", "left").groupBy("token_address", "t0", "set_id").agg(reached.alias("best")).checkpoint()
        found.append(tried.where(F.col("best") >= least).select("token_address", "best"))
        launches = never_broadcast(tried.where(F.coalesce(F.col("best") < least, F.lit(True))).drop("best"))
    return reduce(DataFrame.unionByName, found)


def name_similarity_to_prior_positives(first_pools: DataFrame, tokens: DataFrame, label_rows: DataFrame) -> DataFrame:
    """Greatest name Jaccard similarity to a token drained strictly before this launch; null without one."""
    fp = first_pools.select("token_address", "t0")
    sets = name_sets(tokens)
    pos = label_rows.where(F.col("is_rug") & F.col("removal_time").isNotNull()).select("token_address", "removal_time")
    drained = pos.join(sets, "token_address").groupBy("set_id").agg(F.min("removal_time").alias("first_removal"))
    launches = fp.join(sets.where(F.size("shingles") > 0).select("token_address", "set_id"), "token_address")
    best = greatest_similarity(launches, sets.dropDuplicates(["set_id"]), drained)
    # Existence of any earlier positive (other than the token itself) decides null vs a number.
    everyone = pos.withColumn("__all", F.lit(0))
    prior = count_preceding(everyone, fp.withColumn("__all", F.lit(0)), ["__all"], "removal_time", "t0", "token_address", inclusive=False)
    own = pos.select("token_address", F.col("removal_time").alias("__own"))
    exists = prior.join(fp, "token_address").join(own, "token_address", "left").select(
        "token_address", (F.col("n") - F.when(F.col("__own") < F.col("t0"), 1).otherwise(0)).alias("__n_prior")
    )
    return exists.join(best, "token_address", "left").select(
        "token_address", F.when(F.col("__n_prior") > 0, F.coalesce(F.col("best"), F.lit(0.0))).alias("similarity")
    )
