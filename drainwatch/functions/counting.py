"""Pair-free "how many events of my key happened before my time" counts.

A correlated range COUNT (or a self-join on the key with a range filter) emits every pair of a key, which
explodes for a prolific deployer or a burst of deployments. Instead events and query markers are put on
one timeline per key and counted with running sums, in two levels so that a hot key is spread over days:
  count(events of key before q) = (events of key on days before day(q))      -- prefix over per-day totals
                                 + (events of key on day(q) before q)        -- running sum inside one day
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_preceding(
    events: DataFrame,
    queries: DataFrame,
    keys: Sequence[str],
    event_time: str,
    query_time: str,
    query_id: str,
    inclusive: bool,
) -> DataFrame:
    """For each query row: the number of ``events`` rows with equal ``keys`` and event_time < query_time
    (or <= when ``inclusive``). Returns (query_id, n). Null times never match; queries with a null time or
    key get n = 0.
    """
    keys = list(keys)
    ev = events.select(*keys, F.col(event_time).alias("__t")).where(F.col("__t").isNotNull())
    for k in keys:
        ev = ev.where(F.col(k).isNotNull())
    ev = ev.select(*keys, "__t", F.lit(1).cast("bigint").alias("__w"), F.lit(None).cast("string").alias("__qid"))
    q_all = queries.select(*keys, F.col(query_time).alias("__t"), F.col(query_id).cast("string").alias("__qid"))
    valid = F.col("__t").isNotNull()
    for k in keys:
        valid = valid & F.col(k).isNotNull()
    q = q_all.where(valid).select(*keys, "__t", F.lit(0).cast("bigint").alias("__w"), "__qid")
    # At equal times an event counts for "<=" and not for "<": order events before queries only when inclusive.
    marks = ev.unionByName(q).withColumn("__day", F.to_date("__t")).withColumn(
        "__ord", F.when(F.col("__w") == 1, F.lit(0 if inclusive else 1)).otherwise(F.lit(1 if inclusive else 0))
    )
    in_day = Window.partitionBy(*keys, "__day").orderBy("__t", "__ord").rowsBetween(Window.unboundedPreceding, 0)
    qrows = marks.withColumn("__inday", F.sum("__w").over(in_day)).where(F.col("__qid").isNotNull())
    # Level 1: per key a timeline of day totals and the distinct days that have queries (at most two rows
    # per key and day); its running sum at a query day counts the events of all earlier days.
    day_tot = marks.where(F.col("__w") == 1).groupBy(*keys, "__day").agg(F.count("*").alias("__w1"))
    qdays = qrows.select(*keys, "__day").distinct().withColumn("__w1", F.lit(0).cast("bigint"))
    timeline = day_tot.withColumn("__kind", F.lit(1)).unionByName(qdays.withColumn("__kind", F.lit(0)))
    by_day = Window.partitionBy(*keys).orderBy("__day", "__kind").rowsBetween(Window.unboundedPreceding, 0)
    prefix = timeline.withColumn("__prev", F.sum("__w1").over(by_day)).where(F.col("__kind") == 0).select(
        *keys, "__day", "__prev"
    )
    out = qrows.join(prefix, [*keys, "__day"]).select(
        F.col("__qid").alias(query_id), (F.col("__prev") + F.col("__inday")).alias("n")
    )
    missing = q_all.where(~valid).select(F.col("__qid").alias(query_id), F.lit(0).cast("bigint").alias("n"))
    return out.unionByName(missing)
