"""Early cut of a large table to the keys and times that a later join can use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys share so many buckets, which bounds what is sent to every task however many keys there are.
KEY_BUCKETS = 1 << 22


def rows_until(rows: DataFrame, key: str, time: str, limits: DataFrame) -> DataFrame:
    """``rows`` without most of those that ``limits`` (key, until) rules out: rows of other keys, or after the key's last ``until``.

    No row of a listed key up to its time is lost, nor one without a time. Keys are told apart by hash bucket only, so a few
    other rows stay; the exact join or filter has to follow. The large table isn't shuffled for this.
    """
    listed, until = limits.columns
    buckets = limits.where(F.col(until).isNotNull()).groupBy(F.pmod(F.xxhash64(listed), F.lit(KEY_BUCKETS)).alias("__bucket"))
    latest = F.broadcast(buckets.agg(F.max(until).alias("__until")))
    found = rows.join(latest, F.pmod(F.xxhash64(rows[key]), F.lit(KEY_BUCKETS)) == latest["__bucket"])
    return found.where(F.col(time).isNull() | (F.col(time) <= F.col("__until"))).select(*rows.columns)
