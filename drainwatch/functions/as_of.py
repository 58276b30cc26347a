"""As-of join: each row with the last reading of a series at or before its time, however long ago that was."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drainwatch.functions.ranking import keyed_running_totals


def last_reading(rows: DataFrame, series: DataFrame, key: str, at: str, measured: str, value: str) -> DataFrame:
    """``rows`` with the column ``value`` of ``series`` (key, measured, value): the last one known at the time ``at``, or null.

    Readings of a key are numbered in time. Rows and readings are counted together in order of time, so a row learns the
    number of the last reading before it and meets it by an equality join. The count runs over ranges of time, not whole
    keys, and carries on from one range to the next. Null and NaN readings don't count; of several at one time the largest does.
    """
    known = series.where(F.col(value).isNotNull() & ~F.isnan(value) & F.col(measured).isNotNull())
    readings = known.groupBy(F.col(key).alias("__key"), F.col(measured).alias("__at")).agg(F.max(value).alias("__value"))
    asked = rows.select(F.col(key).alias("__key"), F.col(at).alias("__at"), F.struct(*rows.columns).alias("__row"))
    both = asked.unionByName(readings, allowMissingColumns=True).withColumn("__asks", F.col("__row").isNotNull())
    order = [F.col("__at"), F.col("__asks")]
    counted = keyed_running_totals(both, ["__key"], order, {"__number": F.when(F.col("__asks"), 0).otherwise(1).cast("bigint")})
    numbered = counted.where(~F.col("__asks")).select("__key", "__number", F.col("__value").alias(value))
    return counted.where("__asks").select("__key", "__number", "__row").join(numbered, ["__key", "__number"], "left").select("__row.*", value)
