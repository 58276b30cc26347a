"""Small column expressions used across operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drainwatch.params import ZERO_ADDRESS


def blank_as_null(col: str | Column) -> Column:
    """'' (and all-blank text) read as null, so a missing address never matches another missing one."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.trim(c) == "", F.lit(None).cast("string")).otherwise(c)


def zero_if_missing(col: str | Column) -> Column:
    """A null or NaN amount counted as 0."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c)


def is_real_address(col: str | Column, zero: str = ZERO_ADDRESS) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (c != F.lit(zero))


def days(n: int | float) -> Column:
    return F.expr(f"INTERVAL {int(n)} DAYS")


def hours(n: int | float) -> Column:
    return F.expr(f"INTERVAL {int(n)} HOURS")


def minutes(n: int | float) -> Column:
    return F.expr(f"INTERVAL {int(n)} MINUTES")


def day_diff(later: str | Column, earlier: str | Column) -> Column:
    """Calendar-day difference date(later) - date(earlier) as bigint."""
    lc = F.col(later) if isinstance(later, str) else later
    ec = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.datediff(F.to_date(lc), F.to_date(ec)).cast("bigint")


def weekday_sunday0(ts: str | Column) -> Column:
    """Day of week with Sunday 0 .. Saturday 6 (Spark's dayofweek is Sunday 1)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (F.dayofweek(c) - 1).cast("int")


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a single-row aggregate to every row of ``df``.

    The aggregate becomes one uncorrelated scalar subquery: it runs once and its value is used as a
    literal, so no join (and no nested-loop or cartesian plan) is needed. Zero rows give nulls.
    """
    scalar = one_row.select(F.struct(*one_row.columns)).scalar()
    return df.withColumn("__scalars", scalar).select("*", "__scalars.*").drop("__scalars")
