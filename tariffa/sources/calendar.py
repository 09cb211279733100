"""The calendar dimension, generated from a date range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import CALENDAR_END, CALENDAR_START


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_key_of(date_col: Column) -> Column:
    """``yyyymmdd`` integer key of a date."""
    return (F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)).cast("int")


def month_name(date_col: Column, padded: bool = True) -> Column:
    """English month name, blank-padded to nine characters unless ``padded`` is false."""
    name = F.date_format(date_col, "MMMM")
    return F.rpad(name, 9, " ") if padded else name


def day_name(date_col: Column) -> Column:
    """English day name, blank-padded to nine characters."""
    return F.rpad(F.date_format(date_col, "EEEE"), 9, " ")


def build_calendar(
    spark: SparkSession, start=CALENDAR_START, end=CALENDAR_END, corrected_fiscal_quarter: bool = False
) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive.

    Week is the ISO week and day_of_week the ISO weekday (Monday 1).  The
    fiscal year starts in October; the fiscal quarter keeps the warehouse's
    historical formula (October to March give 1, then 2 and 3, never 4) unless
    ``corrected_fiscal_quarter`` asks for true fiscal quarters (October to
    December 1, ..., July to September 4).
    The row count is bounded by the range, so the result is safe to broadcast.
    """
    start_d, end_d = _as_date(start), _as_date(end)
    days = (end_d - start_d).days + 1
    d = F.col("full_date")
    month = F.month(d)
    df = spark.range(0, max(days, 0), numPartitions=1).select(
        F.date_add(F.lit(start_d), F.col("id").cast("int")).alias("full_date")
    )
    return df.select(
        date_key_of(d).alias("date_key"),
        d,
        F.year(d).cast("smallint").alias("year"),
        F.quarter(d).cast("smallint").alias("quarter"),
        month.cast("smallint").alias("month"),
        month_name(d).alias("month_name"),
        F.weekofyear(d).cast("smallint").alias("week"),
        F.dayofmonth(d).cast("smallint").alias("day_of_month"),
        (F.weekday(d) + 1).cast("smallint").alias("day_of_week"),
        day_name(d).alias("day_name"),
        (F.weekday(d) >= 5).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
        F.when(month >= 10, F.year(d) + 1).otherwise(F.year(d)).cast("smallint").alias("fiscal_year"),
        (
            (F.floor(((month + 2) % 12) / 3) + 1)
            if corrected_fiscal_quarter
            else F.when(month >= 10, F.floor((month - 10) / 3) + 1).otherwise(F.floor((month + 2) / 3))
        )
        .cast("smallint")
        .alias("fiscal_quarter"),
    )


def on_calendar(date_key: Column, start=CALENDAR_START, end=CALENDAR_END) -> Column:
    """True when ``date_key`` is a real day inside the calendar range.

    Equivalent to an inner join with :func:`build_calendar` on ``date_key``, but
    expressed as a predicate: the range part reaches the parquet scan and no
    join is planned.
    """
    lo = int(_as_date(start).strftime("%Y%m%d"))
    hi = int(_as_date(end).strftime("%Y%m%d"))
    real_day = F.try_to_date(date_key.cast("string"), "yyyyMMdd").isNotNull()
    return date_key.between(lo, hi) & real_day
