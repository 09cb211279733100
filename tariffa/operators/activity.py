"""Exact numbers of active importers, exporters and commodities for any period, from stored days.

A day stores which keys were active as bitmaps.  Bitmaps of several days, or of several
arrivals for one day, combine by OR, so a period needs its days only and a declaration
that is added twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.calendar import on_calendar

PARTIES = ("importer_key", "exporter_key", "commodity_key")
PERIODS = ("month", "quarter", "year", "fiscal_year")


def active_days(fact: DataFrame) -> DataFrame:
    """``full_date``, ``party``, ``bucket`` and the ``active`` keys of that bucket as a bitmap."""
    keys = F.explode(F.array(*[F.struct(F.lit(c).alias("party"), F.col(c).alias("key")) for c in PARTIES]))
    rows = fact.filter(on_calendar(F.col("date_key"))).select(
        F.to_date(F.col("date_key").cast("string"), "yyyyMMdd").alias("full_date"), keys.alias("k")).select("full_date", "k.*")
    return rows.filter(F.col("key").isNotNull()).groupBy(
        "full_date", "party", F.bitmap_bucket_number("key").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("key")).alias("active"))


def active_parties_by_period(days: DataFrame) -> DataFrame:
    """Distinct parties per month, quarter, year and fiscal year (from October) of stored days."""
    date = F.col("full_date")
    starts = {
        "month": F.trunc(date, "month"), "quarter": F.trunc(date, "quarter"), "year": F.trunc(date, "year"),
        "fiscal_year": F.add_months(F.trunc(F.add_months(date, 3), "year"), -3),
    }
    periods = F.explode(F.array(*[
        F.struct(F.lit(p).alias("period_type"), starts[p].alias("period_start")) for p in PERIODS]))
    # Months first: the longer periods then combine far fewer bitmaps.
    months = days.groupBy(F.trunc(date, "month").alias("full_date"), "party", "bucket").agg(
        F.bitmap_or_agg("active").alias("active"))
    whole = months.select(periods.alias("p"), "party", "bucket", "active").groupBy("p", "party", "bucket").agg(
        F.bitmap_count(F.bitmap_or_agg("active")).alias("n"))
    return whole.groupBy("p.period_type", "p.period_start").agg(*[
        F.coalesce(F.sum(F.when(F.col("party") == c, F.col("n"))), F.lit(0)).alias(name) for c, name in zip(
            PARTIES, ("distinct_importers", "distinct_exporters", "distinct_commodities"))])


# --- reference SQL (DuckDB, over the stored tables) -------------------------------

ACTIVE_PARTIES_BY_PERIOD_SQL = """
WITH dated AS (
    SELECT *, CAST(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS d
    FROM declarations WHERE date_key BETWEEN 20220101 AND 20241231
), periods AS (
    SELECT 'month' AS period_type, date_trunc('month', d) AS period_start, * FROM dated
    UNION ALL SELECT 'quarter', date_trunc('quarter', d), * FROM dated
    UNION ALL SELECT 'year', date_trunc('year', d), * FROM dated
    UNION ALL SELECT 'fiscal_year', date_trunc('year', d + INTERVAL 3 MONTH) - INTERVAL 3 MONTH, * FROM dated
)
SELECT period_type, CAST(period_start AS DATE) AS period_start, COUNT(DISTINCT importer_key) AS distinct_importers,
       COUNT(DISTINCT exporter_key) AS distinct_exporters, COUNT(DISTINCT commodity_key) AS distinct_commodities
FROM periods WHERE d IS NOT NULL GROUP BY ALL
"""
