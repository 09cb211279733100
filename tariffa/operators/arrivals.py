"""Arrival timing and resubmissions of declarations.

Late arrivals are why summaries of old days change after the fact (and why
the daily summary can be refreshed day by day); resubmissions under one
declaration number with other values are a classic control signal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import measures as M
from ..sources.calendar import on_calendar

# Arrivals this many days or more after the declaration day count as late.
LATE_AFTER_DAYS = 30


def _declaration_day():
    return F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")


def late_arrivals_by_month(fact: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per declaration month: rows, late rows, their share, and the arrival lag in days."""
    dk = F.col("date_key")
    lag = F.datediff(F.to_date("created_at"), _declaration_day())
    rows = (
        fact.filter(on_calendar(dk))
        .withColumn("lag_days", lag)
        .withColumn("year", F.floor(dk / 10000).cast("smallint"))
        .withColumn("month", (F.floor(dk / 100) % 100).cast("smallint"))
    )
    late = F.col("lag_days") >= late_after_days
    return (
        rows.groupBy("year", "month")
        .agg(
            M.rows().alias("total_declarations"),
            F.count_if(late).alias("late_declarations"),
            M.ratio_percent(F.count_if(late), M.rows(), 2, "decimal(5,2)").alias("late_pct"),
            F.count_if(F.col("lag_days") < 0).alias("arrived_before_day"),
            F.max("lag_days").cast("int").alias("max_lag_days"),
            F.percentile_approx("lag_days", 0.5, 10000).cast("int").alias("median_lag_days"),
        )
        .orderBy("year", "month")
    )


def declaration_resubmissions(fact: DataFrame) -> DataFrame:
    """Each declaration number submitted under more than one id, first and last submission.

    One grouped aggregate per number (``min_by``/``max_by`` over arrival),
    so a much-repeated number is one small group state, not a sorted window.
    """
    first = F.struct("created_at", "declaration_id")
    return (
        fact.filter(F.col("declaration_no").isNotNull())
        .groupBy("declaration_no")
        .agg(
            F.count(F.lit(1)).alias("submissions"),
            F.min_by("declaration_id", first).alias("first_declaration_id"),
            F.max_by("declaration_id", first).alias("last_declaration_id"),
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
            F.min_by("declared_value", first).alias("first_declared_value"),
            F.max_by("declared_value", first).alias("last_declared_value"),
            F.min_by("risk_score", first).alias("first_risk_score"),
            F.max_by("risk_score", first).alias("last_risk_score"),
            F.count_distinct("importer_key").alias("distinct_importers"),
        )
        .filter(F.col("submissions") > 1)
        .withColumn(
            "value_change", (F.col("last_declared_value") - F.col("first_declared_value")).cast("decimal(16,2)")
        )
        .orderBy(F.col("submissions").desc(), "declaration_no")
    )
