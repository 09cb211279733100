"""Approximate distinct counts and medians, for dashboards that need speed over exactness.

Both are single-pass mergeable sketches (a DataSketches HyperLogLog and a
quantile summary), so partial states combine map-side and a hot group never
has to hold its rows.  The HLL sketch keeps exact hash coupons while a group is
small, so small daily counts come out exact, and switches to 4,096 registers
(about 1.6% relative standard error) as they grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.calendar import on_calendar

# log2 of the HLL sketch's register count: 12 gives about 1.6% standard error,
# so the 10% bound is six standard errors away.
HLL_LG_K = 12
# Quantile summary accuracy: rank error at most n / 10000, inside the 1% bound.
MEDIAN_ACCURACY = 10000


def approx_daily_distinct_parties(stg: DataFrame) -> DataFrame:
    """Per calendar day: exact row count and estimated distinct importers, exporters, commodities."""
    return (
        stg.filter(on_calendar(F.col("date_key")))
        .groupBy("date_key")
        .agg(
            F.count(F.lit(1)).alias("total_declarations"),
            *[
                F.hll_sketch_estimate(F.hll_sketch_agg(f"{col}_key", HLL_LG_K)).cast("double").alias(name)
                for col, name in (
                    ("importer", "approx_distinct_importers"),
                    ("exporter", "approx_distinct_exporters"),
                    ("commodity", "approx_distinct_commodities"),
                )
            ],
        )
        .orderBy("date_key")
    )


def approx_importer_month_median_risk(stg: DataFrame, importers: DataFrame) -> DataFrame:
    """Per importer and month: exact row count and an estimated median risk score."""
    dk = F.col("date_key")
    known = importers.select("importer_key")
    return (
        stg.filter(on_calendar(dk) & F.col("importer_key").isNotNull())
        .join(known, "importer_key", "left_semi")
        .withColumn("year", F.floor(dk / 10000).cast("smallint"))
        .withColumn("month", (F.floor(dk / 100) % 100).cast("smallint"))
        .groupBy("year", "month", "importer_key")
        .agg(
            F.count(F.lit(1)).alias("total_declarations"),
            F.percentile_approx("risk_score", 0.5, MEDIAN_ACCURACY).cast("decimal(5,2)").alias("approx_median_risk"),
        )
        .orderBy("year", "month", "importer_key")
    )
