"""The five summaries of the raw fact.

Each summary aggregates the fact to its grain first and joins the dimension
afterwards, so the join sees one row per key instead of one per declaration,
and the partial aggregate combines rows map-side before any shuffle -- a hot
key such as one importer holding a tenth of the fact costs no more than any
other.  Inputs are the raw fact (each declaration once); no cleaning applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import measures as M
from ..functions.measures import SQL_ON_CALENDAR as _CAL
from ..functions.measures import SQL_UNIQUE_FACT as _FACT
from ..functions.measures import sql_round_ratio as _r
from ..sources.calendar import month_name, on_calendar

DAILY_COLUMNS = (
    "full_date", "year", "month", "day_of_week", "day_name", "total_declarations",
    "total_declared_value", "total_weight_kg", "total_duty_amount", "total_tax_amount",
    "avg_declared_value", "avg_risk_score", "flagged_count", "flagged_pct",
)


def daily_partials(fact: DataFrame) -> DataFrame:
    """Additive per-day state of the daily summary (counts and sums only).

    Partials of disjoint row sets add up to the partials of their union, which
    is what incremental and streaming refreshes rely on.
    """
    return (
        fact.filter(on_calendar(F.col("date_key")))
        .groupBy("date_key")
        .agg(
            M.rows().alias("n"),
            F.sum("declared_value").alias("sum_value"),
            F.count("declared_value").alias("n_value"),
            F.sum("weight_kg").alias("sum_weight"),
            F.sum("duty_amount").alias("sum_duty"),
            F.sum("tax_amount").alias("sum_tax"),
            F.sum("risk_score").alias("sum_risk"),
            F.count("risk_score").alias("n_risk"),
            M.flagged().alias("flagged"),
        )
    )


def merge_daily_partials(partials: DataFrame) -> DataFrame:
    """Add up several partial rows of the same day."""
    return partials.groupBy("date_key").agg(
        F.sum("n").alias("n"),
        F.sum("sum_value").cast("decimal(25,2)").alias("sum_value"),
        F.sum("n_value").alias("n_value"),
        F.sum("sum_weight").cast("decimal(22,3)").alias("sum_weight"),
        F.sum("sum_duty").cast("decimal(22,2)").alias("sum_duty"),
        F.sum("sum_tax").cast("decimal(22,2)").alias("sum_tax"),
        F.sum("sum_risk").cast("decimal(15,2)").alias("sum_risk"),
        F.sum("n_risk").alias("n_risk"),
        F.sum("flagged").alias("flagged"),
    )


def finish_daily(partials: DataFrame, calendar: DataFrame) -> DataFrame:
    """Daily summary rows from per-day partials and the calendar."""
    cal = F.broadcast(
        calendar.select("date_key", "full_date", "year", "month", "day_of_week", "day_name")
    )
    p = partials.join(cal, "date_key")
    return p.select(
        "full_date",
        "year",
        "month",
        "day_of_week",
        "day_name",
        F.col("n").alias("total_declarations"),
        F.col("sum_value").cast("decimal(25,2)").alias("total_declared_value"),
        F.col("sum_weight").cast("decimal(22,3)").alias("total_weight_kg"),
        F.col("sum_duty").cast("decimal(22,2)").alias("total_duty_amount"),
        F.col("sum_tax").cast("decimal(22,2)").alias("total_tax_amount"),
        F.try_divide(F.col("sum_value").cast("double"), F.col("n_value").cast("double")).alias(
            "avg_declared_value"
        ),
        F.try_divide(F.col("sum_risk").cast("double"), F.col("n_risk").cast("double")).alias(
            "avg_risk_score"
        ),
        F.col("flagged").alias("flagged_count"),
        M.ratio_percent(F.col("flagged"), F.col("n"), 2, "decimal(5,2)").alias("flagged_pct"),
    )


def daily_trade_summary(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per calendar day: count, four sums, mean value and risk, flagged count and share."""
    return finish_daily(daily_partials(fact), calendar).orderBy("full_date")


def monthly_risk_trends(fact: DataFrame) -> DataFrame:
    """Per year, month and stored risk-level text (NULL is its own group)."""
    dk = F.col("date_key")
    grouped = (
        fact.filter(on_calendar(dk))
        .withColumn("year", F.floor(dk / 10000).cast("smallint"))
        .withColumn("month", (F.floor(dk / 100) % 100).cast("smallint"))
        .groupBy("year", "month", "risk_level")
        .agg(
            M.rows().alias("declaration_count"),
            F.sum("declared_value").alias("total_value"),
            M.mean_double("risk_score").alias("avg_risk_score"),
            F.max("risk_score").alias("max_risk_score"),
            M.flagged().alias("flagged_count"),
        )
    )
    first_day = F.make_date(F.col("year"), F.col("month"), F.lit(1))
    return grouped.select(
        "year",
        "month",
        month_name(first_day).alias("month_name"),
        "risk_level",
        "declaration_count",
        "total_value",
        "avg_risk_score",
        "max_risk_score",
        "flagged_count",
    ).orderBy("year", "month", F.col("risk_level").asc_nulls_last())


def importer_risk_profile(fact: DataFrame, importers: DataFrame) -> DataFrame:
    """All-time risk profile per importer, every importer with rows, no limit."""
    stats = M.with_distinct(
        fact.filter(F.col("importer_key").isNotNull()),
        ["importer_key"],
        [
            M.rows().alias("total_declarations"),
            F.sum("declared_value").alias("total_declared_value"),
            M.mean_double("risk_score").alias("avg_risk_score"),
            F.max("risk_score").alias("max_risk_score"),
            M.flagged().alias("flagged_count"),
            M.flagged_percent(2, "decimal(5,2)").alias("flagged_pct"),
        ],
        {"distinct_commodities": "commodity_key", "distinct_routes": "route_key"},
    )
    dim = importers.select(
        "importer_key",
        "importer_id",
        "importer_name",
        F.col("country_code").alias("importer_country"),
    )
    return stats.join(dim, "importer_key").select(
        "importer_key",
        "importer_id",
        "importer_name",
        "importer_country",
        "total_declarations",
        "total_declared_value",
        "avg_risk_score",
        "max_risk_score",
        "flagged_count",
        "flagged_pct",
        "distinct_commodities",
        "distinct_routes",
    ).orderBy(F.col("avg_risk_score").desc_nulls_first(), "importer_key")


def commodity_concentration(fact: DataFrame, commodities: DataFrame) -> DataFrame:
    """Per traded commodity: parties, value, weight, mean unit value and risk."""
    stats = M.with_distinct(fact, ["commodity_key"], [
        M.rows().alias("total_declarations"),
        F.sum("declared_value").alias("total_declared_value"),
        F.sum("weight_kg").alias("total_weight_kg"),
        F.avg(M.unit_value()).cast("double").alias("avg_unit_value"),
        M.mean_double("risk_score").alias("avg_risk_score"),
        M.flagged().alias("flagged_count"),
    ], {"distinct_importers": "importer_key", "distinct_exporters": "exporter_key"})
    dim = commodities.select(
        "commodity_key",
        "hs_code",
        "hs_chapter",
        F.col("description").alias("commodity_description"),
    )
    return stats.join(dim, "commodity_key").select(
        "commodity_key",
        "hs_code",
        "hs_chapter",
        "commodity_description",
        "total_declarations",
        "distinct_importers",
        "distinct_exporters",
        "total_declared_value",
        "total_weight_kg",
        "avg_unit_value",
        "avg_risk_score",
        "flagged_count",
    ).orderBy(F.col("total_declared_value").desc_nulls_first(), "commodity_key")


def route_analysis(fact: DataFrame, routes: DataFrame) -> DataFrame:
    """Per used route: volume, value, weight, duty, risk, distinct parties."""
    stats = M.with_distinct(fact, ["route_key"], [
        M.rows().alias("total_declarations"),
        F.sum("declared_value").alias("total_declared_value"),
        F.sum("weight_kg").alias("total_weight_kg"),
        F.sum("duty_amount").alias("total_duty_collected"),
        M.mean_double("risk_score").alias("avg_risk_score"),
        M.flagged().alias("flagged_count"),
    ], {"distinct_importers": "importer_key", "distinct_commodities": "commodity_key"})
    dim = routes.select(
        "route_key",
        "origin_country_code",
        "origin_country_name",
        "dest_country_code",
        "dest_country_name",
        "transport_mode",
    )
    return stats.join(dim, "route_key").select(
        "route_key",
        "origin_country_code",
        "origin_country_name",
        "dest_country_code",
        "dest_country_name",
        "transport_mode",
        "total_declarations",
        "total_declared_value",
        "total_weight_kg",
        "total_duty_collected",
        "avg_risk_score",
        "flagged_count",
        "distinct_importers",
        "distinct_commodities",
    ).orderBy(F.col("total_declared_value").desc_nulls_first(), "route_key")


# --- reference SQL (DuckDB, over the stored tables) -------------------------------

DAILY_TRADE_SUMMARY_SQL = f"""
SELECT CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS full_date,
       CAST(date_key // 10000 AS SMALLINT) AS year,
       CAST((date_key // 100) % 100 AS SMALLINT) AS month,
       CAST(isodow(strptime(CAST(date_key AS VARCHAR), '%Y%m%d')) AS SMALLINT) AS day_of_week,
       rpad(dayname(strptime(CAST(date_key AS VARCHAR), '%Y%m%d')), 9, ' ') AS day_name,
       COUNT(*) AS total_declarations,
       CAST(SUM(declared_value) AS DECIMAL(25,2)) AS total_declared_value,
       CAST(SUM(weight_kg) AS DECIMAL(22,3)) AS total_weight_kg,
       CAST(SUM(duty_amount) AS DECIMAL(22,2)) AS total_duty_amount,
       CAST(SUM(tax_amount) AS DECIMAL(22,2)) AS total_tax_amount,
       AVG(declared_value) AS avg_declared_value,
       AVG(risk_score) AS avg_risk_score,
       COUNT(*) FILTER (WHERE is_flagged) AS flagged_count,
       CAST({_r("100 * COUNT(*) FILTER (WHERE is_flagged)", "COUNT(*)", 2)} AS DECIMAL(5,2)) AS flagged_pct
FROM {_FACT} f
WHERE {_CAL}
GROUP BY date_key
ORDER BY full_date
"""

MONTHLY_RISK_TRENDS_SQL = f"""
SELECT CAST(date_key // 10000 AS SMALLINT) AS year,
       CAST((date_key // 100) % 100 AS SMALLINT) AS month,
       rpad(monthname(make_date(date_key // 10000, (date_key // 100) % 100, 1)), 9, ' ') AS month_name,
       risk_level,
       COUNT(*) AS declaration_count,
       CAST(SUM(declared_value) AS DECIMAL(25,2)) AS total_value,
       AVG(risk_score) AS avg_risk_score,
       MAX(risk_score) AS max_risk_score,
       COUNT(*) FILTER (WHERE is_flagged) AS flagged_count
FROM {_FACT} f
WHERE {_CAL}
GROUP BY 1, 2, 3, 4
ORDER BY year, month, risk_level NULLS LAST
"""

IMPORTER_RISK_PROFILE_SQL = f"""
SELECT f.importer_key, i.importer_id, i.importer_name, i.country_code AS importer_country,
       COUNT(*) AS total_declarations,
       CAST(SUM(f.declared_value) AS DECIMAL(25,2)) AS total_declared_value,
       AVG(f.risk_score) AS avg_risk_score,
       MAX(f.risk_score) AS max_risk_score,
       COUNT(*) FILTER (WHERE f.is_flagged) AS flagged_count,
       CAST({_r("100 * COUNT(*) FILTER (WHERE f.is_flagged)", "COUNT(*)", 2)} AS DECIMAL(5,2)) AS flagged_pct,
       COUNT(DISTINCT f.commodity_key) AS distinct_commodities,
       COUNT(DISTINCT f.route_key) AS distinct_routes
FROM {_FACT} f JOIN importers i ON f.importer_key = i.importer_key
GROUP BY f.importer_key, i.importer_id, i.importer_name, i.country_code
ORDER BY avg_risk_score DESC NULLS FIRST, f.importer_key
"""

COMMODITY_CONCENTRATION_SQL = f"""
SELECT f.commodity_key, c.hs_code, c.hs_chapter, c.description AS commodity_description,
       COUNT(*) AS total_declarations,
       COUNT(DISTINCT f.importer_key) AS distinct_importers,
       COUNT(DISTINCT f.exporter_key) AS distinct_exporters,
       CAST(SUM(f.declared_value) AS DECIMAL(25,2)) AS total_declared_value,
       CAST(SUM(f.weight_kg) AS DECIMAL(22,3)) AS total_weight_kg,
       AVG(CAST(f.declared_value AS DOUBLE) / NULLIF(CAST(f.weight_kg AS DOUBLE), 0)) AS avg_unit_value,
       AVG(f.risk_score) AS avg_risk_score,
       COUNT(*) FILTER (WHERE f.is_flagged) AS flagged_count
FROM {_FACT} f JOIN commodities c ON f.commodity_key = c.commodity_key
GROUP BY f.commodity_key, c.hs_code, c.hs_chapter, c.description
ORDER BY total_declared_value DESC NULLS FIRST, f.commodity_key
"""

ROUTE_ANALYSIS_SQL = f"""
SELECT f.route_key, r.origin_country_code, r.origin_country_name, r.dest_country_code,
       r.dest_country_name, r.transport_mode,
       COUNT(*) AS total_declarations,
       CAST(SUM(f.declared_value) AS DECIMAL(25,2)) AS total_declared_value,
       CAST(SUM(f.weight_kg) AS DECIMAL(22,3)) AS total_weight_kg,
       CAST(SUM(f.duty_amount) AS DECIMAL(22,2)) AS total_duty_collected,
       AVG(f.risk_score) AS avg_risk_score,
       COUNT(*) FILTER (WHERE f.is_flagged) AS flagged_count,
       COUNT(DISTINCT f.importer_key) AS distinct_importers,
       COUNT(DISTINCT f.commodity_key) AS distinct_commodities
FROM {_FACT} f JOIN routes r ON f.route_key = r.route_key
GROUP BY ALL
ORDER BY total_declared_value DESC NULLS FIRST, f.route_key
"""
