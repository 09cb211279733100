"""Ready-to-run jobs: each takes a session and the folder of stored tables.

These are the entry points a scheduler calls.  Each one binds the stored
tables (``declarations``, ``importers``, ...) to the relational operators and
returns the result as a DataFrame; jobs that write tables or reports put them
in a fresh folder under the cluster's shared folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import storage
from ..operators import analytics, marts, quality, staging, summaries
from ..operators.loading import materialize
from ..session import configure, run_dir
from . import reports
from .warehouse import Warehouse

SUMMARY_FACT_COLUMNS = (
    "date_key", "importer_key", "exporter_key", "commodity_key", "route_key",
    "declared_value", "weight_kg", "duty_amount", "tax_amount", "risk_score",
    "risk_level", "is_flagged",
)
MART_FACT_COLUMNS = (*SUMMARY_FACT_COLUMNS, "statistical_value")
MODEL_COLUMNS = tuple(dict.fromkeys([*quality.tested_columns("stg_declarations"), *MART_FACT_COLUMNS]))


def _wh(spark: SparkSession, data_dir: str) -> Warehouse:
    configure(spark)
    return Warehouse(spark, data_dir)


# --- summaries of the raw fact ---------------------------------------------

def daily_trade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return summaries.daily_trade_summary(wh.fact(SUMMARY_FACT_COLUMNS, wh.on_calendar()), wh.calendar)


def monthly_risk_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return summaries.monthly_risk_trends(wh.fact(SUMMARY_FACT_COLUMNS, wh.on_calendar()))


def importer_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    known = F.col("importer_key").isNotNull()
    return summaries.importer_risk_profile(wh.fact(SUMMARY_FACT_COLUMNS, known), wh.importers)


def commodity_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return summaries.commodity_concentration(wh.fact(SUMMARY_FACT_COLUMNS), wh.commodities)


def route_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return summaries.route_analysis(wh.fact(SUMMARY_FACT_COLUMNS), wh.routes)


def summary_totals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators.reconcile import summary_totals_reconciliation as reconcile

    wh = _wh(spark, data_dir)
    fact = wh.fact(SUMMARY_FACT_COLUMNS)
    return reconcile(
        fact,
        summaries.daily_trade_summary(fact, wh.calendar),
        summaries.monthly_risk_trends(fact),
        summaries.route_analysis(fact, wh.routes),
    )


# --- reports ----------------------------------------------------------------

def _export(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Compute the report once, write it as a CSV file and return its rows in order."""
    folder = run_dir(spark, "exports")
    placed = df.withColumn("_place", F.monotonically_increasing_id())
    path = storage.write_new(placed, f"{folder}/rows")
    rows = spark.read.schema(placed.schema).parquet(path).orderBy("_place").drop("_place")
    reports.export_csv(rows, reports.default_report_path(name, folder=f"{folder}/reports"))
    return rows


def report_daily_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    return _export(spark, "daily_trade", reports.report_daily_trade(daily_trade_summary(spark, data_dir)))


def report_monthly_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return _export(spark, "monthly_risk", reports.report_monthly_risk(monthly_risk_trends(spark, data_dir)))


def report_top_risk_importers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _export(
        spark, "top_risk_importers", reports.report_top_risk_importers(importer_risk_profile(spark, data_dir))
    )


def report_commodity_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return _export(
        spark,
        "commodity_concentration",
        reports.report_commodity_concentration(commodity_concentration(spark, data_dir)),
    )


def report_route_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return _export(spark, "route_analysis", reports.report_route_analysis(route_analysis(spark, data_dir)))


# --- staging and marts --------------------------------------------------------

def stg_declarations(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    stg = staging.stg_declarations(wh.fact())
    stg.createOrReplaceTempView("stg_declarations")
    return stg


def staging_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return staging.staging_change_audit(wh.fact())


def commodity_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.commodity_sector(_wh(spark, data_dir).commodities)


def _mart_path(spark: SparkSession, name: str, out_dir: str | None) -> str:
    """Where a mart table is (over)written: the caller's folder or a new one."""
    return f"{out_dir or run_dir(spark, 'marts')}/{name}"


def fct_daily_trade(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    wh = _wh(spark, data_dir)
    mart = marts.fct_daily_trade(wh.staged(MART_FACT_COLUMNS, wh.on_calendar()), wh.calendar)
    path = _mart_path(spark, "fct_daily_trade", out_dir)
    mart.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).orderBy("date_key")


def fct_risk_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    wh = _wh(spark, data_dir)
    mart = marts.fct_risk_summary(wh.staged(MART_FACT_COLUMNS, wh.on_calendar()), wh.importers)
    path = _mart_path(spark, "fct_risk_summary", out_dir)
    mart.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).orderBy(
        "year", "month", F.col("avg_risk_score").desc_nulls_first(), "importer_key"
    )


def dim_commodity_enriched(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    wh = _wh(spark, data_dir)
    mart = marts.dim_commodity_enriched(wh.commodities, wh.staged(MART_FACT_COLUMNS))
    path = _mart_path(spark, "dim_commodity_enriched", out_dir)
    mart.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).orderBy("commodity_key")


# --- analyses ----------------------------------------------------------------

def top_risk_importers(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    wh = _wh(spark, data_dir)
    return analytics.top_risk_importers(wh.fact(SUMMARY_FACT_COLUMNS), wh.importers, as_of=as_of)


def top_risk_importers_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    raw = wh.table("declarations", ["importer_key", "commodity_key", "route_key", "risk_level", "date_key"])
    return analytics.top_risk_importers_monthly(wh.fact(SUMMARY_FACT_COLUMNS), wh.importers, raw=raw)


def trade_corridor_analysis(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    wh = _wh(spark, data_dir)
    return analytics.trade_corridor_analysis(wh.fact(SUMMARY_FACT_COLUMNS, wh.on_calendar()), wh.routes, as_of=as_of)


def trade_corridor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return analytics.trade_corridor_history(wh.fact(SUMMARY_FACT_COLUMNS, wh.on_calendar()), wh.routes)


def seasonal_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return analytics.seasonal_patterns(wh.fact(SUMMARY_FACT_COLUMNS, wh.on_calendar()))


def commodity_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return analytics.commodity_trends(wh.fact(SUMMARY_FACT_COLUMNS, wh.on_calendar()), wh.commodities)


# --- quality checks ----------------------------------------------------------

def _checked_tables(wh: Warehouse, categories) -> dict[str, DataFrame]:
    """The star with the fact narrowed to what the check categories read."""
    return wh.tables([c for name in categories for c in quality.FACT_COLUMNS.get(name, ())])


def dq_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_completeness(_checked_tables(_wh(spark, data_dir), ["completeness"]))


def dq_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_uniqueness(_checked_tables(_wh(spark, data_dir), ["uniqueness"]))


def dq_referential(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_referential(_checked_tables(_wh(spark, data_dir), ["referential"]))


def dq_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_range(_wh(spark, data_dir).fact(quality.FACT_COLUMNS["range"]))


def dq_report(spark: SparkSession, data_dir: str, categories=None, verbose: bool = False) -> DataFrame:
    """Run the chosen check categories, print the outcome and return every check row."""
    rows = quality.dq_report(_checked_tables(_wh(spark, data_dir), categories or quality.CATEGORIES), categories)
    found = rows.collect()
    quality.print_check_report(found, verbose)
    return spark.createDataFrame(found, rows.schema)


def duplicate_business_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_business_keys(_checked_tables(_wh(spark, data_dir), ["uniqueness"]))


def orphan_declarations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_declarations(_checked_tables(_wh(spark, data_dir), ["referential"]))


def _models(wh: Warehouse, keep=lambda name, df: df) -> dict[str, DataFrame]:
    """The tested models; ``keep`` may store each one before others are built from it."""
    stg = keep("stg_declarations", wh.staged(MODEL_COLUMNS))
    return {
        "stg_declarations": stg,
        "fct_daily_trade": keep("fct_daily_trade", marts.fct_daily_trade(stg, wh.calendar)),
        "fct_risk_summary": keep("fct_risk_summary", marts.fct_risk_summary(stg, wh.importers)),
        "dim_commodity_enriched": keep("dim_commodity_enriched", marts.dim_commodity_enriched(wh.commodities, stg)),
    }


def mart_not_null_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.mart_not_null_tests(_models(_wh(spark, data_dir)))


def mart_unique_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.mart_unique_tests(_models(_wh(spark, data_dir)))


def mart_relationship_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return quality.mart_relationship_tests(wh.staged(quality.RELATIONSHIP_COLUMNS), wh.calendar, wh.importers)


def mart_accepted_values_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.mart_accepted_values_test(_wh(spark, data_dir).staged(["risk_level"]))


def assert_positive_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.assert_positive_values(_wh(spark, data_dir).staged(quality.POSITIVE_COLUMNS))


def assert_valid_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.assert_valid_risk_scores(_wh(spark, data_dir).staged(quality.RISK_COLUMNS))


def run_mart_tests(wh: Warehouse) -> DataFrame:
    """Write the staged fact and the marts once, run every declared test on what was written."""
    spark, folder = wh.spark, run_dir(wh.spark, "tested-models")

    def keep(name: str, df: DataFrame) -> DataFrame:
        return spark.read.schema(df.schema).parquet(storage.write_new(df, f"{folder}/{name}"))

    rows = quality.mart_test_suite(_models(wh, keep), wh.calendar, wh.importers)
    collected = rows.collect()
    failed = [r["test_name"] for r in collected if not r["passed"]]
    print(f"tests={len(collected)} passed={len(collected) - len(failed)} failed={len(failed)}")
    for name in failed:
        print(f"[FAIL] {name}")
    return spark.createDataFrame(collected, rows.schema)


def mart_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_mart_tests(_wh(spark, data_dir))


# --- estimates, model and user SQL -----------------------------------------------

def approx_daily_distinct_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators.estimates import approx_daily_distinct_parties as estimate

    wh = _wh(spark, data_dir)
    return estimate(wh.staged(MART_FACT_COLUMNS, wh.on_calendar()))


def approx_importer_month_median_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators.estimates import approx_importer_month_median_risk as estimate

    wh = _wh(spark, data_dir)
    return estimate(wh.staged(MART_FACT_COLUMNS, wh.on_calendar()), wh.importers)


def inspection_outcome_model(spark: SparkSession, data_dir: str, cutoff: str = "2024-07-01") -> DataFrame:
    """Score declarations without a control finding before ``cutoff``, learning from earlier findings only.

    Prints how well the scores order the declarations that later findings judge.
    """
    from ..operators import inspection

    wh = _wh(spark, data_dir)
    cut = F.lit(cutoff).cast("timestamp_ntz")
    findings = wh.table("control_findings", ["declaration_id", "completed_at", "is_irregular"])
    rows = inspection.feature_rows(
        wh.fact(["importer_key", "commodity_key", "route_key", "risk_score"]), wh.commodities, wh.routes)
    scored = materialize(inspection.score_declarations(rows, inspection.outcomes(findings.filter(F.col("completed_at") < cut))))
    share = inspection.ordered_share(scored, inspection.outcomes(findings.filter(F.col("completed_at") >= cut)))
    print(f"pairs of later findings in the right order: {'none' if share is None else format(share, '.1%')}")
    return scored


def importer_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators import controls

    wh = _wh(spark, data_dir)
    return controls.importer_track_record(
        wh.fact(["importer_key", "created_at", "declared_value", "risk_score"]), wh.table("control_findings"))


def control_threshold_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators import controls, inspection

    wh = _wh(spark, data_dir)
    return controls.control_threshold_yield(wh.fact(["risk_score"]), inspection.outcomes(wh.table("control_findings")))


def post_workload_forecast(spark: SparkSession, data_dir: str, cutoff: str = "2024-07-01") -> DataFrame:
    """Expected declarations per customs post in the six months from ``cutoff``, the first day of a month.

    Learns only from what had arrived before.  Prints the summed error for months that have passed.
    """
    from ..operators import workload

    wh, first = _wh(spark, data_dir), dt.date.fromisoformat(cutoff)
    fact = materialize(wh.fact(["customs_post_key", "date_key", "created_at"], wh.on_calendar()))
    known = F.col("date_key") < int(first.strftime("%Y%m%d"))
    past = fact.filter(known & (F.col("created_at") < F.lit(cutoff).cast("timestamp_ntz")))
    forecast = materialize(workload.post_workload_forecast(past, wh.customs_posts, first))
    error = workload.summed_error(forecast, fact.filter(~known))
    print(f"summed error of the forecast: {'no month has passed' if error is None else format(error, '.1%')}")
    return forecast


# --- valuation, parties and activity --------------------------------------------------

def undervaluation_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators.valuation import undervaluation_screening as screen

    return screen(_wh(spark, data_dir).staged(["declaration_id", "commodity_key", "currency_code", "declared_value", "weight_kg"]))


def consolidated_importer_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators.parties import consolidated_importer_risk as consolidate

    wh = _wh(spark, data_dir)
    return consolidate(wh.fact(["importer_key", "declared_value", "risk_score", "is_flagged"]), wh.importers)


def active_parties_by_period(spark: SparkSession, data_dir: str, days_dir: str | None = None) -> DataFrame:
    """Add what has arrived since the last call to the stored days and count all periods from those.

    Declarations that arrived at the very moment of the last one are added again, which changes nothing.
    """
    from ..operators import activity

    wh, root = _wh(spark, data_dir), days_dir or run_dir(spark, "active-days")
    arrivals = storage.with_changes(spark, root, "arrivals", spark.createDataFrame([], "latest timestamp_ntz"))
    rows, since = wh.table("declarations", ["created_at", "date_key", *activity.PARTIES]), arrivals.agg(F.max("latest")).first()[0]
    if since is not None:
        rows = rows.filter(F.col("created_at") >= F.lit(since).cast("timestamp_ntz"))
    storage.write_change(spark, root, {
        "days": activity.active_days(rows), "arrivals": rows.agg(F.max("created_at").alias("latest"))})
    none = spark.createDataFrame([], "full_date date, party string, bucket long, active binary")
    return activity.active_parties_by_period(storage.with_changes(spark, root, "days", none))


# A sample user query for the SQL report: flagged value per origin country.
SAMPLE_USER_SQL = """
SELECT r.origin_country_code, r.origin_country_name,
       COUNT(*) AS declarations,
       SUM(CASE WHEN f.is_flagged THEN f.declared_value ELSE 0 END) AS flagged_value
FROM fact_declarations f
JOIN dim_route r ON f.route_key = r.route_key
GROUP BY r.origin_country_code, r.origin_country_name
ORDER BY flagged_value DESC, r.origin_country_code
"""


def sql_views(wh: Warehouse) -> dict[str, DataFrame]:
    """Tables, summaries and marts under the names user SQL refers to."""
    fact = wh.fact()
    stg = staging.stg_declarations(fact)
    profile = summaries.importer_risk_profile(fact, wh.importers)
    return {
        **wh.tables(),
        "daily_trade_summary": summaries.daily_trade_summary(fact, wh.calendar),
        "monthly_risk_trends": summaries.monthly_risk_trends(fact),
        "importer_risk_profile": profile,
        "top_risk_importers": profile,
        "commodity_concentration": summaries.commodity_concentration(fact, wh.commodities),
        "route_analysis": summaries.route_analysis(fact, wh.routes),
        "stg_declarations": stg,
        "fct_daily_trade": marts.fct_daily_trade(stg, wh.calendar),
        "fct_risk_summary": marts.fct_risk_summary(stg, wh.importers),
        "dim_commodity_enriched": marts.dim_commodity_enriched(wh.commodities, stg),
    }


def run_sql_report(spark: SparkSession, data_dir: str, sql: str = SAMPLE_USER_SQL) -> DataFrame:
    """Run user SQL over the warehouse views and export the result as a report."""
    wh = _wh(spark, data_dir)
    result = reports.run_sql(spark, sql_views(wh), sql)
    return _export(spark, "sql_report", result)


# --- arrivals and resubmissions ------------------------------------------------------

def late_arrivals_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators.arrivals import late_arrivals_by_month as late

    wh = _wh(spark, data_dir)
    return late(wh.fact(["date_key", "created_at"], wh.on_calendar()))


def declaration_resubmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators.arrivals import declaration_resubmissions as resubmissions

    wh = _wh(spark, data_dir)
    cols = ["declaration_no", "created_at", "declared_value", "risk_score", "importer_key"]
    return resubmissions(wh.fact(cols))


def duty_recalculation(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators.duty import duty_recalculation as recalculate

    wh = _wh(spark, data_dir)
    cols = ["declaration_no", "importer_key", "commodity_key", "declared_value", "duty_amount"]
    return recalculate(wh.fact(cols), wh.commodities)
