"""Jobs that write: marts, summary snapshots, the clustered fact, the nightly refresh.

Outputs go to a folder under the cluster's shared folder (or one given by the
caller), append-only (see :mod:`tariffa.storage`).  Marts and summary
snapshots are versioned: a new version is written and checked, and only then
committed, so a failed check leaves readers on the previous version and no
earlier version is ever deleted.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import storage
from ..operators import marts, quality, summaries
from ..schemas import COMMODITY, CUSTOMS_POST, EXPORTER, IMPORTER, ROUTE
from ..session import configure, run_dir
from . import reports
from .loads import load_dimension_uploads, load_fact_uploads, load_time
from .warehouse import Warehouse

MART_NAMES = ("fct_daily_trade", "fct_risk_summary", "dim_commodity_enriched")
MART_GRAINS = {
    "fct_daily_trade": ("date_key",),
    "fct_risk_summary": ("year", "month", "importer_key"),
    "dim_commodity_enriched": ("commodity_key",),
}
SUMMARY_GRAINS = {
    "daily_trade_summary": ("full_date",),
    "monthly_risk_trends": ("year", "month", "risk_level"),
    "importer_risk_profile": ("importer_key",),
    "commodity_concentration": ("commodity_key",),
    "route_analysis": ("route_key",),
}


def _counts(spark: SparkSession, rows: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


# --- marts -----------------------------------------------------------------------

def mart_frames(wh: Warehouse) -> dict[str, DataFrame]:
    from .jobs import MART_FACT_COLUMNS

    wh.staged().createOrReplaceTempView("stg_declarations")
    stg = wh.staged(MART_FACT_COLUMNS)
    return {
        "fct_daily_trade": marts.fct_daily_trade(stg, wh.calendar),
        "fct_risk_summary": marts.fct_risk_summary(stg, wh.importers),
        "dim_commodity_enriched": marts.dim_commodity_enriched(wh.commodities, stg),
    }


def write_marts(wh: Warehouse, out_dir: str) -> list[tuple[str, int]]:
    """Expose the staged view, then replace each mart table by a new version; returns row counts."""
    counts = []
    for name, df in mart_frames(wh).items():
        ok, n = write_snapshot(wh.spark, df, f"{out_dir}/{name}", MART_GRAINS[name])
        if not ok:
            raise ValueError(f"{name} repeats its grain; previous version kept")
        counts.append((name, n))
    return counts


def build_marts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    configure(spark)
    wh = Warehouse(spark, data_dir)
    return _counts(spark, write_marts(wh, out_dir or run_dir(spark, "marts")))


# --- summaries -------------------------------------------------------------------

def summary_frames(wh: Warehouse) -> dict[str, DataFrame]:
    from .jobs import SUMMARY_FACT_COLUMNS

    fact = wh.fact(SUMMARY_FACT_COLUMNS)
    return {
        "daily_trade_summary": summaries.daily_trade_summary(fact, wh.calendar),
        "monthly_risk_trends": summaries.monthly_risk_trends(fact),
        "importer_risk_profile": summaries.importer_risk_profile(fact, wh.importers),
        "commodity_concentration": summaries.commodity_concentration(fact, wh.commodities),
        "route_analysis": summaries.route_analysis(fact, wh.routes),
    }


def write_snapshot(spark: SparkSession, df: DataFrame, root: str, grain) -> tuple[bool, int]:
    """Write a new version of a snapshot; commit it only if its grain is unique."""
    version = storage.new_version()
    path = storage.write_new(df, f"{root}/version={version}")
    written = spark.read.parquet(path)
    repeated = written.groupBy(*grain).count().filter("count > 1")
    if not repeated.isEmpty():
        return False, written.count()
    storage.commit(spark, root, "current", version)
    return True, written.count()


def has_snapshot(spark: SparkSession, root: str) -> bool:
    return storage.committed_version(spark, root, "current") is not None


def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    version = storage.committed_version(spark, root, "current")
    if version is None:
        raise ValueError(f"no committed snapshot under {root}")
    return spark.read.parquet(f"{root}/version={version}")


def write_summaries(wh: Warehouse, out_dir: str) -> tuple[list[tuple[str, int]], list[str]]:
    counts, failed = [], []
    for name, df in summary_frames(wh).items():
        ok, n = write_snapshot(wh.spark, df, f"{out_dir}/{name}", SUMMARY_GRAINS[name])
        counts.append((name, n))
        if not ok:
            failed.append(name)
    return counts, failed


def refresh_summaries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recompute the five summaries in full and store each checked snapshot."""
    configure(spark)
    wh = Warehouse(spark, data_dir)
    root = out_dir or run_dir(spark, "summaries")
    counts, failed = write_summaries(wh, root)
    for name in failed:
        print(f"[FAIL] {name}: grain repeats; previous snapshot kept")
    register_summary_views(spark, root)
    return _counts(spark, counts)


def register_summary_views(spark: SparkSession, root: str) -> None:
    """Expose the current snapshots as views; the importer profile also as top_risk_importers."""
    for name in SUMMARY_GRAINS:
        if not has_snapshot(spark, f"{root}/{name}"):
            continue
        snap = read_snapshot(spark, f"{root}/{name}")
        snap.createOrReplaceTempView(name)
        if name == "importer_risk_profile":
            snap.createOrReplaceTempView("top_risk_importers")


# --- clustered fact ----------------------------------------------------------------

def write_clustered(fact: DataFrame, path: str, files_hint: int | None = None) -> None:
    """Write the fact partitioned by year, rows sorted by date, importer, commodity.

    A range partitioning on the sort keys spreads each year over many tasks
    (a year is a third of the data), and each task sorts its slice, so files
    within a year cover disjoint, ordered key ranges that min/max statistics
    can skip.
    """
    spark = fact.sparkSession
    n = files_hint or int(spark.conf.get("spark.sql.shuffle.partitions"))
    with_year = fact.withColumn("year", F.floor(F.col("date_key") / 10000).cast("int"))
    keys = ["year", "date_key", "importer_key", "commodity_key"]
    (
        with_year.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .write.mode("errorifexists")
        .partitionBy("year")
        .parquet(path)
    )


def write_clustered_fact(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    configure(spark)
    wh = Warehouse(spark, data_dir)
    path = f"{out_dir or run_dir(spark, 'clustered')}/declarations"
    write_clustered(wh.fact(), path)
    return spark.read.parquet(path)


# --- incremental daily summary -------------------------------------------------------

def store_daily_by_day(daily: DataFrame, root: str) -> str:
    """Store a daily summary, one row per day, as the base layer."""
    return storage.write_new(daily.coalesce(1), f"{root}/layer={storage.new_version()}")


def refresh_days(fact: DataFrame, arrived: DataFrame, calendar: DataFrame, root: str) -> DataFrame:
    """Recompute the days that received rows and store them as a new layer.

    ``arrived`` holds the new rows; the recomputation reads every row of the
    affected days from ``fact`` (old and new), so each refreshed day equals a
    full recomputation.  The new layer holds only those days; readers take
    each day from the newest layer that has it, so untouched days stay as
    stored and nothing is rewritten or deleted.
    """
    from ..sources.calendar import on_calendar

    days = arrived.filter(on_calendar(F.col("date_key"))).select("date_key").distinct()
    recomputed = summaries.daily_trade_summary(fact.join(days, "date_key", "left_semi"), calendar)
    storage.write_new(recomputed.coalesce(1), f"{root}/layer={storage.new_version()}")
    return read_daily(fact.sparkSession, root)


def read_daily(spark: SparkSession, root: str) -> DataFrame:
    """Each day's row from the newest layer that holds it."""
    from pyspark.sql import Window

    layers = [n for n in storage.list_dirs(spark, root) if n.startswith("layer=") and storage.complete(spark, f"{root}/{n}")]
    df = spark.read.option("basePath", root).parquet(*[f"{root}/{n}" for n in layers])
    newest = Window.partitionBy("full_date").orderBy(F.col("layer").desc())
    return (
        df.withColumn("_rank", F.row_number().over(newest))
        .filter("_rank = 1")
        .select(*summaries.DAILY_COLUMNS)
        .orderBy("full_date")
    )


def incremental_summary_refresh(
    spark: SparkSession, data_dir: str, cutoff=None, out_dir: str | None = None
) -> DataFrame:
    """Store the summary of rows created before ``cutoff``, then refresh the days that
    rows created at or after it touch.

    ``cutoff`` defaults to thirty days before the latest arrival, which includes
    late rows for old days.
    """
    configure(spark)
    wh = Warehouse(spark, data_dir)
    from .jobs import SUMMARY_FACT_COLUMNS

    cols = ("created_at",) + SUMMARY_FACT_COLUMNS
    fact = wh.fact(cols)
    if cutoff is None:
        latest = wh.table("declarations", ["created_at"]).agg(F.max("created_at")).first()[0]
        cutoff = latest - dt.timedelta(days=30)
    cut = F.lit(cutoff).cast("timestamp_ntz")
    path = f"{out_dir or run_dir(spark, 'daily-incremental')}/daily_trade_summary"
    store_daily_by_day(summaries.daily_trade_summary(fact.filter(F.col("created_at") < cut), wh.calendar), path)
    arrived = wh.table("declarations", ["date_key", "created_at"]).filter(F.col("created_at") >= cut)
    return refresh_days(fact, arrived, wh.calendar, path)


# --- nightly refresh ----------------------------------------------------------------

REPORT_BUILDERS = {
    "report_daily_trade": ("daily_trade_summary", reports.report_daily_trade),
    "report_monthly_risk": ("monthly_risk_trends", reports.report_monthly_risk),
    "report_top_risk_importers": ("importer_risk_profile", reports.report_top_risk_importers),
    "report_commodity_concentration": ("commodity_concentration", reports.report_commodity_concentration),
    "report_route_analysis": ("route_analysis", reports.report_route_analysis),
}


def nightly_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, now=None
) -> tuple[DataFrame, bool]:
    """Load uploads (dimensions first), rebuild marts and summaries, run both
    quality gates and export the five reports.  Returns row counts and whether
    every check and test passed; failures do not stop the exports.

    Run again with the same ``out_dir``, it loads what has arrived since and adds new
    versions of marts, summaries and reports."""
    configure(spark)
    out = out_dir or run_dir(spark, "nightly")
    stamp, changes = load_time(now), f"{out}/changes"
    for table in (IMPORTER, EXPORTER, COMMODITY, ROUTE, CUSTOMS_POST):
        load_dimension_uploads(spark, data_dir, table, stamp, changes)
    load_fact_uploads(spark, data_dir, stamp, changes)
    wh = Warehouse(spark, data_dir, changes_dir=changes).with_stored_fact()

    counts = write_marts(wh, f"{out}/marts")
    summary_counts, failed = write_summaries(wh, f"{out}/summaries")
    counts += summary_counts

    checks = quality.dq_report(wh.tables()).collect()
    checks_ok = quality.print_check_report(checks)
    tests = quality.mart_test_suite(
        {"stg_declarations": wh.staged(), **{n: read_snapshot(spark, f"{out}/marts/{n}") for n in MART_NAMES}},
        wh.calendar, wh.importers,
    ).collect()
    tests_failed = [t["test_name"] for t in tests if not t["passed"]]
    for name in tests_failed:
        print(f"[FAIL] {name}")

    for name, (summary, build) in REPORT_BUILDERS.items():
        df = build(read_snapshot(spark, f"{out}/summaries/{summary}"))
        path = reports.default_report_path(name.removeprefix("report_"), stamp, f"{out}/reports")
        reports.export_csv(df, path)
        counts.append((name, df.count()))
    ok = checks_ok and not tests_failed and not failed
    print("nightly refresh " + ("succeeded" if ok else "FAILED"))
    return _counts(spark, counts), ok


def export_report_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the five reports and describe the columns of the files as written."""
    configure(spark)
    wh = Warehouse(spark, data_dir)
    folder, frames, written = f"{out_dir or run_dir(spark, 'exports')}/reports", summary_frames(wh), []
    for name, (summary, build) in REPORT_BUILDERS.items():
        report = name.removeprefix("report_")
        path = reports.export_csv(build(frames[summary]), reports.default_report_path(report, folder=folder))
        written.append(reports.written_columns(spark, report, path))
    return reduce(DataFrame.unionByName, written)


def nightly_warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return nightly_refresh(spark, data_dir)[0]
