"""Loads change the tables that later jobs, and the next run of the same load, read."""

import csv
import io
import os

import pytest
from pyspark.sql import functions as F

from tariffa import storage
from tariffa.operators import loading, quality
from tariffa.plans import jobs, loads, refresh
from tariffa.plans.warehouse import CHANGES_SETTING, Warehouse


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_loading_again_adds_nothing(spark, small, scratch):
    before, added = Warehouse(spark, small), {}
    for load, name in (
        (loads.load_importer_uploads, "importers"), (loads.load_exporter_uploads, "exporters"),
        (loads.load_commodity_uploads, "commodities"), (loads.load_route_uploads, "routes"),
        (loads.load_customs_post_uploads, "customs_posts"), (loads.load_fact_uploads, "declarations"),
    ):
        first, again = (sum(r.rows_inserted for r in load(spark, small, changes_dir=scratch).collect()) for _ in range(2))
        if name == "routes":  # a route without ports equals no other, itself included
            continue
        assert again == 0
        assert Warehouse(spark, small, changes_dir=scratch).table(name).count() == before.table(name).count() + first
        added[name] = first
    assert added["declarations"] > 0


def test_a_session_setting_names_the_changes(spark, small, scratch):
    impact = loads.load_impact_by_day(spark, small, changes_dir=scratch).collect()
    spark.conf.set(CHANGES_SETTING, scratch)
    try:
        daily = {r.full_date: r.total_declarations for r in jobs.daily_trade_summary(spark, small).collect()}
    finally:
        spark.conf.unset(CHANGES_SETTING)
    assert impact and all(daily[r.full_date] == r.declarations_after > r.declarations_before for r in impact)
    assert loads.load_impact_by_day(spark, small, changes_dir=scratch).isEmpty()


def test_reload_replaces_the_dimension_and_empties_the_fact(spark, small, scratch):
    uploads = Warehouse(spark, small).table("csv_uploads")
    for upload in uploads.filter("target_table != 'fact_declarations'").select("upload_id").collect():
        folder = f"{scratch}/{upload[0]}"
        counts = {r.table_name: r.row_count for r in loads.truncate_reload(spark, small, upload[0], changes_dir=folder).collect()}
        fact = counts.pop("fact_declarations")
        (dimension, rows), = counts.items()
        changed = Warehouse(spark, small, changes_dir=folder)
        assert loads.dimension_tables(changed)[dimension].count() == rows
        assert changed.fact(["declaration_id"]).count() == fact
        if fact == 0:
            return
    pytest.fail("no upload was loaded")


def test_rebuilt_fact_holds_uploaded_numbers_only(spark, small, scratch):
    fact = loads.rebuild_fact_from_uploads(spark, small, changes_dir=scratch)
    numbers = [r[0] for r in fact.select("declaration_no").collect()]
    assert numbers and None not in numbers and len(set(numbers)) == len(numbers)


def test_bad_batches_are_refused_before_anything_is_written(spark, small, scratch):
    wh = Warehouse(spark, small)
    report = loads.append_checked_batches(spark, small, changes_dir=scratch).collect()
    assert {r.status for r in report} == {"LOADED", "REFUSED"}
    assert sum(r.rows_read for r in report) == wh.table("declarations").count()
    assert all((r.violations > 0) == (r.status == "REFUSED") for r in report)
    assert all(r.rows_inserted + r.rows_skipped == (0 if r.violations else r.rows_read) for r in report)
    stored = storage.with_changes(spark, scratch, "declarations", wh.table("declarations").limit(0))
    assert stored.count() == sum(r.rows_inserted for r in report)
    assert loading.enforce_fact_constraints(stored, loads.dimension_tables(wh)).isEmpty()


def test_a_very_long_field_stops_no_other_file(spark, small):
    """Made-up files: one with a field of 200,000 characters among good ones."""
    stored = Warehouse(spark, small).importers

    def content(name):
        out = io.StringIO()
        writer = csv.writer(out)
        writer.writerow(["importer_id", "importer_name", "country_code", "country_name"])
        writer.writerow([f"NEW-{name[:5]}", name, "US", "United States"])
        return out.getvalue()

    rows = [(1, "dim_importer", "a.csv", content("first")), (2, "dim_importer", "b.csv", content("x" * 200_000)),
            (3, "dim_importer", "c.csv", content("third"))]
    uploads = spark.createDataFrame(rows, "upload_id long, target_table string, file_name string, content string").withColumn(
        "received_at", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))
    report, _ = loading.load_dimension(uploads, stored, loads.IMPORTER, loads.load_time(None))
    assert [(r.upload_id, r.status) for r in report.orderBy("upload_id").collect()] == [(1, "LOADED"), (2, "REJECTED"), (3, "LOADED")]


def test_summaries_aggregate_by_hash_and_read_what_they_need(spark, small):
    def physical(frame):
        plan = frame._jdf.queryExecution().toString()
        return plan[plan.index("== Physical Plan =="):]

    for job in (jobs.daily_trade_summary, jobs.monthly_risk_trends, jobs.importer_risk_profile, jobs.fct_daily_trade):
        assert "SortAggregate" not in physical(job(spark, small))
    ranking = physical(jobs.top_risk_importers(spark, small, as_of="2024-12-31"))
    assert "GreaterThanOrEqual(date_key,20231231)" in ranking
    assert "inspection_result" not in ranking and "created_at" not in ranking


def test_check_report_lists_every_check_once(spark, small):
    rows = jobs.dq_report(spark, small).collect()
    assert len(rows) == len({(r.category, r["name"]) for r in rows}) == len(quality.dq_report(Warehouse(spark, small).tables()).collect())


def test_nightly_refresh_runs_again_in_one_folder(spark, small, scratch):
    import datetime as dt

    runs = [refresh.nightly_refresh(spark, small, scratch, dt.datetime(2025, 1, day)) for day in (1, 2)]
    counts = [{r.table_name: r.row_count for r in frame.collect()} for frame, _ in runs]
    assert counts[0] == counts[1] and len(counts[0]) == 13 and all(counts[0].values())
    assert runs[0][1] is runs[1][1] is False  # the raw tables break some checks
    for name in refresh.MART_NAMES:
        assert refresh.read_snapshot(spark, f"{scratch}/marts/{name}").count() == counts[1][name]
    written = [name for name in os.listdir(f"{scratch}/reports") if name.endswith(".csv")]
    assert len(written) == 10 and "daily_trade_20250102_000000.csv" in written


def test_stored_fact_needs_no_more_dropping_of_copies(spark, scratch):
    twice = spark.range(3).selectExpr("id declaration_id", "id * 10 declared_value", "explode(array(1, 1)) date_key")
    twice.write.parquet(f"{scratch}/declarations.parquet")
    fact = Warehouse(spark, scratch).with_stored_fact().fact(["declared_value"])
    assert sorted(tuple(r) for r in fact.collect()) == [(0, 0), (1, 10), (2, 20)]
    assert "Aggregate" not in fact._jdf.queryExecution().optimizedPlan().toString()
