"""Reports, estimates, the outcome model and plan shapes."""

import math
import re

from pyspark.sql import functions as F

from tariffa.operators import estimates, summaries
from tariffa.plans import jobs, refresh, reports
from tariffa.plans.warehouse import Warehouse

from .helpers import assert_same_rows


def test_report_round_trip_keeps_padding_and_header(spark, sf, scratch):
    daily = jobs.daily_trade_summary(spark, sf)
    path = reports.export_csv(reports.report_daily_trade(daily), f"{scratch}/daily.csv")
    back = reports.read_report(spark, path, daily.schema)
    assert back.exceptAll(daily).count() == 0 and daily.exceptAll(back).count() == 0
    assert back.filter(F.col("day_name").endswith(" ")).count() > 0
    empty = reports.export_csv(daily.limit(0), f"{scratch}/empty.csv")
    lines = [ln for ln in spark.read.text(empty).collect()]
    assert lines and lines[0].value.startswith("full_date,")


def test_top_report_is_fifty_highest(spark, sf):
    top = jobs.report_top_risk_importers(spark, sf).collect()
    profile = sorted(jobs.importer_risk_profile(spark, sf).collect(),
                     key=lambda r: (-(r.avg_risk_score if r.avg_risk_score is not None else math.inf), r.importer_key))
    assert [r.importer_key for r in top] == [r.importer_key for r in profile[:50]]


JVM_ONLY_JOBS = (
    "daily_trade_summary", "monthly_risk_trends", "importer_risk_profile", "commodity_concentration",
    "route_analysis", "summary_totals_reconciliation", "stg_declarations", "staging_change_audit",
    "commodity_sector", "top_risk_importers", "top_risk_importers_monthly", "trade_corridor_analysis",
    "trade_corridor_history", "seasonal_patterns", "commodity_trends", "dq_completeness", "dq_uniqueness",
    "dq_referential", "dq_range", "duplicate_business_keys", "orphan_declarations", "mart_not_null_tests",
    "mart_unique_tests", "mart_relationship_tests", "mart_accepted_values_test", "assert_positive_values",
    "assert_valid_risk_scores", "approx_daily_distinct_parties", "approx_importer_month_median_risk",
    "inspection_outcome_model", "late_arrivals_by_month", "declaration_resubmissions",
)


def test_plans_stay_in_the_jvm(spark, sf):
    """No analytical job evaluates Python per row or per batch; fact scans get the date range."""
    for name in JVM_ONLY_JOBS:
        plan = getattr(jobs, name)(spark, sf)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
    for name in ("daily_trade_summary", "seasonal_patterns", "commodity_trends", "trade_corridor_history"):
        plan = getattr(jobs, name)(spark, sf)._jdf.queryExecution().executedPlan().toString()
        assert "GreaterThanOrEqual(date_key,20220101)" in plan, name


def test_checks_read_only_the_columns_they_need(spark, sf):
    needed = {
        "dq_range": {"declaration_id", "risk_score", "declared_value", "weight_kg", "risk_level"},
        "dq_uniqueness": {"declaration_id", "declaration_no"},
        "assert_positive_values": {"declaration_id", "declaration_no", "declared_value", "weight_kg", "duty_amount"},
        "mart_accepted_values_test": {"declaration_id", "risk_level"},
    }
    for name, columns in needed.items():
        plan = getattr(jobs, name)(spark, sf)._jdf.queryExecution().executedPlan().toString()
        read = next(s for s in re.findall(r"FileScan parquet \[([^]]*)\]", plan) if "declaration_id" in s)
        assert {c.split("#")[0] for c in read.split(",")} == columns, name


def test_refresh_keeps_previous_snapshot_on_repeated_grain(spark, sf, scratch):
    daily = jobs.daily_trade_summary(spark, sf)
    root = f"{scratch}/daily"
    assert refresh.write_snapshot(spark, daily, root, ("full_date",))[0]
    ok, _ = refresh.write_snapshot(spark, daily.unionByName(daily), root, ("full_date",))
    assert not ok
    assert refresh.read_snapshot(spark, root).count() == daily.count()


def test_incremental_refresh_equals_full(spark, sf, scratch):
    got = refresh.incremental_summary_refresh(spark, sf, out_dir=scratch).collect()
    expected = jobs.daily_trade_summary(spark, sf).collect()
    assert sorted(got) == sorted(expected)


def test_reconciliation_laws(spark, sf):
    rows = {r.source: r for r in jobs.summary_totals_reconciliation(spark, sf).collect()}
    assert rows["daily_trade_summary"].total_declarations == rows["monthly_risk_trends"].total_declarations
    assert rows["daily_trade_summary"].total_declared_value == rows["monthly_risk_trends"].total_declared_value
    assert all(r.missing_declarations >= 0 for r in rows.values())


def test_late_arrivals_and_resubmissions_match_pandas(spark, sf):
    import pandas as pd
    import pyarrow.parquet as pq

    df = pq.read_table(f"{sf}/declarations.parquet").to_pandas().drop_duplicates("declaration_id")
    day = pd.to_datetime(df.date_key.astype(str), format="%Y%m%d", errors="coerce")
    cal = df[(df.date_key >= 20220101) & (df.date_key <= 20241231) & day.notna()].copy()
    cal["lag"] = (cal.created_at.dt.normalize() - pd.to_datetime(cal.date_key.astype(str), format="%Y%m%d")).dt.days
    expected = cal.groupby([cal.date_key // 10000, (cal.date_key // 100) % 100]).agg(
        n=("lag", "size"), late=("lag", lambda s: int((s >= 30).sum())), mx=("lag", "max"))
    got = {(r.year, r.month): r for r in jobs.late_arrivals_by_month(spark, sf).collect()}
    assert len(got) == len(expected)
    for (y, m), e in expected.iterrows():
        r = got[(y, m)]
        assert (r.total_declarations, r.late_declarations, r.max_lag_days) == (e.n, e.late, e.mx)

    numbered = df[df.declaration_no.notna()].sort_values(["created_at", "declaration_id"])
    groups = numbered.groupby("declaration_no")
    multi = groups.filter(lambda g: len(g) > 1).groupby("declaration_no")
    got = {r.declaration_no: r for r in jobs.declaration_resubmissions(spark, sf).collect()}
    assert set(got) == set(multi.groups)
    for no, g in multi:
        r = got[no]
        assert r.submissions == len(g)
        assert r.first_declaration_id == g.declaration_id.iloc[0] and r.last_declaration_id == g.declaration_id.iloc[-1]
        assert r.value_change == g.declared_value.iloc[-1] - g.declared_value.iloc[0]


def test_answers_do_not_depend_on_partition_count(spark, sf):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([
                getattr(jobs, name)(spark, sf).collect()
                for name in ("daily_trade_summary", "fct_risk_summary", "top_risk_importers_monthly", "commodity_trends")
            ])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    for one, many in zip(*results):
        assert_same_rows(one, many)
