"""Hand-built rows for the rules that change answers."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tariffa.operators import analytics, quality, staging, summaries
from tariffa.schemas import FACT
from tariffa.sources.calendar import build_calendar

FACT_DDL = ", ".join(
    f"{c.name} {c.dtype if c.dtype != 'bigint' or c.name != 'date_key' else 'int'}" for c in FACT.columns
)


def fact_rows(spark, rows):
    """Declarations from partial dicts; unspecified columns take plain values."""
    base = {
        "declaration_no": "D", "date_key": 20230115, "importer_key": 1, "exporter_key": 1,
        "commodity_key": 1, "route_key": 1, "customs_post_key": 1,
        "declared_value": Decimal("100.00"), "statistical_value": None, "weight_kg": Decimal("10.000"),
        "quantity": None, "duty_amount": Decimal("1.00"), "tax_amount": Decimal("1.00"),
        "risk_score": Decimal("10.00"), "risk_level": "LOW", "is_flagged": False,
        "inspection_result": None, "declaration_type": "IMPORT", "currency_code": "USD",
        "created_at": dt.datetime(2023, 1, 15), "updated_at": dt.datetime(2023, 1, 15),
    }
    out = []
    for i, r in enumerate(rows):
        row = {**base, "declaration_id": i + 1, "declaration_no": f"D{i + 1}", **r}
        out.append(tuple(row[c.name] for c in FACT.columns))
    return spark.createDataFrame(out, FACT_DDL)


def test_calendar_attributes(spark):
    cal = build_calendar(spark)
    assert cal.count() == 1096
    first = cal.filter("date_key = 20220101").first()
    assert first.week == 52 and first.day_of_week == 6 and first.day_name == "Saturday "
    assert first.month_name == "January  " and first.is_weekend
    quarters = {r.month: r.fiscal_quarter for r in cal.select("month", "fiscal_quarter").distinct().collect()}
    assert [quarters[m] for m in range(1, 13)] == [1, 1, 1, 2, 2, 2, 3, 3, 3, 1, 1, 1]
    assert cal.filter("month = 10").select("fiscal_year", "year").distinct().collect()[0]["fiscal_year"] in (2023, 2024, 2025)


def test_staging_cleans_and_is_idempotent(spark):
    # Made-up dirty rows: negative amounts, out-of-range risk, padded lower-case codes.
    f = fact_rows(spark, [
        {"declared_value": Decimal("-5.00"), "risk_score": Decimal("150.00"), "risk_level": " high ",
         "is_flagged": None, "declaration_no": " X1 ", "currency_code": "usd"},
        {"risk_score": None, "weight_kg": Decimal("-1.000"), "statistical_value": Decimal("7.00")},
    ])
    stg = staging.stg_declarations(f)
    a, b = sorted(stg.collect(), key=lambda r: r.declaration_id)
    assert a.declared_value == 0 and a.statistical_value == Decimal("-5.00") and a.risk_score == 100
    assert a.risk_level == "HIGH" and a.is_flagged is False and a.declaration_no == "X1" and a.currency_code == "USD"
    assert b.risk_score == 0 and b.weight_kg == 0 and b.statistical_value == Decimal("7.00")
    assert [(x.name, x.dataType) for x in stg.schema] == [(x.name, x.dataType) for x in f.schema]
    again = staging.stg_declarations(stg)
    assert sorted(again.collect()) == sorted(stg.collect())
    audit = {(r.declaration_id, r.column_name) for r in staging.staging_change_audit(f).collect()}
    assert (1, "declared_value") in audit and (1, "risk_level") in audit and (2, "risk_score") in audit
    assert (2, "declared_value") not in audit


def test_flagged_percent_rounds_half_up(spark):
    # 1 of 8 flagged is 12.5%: 12.50 at two places and 12.5 at one; 1 of 200 is 0.5%.
    f = fact_rows(spark, [{"is_flagged": i == 0} for i in range(8)])
    row = summaries.daily_trade_summary(f, build_calendar(spark)).first()
    assert row.flagged_pct == Decimal("12.50")
    g = fact_rows(spark, [{"is_flagged": i == 0, "date_key": 20230116} for i in range(200)])
    assert summaries.daily_trade_summary(g, build_calendar(spark)).first().flagged_pct == Decimal("0.50")


def test_mean_is_rounded_once(spark, ):
    # Mean 0.005 exactly must round to 0.01; a mean of 0.00499975 must give 0.00.
    f = fact_rows(spark, [{"risk_score": Decimal("0.01"), "importer_key": 7, "date_key": 20240101}]
                  + [{"risk_score": Decimal("0.00"), "importer_key": 7, "date_key": 20240101}] * 4)
    imp = spark.createDataFrame([(7, "I7", "Seven", "ZZ", "Zland")],
                                "importer_key bigint, importer_id string, importer_name string, country_code string, country_name string")
    r = analytics.top_risk_importers(f, imp, as_of="2024-06-30").first()
    assert r.avg_risk_score == Decimal("0.00")  # 0.01 / 5 = 0.002
    g = fact_rows(spark, [{"risk_score": Decimal("0.01"), "importer_key": 7}, {"risk_score": Decimal("0.00"), "importer_key": 7}] * 3)
    r = analytics.top_risk_importers(g, imp, as_of="2023-06-30").first()
    assert r.avg_risk_score == Decimal("0.01")  # 0.03 / 6 = 0.005


def test_top_risk_cutoff_rules(spark):
    imp = spark.createDataFrame([(1, "I1", "One", "AA", "Aland"), (2, "I2", "Two", "BB", "Bland")],
                                "importer_key bigint, importer_id string, importer_name string, country_code string, country_name string")
    rows = [{"importer_key": 1, "date_key": 20230228, "risk_level": lv} for lv in ("LOW", "HIGH", "LOW", "MEDIUM", "Low")]
    rows += [{"importer_key": 2, "date_key": 20230227} for _ in range(5)]
    rows += [{"importer_key": 2, "date_key": 20250101}]
    f = fact_rows(spark, rows)
    # Leap-day as_of: the cut-off is 2023-02-28, so importer 2's February 27 rows drop out.
    out = analytics.top_risk_importers(f, imp, as_of="2024-02-29").collect()
    assert [r.importer_id for r in out] == ["I1"]
    assert out[0].risk_levels_seen == "HIGH, LOW, Low, MEDIUM"
    assert out[0].importer_country == "Aland"
    # A cut-off before the calendar gives nothing at all.
    assert analytics.top_risk_importers(f, imp, as_of="2022-06-30").count() == 0
    # No upper bound: the 2025 row counts, so importer 2 has 6 rows from an early cut-off.
    early = {r.importer_id: r.total_declarations for r in analytics.top_risk_importers(f, imp, as_of="2024-01-31").collect()}
    assert early == {"I1": 5, "I2": 6}


def test_corridor_quartiles_and_ranks(spark):
    routes = spark.createDataFrame(
        [(1, "AA", "Aland", "ZA", "Zland", "SEA"), (2, "AA", "Aland", "ZA", "Zland", "SEA"),
         (3, "BB", "Bland", "ZA", "Zland", "AIR"), (4, "CC", "Cland", "ZA", "Zland", "RAIL")],
        "route_key bigint, origin_country_code string, origin_country_name string, dest_country_code string, "
        "dest_country_name string, transport_mode string")
    f = fact_rows(spark, [
        {"route_key": 1, "risk_score": Decimal("50.00")}, {"route_key": 2, "risk_score": Decimal("50.00")},
        {"route_key": 3, "risk_score": Decimal("50.00"), "declared_value": Decimal("5.00")},
        {"route_key": 4, "risk_score": Decimal("10.00")},
    ])
    out = analytics.trade_corridor_analysis(f, routes, as_of="2023-05-01").collect()
    assert [r.corridor for r in out] == ["AA → ZA", "BB → ZA", "CC → ZA"]
    aa = out[0]
    assert aa.total_declarations == 2 and aa.risk_rank == 1 and out[1].risk_rank == 1 and out[2].risk_rank == 3
    assert [r.risk_category for r in out] == ["HIGH RISK", "ELEVATED", "MODERATE"]
    assert analytics.trade_corridor_analysis(f, routes, as_of="2025-05-01").count() == 0


def test_commodity_trends_previous_observed_month(spark):
    com = spark.createDataFrame([(1, "08", "Chapter 08")], "commodity_key bigint, hs_chapter string, chapter_desc string")
    f = fact_rows(spark, [
        {"date_key": 20230110, "declared_value": Decimal("100.00")},
        {"date_key": 20230310, "declared_value": Decimal("150.00")},  # February skipped
        {"date_key": 20230410, "declared_value": Decimal("0.00"), "weight_kg": Decimal("0.000")},
        {"date_key": 20230510, "declared_value": Decimal("10.00")},
    ])
    out = {r.month_name: r for r in analytics.commodity_trends(f, com).collect()}
    assert out["January"].value_change_pct is None and out["January"].trend_status == "STABLE"
    assert out["January"].risk_score_delta == 0
    assert out["March"].value_change_pct == Decimal("50.0") and out["March"].trend_status == "GROWING"
    assert out["April"].trend_status == "DECLINING_FAST" and out["April"].avg_unit_value is None
    assert out["May"].value_change_pct is None  # previous value was 0


def test_seasonal_indexes_from_rounded_averages(spark):
    rows = [{"date_key": 20220110}] * 4 + [{"date_key": 20220210}] * 6 + [{"date_key": 20230210}] * 2
    out = {r.month_name: r for r in analytics.seasonal_patterns(fact_rows(spark, rows)).collect()}
    assert out["January"].avg_declarations == 4 and out["February"].avg_declarations == 4
    assert out["February"].years_observed == 2
    assert out["January"].volume_index == Decimal("100.0") and out["January"].season_category == "NORMAL"


def test_quality_checks_fail_on_dirty_rows(spark):
    cal = build_calendar(spark)
    # Made-up dirty rows: a repeated number, NULL keys, an unknown level and a date outside the calendar.
    f = fact_rows(spark, [
        {"declaration_no": "A"}, {"declaration_no": "A"}, {"declaration_no": None, "importer_key": None},
        {"risk_level": "UNKNOWN", "risk_score": Decimal("-5.00"), "date_key": 20250101},
    ])
    dims = {
        "dim_importer": spark.createDataFrame([(1, "I1", "One")], "importer_key bigint, importer_id string, importer_name string"),
        "dim_exporter": spark.createDataFrame([(1, "E1", "One")], "exporter_key bigint, exporter_id string, exporter_name string"),
        "dim_commodity": spark.createDataFrame([(1, "0101", "x")], "commodity_key bigint, hs_code string, description string"),
        "dim_route": spark.createDataFrame([(1,)], "route_key bigint"),
        "dim_customs_post": spark.createDataFrame([(1, "P1")], "customs_post_key bigint, post_code string"),
        "dim_date": cal,
    }
    tables = {"fact_declarations": f, **dims}
    report = quality.dq_report(tables).collect()
    assert len(report) == 33
    detail = {(r.category, r.name): r.detail for r in report}
    assert detail[("completeness", "fact_declarations.declaration_no")] == "1 NULL(s)"
    assert detail[("completeness", "fact_declarations.importer_key")] == "1 NULL(s)"
    assert not quality.print_check_report(report, out=lambda line: None)
    uniq = {r.name: r.detail for r in quality.dq_uniqueness(tables).collect()}
    assert uniq["fact_declarations.declaration_no"] == "1 duplicate group(s)"
    ref = {r.name: r.detail for r in quality.dq_referential(tables).collect()}
    assert ref["fact_declarations.importer_key -> dim_importer.importer_key"] == "1 orphan(s)"
    assert ref["fact_declarations.date_key -> dim_date.date_key"] == "1 orphan(s)"
    rng = {r.name: r.detail for r in quality.dq_range(f).collect()}
    assert rng["fact_declarations.risk_score IN [0,100]"] == "1 out-of-range"
    assert rng["fact_declarations.risk_level valid enum"] == "1 invalid"
    orphans = quality.orphan_declarations(tables).collect()
    assert {(r.declaration_id, r.column_name) for r in orphans} == {(3, "importer_key"), (4, "date_key")}
    # Raw rows fail the singular tests that staged rows pass.
    assert quality.assert_positive_values(fact_rows(spark, [{"declared_value": Decimal("-1.00")}])).count() == 1
    assert quality.assert_positive_values(staging.stg_declarations(fact_rows(spark, [{"declared_value": Decimal("-1.00")}]))).count() == 0


def expanded(df):
    """The steps that repeat rows to count different values, as the plan shows them."""
    return [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "Expand [" in line]
