"""Reference SQL, by query name, for cross-checking jobs on DuckDB.

Each statement reads the stored tables under their own names (``declarations``,
``importers`` ...) and states what the matching job returns.  The statements
live beside the operators they check; this module only indexes them.
"""

from __future__ import annotations

from .operators import activity, analytics, controls, duty, quality, reconcile, staging, summaries, valuation


def all_sql() -> dict[str, str]:
    top50 = summaries.IMPORTER_RISK_PROFILE_SQL.replace(
        "ORDER BY avg_risk_score DESC NULLS FIRST, f.importer_key",
        "ORDER BY avg_risk_score DESC NULLS FIRST, f.importer_key LIMIT 50",
    )
    return {
        "daily_trade_summary": summaries.DAILY_TRADE_SUMMARY_SQL,
        "monthly_risk_trends": summaries.MONTHLY_RISK_TRENDS_SQL,
        "importer_risk_profile": summaries.IMPORTER_RISK_PROFILE_SQL,
        "commodity_concentration": summaries.COMMODITY_CONCENTRATION_SQL,
        "route_analysis": summaries.ROUTE_ANALYSIS_SQL,
        "report_daily_trade": summaries.DAILY_TRADE_SUMMARY_SQL.replace(
            "ORDER BY full_date", "ORDER BY full_date DESC"
        ),
        "report_monthly_risk": summaries.MONTHLY_RISK_TRENDS_SQL,
        "report_top_risk_importers": top50,
        "report_commodity_concentration": summaries.COMMODITY_CONCENTRATION_SQL,
        "report_route_analysis": summaries.ROUTE_ANALYSIS_SQL,
        "stg_declarations": staging.STG_DECLARATIONS_SQL,
        "seasonal_patterns": analytics.SEASONAL_PATTERNS_SQL,
        "commodity_trends": analytics.COMMODITY_TRENDS_SQL,
        "trade_corridor_history": analytics.TRADE_CORRIDOR_HISTORY_SQL,
        "top_risk_importers": analytics.TOP_RISK_IMPORTERS_SQL,
        "duty_recalculation": duty.DUTY_RECALCULATION_SQL,
        "undervaluation_screening": valuation.UNDERVALUATION_SCREENING_SQL,
        "importer_track_record": controls.IMPORTER_TRACK_RECORD_SQL,
        "control_threshold_yield": controls.CONTROL_THRESHOLD_YIELD_SQL,
        "active_parties_by_period": activity.ACTIVE_PARTIES_BY_PERIOD_SQL,
        "summary_totals_reconciliation": reconcile.SUMMARY_TOTALS_RECONCILIATION_SQL,
        "dq_completeness": quality.DQ_COMPLETENESS_SQL,
        "dq_uniqueness": quality.DQ_UNIQUENESS_SQL,
        "dq_referential": quality.DQ_REFERENTIAL_SQL,
        "dq_range": quality.DQ_RANGE_SQL,
        "dq_report": quality.DQ_REPORT_SQL,
        "duplicate_business_keys": quality.DUPLICATE_BUSINESS_KEYS_SQL,
        "orphan_declarations": quality.ORPHAN_DECLARATIONS_SQL,
        "staging_change_audit": staging.STAGING_CHANGE_AUDIT_SQL,
        "mart_accepted_values_test": staging.MART_ACCEPTED_VALUES_TEST_SQL,
        "assert_positive_values": staging.ASSERT_POSITIVE_VALUES_SQL,
        "assert_valid_risk_scores": staging.ASSERT_VALID_RISK_SCORES_SQL,
    }
