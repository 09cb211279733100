"""Every job with reference SQL returns the same rows as DuckDB does."""

import pytest

from tariffa.oracles import all_sql
from tariffa.plans import jobs

from .helpers import assert_same_rows, duck

CASES = sorted(n for n in all_sql() if not n.startswith("report_"))


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("level", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, level):
    data_dir = f"{data_root}/{level}"
    df = getattr(jobs, name)(spark, data_dir)
    cols, expected = duck(data_dir, all_sql()[name])
    assert df.columns == cols
    assert_same_rows(df.collect(), expected)


def test_top_risk_importers_at_pinned_dates(spark, data_root):
    from tariffa.operators.analytics import top_risk_importers_sql

    for level in ("sf0.01", "odd"):
        d = f"{data_root}/{level}"
        for as_of in ("2024-12-31", "2024-02-29", "2023-03-31", "2022-06-30"):
            df = jobs.top_risk_importers(spark, d, as_of=as_of)
            cols, expected = duck(d, top_risk_importers_sql(f"DATE '{as_of}'"))
            assert df.columns == cols
            got = df.collect()
            assert [tuple(r) for r in got] == [tuple(r) for r in expected] or assert_same_rows(got, expected) is None


def test_monthly_backfill_equals_one_ranking_per_month_end(spark, data_root):
    from tariffa.operators.analytics import month_ends

    d = f"{data_root}/sf0.01"
    monthly = jobs.top_risk_importers_monthly(spark, d).collect()
    by_month = {}
    for r in monthly:
        by_month.setdefault(r.as_of, []).append(r)
    for end in month_ends("2022-01-01", "2024-12-31"):
        single = jobs.top_risk_importers(spark, d, as_of=end).collect()
        got = sorted(by_month.get(end, []), key=lambda r: r.position)
        assert [r.position for r in got] == list(range(1, len(got) + 1))
        assert [tuple(r)[2:] for r in got] == [tuple(r) for r in single]
