"""Forecasts of customs posts' work, and histories of made-up importers."""

import datetime as dt

from pyspark.sql import functions as F

from tariffa.operators import workload
from tariffa.plans import jobs


def test_forecast_misses_by_less_than_a_tenth(spark, data_root, capsys):
    d = f"{data_root}/sf0.1"
    rows = jobs.post_workload_forecast(spark, d).collect()
    assert float(capsys.readouterr().out.rsplit(" ", 1)[-1].strip("%\n")) <= 10
    assert len({(r.customs_post_key, r.month) for r in rows}) == len(rows) == 6 * spark.read.parquet(f"{d}/customs_posts.parquet").count()


def test_forecast_without_earlier_declarations_is_zero(spark, sf):
    rows = jobs.post_workload_forecast(spark, sf, "2022-01-01").collect()
    assert rows and {r.expected_declarations for r in rows} == {0.0}
    assert all(r.expected_declarations >= 0 for r in jobs.post_workload_forecast(spark, sf, "2022-03-01").collect())


def test_forecast_ignores_what_arrives_later(spark, sf, scratch):
    cut = F.lit("2024-07-01").cast("timestamp_ntz")
    early = spark.read.parquet(f"{sf}/declarations.parquet").filter(F.col("created_at") < cut)
    early.write.parquet(f"{scratch}/declarations.parquet")
    spark.read.parquet(f"{sf}/customs_posts.parquet").write.parquet(f"{scratch}/customs_posts.parquet")
    assert sorted(jobs.post_workload_forecast(spark, scratch).collect()) == sorted(jobs.post_workload_forecast(spark, sf).collect())


def test_steady_trade_that_grows_is_continued():
    """Ten declarations on each working day, and half as many again every year."""
    start, cutoff = workload.month_number(dt.date(2022, 1, 1)), workload.month_number(dt.date(2024, 1, 1))
    counts = [(m, day, 0, 10 * 1.5 ** ((m - start) // 12)) for m in range(start, cutoff) for day in workload._weekdays(m) if day < 5]
    for month, n in workload.expected_totals(counts, cutoff).items():
        days = sum(day < 5 for day in workload._weekdays(month))
        assert abs(n / (22.5 * days) - 1) < 0.01
