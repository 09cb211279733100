"""Streams fed in several arrival files give the batch answers, also across a restart."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tariffa.operators import loading, summaries
from tariffa.sources.calendar import build_calendar
from tariffa.streaming import jobs as S
from tariffa.streaming import summaries as trade

from .helpers import assert_same_rows


def arrivals(src: str, dest: str, parts: int) -> str:
    """Split the declarations into ``parts`` files in arrival (created_at) order."""
    os.makedirs(dest, exist_ok=True)
    t = pq.read_table(src).sort_by([("created_at", "ascending"), ("declaration_id", "ascending")])
    step = -(-t.num_rows // parts)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), f"{dest}/declarations_{i:03d}.parquet")
        os.utime(f"{dest}/declarations_{i:03d}.parquet", (1_000_000 + i, 1_000_000 + i))
    return dest


def test_stream_daily_and_ingest_match_batch(spark, sf, scratch):
    src = arrivals(f"{sf}/declarations.parquet", f"{scratch}/in", 5)
    out, ckpt = f"{scratch}/daily", f"{scratch}/ckpt-daily"
    S.maintain_daily_summary(S.declaration_stream(spark, src, files_per_batch=2), out, ckpt)
    # A restart with nothing new leaves the result unchanged.
    S.maintain_daily_summary(S.declaration_stream(spark, src, files_per_batch=2), out, ckpt)
    got = S.daily_summary_from_state(spark, out, build_calendar(spark)).collect()
    fact = spark.read.parquet(f"{sf}/declarations.parquet").dropDuplicates(["declaration_id"])
    expected = summaries.daily_trade_summary(fact, build_calendar(spark)).collect()
    assert_same_rows(got, expected)

    out2, ckpt2 = f"{scratch}/ingest", f"{scratch}/ckpt-ingest"
    S.ingest_declarations(S.declaration_stream(spark, src, files_per_batch=1), out2, ckpt2)
    streamed = S.ingested_fact(spark, out2)
    batch = loading.insert_new_declarations(spark.read.parquet(f"{sf}/declarations.parquet"))
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch.select(*streamed.columns)).count() == 0


def test_stream_alerts_once_and_importer_profile(spark, sf, scratch):
    src = arrivals(f"{sf}/declarations.parquet", f"{scratch}/in", 4)
    S.flagged_alerts(S.declaration_stream(spark, src), f"{scratch}/alerts", f"{scratch}/ckpt-alerts")
    alerts = S.emitted_alerts(spark, f"{scratch}/alerts")
    fact = spark.read.parquet(f"{sf}/declarations.parquet").dropDuplicates(["declaration_id"])
    assert alerts.count() == fact.filter("is_flagged").count()
    assert alerts.select("declaration_id").distinct().count() == alerts.count()

    out, ckpt = f"{scratch}/imp", f"{scratch}/ckpt-imp"
    S.maintain_importer_profile(S.declaration_stream(spark, src), out, ckpt)
    importers = spark.read.parquet(f"{sf}/importers.parquet")
    got = S.importer_profile_from_state(spark, out, importers).collect()
    expected = summaries.importer_risk_profile(fact, importers).collect()
    assert_same_rows(got, expected)


def test_streams_resume_with_new_arrivals(spark, sf, scratch):
    """Stop after the first arrivals, add the rest, restart: the result equals the batch answer."""
    staged = arrivals(f"{sf}/declarations.parquet", f"{scratch}/all", 6)
    src = f"{scratch}/in"
    os.makedirs(src)
    names = sorted(os.listdir(staged))
    for n in names[:2]:
        os.link(f"{staged}/{n}", f"{src}/{n}")
    daily_out, daily_ckpt = f"{scratch}/daily", f"{scratch}/ckpt-daily"
    ingest_out, ingest_ckpt = f"{scratch}/ingest", f"{scratch}/ckpt-ingest"
    S.maintain_daily_summary(S.declaration_stream(spark, src), daily_out, daily_ckpt)
    S.ingest_declarations(S.declaration_stream(spark, src), ingest_out, ingest_ckpt)
    for n in names[2:]:
        os.link(f"{staged}/{n}", f"{src}/{n}")
    S.maintain_daily_summary(S.declaration_stream(spark, src, files_per_batch=3), daily_out, daily_ckpt)
    S.ingest_declarations(S.declaration_stream(spark, src, files_per_batch=3), ingest_out, ingest_ckpt)

    fact = spark.read.parquet(f"{sf}/declarations.parquet")
    expected = summaries.daily_trade_summary(fact.dropDuplicates(["declaration_id"]), build_calendar(spark)).collect()
    assert_same_rows(S.daily_summary_from_state(spark, daily_out, build_calendar(spark)).collect(), expected)
    streamed = S.ingested_fact(spark, ingest_out)
    batch = loading.insert_new_declarations(fact)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch.select(*streamed.columns)).count() == 0


def test_newest_files_first_stopped_and_restarted(spark, sf, scratch):
    """All four declaration streams over a table folder whose oldest files come last."""
    staged = arrivals(f"{sf}/declarations.parquet", f"{scratch}/all", 4)
    table = f"{scratch}/data/declarations.parquet"
    os.makedirs(table)
    shutil.copy(f"{sf}/importers.parquet", f"{scratch}/data")
    jobs = (S.stream_ingest_declarations, S.stream_daily_trade_summary, S.stream_importer_risk_profile, S.stream_flagged_alerts)
    names = sorted(os.listdir(staged), reverse=True)
    for arrived in (names[:2], names[2:]):
        for name in arrived:
            shutil.copy(f"{staged}/{name}", f"{table}/{name}")
        results = {job.__name__: job(spark, f"{scratch}/data", state_dir=f"{scratch}/{job.__name__}") for job in jobs}
    fact = spark.read.parquet(f"{sf}/declarations.parquet")
    unique = fact.dropDuplicates(["declaration_id"])
    expected = {
        "stream_ingest_declarations": loading.insert_new_declarations(fact),
        "stream_daily_trade_summary": summaries.daily_trade_summary(unique, build_calendar(spark)),
        "stream_importer_risk_profile": summaries.importer_risk_profile(unique, spark.read.parquet(f"{sf}/importers.parquet")),
        "stream_flagged_alerts": unique.filter("is_flagged").select(*S.ALERT_COLUMNS),
    }
    for name, frame in expected.items():
        assert_same_rows(results[name].select(*frame.columns).collect(), frame.collect())


def test_stream_upload_loads_equal_batch_load(spark, sf, scratch):
    import datetime as dt

    from tariffa.plans.loads import dimension_tables
    from tariffa.plans.warehouse import Warehouse

    now = dt.datetime(2025, 1, 1)
    t = pq.read_table(f"{sf}/csv_uploads.parquet").sort_by([("received_at", "ascending"), ("upload_id", "ascending")])
    src = f"{scratch}/uploads"
    os.makedirs(src)
    for i in range(t.num_rows):
        pq.write_table(t.slice(i, 1), f"{src}/csv_uploads_{i:03d}.parquet")
        os.utime(f"{src}/csv_uploads_{i:03d}.parquet", (1_000_000 + i, 1_000_000 + i))
    wh = Warehouse(spark, sf)
    stored = wh.table("declarations", ["declaration_id", "declaration_no"])
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    S.load_fact_upload_stream(S.upload_stream(spark, src, files_per_batch=2), stored, dimension_tables(wh), out, ckpt, now)
    got = sorted(tuple(r) for r in S.upload_report_from_state(spark, out).collect())
    report, keyed = loading.load_fact(wh.table("csv_uploads"), stored, dimension_tables(wh), now)
    assert got == sorted(tuple(r) for r in report.collect())
    rows = S.state.read_batches(spark, out, "rows")
    assert rows.exceptAll(loading.fact_rows(keyed)).count() == 0
    assert loading.fact_rows(keyed).exceptAll(rows).count() == 0


def test_streamed_summaries_have_all_columns_of_the_batch_ones(spark, sf, scratch):
    """Two waves of files, stopped once in between; repeated deliveries come in both."""
    from pyspark.sql import functions as F

    from tariffa.plans import jobs
    from tariffa.plans.warehouse import Warehouse
    from tariffa.streaming import summaries
    from tariffa.streaming.jobs import declaration_stream

    fact = spark.read.parquet(f"{sf}/declarations.parquet")
    folder, state = f"{scratch}/arrived", f"{scratch}/state"
    fact.filter("declaration_id % 3 < 2").repartition(3).write.parquet(folder)

    def go_on(batches=None):
        return summaries.maintain_summaries(
            declaration_stream(spark, folder, "*.parquet"), f"{state}/out", f"{state}/checkpoint", batches)

    assert not go_on(1)
    fact.filter("declaration_id % 3 > 0").repartition(2).write.mode("append").parquet(folder)
    assert go_on()
    for name, got in summaries.summaries_from_state(spark, f"{state}/out", Warehouse(spark, sf)).items():
        expected = getattr(jobs, name)(spark, sf)
        assert got.columns == expected.columns
        assert_same_rows(got.collect(), expected.collect())


BACKLOG_JOBS = [
    "stream_importer_risk_profile", "stream_flagged_alerts", "stream_daily_trade_summary", "stream_ingest_declarations",
]


@pytest.mark.parametrize("job", BACKLOG_JOBS)
def test_files_that_have_arrived_come_in_one_batch(spark, sf, scratch, job):
    """Each batch is checked against all that is stored, so a backlog must not take a batch per file."""
    spark.read.parquet(f"{sf}/declarations.parquet").limit(300).repartition(3).write.parquet(f"{scratch}/declarations.parquet")
    shutil.copy(f"{sf}/importers.parquet", scratch)
    getattr(S, job)(spark, scratch, state_dir=f"{scratch}/state")
    assert S.state.committed(spark, f"{scratch}/state/out") == 0


def test_group_sums_do_not_multiply_rows(spark, sf, capsys):
    from tariffa.streaming import summaries

    summaries.group_sums(spark.read.parquet(f"{sf}/declarations.parquet")).explain()
    assert "Generate" not in capsys.readouterr().out


def test_summaries_add_up_only_what_they_show_and_pairs_are_found_once(spark):
    rows = spark.createDataFrame(
        [(1, 20230105, 1, 7, 3, 5, "10.00", "2.000", "1.00", "1.00", "50.00", "LOW", True),
         (2, 20230105, 1, 7, 3, None, "30.00", "2.000", "1.00", "1.00", "70.00", "LOW", False)],
        "declaration_id long, date_key int, importer_key long, exporter_key long, commodity_key long, route_key long, declared_value string, "
        "weight_kg string, duty_amount string, tax_amount string, risk_score string, risk_level string, is_flagged boolean",
    ).withColumns({c: F.col(c).cast("decimal(12,3)") for c in ("declared_value", "weight_kg", "duty_amount", "tax_amount", "risk_score")})
    sums = {r.summary: r for r in trade.group_sums(rows).collect()}
    assert {s: (r.n, int(r.sum_value)) for s, r in sums.items()} == {
        "daily_trade_summary": (2, 40), "monthly_risk_trends": (2, 40), "importer_risk_profile": (2, 40),
        "commodity_concentration": (2, 40), "route_analysis": (1, 10)}
    assert {s for s, r in sums.items() if r.n_unit is not None} == {"commodity_concentration"}
    assert {s for s, r in sums.items() if r.sum_tax is not None} == {"daily_trade_summary"}
    assert sorted(map(tuple, trade.counted_pairs(rows).collect())) == [
        ("commodity_concentration", 3, "exporter_key", 7), ("commodity_concentration", 3, "importer_key", 1),
        ("importer_risk_profile", 1, "commodity_key", 3), ("importer_risk_profile", 1, "route_key", 5),
        ("route_analysis", 5, "commodity_key", 3), ("route_analysis", 5, "importer_key", 1)]
