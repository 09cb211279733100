"""Medians, parties, active days, irregularity scores and written reports."""

import statistics
from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tariffa.operators import inspection, medians, parties
from tariffa.plans import jobs, refresh

from .helpers import same


def test_medians_of_groups_too_wide_to_sort(spark):
    """Groups of ties, of two far values, with skew over many magnitudes, odd and even."""
    groups = {
        "one": [3.0], "ties": [5.0] * 1000 + [1.0, 9.0], "even": [float(i) for i in range(1, 1001)],
        "steep": [1.0000001 ** i * 10.0 ** (i % 23 - 11) for i in range(999)], "split": [1.0] * 60 + [1e9] * 60,
        "near": [1 + i * 2.0 ** -52 for i in range(500)], "edge": [float(i) for i in range(50)] + [1e16] * 50,
    }
    rows = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "g string, v double")
    for ordered, ranges in ((3, 4), (10_000, 1024)):
        got = medians.group_medians(rows, ["g"], "v", ordered=ordered, ranges=ranges).collect()
        assert {r.g: (r.n, r["median"]) for r in got} == {g: (len(vs), statistics.median(vs)) for g, vs in groups.items()}


def _find(party, key):
    while party[key] != key:
        key = party[key]
    return key


def _union_find(rows):
    party, holder = {k: k for k, *_ in rows}, {}
    for key, *ids in rows:
        for kind, value in enumerate(ids):
            if value and value.strip():
                a, b = _find(party, key), _find(party, holder.setdefault((kind, value), key))
                party[max(a, b)] = min(a, b)
    return {key: _find(party, key) for key in party}


def test_long_chains_end_in_one_party(spark):
    """Made-up importers: a chain of 60, an id held by many, blanks, and an importer id used as tax id."""
    order = [(i * 37) % 60 + 100 for i in range(60)]
    rows = [(key, f"i{n // 2}", f"t{(n + 1) // 2}") for n, key in enumerate(order)]
    rows += [(k, "many", None) for k in range(300, 340)] + [(400, " ", ""), (401, " ", ""), (402, "t1", None), (403, "I0", "T1")]
    df = spark.createDataFrame(rows, "importer_key long, importer_id string, tax_id string")
    got = {r.importer_key: r.party_key for r in parties.importer_parties(df).collect()}
    assert got == _union_find(rows) and len(set(got.values())) == 6


def test_parties_match_union_find_on_stored_tables(spark, data_root):
    for level in ("sf0.01", "odd"):
        d = f"{data_root}/{level}"
        imp = pq.read_table(f"{d}/importers.parquet").to_pylist()
        party = _union_find([(r["importer_key"], r["importer_id"], r["tax_id"]) for r in imp])
        facts = {r["declaration_id"]: r for r in pq.read_table(f"{d}/declarations.parquet").to_pylist()}
        members, traded = defaultdict(int), defaultdict(list)
        for key in party.values():
            members[key] += 1
        for r in facts.values():
            if r["importer_key"] in party:
                traded[party[r["importer_key"]]].append(r)
        got = {r.party_key: r for r in jobs.consolidated_importer_risk(spark, d).collect()}
        assert {k: r.importer_count for k, r in got.items()} == members
        for key, r in got.items():
            own = traded[key]
            risks = [x["risk_score"] for x in own if x["risk_score"] is not None]
            assert (r.total_declarations, r.total_declared_value) == (len(own), sum(x["declared_value"] for x in own))
            assert r.flagged_count == sum(bool(x["is_flagged"]) for x in own)
            assert same(r.avg_risk_score, float(sum(risks)) / len(risks) if risks else None)


def test_stored_days_take_later_arrivals(spark, sf, scratch):
    """Periods counted from days stored in two steps equal those stored at once."""
    import datetime as dt

    part = f"{scratch}/early"
    fact = spark.read.parquet(f"{sf}/declarations.parquet")
    fact.filter(F.col("created_at") < F.lit(dt.datetime(2023, 6, 1)).cast("timestamp_ntz")).write.parquet(f"{part}/declarations.parquet")
    early = jobs.active_parties_by_period(spark, part, f"{scratch}/days").collect()
    both = jobs.active_parties_by_period(spark, sf, f"{scratch}/days").collect()
    assert sorted(both) == sorted(jobs.active_parties_by_period(spark, sf).collect()) and len(early) < len(both)


def test_scores_order_later_findings(spark, data_root, capsys):
    d = f"{data_root}/sf0.1"
    scored = jobs.inspection_outcome_model(spark, d)
    assert float(capsys.readouterr().out.rsplit(" ", 1)[-1].strip("%\n")) >= 75
    cut = F.lit("2024-07-01").cast("timestamp_ntz")
    early = spark.read.parquet(f"{d}/control_findings.parquet").filter(F.col("completed_at") < cut).select("declaration_id")
    ids = spark.read.parquet(f"{d}/declarations.parquet").select("declaration_id").distinct().join(early, "declaration_id", "left_anti")
    n, low, high, ids_found = scored.agg(F.count("irregular_score"), F.min("irregular_score"), F.max("irregular_score"),
                                         F.count_distinct("declaration_id")).first()
    assert n == ids_found == ids.count() and 0 <= low < high <= 1


def test_scores_without_findings(spark, sf):
    assert jobs.inspection_outcome_model(spark, sf, cutoff="2000-01-01").filter("irregular_score is null").count() == 0
    pairs = spark.createDataFrame([(1, 0.9), (2, 0.5), (3, 0.5), (4, 0.1)], "declaration_id long, irregular_score double")
    later = spark.createDataFrame([(1, 1), (2, 1), (3, 0), (4, 0)], "declaration_id long, irregular int")
    assert inspection.ordered_share(pairs, later) == 3.5 / 4


def test_reports_are_single_files_with_exact_names(spark, sf, scratch):
    import csv
    import os
    import re

    rows = refresh.export_report_files(spark, sf, scratch).collect()
    names = {r.report: r.file_name for r in rows}
    assert {f for f in os.listdir(f"{scratch}/reports") if not f.startswith(".")} == set(names.values())
    for report, name in names.items():
        assert re.fullmatch(rf"{report}_\d{{8}}_\d{{6}}\.csv", name)
        with open(f"{scratch}/reports/{name}", newline="") as f:
            header, *records = list(csv.reader(f))
        own = sorted((r for r in rows if r.report == report), key=lambda r: r.position)
        assert [r.column_name for r in own] == header
        for i, r in enumerate(own):
            fields = [x[i] for x in records]
            assert (r.record_count, r.empty_count, r.padded_count) == (len(records), fields.count(""), sum(x.endswith(" ") for x in fields))
    days = [r for r in rows if r.column_name in ("month_name", "day_name")]
    assert days and all(r.padded_count for r in days)


def test_a_written_report_keeps_its_order(spark, sf):
    dates = [r.full_date for r in jobs.report_daily_trade(spark, sf).collect()]
    assert dates == sorted(dates, reverse=True)
