"""Upload parsing and the load rules, checked against file-by-file loaders written in Python."""

import datetime as dt
import shutil
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tariffa import storage
from tariffa.operators import loading
from tariffa.plans import loads
from tariffa.schemas import CUSTOMS_POST, FACT, ROUTE
from tariffa.sources.uploads import split_csv

NOW = dt.datetime(2025, 1, 1)
UPLOAD_DDL = "upload_id bigint, target_table string, file_name string, received_at timestamp_ntz, content string"


def uploads(spark, files):
    rows = [(i + 1, t, f"f{i + 1}.csv", dt.datetime(2024, 1, 1) + dt.timedelta(hours=i), c) for i, (t, c) in enumerate(files)]
    return spark.createDataFrame(rows, UPLOAD_DDL)


def dims(spark, keys=(1, 2, 3)):
    def one(col):
        return spark.createDataFrame([(k,) for k in keys], f"{col} bigint")
    return {
        "dim_importer": one("importer_key"), "dim_exporter": one("exporter_key"),
        "dim_commodity": one("commodity_key"), "dim_route": one("route_key"),
        "dim_customs_post": one("customs_post_key"),
    }


def test_split_csv_keeps_quoted_newlines_and_skips_blank_lines():
    text = 'a,b\n1,"x, y"\n\n2,"multi\nline"\n'
    assert split_csv(text) == {"header": ["a", "b"], "records": [["1", "x, y"], ["2", "multi\nline"]]}
    assert split_csv("a,b\n") == {"header": ["a", "b"], "records": []}


def test_typed_fact_rows(spark):
    # Made-up upload: extra column, missing columns, blanks, NA text, odd booleans and decimals.
    content = (
        "declaration_no,date_key,importer_key,declared_value,is_flagged,inspection_result,notes,risk_score\n"
        "0042,20230105,1,1.005,Yes,NA,x,\n"
        "0043,2023-01-05,1,99999999999999999,off,,y,12.345\n"
    )
    rows = loading.typed_fact_upload_rows(uploads(spark, [("fact_declarations", content)])).collect()
    a, b = rows
    assert a.record_no == 1 and a.declaration_no == "0042" and a.declared_value == Decimal("1.01")
    assert a.is_flagged is True and a.inspection_result == "NA" and a.risk_score is None
    assert a.duty_amount == 0 and a.risk_level == "LOW" and a.currency_code == "USD" and a.weight_kg is None
    assert b.date_key is None and b.declared_value is None and b.is_flagged is False
    assert b.risk_score == Decimal("12.35") and b.inspection_result is None


def test_uploads_stored_in_one_part_are_parsed_and_typed_by_several_tasks(spark):
    up = uploads(spark, [("dim_customs_post", f"post_code,post_name\nP{i},A\n") for i in range(40)]).coalesce(1)
    parsed = loading.parsed_files(up, CUSTOMS_POST, loading.materialize)
    assert parsed.select(F.spark_partition_id()).distinct().count() > 1
    recs = loading.typed_records(up, CUSTOMS_POST, NOW, parsed)
    assert {(r.post_code, r.row_bad) for r in recs.collect()} == {(f"P{i}", True) for i in range(40)}  # without a country


def test_dry_run_lists_columns(spark):
    up = uploads(spark, [("dim_customs_post", "post_name,post_code,extra\nA,P1,z\n"), ("dim_customs_post", "post_code\n")])
    a, b = loading.dry_run(up).collect()
    assert (a.rows_to_load, a.load_columns, a.extra_columns) == (1, "post_name, post_code", "extra")
    assert a.missing_columns == "customs_post_key, region, post_type, country_code, is_active, created_at"
    assert b.rows_to_load == 0


FACT_HEADER = "declaration_no,date_key,importer_key,exporter_key,commodity_key,route_key,customs_post_key,declared_value,weight_kg,is_flagged\n"


def line(no, key=1, date=20230105):
    return f"{no},{date},{key},1,1,1,1,10.00,1.000,false\n"


def test_fact_acceptance_needs_a_second_round(spark):
    files = [
        ("fact_declarations", FACT_HEADER + line("X", key=9)),           # X would insert with an unknown importer
        ("fact_declarations", FACT_HEADER + line("X")),                  # so X loads here instead
        ("fact_declarations", FACT_HEADER + line("Y") + line("X", key=9)),  # X is now a skip, so this file loads
        ("fact_declarations", FACT_HEADER),
        ("fact_declarations", FACT_HEADER + line("Z", date=20250101)),   # outside the calendar
    ]
    stored = spark.createDataFrame([(5, "OLD")], "declaration_id bigint, declaration_no string")
    report, keyed = loading.load_fact(uploads(spark, files), stored, dims(spark), NOW)
    rep = {r.upload_id: (r.status, r.rows_read, r.rows_inserted, r.rows_skipped) for r in report.collect()}
    assert rep == {1: ("REJECTED", 1, 0, 0), 2: ("LOADED", 1, 1, 0), 3: ("LOADED", 2, 1, 1),
                   4: ("EMPTY", 0, 0, 0), 5: ("REJECTED", 1, 0, 0)}
    ids = {r.declaration_no: r.declaration_id for r in keyed.collect()}
    assert ids == {"X": 6, "Y": 7}


def test_route_load_null_ports_never_collide(spark):
    header = "origin_country_code,origin_country_name,origin_port,dest_country_code,dest_country_name,dest_port,transport_mode\n"
    body = "AA,A,,ZA,Z,,SEA\nAA,A,,ZA,Z,,SEA\nAA,A,P,ZA,Z,Q,SEA\nAA,A,P,ZA,Z,Q,SEA\n"
    stored = spark.createDataFrame([(40, "AA", "P", "ZA", "Q", "AIR")],
                                   "route_key bigint, origin_country_code string, origin_port string, dest_country_code string, dest_port string, transport_mode string")
    report, keyed = loading.load_dimension(uploads(spark, [("dim_route", header + body)]), stored, ROUTE, NOW)
    r = report.first()
    assert (r.status, r.rows_inserted, r.rows_skipped) == ("LOADED", 3, 1)
    assert sorted(k.route_key for k in keyed.collect()) == [41, 42, 43]


def _sequential_fact_load(typed, stored_numbers, max_id):
    """File-by-file load in Python: the rules as written, one file at a time."""
    report, inserted, seen = {}, [], set(stored_numbers)
    for uid in sorted(typed, key=lambda u: (typed[u]["received_at"], u)):
        f = typed[uid]
        rows = f["rows"]
        if not rows:
            report[uid] = ("EMPTY", 0, 0)
            continue
        if any(r["row_bad"] for r in rows):
            report[uid] = ("REJECTED", 0, 0)
            continue
        local, to_insert = set(seen), []
        for r in sorted(rows, key=lambda r: r["record_no"]):
            if r["declaration_no"] in local:
                continue
            local.add(r["declaration_no"])
            to_insert.append(r)
        if any(r["ref_bad"] for r in to_insert):
            report[uid] = ("REJECTED", 0, 0)
            continue
        seen = local
        for r in to_insert:
            max_id += 1
            inserted.append((uid, r["record_no"], max_id))
        report[uid] = ("LOADED", len(to_insert), len(rows) - len(to_insert))
    return report, inserted


def _fits(text, precision, scale):
    try:
        value = Decimal(text.strip()).quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP)
    except InvalidOperation:
        return False
    return abs(value) < Decimal(10) ** (precision - scale)


def _breaks_fact_rule(record):
    """Judge one record (column name to text) by the file rules, without the library."""
    whole = dict.fromkeys(["date_key"], 9) | dict.fromkeys(
        ["importer_key", "exporter_key", "commodity_key", "route_key", "customs_post_key"], 18)
    numbers = {c: (n, 0) for c, n in whole.items()} | {
        "declared_value": (15, 2), "statistical_value": (15, 2), "weight_kg": (12, 3), "quantity": (12, 3),
        "duty_amount": (12, 2), "tax_amount": (12, 2), "risk_score": (5, 2)}
    texts = {"declaration_no": 30, "risk_level": 10, "inspection_result": 20, "declaration_type": 10, "currency_code": 3}
    optional = {"statistical_value", "quantity", "inspection_result"}
    with_default = {"duty_amount", "tax_amount", "risk_score", "risk_level", "is_flagged", "declaration_type", "currency_code"}
    for col in [*numbers, *texts, "is_flagged"]:
        text = record.get(col)
        if text is None and col in optional | with_default:
            continue
        if not text:
            if col not in optional:
                return True
        elif col in numbers and not _fits(text, *numbers[col]):
            return True
        elif col in texts and len(text.rstrip(" ")) > texts[col]:
            return True
        elif col == "is_flagged" and text.strip().lower() not in {"true", "t", "yes", "y", "on", "1", "false", "f", "no", "n", "off", "0"}:
            return True
    return record.get("risk_level", "LOW") not in {"LOW", "MEDIUM", "HIGH", "CRITICAL"}


def test_blank_required_fields_reject_a_fact_file(spark, scratch):
    full = {"declaration_no": "N", "date_key": "20230105", "importer_key": "1", "exporter_key": "1", "commodity_key": "1",
            "route_key": "1", "customs_post_key": "1", "declared_value": "1", "weight_kg": "1", "duty_amount": "1",
            "tax_amount": "1", "risk_score": "1", "risk_level": "LOW", "is_flagged": "no", "declaration_type": "IMPORT",
            "currency_code": "USD", "statistical_value": "", "quantity": "", "inspection_result": ""}
    required = [c for c, v in full.items() if v]
    files = [("fact_declarations", ",".join(full) + "\n" + ",".join(
        "" if c == blank else f"N{i}" if c == "declaration_no" else v for c, v in full.items()) + "\n")
        for i, blank in enumerate([*required, None])]
    stored = spark.createDataFrame([], "declaration_id bigint, declaration_no string")
    report, _ = loading.load_fact(uploads(spark, files), stored, dims(spark), NOW)
    assert [r.status for r in report.collect()] == ["REJECTED"] * len(required) + ["LOADED"]


def test_fact_load_matches_file_by_file(spark, data_root):
    for level in ("sf0.01", "odd"):
        d = f"{data_root}/{level}"
        up = spark.read.parquet(f"{d}/csv_uploads.parquet")
        wh_dims = loads.dimension_tables(loads.Warehouse(spark, d))
        stored = spark.read.parquet(f"{d}/declarations.parquet").select("declaration_id", "declaration_no")
        recs = loading.typed_records(up, FACT, NOW)
        flagged = loading.reference_flags(recs, wh_dims).select(
            "upload_id", "received_at", "record_no", "declaration_no", "ref_bad"
        ).collect()
        parsed = {r.upload_id: split_csv(r.content) for r in up.collect()}
        files = {r.upload_id: {"received_at": r.received_at, "rows": []}
                 for r in up.filter(F.col("target_table") == "fact_declarations").collect()}
        for r in flagged:
            file = parsed[r.upload_id]
            record = dict(zip(file["header"], file["records"][r.record_no - 1]))
            files[r.upload_id]["rows"].append(r.asDict() | {"row_bad": _breaks_fact_rule(record)})
        numbers = {r[0] for r in stored.select("declaration_no").dropna().collect()}
        max_id = stored.agg(F.max("declaration_id")).first()[0]
        expected_report, expected_rows = _sequential_fact_load(files, numbers, max_id)
        report, keyed = loading.load_fact(up, stored, wh_dims, NOW)
        got = {r.upload_id: (r.status, r.rows_inserted, r.rows_skipped) for r in report.collect()}
        assert got == expected_report
        got_rows = sorted((r.upload_id, r.record_no, r.declaration_id) for r in keyed.collect())
        assert got_rows == sorted(expected_rows)


def test_insert_new_matches_sequential_walk(spark, data_root):
    path = f"{data_root}/sf0.01/declarations.parquet"
    df = pq.read_table(path, columns=["declaration_id", "declaration_no", "created_at"]).to_pandas()
    df = df.sort_values(["created_at", "declaration_id"], kind="stable")
    ids, numbers, kept = set(), set(), set()
    for rid, no in zip(df.declaration_id, df.declaration_no):
        if rid in ids or (no is not None and no in numbers):
            continue
        ids.add(rid)
        kept.add(rid)
        if no is not None:
            numbers.add(no)
    out = loading.insert_new_declarations(spark.read.parquet(path))
    got = [r[0] for r in out.select("declaration_id").collect()]
    assert len(got) == len(set(got)) and set(got) == kept
    again = loading.insert_new_declarations(spark.read.parquet(path), out)
    assert again.count() == 0


def test_enforce_constraints_lists_rules(spark):
    from tests.test_semantics import fact_rows

    batch = fact_rows(spark, [{"risk_level": "low"}, {"declaration_no": None}, {"importer_key": 9},
                              {"currency_code": "USDX"}, {"date_key": 20250101}, {"declared_value": Decimal("-1.00")}])
    got = {(r.declaration_id, r.rule) for r in loading.enforce_fact_constraints(batch, dims(spark)).collect()}
    assert got == {(1, "enum:risk_level"), (2, "null:declaration_no"), (3, "ref:importer_key"),
                   (4, "length:currency_code"), (5, "ref:date_key")}


def test_resumed_load_equals_one_run(spark, sf, scratch):
    whole = f"{scratch}/whole"
    parts = f"{scratch}/parts"
    one = loads.resumable_fact_load(spark, sf, whole, files_per_step=100, now=NOW).collect()
    first = loads.resumable_fact_load(spark, sf, parts, files_per_step=1, max_steps=1, now=NOW).collect()
    assert len(first) == 1
    rest = loads.resumable_fact_load(spark, sf, parts, files_per_step=2, now=NOW).collect()
    assert sorted(rest) == sorted(one)
    a = loads.resumed_fact(spark, sf, whole).exceptAll(loads.resumed_fact(spark, sf, parts)).count()
    b = loads.resumed_fact(spark, sf, parts).exceptAll(loads.resumed_fact(spark, sf, whole)).count()
    assert a == 0 and b == 0


def test_csv_files_load_like_uploads(spark, scratch):
    from tariffa.sources.uploads import read_csv_files

    # Made-up customs post files for the test.
    a, b = f"{scratch}/posts_a.csv", f"{scratch}/posts_b.csv"
    with open(a, "w") as f:
        f.write('post_code,post_name,country_code\nP1,"North, Gate",ZA\nP2,East,ZA\n')
    with open(b, "w") as f:
        f.write("post_code,post_name,country_code\nP2,Again,ZA\n")
    up = read_csv_files(spark, [a, b], "dim_customs_post", NOW)
    stored = spark.createDataFrame([(3, "P0")], "customs_post_key bigint, post_code string")
    report, keyed = loading.load_dimension(up, stored, loading.DIMENSION_TABLES["dim_customs_post"], NOW)
    rep = {r.file_name: (r.status, r.rows_inserted, r.rows_skipped) for r in report.collect()}
    assert rep == {"posts_a.csv": ("LOADED", 2, 0), "posts_b.csv": ("LOADED", 0, 1)}
    assert {r.post_name for r in keyed.collect()} == {"North, Gate", "East"}


def test_literal_rows_insert_once(spark):
    from tariffa.schemas import IMPORTER

    stored = spark.createDataFrame([], "importer_key bigint, importer_id string")
    # Made-up importer rows for the test.
    rows = spark.createDataFrame(
        [(1, "IM1", "One", "ZA", "Zland"), (2, "IM2", "Two", "ZA", "Zland"), (3, "IM1", "Dup", "ZA", "Zland")],
        "seq int, importer_id string, importer_name string, country_code string, country_name string",
    )
    first = loading.insert_dimension_rows(stored, rows, IMPORTER, "seq", NOW)
    got = {r.importer_id: (r.importer_key, r.importer_name, r.importer_type, r.is_active) for r in first.collect()}
    assert got == {"IM1": (1, "One", "STANDARD", True), "IM2": (2, "Two", "STANDARD", True)}
    again = loading.insert_dimension_rows(first, rows, IMPORTER, "seq", NOW)
    assert again.count() == 0


def test_corrected_fiscal_quarter(spark):
    from tariffa.sources.calendar import build_calendar

    cal = build_calendar(spark, corrected_fiscal_quarter=True)
    q = {r.month: r.fiscal_quarter for r in cal.select("month", "fiscal_quarter").distinct().collect()}
    assert [q[m] for m in range(1, 13)] == [2, 2, 2, 3, 3, 3, 4, 4, 4, 1, 1, 1]


def _sequential_dimension_load(files, stored_keys, max_key, key_cols):
    """File-by-file dimension load in Python; NULL in any key column never collides."""
    report, inserted, seen = {}, [], set(stored_keys)
    for uid in sorted(files, key=lambda u: (files[u]["received_at"], u)):
        rows = files[uid]["rows"]
        if not rows:
            report[uid] = ("EMPTY", 0, 0)
            continue
        if any(r["row_bad"] for r in rows):
            report[uid] = ("REJECTED", 0, 0)
            continue
        n = 0
        for r in sorted(rows, key=lambda r: r["record_no"]):
            key = tuple(r[c] for c in key_cols)
            if None not in key:
                if key in seen:
                    continue
                seen.add(key)
            max_key += 1
            n += 1
            inserted.append((uid, r["record_no"], max_key))
        report[uid] = ("LOADED", n, len(rows) - n)
    return report, inserted


def test_dimension_loads_match_file_by_file(spark, data_root):
    from tariffa.schemas import DIMENSIONS

    for level in ("sf0.1", "odd"):
        d = f"{data_root}/{level}"
        up = spark.read.parquet(f"{d}/csv_uploads.parquet")
        for table in DIMENSIONS:
            stored = spark.read.parquet(f"{d}/{table.stored_name}.parquet")
            keys = list(table.natural_key)
            recs = loading.typed_records(up, table, NOW).select("upload_id", "received_at", "record_no", "row_bad", *keys)
            files = {r.upload_id: {"received_at": r.received_at, "rows": []}
                     for r in up.filter(F.col("target_table") == table.name).collect()}
            for r in recs.collect():
                files[r.upload_id]["rows"].append(r.asDict())
            stored_keys = {tuple(r) for r in stored.select(*keys).collect() if None not in tuple(r)}
            max_key = stored.agg(F.max(table.key)).first()[0]
            expected_report, expected_rows = _sequential_dimension_load(files, stored_keys, max_key, keys)
            report, keyed = loading.load_dimension(up, stored, table, NOW)
            got = {r.upload_id: (r.status, r.rows_inserted, r.rows_skipped) for r in report.collect()}
            assert got == expected_report, (level, table.name)
            got_rows = sorted((r.upload_id, r.record_no, r[table.key]) for r in keyed.collect())
            assert got_rows == sorted(expected_rows), (level, table.name)


def test_dry_run_and_typed_rows_match_python_parsing(spark, data_root):
    import csv
    import io

    from tariffa.schemas import TABLES

    for level in ("sf0.1", "odd"):
        d = f"{data_root}/{level}"
        up = spark.read.parquet(f"{d}/csv_uploads.parquet")
        uploads_py = {r.upload_id: r for r in up.collect()}
        dry = {r.upload_id: r for r in loading.dry_run(up).collect()}
        assert dry.keys() == uploads_py.keys()
        typed_counts = {
            r.upload_id: r["count"] for r in loading.typed_fact_upload_rows(up).groupBy("upload_id").count().collect()
        }
        for uid, u in uploads_py.items():
            rows = [r for r in csv.reader(io.StringIO(u.content, newline="")) if r]
            header, records = rows[0], rows[1:]
            cols = TABLES[u.target_table].column_names
            got = dry[uid]
            assert got.rows_to_load == len(records)
            assert got.load_columns == ", ".join(h for h in header if h in cols)
            assert got.extra_columns == ", ".join(h for h in header if h not in cols)
            assert got.missing_columns == ", ".join(c for c in cols if c not in header)
            if u.target_table == "fact_declarations":
                assert typed_counts.get(uid, 0) == len(records)


def test_sql_text_wins_over_a_named_report(spark, sf):
    import pytest

    from tariffa.plans import jobs, reports
    from tariffa.plans.warehouse import Warehouse

    views = {"dim_route": Warehouse(spark, sf).routes}
    named = {"route_analysis": jobs.route_analysis(spark, sf)}
    out = reports.run_sql(spark, views, "SELECT COUNT(*) AS n FROM dim_route", "route_analysis", named)
    assert out.columns == ["n"]
    assert reports.run_sql(spark, views, None, "route_analysis", named) is named["route_analysis"]
    with pytest.raises(ValueError):
        reports.run_sql(spark, views, None, None, named)


def test_repeated_fact_load_adds_nothing(spark, sf):
    from tariffa.plans.loads import dimension_tables
    from tariffa.plans.warehouse import Warehouse

    wh = Warehouse(spark, sf)
    up = wh.table("csv_uploads")
    stored = wh.table("declarations", ["declaration_id", "declaration_no"])
    _, keyed = loading.load_fact(up, stored, dimension_tables(wh), NOW)
    after = stored.unionByName(keyed.select("declaration_id", "declaration_no"))
    report, again = loading.load_fact(up, after, dimension_tables(wh), NOW)
    assert again.count() == 0
    assert all(r.rows_inserted == 0 for r in report.collect())


def _calendar_walk(files, stored):
    """Load calendar files one by one in Python; ``files`` are ``(order, id, text)``."""
    whole = ["date_key", "year", "quarter", "month", "week", "day_of_month", "day_of_week", "fiscal_year", "fiscal_quarter"]
    words = {"true", "t", "yes", "y", "on", "1", "false", "f", "no", "n", "off", "0"}
    keys, dates, report, days = {k for k, _ in stored}, {d for _, d in stored}, {}, []

    def broken(row):
        if any(not row.get(c) for c in [*whole, "full_date", "month_name", "day_name"]):
            return True
        if any(not _fits(row[c], 9 if c == "date_key" else 4, 0) for c in whole):
            return True
        if any(not row.get(c, "f") or row.get(c, "f").strip().lower() not in words for c in ("is_weekend", "is_holiday")):
            return True
        try:
            dt.date.fromisoformat(row["full_date"].strip())
        except ValueError:
            return True
        return any(len(row[c].rstrip(" ")) > 9 for c in ("month_name", "day_name"))

    for _, uid, text in sorted(files):
        parsed = split_csv(text)
        rows = [dict(zip(parsed["header"], r)) for r in parsed["records"]]
        if not rows or any(map(broken, rows)):
            report[uid] = (len(rows), 0, 0, "REJECTED" if rows else "EMPTY")
            continue
        before = len(days)
        for row in rows:
            key, date = int(row["date_key"]), dt.date.fromisoformat(row["full_date"].strip())
            if key not in keys and date not in dates:
                keys.add(key)
                dates.add(date)
                days.append((key, date))
        new = len(days) - before
        report[uid] = (len(rows), new, len(rows) - new, "LOADED")
    return report, days


def _loaded_calendar(spark, up, stored):
    from tariffa.schemas import CALENDAR

    report, days = loading.load_dimension(up.withColumn("target_table", F.lit("dim_date")), stored, CALENDAR, NOW)
    return {r.upload_id: tuple(r)[2:] for r in report.collect()}, days


def test_calendar_load_matches_a_walk_over_received_files(spark, data_root):
    from tariffa.sources.calendar import build_calendar

    for level in ("sf0.01", "odd"):
        up = spark.read.parquet(f"{data_root}/{level}/calendar_uploads.parquet")
        stored = build_calendar(spark)
        files = [((r.received_at, r.upload_id), r.upload_id, r.content) for r in up.collect()]
        expected, days = _calendar_walk(files, [tuple(r) for r in stored.select("date_key", "full_date").collect()])
        report, loaded = _loaded_calendar(spark, up, stored)
        assert report == expected and days
        assert sorted(map(tuple, loaded.select("date_key", "full_date").collect())) == sorted(days)


def test_a_skipped_day_blocks_no_later_one(spark):
    """Made-up days, each sharing its key with one neighbour and its date with the other."""
    columns = ("date_key,full_date,year,quarter,month,month_name,week,day_of_month,day_of_week,day_name,fiscal_year,fiscal_quarter\n")
    pairs = [(1, 1), (1, 2), (3, 2), (3, 4), (5, 4), (5, 5), (6, 5)]
    texts = [columns + f"{20300100 + k},2030-01-{d:02d},2030,1,1,January,1,1,1,Monday,2030,1\n" for k, d in pairs]
    up = uploads(spark, [("dim_date", t) for t in texts])
    stored = spark.createDataFrame([(20300106, dt.date(2022, 1, 1))], "date_key int, full_date date")
    expected, days = _calendar_walk([(i, i, t) for i, t in enumerate(texts, 1)], [tuple(r) for r in stored.collect()])
    report, loaded = _loaded_calendar(spark, up, stored)
    assert report == expected and len(days) == 3
    assert sorted(map(tuple, loaded.select("date_key", "full_date").collect())) == sorted(days)


def test_calendar_files_load_once_and_extend_the_calendar(spark, sf, scratch):
    before = loads.Warehouse(spark, sf).calendar.count()
    calendar = loads.extended_calendar(spark, sf, scratch)
    assert calendar.count() > before == 1096
    assert sum(r.rows_inserted for r in loads.load_date_uploads(spark, sf, scratch).collect()) == 0


def test_pending_files_of_a_resumable_load_take_one_step(spark, sf, scratch):
    """Each step reads the whole stored fact, so the steps must not grow with the number of files."""
    for name in ("declarations", "importers", "exporters", "commodities", "routes", "customs_posts"):
        shutil.copy(f"{sf}/{name}.parquet", scratch)
    spark.range(6).selectExpr(
        "id upload_id", "'fact_declarations' target_table", "concat(id, '.csv') file_name",
        "timestamp_ntz'2025-01-01 00:00:00' received_at", "'declaration_no,date_key' content",
    ).write.parquet(f"{scratch}/csv_uploads.parquet")
    report = loads.resumable_fact_load(spark, scratch, f"{scratch}/state", now=NOW).collect()
    assert [(r.upload_id, r.status) for r in report] == [(i, "EMPTY") for i in range(6)]
    assert storage.list_dirs(spark, f"{scratch}/state/log") == ["step=0"]


def test_checked_batches_store_no_whole_declarations_in_between(spark, sf, monkeypatch):
    kept = []
    monkeypatch.setattr(loads, "materialize", lambda df: kept.append(df.columns) or loading.materialize(df))
    loads.append_checked_batches(spark, sf)
    assert kept and max(map(len, kept)) <= 3


def test_steps_read_only_their_columns_of_stored_rows(spark, capsys):
    rows = loading.store_rows(spark.range(5).selectExpr("id", "id * 2 twice", "array(string(id)) texts"))
    assert sorted(r.twice for r in rows.collect()) == [0, 2, 4, 6, 8]
    capsys.readouterr()
    rows.select("id").explain()
    assert "ReadSchema: struct<id:bigint>" in capsys.readouterr().out
