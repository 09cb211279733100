"""Loading rules: column alignment, typing, constraints, first-wins inserts, keys.

Uploads are taken in load order -- ``received_at``, then ``upload_id``, then
record position -- and each file is all or nothing.  All files are decided
together as set operations; nothing loops over files on the driver.

Dimension files are rejected on their own rows only (NULL required values,
unparsable text, over-long text), so one pass decides them.  Fact files are
also rejected when a row *that would be inserted* references no dimension row,
and whether a row would be inserted depends on which earlier files were
accepted.  That dependency is resolved by a fixpoint: start by assuming every
row-valid file is accepted, reject files whose insertable rows break a
reference, and repeat with the survivors.  Accepting fewer files only makes
more rows insertable, so rejections grow monotonically and the loop stops at
the same answer a file-by-file load gives, usually after one or two rounds.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import DIMENSIONS, FACT, RISK_LEVELS, TABLES, Table
from ..sources.calendar import on_calendar
from ..sources.tables import unique_declarations
from ..sources.uploads import (
    too_long,
    typed_columns,
    unparsable,
    upload_files,
    upload_records,
)

REPORT_COLUMNS = ("upload_id", "file_name", "rows_read", "rows_inserted", "rows_skipped", "status")
LOAD_ORDER = ("received_at", "upload_id", "record_no")

FACT_REF_DIMS = {
    "importer_key": "dim_importer",
    "exporter_key": "dim_exporter",
    "commodity_key": "dim_commodity",
    "route_key": "dim_route",
    "customs_post_key": "dim_customs_post",
}


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the cluster's checkpoint folder and cut its lineage.

    Used between fixpoint rounds, so each round plans against a stored result
    instead of the whole history, and a lost executor costs one round at most.
    """
    from ..session import shared_dir

    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store_rows(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, for wide tables that several steps read.

    Columnar files take a fraction of the space, and each step reads only its columns.
    """
    from ..session import run_dir

    path = run_dir(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _now_col(now: dt.datetime | None) -> Column:
    stamp = now or dt.datetime.now().replace(microsecond=0)
    return F.lit(stamp).cast("timestamp_ntz")


def _join_list(arr: Column) -> Column:
    return F.array_join(arr, ", ")


# ---------------------------------------------------------------------------
# Dry run
# ---------------------------------------------------------------------------

def dry_run(uploads: DataFrame) -> DataFrame:
    """Rows and columns each upload would load, without parsing any value."""
    files = upload_files(uploads)
    targets = F.create_map(
        *[x for t in TABLES.values() for x in (F.lit(t.name), F.array(*[F.lit(c) for c in t.column_names]))]
    )
    cols = F.coalesce(F.element_at(targets, F.col("target_table")), F.array().cast("array<string>"))
    return files.select(
        "upload_id", "target_table", "rows_read", "header", cols.alias("cols")
    ).select(
        "upload_id",
        "target_table",
        F.col("rows_read").alias("rows_to_load"),
        _join_list(F.filter("header", lambda h: F.array_contains(F.col("cols"), h))).alias("load_columns"),
        _join_list(F.filter("header", lambda h: ~F.array_contains(F.col("cols"), h))).alias("extra_columns"),
        _join_list(F.filter("cols", lambda c: ~F.array_contains(F.col("header"), c))).alias("missing_columns"),
    ).orderBy("upload_id")


# ---------------------------------------------------------------------------
# Typed records
# ---------------------------------------------------------------------------

def parsed_files(uploads: DataFrame, table: Table, checkpoint=None) -> DataFrame:
    """Uploads for ``table`` split into header and records, parsed once.

    With ``checkpoint`` the parsed files are stored, so the report and the
    record checks reuse one parse instead of running the parser per use.
    Files are spread over all cores first: thousands of them may sit in one small stored part.
    """
    spread = uploads.repartition(uploads.sparkSession.sparkContext.defaultParallelism, "upload_id")
    files = upload_files(spread, table.name)
    return checkpoint(files) if checkpoint else files


def typed_records(uploads: DataFrame, table: Table, now: dt.datetime | None = None,
                  files: DataFrame | None = None) -> DataFrame:
    """Every data record of every upload for ``table``, typed, with row checks.

    Adds ``row_bad`` (NULL required value, unparsable or over-long text).
    ``files`` may pass already parsed uploads (see :func:`parsed_files`).
    """
    recs = upload_records(files if files is not None else upload_files(uploads, table.name), table)
    typed = typed_columns(table, _now_col(now))
    required = [c.name for c in table.columns if c.required and not c.generated and c.default != "now"]
    null_bad = reduce(lambda a, b: a | b, [typed[c].isNull() for c in required])
    bad = null_bad | unparsable(table) | too_long(table)
    if table is FACT:
        bad = bad | (typed["risk_level"].isNotNull() & ~typed["risk_level"].isin(list(RISK_LEVELS)))
    return recs.select(
        "upload_id", "file_name", "received_at", "record_no",
        *typed.values(),
        bad.alias("row_bad"),
    )


def typed_fact_upload_rows(uploads: DataFrame) -> DataFrame:
    """Each fact upload record parsed into typed declaration columns, before any check."""
    recs = typed_records(uploads, FACT)
    cols = [c.name for c in FACT.columns if not c.generated and c.name not in ("created_at", "updated_at")]
    return recs.select("upload_id", "record_no", *cols).orderBy("upload_id", "record_no")


# ---------------------------------------------------------------------------
# Keys
# ---------------------------------------------------------------------------

def assign_keys(rows: DataFrame, key: str, base: int) -> DataFrame:
    """Keys ``base + 1, base + 2, ...`` in load order, without a global sort.

    Rows are numbered within their file, files get cumulative offsets from a
    per-file count (one row per file), and the two are added.
    """
    per_file = rows.groupBy("received_at", "upload_id").agg(F.count(F.lit(1)).alias("n"))
    files_in_order = Window.orderBy("received_at", "upload_id").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select(
        "upload_id", F.coalesce(F.sum("n").over(files_in_order), F.lit(0)).alias("offset")
    )
    within = Window.partitionBy("upload_id").orderBy("record_no")
    return (
        rows.join(offsets, "upload_id")
        .withColumn(key, (F.lit(base) + F.col("offset") + F.row_number().over(within)).cast("bigint"))
        .drop("offset")
    )


def max_key(stored: DataFrame, key: str) -> int:
    value = stored.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0


# ---------------------------------------------------------------------------
# First-wins on natural keys
# ---------------------------------------------------------------------------

def first_in_load_order(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows that come first in load order among rows sharing ``keys``.

    Rows with a NULL in any key never collide, so they are always first.  The
    first position per key is a map-side-combined ``min``, so a key repeated
    by a third of the rows costs one small group, not one big task.
    """
    order = F.struct(*[F.col(c) for c in LOAD_ORDER])
    has_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    keyed = rows.filter(~has_null)
    firsts = keyed.groupBy(*keys).agg(F.min(order).alias("first"))
    winners = keyed.join(firsts, list(keys)).filter(order == F.col("first")).drop("first")
    return winners.unionByName(rows.filter(has_null))


def first_by_every_key(rows: DataFrame, keys: Sequence[Sequence[str]], checkpoint=materialize) -> DataFrame:
    """Rows a walk in load order accepts when each of several keys must be unique by itself.

    A row is skipped when any of its keys equals that of an accepted row, and a skipped row
    blocks nothing, so the first row of one key may still lose by another.  Each pass accepts
    the rows that come first by all their keys and takes out what collides with them; the
    rows that are left may then be first.  There are as many passes as rows in the longest such
    chain.  Keys must not be NULL.
    """
    order = F.struct(*[F.col(c) for c in LOAD_ORDER])
    rest, accepted = checkpoint(rows), rows.limit(0)
    while not rest.isEmpty():
        first = rest
        for key in keys:
            earliest = rest.groupBy(*key).agg(F.min(order).alias("first"))
            first = first.join(earliest, list(key)).filter(order == F.col("first")).drop("first")
        first = checkpoint(first)
        accepted = accepted.unionByName(first)
        for key in keys:
            rest = rest.join(first.select(*key), list(key), "left_anti")
        rest = checkpoint(rest)
    return accepted


def drop_stored(rows: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose natural key is not already stored (NULL keys never match)."""
    probe = rows.select(*keys).dropna().distinct()
    present = stored.select(*keys).dropna().join(probe, list(keys), "left_semi").distinct()
    return rows.join(present, list(keys), "left_anti")


# ---------------------------------------------------------------------------
# Dimension loads
# ---------------------------------------------------------------------------

def upload_report(files: DataFrame, inserted_counts: DataFrame, rejected: DataFrame) -> DataFrame:
    rep = (
        files.select("upload_id", "file_name", "rows_read")
        .join(inserted_counts, "upload_id", "left")
        .join(rejected.withColumn("rejected", F.lit(True)), "upload_id", "left")
    )
    status = (
        F.when(F.col("rows_read") == 0, "EMPTY")
        .when(F.col("rejected").isNotNull(), "REJECTED")
        .otherwise("LOADED")
    )
    loaded = status == "LOADED"
    ins = F.when(loaded, F.coalesce(F.col("inserted"), F.lit(0))).otherwise(0).cast("bigint")
    return rep.select(
        "upload_id", "file_name", "rows_read",
        ins.alias("rows_inserted"),
        F.when(loaded, F.col("rows_read") - ins).otherwise(0).cast("bigint").alias("rows_skipped"),
        status.alias("status"),
    ).orderBy("upload_id")


def load_dimension(
    uploads: DataFrame, stored: DataFrame, table: Table, now: dt.datetime | None = None,
    base_key: int | None = None, checkpoint=materialize,
) -> tuple[DataFrame, DataFrame]:
    """Report per upload and the accepted new rows (with keys) for one dimension.

    ``base_key`` overrides the stored maximum key (keys keep growing after a
    truncation); ``checkpoint`` materialises the keyed rows once so the report
    and the written rows agree.
    """
    parsed = parsed_files(uploads, table, checkpoint)
    files = parsed.drop("header", "records")
    recs = typed_records(uploads, table, now, parsed)
    if checkpoint:
        recs = checkpoint(recs)
    rejected = recs.filter("row_bad").select("upload_id").distinct()
    good = recs.join(rejected, "upload_id", "left_anti").drop("row_bad")
    fresh = good
    for key in table.unique_keys:
        fresh = drop_stored(fresh, stored, key)
    if table.other_keys:
        fresh = first_by_every_key(fresh, table.unique_keys)
    else:
        fresh = first_in_load_order(fresh, table.natural_key)
    if table.column(table.key).generated:
        base = base_key if base_key is not None else max_key(stored, table.key)
        keyed = assign_keys(fresh, table.key, base)
    else:
        keyed = fresh
    if checkpoint:
        keyed = checkpoint(keyed)
    counts = keyed.groupBy("upload_id").agg(F.count(F.lit(1)).alias("inserted"))
    return upload_report(files, counts, rejected), keyed


def dimension_rows(keyed: DataFrame, table: Table) -> DataFrame:
    """New rows in the stored table's column order."""
    return keyed.select(*[F.col(c.name).cast(c.dtype) for c in table.columns])


def assigned_importer_keys(keyed: DataFrame) -> DataFrame:
    return keyed.select("upload_id", "record_no", "importer_id", "importer_key").orderBy(
        "received_at", "upload_id", "record_no"
    )


# ---------------------------------------------------------------------------
# Fact loads
# ---------------------------------------------------------------------------

def reference_flags(recs: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Adds ``ref_bad``: some reference of the row matches no dimension row or day.

    Each dimension is first narrowed to the keys the records use, so a large
    dimension is only probed, never shuffled whole against the records.
    """
    out = recs
    bad = ~on_calendar(F.col("date_key"))
    for col, dim in FACT_REF_DIMS.items():
        key = TABLES[dim].key
        probe = recs.select(F.col(col).alias("k")).dropna().distinct()
        known = dims[dim].select(F.col(key).cast("bigint").alias("k")).join(probe, "k", "left_semi").distinct()
        flag = f"_has_{col}"
        out = out.join(known.select(F.col("k").alias(col), F.lit(True).alias(flag)), col, "left")
        bad = bad | F.col(flag).isNull()
    return out.withColumn("ref_bad", F.coalesce(bad, F.lit(True))).drop(
        *[f"_has_{c}" for c in FACT_REF_DIMS]
    )


def resolve_fact_files(cands: DataFrame, checkpoint=materialize) -> tuple[DataFrame, DataFrame]:
    """Accepted files and the rows they insert, by the acceptance fixpoint.

    ``cands`` are the records of row-valid files with ``stored`` (number already
    in the fact) and ``ref_bad`` flags.
    """
    accepted = cands.select("upload_id").distinct()
    if checkpoint:
        accepted = checkpoint(accepted)
    while True:  # every round but the last rejects a file
        rows = cands.join(accepted, "upload_id", "left_semi")
        insertable = first_in_load_order(rows.filter(~F.col("stored")), ["declaration_no"])
        newly = insertable.filter("ref_bad").select("upload_id").distinct()
        if newly.isEmpty():
            return accepted, insertable
        accepted = accepted.join(newly, "upload_id", "left_anti")
        if checkpoint:
            accepted = checkpoint(accepted)


def load_fact(
    uploads: DataFrame,
    stored_fact: DataFrame,
    dims: dict[str, DataFrame],
    now: dt.datetime | None = None,
    checkpoint=materialize,
    base_id: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Report per fact upload and the inserted declarations (with new ids).

    ``checkpoint`` (e.g. ``DataFrame.checkpoint``) cuts lineage between fixpoint
    rounds; ``base_id`` overrides the stored maximum id.
    """
    parsed = parsed_files(uploads, FACT, checkpoint)
    files = parsed.drop("header", "records")
    recs = typed_records(uploads, FACT, now, parsed)
    if checkpoint:  # every check below reads the records
        recs = checkpoint(recs)
    row_rejected = recs.filter("row_bad").select("upload_id").distinct()
    good = recs.join(row_rejected, "upload_id", "left_anti").drop("row_bad")
    numbers = good.select("declaration_no").distinct()
    stored_numbers = (
        stored_fact.select("declaration_no").dropna().join(numbers, "declaration_no", "left_semi").distinct()
    )
    flagged = reference_flags(good, dims).join(
        stored_numbers.withColumn("stored", F.lit(True)), "declaration_no", "left"
    ).withColumn("stored", F.coalesce(F.col("stored"), F.lit(False)))
    if checkpoint:
        flagged = checkpoint(flagged)
    accepted, insertable = resolve_fact_files(flagged, checkpoint)
    fact_rejected = flagged.select("upload_id").distinct().join(accepted, "upload_id", "left_anti")
    rejected = row_rejected.unionByName(fact_rejected)
    base = base_id if base_id is not None else max_key(stored_fact, "declaration_id")
    keyed = assign_keys(insertable, "declaration_id", base)
    if checkpoint:
        keyed = checkpoint(keyed)
    counts = keyed.groupBy("upload_id").agg(F.count(F.lit(1)).alias("inserted"))
    return upload_report(files, counts, rejected), keyed


def fact_rows(keyed: DataFrame) -> DataFrame:
    return keyed.select(*[F.col(c.name).cast(c.dtype) for c in FACT.columns])


# ---------------------------------------------------------------------------
# Batch inserts of declarations
# ---------------------------------------------------------------------------

def insert_new_declarations(batch: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """First-wins append on ``declaration_id`` and ``declaration_no``.

    Walking the batch by ``created_at`` then ``declaration_id``, a row is
    inserted unless its id or its (non-NULL) number equals that of a stored or
    earlier inserted row; skipped rows block nothing.  Rows sharing an id are
    copies of one declaration, so the id rule keeps one copy, and the number
    rule then keeps the earliest row per number -- one round, no iteration.
    """
    rows = unique_declarations(batch)
    if stored is not None:
        ids = rows.select("declaration_id")
        known_ids = stored.select("declaration_id").join(ids, "declaration_id", "left_semi").distinct()
        rows = rows.join(known_ids, "declaration_id", "left_anti")
        rows = drop_stored(rows, stored, ["declaration_no"])
    order = F.struct("created_at", "declaration_id")
    numbered = rows.filter(F.col("declaration_no").isNotNull())
    firsts = numbered.groupBy("declaration_no").agg(F.min(order).alias("first"))
    winners = numbered.join(firsts, "declaration_no").filter(order == F.col("first")).drop("first")
    kept = winners.unionByName(rows.filter(F.col("declaration_no").isNull()))
    return kept.select(*batch.columns)


# ---------------------------------------------------------------------------
# Constraint listing
# ---------------------------------------------------------------------------

FACT_NOT_NULL = (
    "declaration_no", "date_key", "importer_key", "exporter_key", "commodity_key", "route_key",
    "customs_post_key", "declared_value", "weight_kg", "duty_amount", "tax_amount", "risk_score",
    "risk_level", "is_flagged", "declaration_type", "currency_code",
)
FACT_LENGTHS = (
    ("declaration_no", 30), ("risk_level", 10), ("inspection_result", 20),
    ("declaration_type", 10), ("currency_code", 3),
)


def enforce_fact_constraints(batch: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Every (declaration_id, rule) the batch breaks; empty means the batch may load."""
    level = F.col("risk_level")
    row_rules = [F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in FACT_NOT_NULL]
    row_rules.append(F.when(level.isNotNull() & ~level.isin(list(RISK_LEVELS)), F.lit("enum:risk_level")))
    row_rules += [
        F.when(F.char_length(F.rtrim(F.col(c))) > n, F.lit(f"length:{c}")) for c, n in FACT_LENGTHS
    ]
    row_rules.append(
        F.when(F.col("date_key").isNotNull() & ~on_calendar(F.col("date_key")), F.lit("ref:date_key"))
    )
    row_level = batch.select(
        "declaration_id", F.explode(F.array_compact(F.array(*row_rules))).alias("rule")
    )
    # References: compress to distinct keys, find the unknown ones, then mark rows.
    ref_parts = []
    for col, dim in FACT_REF_DIMS.items():
        key = TABLES[dim].key
        probe = batch.select(F.col(col).cast("bigint").alias("k")).dropna().distinct()
        known = dims[dim].select(F.col(key).cast("bigint").alias("k")).join(probe, "k", "left_semi")
        unknown = probe.join(known, "k", "left_anti")
        ref_parts.append(
            batch.select("declaration_id", F.col(col).cast("bigint").alias("k"))
            .join(unknown, "k", "left_semi")
            .select("declaration_id", F.lit(f"ref:{col}").alias("rule"))
        )
    refs = reduce(lambda a, b: a.unionByName(b), ref_parts)
    return row_level.unionByName(refs).distinct().orderBy("declaration_id", "rule")


def refuse_if_violations(violations: DataFrame) -> None:
    """Raise when a batch breaks any declared rule, before anything is written."""
    if not violations.isEmpty():
        sample = [f"{r['declaration_id']}:{r['rule']}" for r in violations.limit(10).collect()]
        raise ValueError(f"batch refused; violations include {sample}")


DIMENSION_TABLES = {t.name: t for t in DIMENSIONS}


# ---------------------------------------------------------------------------
# Literal rows
# ---------------------------------------------------------------------------

def insert_dimension_rows(
    stored: DataFrame, rows: DataFrame, table: Table, order_by: str, now: dt.datetime | None = None
) -> DataFrame:
    """New rows for a dimension from already typed rows (for example seed rows).

    Rows are taken in ``order_by`` order; the first row per natural key wins and
    rows whose key is stored are skipped, so inserting the same rows again adds
    nothing.  Absent columns take their declared defaults; keys continue above
    the stored maximum.
    """
    now_col = _now_col(now)
    cols = []
    for c in table.columns:
        if c.generated:
            continue
        if c.name in rows.columns:
            cols.append(F.col(c.name).cast(c.dtype).alias(c.name))
        elif c.default == "now":
            cols.append(now_col.cast(c.dtype).alias(c.name))
        else:
            cols.append(F.lit(c.default).cast(c.dtype).alias(c.name))
    ordered = rows.select(
        F.lit(None).cast("timestamp_ntz").alias("received_at"),
        F.lit(0).cast("bigint").alias("upload_id"),
        F.row_number().over(Window.orderBy(order_by)).cast("int").alias("record_no"),
        *cols,
    )
    keys = list(table.natural_key)
    fresh = first_in_load_order(drop_stored(ordered, stored, keys), keys)
    keyed = assign_keys(fresh, table.key, max_key(stored, table.key))
    return dimension_rows(keyed, table)
