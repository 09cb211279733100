"""Load jobs over received CSV uploads.

Accepted rows are appended as new files in a folder of changes (see
:class:`~.warehouse.Warehouse`); every job that reads with this folder sees them, the
next run of the same load included.  Intermediate results are checkpointed to the cluster's shared
folder so a lost executor never forces the acceptance fixpoint to start over.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import storage
from ..operators import loading
from ..operators.loading import materialize
from ..schemas import CALENDAR, COMMODITY, CUSTOMS_POST, EXPORTER, FACT, IMPORTER, ROUTE, TABLES, Table
from ..session import configure, run_dir
from ..sources.uploads import upload_files
from .warehouse import Warehouse


def load_time(now) -> dt.datetime:
    return now or dt.datetime.now().replace(microsecond=0)


def dimension_tables(wh: Warehouse) -> dict[str, DataFrame]:
    return {
        "dim_importer": wh.importers,
        "dim_exporter": wh.exporters,
        "dim_commodity": wh.commodities,
        "dim_route": wh.routes,
        "dim_customs_post": wh.customs_posts,
    }


def _changed_warehouse(spark: SparkSession, data_dir: str, changes_dir: str | None, label: str, **tables: DataFrame) -> Warehouse:
    """The warehouse a load works on; without any folder for changes it gets a new one."""
    configure(spark)
    wh = Warehouse(spark, data_dir, overrides=tables, changes_dir=changes_dir)
    wh.changes_dir = wh.changes_dir or run_dir(spark, label)
    return wh


def _stored(wh: Warehouse, table: Table) -> DataFrame:
    return wh.calendar if table is CALENDAR else wh.table(table.stored_name)


def _uploads(wh: Warehouse, table: Table) -> DataFrame:
    """Received files; those for the calendar come in a table of their own, without a target."""
    if table is CALENDAR and "csv_uploads" not in wh.overrides:
        return wh.table("calendar_uploads").withColumn("target_table", F.lit(table.name))
    return wh.table("csv_uploads")


# --- dimension loads ---------------------------------------------------------

def load_dimension_uploads(
    spark: SparkSession, data_dir: str, table: Table, now=None, changes_dir: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Load every upload for one dimension; returns the report and the keyed new rows."""
    wh = _changed_warehouse(spark, data_dir, changes_dir, f"{table.stored_name}-load")
    report, keyed = loading.load_dimension(
        _uploads(wh, table), _stored(wh, table), table, load_time(now), checkpoint=materialize
    )
    storage.write_change(spark, wh.changes_dir, {table.stored_name: loading.dimension_rows(keyed, table)})
    return report, keyed


def load_importer_uploads(spark: SparkSession, data_dir: str, changes_dir: str | None = None) -> DataFrame:
    return load_dimension_uploads(spark, data_dir, IMPORTER, changes_dir=changes_dir)[0]


def load_exporter_uploads(spark: SparkSession, data_dir: str, changes_dir: str | None = None) -> DataFrame:
    return load_dimension_uploads(spark, data_dir, EXPORTER, changes_dir=changes_dir)[0]


def load_commodity_uploads(spark: SparkSession, data_dir: str, changes_dir: str | None = None) -> DataFrame:
    return load_dimension_uploads(spark, data_dir, COMMODITY, changes_dir=changes_dir)[0]


def load_route_uploads(spark: SparkSession, data_dir: str, changes_dir: str | None = None) -> DataFrame:
    return load_dimension_uploads(spark, data_dir, ROUTE, changes_dir=changes_dir)[0]


def load_customs_post_uploads(spark: SparkSession, data_dir: str, changes_dir: str | None = None) -> DataFrame:
    return load_dimension_uploads(spark, data_dir, CUSTOMS_POST, changes_dir=changes_dir)[0]


def load_date_uploads(spark: SparkSession, data_dir: str, changes_dir: str | None = None) -> DataFrame:
    """Add the days of received calendar files; a day is new if neither its key nor its date is stored."""
    return load_dimension_uploads(spark, data_dir, CALENDAR, changes_dir=changes_dir)[0]


def extended_calendar(spark: SparkSession, data_dir: str, changes_dir: str | None = None) -> DataFrame:
    """Load all received calendar files and return the calendar as later jobs read it."""
    root = changes_dir or run_dir(spark, "calendar-load")
    load_date_uploads(spark, data_dir, root)
    return Warehouse(spark, data_dir, changes_dir=root).calendar.orderBy("full_date", "date_key")


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys given to the importer rows the importer load inserts, in load order."""
    _, keyed = load_dimension_uploads(spark, data_dir, IMPORTER)
    return loading.assigned_importer_keys(keyed)


# --- fact loads ----------------------------------------------------------------

def load_fact_uploads(
    spark: SparkSession, data_dir: str, now=None, changes_dir: str | None = None
) -> DataFrame:
    """Load every fact upload, all or nothing per file, first number wins."""
    wh = _changed_warehouse(spark, data_dir, changes_dir, "declarations-load")
    stored = wh.table("declarations", ["declaration_id", "declaration_no"])
    report, keyed = loading.load_fact(
        wh.table("csv_uploads"), stored, dimension_tables(wh), load_time(now), checkpoint=materialize
    )
    storage.write_change(spark, wh.changes_dir, {"declarations": loading.fact_rows(keyed)})
    return report


def load_csv_files(
    spark: SparkSession, data_dir: str, table_name: str, paths, now=None, changes_dir: str | None = None
) -> DataFrame:
    """Load CSV files from storage into one warehouse table, by the upload rules."""
    from ..sources.uploads import read_csv_files

    wh = _changed_warehouse(spark, data_dir, changes_dir, "csv-load",
                            csv_uploads=read_csv_files(spark, paths, table_name, load_time(now)))
    if table_name == FACT.name:
        stored = wh.table("declarations", ["declaration_id", "declaration_no"])
        report, keyed = loading.load_fact(wh.table("csv_uploads"), stored, dimension_tables(wh), load_time(now), checkpoint=materialize)
        name, rows = "declarations", loading.fact_rows(keyed)
    else:
        table = TABLES[table_name]
        report, keyed = loading.load_dimension(
            wh.table("csv_uploads"), _stored(wh, table), table, load_time(now), checkpoint=materialize
        )
        name, rows = table.stored_name, loading.dimension_rows(keyed, table)
    storage.write_change(spark, wh.changes_dir, {name: rows})
    return report


def dry_run_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return loading.dry_run(Warehouse(spark, data_dir).table("csv_uploads"))


def typed_fact_upload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return loading.typed_fact_upload_rows(Warehouse(spark, data_dir).table("csv_uploads"))


def insert_new_declarations(spark: SparkSession, data_dir: str, changes_dir: str | None = None) -> DataFrame:
    """Insert the declarations into an empty fact, first record wins per id and number.

    With a folder of earlier changes, the fact is what that folder holds, and only new
    declarations are added.  Returns the fact after the insert.
    """
    configure(spark)
    batch = Warehouse(spark, data_dir).table("declarations")
    root = changes_dir or run_dir(spark, "declarations-insert")
    fact = storage.with_changes(spark, root, "declarations", batch.limit(0))
    stored = fact.count()
    new = loading.insert_new_declarations(batch, fact if stored else None)
    storage.write_change(spark, root, {"declarations": new})
    fact = storage.with_changes(spark, root, "declarations", batch.limit(0))
    read, kept = batch.count(), fact.count() - stored
    print(f"rows read={read} inserted={kept} skipped={read - kept}")
    return fact


def enforce_fact_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    wh = Warehouse(spark, data_dir)
    return loading.enforce_fact_constraints(wh.table("declarations"), dimension_tables(wh))


# --- truncate and reload --------------------------------------------------------

def truncate_reload(
    spark: SparkSession,
    data_dir: str,
    upload_id: int | None = None,
    now=None,
    changes_dir: str | None = None,
) -> DataFrame:
    """Replace one dimension by one upload's rows; a replaced dimension empties the fact.

    ``upload_id`` defaults to the first dimension upload in load order.  A
    header-only or rejected file changes nothing.
    """
    wh = _changed_warehouse(spark, data_dir, changes_dir, "reload")
    uploads = wh.table("csv_uploads")
    dim_names = [t for t in TABLES if t not in (FACT.name, CALENDAR.name)]
    if upload_id is None:
        first = (
            uploads.filter(F.col("target_table").isin(dim_names))
            .orderBy("received_at", "upload_id")
            .select("upload_id")
            .first()
        )
        if first is None:
            raise ValueError("no dimension upload")
        upload_id = first[0]
    one = uploads.filter(F.col("upload_id") == upload_id)
    target_name = one.select("target_table").first()[0]
    table = TABLES[target_name]
    stored = _stored(wh, table)
    empty = stored.limit(0)
    report, keyed = loading.load_dimension(
        one, empty, table, load_time(now), base_key=loading.max_key(stored, table.key), checkpoint=materialize
    )
    status = report.first()["status"]
    fact_count = wh.fact(["declaration_id"]).count()
    if status == "LOADED":
        storage.write_change(spark, wh.changes_dir, replaced={
            table.stored_name: loading.dimension_rows(keyed, table), "declarations": wh.table("declarations").limit(0)})
        dim_count, fact_count = keyed.count(), 0
    else:
        dim_count = stored.count()
    return spark.createDataFrame(
        [(table.name, dim_count), (FACT.name, fact_count)], "table_name string, row_count bigint"
    )


def truncate_reload_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return truncate_reload(spark, data_dir)


# --- resumable fact load -----------------------------------------------------------

def _committed_steps(spark: SparkSession, state_dir: str) -> dict[int, str]:
    return {
        int(k.split("=", 1)[1]): storage.committed_version(spark, state_dir, k)
        for k in storage.committed_keys(spark, state_dir)
        if k.startswith("step=")
    }


# Text that one step of a resumable load takes, about.
STEP_BYTES = 1 << 30


def resumable_fact_load(
    spark: SparkSession,
    data_dir: str,
    state_dir: str,
    files_per_step: int | None = None,
    max_steps: int | None = None,
    now=None,
) -> DataFrame:
    """Fact upload load that can stop at any moment and resume from ``state_dir``.

    Pending uploads are applied in load order, ``files_per_step`` at a time or as many
    as hold about ``STEP_BYTES`` of text: each step compares its files with the whole
    stored fact, so the steps must grow with what is pending.  A step writes its rows
    and report to fresh ``rows/step=N/version=V`` and ``log/step=N/version=V`` folders,
    then commits ``step=N`` with version V.
    Only committed steps count on restart, so no upload is applied twice, none
    is lost and no part of a file is kept; folders of an interrupted attempt
    are simply never referenced.  Ids continue from the highest stored or
    committed id, so the result equals one uninterrupted run.  ``max_steps``
    stops early (to resume later).  Returns the report of all committed steps.
    """
    configure(spark)
    wh = Warehouse(spark, data_dir)
    # The load time is fixed by the first start, so restarts stamp rows alike.
    meta_version = storage.committed_version(spark, state_dir, "meta")
    if meta_version is not None:
        started = spark.read.parquet(f"{state_dir}/meta/version={meta_version}").first()["now"]
    else:
        started = load_time(now)
        meta_version = storage.new_version()
        storage.write_new(
            spark.createDataFrame([(started,)], "now timestamp_ntz"), f"{state_dir}/meta/version={meta_version}"
        )
        storage.commit(spark, state_dir, "meta", meta_version)
    uploads = wh.table("csv_uploads").filter(F.col("target_table") == FACT.name)
    stored = wh.table("declarations", ["declaration_id", "declaration_no"])
    steps = 0
    while max_steps is None or steps < max_steps:
        done = _committed_steps(spark, state_dir)
        logs = [f"{state_dir}/log/step={k}/version={v}" for k, v in sorted(done.items())]
        rows = [f"{state_dir}/rows/step={k}/version={v}" for k, v in sorted(done.items())]
        pending = uploads
        if logs:
            pending = uploads.join(spark.read.parquet(*logs).select("upload_id"), "upload_id", "left_anti")
        files, size = pending.agg(F.count(F.lit(1)), F.sum(F.octet_length("content"))).first()
        if not files:
            break
        take = files_per_step or max(1, files * STEP_BYTES // max(size or 0, 1))
        if take < files:
            first = materialize(pending.orderBy("received_at", "upload_id").select("upload_id").limit(take))
            pending = uploads.join(first, "upload_id", "left_semi")
        step = max(done, default=-1) + 1
        current = stored
        if rows:
            current = stored.unionByName(spark.read.parquet(*rows).select("declaration_id", "declaration_no"))
        report, keyed = loading.load_fact(
            pending, current, dimension_tables(wh), started,
            base_id=loading.max_key(current, "declaration_id"),
        )
        version = storage.new_version()
        storage.write_new(loading.fact_rows(keyed), f"{state_dir}/rows/step={step}/version={version}")
        storage.write_new(report, f"{state_dir}/log/step={step}/version={version}")
        storage.commit(spark, state_dir, f"step={step}", version)
        steps += 1
    done = _committed_steps(spark, state_dir)
    if not done:
        return loading.upload_report(upload_files(uploads.limit(0)).drop("header", "records"),
                               spark.createDataFrame([], "upload_id bigint, inserted bigint"),
                               spark.createDataFrame([], "upload_id bigint"))
    logs = [f"{state_dir}/log/step={k}/version={v}" for k, v in sorted(done.items())]
    return spark.read.parquet(*logs).select(*loading.REPORT_COLUMNS).orderBy("upload_id")


def resumed_fact(spark: SparkSession, data_dir: str, state_dir: str) -> DataFrame:
    """The stored fact after a resumable load: stored rows plus committed steps."""
    base = Warehouse(spark, data_dir).table("declarations")
    done = _committed_steps(spark, state_dir)
    if not done:
        return base
    rows = [f"{state_dir}/rows/step={k}/version={v}" for k, v in sorted(done.items())]
    return base.unionByName(spark.read.parquet(*rows))


def resume_interrupted_load(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Load all fact uploads, going on from ``state_dir`` where an earlier run stopped."""
    return resumable_fact_load(spark, data_dir, state_dir or run_dir(spark, "fact-load-state"))


# --- loads seen by later jobs -------------------------------------------------------

def load_impact_by_day(spark: SparkSession, data_dir: str, changes_dir: str | None = None) -> DataFrame:
    """Days that a load of all fact uploads added declarations to, before and after it."""
    wh = _changed_warehouse(spark, data_dir, changes_dir, "load-impact")

    def by_day(when: str) -> DataFrame:
        return wh.fact(["date_key", "declared_value"], wh.on_calendar()).groupBy("date_key").agg(
            F.count(F.lit(1)).alias(f"declarations_{when}"),
            F.sum("declared_value").cast("decimal(25,2)").alias(f"declared_value_{when}"))

    before = materialize(by_day("before"))
    load_fact_uploads(spark, data_dir, changes_dir=wh.changes_dir)
    days = by_day("after").join(before, "date_key", "left").join(wh.calendar.select("date_key", "full_date"), "date_key")
    count, value = F.coalesce("declarations_before", F.lit(0)), F.coalesce("declared_value_before", F.lit(0))
    return days.filter(F.col("declarations_after") > count).select(
        "full_date", count.alias("declarations_before"), "declarations_after",
        value.cast("decimal(25,2)").alias("declared_value_before"), "declared_value_after").orderBy("full_date")


def rebuild_fact_from_uploads(spark: SparkSession, data_dir: str, changes_dir: str | None = None) -> DataFrame:
    """Empty the fact, load every fact upload again and return the fact as later jobs read it."""
    wh = _changed_warehouse(spark, data_dir, changes_dir, "rebuild")
    storage.write_change(spark, wh.changes_dir, replaced={"declarations": wh.table("declarations").limit(0)})
    load_fact_uploads(spark, data_dir, changes_dir=wh.changes_dir).show(truncate=False)
    return wh.table("declarations").drop("created_at", "updated_at")


def append_checked_batches(spark: SparkSession, data_dir: str, changes_dir: str | None = None) -> DataFrame:
    """Append declarations per importer and arrival day; a batch with any violation is refused whole.

    The rows of all accepted batches are inserted in arrival order into a fact that starts
    empty; what the refused ones break is stored next to it as ``violations``.
    """
    configure(spark)
    wh = Warehouse(spark, data_dir)
    arrived = wh.table("declarations").withColumn("arrival_date", F.to_date("created_at"))
    batch = ["importer_key", "arrival_date"]
    # A rule counts once per declaration, so copies need not be dropped before.
    found = materialize(loading.enforce_fact_constraints(wh.table("declarations"), dimension_tables(wh)))
    # Copies of a declaration are identical, so each belongs to one batch.
    broken = found.groupBy("declaration_id").agg(F.count(F.lit(1)).alias("rules"))
    distinct_ids = arrived.select(*batch, "declaration_id").join(broken, "declaration_id").distinct()
    refused = materialize(distinct_ids.groupBy(*batch).agg(F.sum("rules").alias("violations")))
    same = lambda a, b: a["importer_key"].eqNullSafe(b["importer_key"]) & (a["arrival_date"] == b["arrival_date"])
    clean = arrived.join(refused, same(arrived, refused), "left_anti").select(wh.table("declarations").columns)
    root = changes_dir or run_dir(spark, "checked-batches")
    storage.write_change(spark, root, {"declarations": loading.insert_new_declarations(clean), "violations": found})
    inserted = storage.with_changes(spark, root, "declarations", clean.limit(0)).groupBy(
        "importer_key", F.to_date("created_at").alias("arrival_date")).agg(F.count(F.lit(1)).alias("n"))
    read = arrived.groupBy(*batch).agg(F.count(F.lit(1)).alias("rows_read"))
    joined = read.join(refused.withColumnsRenamed({c: f"r_{c}" for c in batch}),
                       read["importer_key"].eqNullSafe(F.col("r_importer_key")) & (read["arrival_date"] == F.col("r_arrival_date")), "left")
    joined = joined.join(inserted.withColumnsRenamed({c: f"i_{c}" for c in batch}),
                         joined["importer_key"].eqNullSafe(F.col("i_importer_key")) & (joined["arrival_date"] == F.col("i_arrival_date")), "left")
    bad, n = F.col("violations").isNotNull(), F.coalesce("n", F.lit(0))
    return joined.select(
        *batch, "rows_read", F.coalesce("violations", F.lit(0)).alias("violations"), n.alias("rows_inserted"),
        F.when(bad, 0).otherwise(F.col("rows_read") - n).cast("long").alias("rows_skipped"),
        F.when(bad, "REFUSED").otherwise("LOADED").alias("status"))
