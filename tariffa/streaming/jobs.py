"""Structured Streaming jobs over arriving declarations and uploads.

Every job reads a file stream, applies its logic in ``foreachBatch`` against
state stored under an output folder (see :mod:`.state`), and keeps its offsets
in a checkpoint, so it can be stopped and restarted at any point.

Files may arrive in any order and repeat what came before.  Each batch is checked
against the declarations already stored, however old, so none is lost for being
late and none counts twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import storage
from ..operators import loading, summaries
from ..session import configure, run_dir
from ..sources.calendar import build_calendar
from . import state


def _file_stream(spark: SparkSession, folder: str, pattern: str, files_per_batch: int | None) -> DataFrame:
    schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    stream = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_batch is not None:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    return stream.parquet(folder)


def declaration_stream(spark: SparkSession, source_dir: str, pattern: str = "declarations*.parquet",
                       files_per_batch: int = 1) -> DataFrame:
    """Declarations arriving as parquet files in ``source_dir``."""
    return _file_stream(spark, source_dir, pattern, files_per_batch)


def table_stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A stored table as a stream of its files, be it one file or a folder of parts.

    A batch takes all files that have arrived, unless ``files_per_batch`` says otherwise: each
    batch is checked against everything stored, so a batch per file would cost the square of
    the number of files.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    if storage.is_folder(spark, path):
        return _file_stream(spark, path, "*.parquet", files_per_batch)
    return _file_stream(spark, data_dir, f"{name}.parquet", files_per_batch)


def _store_new(batch: DataFrame, out_dir: str, name: str, columns: Sequence[str], batch_id: int, attempt: str) -> DataFrame:
    """Store the batch's declarations that no committed batch holds, and return them as stored."""
    spark = batch.sparkSession
    rows = batch.select("declaration_id", *columns).dropDuplicates(["declaration_id"])
    stored = state.read_batches(spark, out_dir, name)
    if stored is not None:
        rows = rows.join(stored.select("declaration_id"), "declaration_id", "left_anti")
    path = state.batch_path(out_dir, name, batch_id, attempt)
    rows.write.mode("errorifexists").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise RuntimeError(str(q.exception()))


# --- ingest ---------------------------------------------------------------------

def ingest_declarations(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Append each batch's first record per id and number to ``out_dir/fact``, exactly once.

    A later file may hold an earlier record of a number; :func:`ingested_fact` decides
    between batches.
    """
    spark = stream.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= state.committed(spark, out_dir):
            return
        attempt = state.new_attempt()
        kept = loading.insert_new_declarations(batch)
        kept.write.mode("errorifexists").parquet(state.batch_path(out_dir, "fact", batch_id, attempt))
        state.commit(spark, out_dir, batch_id, attempt)

    _run(stream.writeStream.foreachBatch(apply), checkpoint)


def ingested_fact(spark: SparkSession, out_dir: str) -> DataFrame:
    """The first record per id and number over all batches, in order of arrival time."""
    return loading.insert_new_declarations(_committed(state.read_batches(spark, out_dir, "fact")))


def _committed(found: DataFrame | None) -> DataFrame:
    if found is None:
        raise ValueError("no committed batch yet")
    return found


# --- daily summary ----------------------------------------------------------------

DAILY_INPUTS = ("date_key", "declared_value", "weight_kg", "duty_amount", "tax_amount", "risk_score", "is_flagged")
IMPORTER_INPUTS = ("importer_key", "commodity_key", "route_key", "declared_value", "risk_score", "is_flagged")

def maintain_daily_summary(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Keep per-day partials up to date; each batch adds its new unique rows."""
    spark = stream.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= state.committed(spark, out_dir):
            return
        attempt = state.new_attempt()
        fresh = summaries.daily_partials(_store_new(batch, out_dir, "rows", DAILY_INPUTS, batch_id, attempt))
        previous = state.read_latest(spark, out_dir, "daily")
        merged = fresh if previous is None else summaries.merge_daily_partials(previous.unionByName(fresh))
        merged.write.mode("errorifexists").parquet(state.batch_path(out_dir, "daily", batch_id, attempt))
        state.commit(spark, out_dir, batch_id, attempt)

    _run(stream.writeStream.foreachBatch(apply), checkpoint)


def daily_summary_from_state(spark: SparkSession, out_dir: str, calendar: DataFrame) -> DataFrame:
    partials = state.read_latest(spark, out_dir, "daily")
    if partials is None:
        raise ValueError("no committed batch yet")
    return summaries.finish_daily(partials, calendar).orderBy("full_date")


# --- importer risk profile ------------------------------------------------------------

def maintain_importer_profile(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Keep per-importer partials and the distinct (importer, commodity|route) pairs.

    Additive measures merge by sums; distinct counts grow by the pairs a batch
    adds that no committed batch holds, found by an anti-join against the
    stored pairs of the batch's importers only.
    """
    spark = stream.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= state.committed(spark, out_dir):
            return
        attempt = state.new_attempt()
        rows = _store_new(batch.filter(F.col("importer_key").isNotNull()), out_dir, "rows", IMPORTER_INPUTS, batch_id, attempt)
        new_counts = {}
        for dim in ("commodity_key", "route_key"):
            name = f"pairs_{dim}"
            pairs = rows.select("importer_key", dim).dropna().distinct()
            stored = state.read_batches(spark, out_dir, name)
            if stored is not None:
                pairs = pairs.join(stored, ["importer_key", dim], "left_anti")
            pairs.write.mode("errorifexists").parquet(state.batch_path(out_dir, name, batch_id, attempt))
            written = spark.read.parquet(state.batch_path(out_dir, name, batch_id, attempt))
            new_counts[dim] = written.groupBy("importer_key").agg(F.count(F.lit(1)).alias(f"new_{dim}"))
        fresh = (
            rows.groupBy("importer_key")
            .agg(
                F.count(F.lit(1)).alias("n"),
                F.sum("declared_value").cast("decimal(25,2)").alias("sum_value"),
                F.sum("risk_score").cast("decimal(25,2)").alias("sum_risk"),
                F.count("risk_score").alias("n_risk"),
                F.max("risk_score").alias("max_risk"),
                F.count_if(F.col("is_flagged")).alias("flagged"),
            )
            .join(new_counts["commodity_key"], "importer_key", "left")
            .join(new_counts["route_key"], "importer_key", "left")
            .select(
                "importer_key", "n", "sum_value", "sum_risk", "n_risk", "max_risk", "flagged",
                F.coalesce(F.col("new_commodity_key"), F.lit(0)).cast("bigint").alias("n_commodities"),
                F.coalesce(F.col("new_route_key"), F.lit(0)).cast("bigint").alias("n_routes"),
            )
        )
        previous = state.read_latest(spark, out_dir, "importers")
        union = fresh if previous is None else previous.unionByName(fresh)
        merged = union.groupBy("importer_key").agg(
            F.sum("n").alias("n"),
            F.sum("sum_value").cast("decimal(25,2)").alias("sum_value"),
            F.sum("sum_risk").cast("decimal(25,2)").alias("sum_risk"),
            F.sum("n_risk").alias("n_risk"),
            F.max("max_risk").alias("max_risk"),
            F.sum("flagged").alias("flagged"),
            F.sum("n_commodities").alias("n_commodities"),
            F.sum("n_routes").alias("n_routes"),
        )
        merged.write.mode("errorifexists").parquet(state.batch_path(out_dir, "importers", batch_id, attempt))
        state.commit(spark, out_dir, batch_id, attempt)

    _run(stream.writeStream.foreachBatch(apply), checkpoint)


def importer_profile_from_state(spark: SparkSession, out_dir: str, importers: DataFrame) -> DataFrame:
    from ..functions.measures import ratio_percent

    p = state.read_latest(spark, out_dir, "importers")
    if p is None:
        raise ValueError("no committed batch yet")
    dim = importers.select(
        "importer_key", "importer_id", "importer_name", F.col("country_code").alias("importer_country")
    )
    return p.join(dim, "importer_key").select(
        "importer_key", "importer_id", "importer_name", "importer_country",
        F.col("n").alias("total_declarations"),
        F.col("sum_value").alias("total_declared_value"),
        F.try_divide(F.col("sum_risk").cast("double"), F.col("n_risk").cast("double")).alias("avg_risk_score"),
        F.col("max_risk").alias("max_risk_score"),
        F.col("flagged").alias("flagged_count"),
        ratio_percent(F.col("flagged"), F.col("n"), 2, "decimal(5,2)").alias("flagged_pct"),
        F.col("n_commodities").alias("distinct_commodities"),
        F.col("n_routes").alias("distinct_routes"),
    ).orderBy(F.col("avg_risk_score").desc_nulls_first(), "importer_key")


# --- flagged alerts --------------------------------------------------------------------

ALERT_COLUMNS = ("declaration_id", "declaration_no", "date_key", "importer_key", "risk_score", "risk_level", "created_at")


def flagged_alerts(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Append one alert per flagged declaration, whatever is delivered again or restarted."""
    spark = stream.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= state.committed(spark, out_dir):
            return
        attempt = state.new_attempt()
        _store_new(batch.filter(F.col("is_flagged")), out_dir, "alerts", ALERT_COLUMNS[1:], batch_id, attempt)
        state.commit(spark, out_dir, batch_id, attempt)

    _run(stream.writeStream.foreachBatch(apply), checkpoint)


def emitted_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    return _committed(state.read_batches(spark, out_dir, "alerts"))


# --- fact upload loads --------------------------------------------------------------------

def upload_stream(spark: SparkSession, source_dir: str, pattern: str = "csv_uploads*.parquet",
                  files_per_batch: int = 1) -> DataFrame:
    return _file_stream(spark, source_dir, pattern, files_per_batch)


def load_fact_upload_stream(
    stream: DataFrame, stored_fact: DataFrame, dims: dict, out_dir: str, checkpoint: str, now
) -> None:
    """Apply each micro-batch of fact uploads with the batch load's rules, exactly once."""
    spark = stream.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= state.committed(spark, out_dir):
            return
        attempt = state.new_attempt()
        uploads = batch.filter(F.col("target_table") == "fact_declarations")
        applied = state.read_batches(spark, out_dir, "rows")
        current = stored_fact if applied is None else stored_fact.unionByName(
            applied.select("declaration_id", "declaration_no")
        )
        report, keyed = loading.load_fact(
            uploads, current, dims, now, checkpoint=lambda df: df.checkpoint(eager=True),
            base_id=loading.max_key(current, "declaration_id"),
        )
        loading.fact_rows(keyed).write.mode("errorifexists").parquet(state.batch_path(out_dir, "rows", batch_id, attempt))
        report.write.mode("errorifexists").parquet(state.batch_path(out_dir, "report", batch_id, attempt))
        state.commit(spark, out_dir, batch_id, attempt)

    _run(stream.writeStream.foreachBatch(apply), checkpoint)


def upload_report_from_state(spark: SparkSession, out_dir: str) -> DataFrame:
    rep = state.read_batches(spark, out_dir, "report")
    if rep is None:
        raise ValueError("no committed batch yet")
    return rep.select(*loading.REPORT_COLUMNS).orderBy("upload_id")


# --- jobs over a folder of stored tables ----------------------------------------------------
#
# Each takes the folder that holds its state.  Calling it again with that folder reads only
# what has arrived since; without one it starts afresh.

def _dirs(spark: SparkSession, label: str, state_dir: str | None) -> tuple[str, str]:
    configure(spark)
    root = state_dir or run_dir(spark, label)
    return f"{root}/out", f"{root}/checkpoint"


def stream_ingest_declarations(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    out, ckpt = _dirs(spark, "stream-ingest", state_dir)
    ingest_declarations(table_stream(spark, data_dir, "declarations"), out, ckpt)
    return ingested_fact(spark, out)


def stream_daily_trade_summary(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    out, ckpt = _dirs(spark, "stream-daily", state_dir)
    maintain_daily_summary(table_stream(spark, data_dir, "declarations"), out, ckpt)
    return daily_summary_from_state(spark, out, build_calendar(spark))


def stream_importer_risk_profile(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    out, ckpt = _dirs(spark, "stream-importers", state_dir)
    maintain_importer_profile(table_stream(spark, data_dir, "declarations"), out, ckpt)
    importers = spark.read.parquet(f"{data_dir}/importers.parquet")
    return importer_profile_from_state(spark, out, importers)


def stream_flagged_alerts(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    out, ckpt = _dirs(spark, "stream-alerts", state_dir)
    flagged_alerts(table_stream(spark, data_dir, "declarations"), out, ckpt)
    return emitted_alerts(spark, out)


def stream_fact_upload_loads(spark: SparkSession, data_dir: str, now=None, state_dir: str | None = None) -> DataFrame:
    from ..plans.loads import dimension_tables, load_time
    from ..plans.warehouse import Warehouse

    out, ckpt = _dirs(spark, "stream-uploads", state_dir)
    wh = Warehouse(spark, data_dir)
    stored = wh.table("declarations", ["declaration_id", "declaration_no"])
    load_fact_upload_stream(table_stream(spark, data_dir, "csv_uploads"), stored, dimension_tables(wh), out, ckpt, load_time(now))
    return upload_report_from_state(spark, out)
