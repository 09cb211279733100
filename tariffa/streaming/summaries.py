"""All five trade summaries kept up to date from one stream of declarations.

Every new declaration is added once to its day, month and risk level, importer, commodity
and route.  A batch stores what it adds: sums and counts per group, and the pairs that
distinct counts need.  The summaries are the union of all batches, so nothing stored is
ever read back and changed, and the order of files makes no difference.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import measures as M
from ..operators import summaries
from ..plans.refresh import SUMMARY_GRAINS, read_snapshot, write_snapshot
from ..plans.warehouse import Warehouse
from ..sources.calendar import month_name, on_calendar
from . import state
from .jobs import _dirs, _run, _store_new, table_stream

INPUTS = (
    "date_key", "importer_key", "exporter_key", "commodity_key", "route_key", "declared_value", "weight_kg",
    "duty_amount", "tax_amount", "risk_score", "risk_level", "is_flagged",
)
# Distinct counts: summary, its key, and what is counted.
COUNTED = (
    ("importer_risk_profile", "importer_key", "commodity_key"), ("importer_risk_profile", "importer_key", "route_key"),
    ("commodity_concentration", "commodity_key", "importer_key"), ("commodity_concentration", "commodity_key", "exporter_key"),
    ("route_analysis", "route_key", "importer_key"), ("route_analysis", "route_key", "commodity_key"),
)
GROUP = ("summary", "grain", "level")


def group_sums(rows: DataFrame) -> DataFrame:
    """What declarations add to every group they belong to, one aggregation per summary.

    Each summary adds up only what it shows; the other columns are NULL.
    """
    rows, day, none = rows.withColumn("unit_value", M.unit_value()), F.col("date_key"), F.lit(None).cast("string")
    extra = {
        "sum_weight": F.sum("weight_kg"), "sum_duty": F.sum("duty_amount"), "sum_tax": F.sum("tax_amount"),
        "max_risk": F.max("risk_score"), "sum_unit": F.sum("unit_value"), "n_unit": F.count("unit_value"),
    }
    types = dict(rows.agg(*[c.alias(name) for name, c in extra.items()]).dtypes)

    def sums(summary: str, known: Column, grain: Column, shown: tuple[str, ...], level: Column = none) -> DataFrame:
        return rows.filter(known).groupBy(
            F.lit(summary).alias("summary"), grain.cast("long").alias("grain"), level.alias("level"),
        ).agg(
            M.rows().alias("n"), F.sum("declared_value").alias("sum_value"), F.count("declared_value").alias("n_value"),
            F.sum("risk_score").alias("sum_risk"), F.count("risk_score").alias("n_risk"), M.flagged().alias("flagged"),
            *[c.alias(name) for name, c in extra.items() if name in shown],
        ).withColumns({name: F.lit(None).cast(types[name]) for name in extra if name not in shown})

    return reduce(DataFrame.unionByName, [
        sums("daily_trade_summary", on_calendar(day), day, ("sum_weight", "sum_duty", "sum_tax")),
        sums("monthly_risk_trends", on_calendar(day), F.floor(day / 100), ("max_risk",), F.col("risk_level")),
        sums("importer_risk_profile", F.col("importer_key").isNotNull(), F.col("importer_key"), ("max_risk",)),
        sums("commodity_concentration", F.col("commodity_key").isNotNull(), F.col("commodity_key"), ("sum_weight", "sum_unit", "n_unit")),
        sums("route_analysis", F.col("route_key").isNotNull(), F.col("route_key"), ("sum_weight", "sum_duty")),
    ])


def counted_pairs(rows: DataFrame) -> DataFrame:
    """``summary``, ``grain``, ``counted`` and ``value``: each once.

    Two summaries may count the same pairs from either side; these are made distinct together.
    """
    uses: dict[tuple[str, ...], list[Column]] = {}
    for summary, key, counted in COUNTED:
        uses.setdefault(tuple(sorted((key, counted))), []).append(F.struct(
            F.lit(summary).alias("summary"), F.col(key).alias("grain"), F.lit(counted).alias("counted"), F.col(counted).alias("value")))
    return reduce(DataFrame.unionByName, [
        rows.select(*keys).dropna().distinct().select(F.explode(F.array(*sides)).alias("p")).select("p.*") for keys, sides in uses.items()])


def maintain_summaries(stream: DataFrame, out_dir: str, checkpoint: str, batches: int | None = None) -> bool:
    """Add what has arrived to the stored state; returns whether everything was read.

    ``batches`` stops the stream after so many batches.  Started again with the same folders,
    it goes on with the files that were left.
    """
    spark, done, stopped = stream.sparkSession, 0, False

    def apply(batch: DataFrame, batch_id: int) -> None:
        nonlocal done, stopped
        if batch_id <= state.committed(spark, out_dir):
            return
        if done == batches:
            stopped = True
            raise InterruptedError("stopped before the next batch")
        attempt = state.new_attempt()
        fresh = _store_new(batch, out_dir, "rows", INPUTS, batch_id, attempt)
        group_sums(fresh).write.mode("errorifexists").parquet(state.batch_path(out_dir, "sums", batch_id, attempt))
        counted_pairs(fresh).write.mode("errorifexists").parquet(state.batch_path(out_dir, "pairs", batch_id, attempt))
        state.commit(spark, out_dir, batch_id, attempt)
        done += 1

    try:
        _run(stream.writeStream.foreachBatch(apply), checkpoint)
    except Exception:
        if not stopped:
            raise
    return not stopped


def summaries_from_state(spark: SparkSession, out_dir: str, wh: Warehouse) -> dict[str, DataFrame]:
    """The five summaries with all their columns, as the batch jobs return them."""
    sums, pairs = state.read_batches(spark, out_dir, "sums"), state.read_batches(spark, out_dir, "pairs")
    if sums is None:
        raise ValueError("no committed batch yet")
    merged = sums.groupBy(*GROUP).agg(F.max("max_risk").alias("max_risk"), *[
        F.sum(c).alias(c) for c in sums.columns if c not in (*GROUP, "max_risk")])
    numbers = pairs.distinct().groupBy("summary", "grain").agg(*[  # batches may repeat a pair
        F.count_if(F.col("counted") == f"{c}_key").alias(f"n_{c}")
        for c in ("importer", "exporter", "commodity", "route")])
    mean_risk = F.try_divide(F.col("sum_risk").cast("double"), F.col("n_risk").cast("double"))
    value = F.col("sum_value").cast("decimal(25,2)")

    def groups(summary: str) -> DataFrame:
        return merged.filter(F.col("summary") == summary).drop("summary")

    def keyed(summary: str, dimension: DataFrame, key: str) -> DataFrame:
        own = groups(summary).join(numbers.filter(F.col("summary") == summary).drop("summary"), "grain", "left").fillna(
            0, [f"n_{c}" for c in ("importer", "exporter", "commodity", "route")])
        return own.withColumnRenamed("grain", key).join(dimension, key).withColumns({
            "total_declarations": F.col("n"), "total_declared_value": value, "avg_risk_score": mean_risk,
            "flagged_count": F.col("flagged"), "distinct_importers": F.col("n_importer"), "distinct_exporters": F.col("n_exporter"),
            "distinct_commodities": F.col("n_commodity"), "distinct_routes": F.col("n_route"),
            "total_weight_kg": F.col("sum_weight").cast("decimal(22,3)")})

    none = wh.fact(INPUTS).limit(0)  # the batch summaries' columns, in order
    year, month = F.floor(F.col("grain") / 100).cast("smallint"), (F.col("grain") % 100).cast("smallint")
    return {
        "daily_trade_summary": summaries.finish_daily(
            groups("daily_trade_summary").withColumn("date_key", F.col("grain").cast("int")), wh.calendar),
        "monthly_risk_trends": groups("monthly_risk_trends").select(
            year.alias("year"), month.alias("month"), month_name(F.make_date(year, month, F.lit(1))).alias("month_name"),
            F.col("level").alias("risk_level"), F.col("n").alias("declaration_count"), value.alias("total_value"),
            mean_risk.alias("avg_risk_score"), F.col("max_risk").alias("max_risk_score"), F.col("flagged").alias("flagged_count")),
        "importer_risk_profile": keyed("importer_risk_profile", wh.importers.withColumnRenamed(
            "country_code", "importer_country"), "importer_key").withColumns({
                "max_risk_score": F.col("max_risk"), "flagged_pct": M.ratio_percent(F.col("flagged"), F.col("n"), 2, "decimal(5,2)"),
            }).select(*summaries.importer_risk_profile(none, wh.importers).columns),
        "commodity_concentration": keyed("commodity_concentration", wh.commodities.withColumnRenamed(
            "description", "commodity_description"), "commodity_key").withColumn("avg_unit_value", F.try_divide(
                F.col("sum_unit"), F.col("n_unit").cast("decimal(20,0)")).cast("double"),
            ).select(*summaries.commodity_concentration(none, wh.commodities).columns),
        "route_analysis": keyed("route_analysis", wh.routes, "route_key").withColumn(
            "total_duty_collected", F.col("sum_duty").cast("decimal(22,2)"),
            ).select(*summaries.route_analysis(none, wh.routes).columns),
    }


def store_summaries(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Store the summaries as the state now has them, and list their groups in one table."""
    wh, parts = Warehouse(spark, data_dir), []
    for name, df in summaries_from_state(spark, f"{root}/out", wh).items():
        if not write_snapshot(spark, df, f"{root}/{name}", SUMMARY_GRAINS[name])[0]:
            raise ValueError(f"{name} repeats its grain")
        grain, count, value, level = {
            "daily_trade_summary": (F.col("full_date").cast("string"), "total_declarations", "total_declared_value", None),
            "monthly_risk_trends": (F.format_string("%04d-%02d", "year", "month"), "declaration_count", "total_value", F.col("risk_level")),
        }.get(name, (F.col(SUMMARY_GRAINS[name][0]).cast("string"), "total_declarations", "total_declared_value", None))
        parts.append(read_snapshot(spark, f"{root}/{name}").select(
            F.lit(name).alias("summary"), grain.alias("grain"),
            (F.lit(None).cast("string") if level is None else level).alias("risk_level"),
            F.col(count).alias("total_declarations"), F.col(value).cast("decimal(25,2)").alias("total_declared_value"),
            "avg_risk_score", "flagged_count"))
    return reduce(DataFrame.unionByName, parts)


def stream_trade_summaries(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Read the declarations that have arrived since the last call and store all five summaries."""
    out, checkpoint = _dirs(spark, "stream-summaries", state_dir)
    maintain_summaries(table_stream(spark, data_dir, "declarations"), out, checkpoint)
    return store_summaries(spark, data_dir, out.removesuffix("/out"))
