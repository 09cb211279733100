"""Named reports, user SQL, and CSV export.

A report is a summary in a fixed order.  Export writes one CSV file of exactly the
given name.  A single task writes it, one range of the sort after the other, so it
never holds the whole report.  Padding and leading or trailing spaces are written as
they are.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import storage

REPORT_NAMES = (
    "daily_trade",
    "monthly_risk",
    "top_risk_importers",
    "commodity_concentration",
    "route_analysis",
)


def report_daily_trade(daily: DataFrame) -> DataFrame:
    return daily.orderBy(F.col("full_date").desc())


def report_monthly_risk(monthly: DataFrame) -> DataFrame:
    return monthly.orderBy("year", "month", F.col("risk_level").asc_nulls_last())


def report_top_risk_importers(profile: DataFrame, limit: int = 50) -> DataFrame:
    """The ``limit`` importers with the highest mean risk (NULL highest), key breaking ties."""
    return profile.orderBy(F.col("avg_risk_score").desc_nulls_first(), "importer_key").limit(limit)


def report_commodity_concentration(conc: DataFrame) -> DataFrame:
    return conc.orderBy(F.col("total_declared_value").desc_nulls_first(), "commodity_key")


def report_route_analysis(routes: DataFrame) -> DataFrame:
    return routes.orderBy(F.col("total_declared_value").desc_nulls_first(), "route_key")


def default_report_path(name: str, now: dt.datetime | None = None, folder: str = "reports") -> str:
    stamp = (now or dt.datetime.now()).strftime("%Y%m%d_%H%M%S")
    return f"{folder.rstrip('/')}/{name}_{stamp}.csv"


def export_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as one CSV file with a header (also when empty), keeping order and all spaces.

    The file appears under its name only once it is complete.
    """
    parts = f"{path}.parts-{uuid.uuid4().hex[:12]}"
    (
        df.coalesce(1)
        .write.mode("errorifexists")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .csv(parts)
    )
    storage.promote_single_file(df.sparkSession, parts, path)
    return path


def read_report(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read an exported report back with its schema (for checks and round trips)."""
    return (
        spark.read.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .option("multiLine", True)
        .schema(schema)
        .csv(path)
    )


def written_columns(spark: SparkSession, report: str, path: str) -> DataFrame:
    """What a report's file holds, per column: records, empty fields and fields that end in a space."""
    text = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    counts = text.agg(F.count(F.lit(1)).alias("records"), *[
        F.struct(F.count_if(F.coalesce(F.col(f"`{c}`"), F.lit("")) == "").alias("empty"),
                 F.count_if(F.col(f"`{c}`").endswith(" ")).alias("padded")).alias(f"c{i}") for i, c in enumerate(text.columns)])
    columns = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"), F.col(f"c{i}").alias("n"))
                        for i, c in enumerate(text.columns)])
    return counts.select("records", F.explode(columns).alias("c")).select(
        F.lit(report).alias("report"), F.lit(path.rsplit("/", 1)[-1]).alias("file_name"), "c.position", "c.column_name",
        F.col("records").alias("record_count"), F.col("c.n.empty").alias("empty_count"), F.col("c.n.padded").alias("padded_count"))


def run_sql(spark: SparkSession, views: dict[str, DataFrame], sql: str | None, report: str | None = None,
            reports: dict[str, DataFrame] | None = None) -> DataFrame:
    """User SQL over the registered tables, summaries and marts.

    SQL text wins over a named report; giving neither is an error.
    """
    if sql:
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return spark.sql(sql)
    if report:
        if not reports or report not in reports:
            raise ValueError(f"unknown report: {report}")
        return reports[report]
    raise ValueError("give SQL text or a report name")
