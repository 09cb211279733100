"""Reading the stored warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read one stored table; only ``columns`` reach the scan when given."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def unique_declarations(df: DataFrame) -> DataFrame:
    """Keep each declaration once.

    Deliveries of one declaration repeat the whole row, so distinct rows are distinct
    declarations as long as ``declaration_id`` is among the columns.  Copies combine
    map-side in a hash aggregate, and later filters still reach the scan; columns must
    be chosen before, as ``distinct`` needs all it is given.
    """
    return df.distinct()


def read_declarations(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] | None = None,
    where: Column | None = None,
) -> DataFrame:
    """The fact with each declaration once.

    ``where`` is applied before deduplication: copies are identical rows, so
    filtering first is equivalent and lets the predicate reach the parquet scan.
    """
    df = spark.read.parquet(table_path(data_dir, "declarations"))
    if where is not None:
        df = df.filter(where)
    if columns:
        cols = list(columns)
        if "declaration_id" not in cols:
            cols = ["declaration_id"] + cols
        df = df.select(*cols)
    return unique_declarations(df)
