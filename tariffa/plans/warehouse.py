"""Binding the stored tables to warehouse names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from .. import storage
from ..schemas import CALENDAR_END, CALENDAR_START
from ..sources.calendar import build_calendar
from ..sources.tables import read_table, unique_declarations
from ..operators.loading import store_rows
from ..operators.staging import STAGING_INPUTS, stg_declarations

CHANGES_SETTING = "tariffa.changes.dir"


class Warehouse:
    """Lazy access to one folder of stored tables under warehouse names.

    ``fact(columns)`` returns declarations with each id once, reading only the
    named columns; dimensions are read as stored.  Nothing is read until a
    DataFrame is acted on.  ``overrides`` replaces stored tables (for example
    by a table just loaded); ``unique_fact`` declares that the overriding fact
    already holds each declaration once, which skips the dedup shuffle.

    ``changes_dir`` is the folder where loads keep what they append or replace; tables
    are read with those changes.  It defaults to the session setting
    ``tariffa.changes.dir``, so that all jobs of a session see the same tables.
    """

    def __init__(self, spark: SparkSession, data_dir: str,
                 calendar_start=CALENDAR_START, calendar_end=CALENDAR_END,
                 overrides: dict[str, DataFrame] | None = None, unique_fact: bool = False,
                 changes_dir: str | None = None):
        self.changes_dir = changes_dir or spark.conf.get(CHANGES_SETTING, None)
        self.unique_fact = unique_fact
        self.spark = spark
        self.data_dir = data_dir
        self.calendar_start = calendar_start
        self.calendar_end = calendar_end
        self.overrides = dict(overrides or {})

    def with_tables(self, **tables: DataFrame) -> "Warehouse":
        """The same warehouse with some stored tables replaced (e.g. after a load)."""
        return Warehouse(self.spark, self.data_dir, self.calendar_start, self.calendar_end,
                         {**self.overrides, **tables}, self.unique_fact, self.changes_dir)

    def with_stored_fact(self) -> "Warehouse":
        """The same warehouse with each declaration stored once, for jobs that read the fact many times.

        Every read then takes only its columns, and none has to drop copies again.
        """
        wh = self.with_tables(declarations=store_rows(self.fact()))
        wh.unique_fact = True
        return wh

    def fact(self, columns: Sequence[str] | None = None, where=None) -> DataFrame:
        df = self.table("declarations")
        if where is not None:  # copies are identical rows, so filtering first is the same
            df = df.filter(where)
        if columns:
            df = df.select(*dict.fromkeys(["declaration_id", *columns]))
        return df if self.unique_fact else unique_declarations(df)

    def staged(self, columns: Sequence[str] | None = None, where=None) -> DataFrame:
        """Staged declarations; ``where`` may only use columns staging keeps as is.

        Only ``columns`` and what they are derived from are read.
        """
        if not columns:
            return stg_declarations(self.fact(where=where))
        inputs = [c for name in columns for c in STAGING_INPUTS.get(name, ())]
        source = dict.fromkeys(["declaration_id", *inputs, *columns])
        return stg_declarations(self.fact(list(source), where)).select(*columns)

    def table(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        if name in self.overrides:
            df = self.overrides[name]
            return df.select(*columns) if columns else df
        if self.changes_dir:
            df = storage.with_changes(self.spark, self.changes_dir, name, read_table(self.spark, self.data_dir, name))
            return df.select(*columns) if columns else df
        return read_table(self.spark, self.data_dir, name, columns)

    @property
    def importers(self) -> DataFrame:
        return self.table("importers")

    @property
    def exporters(self) -> DataFrame:
        return self.table("exporters")

    @property
    def commodities(self) -> DataFrame:
        return self.table("commodities")

    @property
    def routes(self) -> DataFrame:
        return self.table("routes")

    @property
    def customs_posts(self) -> DataFrame:
        return self.table("customs_posts")

    def on_calendar(self):
        """Predicate keeping fact rows on a calendar day (pushed to the scan by range)."""
        from pyspark.sql import functions as F

        from ..sources.calendar import on_calendar

        return on_calendar(F.col("date_key"), self.calendar_start, self.calendar_end)

    @property
    def calendar(self) -> DataFrame:
        """The generated days and those that calendar loads have added."""
        days = build_calendar(self.spark, self.calendar_start, self.calendar_end)
        return storage.with_changes(self.spark, self.changes_dir, "calendar", days) if self.changes_dir else days

    def tables(self, fact_columns: Sequence[str] | None = None) -> dict[str, DataFrame]:
        """All seven star tables under their warehouse names."""
        return {
            "fact_declarations": self.fact(fact_columns),
            "dim_importer": self.importers,
            "dim_exporter": self.exporters,
            "dim_commodity": self.commodities,
            "dim_route": self.routes,
            "dim_customs_post": self.customs_posts,
            "dim_date": self.calendar,
        }
