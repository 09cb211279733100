"""Declarative specs of the warehouse tables.

Each warehouse table is a list of :class:`Column` in declared order with its
Spark type, text length limit, whether it is required, and the default an
absent column takes on load.  The loaders, the constraint checks and the dry
run all read these specs, so the rules live in one place.

The stored tables keep their own names (``declarations``, ``importers`` ...);
``STORED_NAME`` maps warehouse names to them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

NOW = "now"  # marker default: the load timestamp


@dataclass(frozen=True)
class Column:
    name: str
    dtype: str
    length: int | None = None
    required: bool = False
    default: object = None
    generated: bool = False  # surrogate key assigned on load


@dataclass(frozen=True)
class Table:
    name: str
    stored_name: str
    columns: tuple[Column, ...]
    key: str
    natural_key: tuple[str, ...] = field(default=())
    other_keys: tuple[tuple[str, ...], ...] = ()  # further keys, each unique by itself

    @property
    def unique_keys(self) -> tuple[tuple[str, ...], ...]:
        return (self.natural_key, *self.other_keys)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


def _audit(updated: bool = True) -> tuple[Column, ...]:
    cols = [Column("created_at", "timestamp_ntz", required=True, default=NOW)]
    if updated:
        cols.append(Column("updated_at", "timestamp_ntz", required=True, default=NOW))
    return tuple(cols)


FACT = Table(
    "fact_declarations",
    "declarations",
    (
        Column("declaration_id", "bigint", required=True, generated=True),
        Column("declaration_no", "string", 30, required=True),
        Column("date_key", "int", required=True),
        Column("importer_key", "bigint", required=True),
        Column("exporter_key", "bigint", required=True),
        Column("commodity_key", "bigint", required=True),
        Column("route_key", "bigint", required=True),
        Column("customs_post_key", "bigint", required=True),
        Column("declared_value", "decimal(15,2)", required=True),
        Column("statistical_value", "decimal(15,2)"),
        Column("weight_kg", "decimal(12,3)", required=True),
        Column("quantity", "decimal(12,3)"),
        Column("duty_amount", "decimal(12,2)", required=True, default=0),
        Column("tax_amount", "decimal(12,2)", required=True, default=0),
        Column("risk_score", "decimal(5,2)", required=True, default=0),
        Column("risk_level", "string", 10, required=True, default="LOW"),
        Column("is_flagged", "boolean", required=True, default=False),
        Column("inspection_result", "string", 20),
        Column("declaration_type", "string", 10, required=True, default="IMPORT"),
        Column("currency_code", "string", 3, required=True, default="USD"),
    )
    + _audit(),
    key="declaration_id",
    natural_key=("declaration_no",),
)

IMPORTER = Table(
    "dim_importer",
    "importers",
    (
        Column("importer_key", "bigint", required=True, generated=True),
        Column("importer_id", "string", 20, required=True),
        Column("importer_name", "string", 200, required=True),
        Column("tax_id", "string", 30),
        Column("country_code", "string", 2, required=True),
        Column("country_name", "string", 100, required=True),
        Column("city", "string", 100),
        Column("registration_date", "date"),
        Column("importer_type", "string", 50, default="STANDARD"),
        Column("is_active", "boolean", required=True, default=True),
    )
    + _audit(),
    key="importer_key",
    natural_key=("importer_id",),
)

EXPORTER = Table(
    "dim_exporter",
    "exporters",
    (
        Column("exporter_key", "bigint", required=True, generated=True),
        Column("exporter_id", "string", 20, required=True),
        Column("exporter_name", "string", 200, required=True),
        Column("country_code", "string", 2, required=True),
        Column("country_name", "string", 100, required=True),
        Column("city", "string", 100),
        Column("exporter_type", "string", 50, default="STANDARD"),
        Column("is_active", "boolean", required=True, default=True),
    )
    + _audit(),
    key="exporter_key",
    natural_key=("exporter_id",),
)

COMMODITY = Table(
    "dim_commodity",
    "commodities",
    (
        Column("commodity_key", "bigint", required=True, generated=True),
        Column("hs_code", "string", 10, required=True),
        Column("hs_chapter", "string", 2, required=True),
        Column("hs_heading", "string", 4, required=True),
        Column("hs_subheading", "string", 6, required=True),
        Column("description", "string", 500, required=True),
        Column("chapter_desc", "string", 200),
        Column("heading_desc", "string", 200),
        Column("unit_of_measure", "string", 20, default="KG"),
        Column("duty_rate", "decimal(5,2)", default=0),
        Column("is_restricted", "boolean", required=True, default=False),
        Column("is_prohibited", "boolean", required=True, default=False),
    )
    + _audit(),
    key="commodity_key",
    natural_key=("hs_code",),
)

ROUTE = Table(
    "dim_route",
    "routes",
    (
        Column("route_key", "bigint", required=True, generated=True),
        Column("origin_country_code", "string", 2, required=True),
        Column("origin_country_name", "string", 100, required=True),
        Column("origin_port", "string", 100),
        Column("dest_country_code", "string", 2, required=True),
        Column("dest_country_name", "string", 100, required=True),
        Column("dest_port", "string", 100),
        Column("transport_mode", "string", 20, required=True),
        Column("route_description", "string", 300),
        Column("distance_km", "int"),
        Column("avg_transit_days", "smallint"),
    )
    + _audit(updated=False),
    key="route_key",
    natural_key=(
        "origin_country_code",
        "origin_port",
        "dest_country_code",
        "dest_port",
        "transport_mode",
    ),
)

CUSTOMS_POST = Table(
    "dim_customs_post",
    "customs_posts",
    (
        Column("customs_post_key", "bigint", required=True, generated=True),
        Column("post_code", "string", 10, required=True),
        Column("post_name", "string", 150, required=True),
        Column("region", "string", 100),
        Column("post_type", "string", 50, required=True, default="BORDER"),
        Column("country_code", "string", 2, required=True),
        Column("is_active", "boolean", required=True, default=True),
    )
    + _audit(updated=False),
    key="customs_post_key",
    natural_key=("post_code",),
)

CALENDAR = Table(
    "dim_date",
    "calendar",
    (
        Column("date_key", "int", required=True),
        Column("full_date", "date", required=True),
        Column("year", "smallint", required=True),
        Column("quarter", "smallint", required=True),
        Column("month", "smallint", required=True),
        Column("month_name", "string", 9, required=True),
        Column("week", "smallint", required=True),
        Column("day_of_month", "smallint", required=True),
        Column("day_of_week", "smallint", required=True),
        Column("day_name", "string", 9, required=True),
        Column("is_weekend", "boolean", required=True, default=False),
        Column("is_holiday", "boolean", required=True, default=False),
        Column("fiscal_year", "smallint", required=True),
        Column("fiscal_quarter", "smallint", required=True),
    ),
    key="date_key",
    natural_key=("date_key",),
    other_keys=(("full_date",),),
)

TABLES: dict[str, Table] = {
    t.name: t for t in (FACT, IMPORTER, EXPORTER, COMMODITY, ROUTE, CUSTOMS_POST, CALENDAR)
}
DIMENSIONS = (IMPORTER, EXPORTER, COMMODITY, ROUTE, CUSTOMS_POST)
STORED_NAME = {t.name: t.stored_name for t in TABLES.values()}

# The allowed risk levels, in severity order.
RISK_LEVELS = ("LOW", "MEDIUM", "HIGH", "CRITICAL")

# Calendar range of the warehouse's date dimension.
CALENDAR_START = "2022-01-01"
CALENDAR_END = "2024-12-31"

# Fact foreign keys and the dimension each references.
FACT_REFERENCES = (
    ("date_key", "dim_date", "date_key"),
    ("importer_key", "dim_importer", "importer_key"),
    ("exporter_key", "dim_exporter", "exporter_key"),
    ("commodity_key", "dim_commodity", "commodity_key"),
    ("route_key", "dim_route", "route_key"),
    ("customs_post_key", "dim_customs_post", "customs_post_key"),
)
