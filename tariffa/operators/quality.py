"""Data-quality checks over the raw warehouse and tests over staging and marts.

Checks return ``(category, name, passed, detail)`` rows; mart tests return
``(test_name, failures, passed)``.  Each table is scanned once per check family:
NULL counts are one conditional aggregate per table, and reference checks
first compress the fact to one row per distinct key value (a hot key becomes
one row with its count) before the anti-join against the parents.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import FACT_REFERENCES, RISK_LEVELS

CHECK_COLUMNS = ("category", "name", "passed", "detail")
TEST_COLUMNS = ("test_name", "failures", "passed")

COMPLETENESS = (
    ("fact_declarations", (
        "declaration_no", "date_key", "importer_key", "exporter_key", "commodity_key",
        "route_key", "declared_value", "weight_kg", "risk_score", "risk_level",
    )),
    ("dim_importer", ("importer_id", "importer_name")),
    ("dim_exporter", ("exporter_id", "exporter_name")),
    ("dim_commodity", ("hs_code", "description")),
    ("dim_date", ("full_date",)),
)

UNIQUENESS = (
    ("fact_declarations", "declaration_no"),
    ("dim_importer", "importer_id"),
    ("dim_exporter", "exporter_id"),
    ("dim_commodity", "hs_code"),
    ("dim_customs_post", "post_code"),
    ("dim_date", "date_key"),
)

RANGE_CHECKS = (
    "fact_declarations.risk_score IN [0,100]",
    "fact_declarations.declared_value >= 0",
    "fact_declarations.weight_kg >= 0",
    "fact_declarations.risk_level valid enum",
)

CATEGORIES = ("completeness", "uniqueness", "referential", "range")

# What each category reads of the fact.
FACT_COLUMNS = {
    "completeness": dict(COMPLETENESS)["fact_declarations"],
    "uniqueness": tuple(col for table, col in UNIQUENESS if table == "fact_declarations"),
    "referential": tuple(col for col, _, _ in FACT_REFERENCES),
    "range": ("risk_score", "declared_value", "weight_kg", "risk_level"),
}


def _union(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), list(frames))


def _check_rows(category: str, counts: DataFrame, suffix: str) -> DataFrame:
    """Turn ``(order, name, n)`` rows into check rows."""
    n = F.col("n")
    return counts.select(
        "order",
        F.lit(category).alias("category"),
        "name",
        (n == 0).alias("passed"),
        F.when(n == 0, F.lit("OK")).otherwise(F.concat(n.cast("string"), F.lit(suffix))).alias("detail"),
    )


def _finish(rows: DataFrame) -> DataFrame:
    return rows.orderBy("order").select(*CHECK_COLUMNS)


def null_counts(df: DataFrame, columns: Sequence[str], label: str, start: int = 0) -> DataFrame:
    """``(order, name, n)`` per column: its NULL count, from one aggregate."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(start + i).alias("order"), F.lit(f"{label}.{c}").alias("name"), F.col(c).alias("n"))
                for i, c in enumerate(columns)
            ]
        )
    )
    return agg.select(stacked.alias("s")).select("s.*")


def dq_completeness(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL counts in the seventeen required columns; ``tables`` maps warehouse names."""
    parts, order = [], 0
    for table, cols in COMPLETENESS:
        parts.append(null_counts(tables[table], cols, table, order))
        order += len(cols)
    return _finish(_check_rows("completeness", _union(parts), " NULL(s)"))


def duplicate_groups(df: DataFrame, column: str) -> DataFrame:
    """Each value of ``column`` held by more than one row (NULL is one value)."""
    return (
        df.groupBy(F.col(column).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def dq_uniqueness(tables: dict[str, DataFrame]) -> DataFrame:
    """Number of duplicated values of six business keys."""
    parts = []
    for i, (table, col) in enumerate(UNIQUENESS):
        counts = duplicate_groups(tables[table].select(col), col).agg(F.count(F.lit(1)).alias("n"))
        parts.append(counts.select(F.lit(i).alias("order"), F.lit(f"{table}.{col}").alias("name"), "n"))
    return _finish(_check_rows("uniqueness", _union(parts), " duplicate group(s)"))


def duplicate_business_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Every repeated business-key value with its row count."""
    parts = []
    for table, col in UNIQUENESS:
        if table == "dim_date":
            continue
        dups = duplicate_groups(tables[table].select(col), col)
        parts.append(
            dups.select(
                F.lit(table).alias("table_name"),
                F.lit(col).alias("column_name"),
                F.col("key_value").cast("string").alias("key_value"),
                "row_count",
            )
        )
    return _union(parts).orderBy("table_name", "column_name", F.col("key_value").asc_nulls_first())


def _key_columns(fact: DataFrame) -> Column:
    """The six references of a fact row as ``(column_name, key_value)`` structs."""
    return F.array(
        *[
            F.struct(F.lit(col).alias("column_name"), F.col(col).cast("bigint").alias("key_value"))
            for col, _, _ in FACT_REFERENCES
        ]
    )


def _parent_keys(tables: dict[str, DataFrame]) -> DataFrame:
    return _union(
        tables[parent].select(
            F.lit(col).alias("column_name"), F.col(pkey).cast("bigint").alias("key_value")
        ).distinct()
        for col, parent, pkey in FACT_REFERENCES
    )


def orphan_key_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(column_name, key_value, n)`` for each reference value with no parent (NULL included).

    The fact is compressed to one row per distinct (column, key) before the
    anti-join, so the join only ever sees distinct key values.
    """
    fact = tables["fact_declarations"]
    compressed = (
        fact.select(F.explode(_key_columns(fact)).alias("k"))
        .select("k.*")
        .groupBy("column_name", "key_value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return compressed.join(_parent_keys(tables), ["column_name", "key_value"], "left_anti")


def dq_referential(tables: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose reference is NULL or finds no parent, per foreign key."""
    orphans = orphan_key_counts(tables).groupBy("column_name").agg(F.sum("n").alias("n"))
    names = tables["fact_declarations"].sparkSession.createDataFrame(
        [(i, col, f"fact_declarations.{col} -> {parent}.{pkey}") for i, (col, parent, pkey) in enumerate(FACT_REFERENCES)],
        "order int, column_name string, name string",
    )
    counts = names.join(orphans, "column_name", "left").select(
        "order", "name", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )
    return _finish(_check_rows("referential", counts, " orphan(s)"))


def orphan_declarations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (declaration_id, column) whose reference is NULL or has no parent."""
    fact = tables["fact_declarations"]
    bad = orphan_key_counts(tables).select("column_name", "key_value")
    refs = fact.select("declaration_id", F.explode(_key_columns(fact)).alias("k")).select(
        "declaration_id", "k.*"
    )
    # A missing reference is an orphan by itself; joined, all of them would meet under one key.
    missing = refs.filter(F.col("key_value").isNull())
    return missing.unionByName(refs.join(bad, ["column_name", "key_value"], "left_semi")).select(
        "declaration_id", "column_name", "key_value")


def range_violations() -> list[Column]:
    risk, level = F.col("risk_score"), F.col("risk_level")
    return [
        F.count_if((risk < 0) | (risk > 100)),
        F.count_if(F.col("declared_value") < 0),
        F.count_if(F.col("weight_kg") < 0),
        F.count_if(~level.isin(list(RISK_LEVELS))),
    ]


def dq_range(fact: DataFrame) -> DataFrame:
    """Four range rules on the raw fact, from one aggregate; NULLs pass."""
    agg = fact.agg(*[c.alias(f"c{i}") for i, c in enumerate(range_violations())])
    suffixes = (" out-of-range", " negative", " negative", " invalid")
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i).alias("order"), F.lit(name).alias("name"),
                    F.col(f"c{i}").alias("n"), F.lit(sfx).alias("sfx"),
                )
                for i, (name, sfx) in enumerate(zip(RANGE_CHECKS, suffixes))
            ]
        )
    )
    rows = agg.select(stacked.alias("s")).select("s.*")
    n = F.col("n")
    return rows.select(
        "order", F.lit("range").alias("category"), "name", (n == 0).alias("passed"),
        F.when(n == 0, F.lit("OK")).otherwise(F.concat(n.cast("string"), F.col("sfx"))).alias("detail"),
    ).orderBy("order").select(*CHECK_COLUMNS)


def dq_report(tables: dict[str, DataFrame], categories: Sequence[str] | None = None) -> DataFrame:
    """The rows of the chosen check categories (all four by default, 33 rows)."""
    chosen = list(categories) if categories else list(CATEGORIES)
    unknown = set(chosen) - set(CATEGORIES)
    if unknown:
        raise ValueError(f"unknown check categories: {sorted(unknown)}")
    runners = {
        "completeness": lambda: dq_completeness(tables),
        "uniqueness": lambda: dq_uniqueness(tables),
        "referential": lambda: dq_referential(tables),
        "range": lambda: dq_range(tables["fact_declarations"]),
    }
    return _union(runners[c]() for c in CATEGORIES if c in chosen)


def print_check_report(rows: list, verbose: bool = False, out=print) -> bool:
    """Print failing checks (all checks when verbose) and totals; True when all pass."""
    failed = [r for r in rows if not r["passed"]]
    shown = rows if verbose else failed
    for r in shown:
        mark = "PASS" if r["passed"] else "FAIL"
        out(f"[{mark}] {r['category']:<13} {r['name']}: {r['detail']}")
    out(f"total={len(rows)} passed={len(rows) - len(failed)} failed={len(failed)}")
    return not failed


# ---------------------------------------------------------------------------
# Declared tests over staging and marts
# ---------------------------------------------------------------------------

NOT_NULL_TESTS = (
    ("stg_declarations", (
        "declaration_id", "declaration_no", "date_key", "importer_key", "exporter_key",
        "commodity_key", "route_key", "declared_value", "weight_kg", "risk_score",
        "risk_level", "is_flagged", "currency_code",
    )),
    ("fct_daily_trade", ("date_key", "total_declarations")),
    ("fct_risk_summary", ("importer_key", "year", "month")),
    ("dim_commodity_enriched", ("commodity_key", "hs_code", "commodity_sector")),
)

UNIQUE_TESTS = (
    ("stg_declarations", "declaration_id"),
    ("stg_declarations", "declaration_no"),
    ("fct_daily_trade", "date_key"),
    ("dim_commodity_enriched", "commodity_key"),
    ("dim_commodity_enriched", "hs_code"),
)

POSITIVE_COLUMNS = ("declaration_id", "declaration_no", "declared_value", "weight_kg", "duty_amount")
RISK_COLUMNS = ("declaration_id", "declaration_no", "risk_score", "risk_level")
RELATIONSHIP_COLUMNS = ("date_key", "importer_key")


def tested_columns(model: str) -> tuple[str, ...]:
    """The columns of a model that its null and uniqueness tests read."""
    unique = [col for tested, col in UNIQUE_TESTS if tested == model]
    return tuple(dict.fromkeys([*dict(NOT_NULL_TESTS)[model], *unique]))


def _test_rows(rows: DataFrame) -> DataFrame:
    return rows.select(
        "order", "test_name", F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


def mart_not_null_tests(models: dict[str, DataFrame]) -> DataFrame:
    parts, order = [], 0
    for model, cols in NOT_NULL_TESTS:
        counts = null_counts(models[model], cols, model, order)
        parts.append(
            counts.select(
                "order",
                F.concat(F.lit("not_null_"), F.regexp_replace("name", r"\.", "_")).alias("test_name"),
                F.col("n").alias("failures"),
            )
        )
        order += len(cols)
    return _test_rows(_union(parts)).orderBy("order").select(*TEST_COLUMNS)


def mart_unique_tests(models: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for i, (model, col) in enumerate(UNIQUE_TESTS):
        dups = duplicate_groups(models[model].select(col).filter(F.col(col).isNotNull()), col)
        parts.append(
            dups.agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit(i).alias("order"), F.lit(f"unique_{model}_{col}").alias("test_name"), "failures"
            )
        )
    return _test_rows(_union(parts)).orderBy("order").select(*TEST_COLUMNS)


def missing_parent_count(child: DataFrame, col: str, parent: DataFrame, pcol: str) -> DataFrame:
    """Rows of ``child`` whose non-NULL ``col`` matches no ``parent.pcol``, as one count."""
    compressed = (
        child.filter(F.col(col).isNotNull())
        .groupBy(F.col(col).cast("bigint").alias("k"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    parents = parent.select(F.col(pcol).cast("bigint").alias("k")).distinct()
    return compressed.join(parents, "k", "left_anti").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("failures")
    )


def mart_relationship_tests(stg: DataFrame, calendar: DataFrame, importers: DataFrame) -> DataFrame:
    date_fail = missing_parent_count(stg, "date_key", calendar, "date_key")
    imp_fail = missing_parent_count(stg, "importer_key", importers, "importer_key")
    rows = date_fail.select(
        F.lit(0).alias("order"), F.lit("relationships_stg_declarations_date_key").alias("test_name"), "failures"
    ).unionByName(
        imp_fail.select(
            F.lit(1).alias("order"), F.lit("relationships_stg_declarations_importer_key").alias("test_name"), "failures"
        )
    )
    return _test_rows(rows).orderBy("order").select(*TEST_COLUMNS)


def mart_accepted_values_test(stg: DataFrame) -> DataFrame:
    """Staged risk levels outside the enumeration, with their row counts."""
    level = F.col("risk_level")
    return (
        stg.filter(level.isNotNull() & ~level.isin(list(RISK_LEVELS)))
        .groupBy("risk_level")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy("risk_level")
    )


def assert_positive_values(stg: DataFrame) -> DataFrame:
    """Rows with a negative declared value, weight or duty; zero passes."""
    cond = (F.col("declared_value") < 0) | (F.col("weight_kg") < 0) | (F.col("duty_amount") < 0)
    return stg.filter(cond).select(*POSITIVE_COLUMNS)


def assert_valid_risk_scores(stg: DataFrame) -> DataFrame:
    """Rows with a score outside 0-100 or a non-NULL unknown risk level."""
    risk, level = F.col("risk_score"), F.col("risk_level")
    cond = (risk < 0) | (risk > 100) | (level.isNotNull() & ~level.isin(list(RISK_LEVELS)))
    return stg.filter(cond).select(*RISK_COLUMNS)


def mart_test_suite(models: dict[str, DataFrame], calendar: DataFrame, importers: DataFrame) -> DataFrame:
    """All thirty-one declared tests."""
    stg = models["stg_declarations"]

    def counted(order: int, name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(order).alias("order"), F.lit(name).alias("test_name"), "failures"
        )

    singles = _union([
        counted(0, "accepted_values_stg_declarations_risk_level", mart_accepted_values_test(stg)),
        counted(1, "assert_positive_values", assert_positive_values(stg)),
        counted(2, "assert_valid_risk_scores", assert_valid_risk_scores(stg)),
    ])
    parts = [
        mart_not_null_tests(models).withColumn("g", F.lit(0)),
        mart_unique_tests(models).withColumn("g", F.lit(1)),
        mart_relationship_tests(stg, calendar, importers).withColumn("g", F.lit(2)),
        _test_rows(singles).select(*TEST_COLUMNS, F.lit(3).alias("g")),
    ]
    return _union(parts).orderBy("g").select(*TEST_COLUMNS)


# --- reference SQL (DuckDB, over the stored tables) -------------------------------

_SQL_TABLE = {
    "fact_declarations": "(SELECT DISTINCT * FROM declarations)",
    "dim_importer": "importers",
    "dim_exporter": "exporters",
    "dim_commodity": "commodities",
    "dim_route": "routes",
    "dim_customs_post": "customs_posts",
    "dim_date": (
        "(SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date "
        "FROM range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d))"
    ),
}


def _sql_check(category: str, order: int, name: str, count_sql: str, suffix: str) -> str:
    return (
        f"SELECT {order} AS ord, '{category}' AS category, '{name}' AS name, n = 0 AS passed, "
        f"CASE WHEN n = 0 THEN 'OK' ELSE CAST(n AS VARCHAR) || '{suffix}' END AS detail "
        f"FROM ({count_sql}) c"
    )


def _sql_checks(parts: list[str]) -> str:
    return (
        "SELECT category, name, passed, detail FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) ORDER BY ord"
    )


def _completeness_parts(start: int = 0) -> list[str]:
    parts, i = [], start
    for table, cols in COMPLETENESS:
        for c in cols:
            count = f"SELECT COUNT(*) FILTER (WHERE {c} IS NULL) AS n FROM {_SQL_TABLE[table]}"
            parts.append(_sql_check("completeness", i, f"{table}.{c}", count, " NULL(s)"))
            i += 1
    return parts


def _uniqueness_parts(start: int = 0) -> list[str]:
    parts = []
    for i, (table, col) in enumerate(UNIQUENESS):
        count = f"SELECT COUNT(*) AS n FROM (SELECT {col} FROM {_SQL_TABLE[table]} GROUP BY {col} HAVING COUNT(*) > 1)"
        parts.append(_sql_check("uniqueness", start + i, f"{table}.{col}", count, " duplicate group(s)"))
    return parts


def _orphan_condition(col: str, parent: str, pkey: str) -> str:
    return (
        f"f.{col} IS NULL OR NOT EXISTS (SELECT 1 FROM {_SQL_TABLE[parent]} p WHERE p.{pkey} = f.{col})"
    )


def _referential_parts(start: int = 0) -> list[str]:
    parts = []
    for i, (col, parent, pkey) in enumerate(FACT_REFERENCES):
        count = f"SELECT COUNT(*) AS n FROM {_SQL_TABLE['fact_declarations']} f WHERE {_orphan_condition(col, parent, pkey)}"
        parts.append(_sql_check("referential", start + i, f"fact_declarations.{col} -> {parent}.{pkey}", count, " orphan(s)"))
    return parts


_LEVELS_SQL = ", ".join(f"'{v}'" for v in RISK_LEVELS)
_RANGE_COUNTS = (
    "COUNT(*) FILTER (WHERE risk_score < 0 OR risk_score > 100)",
    "COUNT(*) FILTER (WHERE declared_value < 0)",
    "COUNT(*) FILTER (WHERE weight_kg < 0)",
    f"COUNT(*) FILTER (WHERE risk_level NOT IN ({_LEVELS_SQL}))",
)


def _range_parts(start: int = 0) -> list[str]:
    suffixes = (" out-of-range", " negative", " negative", " invalid")
    return [
        _sql_check("range", start + i, name, f"SELECT {expr} AS n FROM {_SQL_TABLE['fact_declarations']}", sfx)
        for i, (name, expr, sfx) in enumerate(zip(RANGE_CHECKS, _RANGE_COUNTS, suffixes))
    ]


DQ_COMPLETENESS_SQL = _sql_checks(_completeness_parts())
DQ_UNIQUENESS_SQL = _sql_checks(_uniqueness_parts())
DQ_REFERENTIAL_SQL = _sql_checks(_referential_parts())
DQ_RANGE_SQL = _sql_checks(_range_parts())
DQ_REPORT_SQL = _sql_checks(
    _completeness_parts(0) + _uniqueness_parts(100) + _referential_parts(200) + _range_parts(300)
)

DUPLICATE_BUSINESS_KEYS_SQL = (
    "SELECT table_name, column_name, key_value, row_count FROM (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS key_value, COUNT(*) AS row_count "
        f"FROM {_SQL_TABLE[t]} GROUP BY {c} HAVING COUNT(*) > 1"
        for t, c in UNIQUENESS if t != "dim_date"
    )
    + "\n) ORDER BY table_name, column_name, key_value NULLS FIRST"
)

ORPHAN_DECLARATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT f.declaration_id, '{col}' AS column_name, CAST(f.{col} AS BIGINT) AS key_value "
    f"FROM {_SQL_TABLE['fact_declarations']} f WHERE {_orphan_condition(col, parent, pkey)}"
    for col, parent, pkey in FACT_REFERENCES
)
