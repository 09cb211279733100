"""Row-by-row cleaning of the declaration fact.

Staging drops nothing: amounts are floored at zero, the risk score is clamped
to 0-100, a missing statistical value takes the raw declared value, a missing
flag is false and code columns are trimmed and upper-cased.  The marts read
the staged rows; the summaries and analyses read raw rows, so the two can
disagree on dirty input -- :func:`staging_change_audit` lists where.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import FACT

FLOORED = ("declared_value", "weight_kg", "duty_amount", "tax_amount")
TIDIED = ("risk_level", "inspection_result", "declaration_type", "currency_code")
AUDITED = (
    "declaration_no",
    "declared_value",
    "statistical_value",
    "weight_kg",
    "duty_amount",
    "tax_amount",
    "risk_score",
    "risk_level",
    "is_flagged",
    "inspection_result",
    "declaration_type",
    "currency_code",
)


def _dtype(name: str) -> str:
    return FACT.column(name).dtype


# Other raw columns that a column's staged value depends on.
STAGING_INPUTS = {"statistical_value": ("declared_value",)}


def staged_expressions() -> dict[str, Column]:
    """The staged value of every cleaned column, computed from the raw row."""
    exprs: dict[str, Column] = {"declaration_no": F.trim(F.col("declaration_no"))}
    for name in FLOORED:
        exprs[name] = F.greatest(F.col(name), F.lit(0)).cast(_dtype(name))
    exprs["statistical_value"] = F.coalesce(
        F.col("statistical_value"), F.col("declared_value")
    ).cast(_dtype("statistical_value"))
    exprs["risk_score"] = F.round(
        F.least(F.greatest(F.col("risk_score"), F.lit(0)), F.lit(100)), 2
    ).cast(_dtype("risk_score"))
    for name in TIDIED:
        exprs[name] = F.upper(F.trim(F.col(name)))
    exprs["is_flagged"] = F.coalesce(F.col("is_flagged"), F.lit(False))
    return exprs


def stg_declarations(fact: DataFrame) -> DataFrame:
    """Clean each row in a single projection; columns keep names, order and types."""
    exprs = staged_expressions()  # unused ones are never resolved
    return fact.select(
        *[exprs[c].alias(c) if c in exprs else F.col(c) for c in fact.columns]
    )


def staging_change_audit(fact: DataFrame) -> DataFrame:
    """One row per (declaration_id, column) that staging changes.

    Raw and staged values are compared inside one projection of the raw row,
    so the audit needs no join.  NULL against a value is a change; decimals
    compare by value.
    """
    exprs = staged_expressions()
    changed = F.array_compact(
        F.array(
            *[
                F.when(~F.col(c).eqNullSafe(exprs[c]), F.lit(c))
                for c in AUDITED
            ]
        )
    )
    return fact.select(
        "declaration_id", F.explode(changed).alias("column_name")
    )


# --- reference SQL (DuckDB, over the stored tables) -------------------------------

STG_DECLARATIONS_SQL = """
SELECT declaration_id, trim(declaration_no, ' ') AS declaration_no, date_key, importer_key, exporter_key,
       commodity_key, route_key, customs_post_key,
       CAST(greatest(coalesce(declared_value, 0), 0) AS DECIMAL(15,2)) AS declared_value,
       CAST(coalesce(statistical_value, declared_value) AS DECIMAL(15,2)) AS statistical_value,
       CAST(greatest(coalesce(weight_kg, 0), 0) AS DECIMAL(12,3)) AS weight_kg,
       quantity,
       CAST(greatest(coalesce(duty_amount, 0), 0) AS DECIMAL(12,2)) AS duty_amount,
       CAST(greatest(coalesce(tax_amount, 0), 0) AS DECIMAL(12,2)) AS tax_amount,
       CAST(least(greatest(coalesce(risk_score, 0), 0), 100) AS DECIMAL(5,2)) AS risk_score,
       upper(trim(risk_level, ' ')) AS risk_level,
       coalesce(is_flagged, false) AS is_flagged,
       upper(trim(inspection_result, ' ')) AS inspection_result,
       upper(trim(declaration_type, ' ')) AS declaration_type,
       upper(trim(currency_code, ' ')) AS currency_code,
       created_at, updated_at
FROM (SELECT DISTINCT * FROM declarations)
ORDER BY declaration_id
"""

_STAGED_ROWS = STG_DECLARATIONS_SQL.replace("ORDER BY declaration_id", "")
_LEVEL_LIST = "'LOW', 'MEDIUM', 'HIGH', 'CRITICAL'"

STAGING_CHANGE_AUDIT_SQL = (
    "WITH raw AS (SELECT DISTINCT * FROM declarations), stg AS (" + _STAGED_ROWS + ")\n"
    + "\nUNION ALL\n".join(
        f"SELECT r.declaration_id, '{c}' AS column_name FROM raw r JOIN stg s USING (declaration_id) "
        f"WHERE r.{c} IS DISTINCT FROM s.{c}"
        for c in AUDITED
    )
)

MART_ACCEPTED_VALUES_TEST_SQL = (
    "SELECT risk_level, COUNT(*) AS row_count FROM (" + _STAGED_ROWS + ") "
    f"WHERE risk_level IS NOT NULL AND risk_level NOT IN ({_LEVEL_LIST}) GROUP BY risk_level ORDER BY risk_level"
)

ASSERT_POSITIVE_VALUES_SQL = (
    "SELECT declaration_id, declaration_no, declared_value, weight_kg, duty_amount FROM (" + _STAGED_ROWS + ") "
    "WHERE declared_value < 0 OR weight_kg < 0 OR duty_amount < 0"
)

ASSERT_VALID_RISK_SCORES_SQL = (
    "SELECT declaration_id, declaration_no, risk_score, risk_level FROM (" + _STAGED_ROWS + ") "
    f"WHERE risk_score < 0 OR risk_score > 100 OR (risk_level IS NOT NULL AND risk_level NOT IN ({_LEVEL_LIST}))"
)
