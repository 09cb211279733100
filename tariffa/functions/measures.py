"""Aggregate expressions shared by the summaries, marts and analyses.

Counts are of fact rows, "flagged" counts rows whose ``is_flagged`` is true
(NULL is not flagged), sums and means skip NULLs, and every rounding is half
away from zero.  Means that are reported rounded are computed as an exact
decimal sum over the count, so they are rounded once, not twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rows() -> Column:
    return F.count(F.lit(1))


def flagged() -> Column:
    return F.count_if(F.col("is_flagged"))


def level_count(level: str, col: str = "risk_level") -> Column:
    return F.count_if(F.col(col) == F.lit(level))


def mean_double(col: str | Column) -> Column:
    """Unrounded mean as a double: exact decimal sum divided once."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def mean_rounded(col: str | Column, scale: int, dtype: str) -> Column:
    """Mean rounded half away from zero to ``scale`` places, as ``dtype``."""
    c = F.col(col) if isinstance(col, str) else col
    exact = F.try_divide(F.sum(c), F.count(c).cast("decimal(20,0)"))
    return F.round(exact, scale).cast(dtype)


def ratio_percent(num: Column, den: Column, scale: int, dtype: str) -> Column:
    """``100 * num / den`` for non-negative integer counts, rounded half up.

    Integer arithmetic keeps it exact: floor((2 * 10^(scale+2) * num + den) / (2 * den)).
    NULL when ``den`` is 0.
    """
    factor = 2 * 10 ** (scale + 2)
    scaled = F.when(den > 0, F.floor((num * F.lit(factor) + den) / (den * 2)))
    return (scaled.cast("decimal(20,0)") / F.lit(10**scale)).cast(dtype)


def signed_ratio(num: Column, den: Column, scale: int, dtype: str) -> Column:
    """``num / den`` of whole numbers, rounded once, half away from zero.

    Works on exact decimals: the remainder of the whole quotient decides, so a quotient
    just below a half is never cut to one first.  NULL when ``den`` is 0 or NULL.
    """
    top = F.abs(num).cast("decimal(36,0)") * F.lit(10**scale)
    bottom = F.when(den != 0, F.abs(den).cast("decimal(36,0)"))
    rest = (top % bottom).cast("decimal(37,0)")
    whole = ((top - rest) / bottom).cast("decimal(30,0)")
    rounded = whole + F.when(rest * 2 >= bottom, 1).otherwise(0)
    sign = F.when((num < 0) != (den < 0), -1).otherwise(1)
    return (rounded * sign / F.lit(10**scale)).cast(dtype)


def flagged_percent(scale: int, dtype: str) -> Column:
    return ratio_percent(flagged(), rows(), scale, dtype)


def unit_value() -> Column:
    """Per-row value per kilogram; NULL when the weight is 0 or NULL."""
    weight = F.col("weight_kg")
    return F.try_divide(F.col("declared_value"), F.when(weight != 0, weight))


def distinct(col: str) -> Column:
    return F.count_distinct(F.col(col))


def with_distinct(df: DataFrame, keys: Sequence[str], measures: Sequence[Column], counted: dict[str, str]) -> DataFrame:
    """``measures`` per group, and for each name in ``counted`` how many different values its column has.

    The two are aggregated apart: in one aggregation, every value to be counted would carry
    the state of all measures through memory and shuffle.  Groups with a NULL key are left out.
    """
    numbers = df.groupBy(*keys).agg(*[distinct(col).alias(name) for name, col in counted.items()])
    return df.groupBy(*keys).agg(*measures).join(numbers, list(keys))


# --- the same rules in portable SQL, for reference queries -------------------------

def sql_round_ratio(num: str, den: str, scale: int) -> str:
    """SQL for num / den rounded half away from zero to ``scale`` places.

    ``num`` must be an exact integer expression (for example a decimal sum
    scaled by a power of ten); the division is done on integers so no binary
    floating point is involved.
    """
    f = 10 ** scale
    return (
        f"(CASE WHEN ({den}) = 0 THEN NULL ELSE "
        f"SIGN({num}) * SIGN({den}) * ((2 * ABS({num}) * {f} + ABS({den})) // (2 * ABS({den}))) / {float(f)} END)"
    )


def sql_mean_rounded(col: str, col_scale: int, places: int) -> str:
    """SQL for the mean of a decimal column rounded half away from zero, exactly.

    The sum scaled to an integer is divided by the count on integers.
    """
    scaled = f"CAST(SUM({col}) * {10 ** col_scale} AS HUGEINT)"
    shift = 10 ** (places - col_scale) if places >= col_scale else None
    if shift is None:
        raise ValueError("rounding to fewer places than the column holds is not needed here")
    return f"({sql_round_ratio(f'{scaled} * {shift}', f'COUNT({col})', 0)} / {float(10 ** places)})"


SQL_UNIQUE_FACT = "(SELECT DISTINCT * FROM declarations)"
SQL_ON_CALENDAR = (
    "(date_key BETWEEN 20220101 AND 20241231 "
    "AND try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') IS NOT NULL)"
)
