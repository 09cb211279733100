"""Cross-checks between summaries and the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def summary_totals_reconciliation(
    fact: DataFrame, daily: DataFrame, monthly: DataFrame, routes: DataFrame
) -> DataFrame:
    """Declaration counts and value of each summary against the whole fact.

    The daily and monthly-risk summaries cover calendar days only and must
    agree with each other; the route summary covers every day but only known
    routes.  ``missing_declarations`` is the fact's count minus the source's.
    """
    def totals(df: DataFrame, source: str, count_col: str, value_col: str, order: int) -> DataFrame:
        return df.agg(
            F.coalesce(F.sum(count_col), F.lit(0)).cast("bigint").alias("total_declarations"),
            F.coalesce(F.sum(value_col), F.lit(0)).cast("decimal(25,2)").alias("total_declared_value"),
        ).select(F.lit(order).alias("order"), F.lit(source).alias("source"), "*")

    parts = [
        totals(fact.select(F.lit(1).alias("n"), "declared_value"), "fact", "n", "declared_value", 0),
        totals(daily, "daily_trade_summary", "total_declarations", "total_declared_value", 1),
        totals(monthly, "monthly_risk_trends", "declaration_count", "total_value", 2),
        totals(routes, "route_analysis", "total_declarations", "total_declared_value", 3),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    fact_count = F.max(F.when(F.col("source") == "fact", F.col("total_declarations")))
    every = Window.partitionBy()  # four rows
    return out.select(
        "order", "source", "total_declarations", "total_declared_value",
        (fact_count.over(every) - F.col("total_declarations")).alias("missing_declarations"),
    ).orderBy("order").drop("order")


# --- reference SQL (DuckDB, over the stored tables) -------------------------------

SUMMARY_TOTALS_RECONCILIATION_SQL = """
WITH fact AS (SELECT DISTINCT * FROM declarations),
on_cal AS (SELECT * FROM fact WHERE date_key BETWEEN 20220101 AND 20241231
           AND try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') IS NOT NULL),
totals AS (
  SELECT 0 AS ord, 'fact' AS source, COUNT(*) AS n, SUM(declared_value) AS v FROM fact
  UNION ALL SELECT 1, 'daily_trade_summary', COUNT(*), SUM(declared_value) FROM on_cal
  UNION ALL SELECT 2, 'monthly_risk_trends', COUNT(*), SUM(declared_value) FROM on_cal
  UNION ALL SELECT 3, 'route_analysis', COUNT(*), SUM(f.declared_value)
            FROM fact f JOIN routes r ON f.route_key = r.route_key)
SELECT source, CAST(n AS BIGINT) AS total_declarations,
       CAST(coalesce(v, 0) AS DECIMAL(25,2)) AS total_declared_value,
       CAST(max(n) FILTER (WHERE source = 'fact') OVER () - n AS BIGINT) AS missing_declarations
FROM totals ORDER BY ord
"""
