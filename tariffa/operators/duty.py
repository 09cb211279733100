"""Duty as the tariff asks for it, against what was charged."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOLERANCE = Decimal("0.01")


def duty_recalculation(fact: DataFrame, commodities: DataFrame) -> DataFrame:
    """Declarations whose duty is off by more than a hundredth.

    The expected duty is the declared value times the commodity's rate, rounded once,
    half away from zero; ``difference`` is negative where too little was charged.
    """
    exact = F.col("declared_value") * F.col("duty_rate") * F.lit(Decimal("0.01"))
    expected = F.round(exact, 2).cast("decimal(18,2)")
    rows = fact.join(commodities.select("commodity_key", "duty_rate"), "commodity_key").withColumn("expected_duty", expected)
    rows = rows.withColumn("difference", (F.col("duty_amount") - F.col("expected_duty")).cast("decimal(18,2)"))
    return rows.filter(F.abs("difference") > F.lit(TOLERANCE)).select(
        "declaration_id", "declaration_no", "importer_key", "declared_value", "duty_rate", "duty_amount",
        "expected_duty", "difference")


# --- reference SQL (DuckDB, over the stored tables) -------------------------------

DUTY_RECALCULATION_SQL = """
WITH charged AS (
    SELECT declaration_id, declaration_no, importer_key, declared_value, duty_rate, duty_amount,
           CAST(declared_value * 100 AS HUGEINT) * CAST(duty_rate * 100 AS HUGEINT) AS ten_thousandths
    FROM (SELECT DISTINCT * FROM declarations) JOIN commodities USING (commodity_key)
), expected AS (
    SELECT *, CAST(sign(ten_thousandths) * ((abs(ten_thousandths) + 5000) // 10000) AS DECIMAL(20,0)) / 100 AS expected_duty
    FROM charged
)
SELECT declaration_id, declaration_no, importer_key, declared_value, duty_rate, duty_amount,
       expected_duty, duty_amount - expected_duty AS difference
FROM expected WHERE round(abs(duty_amount - expected_duty) * 100) > 1
"""
