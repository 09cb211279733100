"""Goods declared far below what the same goods usually cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .loading import materialize
from .medians import group_medians
from .skew import join_lookup

PEERS = ("commodity_key", "currency_code")


def undervaluation_screening(stg: DataFrame) -> DataFrame:
    """Every staged declaration's value per kilogram against its peers' median.

    Peers share commodity and currency.  A low ``value_ratio`` marks a suspect.  Rows
    without a positive value and weight have no unit value and drop out.
    """
    counted = stg.filter("declared_value > 0 and weight_kg > 0")
    rows = materialize(counted.select(
        "declaration_id", *PEERS, (F.col("declared_value").cast("double") / F.col("weight_kg").cast("double")).alias("unit_value")))
    medians = materialize(group_medians(rows, PEERS, "unit_value"))
    return join_lookup(rows, medians, PEERS).select(
        "declaration_id", *PEERS, "unit_value", F.col("n").alias("peer_count"), F.col("median").alias("median_unit_value"),
        (F.col("unit_value") / F.col("median")).alias("value_ratio"))


# --- reference SQL (DuckDB, over the stored tables) -------------------------------

UNDERVALUATION_SCREENING_SQL = """
WITH counted AS (
    SELECT declaration_id, commodity_key, upper(trim(currency_code)) AS currency_code,
           CAST(declared_value AS DOUBLE) / CAST(weight_kg AS DOUBLE) AS unit_value
    FROM (SELECT DISTINCT * FROM declarations) WHERE declared_value > 0 AND weight_kg > 0
), peers AS (
    SELECT commodity_key, currency_code, COUNT(*) AS peer_count, median(unit_value) AS median_unit_value
    FROM counted GROUP BY ALL
)
SELECT declaration_id, commodity_key, currency_code, unit_value, peer_count, median_unit_value,
       unit_value / median_unit_value AS value_ratio
FROM counted JOIN peers USING (commodity_key, currency_code)
"""
