"""What controls have found: importers' track records and the yield of risk thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MEASURES = ("declarations", "value", "risk", "scored", "findings", "irregular")


def importer_track_record(fact: DataFrame, findings: DataFrame) -> DataFrame:
    """What was known of a declaration's importer strictly before the declaration arrived.

    A finding is known once both its declaration has arrived and the control is completed.
    Sums run over one importer's hour at a time and start from the importer's earlier hours,
    so no task puts all declarations of a busy importer in order.
    """
    fact = fact.select("declaration_id", "importer_key", "created_at", "declared_value", "risk_score")
    known = fact.filter("importer_key is not null")
    none = F.lit(0).cast("long")
    arrivals = known.select(
        "importer_key", F.col("created_at").alias("moment"), "declaration_id", F.lit(1).cast("long").alias("declarations"),
        F.col("declared_value").alias("value"), F.coalesce("risk_score", F.lit(0)).alias("risk"),
        F.col("risk_score").isNotNull().cast("long").alias("scored"), none.alias("findings"), none.alias("irregular"))
    controls = findings.select("declaration_id", "completed_at", "is_irregular").join(known, "declaration_id").select(
        "importer_key", F.greatest("created_at", "completed_at").alias("moment"),
        F.lit(None).cast("long").alias("declaration_id"), none.alias("declarations"),
        F.lit(0).alias("value"), F.lit(0).alias("risk"), none.alias("scored"),
        F.lit(1).cast("long").alias("findings"), F.coalesce(F.col("is_irregular").cast("long"), none).alias("irregular"))
    events = arrivals.unionByName(controls).withColumn("hour", F.date_trunc("hour", "moment"))

    hours = events.groupBy("importer_key", "hour").agg(*[F.sum(m).alias(m) for m in MEASURES])
    earlier = Window.partitionBy("importer_key").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("importer_key", "hour", *[F.coalesce(F.sum(m).over(earlier), F.lit(0)).alias(f"{m}_until") for m in MEASURES])

    inside = Window.partitionBy("importer_key", "hour").orderBy("moment")
    so_far = inside.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same_moment = inside.rangeBetween(Window.currentRow, Window.currentRow)
    before = events.select("importer_key", "hour", "declaration_id", *[
        (F.sum(m).over(so_far) - F.sum(m).over(same_moment)).alias(m) for m in MEASURES])
    total = {m: F.col(m) + F.col(f"{m}_until") for m in MEASURES}
    records = before.filter("declaration_id is not null").join(hours, ["importer_key", "hour"]).select(
        "declaration_id", "importer_key", total["declarations"].alias("prior_declarations"),
        total["value"].cast("decimal(25,2)").alias("prior_declared_value"),
        F.try_divide(total["risk"].cast("double"), total["scored"].cast("double")).alias("prior_avg_risk_score"),
        total["findings"].alias("prior_findings"), total["irregular"].alias("prior_irregular"))
    return records.unionByName(fact.filter("importer_key is null").select(
        "declaration_id", "importer_key", none.alias("prior_declarations"),
        F.lit(0).cast("decimal(25,2)").alias("prior_declared_value"), F.lit(None).cast("double").alias("prior_avg_risk_score"),
        none.alias("prior_findings"), none.alias("prior_irregular")))


def control_threshold_yield(fact: DataFrame, outcomes: DataFrame) -> DataFrame:
    """What each possible risk threshold would select, and the irregularities it would cover.

    ``outcomes`` has one row per controlled declaration.  Scores have five digits, so at most
    200,000 summed rows are put in order, however large the fact.
    """
    scores = fact.filter("risk_score is not null").join(outcomes, "declaration_id", "left").groupBy(
        F.col("risk_score").alias("threshold")).agg(
        F.count(F.lit(1)).alias("selected"), F.count("irregular").alias("controlled"),
        F.coalesce(F.sum("irregular"), F.lit(0)).alias("irregular"))
    upwards = Window.orderBy(F.desc("threshold"))
    covered = scores.select("threshold", *[
        F.sum(c).over(upwards).alias(f"{c}_declarations") for c in ("selected", "controlled", "irregular")])
    found = F.max("irregular_declarations").over(Window.partitionBy())
    return covered.select(
        "*", F.try_divide(F.col("irregular_declarations").cast("double"), F.col("controlled_declarations").cast("double")).alias("hit_rate"),
        F.try_divide(F.col("irregular_declarations").cast("double"), found.cast("double")).alias("found_share"))


# --- reference SQL (DuckDB, over the stored tables) -------------------------------

IMPORTER_TRACK_RECORD_SQL = """
WITH fact AS (
    SELECT DISTINCT declaration_id, importer_key, created_at, declared_value, risk_score FROM declarations
), trade AS (
    SELECT f.declaration_id, COUNT(*) AS n, SUM(p.declared_value) AS value, AVG(p.risk_score) AS risk
    FROM fact f JOIN fact p ON p.importer_key = f.importer_key AND p.created_at < f.created_at GROUP BY 1
), control AS (
    SELECT f.declaration_id, COUNT(*) AS n, COUNT_IF(c.is_irregular) AS irregular
    FROM fact f JOIN fact p ON p.importer_key = f.importer_key AND p.created_at < f.created_at
    JOIN control_findings c ON c.declaration_id = p.declaration_id AND c.completed_at < f.created_at GROUP BY 1
)
SELECT f.declaration_id, f.importer_key, COALESCE(t.n, 0) AS prior_declarations,
       CAST(COALESCE(t.value, 0) AS DECIMAL(25,2)) AS prior_declared_value, t.risk AS prior_avg_risk_score,
       COALESCE(c.n, 0) AS prior_findings, COALESCE(c.irregular, 0) AS prior_irregular
FROM fact f LEFT JOIN trade t USING (declaration_id) LEFT JOIN control c USING (declaration_id)
"""

CONTROL_THRESHOLD_YIELD_SQL = """
WITH fact AS (
    SELECT d.risk_score, c.irregular
    FROM (SELECT DISTINCT declaration_id, risk_score FROM declarations WHERE risk_score IS NOT NULL) d
    LEFT JOIN (SELECT declaration_id, BOOL_OR(is_irregular) AS irregular FROM control_findings GROUP BY 1) c
    USING (declaration_id)
), thresholds AS (SELECT DISTINCT risk_score AS threshold FROM fact)
SELECT threshold, COUNT(*) AS selected_declarations, COUNT(irregular) AS controlled_declarations,
       COUNT_IF(irregular) AS irregular_declarations,
       COUNT_IF(irregular) / NULLIF(COUNT(irregular), 0) AS hit_rate,
       COUNT_IF(irregular) / NULLIF((SELECT COUNT_IF(irregular) FROM fact), 0) AS found_share
FROM thresholds JOIN fact ON risk_score >= threshold GROUP BY threshold
"""
