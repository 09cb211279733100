"""Scoring declarations that were never controlled for a likely irregularity.

For every importer, HS chapter, origin country and band of risk scores, past control
findings give the smoothed log-odds of an irregularity relative to the overall rate.  A
declaration's score is the overall log-odds plus the weights of its values, turned into
a probability.  Fitting is one aggregate per feature, scoring one lookup each.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .loading import materialize
from .skew import join_lookup

# Past findings that pull a value's weight towards the overall rate.
SMOOTHING = 20.0
BAND = 5  # risk points


def feature_rows(fact: DataFrame, commodities: DataFrame, routes: DataFrame) -> DataFrame:
    """Declarations with the values that the score depends on, as text; unknown ones are ``?``."""
    features = {
        "importer": F.col("importer_key"), "chapter": F.lpad(F.trim("hs_chapter"), 2, "0"),
        "origin": F.col("origin_country_code"), "band": F.floor(F.col("risk_score") / BAND),
    }
    return fact.join(commodities.select("commodity_key", "hs_chapter"), "commodity_key", "left").join(
        routes.select("route_key", "origin_country_code"), "route_key", "left").select(
        "declaration_id", *[F.coalesce(value.cast("string"), F.lit("?")).alias(name) for name, value in features.items()])


def outcomes(findings: DataFrame) -> DataFrame:
    """Controlled declarations and whether any of their findings is an irregularity."""
    return findings.groupBy("declaration_id").agg(F.max(F.col("is_irregular").cast("int")).alias("irregular"))


def score_declarations(rows: DataFrame, past: DataFrame) -> DataFrame:
    """``irregular_score`` of the ``rows`` without a past outcome, learnt from those with one."""
    names = [c for c in rows.columns if c != "declaration_id"]
    known = materialize(rows.join(past, "declaration_id"))
    found, n = known.agg(F.coalesce(F.sum("irregular"), F.lit(0)), F.count(F.lit(1))).first()
    rate = (found + 1) / (n + 2)
    prior = math.log(rate / (1 - rate))
    scored = materialize(rows.join(past, "declaration_id", "left_anti"))
    for name in names:
        bad = F.sum("irregular") + SMOOTHING * rate
        good = F.sum(1 - F.col("irregular")) + SMOOTHING * (1 - rate)
        weights = known.groupBy(name).agg((F.log(bad / good) - prior).alias(f"{name}_weight"))
        scored = join_lookup(scored, weights, [name], how="left")
    evidence: Column = reduce(Column.__add__, [F.coalesce(f"{name}_weight", F.lit(0.0)) for name in names])
    return scored.select("declaration_id", (1 / (1 + F.exp(-(prior + evidence)))).alias("irregular_score"))


def ordered_share(scored: DataFrame, later: DataFrame) -> float | None:
    """Of all pairs of an irregular and a regular outcome, the share in which the first scores higher.

    Ties count half.  Scores are compared to four places, which bounds the rows that are put in order.
    """
    steps = scored.join(later, "declaration_id").groupBy(F.round("irregular_score", 4).alias("score")).agg(
        F.sum("irregular").alias("bad"), F.sum(1 - F.col("irregular")).alias("good"))
    below = F.sum("good").over(Window.orderBy("score")) - F.col("good")
    won, bad, good = steps.withColumn("won", F.col("bad") * (below + F.col("good") / 2)).agg(
        F.sum("won"), F.sum("bad"), F.sum("good")).first()
    return won / (bad * good) if bad and good else None
