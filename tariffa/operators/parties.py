"""Importer registrations that belong to one party, and what that party trades."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .loading import materialize
from .skew import join_lookup

SHARED_IDS = ("importer_id", "tax_id")


def linked_parties(links: DataFrame) -> DataFrame:
    """``node`` and ``party``, the smallest node it can reach, for nodes that share some ``id``.

    Every round takes each node to the smallest party among those it shares an id with, and
    from there to that node's own party.  The second step makes paths half as long, so chains
    of any length settle in few rounds.
    """
    shared = links.groupBy("id").agg(F.count(F.lit(1)).alias("nodes")).filter("nodes > 1").select("id")
    links = materialize(links.join(shared, "id").distinct())
    parties = links.select("node", F.col("node").alias("party")).distinct()
    before = None
    while True:
        least = join_lookup(links, parties, ["node"]).groupBy("id").agg(F.min("party").alias("party"))
        near = materialize(join_lookup(links, least, ["id"]).groupBy("node").agg(F.min("party").alias("party")))
        far = near.select(F.col("node").alias("party"), F.col("party").alias("beyond"))
        parties = materialize(join_lookup(near, far, ["party"]).select("node", F.col("beyond").alias("party")))
        # Parties only ever get smaller, so an unchanged sum means that none did.
        total = parties.agg(F.sum(F.col("party").cast("decimal(38,0)"))).first()[0]
        if total == before:
            return parties
        before = total


def importer_parties(importers: DataFrame) -> DataFrame:
    """``importer_key`` and ``party_key``: importers that share an id, directly or through others."""
    rows = importers.select(F.col("importer_key").alias("node"), *SHARED_IDS)
    links = reduce(DataFrame.unionByName, [
        rows.filter(F.trim(column) != "").select("node", F.concat(F.lit(f"{column}:"), column).alias("id"))
        for column in SHARED_IDS])
    found = linked_parties(links).withColumnRenamed("node", "importer_key")
    return importers.select("importer_key").join(found, "importer_key", "left").select(
        "importer_key", F.coalesce("party", "importer_key").alias("party_key"))


def consolidated_importer_risk(fact: DataFrame, importers: DataFrame) -> DataFrame:
    """Trade and risk per party, over the declarations of all its registrations.

    The fact is summed per importer first, so a busy importer is one row when it meets its party.
    """
    traded = fact.groupBy("importer_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("declared_value").alias("value"), F.sum("risk_score").alias("risk"),
        F.count("risk_score").alias("scored"), F.count_if("is_flagged").alias("flagged"))
    return importer_parties(importers).join(traded, "importer_key", "left").groupBy("party_key").agg(
        F.count(F.lit(1)).alias("importer_count"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("total_declarations"),
        F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(25,2)").alias("total_declared_value"),
        F.try_divide(F.sum("risk").cast("double"), F.sum("scored").cast("double")).alias("avg_risk_score"),
        F.coalesce(F.sum("flagged"), F.lit(0)).alias("flagged_count"))
