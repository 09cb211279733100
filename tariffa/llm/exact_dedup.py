"""Exact deduplication by combining in three steps, safe for texts copied any number of times.

Every task first combines the equal texts it holds, salted groups then combine what
the tasks found, and the salts' winners meet last.  Each step groups by the whole
text next to its digest, so two texts that share a digest never count as equal.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffa.llm.common import ascii_lower, numbered, stored, table

SALTS = 16


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS,
                     digest: Callable[[Column], Column] = sha256, carry: Sequence[str] = ()) -> DataFrame:
    """Name for every document the one that stands for its text.

    Texts are equal when identical after lower-casing A-Z; a null text is an empty one.
    Returns one row per input row: ``doc_id``, ``keep_id`` (largest id of the group),
    ``group_size``, ``kept``, ``digest`` and the columns named in ``carry``.  Rows that repeat the winning id are all
    marked kept; null ids win only in groups without any other id.
    """
    text = ascii_lower(F.col(text_col))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("body"), *carry)
    keyed = rows.withColumn("digest", digest(F.col("body")))
    salted = keyed.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts))).groupBy(
        "digest", "salt", "body").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = salted.repartition("digest").groupBy("digest", "body").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    winners = stored(groups.groupBy("digest").agg(
        F.count(F.lit(1)).alias("texts"), F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size")),
        "dedup-winners")

    columns = ("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest", *carry)
    if winners.filter("texts > 1").isEmpty():
        return keyed.drop("body").join(winners, "digest").select(*columns)
    # Different texts under one digest: tell those apart by the text itself.
    shared = winners.filter("texts > 1").select("digest")
    alone = keyed.drop("body").join(winners.filter("texts = 1"), "digest").select(*columns)
    mixed = keyed.join(shared, "digest", "left_semi").join(
        groups.join(shared, "digest", "left_semi"), ["digest", "body"]).select(*columns)
    return alone.unionByName(mixed)


def keep_one_copy(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each text, that with the largest id; columns as given.

    Of rows that repeat both id and text one stays, and rows without an id stay only if no
    equal text has one.
    """
    rows, row = numbered(docs)
    kept = exact_duplicates(rows, id_col, text_col, carry=[row]).filter("kept")
    winners = kept.groupBy("digest", "keep_id").agg(F.min(row).alias(row)).select(row)
    return rows.join(winners, row, "left_semi").drop(row)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every stored document the copy that stays, its group's size and the text's SHA-256."""
    return exact_duplicates(table(spark, data_dir, "documents")).withColumnRenamed("digest", "text_sha256")
