"""Sharding along a Hilbert curve through several metadata dimensions.

Every dimension is cut at its quantiles, the cells are ordered along the curve, and the
order is cut into runs of equal row counts.  Rows near each other in all dimensions land
in the same file, so that the files' value ranges prune well for filters on any of them.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tariffa.llm.common import stored, table

LEVELS = 6
SHARDS = 8


def hilbert_index(cells: np.ndarray, levels: int) -> np.ndarray:
    """Position on the curve of points (one row each) with ``levels`` bits per dimension.

    Walks from the coarsest bit to the finest, reflecting or swapping the finer bits into
    the frame of the half just entered, and reads the bits off in Gray-code order.
    """
    x = cells.astype(np.int64).T.copy()
    dims = len(x)
    for level in range(levels - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for i in range(dims):
            upper = (x[i] & bit) != 0
            swap = np.where(upper, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(upper, low, swap)
            x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(levels - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    index = np.zeros_like(x[0])
    for level in range(levels - 1, -1, -1):
        for i in range(dims):
            index = index << 1 | (x[i] >> level & 1)
    return index


def rank_texts(rows: DataFrame, name: str) -> DataFrame:
    """Replace the texts of a column by numbers in the same order; nulls stay."""
    texts = rows.select(name).dropna().distinct().repartitionByRange(name).sortWithinPartitions(name)
    ranks = stored(texts.withColumn("_rank", F.monotonically_increasing_id()), "text-ranks")
    return rows.join(ranks, name, "left").withColumn(name, F.col("_rank").cast("double")).drop("_rank")


def curve_order(rows: DataFrame, dimensions: Sequence[str], levels: int = LEVELS) -> DataFrame:
    """Add ``curve``, the place of each row's cell on the curve; null values come first."""
    cuts = [i / (1 << levels) for i in range(1, 1 << levels)]
    found = rows.agg(*[F.percentile_approx(d, cuts, 10_000).alias(d) for d in dimensions]).first()
    edges = [np.unique(found[d] or []) for d in dimensions]

    @F.pandas_udf("long")
    def place(values: pd.DataFrame) -> pd.Series:
        cells = np.column_stack([
            np.where(values[d].isna(), 0, np.searchsorted(e, values[d].fillna(0), side="left"))
            for d, e in zip(dimensions, edges)])
        return pd.Series(hilbert_index(cells, levels))

    return rows.withColumn("curve", place(F.struct(*dimensions)))


def equal_runs(rows: DataFrame, order: Sequence[str], shards: int) -> DataFrame:
    """Cut the total order of ``rows`` into ``shards`` runs whose counts differ by one at most.

    Adds ``shard`` and ``slot``, the place in the shard.  Ranges are sorted in parallel and
    numbered where they lie; only one count per range meets in a single task.
    """
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "_at", F.monotonically_increasing_id())  # range number in the upper bits, place within it below
    placed = stored(placed.withColumn("_range", F.shiftright("_at", 33)).withColumn(
        "_at", F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))), "curve-order")
    counts = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    ahead = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("_range", F.coalesce(F.sum("_rows").over(ahead), F.lit(0)).alias("_before"))
    total = max(placed.count(), 1)
    ranked = placed.join(F.broadcast(before), "_range").withColumn("_rank", F.col("_before") + F.col("_at"))
    return ranked.withColumn("shard", F.expr(f"cast(_rank * {shards} div {total} as int)")).withColumn(
        "slot", F.expr(f"_rank - (cast(shard as long) * {total} + {shards - 1}) div {shards}")).drop(
        "_range", "_at", "_before", "_rank")


def shard_documents(docs: DataFrame, dimensions: Sequence[Column], shards: int = SHARDS, levels: int = LEVELS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal documents into ``shards`` files by their place in the space of ``dimensions``.

    ``dimensions`` are columns of numbers or texts.  Returns for every
    row ``doc_id``, ``size`` (UTF-8 bytes plus one), ``text_crc32``, ``curve``, ``shard`` and
    ``slot``.  Documents of one cell go by id; a null text is an empty one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    names = [f"d{i}" for i in range(len(dimensions))]
    rows = stored(docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        *[d.alias(n) for d, n in zip(dimensions, names)]), "document-dimensions")
    for name, kind in rows.select(names).dtypes:
        rows = rank_texts(rows, name) if kind == "string" else rows.withColumn(name, F.col(name).cast("double"))
    ordered = curve_order(rows, names, levels).drop(*names)
    return equal_runs(ordered, ("curve", "doc_id", "text_crc32", "size"), shards)


def write_shards(docs: DataFrame, shards: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Store the documents in one folder per shard, each sorted along the curve.

    Needs unique ids, as documents find their shard by id.
    """
    place = shards.select(F.col("doc_id").alias("_id"), "shard", F.col("slot").alias("_slot"))
    docs.join(place, docs[id_col].eqNullSafe(place["_id"])).drop("_id").repartition("shard").sortWithinPartitions(
        "shard", "_slot").drop("_slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of the stored documents, clustered by source, language and size."""
    docs = table(spark, data_dir, "documents")
    size = F.octet_length(F.coalesce("text", F.lit("")))
    sharded = shard_documents(docs, [F.col("source"), F.col("lang"), size])
    return sharded.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"), "curve")
