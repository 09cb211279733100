"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

A fingerprint is cut into so few segments that, of two linked fingerprints, one segment
differs by at most one bit.  Indexing every segment with each of its bits left out turns
the search into an equality join; the full bit distance then verifies each candidate.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tariffa.llm.common import numbered, raw_text, stored, table
from tariffa.llm.components import connected_components

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
CROWD = 8
_hash = partial(xxh64_intdigest, seed=42)
_SLICE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bit i is set if it is set in over half of the shingles' hashes; zero without words."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, total = iter([b" ".join(words)]), 1
    else:
        shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(shingle_words))))
        total = len(words) - shingle_words + 1
    votes = np.zeros(BITS, np.int64)
    for start in range(0, total, _SLICE):
        hashes = np.fromiter(map(_hash, islice(shingles, _SLICE)), "<u8")
        votes += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(0, dtype=np.int32)
    return int(np.packbits(2 * votes > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id`` and the fingerprint ``print`` (as a signed long) of every whole text."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(prints, pa.int64())], names=["doc_id", "print"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), raw_text(F.col(text_col)).alias("body")).mapInArrow(
        scan, "doc_id long, print long")


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def variant_masks(max_distance: int) -> list[int]:
    """One mask for every segment and every bit of it left out."""
    segments = max_distance // 2 + 1
    width = BITS // segments
    masks = []
    for start in range(0, BITS, width):
        segment = ((1 << width) - 1) << start
        masks += [_signed(segment & ~(1 << bit)) for bit in range(start, start + width)]
    return masks


def shared_signatures(prints: DataFrame, max_distance: int) -> DataFrame:
    """Every print under each of its signatures (``variant``, ``part``) that other prints have too.

    There are 64 signatures to a print or more.  The planner judges them by the size of
    ``prints`` and would broadcast them all, so a merge join is asked for.
    """
    variants = prints.select("print", "node", F.posexplode(F.array(
        *[F.col("print").bitwiseAND(F.lit(m)) for m in variant_masks(max_distance)])).alias("variant", "part"))
    shared = variants.groupBy("variant", "part").agg(F.count(F.lit(1)).alias("prints")).filter("prints > 1")
    return variants.join(shared.hint("merge"), ["variant", "part"])


def close_prints(prints: DataFrame, max_distance: int, crowd: int = CROWD) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct prints within ``max_distance`` bits.

    ``prints`` has a unique ``print`` and its ``node``.  Signatures shared by up to
    ``crowd`` prints give pairs to verify.  Prints under a more common signature are
    grouped by every value at most one bit away from them instead: such a group holds
    65 prints at most, all within two bits, so one link each to its smallest node keeps
    them connected.
    """
    members = stored(shared_signatures(prints, max_distance), "print-signatures")

    few = members.filter(F.col("prints") <= crowd)
    left = few.select("variant", "part", F.col("print").alias("p"), F.col("node").alias("a"))
    right = few.select("variant", "part", F.col("print").alias("q"), F.col("node").alias("b"))
    # Stored signatures repeat each print, so their files are far smaller than the rows in memory.
    pairs = left.join(right.hint("merge"), ["variant", "part"]).filter("p < q").filter(
        F.bit_count(F.col("p").bitwiseXOR(F.col("q"))) <= max_distance).select("a", "b")

    many = members.filter(F.col("prints") > crowd).select("print", "node").distinct()
    flips = [F.lit(0).cast("long"), *(F.lit(_signed(1 << bit)) for bit in range(BITS))]
    around = many.select("node", F.explode(F.array(*[F.col("print").bitwiseXOR(f) for f in flips])).alias("centre"))
    groups = around.groupBy("centre").agg(F.collect_list("node").alias("nodes")).filter(F.size("nodes") > 1)
    stars = groups.select(F.explode("nodes").alias("a"), F.array_min("nodes").alias("b")).filter("a != b")
    return pairs.union(stars)


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``doc_id``, ``print`` and ``component_id``, the smallest id of the group, for
    every row.  Texts without words (null and empty ones too) share fingerprint zero.
    ``max_distance`` is 0, 1 or 2 bits.
    """
    if max_distance not in (0, 1, 2):
        raise ValueError("max_distance must be 0, 1 or 2")
    rows = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    # Fingerprints are linked, not ids: an id may be missing, or stand on two unlike texts.
    prints = stored(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    if max_distance:
        reached = connected_components(close_prints(prints.select("print", F.col("print").alias("node")), max_distance))
        linked = prints.join(reached.withColumnRenamed("node", "print"), "print", "left").withColumn(
            "component", F.coalesce("component", "print"))
        least = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
        groups = linked.join(least, "component").select("print", "component_id")
    else:
        groups = prints.withColumnRenamed("first_id", "component_id")
    return rows.join(groups, "print").select("doc_id", "print", "component_id")


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of near copies, that with the smallest id; columns as given.

    Rows without an id stay only if no other in their group has one.
    """
    rows, row = numbered(docs)
    groups = near_duplicates(rows, id_col=row, text_col=text_col).withColumnRenamed("doc_id", row)
    order = F.struct(F.isnull("id").alias("missing"), "id", F.col(row).alias("row"))
    first = groups.join(rows.select(row, F.col(id_col).alias("id")), row).groupBy("component_id").agg(
        F.min(order).alias("first")).select(F.col("first.row").alias(row))
    return rows.join(first, row, "left_semi").drop(row)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every stored document."""
    return near_duplicates(table(spark, data_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
