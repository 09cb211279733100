"""Exact medians in groups of any size.

No task sorts a whole group.  A group's values are counted in ranges, the range with the
middle is counted again more finely, and so on until few enough values are left to be put
in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .loading import materialize
from .skew import join_lookup

RANGES = 1024
ORDERED = 10_000


def group_medians(rows: DataFrame, keys: Sequence[str], value: str, ordered: int = ORDERED, ranges: int = RANGES) -> DataFrame:
    """``keys``, ``n`` and the exact ``median`` of a double column (no NULLs) per group.

    With an even number of values the median lies halfway between the middle two.  A group
    is put in order once ``ordered`` different values, or a hundred thousandth of all, can hold
    its middle, so at most a hundred thousand groups are ever narrowed at once.
    """
    keys = list(keys)
    counts = materialize(rows.groupBy(*keys, F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("times")))
    ordered = max(ordered, counts.count() // 100_000)
    groups = materialize(counts.groupBy(*keys).agg(
        F.sum("times").alias("n"), F.count(F.lit(1)).alias("values"), F.min("v").alias("low"), F.max("v").alias("high"),
        F.lit(0).cast("long").alias("below")))
    first, second = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1  # ranks of the middle two

    while not (wide := groups.filter(F.col("values") > ordered)).isEmpty():
        inside = counts.join(F.broadcast(wide), keys).filter(F.col("v").between(F.col("low"), F.col("high")))
        part = F.floor((F.col("v") - F.col("low")) / (F.col("high") - F.col("low")) * ranges)
        parts = inside.groupBy(*keys, "n", "below", part.alias("part")).agg(
            F.sum("times").alias("times"), F.count(F.lit(1)).alias("values"), F.min("v").alias("low"), F.max("v").alias("high"))
        up_to = F.col("below") + F.sum("times").over(Window.partitionBy(*keys).orderBy("part"))
        middle = parts.withColumn("up_to", up_to).filter(
            (F.col("up_to") >= first) & (F.col("up_to") - F.col("times") < second))
        # The middle two may lie at the end of one range and the start of the next.
        split = F.count(F.lit(1)) > 1
        narrowed = middle.groupBy(*keys).agg(
            F.first("n").alias("n"), F.when(split, 2).otherwise(F.sum("values")).alias("values"),
            F.when(split, F.min("high")).otherwise(F.min("low")).alias("low"),
            F.when(split, F.max("low")).otherwise(F.max("high")).alias("high"),
            F.min(F.col("up_to") - F.col("times")).alias("start"), F.min("up_to").alias("end"), split.alias("split"))
        # What lies below the new range: for two neighbouring values all but the lower one's own copies.
        lower = narrowed.filter("split").join(counts.withColumnRenamed("v", "low"), [*keys, "low"]).select(
            *keys, "n", "values", "low", "high", (F.col("end") - F.col("times")).alias("below"))
        whole = narrowed.filter("not split").select(*keys, "n", "values", "low", "high", F.col("start").alias("below"))
        groups = materialize(groups.filter(F.col("values") <= ordered).unionByName(lower).unionByName(whole))

    left = join_lookup(counts, groups, keys).filter(F.col("v").between(F.col("low"), F.col("high")))
    up_to = F.col("below") + F.sum("times").over(Window.partitionBy(*keys).orderBy("v"))
    middle = left.withColumn("up_to", up_to).filter((F.col("up_to") >= first) & (F.col("up_to") - F.col("times") < second))
    return middle.groupBy(*keys).agg(F.first("n").alias("n"), ((F.min("v") + F.max("v")) / 2).alias("median"))
