"""Stored forms of the fact that spare later jobs work: by number for lookups, by id for inserts.

* *By number*: rows lie in parts by a hash of their declaration number, sorted by it, with
  Bloom filters.  A lookup opens only the parts its numbers fall in, and skips row groups
  that hold none of them.
* *By id*: a bucketed table.  Copies of a declaration lie in one bucket, so dropping them and
  checking new declarations against the stored ones needs no shuffle of the fact.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import storage
from ..operators import loading
from ..session import configure, run_dir
from .warehouse import Warehouse

PARTS = 64
# So few numbers are pushed down to the files, where Bloom filters and sort order skip row groups.
LISTED = 10
BUCKETS = 64


def _part(number: Column) -> Column:
    return F.pmod(F.xxhash64(number), F.lit(PARTS)).cast("int")


# --- by number -----------------------------------------------------------------------

def store_by_number(fact: DataFrame, path: str, **options: str) -> None:
    """Write the fact for lookups; rows without a number can't be looked up and are left out."""
    n = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["part", "declaration_no", "declaration_id"]  # with the id, a number of very many rows spreads over tasks
    rows = fact.filter(F.col("declaration_no").isNotNull()).withColumn("part", _part(F.col("declaration_no")))
    rows.repartitionByRange(n, *keys).sortWithinPartitions(*keys).write.mode("errorifexists").partitionBy("part").options(
        **{"parquet.bloom.filter.enabled#declaration_no": "true"} | options).parquet(path)


def look_up(stored: DataFrame, numbers: DataFrame) -> DataFrame:
    """Rows of a fact stored by number whose ``declaration_no`` is among ``numbers``."""
    wanted = numbers.select("declaration_no").dropna().distinct().withColumn("part", _part(F.col("declaration_no")))
    few = wanted.limit(LISTED + 1).collect()
    parts = {r.part for r in (few if len(few) <= LISTED else wanted.select("part").distinct().collect())}
    rows = stored.filter(F.col("part").isin(list(parts)))
    if len(few) <= LISTED:
        found = rows.filter(F.col("declaration_no").isin([r.declaration_no for r in few]))
    else:
        found = rows.join(wanted, ["part", "declaration_no"], "left_semi")
    return found.select(*[c for c in stored.columns if c != "part"])


def find_declarations(spark: SparkSession, data_dir: str, numbers: Iterable[str | None] | None = None,
                      store_dir: str | None = None) -> DataFrame:
    """All declarations that bear one of ``numbers``, by default those in received fact files.

    The fact is stored by number first, unless ``store_dir`` holds it already.
    """
    configure(spark)
    wh = Warehouse(spark, data_dir)
    path = f"{store_dir or run_dir(spark, 'by-number')}/declarations"
    columns = wh.table("declarations").columns
    if not storage.complete(spark, path):
        store_by_number(wh.fact(columns), path)
    if numbers is None:
        wanted = loading.typed_fact_upload_rows(wh.table("csv_uploads"))
    else:
        wanted = spark.createDataFrame([(n,) for n in numbers], "declaration_no string")
    schema = wh.table("declarations").withColumn("part", F.lit(0)).schema
    return look_up(spark.read.schema(schema).parquet(path), wanted).select(*columns)


# --- by id ---------------------------------------------------------------------------

def store_by_id(rows: DataFrame, path: str, buckets: int = BUCKETS) -> DataFrame:
    """Write declarations as a bucketed table at ``path`` and return it."""
    name = f"declarations_{uuid.uuid4().hex[:12]}"
    rows.repartition(buckets, "declaration_id").write.bucketBy(buckets, "declaration_id").sortBy("declaration_id").option(
        "path", path).saveAsTable(name)
    return rows.sparkSession.table(name)


def new_arrivals(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Declarations of ``batch`` whose id is not in a fact stored by id; only the batch is shuffled."""
    return batch.distinct().join(stored.select("declaration_id").hint("merge"), "declaration_id", "left_anti")


def bucketed_fact(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the received declarations by id, as delivered, and return each once."""
    configure(spark)
    received = Warehouse(spark, data_dir).table("declarations")
    return store_by_id(received, f"{out_dir or run_dir(spark, 'by-id')}/declarations").distinct()
