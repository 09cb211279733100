"""CSV uploads: files received as rows of ``csv_uploads`` (one file per row).

Splitting a file into records is the one step Spark has no built-in for when
the text sits in a column (quoted fields may hold commas and newlines), so a
vectorised pandas UDF runs Python's C csv reader over each file's text.
Everything after that -- header matching, typing, checks, deduplication --
is DataFrame work on exploded records, distributed across the cluster.
"""

from __future__ import annotations

import csv
import io

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from ..schemas import Table

PARSED = StructType([
    StructField("header", ArrayType(StringType())),
    StructField("records", ArrayType(ArrayType(StringType()))),
])


# A field may be as long as its file.
FIELD_LIMIT = (1 << 31) - 1


def split_csv(text: str | None) -> dict:
    """Header and data records of one CSV text; blank lines and a leading byte-order mark are skipped."""
    if text is None:
        return {"header": [], "records": []}
    if text.startswith("\ufeff"):
        text = text[1:]
    csv.field_size_limit(FIELD_LIMIT)
    rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    if not rows:
        return {"header": [], "records": []}
    return {"header": rows[0], "records": rows[1:]}


@F.pandas_udf(PARSED)
def parse_csv_text(content: pd.Series) -> pd.DataFrame:
    parsed = [split_csv(t) for t in content]
    return pd.DataFrame({
        "header": [p["header"] for p in parsed],
        "records": [p["records"] for p in parsed],
    })


def upload_files(uploads: DataFrame, target: str | None = None) -> DataFrame:
    """One row per upload with its parsed header, records and record count."""
    df = uploads if target is None else uploads.filter(F.col("target_table") == target)
    parsed = df.select(
        "upload_id", "target_table", "file_name", "received_at",
        parse_csv_text(F.col("content")).alias("p"),
    )
    return parsed.select(
        "upload_id", "target_table", "file_name", "received_at",
        F.col("p.header").alias("header"),
        F.col("p.records").alias("records"),
        F.size("p.records").cast("bigint").alias("rows_read"),
    )


def upload_records(files: DataFrame, table: Table) -> DataFrame:
    """One row per data record: upload columns, ``record_no`` from 1, and its fields for ``table``.

    For every column there are ``has_<name>`` (the header names it), ``raw_<name>`` (the text;
    NULL when blank or absent) and ``value_<name>`` (typed; NULL when it does not parse).  They
    are chosen in steps, so that each is worked out once, however many checks use it.
    """
    cols = [c for c in table.columns if not c.generated]
    own = ["upload_id", "target_table", "file_name", "received_at"]
    placed = files.select(*own, "records", *[
        F.array_position("header", F.lit(c.name)).cast("int").alias(f"place_{c.name}") for c in cols])
    records = placed.select(*own, *[f"place_{c.name}" for c in cols], F.posexplode("records").alias("pos", "fields"))
    own.append("record_no")
    texts = records.withColumn("record_no", (F.col("pos") + 1).cast("int")).select(
        *own, *[(F.col(f"place_{c.name}") > 0).alias(f"has_{c.name}") for c in cols],
        *[F.nullif(F.get("fields", F.col(f"place_{c.name}") - 1), F.lit("")).alias(f"raw_{c.name}") for c in cols])
    return texts.select("*", *[parse_value(F.col(f"raw_{c.name}"), c.dtype).alias(f"value_{c.name}") for c in cols])


# --- typed fields ------------------------------------------------------------

TRUE_WORDS = ("true", "t", "yes", "y", "on", "1")
FALSE_WORDS = ("false", "f", "no", "n", "off", "0")


def parse_value(text: Column, dtype: str) -> Column:
    """Typed value of non-blank text; NULL when it does not parse or is out of range."""
    t = F.trim(text)
    if dtype == "string":
        return text
    if dtype == "boolean":
        low = F.lower(t)
        return F.when(low.isin(list(TRUE_WORDS)), F.lit(True)).when(low.isin(list(FALSE_WORDS)), F.lit(False))
    if dtype == "date":
        return F.try_to_date(t, "yyyy-MM-dd")
    if dtype.startswith("timestamp"):
        return F.try_to_timestamp(t).cast("timestamp_ntz")
    scale = 0
    if dtype.startswith("decimal"):
        scale = int(dtype.split(",")[1].rstrip(")"))
    wide = t.try_cast("decimal(38,18)")
    return F.round(wide, scale).try_cast(dtype)


def typed_columns(table: Table, now: Column, skip: tuple[str, ...] = ()) -> dict[str, Column]:
    """Typed value of every column of ``table`` for the current record.

    Absent columns take their declared default (the load time for audit
    columns); present blank fields are NULL.
    """
    out = {}
    for col in table.columns:
        if col.generated or col.name in skip:
            continue
        parsed = F.col(f"value_{col.name}")
        if col.default is None:
            default = F.lit(None).cast(col.dtype)
        elif col.default == "now":
            default = now.cast(col.dtype)
        else:
            default = F.lit(col.default).cast(col.dtype)
        if col.default == "now":
            out[col.name] = F.coalesce(parsed, default).cast(col.dtype).alias(col.name)
        else:
            out[col.name] = F.when(F.col(f"has_{col.name}"), parsed).otherwise(default).cast(col.dtype).alias(col.name)
    return out


def unparsable(table: Table, skip: tuple[str, ...] = ()) -> Column:
    """True when some non-blank field of a target column fails to parse."""
    bad = F.lit(False)
    for col in table.columns:
        if col.generated or col.name in skip or col.dtype == "string":
            continue
        bad = bad | (F.col(f"raw_{col.name}").isNotNull() & F.col(f"value_{col.name}").isNull())
    return bad


def too_long(table: Table, skip: tuple[str, ...] = ()) -> Column:
    """True when some text exceeds its declared length, trailing spaces aside."""
    bad = F.lit(False)
    for col in table.columns:
        if col.length is None or col.name in skip:
            continue
        bad = bad | (F.coalesce(F.char_length(F.rtrim(F.col(f"raw_{col.name}"))), F.lit(0)) > col.length)
    return bad


def read_csv_files(spark, paths, target_table: str, received_at=None) -> DataFrame:
    """CSV files as upload rows, so files on storage load exactly like received uploads.

    Each file becomes one row (its whole text); ids follow the order of
    ``paths``, and ``received_at`` (default: now) is shared by all files.
    File names must be distinct, as they name the uploads in reports.
    """
    import datetime as dt

    names = [p.rstrip("/").rsplit("/", 1)[-1] for p in paths]
    if len(set(names)) != len(names):
        raise ValueError("CSV files to load must have distinct file names")
    stamp = received_at or dt.datetime.now().replace(microsecond=0)
    ids = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(n), F.lit(i + 1))])
    raw = spark.read.text(list(paths), wholetext=True).select("value", F.col("_metadata.file_name").alias("name"))
    return raw.select(
        F.element_at(ids, F.col("name")).cast("bigint").alias("upload_id"),
        F.lit(target_table).alias("target_table"),
        F.col("name").alias("file_name"),
        F.lit(stamp).cast("timestamp_ntz").alias("received_at"),
        F.col("value").alias("content"),
    )
