"""Secrets in text, judged by how many owners across the corpus hold the same value.

A credential copied into the texts of many owners is a documentation example; one that
a single owner holds looks live.  All of it is built-in column functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffa.llm.common import stored, table

MAX_LIVE_OWNERS = 2
BLOCK = 128


@dataclass(frozen=True)
class Kind:
    """A pattern, the group that holds the secret value and the value's least length."""

    name: str
    pattern: str
    group: int
    least: int


BASE_KINDS = (
    Kind("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    # A run too short for its kind holds no other match, so the length can be in the pattern.
    Kind("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    Kind("hex", r"(?<![0-9a-f])[0-9a-f]{16,}", 0, 16),
)
# Long runs that mix capitals, small letters and digits, whatever stands before them.
MIXED = Kind("mixed", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}", 0, 24)


def _place(lengths: Column, start: Column) -> Column:
    """Running (start, end) of matches, each given as the gap before it and its own length."""
    empty = F.array().cast("array<struct<start:int,end:int>>")
    return F.aggregate(lengths, F.struct(start.alias("at"), empty.alias("spans")), lambda acc, x: F.struct(
        (acc["at"] + x["gap"] + x["match"]).alias("at"),
        F.concat(acc["spans"], F.array(F.struct(
            (acc["at"] + x["gap"]).alias("start"),
            (acc["at"] + x["gap"] + x["match"]).alias("end")))).alias("spans")))


def _spans(kind: Kind, order: int, found: Column, values: Column, gaps: Column) -> Column:
    """Matches of one kind with code point positions, from the text between the matches."""
    lengths = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda gap, match: F.struct(
        F.length(gap).alias("gap"), F.length(match).alias("match")))
    # Appending copies the array, so long lists are placed block by block.
    blocks = F.transform(F.sequence(F.lit(0), F.size(found) - 1, F.lit(BLOCK)),
                         lambda first: F.slice(lengths, first + 1, BLOCK))
    empty = F.array().cast("array<struct<start:int,end:int>>")
    placed = F.aggregate(
        blocks, F.struct(F.lit(0).alias("at"), empty.alias("spans")),
        lambda acc, block: F.transform(F.array(_place(block, acc["at"])), lambda done: F.struct(
            done["at"].alias("at"), F.concat(acc["spans"], done["spans"]).alias("spans")))[0],
        lambda acc: acc["spans"])
    full = F.zip_with(placed, values, lambda span, value: F.struct(
        span["start"].alias("start"), F.lit(order).alias("kind_order"), span["end"].alias("end"),
        F.lit(kind.name).alias("kind"), value.alias("value")))
    return F.filter(full, lambda x: F.length(x["value"]) >= kind.least)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda x: F.concat_ws(
        ":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def candidates(docs: DataFrame, id_col: str, text_col: str, owner: Column, repository: Column) -> DataFrame:
    """Per document the base spans and the mixed runs outside them, each with its value's hash."""
    rows = docs.select(F.col(id_col).alias("doc_id"), owner.cast("string").alias("owner"),
                       repository.cast("string").alias("repository"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    kinds = (*BASE_KINDS, MIXED)
    rows = rows.select("*", *[F.regexp_extract_all("body", F.lit(k.pattern), 0).alias(f"{k.name}_all") for k in kinds])
    rows = rows.select("*", *[
        F.when(F.size(f"{k.name}_all") > 0, _spans(
            k, i, F.col(f"{k.name}_all"),
            F.regexp_extract_all("body", F.lit(k.pattern), k.group) if k.group else F.col(f"{k.name}_all"),
            F.split("body", k.pattern, -1))).alias(k.name) for i, k in enumerate(kinds)])
    none = F.array().cast("array<struct<start:int,kind_order:int,end:int,kind:string,value:string>>")
    rows = rows.select("doc_id", "owner", "repository", *[F.coalesce(F.col(k.name), none).alias(k.name) for k in kinds])
    rows = rows.withColumn("base", F.concat(*[F.col(k.name) for k in BASE_KINDS]))
    extra = F.filter("mixed", lambda m: m["value"].rlike("[A-Z]") & m["value"].rlike("[a-z]") & m["value"].rlike("[0-9]")
                     & ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
    hashed = F.transform(F.concat("base", extra), lambda x: F.struct(
        x["start"].alias("start"), x["kind_order"].alias("kind_order"), x["end"].alias("end"),
        x["kind"].alias("kind"), F.sha2(x["value"].cast("binary"), 256).alias("value_hash")))
    return rows.select(
        "doc_id", "owner", "repository", *[F.size(k.name).cast("long").alias(f"n_{k.name}") for k in BASE_KINDS],
        F.sha2(_joined(F.col("base")).cast("binary"), 256).alias("base_sha256"), hashed.alias("found"))


def ownership(found: DataFrame) -> DataFrame:
    """Distinct owners and repositories of every secret value, counted in steps that combine early."""
    held = found.select("owner", "repository", F.explode("found.value_hash").alias("value_hash"))
    pairs = held.groupBy("value_hash", "owner", "repository").agg(F.count(F.lit(1)).alias("times"))
    owners = pairs.groupBy("value_hash", "owner").agg(
        F.count(F.lit(1)).alias("repositories"), F.sum("times").alias("times"))
    return owners.groupBy("value_hash").agg(
        F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"), F.sum("times").alias("times"))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner: Column | None = None,
                 repository: Column | None = None, max_live_owners: int = MAX_LIVE_OWNERS) -> DataFrame:
    """Find secrets in whole texts and tell live-looking ones from examples.

    ``owner`` defaults to the column ``source`` and ``repository`` to its texts in one
    ``lang``.  Returns one row for every row given, whatever its id: counts per base kind,
    ``base_sha256`` over the base spans, and ``findings``, an array
    of (start, kind_order, end, kind, value_hash, owners, repositories, live).  Mixed runs are
    findings only where they look live: held by ``max_live_owners`` owners at most.  Null
    and empty texts have none; a null owner counts as one owner.
    """
    owner = F.col("source") if owner is None else owner
    repository = F.col("lang") if repository is None else repository
    found = stored(candidates(docs, id_col, text_col, owner, repository).withColumn(
        "row", F.monotonically_increasing_id()), "secret-candidates")
    keys = ["row", "doc_id", *[f"n_{k.name}" for k in BASE_KINDS], "base_sha256"]
    spans = found.filter(F.size("found") > 0).select(*keys, F.inline("found"))
    judged = spans.join(ownership(found), "value_hash").withColumn("live", F.col("owners") <= max_live_owners)
    kept = F.when((F.col("kind") != MIXED.name) | F.col("live"), F.struct(
        "start", "kind_order", "end", "kind", "value_hash", "owners", "repositories", "live"))
    with_findings = judged.groupBy(*keys).agg(F.array_sort(F.collect_set(kept)).alias("findings"))
    without = found.filter(F.size("found") == 0).select(*keys)
    return with_findings.unionByName(without, allowMissingColumns=True).drop("row").withColumn(
        "findings", F.coalesce("findings", F.array().cast(with_findings.schema["findings"].dataType)))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every stored document: counts, spans, and how many look live or like examples."""
    scanned = scan_secrets(table(spark, data_dir, "documents"))
    live = F.size(F.filter("findings", lambda x: x["live"])).cast("long")
    return scanned.select(
        "doc_id", *[f"n_{k.name}" for k in BASE_KINDS], "base_sha256", _joined(F.col("findings")).alias("spans"),
        live.alias("n_live"), (F.size("findings") - live).alias("n_examples"))
