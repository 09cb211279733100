"""Dropping lines that many documents share, such as menus, notices and licence headers.

Two Bloom filters over all lines, one for lines seen once and one for lines seen again,
tell which lines may repeat.  Only those are shuffled: their counts confirm the repeats
and name the document that keeps the line.  Documents without a suspected line pass
straight through.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tariffa.llm.common import raw_text, stored, table

MIN_CHARS = 40
MIN_DOCS = 5
# Each filter has 2^29 bits (64 MiB), in parts that are merged apart from each other.
FILTER_BITS = 29
PART_BITS = 19
# A line in over one of so many counted places is joined by broadcast; there are at most as many such lines.
COMMON = 1000
_CONTINUATION = bytes(range(0x80, 0xC0))

ROWS = 1024  # texts looked at together
Batches = Iterator[pa.RecordBatch]


def _portions(batches: Batches) -> Batches:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS)


def line_keys(text: bytes) -> list[bytes]:
    """Every line without white space at its ends, A-Z in lower case."""
    return [line.strip() for line in text.lower().split(b"\n")]


def _long(key: bytes, chars: int) -> bool:
    return len(key) >= chars and (key.isascii() or len(key.translate(None, _CONTINUATION)) >= chars)


def _digest(key: bytes) -> bytes:
    return blake2b(key, digest_size=16).digest()


# --- the two filters ---------------------------------------------------------------

def _slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Two bits for every hash, both in the same part of the filter."""
    part_bits = min(PART_BITS, bits)
    part = (hashes >> np.uint64(64 - bits)) >> np.uint64(part_bits) << np.uint64(part_bits)
    inside = np.uint64((1 << part_bits) - 1)
    return np.stack([part | hashes & inside, part | hashes >> np.uint64(part_bits) & inside]).astype(np.int64)


def _has(bitmap: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bitmap[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).all(axis=0)


def _put(bitmap: np.ndarray, slots: np.ndarray) -> None:
    np.bitwise_or.at(bitmap, slots.ravel() >> 3, np.uint8(1) << (slots.ravel() & 7).astype(np.uint8))


def _packed(bitmap: np.ndarray) -> bytes:
    return pa.compress(bitmap, "zstd", asbytes=True)


def _bitmap(packed: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, size, "zstd"), np.uint8)


def repeated_line_filter(texts: DataFrame, min_chars: int = MIN_CHARS, bits: int = FILTER_BITS) -> np.ndarray:
    """A Bloom filter of the lines that more than one row of ``texts`` (one binary column) holds.

    It never misses one.  Its size is fixed: when lines far outnumber its bits, more lines pass
    for repeated than are, which costs traffic and changes no result.
    """
    size = 1 << min(PART_BITS, bits) - 3

    def scan(batches: Batches) -> Batches:
        once, twice = np.zeros(1 << bits - 3, np.uint8), np.zeros(1 << bits - 3, np.uint8)
        for batch in _portions(batches):
            found = [xxh64_intdigest(key) for text in batch.column(0)
                     for key in set(line_keys(text.as_py())) if _long(key, min_chars)]
            hashes, times = np.unique(np.array(found, np.uint64), return_counts=True)
            slots = _slots(hashes, bits)
            _put(twice, slots[:, (times > 1) | _has(once, slots)])
            _put(once, slots)
        for part, (a, b) in enumerate(zip(once.reshape(-1, size), twice.reshape(-1, size))):
            if a.any():
                yield pa.record_batch({"part": [part], "once": [_packed(a)],
                                       "twice": [_packed(b)]})

    def merge(batches: Batches) -> Batches:
        held: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for part, a, b in zip(*(column.to_pylist() for column in batch.columns)):
                once, twice = held.setdefault(part, (np.zeros(size, np.uint8), np.zeros(size, np.uint8)))
                a = _bitmap(a, size)
                twice |= _bitmap(b, size) | once & a
                once |= a
        for part, (_, twice) in held.items():
            yield pa.record_batch({"part": [part], "twice": [_packed(twice)]})

    merged = texts.mapInArrow(scan, "part long, once binary, twice binary").repartition("part").mapInArrow(
        merge, "part long, twice binary").collect()
    twice = np.zeros((1 << bits - 3) // size * size, np.uint8).reshape(-1, size)
    for part, packed in merged:
        twice[part] = _bitmap(bytes(packed), size)
    return twice.ravel()


# --- suspected lines -----------------------------------------------------------------

def _marker(repeated, min_chars: int, bits: int, suspected: bool) -> Callable[[Batches], Batches]:
    """Documents with suspected lines and those lines' digests, or the documents without any."""
    def mark(batches: Batches) -> Batches:
        for batch in _portions(batches):
            keys = [[k for k in set(line_keys(text.as_py())) if _long(k, min_chars)] for text in batch.column(1)]
            flat = [key for own in keys for key in own]
            known = iter(_has(repeated.value, _slots(np.array([xxh64_intdigest(k) for k in flat], np.uint64), bits)).tolist())
            suspects = [[_digest(key) for key in own if next(known)] for own in keys]
            chosen = pa.array([bool(s) == suspected for s in suspects], pa.bool_())
            yield pa.record_batch({
                "doc_id": batch.column(0), "body": batch.column(1),
                "n_lines": pa.array([text.as_py().count(b"\n") + 1 for text in batch.column(1)], pa.int64()),
                "suspects": pa.array(suspects, pa.list_(pa.binary()))}).filter(chosen)

    return mark


def _remover(min_chars: int) -> Callable[[Batches], Batches]:
    def remove(batches: Batches) -> Batches:
        for batch in _portions(batches):
            texts = []
            for text, digests in zip(batch.column(1), batch.column(3).to_pylist()):
                text, gone = text.as_py(), set(digests or ())
                texts.append([line for line, key in zip(text.split(b"\n"), line_keys(text))
                              if not (_long(key, min_chars) and _digest(key) in gone)])
            yield pa.record_batch({
                "doc_id": batch.column(0), "body": pa.array([b"\n".join(lines) for lines in texts], pa.binary()),
                "n_lines": batch.column(2), "n_kept": pa.array([len(lines) for lines in texts], pa.int64())})

    return remove


def rows_among(rows: DataFrame, bits: int) -> Column:
    """A condition on ``row`` that holds for all ``rows`` and, by a bitmap of fixed size, for few others."""
    slot = F.pmod(F.xxhash64("row"), F.lit(1 << bits)) + 1
    parts = rows.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bitmap")).collect()
    whole = np.zeros(((1 << bits) // 32768 + 1, 4096), np.uint8)
    for part, bitmap in parts:
        whole[part - 1] = np.frombuffer(bitmap, np.uint8)
    held = rows.sparkSession.sparkContext.broadcast(whole.ravel())

    def among(slots: pa.Array) -> pa.Array:
        return pa.array(_has(held.value, slots.to_numpy()[None] - 1))

    return F.arrow_udf(among, "boolean")(slot)


def drop_shared_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS, id_col: str = "doc_id",
                      text_col: str = "text", filter_bits: int = FILTER_BITS) -> DataFrame:
    """Drop lines of ``min_chars`` or more characters that ``min_docs`` or more documents hold.

    Lines are equal when identical without white space at their ends and with A-Z in lower
    case.  The document with the largest id keeps its copies.  Returns one row per input row:
    ``doc_id``, ``n_lines`` (before dropping), ``n_dropped`` and the remaining ``text``.  Null
    and empty texts are one empty line.  Every row is a document of its own: rows that repeat
    the largest id all keep the line, and so do all rows when none of them has an id.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), raw_text(F.col(text_col)).alias("body"))
    repeated = docs.sparkSession.sparkContext.broadcast(
        repeated_line_filter(rows.select("body"), min_chars, filter_bits))
    marked = "doc_id long, body binary, n_lines long, suspects array<binary>"
    clean = rows.mapInArrow(_marker(repeated, min_chars, filter_bits, False), marked)
    suspected = stored(rows.mapInArrow(_marker(repeated, min_chars, filter_bits, True), marked).withColumn(
        "row", F.monotonically_increasing_id()), "suspected-lines")

    held = suspected.select("row", "doc_id", F.explode("suspects").alias("key"))
    shared = stored(held.groupBy("key").agg(F.count(F.lit(1)).alias("docs"), F.max("doc_id").alias("keeper")).filter(
        F.col("docs") >= min_docs), "shared-lines")
    places = shared.agg(F.sum("docs")).first()[0] or 0
    often = F.col("docs") * COMMON > places
    common = F.broadcast(shared.filter(often))
    lost = held.join(common, "key").unionByName(
        held.join(common, "key", "left_anti").join(shared.filter(~often), "key"))
    dropped = stored(lost.filter(~F.col("doc_id").eqNullSafe(F.col("keeper"))).groupBy("row").agg(
        F.collect_list("key").alias("gone")), "lines-to-drop")

    # Only texts that lose lines, and few others, are shuffled to meet their lines.  The merge join
    # keeps to that at every size.
    columns, loses = ("doc_id", "body", "n_lines"), rows_among(dropped, filter_bits - 2)
    whole = clean.select(*columns).unionByName(suspected.filter(~loses).select(*columns))
    cut = suspected.filter(loses).join(dropped.hint("merge"), "row", "left").select(*columns, "gone").mapInArrow(
        _remover(min_chars), "doc_id long, body binary, n_lines long, n_kept long")
    return whole.withColumn("n_kept", F.col("n_lines")).unionByName(cut).select(
        "doc_id", "n_lines", (F.col("n_lines") - F.col("n_kept")).alias("n_dropped"), F.col("body").cast("string").alias("text"))


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every stored document its lines, how many of them go, and the SHA-256 of the rest."""
    return drop_shared_lines(table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
