"""Removing passages that repeat an earlier document, found in suffix order.

A byte goes if it lies in a string of ``length`` bytes that also starts in a document
with a smaller id.  No single machine can sort the suffixes of a large corpus, so the
strings are dealt out by content first: each belongs to its anchor, the smallest hash
of its short grams.  Neighbouring strings mostly share an anchor and travel as one run.
Equal strings have equal anchors and meet in one group, where they are put in suffix
order and previous and next smaller documents give the earlier matches.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tariffa.llm.common import raw_text, table

LENGTH = 50
GRAM = 16
SLOT_BITS = 28
# A task puts the strings of one anchor in order together.  A document brings as many as a gram has
# places in a string; beyond this many documents they take over 32 MiB, before any copies.
CROWDED = (32 << 20) // ((LENGTH - GRAM + 1) * LENGTH)
RUN_LIMIT = 256
SLICE_BYTES = 1 << 20
NO_ID = (1 << 63) - 1
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
SLOT_PARTS = 256
RUNS = "bucket long, docs binary, rows binary, starts binary, sizes binary, anchors binary, size long, body binary"


Span = tuple[int, int, int, int]  # document, row key, start and stop


class Runs(NamedTuple):
    """Neighbouring strings with one anchor: row of the batch, bytes covered, anchor."""

    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray


def _gram_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` bytes in a row (a power of two), by doubling."""
    hashes, width, factor = codes.astype(np.uint64) + np.uint64(1), 1, _BASE
    while width < size:
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        width, factor = 2 * width, factor * factor & _MASK
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(32))


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    width = 1
    while 2 * width <= size:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    rest = size - width
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def anchored_runs(texts: list[bytes], length: int = LENGTH, gram: int = GRAM) -> tuple[bytes, np.ndarray, Runs]:
    """The joined texts, where each begins, and the runs that hold all their strings."""
    sizes = np.array([len(t) for t in texts], np.int64)
    body, ends = b"".join(texts), np.cumsum(sizes)
    begins = ends - sizes
    none = np.zeros(0, np.int64)
    if len(body) < length:
        return body, begins, Runs(none, none, none, none.astype(np.uint64))
    anchors = _sliding_min(_gram_hashes(np.frombuffer(body, np.uint8), gram), length - gram + 1)
    inside = np.zeros(len(anchors) + 1, np.int8)
    long = sizes >= length
    np.add.at(inside, begins[long], 1)
    np.add.at(inside, ends[long] - length + 1, -1)
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    new = np.ones(len(anchors), bool)
    new[1:] = anchors[1:] != anchors[:-1]
    new[begins[long]] = True
    new[1:] |= inside[1:] != inside[:-1]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(anchors))
    use = inside[first]
    first, last = first[use], last[use]
    pieces = (last - first - 1) // RUN_LIMIT + 1
    if pieces.max(initial=1) > 1:
        step = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        last = np.minimum(np.repeat(last, pieces), np.repeat(first, pieces) + (step + 1) * RUN_LIMIT)
        first = np.repeat(first, pieces) + step * RUN_LIMIT
    row = np.searchsorted(ends, first, side="right")
    return body, begins, Runs(row, first, last + length - 1, anchors[first])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Ids with row keys, and texts, in portions of bounded size; a longer text comes alone."""
    for batch in batches:
        ids, texts, held = [], [], 0
        for doc, row, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            text = text.as_py()
            if texts and held + len(text) > SLICE_BYTES:
                yield np.array(ids, np.int64), texts
                ids, texts, held = [], [], 0
            ids.append((doc, row))
            texts.append(text)
            held += len(text)
        if texts:
            yield np.array(ids, np.int64), texts


def _slots(anchors: np.ndarray, bits: int) -> np.ndarray:
    return (anchors * np.uint64(_BASE)) >> np.uint64(64 - bits)


def repeated_anchors(docs: DataFrame, length: int, bits: int, crowded: int) -> tuple[np.ndarray, np.ndarray]:
    """Which hashed anchors are in more than one document (bits), and which in over ``crowded``.

    The bit set's size is fixed.  When anchors outnumber its slots, more runs pass for
    repeated than are, which costs traffic and changes no result.
    """
    parts = min(SLOT_PARTS, (1 << bits) // 8)
    width = (1 << bits) // parts

    def scan(batches):
        for ids, texts in _slices(batches):
            runs = anchored_runs(texts, length)[2]
            own = np.unique((runs.row.astype(np.uint64) << np.uint64(bits)) | _slots(runs.anchor, bits))
            slots = np.sort((own & np.uint64((1 << bits) - 1)).astype(np.uint32))
            cuts = np.searchsorted(slots, np.arange(parts + 1) * width)
            yield pa.record_batch({
                "part": pa.array(range(parts), pa.int64()),
                "slots": pa.array([slots[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())})

    def count(batches):
        def counted(part: int, counts: np.ndarray) -> pa.RecordBatch:
            often = np.flatnonzero(counts > crowded) + part * width
            return pa.record_batch({
                "part": pa.array([part], pa.int64()),
                "twice": pa.array([np.packbits(counts > 1).tobytes()], pa.binary()),
                "crowd": pa.array([often.astype(np.int64).tobytes()], pa.binary())})

        current, counts = None, np.zeros(width, np.int64)
        for batch in batches:
            for part, slots in zip(batch.column(0).to_pylist(), batch.column(1)):
                if part != current:
                    if current is not None:
                        yield counted(current, counts)
                    current = part
                    counts[:] = 0
                np.add.at(counts, np.frombuffer(slots.as_py(), np.uint32) - np.uint32(part * width), 1)
        if current is not None:
            yield counted(current, counts)

    # Sorted, a task holds the counts of one part at a time.
    rows = docs.mapInArrow(scan, "part long, slots binary").repartition("part").sortWithinPartitions("part").mapInArrow(
        count, "part long, twice binary, crowd binary").collect()
    twice = np.zeros((parts, width // 8), np.uint8)
    for r in rows:
        twice[r.part] = np.frombuffer(r.twice, np.uint8)
    crowd = np.frombuffer(b"".join(bytes(r.crowd) for r in rows), np.int64)
    return twice.ravel(), np.sort(crowd)


def _has(bitset: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bitset[slots >> np.uint64(3)] >> (np.uint8(7) - (slots & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)


def _earlier_in_suffix_order(strings: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which strings have a previous or next neighbour of equal content and smaller document."""
    order = np.argsort(strings, kind="stable")
    ranked, (_, rank) = strings[order], np.unique(docs[order], return_inverse=True)
    group = np.concatenate(([0], np.cumsum(ranked[1:] != ranked[:-1])))
    span = rank.max() + 1
    ahead = rank - group * span  # falls from group to group, so a running minimum starts anew in each
    behind = (rank + group * span)[::-1]
    previous = np.minimum.accumulate(ahead) < ahead
    following = (np.minimum.accumulate(behind) < behind)[::-1]
    found = np.zeros(len(docs), bool)
    found[order] = previous | following
    return found


def _first_documents(keys: list[tuple[int, bytes]], docs: list[int]) -> dict[tuple[int, bytes], int]:
    first: dict[tuple[int, bytes], int] = {}
    for key, doc in zip(keys, docs):
        if first.setdefault(key, doc) > doc:
            first[key] = doc
    return first


def _repeats(keys: list[tuple[int, bytes]], docs: list[int], rows: np.ndarray, starts: list[int],
             length: int) -> Iterator[Span]:
    """What repeats an earlier document, among keyed runs of one group."""
    first = _first_documents(keys, docs)
    variants = Counter(anchor for anchor, _ in first)
    open_docs, open_rows, open_starts, open_runs = [], [], [], []
    for i, (key, doc, start) in enumerate(zip(keys, docs, starts)):
        if first[key] < doc:
            yield doc, int(rows[i]), start, start + len(key[1])
        elif variants[key[0]] > 1:  # equal only in part to other runs of its anchor
            open_docs.append(doc)
            open_rows.append(rows[i])
            open_starts.append(start)
            open_runs.append(key[1])
    if not open_runs:
        return
    sizes = np.array([len(r) for r in open_runs], np.int64)
    strings = sizes - length + 1
    row = np.repeat(np.arange(len(sizes)), strings)
    at = np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings)
    body = np.frombuffer(b"".join(open_runs), np.uint8)
    windows = np.lib.stride_tricks.sliding_window_view(body, length)[(np.cumsum(sizes) - sizes)[row] + at]
    owner = np.array(open_docs, np.int64)[row]
    found = _earlier_in_suffix_order(np.ascontiguousarray(windows).view(f"S{length}").ravel(), owner)
    begin = np.array(open_starts, np.int64)[row[found]] + at[found]
    yield from zip(owner[found].tolist(), np.array(open_rows, np.int64)[row[found]].tolist(), begin.tolist(), (begin + length).tolist())


def _merged(spans: list[Span]) -> Iterator[Span]:
    """Overlapping and touching spans of a row as one."""
    owner = start = stop = None
    for doc, row, a, b in sorted(spans):
        if (doc, row) == owner and a <= stop:
            stop = max(stop, b)
        else:
            if owner is not None:
                yield *owner, start, stop
            owner, start, stop = (doc, row), a, b
    if owner is not None:
        yield *owner, start, stop


def _span_rows(spans: list[Span], groups: int) -> dict[int, bytes]:
    """Spans packed by group of rows."""
    flat = np.array(list(_merged(spans)), np.int64).reshape(-1, 4)
    group = flat[:, 1] % groups
    order = np.argsort(group, kind="stable")
    names, cuts = np.unique(group[order], return_index=True)
    return {int(g): flat[order[a:b]].tobytes() for g, a, b in zip(names, cuts, [*cuts[1:], len(flat)])}


def _run_rows(keys, docs, rows, starts, groups: int) -> pa.RecordBatch:
    """Runs packed by the group that their anchor belongs to."""
    anchors = np.array([k[0] for k in keys], np.uint64)
    group = (anchors % np.uint64(groups)).astype(np.int64)
    order = np.argsort(group, kind="stable")
    names, cuts = np.unique(group[order], return_index=True)
    docs, rows, anchors = np.array(docs, np.int64)[order], np.array(rows, np.int64)[order], anchors[order]
    starts = np.array(starts, np.int32)[order]
    runs = [keys[i][1] for i in order.tolist()]
    sizes = np.array([len(r) for r in runs], np.int32)
    cuts = list(zip(cuts, [*cuts[1:], len(keys)]))
    packed = {name: pa.array([part[a:b].tobytes() for a, b in cuts], pa.binary()) for name, part in
              (("docs", docs), ("rows", rows), ("starts", starts), ("sizes", sizes), ("anchors", anchors))}
    bodies = [b"".join(runs[a:b]) for a, b in cuts]
    return pa.record_batch({
        "bucket": pa.array(names, pa.int64()), **packed, "size": pa.array(map(len, bodies), pa.int64()),
        "body": pa.array([pa.compress(body, "zstd", asbytes=True) for body in bodies], pa.binary())})


def repeated_spans(docs: DataFrame, length: int, groups: int, doc_groups: int, bits: int, crowded: int) -> DataFrame:
    """Byte spans that repeat earlier documents: ``doc_group`` and packed spans."""
    seen = docs.sparkSession.sparkContext.broadcast(repeated_anchors(docs, length, bits, crowded))

    def deal(batches):
        twice, crowd = seen.value
        for ids, texts in _slices(batches):
            body, begins, runs = anchored_runs(texts, length)
            slots = _slots(runs.anchor, bits)
            keep = _has(twice, slots)
            owners, offsets = ids[runs.row[keep]].tolist(), begins[runs.row[keep]].tolist()
            keys, docs_, rows, starts = [], [], [], []
            for (doc, row), offset, a, b, anchor, common in zip(
                    owners, offsets, runs.start[keep].tolist(), runs.stop[keep].tolist(),
                    runs.anchor[keep].tolist(), np.isin(slots[keep].astype(np.int64), crowd).tolist()):
                if not common:
                    keys.append((anchor, body[a:b]))
                    docs_.append(doc)
                    rows.append(row)
                    starts.append(a - offset)
                    continue
                for i in range(a, b - length + 1):  # spread by content, as one group can't hold them all
                    string = body[i:i + length]
                    keys.append((xxh64_intdigest(string), string))
                    docs_.append(doc)
                    rows.append(row)
                    starts.append(i - offset)
            # Repeats within this portion are settled here; only first documents travel on.
            first = _first_documents(keys, docs_)
            done = [(doc, row, start, start + len(key[1]))
                    for key, doc, row, start in zip(keys, docs_, rows, starts) if first[key] < doc]
            if done:
                packed = _span_rows(done, doc_groups)
                yield pa.record_batch({"bucket": pa.array(list(packed), pa.int64()), **{
                    name: pa.nulls(len(packed), pa.binary()) for name in ("docs", "rows", "starts", "sizes", "anchors")},
                    "size": pa.nulls(len(packed), pa.int64()), "body": pa.array(list(packed.values()), pa.binary())})
            left = [x for x in zip(keys, docs_, rows, starts) if first[x[0]] == x[1]]
            if left:
                yield _run_rows(*zip(*left), groups)

    def meet(group: pa.Table) -> pa.Table:
        keys, docs_, rows, starts, spans = [], [], [], [], []
        for i in range(len(group)):
            row = {name: group.column(name)[i].as_py() for name in group.column_names}
            if row["docs"] is None:
                spans += map(tuple, np.frombuffer(row["body"], np.int64).reshape(-1, 4).tolist())
                continue
            docs_ += np.frombuffer(row["docs"], np.int64).tolist()
            rows.append(np.frombuffer(row["rows"], np.int64))
            starts += np.frombuffer(row["starts"], np.int32).tolist()
            ends = np.cumsum(np.frombuffer(row["sizes"], np.int32), dtype=np.int64).tolist()
            body = pa.decompress(row["body"], row["size"], "zstd", asbytes=True)
            keys += zip(np.frombuffer(row["anchors"], np.uint64).tolist(), [body[a:b] for a, b in zip([0, *ends], ends)])
        if keys:
            spans += _repeats(keys, docs_, np.concatenate(rows), starts, length)
        packed = _span_rows(spans, doc_groups)
        return pa.table({"doc_group": pa.array(list(packed), pa.int64()), "spans": pa.array(list(packed.values()), pa.binary())})

    return docs.mapInArrow(deal, RUNS).groupBy("bucket").applyInArrow(meet, "doc_group long, spans binary")


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text",
                   bits: int = SLOT_BITS, crowded: int = CROWDED) -> DataFrame:
    """Whole texts as UTF-8 bytes without what an earlier document already says.

    Every string of ``length`` bytes that also starts in a document with a smaller id is
    removed; overlaps count, and all are judged on the texts as given.  Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``, the
    remaining bytes, for every row.  Null texts are empty; documents without an id come
    after all others; rows that repeat an id never repeat each other.
    """
    spark = docs.sparkSession
    doc_groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc"),
                       raw_text(F.col(text_col)).alias("body"))
    # Ids can be missing or repeat, so spans find their row by id and content: equal rows lose the same.
    rows = rows.select("doc", F.xxhash64("doc", "body").alias("row"), "body")
    spans = repeated_spans(rows, length, 4 * doc_groups, doc_groups, bits, crowded)

    def cut(texts: pa.Table, found: pa.Table) -> pa.Table:
        by_row: dict[tuple[int, int], list[Span]] = {}
        for packed in found.column("spans").to_pylist():
            for doc, row, start, stop in np.frombuffer(packed, np.int64).reshape(-1, 4).tolist():
                by_row.setdefault((doc, row), []).append((doc, row, start, stop))
        out = []
        for doc, row, text in zip(*(texts.column(name).to_pylist() for name in ("doc", "row", "body"))):
            gone = list(_merged(by_row.get((doc, row), [])))
            edges = [0, *(x for *_, start, stop in gone for x in (start, stop)), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            out.append((None if doc == NO_ID else doc, len(text), len(text) - len(kept), len(gone), kept))
        columns = zip(*out) if out else [[]] * 5
        return pa.table([pa.array(c, t) for c, t in zip(columns, (
            pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    grouped = rows.withColumn("doc_group", F.pmod("row", F.lit(doc_groups)))
    return grouped.groupBy("doc_group").cogroup(spans.groupBy("doc_group")).applyInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every stored document repeats earlier ones, with a digest of what remains."""
    return remove_repeats(table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
