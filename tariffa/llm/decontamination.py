"""Finding benchmark passages in documents, exact or slightly edited.

By the q-gram lemma, a passage of m characters found with k edits shares at least
m - q + 1 - k*q of its q-grams with that place, on diagonals (text position minus passage
position) at most k apart.  Shared q-grams are counted in overlapping diagonal bands, and
bands that reach the bound are verified by alignment within the band.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffa.llm.common import table

GRAM = 10
EDIT_SHARE = 0.08
BLOCK_CHARS = 4 << 20
SLICE_CHARS = 1 << 20
_FACTOR = 0x9E3779B97F4A7C15
_SPACE = 32
_GAP = 0xFFFF  # between texts; folded text never holds it
MATCHES = "doc_id long, item_id long, start long, stop long, edits long"


@cache
def _fold_table() -> np.ndarray:
    """Small letters and digits for the basic plane, a space for all other characters."""
    fold = np.full(1 << 16, _SPACE, np.uint32)
    for code in (*range(0xD800), *range(0xE000, _GAP)):
        char = chr(code)
        if char.isalnum():
            low = char.lower()
            fold[code] = ord(low) if len(low) == 1 else code
    return fold


def fold(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Code points without case, signs and repeated spaces, and where each was in the text."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    basic = codes < (1 << 16)
    folded = np.where(basic, _fold_table()[np.where(basic, codes, 0)], codes)
    keep = folded != _SPACE
    keep[1:] |= folded[:-1] != _SPACE
    keep[:1] = folded[:1] != _SPACE
    at = np.flatnonzero(keep)
    if len(at) and folded[at[-1]] == _SPACE:
        at = at[:-1]
    return folded[at], at


def gram_hashes(codes: np.ndarray, gram: int) -> np.ndarray:
    """A hash of every ``gram`` codes in a row."""
    many = max(len(codes) - gram + 1, 0)
    hashes = np.zeros(many, np.uint64)
    for i in range(gram):
        hashes *= np.uint64(_FACTOR)
        hashes += codes[i:i + many]
    return (hashes ^ (hashes >> np.uint64(31))) * np.uint64(_FACTOR)


class Passages(NamedTuple):
    """Folded passages with their edit budgets, and their q-grams sorted by hash."""

    gram: int
    ids: list[int]
    codes: list[np.ndarray]
    budget: np.ndarray
    bound: np.ndarray
    hashes: np.ndarray
    item: np.ndarray
    place: np.ndarray
    seen: np.ndarray


def index_passages(items: list[tuple[int, str]], gram: int = GRAM, edit_share: float = EDIT_SHARE) -> Passages:
    codes = [fold(text or "")[0] for _, text in items]
    sizes = np.array([len(c) for c in codes], np.int64)
    # No larger budget than leaves one q-gram to find.
    budget = np.maximum(np.minimum((edit_share * sizes).astype(np.int64), (sizes - gram) // gram), 0)
    hashes = [gram_hashes(c, gram) for c in codes]
    item = np.repeat(np.arange(len(items)), [len(h) for h in hashes])
    place = np.concatenate([np.arange(len(h)) for h in hashes])
    hashes = np.concatenate(hashes)
    order = np.argsort(hashes, kind="stable")
    seen = np.zeros(1 << 22, bool)
    seen[hashes >> np.uint64(42)] = True
    return Passages(gram, [i for i, _ in items], codes, budget, sizes - gram + 1 - gram * budget,
                    hashes[order], item[order], place[order], seen)


def candidate_bands(codes: np.ndarray, index: Passages) -> list[tuple[int, int]]:
    """(passage, first diagonal) of the bands whose shared q-grams reach the bound.

    Diagonals are counted in cells of k + 1; a band is two cells in a row, so any k + 1
    neighbouring diagonals lie in one band.
    """
    hashes = gram_hashes(codes, index.gram)
    at = np.flatnonzero(index.seen[hashes >> np.uint64(42)])
    low = np.searchsorted(index.hashes, hashes[at], "left")
    many = np.searchsorted(index.hashes, hashes[at], "right") - low
    entry = np.repeat(low, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    item = index.item[entry]
    width = index.budget[item] + 1
    cell = (np.repeat(at, many) - index.place[entry]) // width
    order = np.lexsort((cell, item))
    item, cell = item[order], cell[order]
    edge = np.flatnonzero(np.r_[True, (item[1:] != item[:-1]) | (cell[1:] != cell[:-1])][:len(item)])
    shared = np.diff(np.r_[edge, len(item)])
    item, cell = item[edge], cell[edge]
    beside = (item[1:] == item[:-1]) & (cell[1:] == cell[:-1] + 1)
    shared[:-1] += np.where(beside, shared[1:], 0)
    good = shared >= index.bound[item]
    return list(zip(item[good].tolist(), (cell[good] * (index.budget[item[good]] + 1)).tolist()))


def align(passage: np.ndarray, codes: np.ndarray, first: int, width: int) -> tuple[int, int, int]:
    """(edits, start, stop) of the passage's best place on ``width`` diagonals from ``first``.

    One row of the edit table per character of the passage.  A cell holds the edits so
    far in its upper bits and the diagonal it started on below, so minima keep both.
    """
    size = len(passage)
    text = np.full(size + width, _GAP, np.uint32)
    low, high = max(first, 0), min(first + size + width, len(codes))
    text[low - first:high - first] = codes[low:high]
    edit = 1 << 24
    ramp = np.arange(width) * edit
    cells = np.arange(width)
    for i in range(size):
        skipped = cells[1:] + edit
        cells = cells + np.where(text[i:i + width] == passage[i], 0, edit)
        cells[:-1] = np.minimum(cells[:-1], skipped)
        cells = np.minimum.accumulate(cells - ramp) + ramp
    best = int(cells.argmin())
    return int(cells[best] >> 24), first + int(cells[best] & (edit - 1)), first + best + size


def find_passages(text: str, index: Passages) -> list[tuple[int, int, int, int]]:
    """(item id, start, stop, edits) of the best place of every passage that ``text`` holds."""
    codes, at = fold(text)
    best: dict[int, tuple[int, int, int]] = {}
    overlap = 2 * max(map(len, index.codes), default=0) + index.gram
    for begin in range(0, max(len(codes), 1), SLICE_CHARS):
        part = codes[begin:begin + SLICE_CHARS + overlap]
        for item, first in candidate_bands(part, index):
            passage, budget = index.codes[item], int(index.budget[item])
            # Its q-grams lie in the band; the rest of the place can be up to the budget beside it.
            edits, start, stop = align(passage, part, first - budget, 4 * budget + 2)
            if edits <= budget:
                place = (edits, int(at[begin + start]), int(at[begin + stop - 1]) + 1)
                best[item] = min(best.get(item, place), place)
    return [(index.ids[item], start, stop, edits) for item, (edits, start, stop) in sorted(best.items())]


def passage_blocks(items: DataFrame, id_col: str = "item_id", text_col: str = "text", gram: int = GRAM,
                   edit_share: float = EDIT_SHARE) -> Iterator[Broadcast]:
    """Indexes of the passages, each of a bounded number of characters, sent to all executors."""
    context, block, held = items.sparkSession.sparkContext, [], 0
    for item in items.select(F.col(id_col).cast("long"), text_col).toLocalIterator():
        if block and held + len(item[1] or "") > BLOCK_CHARS:
            yield context.broadcast(index_passages(block, gram, edit_share))
            block, held = [], 0
        block.append(tuple(item))
        held += len(item[1] or "")
    if block:
        yield context.broadcast(index_passages(block, gram, edit_share))


def contaminated_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          gram: int = GRAM, edit_share: float = EDIT_SHARE) -> DataFrame:
    """Which documents hold which benchmark passages, and where.

    Letter case, signs and white space don't count; of the rest, up to ``edit_share`` of a
    passage may differ.  Returns ``doc_id``, ``item_id``, ``start`` and ``stop`` (code points
    of the text) and ``edits`` for the best place of each.  Null and empty texts hold none;
    passages shorter than ``gram`` after folding are too short to be evidence.  Documents
    are read once per block of passages and never moved.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("body"))

    def search(block: Broadcast) -> DataFrame:
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(doc, *match) for doc, text in zip(batch.column(0).to_pylist(), batch.column(1))
                         for match in find_passages(text.as_py(), block.value)]
                if found:
                    yield pa.record_batch([pa.array(c) for c in zip(*found)], names=["doc_id", "item_id", "start", "stop", "edits"])
        return rows.mapInArrow(scan, MATCHES)

    found = [search(block) for block in passage_blocks(items, gram=gram, edit_share=edit_share)]
    return reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], MATCHES)


def _holds_none(block: Broadcast):
    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([not find_passages(text or "", block.value) for text in texts], dtype=bool)

    return clean


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark passage; rows and columns otherwise as given."""
    for block in passage_blocks(items):
        docs = docs.filter(_holds_none(block)(F.col(text_col)))
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in the stored documents."""
    return contaminated_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
