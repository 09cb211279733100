"""Choosing good documents by importance resampling.

Two generative models over hashed single tokens, one of target text and one of all raw text,
give every passage of a document a log ratio of its probabilities.  The lowest is the
document's weight, so a bad passage is not outweighed by the good text around it.  Gumbel
noise on the weights and a top-k draw documents without replacement in proportion to them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffa.llm.common import raw_text, stored, table

BUCKETS = 1 << 18
BEGINNING = 4
PASSAGE_TOKENS = 32
MAX_LABELLED = 50_000
TEMPERATURE = 0.1
_CACHED = 500_000
_FEW = 10_000
# Runs of letters and digits, and runs of signs; all characters beyond ASCII count as letters.
_tokens = re.compile(rb"[a-z0-9\x80-\xff]+|[^a-z0-9\x80-\xff\s]+").findall


class TokenBuckets(dict):
    """The buckets of a token and of its beginning, packed in one number; a bounded cache."""

    def __missing__(self, token: bytes) -> int:
        if len(self) >= _CACHED:
            self.clear()
        value = self[token] = crc32(token) % BUCKETS << 32 | crc32(b"^" + token[:BEGINNING]) % BUCKETS
        return value


def features(text: bytes, buckets: TokenBuckets) -> np.ndarray:
    """Two buckets per token; a token that repeats the one before counts as one of a kind of its own."""
    tokens = _tokens(text.lower())
    packed = np.fromiter(map(buckets.__getitem__, tokens), np.int64, len(tokens))
    packed[1:][packed[1:] == packed[:-1]] = 0
    return np.stack([packed >> 32, packed & 0xFFFFFFFF])


def ngram_counts(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How often each bucket occurs in all of ``rows`` and in those marked ``target``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, counts = TokenBuckets(), np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, target in zip(batch.column(0), batch.column(1).to_pylist()):
                found = features(text.as_py(), buckets).ravel()
                for side in range(1 + bool(target)):
                    np.add.at(counts[side], found, 1)
        used = np.flatnonzero(counts[0])
        yield pa.record_batch([pa.array(used), *(pa.array(c[used]) for c in counts)], names=["bucket", "raw", "target"])

    found = rows.select("body", "target").mapInArrow(count, "bucket long, raw long, target long").groupBy(
        "bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas()
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    raw[found.bucket], target[found.bucket] = found.raw, found.target
    return raw, target


def log_ratios(raw: np.ndarray, target: np.ndarray, prior: float = 0.5, deviations: float = 2.0) -> np.ndarray:
    """Log ratio of target to raw probability per bucket.

    ``prior`` occurrences at the raw rate smooth rare buckets, and buckets whose target
    count lies within ``deviations`` standard deviations of that rate say nothing.
    """
    expected = raw * (target.sum() / max(raw.sum(), 1))
    ratios = np.log((target + prior) / (expected + prior))
    ratios[np.abs(target - expected) < deviations * np.sqrt(expected + 1)] = 0
    return ratios


def weigh(text: bytes, ratios: np.ndarray, buckets: TokenBuckets) -> float:
    """The log importance weight of the text's worst passage; zero without tokens."""
    ratio = ratios[features(text, buckets)].sum(0)
    return float(np.add.reduceat(ratio, np.arange(0, len(ratio), PASSAGE_TOKENS)).min()) if len(ratio) else 0.0


def weight_of(ratios: np.ndarray):
    """A column function that weighs texts (as bytes)."""
    @F.pandas_udf("double")
    def weight(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        buckets = TokenBuckets()
        for texts in batches:
            yield pd.Series([weigh(bytes(t), ratios, buckets) for t in texts], dtype=float)

    return weight


def gumbel(key: Column, seed: int) -> Column:
    """Standard Gumbel noise that depends on the key and seed alone."""
    uniform = (F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def kth_largest(rows: DataFrame, value: str, k: int) -> float:
    """The exact k-th largest value, narrowed down by histograms of a fixed number of bins."""
    while True:
        low, high, count = rows.agg(F.min(value), F.max(value), F.count(value)).first()
        if low == high or k >= count:
            return low
        if count <= _FEW:
            return sorted((r[0] for r in rows.select(value).collect()), reverse=True)[k - 1]
        place = F.floor((F.col(value) - low) / (high - low) * 1000)
        for place_in_order, in_bin in rows.groupBy(place.alias("bin")).count().orderBy(F.desc("bin")).collect():
            if k <= in_bin:
                rows = rows.filter(place == place_in_order)
                break
            k -= in_bin


def best_cut(weights: np.ndarray, good: np.ndarray) -> float:
    """The weight from which on counting documents as good is right most often."""
    order = np.argsort(weights)
    weights, good = weights[order], good[order]
    right = np.r_[0, np.cumsum(~good)] + np.r_[np.cumsum(good[::-1])[::-1], 0]
    first = np.r_[True, weights[1:] != weights[:-1], True]  # equal weights stay on one side
    best = int(np.argmax(np.where(first, right, -1)))
    return float(weights[best]) if best < len(weights) else float("inf")


def resample(docs: DataFrame, labels: DataFrame, temperature: float = TEMPERATURE, seed: int = 7,
             id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, Column]:
    """Weigh all documents and choose the k best after Gumbel noise.

    ``labels`` has ``doc_id`` and a boolean ``good``.  At most ``MAX_LABELLED`` labelled
    documents, picked by hash, are used: four fifths of them to learn what target text
    looks like, the rest to estimate k, the number of good documents.  Token counts of raw
    text cover everything.  ``temperature`` scales the noise: near zero the best k stay,
    at one documents are drawn in proportion to their weights.

    Returns every row's ``doc_id``, ``weight`` and ``chosen``, and the same choice as a
    condition on ``docs``.  Null and empty texts weigh zero; rows that repeat id and text
    share their fate; without labels of both kinds everything is chosen.
    """
    sample = F.broadcast(labels.select(F.col("doc_id").alias("_id"), "good").dropna().dropDuplicates(["_id"]).orderBy(
        F.xxhash64("_id"), "_id").limit(MAX_LABELLED))
    rows = docs.select(F.col(id_col).alias("doc_id"), raw_text(F.col(text_col)).alias("body"))
    held_out = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(5)) == 0
    labelled = rows.join(sample, rows["doc_id"] == sample["_id"], "left").withColumn(
        "target", F.coalesce(F.col("good") & ~held_out, F.lit(False)))
    weight = weight_of(log_ratios(*ngram_counts(labelled)))
    noise = gumbel(F.col("doc_id"), seed) * temperature
    scored = stored(labelled.select("doc_id", "good", weight("body").alias("weight")).withColumn(
        "key", F.col("weight") + noise), "importance-weights")

    known = scored.filter(F.col("good").isNotNull() & held_out).select("weight", "good").toPandas()
    cut = best_cut(known.weight.to_numpy(float), known.good.to_numpy(bool)) if known.good.nunique() > 1 else -np.inf
    k = scored.filter(F.col("weight") >= cut).count()
    least = kth_largest(scored, "key", k) if k else np.inf
    chosen = weight(raw_text(docs[text_col])) + gumbel(docs[id_col], seed) * temperature >= F.lit(float(least))
    return scored.select("doc_id", "weight", (F.col("key") >= F.lit(float(least))).alias("chosen")), chosen


def clean_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled documents; good ones are of high quality and not toxic."""
    return table(spark, data_dir, "labels").select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored documents that importance resampling selects, with their log weights."""
    scored, _ = resample(table(spark, data_dir, "documents"), clean_labels(spark, data_dir))
    return scored.filter("chosen").select("doc_id", "weight")
