"""Scoring documents with language models learned from the corpus itself.

A word model counts every training word.  A causal self-attention model over subword ids
learns in place: each task trains on the documents it reads, and the averaged weights
start the next round.  Every round has its own share of the texts; together they cover all.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffa.llm import attention
from tariffa.llm.common import raw_text, stored, table
from tariffa.llm.subwords import WordTokenizer

ADDED = 0.1
COMMON_WORDS = 200_000
END = b""  # the token after a text's last word; no word is empty
HELD_WORDS = 500_000
LEAST_STEPS = 150
ROUNDS = 2
SLICE_TOKENS = 400_000
SCORES = "doc_id long, held_out boolean, n_tokens long, known long, base double, score double, rare array<binary>"


class Subwords(NamedTuple):
    """How subword ids map to the model's classes, and what ids outside them cost."""

    tokenizer_file: str
    inputs: np.ndarray
    outputs: np.ndarray
    shares: np.ndarray
    within: np.ndarray


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` over the column ``body``, with one ``END`` per text."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(text.as_py().lower().split())
                counts[END] += 1
                if len(counts) > HELD_WORDS:
                    yield pa.record_batch([pa.array(counts.keys(), pa.binary()), pa.array(counts.values())], names=["word", "n"])
                    counts.clear()
        if counts:
            yield pa.record_batch([pa.array(counts.keys(), pa.binary()), pa.array(counts.values())], names=["word", "n"])

    return docs.select("body").mapInArrow(scan, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def least_common(words: DataFrame, most: int) -> int:
    """The lowest count that at most ``most`` words reach, among powers of a quarter octave."""
    step = F.floor(F.log2("n") * 4)
    held, least = 0, None
    for octave, many in words.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        held += many
        if held > most:
            break
        least = octave
    return math.ceil(2 ** (least / 4)) if least is not None else (1 << 62)


def learn_subwords(words: DataFrame, tokenizer_file: str) -> Subwords:
    """Count subword ids through the distinct words and give the frequent ones classes of their own."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, counts = WordTokenizer(tokenizer_file), np.zeros(0, np.int64)
        for batch in batches:
            ids = [np.frombuffer(tokenizer[w] if w else tokenizer.end, "<u4") for w in batch.column(0).to_pylist()]
            times = np.repeat(batch.column(1).to_numpy(), [len(i) for i in ids])
            new = np.bincount(np.concatenate(ids), times, tokenizer.size).astype(np.int64)
            counts = counts + new if len(counts) else new
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used, pa.int64()), pa.array(counts[used], pa.int64())], names=["id", "n"])

    found = words.select("word", "n").mapInArrow(scan, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full(WordTokenizer(tokenizer_file).size, ADDED)
    counts[found["id"]] += found["n"]
    order = np.argsort(-counts, kind="stable")
    inputs, outputs = np.ones(len(counts), np.int64), np.zeros(len(counts), np.int64)
    inputs[order[:attention.INPUTS - 2]] = np.arange(2, min(attention.INPUTS, len(counts) + 2))
    outputs[order[:attention.OUTPUTS - 1]] = np.arange(1, min(attention.OUTPUTS, len(counts) + 1))
    shares = np.bincount(outputs, counts, attention.OUTPUTS)
    return Subwords(tokenizer_file, inputs, outputs, shares / shares.sum(), np.log(counts / shares[outputs]))


def train_round(docs: DataFrame, subwords: Subwords, weights: attention.Weights) -> attention.Weights:
    """One round over all of ``docs``: tasks train alone, and steps weigh their results."""
    names = list(weights)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, trainer = WordTokenizer(subwords.tokenizer_file), attention.Trainer(weights)
        held, size = [], 0

        def learn() -> None:
            ids = np.concatenate(held)
            cut = attention.windows(subwords.inputs[ids], np.array([len(h) for h in held]))
            wanted = subwords.outputs[ids][cut.targets]
            rng, again = np.random.default_rng(len(ids)), True
            while again:
                order = rng.permutation(len(wanted))
                for i in range(0, len(order), attention.BATCH):
                    pick = order[i:i + attention.BATCH]
                    trainer.step(cut.inputs[pick], wanted[pick], cut.valid[pick])
                again = trainer.steps < LEAST_STEPS  # a task with little text reads it more than once

        for batch in batches:
            for text in batch.column(0):
                words = text.as_py().lower().split()
                held.append(np.frombuffer(b"".join(map(tokenizer.__getitem__, words)) + tokenizer.end, "<u4"))
                size += len(held[-1])
                if size > SLICE_TOKENS:
                    learn()
                    held, size = [], 0
        if held:
            learn()
        if trainer.steps:
            flat = np.concatenate([trainer.weights[n].ravel() for n in names]).astype(float)
            yield pa.record_batch([pa.array(range(len(flat)), pa.int64()), pa.array(flat * trainer.steps),
                                   pa.array([float(trainer.steps)] * len(flat))], names=["place", "value", "steps"])

    found = docs.select("body").mapInArrow(scan, "place long, value double, steps double").groupBy("place").agg(
        (F.sum("value") / F.sum("steps")).alias("value")).toPandas().sort_values("place")["value"].to_numpy(np.float32)
    if not len(found):
        return weights
    cuts = np.cumsum([weights[n].size for n in names])[:-1]
    return {n: part.reshape(weights[n].shape) for n, part in zip(names, np.split(found, cuts))}


def score_texts(ids: list[np.ndarray], subwords: Subwords, weights: attention.Weights) -> np.ndarray:
    """The model's log10 probability of every text, given as subword ids."""
    flat, sizes = np.concatenate(ids), np.array([len(i) for i in ids])
    cut = attention.windows(subwords.inputs[flat], sizes)
    found = attention.log_probabilities(weights, cut.inputs, subwords.outputs[flat][cut.targets])
    classes = np.bincount(cut.row, np.where(cut.valid, found, 0).sum(1, dtype=float), len(ids))
    within = np.bincount(np.repeat(np.arange(len(ids)), sizes), subwords.within[flat], len(ids))
    return (classes + within) / math.log(10)


def score_documents(docs: DataFrame, held_out: Column, tokenizer_file: str, rounds: int = ROUNDS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text by word counts and by the attention model.

    Both learn from the whole texts of all documents that ``held_out`` doesn't mark; the
    attention model reads each text in one of its ``rounds``.  Returns for every row
    ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (seen in training),
    ``train_tokens``, ``base_score`` and ``score``, both log10 probabilities.  Null texts are
    empty and have the end alone; a null id is held out only if the column says so.

    Frequent words are sent to all tasks, ``COMMON_WORDS`` at most; rare ones find their
    counts by a join.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       raw_text(F.col(text_col)).alias("body"))
    train = rows.filter(~F.col("held_out"))
    words = stored(count_words(train), "word-counts")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    norm = total + ADDED * (distinct + 1)
    subwords = learn_subwords(words, tokenizer_file)
    weights = attention.new_weights(subwords.shares)
    for part in range(rounds):
        weights = train_round(train.filter(F.crc32("body") % rounds == part), subwords, weights)
    common = {bytes(w): math.log10((n + ADDED) / norm) for w, n in
              words.filter(F.col("n") >= least_common(words, COMMON_WORDS)).collect()}
    sent = docs.sparkSession.sparkContext.broadcast((common, subwords, weights))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, subwords, weights = sent.value
        tokenizer = WordTokenizer(subwords.tokenizer_file)
        for batch in batches:
            held, size = [], 0
            for doc, out, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                tokens = text.as_py().lower().split()
                ids = np.frombuffer(b"".join(map(tokenizer.__getitem__, tokens)) + tokenizer.end, "<u4")
                tokens.append(END)
                logs = np.array(list(map(common.get, tokens)), float)  # None becomes NaN
                rare = np.isnan(logs)
                held.append((doc, out, len(tokens), len(tokens) - int(rare.sum()), float(np.nansum(logs)),
                             list(compress(tokens, rare.tolist())), ids))
                size += len(ids)
                if size > SLICE_TOKENS:
                    yield _scored(held, subwords, weights)
                    held, size = [], 0
            if held:
                yield _scored(held, subwords, weights)

    scored = stored(rows.mapInArrow(scan, SCORES).withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    rare = scored.select("row", F.explode("rare").alias("word")).join(words, "word", "left")
    times = F.coalesce("n", F.lit(0))
    rest = rare.groupBy("row").agg(
        F.count("n").alias("rare_known"), F.sum(F.log10((times + ADDED) / F.lit(float(norm)))).alias("rare_base"))
    return scored.join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"), "score")


def _scored(held: list[tuple], subwords: Subwords, weights: attention.Weights) -> pa.RecordBatch:
    *columns, rare, ids = zip(*held)
    return pa.record_batch(
        [*map(pa.array, columns), pa.array(score_texts(list(ids), subwords, weights)), pa.array(rare, pa.list_(pa.binary()))],
        names=["doc_id", "held_out", "n_tokens", "known", "base", "score", "rare"])


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stored documents; a tenth of them, by a checksum of the id, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return score_documents(table(spark, data_dir, "documents"), held_out, tokenizer)
