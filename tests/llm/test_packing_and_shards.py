"""Sequences against the tokenizer's own ids, and the curve's and shards' promises."""

import itertools
import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from tariffa.llm import curve_shards, packing
from tariffa.llm.subwords import WordTokenizer

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [
    "I'm it's THEY'RE x's.", "<|endoftext|> A<|ENDOFTEXT|>b", "ÉCOLE École éa ΑΣ ας İx ǅ ß ẞ ŉ", "a1b2 12 !!?? 'tis 'S wo..rd d'.",
    "　x y z", "日本語 한국어 \U0001F600x", "", "ª º µ word² ½x ʼn ɐb", "\x00\x1f a\x85b\x1cc #hash a#b", "plain words " * 1500,
]


def test_pieces_join_to_the_ids_of_whole_texts(spark):
    from tokenizers import Tokenizer

    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = packing.pack_documents(docs, TOKENIZER).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert all(r.length <= 2048 and r.length & (r.length - 1) == 0 and len(r.ids) == 4 * r.length for r in rows)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for i, text in enumerate(TEXTS):
        pieces = sorted((r.start, bytes(r.ids)) for r in rows if r.doc_id == i)
        assert np.frombuffer(b"".join(p for _, p in pieces), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [1]


def test_words_have_the_same_ids_by_every_way():
    words = WordTokenizer(TOKENIZER)
    for word in "plain Plain PLAIN plain. école École straße a b2 ... unbelievably x's ªb".split():
        own = np.frombuffer(words[word.encode()], "<u4").tolist()
        assert own == words.tokenizer.encode(word, add_special_tokens=False).ids


def test_length_buckets_hold_equal_lengths(spark, odd_docs):
    path = tempfile.mkdtemp(prefix="tariffa-test-") + "/packed"
    packed = packing.pack_documents(odd_docs, TOKENIZER)
    packing.write_length_buckets(packed, path)
    stored = spark.read.parquet(path)
    assert stored.count() == packed.count() and stored.filter("bucket != length").isEmpty()


def test_curve_visits_all_cells_step_by_step():
    for dims, levels in ((2, 4), (3, 3), (4, 2)):
        cells = np.array(list(itertools.product(range(1 << levels), repeat=dims)))
        index = curve_shards.hilbert_index(cells, levels)
        assert sorted(index) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(1) == 1).all()


def test_shards_are_even_runs_of_the_curve(spark):
    docs = spark.createDataFrame([(i, "t" * (i % 37), i % 5, i % 11) for i in range(1003)], "doc_id long, text string, a int, b int")
    rows = curve_shards.shard_documents(docs, [F.col("a"), F.col("b")], shards=8).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(8)}
    assert {len(s) for s in slots.values()} == {125, 126}
    assert all(s == list(range(len(s))) for s in slots.values())
    ordered = sorted(rows, key=lambda r: (r.shard, r.slot))
    assert [r.curve for r in ordered] == sorted(r.curve for r in rows)


def test_written_shards_hold_all_documents(spark):
    docs = spark.createDataFrame([(i, f"text {i}", i % 5) for i in range(50)], "doc_id long, text string, a int")
    path = tempfile.mkdtemp(prefix="tariffa-test-") + "/shards"
    curve_shards.write_shards(docs, curve_shards.shard_documents(docs, [F.col("a")], shards=4), path)
    stored = spark.read.parquet(path)
    assert stored.groupBy("shard").count().count() == 4
    assert sorted(map(tuple, stored.select(docs.columns).collect())) == sorted(map(tuple, docs.collect()))


def test_sources_that_begin_alike_get_shards_of_their_own(spark):
    docs = spark.createDataFrame([(i, "text", f"https://example.org/{i % 8}") for i in range(80)], "doc_id long, text string, source string")
    rows = curve_shards.shard_documents(docs, [F.col("source")]).collect()
    assert len(rows) == 80 and len({(r.shard, r.doc_id % 8) for r in rows}) == 8
