"""Every operator on odd rows and on an empty table."""

import os

import pytest
from pyspark.sql import functions as F

from tariffa.llm import (curve_shards, decontamination, exact_dedup, language_model, packing, repeated_text, resampling,
                         secrets, simhash)

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _labels(docs):
    return docs.select("doc_id", (F.col("doc_id") % 2 == 0).alias("good"))


def _passages(docs):
    return docs.sparkSession.createDataFrame([(1, "one two three four five"), (2, None), (3, "")], "item_id long, text string")


# Operators, and how many rows their result has.
OPERATORS = {
    "exact": (exact_dedup.exact_duplicates, 13),
    "near": (simhash.near_duplicates, 13),
    "packing": (lambda d: packing.pack_documents(d, TOKENIZER).filter("start = 0"), 13),
    "repeats": (repeated_text.remove_repeats, 13),
    "secrets": (secrets.scan_secrets, 13),
    "shards": (lambda d: curve_shards.shard_documents(d, [F.col("n_chars"), F.col("lang")]), 13),
    "resampling": (lambda d: resampling.resample(d, _labels(d))[0], 13),
    "scores": (lambda d: language_model.score_documents(d, F.col("doc_id") % 5 == 0, TOKENIZER, rounds=1), 13),
    "benchmark": (lambda d: decontamination.contaminated_passages(d, _passages(d)), 4),
    "keep one copy": (exact_dedup.keep_one_copy, 9),
    "keep clean": (lambda d: decontamination.drop_contaminated(d, _passages(d)), 9),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_keep_their_place(odd_docs, name):
    operator, rows = OPERATORS[name]
    assert len(operator(odd_docs).collect()) == rows


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_gives_no_rows(no_docs, name):
    assert OPERATORS[name][0](no_docs).collect() == []
