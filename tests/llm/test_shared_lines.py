"""Shared lines against a plain count of every line."""

from collections import defaultdict
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from tariffa.llm import shared_lines

SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def without_shared(docs, min_docs=5, min_chars=40):
    """``(lines, dropped, rest)`` per document of ``(id, text)``."""
    holders = defaultdict(list)
    for doc, text in docs:
        for key in {line.strip(SPACE).translate(LOWER) for line in (text or "").split("\n")}:
            if len(key) >= min_chars:
                holders[key].append(doc)
    keeper = {k: max((d for d in docs if d is not None), default=None) for k, docs in holders.items() if len(docs) >= min_docs}
    out = []
    for doc, text in docs:
        lines = (text or "").split("\n")
        left = [x for x in lines if keeper.get(x.strip(SPACE).translate(LOWER), doc) == doc]
        out.append((doc, len(lines), len(lines) - len(left), "\n".join(left)))
    return out


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_stored_documents_match_a_plain_count(spark, sf):
    docs = [(r["doc_id"], r["text"]) for r in pq.read_table(f"{sf}/documents.parquet").to_pylist()]
    expected = [(d, n, gone, sha256(rest.encode()).hexdigest()) for d, n, gone, rest in without_shared(docs)]
    got = shared_lines.documents_without_shared_lines(spark, sf)
    assert got.columns == ["doc_id", "n_lines", "n_dropped", "kept_sha256"]
    assert _sorted(got.collect()) == _sorted(expected) and sum(e[2] for e in expected) > 100


@pytest.mark.parametrize("filter_bits", [10, 22])
def test_ties_signs_and_missing_ids(spark, filter_bits):
    """A filter far too small only sends more lines to be counted."""
    shared, wide = "Shared Words " * 4, "é" * 39
    docs = [(i, f"own line {i}\n \t{shared}\r\n{wide}\n{shared.upper()}") for i in range(6)]
    docs += [(5, shared), (None, f"{shared}\nrest"), (None, None), (7, ""), (8, "\n\n")]
    docs += [(10 + i, f"{wide}é") for i in range(5)] + [(20 + i, "only four times " * 3) for i in range(4)]
    # Only rows without an id hold this line.
    docs += [(None, "nobody has an id here, so every copy of it stays")] * 5
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = shared_lines.drop_shared_lines(df, filter_bits=filter_bits)
    assert _sorted(got.collect()) == _sorted(without_shared(docs))


def test_odd_rows_and_no_rows(odd_docs, no_docs):
    assert shared_lines.drop_shared_lines(odd_docs).count() == odd_docs.count()
    assert shared_lines.drop_shared_lines(no_docs).count() == 0
