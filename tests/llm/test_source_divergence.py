"""The audit of sources against dense arithmetic in whole numbers."""

import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from tariffa.llm import source_divergence

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_audit(docs, min_docs=10, top=10):
    counts, holders, out = defaultdict(Counter), defaultdict(Counter), []
    for lang, source, text in docs:
        words = [w.translate(LOWER) for w in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(words)
        holders[lang or ""].update(set(words))

    def shares(count, kept):
        total = sum(count[t] for t in kept)
        return [1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept]

    def apart(p, q):
        return (p - q) ** 2 // (p + q)

    for lang, held in holders.items():
        kept = [t for t, n in held.items() if n >= min_docs]
        of = {source: c for (own, source), c in counts.items() if own == lang}
        p = {source: shares(c, kept) for source, c in of.items()}
        whole = shares(sum(of.values(), Counter()), kept)
        for source in of:
            pairs = sorted((-sum(map(apart, p[source], p[o])), o.encode()) for o in of if o != source)
            terms = sorted((-apart(a, b), t.encode()) for t, a, b in zip(kept, p[source], whole) if of[source][t] and a > b)
            for part, items in (("pair", pairs), ("term", terms[:top])):
                out += [(lang, source, part, item.decode(), -v, i) for i, (v, item) in enumerate(items, 1)]
    return sorted(out)


def test_stored_documents_match_dense_arithmetic(spark, sf):
    docs = [(r["lang"], r["source"], r["text"]) for r in pq.read_table(f"{sf}/documents.parquet").to_pylist()]
    got = source_divergence.source_audit(spark, sf)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == plain_audit(docs)


def test_nulls_ties_and_sources_without_terms(spark):
    docs = [("en", "a", "One two TWO é"), ("en", "b", "one two three"), ("en", "c", "123 --"), ("en", None, None),
            (None, "a", "one"), (None, "b", "one"), ("e\x01n", "a", "one two"), ("e\x01n", "a", "one"), ("xx", "a", "rare"),
            ("xx", "b", "")]
    df = spark.createDataFrame(docs, "lang string, source string, text string")
    got = source_divergence.audit_sources(df, min_docs=2, top_terms=1)
    assert sorted(map(tuple, got.collect())) == plain_audit(docs, 2, 1)


def test_shares_stay_exact_beyond_64_bits(spark):
    cases = [(0, 0, 1), (3, 7, 2), (9 * 10**12, 9 * 10**15, 10**8), (10**13 + 7, 10**13 + 7, 1), (1, 8_999_999_999_999_999, 3)]
    df = spark.createDataFrame(cases, "n long, total long, terms long")
    got = [r[0] for r in df.select(source_divergence.probability(df.n, df.total, df.terms)).collect()]
    assert got == [1 + 10**9 * (n + 2) // (total + 2 * terms) for n, total, terms in cases]


def test_odd_rows_and_no_rows(odd_docs, no_docs):
    assert source_divergence.audit_sources(odd_docs).filter("part = 'term'").count() == 0  # no term in ten documents
    assert source_divergence.audit_sources(no_docs).count() == 0
