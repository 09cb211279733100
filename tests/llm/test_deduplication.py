"""Exact, near and partial duplicates against brute force on rows made up for the test."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tariffa.llm import exact_dedup, repeated_text, simhash
from tariffa.llm.components import connected_components


def groups_of(values, linked):
    """Smallest reachable index per value, by comparing everything with everything."""
    parent = list(range(len(values)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(values)):
        for j in range(i):
            if linked(values[i], values[j]):
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
    return [root(i) for i in range(len(values))]


def test_exact_copies_even_under_a_weak_digest(spark):
    texts = ["abc", "ABC", "abd", "Éa", "éa", "abc", "", None, "xyz"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    low = [(t or "").encode().lower() for t in texts]
    for digest in (exact_dedup.sha256, lambda text: F.length(text).cast("string")):
        for row in exact_dedup.exact_duplicates(docs, digest=digest).collect():
            same = [i for i, t in enumerate(low) if t == low[row.doc_id]]
            assert (row.keep_id, row.group_size, row.kept) == (max(same), len(same), row.doc_id == max(same))


def test_fingerprint_takes_the_majority_of_shingle_hashes():
    words = b"the quick brown fox jumps over the quick brown dog".split()
    hashes = [xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(b"The quick  brown\tfox jumps over the quick brown dog") & (1 << 64) - 1 == expected
    assert simhash.fingerprint(b" \n") == 0
    assert simhash.fingerprint(b"A b") & (1 << 64) - 1 == xxh64_intdigest(b"a b", 42)


def test_signatures_are_never_broadcast(spark, capsys):
    """Few prints have many signatures, which the size of the prints doesn't tell."""
    prints = spark.range(100).select(F.col("id").alias("print"), F.col("id").alias("node"))
    simhash.shared_signatures(prints, 2).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_pairs_of_prints_are_found_without_a_broadcast(spark, capsys):
    prints = spark.range(100).select(F.col("id").alias("print"), F.col("id").alias("node"))
    simhash.close_prints(prints, 2).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_close_prints_are_all_connected(spark):
    rng = random.Random(1)
    prints = set()
    for base in [rng.getrandbits(64) for _ in range(8)]:
        for _ in range(40):
            value = base
            for _ in range(rng.randint(0, 4)):
                value ^= 1 << rng.randrange(64)
            prints.add(value)
    prints = sorted(prints)
    table = spark.createDataFrame([(int(np.uint64(p).astype(np.int64)), i) for i, p in enumerate(prints)], "print long, node long")
    for distance, crowd in ((1, 8), (2, 2), (2, 8), (2, 1000)):
        expected = groups_of(prints, lambda a, b: (a ^ b).bit_count() <= distance)
        found = {r.node: r.component for r in connected_components(simhash.close_prints(table, distance, crowd)).collect()}
        assert [found.get(i, i) for i in range(len(prints))] == expected


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 51), (51, 51)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 51: 50}


def without_repeats(texts, length):
    first = {}
    for i, text in enumerate(texts):
        for at in range(len(text) - length + 1):
            first.setdefault(text[at:at + length], i)
    result = []
    for i, text in enumerate(texts):
        gone = bytearray(len(text))
        for at in range(len(text) - length + 1):
            if first[text[at:at + length]] < i:
                gone[at:at + length] = b"\1" * length
        spans = sum(g and not (at and gone[at - 1]) for at, g in enumerate(gone))
        result.append((len(text), sum(gone), spans, hashlib.sha256(bytes(c for c, g in zip(text, gone) if not g)).hexdigest()))
    return result


def test_repeated_passages_go_byte_by_byte(spark):
    rng = random.Random(3)
    parts = ["ab", "a", "xyz ", "\0", "é"]
    texts = ["".join(rng.choice(parts) * rng.randint(1, 120) for _ in range(rng.randint(0, 12))) for _ in range(50)]
    texts += ["a" * 2000, "a" * 1999, "ab" * 600]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    expected = without_repeats([t.encode() for t in texts], 50)
    # A crowded anchor and a filter with far too few slots change the route, never the result.
    for options in ({}, {"crowded": 1}, {"bits": 8}):
        rows = repeated_text.remove_repeats(docs, **options).withColumn("kept", F.sha2("kept", 256)).collect()
        assert {r.doc_id: tuple(r)[1:] for r in rows} == dict(enumerate(expected))


def test_strings_of_one_anchor_fit_in_a_task():
    text = random.Random(5).randbytes(20_000)
    runs = repeated_text.anchored_runs([text])[2]
    most = (runs.stop - runs.start).max() - repeated_text.LENGTH + 1
    assert repeated_text.CROWDED * most * repeated_text.LENGTH <= 64 << 20


def test_rows_without_an_id_or_with_the_same_lose_only_their_own_repeats(spark):
    rng = random.Random(6)
    passage, *own = ("".join(rng.choices("abcdefghij", k=n)) for n in (60, 200, 200, 200, 200))
    rows = [(1, passage), (None, passage + own[0]), (None, own[1]), (5, passage + own[2]), (5, own[3])]
    found = repeated_text.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = [(1, passage), (None, own[0]), (None, own[1]), (5, own[2]), (5, own[3])]
    assert {(r.doc_id, bytes(r.kept).decode()) for r in found} == set(expected) and len(found) == len(rows)


def test_near_copies_equal_comparing_all_pairs(spark):
    """Short made-up texts, many a word apart, with repeated and missing ids."""
    rng = random.Random(8)
    texts = [None, "", " "] + [" ".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(80)]
    long = " ".join(rng.choices("abcdefghijklmnop", k=600))
    texts += [long, long + " x", long.upper(), "y " + long]
    prints = [simhash.fingerprint((t or "").encode()) & (1 << 64) - 1 for t in texts]
    expected = groups_of(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.component_id for r in simhash.near_duplicates(docs).orderBy("doc_id").collect()] == expected
    assert {r.doc_id for r in simhash.keep_one_of_each_group(docs).collect()} == set(expected)


def test_ids_that_repeat_or_lack_neither_join_groups_nor_lose_them(spark):
    texts = ["one two three four", "five six seven eight", "nine ten eleven twelve"]
    rows = [(1, texts[0]), (1, texts[1]), (2, texts[1]), (None, texts[2]), (None, texts[2]), (3, texts[0])]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows) and len({r.print for r in found}) == 3
    kept = simhash.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(kept, key=str) == sorted([(1, texts[0]), (1, texts[1]), (None, texts[2])], key=str)


def test_a_row_delivered_twice_leaves_one(spark):
    rows = [(1, "Same", 0), (7, "same", 1), (7, "same", 1), (7, "other", 2), (9, "other", 3), (None, "alone", 4), (None, "alone", 4), (None, "same", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row int").repartition(3)
    kept = exact_dedup.keep_one_copy(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=str) == sorted([(7, "same", 1), (9, "other", 3), (None, "alone", 4)], key=str)
