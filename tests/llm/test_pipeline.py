"""The corpus pipeline from stored tables to sequences, on documents made up for the test."""

import random

import corpus_pipeline


def test_each_stage_drops_what_it_should(spark, scratch):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 9))) for _ in range(3000)]
    clean = [" ".join(rng.choices(words, k=300)) for _ in range(6)]
    question = " ".join(rng.choices(words, k=40))
    texts = {
        1: clean[0], 2: clean[0].upper(),  # one text: the larger id stays
        3: clean[1], 4: clean[1].replace(" ", "\n"),  # the same words set otherwise: the smaller id stays
        5: clean[2] + " " + question + " " + clean[3],  # holds a benchmark passage
        6: clean[4], 7: clean[5],
    }
    tables = {
        "documents": ([*texts.items(), (6, clean[4])], "doc_id long, text string"),
        "labels": ([], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, question)], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert {p.doc_id for p in pieces} == {2, 3, 6, 7}
    for doc_id in (2, 3, 6, 7):
        own = sorted((p.start, p.length) for p in pieces if p.doc_id == doc_id)
        assert [start for start, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) == next(p.doc_tokens for p in pieces if p.doc_id == doc_id)
