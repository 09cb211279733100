"""Passages with made-up edits against a full edit-distance table."""

import random

from tariffa.llm import decontamination as dec


def fewest_edits(passage, text):
    """Edits of the best place for ``passage`` anywhere in ``text``."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(passage):
        new = [i + 1]
        for j, b in enumerate(text):
            new.append(min(row[j] + (a != b), row[j + 1] + 1, new[j] + 1))
        row = new
    return min(row)


def sentence(rng, words):
    return " ".join("".join(rng.choice("aeioustrnlkm") for _ in range(rng.randint(2, 9))) for _ in range(words))


def folded(text):
    return "".join(map(chr, dec.fold(text)[0]))


def test_found_exactly_within_the_edit_budget():
    rng = random.Random(5)
    items = [(i, sentence(rng, rng.randint(12, 40))) for i in range(20)]
    index = dec.index_passages(items)
    hits = 0
    for _ in range(80):
        item, passage = rng.choice(items)
        budget, chars = int(index.budget[item]), list(passage)
        for _ in range(rng.choice([0, budget // 2, budget, budget + 1, budget + 3])):
            at = rng.randrange(len(chars))
            chars[at] = rng.choice(["", "z", chars[at] + "z"])
        text = f"{sentence(rng, 20)}. {''.join(chars).upper()}! {sentence(rng, 20)}"
        edits = fewest_edits(passage, folded(text))
        found = {i: (text[a:b], e) for i, a, b, e in dec.find_passages(text, index)}
        assert (item in found) == (edits <= budget)
        if item in found:
            hits += 1
            assert found[item][1] == edits
            assert fewest_edits(folded(found[item][0]), passage) <= edits
    assert hits > 30


def test_long_texts_are_searched_to_their_end(monkeypatch):
    rng = random.Random(6)
    passage = sentence(rng, 30)
    monkeypatch.setattr(dec, "SLICE_CHARS", 1000)
    index = dec.index_passages([(7, passage)])
    for before in (0, 990, 999, 1000, 5000):
        text = "q" * before + passage
        assert dec.find_passages(text, index) == [(7, before, before + len(passage), 0)]


def test_passages_in_several_blocks(spark, monkeypatch):
    rng = random.Random(7)
    passages = [sentence(rng, 20) for _ in range(6)]
    monkeypatch.setattr(dec, "BLOCK_CHARS", 250)
    items = spark.createDataFrame(list(enumerate(passages)), "item_id long, text string")
    docs = spark.createDataFrame([(i, f"{sentence(rng, 9)} {p}") for i, p in enumerate(passages)] + [(9, "clean")], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in dec.contaminated_passages(docs, items).collect()} == {(i, i) for i in range(6)}
    assert [r.doc_id for r in dec.drop_contaminated(docs, items).collect()] == [9]
