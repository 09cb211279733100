"""The trained parts: importance resampling, word counts and the attention model."""

import math
import os
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tariffa.llm import attention, language_model, resampling

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_resampling_keeps_good_documents_it_has_not_seen(spark):
    # Made-up vocabulary: bad documents hold a few words of their own among common ones.
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(3))
    rows = []
    for i in range(600):
        words, bad = [word() for _ in range(rng.randint(5, 300))], i % 5 == 0
        if bad:
            words[rng.randrange(len(words))] = rng.choice(["rubbish", "garbage"])
        rows.append((i, " ".join(words), not bad))
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    scored, chosen = resampling.resample(docs, docs.filter("doc_id < 400").select("doc_id", "good"))
    picked = {r.doc_id for r in scored.filter("chosen").collect()}
    assert picked == {r.doc_id for r in docs.filter(chosen).collect()}
    unseen = [(i in picked, good) for i, _, good in rows if i >= 400]
    assert sum(p for p, good in unseen if good) >= 0.95 * sum(good for _, good in unseen)
    assert sum(not p for p, good in unseen if not good) >= 0.9 * sum(not good for _, good in unseen)


def test_kth_largest_is_exact(spark, monkeypatch):
    monkeypatch.setattr(resampling, "_FEW", 5)
    rng = random.Random(4)
    values = [rng.choice([rng.gauss(0, 1), 3.5, -1e6]) for _ in range(500)]
    table = spark.createDataFrame([(v,) for v in values], "v double").repartition(4).cache()
    for k in (1, 2, 100, 333, 499, 500):
        assert resampling.kth_largest(table, "v", k) == sorted(values, reverse=True)[k - 1]


def test_gumbel_noise_has_its_mean_and_spread(spark):
    mean, spread = spark.range(20_000).select(resampling.gumbel(F.col("id"), 1).alias("g")).agg(F.avg("g"), F.stddev("g")).first()
    assert abs(mean - 0.5772) < 0.03 and abs(spread - math.pi / 6 ** 0.5) < 0.03


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    weights = {n: w.astype(float) for n, w in attention.new_weights(np.full(attention.OUTPUTS, 1 / attention.OUTPUTS)).items()}
    for name in ("group", "member"):
        weights[name] = rng.standard_normal(weights[name].shape) * 0.3
    classes = rng.integers(1, attention.INPUTS, 200)
    cut = attention.windows(classes, np.array([0, 5, 95, 100]))
    wanted = (classes % attention.OUTPUTS)[cut.targets]
    loss = lambda: -(attention.log_probabilities(weights, cut.inputs, wanted).astype(float) * cut.valid).sum() / cut.valid.sum()
    for name, gradient in attention.gradients(weights, cut.inputs, wanted, cut.valid).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        old = weights[name][at]
        weights[name][at] = old + 0.01
        above = loss()
        weights[name][at] = old - 0.01
        below = loss()
        weights[name][at] = old
        assert math.isclose(gradient[at], (above - below) / 0.02, rel_tol=0.02)


def test_windows_score_each_token_once():
    sizes = np.array([1, 0, attention.STEP, attention.STEP + 1, 200])
    cut = attention.windows(np.arange(sizes.sum()) + 1, sizes)
    assert np.bincount(cut.targets[cut.valid]).tolist() == [1] * sizes.sum()


def test_scores_follow_word_counts_and_learn_from_context(spark, monkeypatch):
    # Made-up texts in which every word tells the next one.
    monkeypatch.setattr(language_model, "COMMON_WORDS", 5)
    rng = random.Random(8)
    chain = ["red", "green", "blue", "house", "tree", "water", "stone", "light"]
    texts = []
    for _ in range(150):
        at = rng.randrange(8)
        texts.append(" ".join(chain[(at + i) % 8] for i in range(rng.randint(1, 60))) + rng.choice(["", " Rare%d" % rng.randrange(99)]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = language_model.score_documents(docs, F.col("doc_id") % 5 == 0, TOKENIZER, rounds=3).collect()
    tokens = {i: [*t.lower().split(), None] for i, t in enumerate(texts)}
    counts = Counter(w for i, t in tokens.items() if i % 5 for w in t)
    total, norm = sum(counts.values()), sum(counts.values()) + 0.1 * (len(counts) + 1)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 0.1) / norm) for w in own))
    held_out = [r for r in rows if r.held_out]
    assert sum(r.score for r in held_out) > 0.6 * sum(r.base_score for r in held_out)


def test_long_texts_are_learned_to_their_end(spark):
    # Made-up texts; only after many words does one tell the next.
    chain = "red green blue house tree water stone light ".split()
    docs = spark.createDataFrame([(0, "calm " * 80 + " ".join(chain * 150)), (1, " ".join(chain * 4))], "doc_id long, text string")
    rows = language_model.score_documents(docs, F.col("doc_id") == 1, TOKENIZER).collect()
    unseen, = (r for r in rows if r.held_out)
    assert unseen.score > 0.4 * unseen.base_score


def test_token_features_mark_repeats():
    buckets = resampling.TokenBuckets()
    first, again = resampling.features(b"Word word, other", buckets), resampling.features(b"word", buckets)
    assert first.shape == (2, 4) and (first[:, 0] == again[:, 0]).all() and (first[:, 1] == 0).all()
