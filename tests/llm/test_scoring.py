"""Pseudo-likelihood: against a word-by-word sum, and by telling ordered from jumbled text it never saw."""

import random

import numpy as np
import pytest

from uriage.llm import scoring


def sentences(rng, n):
    """Made-up sentences of a small grammar in which neighbours tell much about a word."""
    parts = [["the", "a"], ["red", "old", "small"], ["fox", "hen", "cow"], ["sees", "likes"], ["the", "a"], ["green", "new"], ["hill", "barn"], ["."]]
    return [rng.choice(p) for _ in range(n) for p in parts]


@pytest.fixture(scope="module")
def network(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(sentences(rng, 60))) for i in range(300)]
    return scoring.train(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))


def test_jumbled_texts_score_lower(spark, network):
    rng = random.Random(2)
    rows = []
    for i in range(50):
        words = sentences(rng, 10)
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(rng.sample(words, len(words))))]
    found = scoring.score(spark.createDataFrame(rows, "doc_id long, text string"), network).collect()
    means = {r["doc_id"]: r["mean_log_likelihood"] for r in found}
    assert sum(means[2 * i] > means[2 * i + 1] + 0.5 for i in range(50)) == 50


def test_sum_over_words_and_odd_rows(spark, network):
    texts = ["The old fox", "hen", "", None, " \n\t", "unseen Words é 漢字 here and on", "the old fox"]
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "hen", "x")], "doc_id long, text string, n_words string")
    got = {r["doc_id"]: r for r in scoring.score(documents, network).collect()}
    p = network.parameters
    for i, text in enumerate(texts):
        words = scoring.hashed_words(scoring.pa.array([text]))[0].tolist()
        total = 0.0
        for k, w in enumerate(words):
            ids = [network.word_input[words[j]] if 0 <= j < len(words) else scoring.INPUTS - 1 for j in (k - 2, k - 1, k + 1, k + 2)]
            z = np.tanh(np.concatenate([p["vectors"][j] for j in ids]) @ p["inner"] + p["inner_bias"]) @ p["outer"] + p["outer_bias"]
            total += z[network.word_class[w]] - np.log(np.exp(z).sum())
            hidden = np.tanh(np.concatenate([p["vectors"][j] for j in ids]) @ p["inner"] + p["inner_bias"])
            depth, leaf, at = int(network.depth[w]), int(network.leaf[w]), 1
            for k in reversed(range(depth)):
                right = (leaf >> k) & 1
                fork = network.forks[(leaf >> depth << depth) + at]
                total -= np.log1p(np.exp((1 - 2 * right) * (hidden @ fork[:-1] + fork[-1])))
                at = 2 * at + right
        assert got[i]["n_words"] == len(words)
        assert got[i]["log_likelihood"] == pytest.approx(total, abs=1e-3)
    assert got[3]["mean_log_likelihood"] is None and got[0]["log_likelihood"] == got[6]["log_likelihood"]
    assert got[None]["log_likelihood"] == got[1]["log_likelihood"]


def test_empty_table(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert scoring.score(nothing, scoring.train(nothing)).collect() == []


def test_jumbled_texts_of_many_words_score_lower(spark):
    rng = random.Random(5)
    kinds = [[f"k{k}n{n}" for n in range(500)] for k in range(6)]  # a word of one kind follows one of the kind before
    text = lambda n: [rng.choice(kind) for _ in range(n) for kind in kinds]
    rows = [(i, " ".join(text(100))) for i in range(2000)]
    network = scoring.train(spark.createDataFrame(rows, "doc_id long, text string").repartition(2))
    gains = []
    for _ in range(50):
        words = text(30)
        found = []
        for order in (words, rng.sample(words, len(words))):
            hashed, at = scoring.hashed_words(scoring.pa.array([" ".join(order)]))
            found.append(network.log_probabilities(hashed, scoring.windows(network, hashed, at)).mean())
        gains.append(found[0] - found[1])
    assert min(gains) > 0.5


def test_packed_changes_add_up_to_the_weighted_mean(spark, network):
    draw = np.random.default_rng(3)
    at = np.sort(draw.choice(5000, 800, replace=False))
    parts = [(at[draw.random(800) < 0.7], float(w)) for w in (1, 3, 10)]
    total, weight, batches = np.zeros((5000, scoring.WIDTH)), np.zeros(5000), []
    for rows, w in parts:
        change = draw.standard_normal((len(rows), scoring.WIDTH)) * draw.random((len(rows), 1))
        batches.append(scoring.pack(rows, np.full(len(rows), w), change))
        total[rows] += w * change
        weight[rows] += w
    found = np.zeros_like(total)
    for batch in scoring._add_up(batches):
        for r in batch.to_pylist():
            packed = np.frombuffer(r["changes"], scoring._CHANGE)
            found[r["block"] * scoring.PACKED + packed["row"].astype(int)] = packed["values"] * packed["scale"][:, None]
    met = weight > 0
    assert np.abs(found[met] - total[met] / weight[met, None]).max() < 0.05 and not found[~met].any()

    # Scores hardly depend on the rounding of the changes.
    words, rows = scoring.hashed_words(scoring.pa.array([" ".join(sentences(random.Random(9), 40))]))
    around = scoring.windows(network, words, rows)
    exact = network.log_probabilities(words, around).mean()
    forks = network.forks + np.abs(network.forks).max(axis=1, keepdims=True) * draw.uniform(-0.5, 0.5, network.forks.shape) / 127
    rounded = scoring.WindowNetwork(network.parameters, network.word_class, network.word_input, network.leaf, network.depth, forks)
    assert abs(rounded.log_probabilities(words, around).mean() - exact) < 0.01
