"""Toxicity: the fuzzy lexicon against a full edit distance, and held-out accuracy on made-up texts."""

import random

from uriage.llm import toxicity


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_lexicon_reads_words_with_one_edit():
    terms = ["garbage", "fool", "worthless"]
    trie = toxicity.FuzzyTrie(terms)
    rng = random.Random(1)
    words = [*terms, "foolish", "fooo", "garbag", "xgarbage", "grabage", ""]
    for _ in range(3000):
        word = list(rng.choice(terms))
        for _ in range(rng.randint(0, 2)):
            at = rng.randrange(len(word) + 1)
            word[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "o", "z"])
        words.append("".join(word))
    for word in words:
        near = [distance(word, t) for t in terms if len(t) >= toxicity.FUZZY_FROM or word == t]
        assert trie.edits(word) == min([2, *near]), word


def test_held_out_accuracy(spark):
    """The insults are harmless words made up for the test; one in five toxic texts has them misspelled."""
    rng = random.Random(5)
    insults = ["blorgish", "snarfling", "grumptoad", "wizzlebrat"]
    plain = [f"word{n}" for n in range(300)]

    def text(toxic):
        words = rng.choices(plain, k=rng.randint(20, 60))
        for _ in range(toxic * rng.randint(2, 5)):
            term = rng.choice(insults)
            words.insert(rng.randrange(len(words)), term[:4] + "x" + term[5:] if rng.random() < 0.2 else term)
        return " ".join(words)

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(1200)]
    documents = spark.createDataFrame([r[:2] for r in rows] + [(None, ""), (5000, None)], "doc_id long, text string").repartition(4)
    labels = spark.createDataFrame([(i, t) for i, _, t in rows if i < 800] + [(5000, 0), (None, 1), (7, None)], "doc_id long, toxic int")
    model = toxicity.learn(documents, labels)
    found = {r["doc_id"]: r["toxicity"] for r in toxicity.score(documents, model).collect()}
    right = sum((found[i] >= 0.5) == bool(t) for i, _, t in rows if i >= 800)
    assert right >= 0.97 * 400
    assert found[None] < 0.5 and found[5000] < 0.5 and len(found) == len(rows) + 2


def test_without_labels_nothing_is_toxic(spark):
    documents = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    model = toxicity.learn(documents, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r["toxicity"] < 0.01 for r in toxicity.score(documents, model).collect()] == [True, True]
    assert toxicity.score(documents.limit(0), model).collect() == []
