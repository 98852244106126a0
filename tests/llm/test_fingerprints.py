"""Fingerprints: edited texts rebuilt by hand, and estimates against the similarity of the full sets."""

import random
from hashlib import sha256

from uriage.llm import fingerprints


def edited(texts, i):
    text, following = texts[i] or "", texts[(i + 1) % len(texts)] or ""
    n = len(text) // 4
    return text[: len(text) - n] + following[:n]


def shingles(text):
    words = text.lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_fingerprints_of_texts_and_edited_texts(spark):
    rng = random.Random(3)
    words = ["é", "漢字", "🙂", *(f"w{n}" for n in range(500))]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 3, 40, 400]))) for _ in range(80)]
    texts += [None, "", texts[3], " \n", "", texts[3]]
    documents = spark.createDataFrame([(10 * i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_chars string").repartition(7)
    got = {r["doc_id"] // 10: r for r in fingerprints.fingerprint_with_edits(documents).collect()}
    assert len(got) == len(texts)
    errors = []
    for i, text in enumerate(texts):
        changed = edited(texts, i)
        assert got[i]["n_chars"] == len(text or "")
        assert got[i]["edited_sha256"] == sha256(changed.encode()).hexdigest()
        a, b = shingles(text or ""), shingles(changed)
        errors.append(abs(got[i]["near_edited"] - (len(a & b) / len(a | b) if a | b else 1)))
    assert max(errors) < 0.25 and sum(errors) / len(errors) < 0.05
    assert got[3]["fingerprint"] == got[82]["fingerprint"] == got[85]["fingerprint"] != got[4]["fingerprint"]


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    one = fingerprints.fingerprint_with_edits(spark.createDataFrame([(1, "abcdefgh")], schema)).collect()
    assert [r["edited_sha256"] for r in one] == [sha256(b"abcdefab").hexdigest()]
    repeated = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (None, None)], schema)
    assert len(fingerprints.fingerprint_with_edits(repeated).collect()) == 4
    assert fingerprints.fingerprint_with_edits(repeated.limit(0)).collect() == []
