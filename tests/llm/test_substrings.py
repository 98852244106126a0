"""Removal of repeated passages against a brute-force version on small made-up texts."""

import random
import re

from uriage.llm import substrings


def brute_force(rows):
    seen, gone = {}, {}
    texts = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows if i is not None}
    for i in sorted(texts):
        words = texts[i]
        gone[i] = set()
        for start in range(len(words) - 19):
            if seen.setdefault(tuple(words[start : start + 20]), (i, start)) != (i, start):
                gone[i].update(range(start, start + 20))
    return {i: (len(w), len(gone[i]), " ".join(x for n, x in enumerate(w) if n not in gone[i])) for i, w in texts.items()}


def test_equals_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{n}" for n in range(50)]
    passages = [" ".join(rng.choices(words, k=k)) for k in (19, 20, 21, 40, 80)]
    rows = []
    for i in range(120):
        parts = [rng.choice(passages) if rng.random() < 0.5 else " ".join(rng.choices(words, k=rng.randint(0, 30))) for _ in range(4)]
        rows.append((i, rng.choice([" ", "\n", " \t "]).join(parts)))
    rows += [(200, None), (201, ""), (202, " \n"), (203, "be " * 70), (204, "a b " * 40), (205, "é x " * 25), (206, rows[5][1])]
    documents = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, n_words long").repartition(5)
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in substrings.remove_repeats(documents).collect()}
    assert got == brute_force(rows)


def test_odd_rows(spark):
    text = " ".join(map(str, range(30)))
    documents = spark.createDataFrame([(None, text), (1, text), (1, text), (2, text)], "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, r["n_removed"]) for r in substrings.remove_repeats(documents).collect())
    assert got == [(0, 0), (1, 0), (1, 0), (2, 30)]
    assert substrings.remove_repeats(documents.limit(0)).collect() == []
