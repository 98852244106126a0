"""Benchmark leaks: edit distances against a full table, and planted items in made-up documents."""

import random

from uriage.llm import decontamination


def least_distance(item, text):
    """The least edit distance of ``item`` to any part of ``text``, by the full table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
    return min(row)


def edited(rng, text, edits):
    for _ in range(edits):
        at = rng.randrange(len(text))
        text = text[:at] + rng.choice(["", "x", "yz"[: rng.randint(0, 1)] + text[at]]) + text[at + 1 :]
    return text


def test_distance_equals_full_table():
    rng = random.Random(6)
    for _ in range(400):
        item, text = ("".join(rng.choices("abc ", k=rng.randint(low, 40))) for low in (1, 0))
        assert decontamination.best_match(item, text)[0] == least_distance(item, text)


def test_planted_items_are_found(spark):
    rng = random.Random(7)
    sentence = lambda k: " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 8))) for _ in range(k))
    items = [(i, sentence(30)) for i in range(12)] + [(90, None), (91, ""), (92, " "), (None, sentence(30))]
    rows, expected = [], {}
    for i in range(60):
        text, held = [sentence(rng.randint(0, 60))], []
        if i % 2:
            number, item = items[i % 12]
            text += [edited(rng, item, rng.randint(0, len(item) * 8 // 200)).upper().replace(" ", "\n"), sentence(20)]
            held = [number]
        rows.append((i, " ".join(text)))
        expected[i] = held
    rows += [(100, None), (101, ""), (None, items[3][1])]
    expected |= {100: [], 101: [], None: [3]}
    documents = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, leaks string").repartition(4)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_leaks(documents, benchmark).collect()
    assert {r["doc_id"]: sorted({x["item_id"] for x in r["leaks"]}) for r in found} == expected
    assert all(r["leaks"] == [] for r in decontamination.find_leaks(documents, benchmark.limit(0)).collect())
    assert decontamination.find_leaks(documents.limit(0), benchmark).collect() == []
