from collections import Counter
from itertools import permutations

from uriage.llm.filter_audit import filter_interactions, flag_documents, potentials

# Made-up texts: short, repetitive, shouting, with symbols, and copies of one another.
LONG = " ".join(f"word{i}" for i in range(60))
ROWS = [
    (1, LONG, "web", "x"), (2, LONG, "web", "x"), (3, "short one", "web", "x"), (4, None, None, "x"), (5, "", "", "x"),
    (6, "a b " * 40, "web", "x"), (7, "LOUD " * 40 + "$", "books", "x"), (8, LONG + " #1", "books", "x"), (9, LONG, "books", "x"),
    (9, LONG, "books", "x"), (None, LONG, "books", "x"), (10, "short one", "web", "x"), (11, "a b " * 40, "web", "x"),
]
LABELS = [(2, 1, 0), (3, 0, 1), (6, 1, 1), (9, 1, None), (None, 1, 1), (3, 0, 1)]


def _fails(row, rows):
    words = (row[1] or "").split()
    text = row[1] or ""
    found = set()
    if len(words) < 50:
        found.add("A")
    if 100 * len(set(words)) < 65 * len(words):
        found.add("B")
    if 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text):
        found.add("C")
    if set(text) & set("#$%&*|"):
        found.add("D")
    if row[0] is not None and any((o[1] or "") == text and o[0] is not None and o[0] < row[0] for o in rows):
        found.add("E")
    return found


def test_every_order_equals_applying_the_filters_one_after_another(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, source string, part string")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    found = filter_interactions(flag_documents(docs, labels), "ABCDE", {"good": "good_lost", "toxic": "toxic_lost"}).collect()

    expected, total = {}, Counter()
    good, toxic = {2, 6, 9}, {3, 6}
    for part in {r[2] or "" for r in ROWS}:
        rows = [(r[0], _fails(r, ROWS)) for r in ROWS if (r[2] or "") == part]
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[1]]
                left = [r for r in left if name not in r[1]]
                total[part, name] += len(gone)
                expected[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in f for _, f in rows) - len(gone), sum(f == {name} for _, f in rows),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone),
                ]
    assert len(found) == len(expected) == 3 * 120 * 5
    for r in found:
        assert list(r[3:9]) == expected[r.part, r.filter_order, r.step], r
        assert r.shapley == total[r.part, r.filter_order[r.step - 1]]


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_interactions(flag_documents(docs, labels), "ABCDE", {"good": "good_lost"}).collect() == []


def test_the_potential_of_two_filters_that_overlap():
    # The first filter removes 3, the second 2, both together 4.
    assert potentials([0, 3, 2, 4], 2) == [0, 6, 4, 9]
