"""Removal of similar lines against a comparison of all pairs, on made-up texts."""

import random
import re

from uriage.llm import lines


def tokens(line):
    words = re.split(r"[\x20\x09-\x0D]+", line)
    return frozenset(w for w in words if w)


def brute_force(rows):
    seen, out = [], {}
    for doc, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        split = (text or "").split("\n")
        gone = set()
        for n, line in enumerate(split):
            mine = tokens(line)
            if mine and any(100 * len(mine & s) >= 80 * len(mine | s) for s in seen):
                gone.add(n)
            if mine:
                seen.append(mine)
        out[doc] = (len(gone), "\n".join(x for n, x in enumerate(split) if n not in gone) if text is not None else None)
    return out


def test_equals_comparison_of_all_pairs(spark):
    rng = random.Random(9)
    words = [f"w{n}" for n in range(400)]
    base = [rng.choices(words, k=k) for k in (1, 3, 5, 8, 9, 10, 14, 30, 60, 60)]

    def line():
        picked = list(rng.choice(base)) if rng.random() < 0.6 else rng.choices(words, k=rng.randint(0, 40))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
            where = rng.choice([0, len(picked), rng.randint(0, len(picked))])
            picked[where : where + rng.randint(0, 1)] = rng.choices(words, k=rng.randint(0, 2))
        return rng.choice([" ", "  ", "\t"]).join(picked)

    rows = [(i, "\n".join(line() for _ in range(rng.randint(1, 6)))) for i in range(150)]
    rows += [(900, None), (901, ""), (902, " \n\n "), (903, "É a  B c d\n É\ta B c d\r\nend"), (904, "\n".join(["x y"] * 500))]
    documents = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, n_lines string").repartition(5)
    got = {r["doc_id"]: (r["n_removed"], r["kept_text"]) for r in lines.remove_similar_lines(documents).collect()}
    expected = brute_force(rows)
    assert {k: (got[k], v) for k, v in expected.items() if got[k] != v} == {}
    assert sum(n for n, _ in got.values()) > 600 and len(got) == len(rows)


def test_odd_rows(spark):
    text = "a line of seven words in all\nother"
    rows = [(None, text, 1), (1, text, 2), (1, text, 3), (2, text, 4)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, extra long")
    got = sorted((r["extra"], r["n_removed"], r["source_ids"], r["kept_text"]) for r in lines.remove_similar_lines(documents).collect())
    assert got == [(1, 0, [], text), (2, 0, [], text), (3, 0, [], text), (4, 2, [1], "")]
    assert lines.remove_similar_lines(documents.limit(0)).collect() == []


def test_one_changed_word_inside_a_line(spark):
    rows = [(1, "the quick brown fox jumps over the lazy dog near a barn"), (2, "the quick brown fox jumps over the lazy cat near a barn"), (3, "a b c d e"), (4, "a b x d e")]
    got = {r["doc_id"]: (r["n_removed"], r["source_ids"]) for r in lines.remove_similar_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (0, []), 2: (1, [1]), 3: (0, []), 4: (0, [])}


def test_lines_of_frequent_words(spark, monkeypatch):
    monkeypatch.setattr(lines, "RARE", 62)  # so that few lines are enough
    rng = random.Random(3)
    words = [f"w{n}" for n in range(40)]  # each in far more lines than a rare word
    rows = [(i, " ".join(rng.sample(words, rng.randint(4, 12)))) for i in range(600)]
    for i in range(600, 900):
        changed = rng.choice(rows)[1].split()
        changed[rng.randrange(len(changed))] = rng.choice(words)
        rows.append((i, " ".join(changed)))
    got = {r["doc_id"]: (r["n_removed"], r["kept_text"]) for r in lines.remove_similar_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == brute_force(rows)
