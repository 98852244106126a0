import random
import re
import time

import numpy as np
import pyarrow as pa

from uriage.llm.quality import RULES, Measured, Rule, by_rejections, judge_documents, passes


def _measures(text):
    """The measures written out plainly."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(5)}
    return (
        len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
        sum(x in lines[:i] for i, x in enumerate(lines)), len(covered),
    )


def _texts():
    draw = random.Random(3)
    plain = lambda n: " ".join(draw.choice(["ein", "Wort", "größer", "and", "more", "語", "😀x", "end."]) + str(draw.randint(0, 30)) for _ in range(n))
    texts = [None, "", "  \n\t", "one", plain(9), plain(10), plain(200), "a b c d e " * 3, "x\ny\nx\n x\nx\r\n\nx", plain(30) + "\n" + plain(30)]
    texts += [draw.choice(["\n", " ", " ", "\x0b"]).join(plain(draw.randint(1, 6)) for _ in range(30)) for _ in range(40)]
    long = plain(30_000)
    return texts + [long[: len(long) // 2], "$$$ ### " * 20 + plain(20)]


def test_measures_equal_plain_counting(spark):
    texts = _texts()
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "ten words " * 5, "x"), (0, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(3)
    found = sorted(judge_documents(docs).collect(), key=lambda r: (r.doc_id is None, r.doc_id or 0, r.n_words))
    assert len(found) == len(rows)
    expected = {(i, *_measures(t)) for i, t, _ in rows if i != len(texts) - 2}
    for r in found:
        if r.doc_id != len(texts) - 2:  # the long one would take plain counting too long
            assert tuple(r[:6]) in expected
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_a_text_of_several_megabytes(spark):
    words = [str(i) for i in range(500_000)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words + words[:7]))], "doc_id int, text string")
    first, second = sorted(judge_documents(docs).collect())
    assert (first.n_words, first.n_repeat_words) == (500_000, 0)
    assert (second.n_words, second.n_repeat_words) == (500_007, 14)


def test_clean_prose_stays_and_junk_goes(spark):
    # Made up: prose in two languages, then shouting, symbols, digits and one line again and again.
    prose = "The quick brown fox jumps over the lazy dog while nobody is looking at them. Übrigens schläft der Hund längst wieder."
    junk = [prose.upper(), prose.replace(" ", "!! "), " ".join(map(str, range(50))), prose.replace(" ", " $$ "), "\n".join([prose[:30]] * 4)]
    docs = spark.createDataFrame(enumerate([prose, *junk]), "doc_id long, text string")
    assert sorted(r.doc_id for r in judge_documents(docs).collect() if r.kept) == [0]


def test_useful_and_cheap_rules_come_first_and_spare_the_others():
    seen = []

    def rule(name, share, seconds):
        def fails(texts):
            seen.append((name, len(texts)))
            time.sleep(seconds)
            return np.arange(len(texts)) < share * len(texts)

        return Rule(name, fails)

    texts = Measured(pa.array(["one two three"] * 100))
    rules = [rule("slow", 0.5, 0.05), rule("useless", 0, 0.005), rule("good", 0.5, 0.001)]
    ordered = by_rejections(rules, texts)
    assert [r.name for r in ordered] == ["good", "slow", "useless"]
    seen.clear()
    kept = passes(texts, ordered)
    assert seen == [("good", 100), ("slow", 50), ("useless", 25)]
    assert kept.tolist() == [False] * 75 + [True] * 25
    assert passes(texts, ordered[::-1]).sum() == 25


def test_no_documents(spark):
    assert judge_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    assert all(len(rule.fails(Measured(pa.array([], pa.string())))) == 0 for rule in RULES)
