import random
import re
from functools import lru_cache

import pytest

from uriage.llm.repair import apply_edits, cheapest_edits, repair


def _least(turns: str) -> tuple[int, str]:
    """All repairs by plain recursion over what was written so far."""

    @lru_cache(None)
    def rest(at: int, done: str, inserted: int):
        found = []
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", done):
            found.append((0, ""))
        steps = []
        if inserted < 3:
            steps += [(5, "I", at, done + r, inserted + 1) for r in "ua"]
        if at < len(turns):
            t = turns[at]
            steps.append((2, "D", at + 1, done, 0))
            if t != "-":
                penalty = 5 if t.isupper() else 0
                steps.append((penalty, "K", at + 1, done + t.lower(), 0))
                steps += [(penalty + 1, "R", at + 1, done + r, 0) for r in "ua"]
        for cost, letter, i, text, n in steps:
            if re.fullmatch("s?(ua)*u?", text):
                more = rest(i, text, n)
                if more:
                    found.append((cost + more[0], letter + more[1]))
        return min(found, default=None)

    return rest(0, "", 0)


def test_edits_are_the_cheapest_and_first_in_order():
    draw = random.Random(5)
    cases = ["", "s", "S", "u", "a", "ua", "sua", "asu", "-", "sss", "UA", "SUA", "xx"]
    cases += ["".join(draw.choice("ssuuuaaaxSUA-") for _ in range(draw.randint(1, 9))) for _ in range(400)]
    for turns in cases:
        found = cheapest_edits(turns)
        assert found == _least(turns), turns
        roles = "".join((role or turns[i])[0].lower() for i, role in apply_edits(turns, found[1]))
        assert re.fullmatch("(s?(ua)+)?", roles)


@pytest.mark.parametrize("piece", ["uauaxuUa-aa", "sua", "usa", "aU", "u"])
def test_very_long_conversations_are_searched_in_time(piece):
    turns = piece * (20_000 // len(piece))
    cost, audit = cheapest_edits(turns)
    assert len(audit) >= len(turns) and 0 <= cost <= 2 * len(turns)


def test_faults_and_repairs_of_made_up_conversations(spark):
    turns = spark.createDataFrame(
        [
            (1, 0, "user", "Hello?", "x"), (1, 1, "assistant", "Hello.", "x"), (1, 1, "assistant", "Hello.", "x"), (1, 4, "user", " ", "x"),
            (2, 3, "user", "One. ", "x"), (2, 5, "assistant", "two", "x"), (2, 6, "assistant", "Three!\n", "x"),
            (3, None, None, None, "x"), (None, 0, "system", "Be kind.", "x"), (None, 1, "user", "Hi.", "x"), (None, 2, "system", "Hi.", "x"),
            (4, 0, "user", "long " * 400_000 + ".", "x"), (4, None, "user", "First.", "x"),
        ],
        "conv_id long, turn long, role string, text string, turns string",
    )
    found = {r.conv_id: r for r in repair(turns).collect()}
    r = found[1]
    assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) == (2, 1, 1, 0, 1, 4, "KKDD")
    assert [tuple(t) for t in r.repaired] == [("user", "Hello?"), ("assistant", "Hello.")]
    r = found[2]
    assert (r.gaps, r.truncated, r.illegal, r.cost, r.audit) == (1, 1, 1, 2, "KDK")
    assert [tuple(t) for t in r.repaired] == [("user", "One. "), ("assistant", "Three!\n")]
    assert (found[3].gaps, found[3].blank, found[3].audit, found[3].repaired) == (0, 1, "D", [])
    r = found[None]
    assert (r.illegal, r.cost, r.audit) == (1, 1, "KKR")
    assert r.repaired[2].role == "assistant"
    assert found[4].audit == "KR" and [len(t.text) for t in found[4].repaired] == [6, 2_000_001]


def test_no_turns_give_no_conversations(spark):
    assert repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
