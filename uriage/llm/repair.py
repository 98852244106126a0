"""Repair the structure of conversations with as few edits as possible.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Turns may be missing, blank, repeated, cut off or under the wrong
role. The cheapest edits are found by a depth-first branch and bound on an explicit
stack: a bound on what the remaining turns must cost at least cuts off what can't beat
the best repair so far, and a table of turns and states cuts off any beginning that is
no better than another one which led to the same place.

The search only sees a letter per turn. Texts stay in built-in functions.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5  # costs; a turn kept as it is costs nothing
FAULTS = ("blank", "duplicate", "truncated")
_SPACE = r"\x20\x09-\x0D"

START, SYSTEM, ASKED, ANSWERED = range(4)  # what the repaired conversation ends with so far
_BOUND = {START: 0, SYSTEM: 1, ASKED: 2, ANSWERED: 1}  # which of the bounds holds
_NEXT = {START: ("user", ASKED), SYSTEM: ("user", ASKED), ASKED: ("assistant", ANSWERED), ANSWERED: ("user", ASKED)}


def _bounds(turns: str) -> list[tuple[int, int, int]]:
    """What the turns from each one on cost at least, if nothing is written yet, a user or an assistant turn comes next.

    Never too high: it only forgets that a pair must follow a system turn.
    """
    bounds = [(0, 0, INSERT)]
    for turn in reversed(turns):
        cost = [DELETE + later for later in bounds[-1]]
        _, user, assistant = bounds[-1]
        if turn != "-":
            penalty, role = CUT_OFF * turn.isupper(), turn.lower()
            cost[1] = min(cost[1], penalty + REROLE * (role != "u") + assistant)
            cost[2] = min(cost[2], penalty + REROLE * (role != "a") + user)
            if role == "s":
                cost[0] = min(cost[0], penalty + user)
        asked = min(cost[1], INSERT + cost[2])
        bounds.append((min(cost[0], asked), asked, min(cost[2], INSERT + cost[1])))
    return bounds[::-1]


def cheapest_edits(turns: str) -> tuple[int, str]:
    """The cost and the letters of the cheapest edits that make a conversation sound.

    ``turns`` has a letter per turn: the initial of its role (s, u, a; x for any other), as
    a capital if its text is cut off, or - if it must go. The edits are K (keep), R (make it
    a user or assistant turn), D (delete) and I (insert an empty turn); of equally cheap
    ones the first in ASCII order is chosen.
    """
    bounds = _bounds(turns)
    # Branches are followed in ASCII order. So what comes later must be cheaper: than the
    # best repair so far, and than what reached the same turn and state before.
    best, best_cost = None, bounds[0][START] + 2 * INSERT + 1  # a missing pair is all that the bound can forget
    reached: dict[tuple[int, int], int] = {}
    stack: list[tuple[int, int, int, tuple | None]] = [(0, START, 0, None)]
    while stack:
        at, state, cost, edits = stack.pop()
        if cost + bounds[at][_BOUND[state]] >= best_cost or cost >= reached.get((at, state), best_cost):
            continue
        reached[at, state] = cost
        if at == len(turns) and state in (START, ANSWERED):
            best, best_cost = edits, cost
            continue
        role, then = _NEXT[state]
        turn = turns[at] if at < len(turns) else "-"
        penalty = CUT_OFF * turn.isupper()
        if turn != "-":  # the last one pushed is followed first
            if turn.lower() != role[0]:
                stack.append((at + 1, then, cost + penalty + REROLE, (edits, "R")))
            if turn.lower() == role[0]:
                stack.append((at + 1, then, cost + penalty, (edits, "K")))
            elif turn.lower() == "s" and state == START:
                stack.append((at + 1, SYSTEM, cost + penalty, (edits, "K")))
        stack.append((at, then, cost + INSERT, (edits, "I")))
        if at < len(turns):
            stack.append((at + 1, state, cost + DELETE, (edits, "D")))
    letters = []
    while best:
        best, letter = best
        letters.append(letter)
    return best_cost, "".join(reversed(letters))


def apply_edits(turns: str, audit: str) -> list[tuple[int, str | None]]:
    """The repaired turns: which turn each one is (-1: an inserted one), and its new role, if any."""
    out: list[tuple[int, str | None]] = []
    at, state = 0, START
    for letter in audit:
        role, then = _NEXT[state]
        if letter == "K":
            out.append((at, None))
            state = SYSTEM if state == START and turns[at].lower() == "s" else then
        elif letter != "D":
            out.append((-1 if letter == "I" else at, role))
            state = then
        at += letter != "I"
    return out


def _edits(turns: pd.Series) -> pd.DataFrame:
    known = {t: cheapest_edits(t) for t in turns.unique()}
    rows = [(*known[t], apply_edits(t, known[t][1])) for t in turns]
    return pd.DataFrame(
        [(cost, audit, [i for i, _ in kept], [r for _, r in kept]) for cost, audit, kept in rows],
        columns=["cost", "audit", "sources", "roles"],
    )


def _fault(copies_before: Column) -> Column:
    return (
        F.when(~F.col("text").rlike(f"[^{_SPACE}]"), "blank")
        .when(copies_before > 0, "duplicate")
        .when(F.col("text").rlike(rf"[^{_SPACE}.!?][{_SPACE}]*\z"), "truncated")
    )


def repair(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id, turn, role, text``): its faults and its repair.

    ``gaps`` counts numbers missing between the first and last turn; ``blank``, ``duplicate``
    and ``truncated`` count turns by their first fault; ``illegal`` counts neighbours whose
    roles can't follow each other. ``cost`` and ``audit`` are the cheapest edits (see
    ``cheapest_edits``), and ``repaired`` lists the resulting ``(role, text)``.

    Turns are taken by number, those without one first, and equal numbers by role and text.
    A null role or text counts as empty; turns without ``conv_id`` are one conversation. A
    conversation becomes one row, so its texts must fit in one. Other columns are ignored.
    """
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = rows.repartition("conv_id").withColumn("fault", _fault(F.row_number().over(same) - 1))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", "fault"))).alias("turns"))

    initial = lambda t: F.substring(t["role"], 1, 1)

    def letter(t: Column) -> Column:
        role = F.when(initial(t).isin("s", "u", "a"), initial(t)).otherwise("x")
        cut_off = t["fault"].eqNullSafe("truncated")
        return F.when(t["fault"].isin("blank", "duplicate"), "-").when(cut_off, F.upper(role)).otherwise(role)

    numbers = F.filter("turns.turn", lambda n: n.isNotNull())
    gaps = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers))
    initials = F.transform("turns", initial)
    pairs = F.zip_with(F.slice(initials, 1, F.size(initials) - 1), F.slice(initials, 2, F.size(initials)), lambda a, b: F.concat(a, b))
    count = lambda fault: F.size(F.filter("turns", lambda t: t["fault"] == fault)).cast("long").alias(fault)
    search = F.pandas_udf(_edits, "cost long, audit string, sources array<int>, roles array<string>")
    found = grouped.withColumn("edits", search(F.array_join(F.transform("turns", letter), "")))
    repaired = F.zip_with("edits.sources", "edits.roles", lambda i, role: F.struct(
        F.coalesce(role, F.get("turns", i)["role"]).alias("role"),
        F.when(i < 0, "").otherwise(F.get("turns", i)["text"]).alias("text"),
    ))
    return found.select(
        "conv_id",
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
        *[count(f) for f in FAULTS],
        F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au"))).cast("long").alias("illegal"),
        "edits.cost", "edits.audit",
        repaired.alias("repaired"),
    )
