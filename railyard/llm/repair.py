"""Repair of conversations whose turns are missing, empty, repeated, cut off or misattributed.

A sound conversation is an optional system turn and then pairs of user and assistant. The
cheapest edits that make a conversation sound are found by iterative-deepening A*: a
depth-first search in the order of the edits' letters under a bound on the cost, which grows
until a path is accepted. States that failed with some cost left are not entered again with
as much or less. A long conversation is searched in parts, from every state a part may
begin in to every state it may end in, and the cheapest chain of parts is put together.
"""

from __future__ import annotations

from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from railyard.llm.common import stored

# Costs of the edits, and of a truncated turn that stays.
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
# Turn numbers of a part, and turns that one search reads.
PART_TURNS = 64
SEARCH_TURNS = 16

# The state of a conversation is the first letter of its last role, empty at the beginning.
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
LEGAL = ("su", "ua", "au")

# Results of the functions that read whole parts.
SOLUTIONS = "array<struct<enter: string, leave: string, cost: long, audit: string>>"
WAY = "array<struct<part: long, enter: string, cost: long, audit: string>>"
TURNS = "array<struct<role: string, text: string>>"


def least_costs(turns: list[tuple[str, bool]]) -> list[int]:
    """For each turn, a cost that no repair of it and all later turns can go below.

    ``turns`` holds ``(first letter of the role, truncated)``. Each turn counts by itself, and
    neighbours that may not follow each other count by pairs that share no turn.
    """
    least = [0] * (len(turns) + 2)
    alone = [
        (TRUNCATED if cut else 0) if role and role in "sua" else min(REROLE + (TRUNCATED if cut else 0), DELETE)
        for role, cut in turns
    ]
    for i in range(len(turns) - 1, -1, -1):
        least[i] = alone[i] + least[i + 1]
        if i + 1 < len(turns):
            (first, cut), (second, second_cut) = turns[i], turns[i + 1]
            known = first and second and first in "sua" and second in "sua"
            if known and first + second not in LEGAL:
                apart = DELETE - TRUNCATED if cut or second_cut else INSERT
                least[i] = max(least[i], alone[i] + alone[i + 1] + apart + least[i + 2])
    return least[:-1]


def cheapest_edits(turns: list[tuple[str, bool]], enter: str, leave: tuple[str, ...], closing: bool) -> tuple[int, str] | None:
    """``(cost, letters of the edits)`` that lead from state ``enter`` to one of ``leave``.

    Of equally cheap edits the first in ASCII order is taken. Turns are inserted before
    others, and after the last one only if ``closing``. None if no edits lead there.
    """
    # Only deleted turns keep the beginning open, and no edit makes a system turn.
    reachable = {"u", "a", enter} | {role for role, _ in turns if enter == "" and role == "s"}
    if not reachable.intersection(leave):
        return None
    end = len(turns)
    if {"u", "a"}.intersection(leave):
        ahead = least_costs(turns)
    else:  # All turns must go, but for a system turn that the conversation begins with.
        stays = enter == "" and "s" in leave
        ahead = [DELETE * max(0, end - i - stays) for i in range(end + 1)]
    bound, limit = ahead[0], DELETE * end + 2 * INSERT

    def descend(at: int, state: str, left: int) -> str | None:
        nonlocal following
        if at == end and state in leave:
            return ""
        if failed.get((at, state), -1) >= left:
            return None
        steps = []
        if at < end:
            role, cut = turns[at]
            steps.append(("D", DELETE, at + 1, state))
        if at < end or closing:
            steps += [("I", INSERT, at, other) for other in FOLLOWING[state] if other in ROLES]
        if at < end:
            stays = TRUNCATED if cut else 0
            if role and role in FOLLOWING[state]:
                steps.append(("K", stays, at + 1, role))
            steps += [("R", REROLE + stays, at + 1, other) for other in FOLLOWING[state] if other in ROLES]
        for letter, cost, then, reached in steps:
            spare = left - cost - ahead[then]
            if spare < 0:
                following = min(following, bound - spare)
            elif (rest := descend(then, reached, left - cost)) is not None:
                return letter + rest
        failed[at, state] = left
        return None

    while bound <= limit:
        failed: dict[tuple[int, str], int] = {}
        following = limit + 1
        edits = descend(0, enter, bound)
        if edits is not None:
            return bound, edits
        bound = following
    return None


def chain(parts: list[list[tuple[str, str, int, str]]], enter: str) -> dict[str, tuple[int, tuple[str, ...]]]:
    """For each state at the end of the parts, the cheapest way there and the edits of each part.

    The edits of a part end with its last turn, so none is the beginning of another, and the
    first in ASCII order of the whole is the first part by part.
    """
    best: dict[str, tuple[int, tuple[str, ...]]] = {enter: (0, ())}
    for part in parts:
        reached: dict[str, tuple[int, tuple[str, ...]]] = {}
        for before, after, cost, audit in part:
            if before in best:
                way = best[before][0] + cost, (*best[before][1], audit)
                if after not in reached or way < reached[after]:
                    reached[after] = way
        best = reached
    return best


def solve_part(turns: list[tuple[str, bool, bool, int]], opening: bool, closing: bool) -> list[tuple[str, str, int, str]]:
    """``(enter, leave, cost, edits)`` for all states between which edits of a part lead.

    ``turns`` holds ``(first letter of the role, truncated, to be deleted, copies)``. Turns
    that must go have no choice left; their edits follow those of the turn before them.
    """
    gone, kept = [0], []
    for role, cut, faulty, copies in turns:
        if not faulty:
            kept.append((role, cut))
            gone.append(copies - 1)
        else:
            gone[-1] += copies
    pieces = [kept[i : i + SEARCH_TURNS] for i in range(0, len(kept), SEARCH_TURNS)] or [[]]
    found = []
    for enter in [""] if opening else FOLLOWING:
        solved = []
        for number, piece in enumerate(pieces):
            last = closing and number == len(pieces) - 1
            begins = [enter] if number == 0 else FOLLOWING
            ends = [COMPLETE] if last else [(state,) for state in FOLLOWING]
            ways = [(b, e[0], cheapest_edits(piece, b, e, last)) for b in begins for e in ends]
            solved.append([(b, e, *way) for b, e, way in ways if way])
        for leave, (cost, audits) in chain(solved, enter).items():
            audit, turn = ["D" * gone[0]], 0
            for letter in "".join(audits):
                audit.append(letter)
                if letter != "I":
                    turn += 1
                    audit.append("D" * gone[turn])
            found.append((enter, leave, cost + DELETE * sum(gone), "".join(audit)))
    return found


def edited_turns(turns: list[tuple[str, str]], enter: str, audit: str) -> list[dict[str, str]]:
    """The turns ``(role, text)`` of a part after its edits."""
    result, state, ahead = [], enter, iter(turns)
    for letter, same in groupby(audit):
        for _ in same:
            role, text = ("", "") if letter == "I" else next(ahead)
            if letter == "D":
                continue
            if letter != "K":
                role = ROLES[next(r for r in FOLLOWING[state] if r in ROLES)]
            state = role[0]
            result.append({"role": role, "text": text})
    return result


def _solve(role: pd.Series, cut: pd.Series, faulty: pd.Series, copies: pd.Series, opening: pd.Series, closing: pd.Series) -> pd.Series:
    names = "enter", "leave", "cost", "audit"
    parts = zip(role, cut, faulty, copies, opening, closing)
    return pd.Series([[dict(zip(names, s)) for s in solve_part(list(zip(r, t, f, map(int, n))), o, c)] for r, t, f, n, o, c in parts])


def _choose(parts: pd.Series) -> pd.Series:
    def choose(rows) -> list[dict]:
        solved = [[(s["enter"], s["leave"], s["cost"], s["audit"]) for s in row["solutions"]] for row in rows]
        ends = chain(solved, "")
        _, audits = min(ends[state] for state in COMPLETE if state in ends)
        chosen, enter = [], ""
        for row, part, audit in zip(rows, solved, audits):
            way = next(s for s in part if s[0] == enter and s[3] == audit)
            chosen.append({"part": row["part"], "enter": enter, "cost": way[2], "audit": audit})
            enter = way[1]
        return chosen

    return pd.Series([choose(rows) for rows in parts])


def _edit(role: pd.Series, text: pd.Series, copies: pd.Series, enter: pd.Series, audit: pd.Series) -> pd.Series:
    def repeated(roles, texts, numbers) -> list[tuple[str, str]]:
        return [(r, t) for r, t, n in zip(roles, texts, numbers) for _ in range(n)]

    return pd.Series([edited_turns(repeated(r, t, n), e, a) for r, t, n, e, a in zip(role, text, copies, enter, audit)])


def conversation_parts(conversations: DataFrame) -> DataFrame:
    """Faults of every part of every conversation, and its turns in order, equal ones as one."""
    turns = (
        conversations.where(F.col("conv_id").isNotNull())
        .select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
        .groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("digest", F.sha2("text", 256))
    )
    at = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")
    same = ["conv_id", "role", "digest"]
    firsts = turns.groupBy(*same).agg(F.min(at).alias("first"))
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    marked = (
        turns.join(firsts, same)
        .withColumn("blank", blank)
        .withColumn("repeated", ~blank & ~at.eqNullSafe(F.col("first")))
        .withColumn("cut", ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"))
        .withColumn("part", F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(-(1 << 63))))
    )
    seen_before = F.col("copies") - F.when(F.col("repeated"), 0).otherwise(1)
    row = F.struct("turn", "role", "text", "copies", (F.col("blank") | F.col("repeated")).alias("faulty"), "cut")
    parts = marked.groupBy("conv_id", "part").agg(
        F.min("turn").alias("first_turn"), F.max("turn").alias("last_turn"), F.sum("copies").alias("n_turns"),
        F.sum(F.when(F.col("blank"), F.col("copies")).otherwise(0)).alias("blank"),
        F.sum(F.when(F.col("blank"), 0).otherwise(seen_before)).alias("duplicate"),
        F.count_if(~F.col("blank") & ~F.col("repeated") & F.col("cut")).alias("truncated"),
        F.sort_array(F.collect_list(row)).alias("rows"),
    )
    numbers = F.size(F.array_compact(F.array_distinct(F.col("rows")["turn"]))).cast("long")
    return parts.withColumn("numbers", numbers).withColumn("letters", F.transform("rows", lambda r: F.left(r["role"], F.lit(1))))


def _illegal(letters: Column, before: Column) -> Column:
    """Neighbours that may not follow each other, the last turn of the part before included."""
    follows = F.size(letters) - 1
    pairs = F.zip_with(F.slice(letters, F.lit(1), follows), F.slice(letters, F.lit(2), follows), lambda a, b: F.concat(a, b))
    return F.size(F.filter(F.concat(pairs, F.array_compact(F.array(F.concat(before, letters[0])))), lambda pair: ~pair.isin(*LEGAL)))


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The repaired conversations with their faults and edits, one row per 64 turn numbers.

    Returns ``(conv_id, part, first_turn, last_turn, numbers, n_turns, blank, duplicate,
    truncated, illegal, cost, audit, turns)``. Turns follow their number, nulls first, then
    role and text. A turn is blank, or else repeats an earlier one, or else is truncated if it
    doesn't end in ``.``, ``!`` or ``?``; ``illegal`` counts neighbours whose roles may not
    follow each other and ``numbers`` the distinct turn numbers. ``audit`` has a letter per
    edit: D for deleted, I for inserted, K for kept and R for a changed role; ``turns`` is the
    result. A null role is no known role and a null text is blank. Rows without a conv_id
    belong to no conversation and are left out; other columns are ignored.
    """
    parts = stored(conversation_parts(conversations), "conversation-parts")
    along = Window.partitionBy("conv_id").orderBy("part")
    neighbours = parts.select("conv_id", "part", F.element_at("letters", -1).alias("last")).select(
        "conv_id", "part", F.lag("last").over(along).alias("before"), F.lag("part").over(along).isNull().alias("opening"),
        F.lead("part").over(along).isNull().alias("closing"),
    )
    row = {name: F.col("rows")[name] for name in ("role", "text", "copies", "faulty", "cut")}
    solved = stored(
        parts.join(neighbours, ["conv_id", "part"])
        .withColumn("illegal", _illegal(F.col("letters"), F.col("before")) + F.aggregate(row["copies"], F.lit(0).cast("long"), lambda n, c: n + c - 1))
        .withColumn("solutions", pandas_udf(_solve, SOLUTIONS)("letters", row["cut"], row["faulty"], row["copies"], "opening", "closing")),
        "conversation-edits",
    )
    chosen = (
        solved.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "solutions"))).alias("parts"))
        .select("conv_id", F.explode(pandas_udf(_choose, WAY)("parts")).alias("way")).select("conv_id", "way.*")
    )
    return solved.join(chosen, ["conv_id", "part"]).select(
        "conv_id", "part", "first_turn", "last_turn", "numbers", "n_turns", "blank", "duplicate", "truncated", "illegal",
        "cost", "audit", pandas_udf(_edit, TURNS)(row["role"], row["text"], row["copies"], "enter", "audit").alias("turns"),
    )


def repair_report(conversations: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Faults, edits and a checksum of the repaired text of each conversation in ``conv_ids``.

    A conversation without turns has no faults and an empty text.
    """
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    text = F.when(F.size("turns") > 0, lines)
    counts = "blank", "duplicate", "truncated", "illegal", "cost"

    def in_order(column: Column) -> Column:
        return F.sort_array(F.collect_list(F.struct("part", column.alias("value"))))["value"]

    whole = repair_conversations(conversations).groupBy("conv_id").agg(
        (F.max("last_turn") - F.min("first_turn") + 1 - F.sum("numbers")).alias("gaps"), *(F.sum(c).alias(c) for c in counts),
        F.array_join(in_order(F.col("audit")), "").alias("audit"), F.array_join(in_order(text), "\n").alias("repaired"),
    )
    found = conv_ids.select("conv_id").distinct().join(whole, "conv_id", "left")
    return found.select(
        "conv_id", *(F.coalesce(F.col(c).cast("long"), F.lit(0)).alias(c) for c in ("gaps", *counts)),
        F.coalesce("audit", F.lit("")).alias("audit"), F.sha2(F.coalesce("repaired", F.lit("")), 256).alias("repaired_sha256"),
    )
