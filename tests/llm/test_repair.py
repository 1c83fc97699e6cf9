"""Conversation repair against a search over all edits. All chat turns here are made up."""

import hashlib
import heapq
import random
import re

from railyard.llm import repair

SCHEMA = "conv_id long, turn int, role string, text string, audit string"
SOUND = re.compile(r"(s?(ua)+)?\Z")


def plain_repair(turns: list[tuple[str, str]]) -> tuple:
    """Faults and cheapest edits of turns in order: the first complete path by cost, then letters."""
    faults, seen = [], set()
    for role, text in turns:
        body = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    letters = [role[:1] for role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(letters, letters[1:]))
    paths, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, result = heapq.heappop(paths)
        if at == len(turns) and SOUND.match(roles):
            return *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, "\n".join(result)
        if (at, roles[-1:]) in done:
            continue
        done.add((at, roles[-1:]))

        def step(more: int, letter: str, then: int, role: str = "", text: str = "") -> None:
            if SOUND.match(roles + role[:1]) or SOUND.match(roles + role[:1] + "a") or SOUND.match(roles + role[:1] + "ua"):
                line = (f"{role}:{text}",) if letter != "D" else ()
                heapq.heappush(paths, (cost + more, audit + letter, then, roles + role[:1], result + line))

        for role in ("user", "assistant"):
            step(3, "I", at, role)
        if at < len(turns):
            step(4, "D", at + 1)
            if faults[at] in ("", "truncated"):
                stays, (role, text) = 3 * bool(faults[at]), turns[at]
                if role[:1] and role[:1] in "sua":
                    step(stays, "K", at + 1, role, text)
                for other in ("user", "assistant"):
                    step(3 + stays, "R", at + 1, other, text)


def made_up_turns(rng: random.Random, n: int) -> list[tuple[str, str]]:
    roles = ["system", "user", "assistant", "user", "assistant", "tool", ""]
    texts = ["Yes.", "No!", "Why?", "and so", "", " \n", "Wait. ", "ok"]
    turns = [(rng.choice(roles[: rng.choice([3, 5, 7])]), f"{rng.choice(texts)}") for _ in range(n)]
    return [(r, t if not t.strip() or rng.random() < 0.3 else f"{i} {t}") for i, (r, t) in enumerate(turns)]


def test_repairs_match_search_over_all_edits(spark, monkeypatch):
    """Also conversations of several parts and searches, and turns without numbers."""
    monkeypatch.setattr(repair, "PART_TURNS", 8)
    rng = random.Random(12)
    chats = {i: made_up_turns(rng, rng.choice([1, 2, 4, 6, 20, 40])) for i in range(300)}
    rows = [(i, 2 * t, role, text, "x") for i, turns in chats.items() for t, (role, text) in enumerate(turns)]
    chats |= {300: [("user", "Hm.")] * 3, 301: [("", "")] * 2, 302: []}
    rows += [(300, None, "user", "Hm.", "x")] * 3 + [(301, None, None, None, "x")] * 2 + [(None, 1, "user", "Lost.", "x")]
    conversations = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(i,) for i in chats], "conv_id long")
    got = {r.conv_id: r for r in repair.repair_report(conversations, ids).collect()}
    assert len(got) == len(chats)
    for i, turns in chats.items():
        *counts, audit, text = plain_repair(turns)
        gaps = len(turns) - 1 if turns and i < 300 else 0
        assert tuple(got[i]) == (i, gaps, *counts, audit, hashlib.sha256(text.encode()).hexdigest()), turns


def test_searches_in_pieces_agree_with_one_search():
    rng = random.Random(3)
    for _ in range(60):
        turns = [(rng.choice("suuaat"), rng.random() < 0.2, rng.random() < 0.2, rng.choice([1, 1, 3])) for _ in range(30)]
        whole = repair.solve_part(turns, True, True)
        parts = [repair.solve_part(turns[i : i + 7], i == 0, i + 7 >= 30) for i in range(0, 30, 7)]
        ends = repair.chain(parts, "")
        cost, audits = min(ends[s] for s in repair.COMPLETE if s in ends)
        assert (cost, "".join(audits)) == min((c, a) for _, _, c, a in whole)


def test_odd_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair.repair_conversations(empty).count() == 0
    rows = [(1, 0, "user", "w " * 300_000, ""), (1, 1, "assistant", "Fine.", "")] + [(2, 5, "user", "Same.", "")] * 5000
    got = {r.conv_id: r for r in repair.repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (got[1].cost, got[1].audit, len(got[1].turns)) == (3, "KK", 2)
    assert got[2].cost == 4 * 4999 + 3 and got[2].duplicate == 4999 and [t.role for t in got[2].turns] == ["user", "assistant"]
