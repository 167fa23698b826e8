"""Conversation repair against a plain dynamic programme over all edits, on made-up transcripts."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from canopy.llm import conversation_repair as repair

FAULTS = (repair.FINE, repair.BLANK, repair.REPEATED, repair.BROKEN)


def _plain(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Least (cost, letters): all states after each turn, with up to four insertions in between."""
    sound = {"": "s u", "s": "u", "u": "a", "a": "u"}  # last initial -> what may follow

    def inserted(best):
        for _ in range(4):
            for last, (cost, letters) in list(best.items()):
                then = "a" if last == "u" else "u"
                best[then] = min(best.get(then, (10**9, "")), (cost + 3, letters + "I"))
        return best

    best = inserted({"": (0, "")})
    for initial, fault in turns:
        after = {}
        for last, (cost, letters) in best.items():
            ways = [(4, "D", last)]
            if fault not in ("blank", "duplicate"):
                extra = 3 if fault == "truncated" else 0
                ways += [(extra, "K", initial)] if initial and initial in sound[last].split() else []
                ways += [(3 + extra, "R", "a" if last == "u" else "u")]
            for more, letter, then in ways:
                after[then] = min(after.get(then, (10**9, "")), (cost + more, letters + letter))
        best = inserted(after)
    return min(best[s] for s in ("", "a") if s in best)


@pytest.mark.parametrize("piece", [1, 3, 400])
def test_search_finds_the_cheapest_repair_and_the_first_letters(piece):
    draw = random.Random(piece)
    for trial in range(1500):
        sound, weights = draw.choice([0.5, 0.9, 0.99]), draw.choice([(8, 1, 1, 1), (1, 1, 1, 1)])
        turns = []
        for i in range(draw.randint(0, 12) if trial < 1495 else 700):
            role = ("user", "assistant")[i % 2] if draw.random() < sound else draw.choice(["system", "user", "assistant", "tool", " ", ""])
            turns.append((role, f"{i}.", draw.choices(FAULTS, weights)[0]))
        found = repair.Repairer()
        for i in range(0, max(1, len(turns)), piece):
            found.add(turns[i : i + piece], i + piece >= len(turns))
        assert found.result()[:2] == _plain([(role[:1], fault) for role, _, fault in turns])


def _expected(rows: list[tuple]) -> tuple:
    rows = sorted(((turn, role if role is not None else " ", text if text is not None else " ") for _, turn, role, text in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    seen, coded = set(), []
    for _, role, text in rows:
        bare = text.strip(" \t\n\x0b\f\r")
        coded.append((role[:1], "blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated"))
        seen.add((role, text))
    numbers = {t for t, _, _ in rows if t is not None}
    counts = [sum(f == name for _, f in coded) for name in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(coded, coded[1:], strict=False))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *counts, illegal, *_plain(coded))


def test_every_conversation_is_measured_and_its_repair_is_sound(spark):
    draw, rows = random.Random(5), []
    for conversation in [*range(120), None]:
        for turn in range(draw.randint(1, 9)):
            for _ in range(draw.choice([1, 1, 1, 2])):
                rows.append((conversation, draw.choice([turn, turn, turn, None]), draw.choice(["user", "assistant", "system", None, ""]), draw.choice(["Yes.", "No", "", " \n", None, "Why? ", "né!", f"{turn}."])))
    # One conversation holds a third of all rows.
    rows += [(500, i, ("user", "assistant")[i % 2], f"Turn {i}." if i % 7 else "cut") for i in range(len(rows) // 2)]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, audit string").repartition(5)
    repairs = repair.repair_conversations(turns, piece=50)
    found = {r.conv_id: tuple(r)[1:] for r in repairs.collect()}
    assert {c: r[:-1] for c, r in found.items()} == {c: _expected([r for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    transcripts: dict = {}
    for r in repair.repaired_turns(turns, repairs).orderBy("conv_id", "turn").collect():
        transcripts.setdefault(r.conv_id, []).append((r.role, r.text))
    for conversation, result in found.items():
        own = transcripts.get(conversation, [])
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in own))
        assert hashlib.sha256("\n".join(f"{role}:{text}" for role, text in own).encode()).hexdigest() == result[-1]
    assert repair.repair_conversations(turns.where("false")).count() == 0
