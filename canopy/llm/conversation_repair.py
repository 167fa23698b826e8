"""Cheapest repair of chat transcripts, found by depth-first branch and bound.

A sound conversation may open with a system turn; then user and assistant turns
alternate and an assistant turn comes last. Nothing at all is sound too. Each turn
is kept (K), given another role (R) or deleted (D), and empty turns are inserted (I)
where one is missing. The search goes through a conversation's turns with an explicit
stack. It drops an edit sequence when

* its cost plus a lower bound for the turns left exceeds the best repair so far,
* or the table of its node, a place and what may follow there, holds a better one.

What is left when the stack is empty is proved to be the cheapest; of equally cheap
repairs the one whose edit letters come first in ASCII order wins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.llm.common import SPACES

NOTHING, OPENED, ASKED, ANSWERED = range(4)
"""What the repaired turns so far amount to; OPENED has only a system turn."""
NEXT = {NOTHING: ("user", ASKED), OPENED: ("user", ASKED), ASKED: ("assistant", ANSWERED), ANSWERED: ("user", ASKED)}
KEPT = {(NOTHING, "s"): OPENED, (NOTHING, "u"): ASKED, (OPENED, "u"): ASKED, (ASKED, "a"): ANSWERED, (ANSWERED, "u"): ASKED}
SOUND = (NOTHING, ANSWERED)
RELABEL, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
"""Costs; a turn that breaks off costs extra unless it is deleted."""
PIECE = 400
"""Turns searched at once. Longer conversations are searched piece by piece."""
CATCH_UP = 2 * INSERT + DELETE
"""No state is worth more than this over another: so much turns any repair after the one into a repair after the other."""

BLANK, REPEATED, BROKEN, FINE = "blank", "duplicate", "truncated", ""

Turn = tuple[str, str]
"""Initial of the role, and fault."""
Repair = tuple[int, str, int]
"""Cost, edit letters and the state reached."""


def edits(turn: Turn, state: int) -> Iterator[tuple[int, str, int]]:
    """(cost, letter, next state) of everything that can be done with a turn."""
    initial, fault = turn
    yield DELETE, "D", state
    if fault not in (BLANK, REPEATED):
        extra = CUT_OFF if fault == BROKEN else 0
        if (state, initial) in KEPT:
            yield extra, "K", KEPT[state, initial]
        yield RELABEL + extra, "R", NEXT[state][1]


def lower_bounds(turns: list[Turn]) -> list[list[int]]:
    """For each place and state, the least that the turns from there on cost if the conversation may end after any turn."""
    bounds = [[0] * 4]
    for turn in reversed(turns):
        after = bounds[-1]
        least = [min(cost + after[then] for cost, _, then in edits(turn, state)) for state in range(4)]
        for _ in range(2):  # up to two turns inserted before it
            least = [min(least[state], INSERT + least[NEXT[state][1]]) for state in range(4)]
        bounds.append(least)
    return bounds[::-1]


def cheapest(turns: list[Turn], start: int, goals: tuple[int, ...], bounds: list[list[int]], limit: float = float("inf")) -> Repair | None:
    """The best repair from a state to one of ``goals`` that costs at most ``limit``."""
    best: Repair | None = None
    tables: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, "", 0, start)]
    while stack:
        cost, letters, place, state = stack.pop()
        bound = cost + bounds[place][state]
        if bound > limit or best and (bound, letters) > (best[0], best[1][: len(letters)]):
            continue
        known = tables.get((place, state))
        if known and known <= (cost, letters):
            continue
        tables[place, state] = cost, letters
        if place == len(turns) and state in goals and (best is None or (cost, letters) < best[:2]):
            best = cost, letters, state
        after = [(INSERT, "I", NEXT[state][1], place)]
        if place < len(turns):
            after += [(*edit, place + 1) for edit in edits(turns[place], state)]
        after.sort(key=lambda e: (-e[0] - bounds[e[3]][e[2]], -ord(e[1])))  # the most promising is taken up first
        stack.extend((cost + more, letters + letter, then, state) for more, letter, state, then in after)
    return best


class Repairer:
    """Repairs one conversation given piece by piece, holding no more of its text than a piece.

    For each state reached so far it keeps the cheapest repair and the digest of its transcript.
    """

    def __init__(self) -> None:
        self.open = {NOTHING: (0, "", hashlib.sha256())}

    def add(self, turns: list[tuple[str, str, str]], last: bool) -> None:
        """Search the next (role, text, fault) turns; ``last`` says that none follow."""
        coded = [(role[:1], fault) for role, _, fault in turns]
        bounds = lower_bounds(coded)
        goals, reached = [SOUND] if last else [(s,) for s in range(4)], {}
        for goal in sorted(goals, reverse=True):
            for start, (cost, letters, _) in self.open.items():
                if goal[0] in (NOTHING, OPENED) and not last and start > goal[0]:
                    continue  # these can't be reached any more
                limit = min((r[0] for r in reached.values()), default=float("inf")) + CATCH_UP - cost
                found = cheapest(coded, start, goal, bounds, limit)
                if found:
                    key = SOUND if last else goal
                    reached[key] = min(reached.get(key, (float("inf"),)), (cost + found[0], letters + found[1], found[2], start, found[1]))
        self.open = {state: (cost, letters, self.transcribe(turns, start, own)) for cost, letters, state, start, own in reached.values()}

    def transcribe(self, turns: list[tuple[str, str, str]], state: int, letters: str) -> hashlib._hashlib.HASH:
        """Digest of the transcript up to here."""
        digest, begun, rest = self.open[state][2].copy(), state != NOTHING, iter(turns)
        for letter in letters:
            role, text, _ = ("", "", "") if letter == "I" else next(rest)
            if letter == "D":
                continue
            if letter == "K":
                state = KEPT[state, role[:1]]
            else:
                role, state = NEXT[state]
            digest.update(f"{chr(10) if begun else ''}{role}:{text}".encode())
            begun = True
        return digest

    def result(self) -> tuple[int, str, str]:
        cost, letters, digest = min(self.open.values(), key=lambda r: r[:2])
        return cost, letters, digest.hexdigest()


def in_order(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, fault), each conversation's turns in order in one partition.

    Turns without a number come first; turns of the same number are ordered by role and text.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    bare = F.rtrim("text", F.lit(SPACES))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = F.when(bare == "", BLANK).when(F.col("earlier"), REPEATED).when(~F.right(bare, F.lit(1)).isin(*".!?"), BROKEN).otherwise(FINE)
    return rows.repartition("conv_id").withColumn("earlier", earlier).select("conv_id", "turn", "role", "text", fault.alias("fault")).sortWithinPartitions("conv_id", "turn", "role", "text")


def repair_conversations(turns: DataFrame, piece: int = PIECE) -> DataFrame:
    """One row for each conversation in ``turns`` (conv_id, turn, role, text): what is wrong with it and its cheapest repair.

    ``gaps`` counts turn numbers missing between the first and the last. ``blank``,
    ``duplicate`` (role and text as in an earlier turn) and ``truncated`` (doesn't end in
    ``.``, ``!`` or ``?``) count turns by their first fault; ``illegal`` counts neighbours
    whose roles can't follow each other. ``cost`` and ``audit`` are those of the repair,
    and ``transcript_sha256`` is the digest of its ``role:text`` lines.

    A NULL role or text counts as one space. Other columns are ignored; repeated rows are
    duplicate turns; a NULL conv_id is a conversation of its own; an empty table gives no rows.
    The digest depends on all the text before it, so one task reads a conversation from
    start to end, but keeps only ``piece`` turns of it in memory.
    """
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "transcript_sha256"]
    kind = turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, first = None, True

        def table(rows: list[tuple]) -> pa.RecordBatch:
            schema = pa.schema([(names[0], key), *((n, pa.int64()) for n in names[1:7]), *((n, pa.string()) for n in names[7:])])
            return pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], schema)

        def closed() -> tuple:
            repairer.add(waiting, True)
            low, high, numbers = span
            return (current, high - low + 1 - numbers if numbers else 0, *(faults[f] for f in (BLANK, REPEATED, BROKEN)), faults["illegal"], *repairer.result())

        for batch in batches:
            key, done = batch.schema.field(0).type, []
            for conversation, turn, role, text, fault in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if first or conversation != current:
                    if not first:
                        done.append(closed())
                    current, first, repairer, waiting, before = conversation, False, Repairer(), [], None
                    span, faults = (None, None, 0), dict.fromkeys((BLANK, REPEATED, BROKEN, FINE, "illegal"), 0)
                if len(waiting) == piece:
                    repairer.add(waiting, False)
                    waiting = []
                waiting.append((role, text, fault))
                faults[fault] += 1
                faults["illegal"] += before is not None and before + role[:1] not in ("su", "ua", "au")
                before = role[:1]
                if turn is not None and turn != span[1]:
                    span = (turn if span[2] == 0 else span[0], turn, span[2] + 1)
            yield table(done)
        if not first:
            yield table([closed()])

    return in_order(turns).mapInArrow(run, f"conv_id {kind}, " + ", ".join(f"{n} long" for n in names[1:7]) + ", audit string, transcript_sha256 string")


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns (conv_id, turn, role, text) that ``repairs`` leaves, numbered from 0."""
    by_place = Window.partitionBy("conv_id").orderBy("place")
    before = by_place.rowsBetween(Window.unboundedPreceding, -1)
    letters = repairs.select("conv_id", F.posexplode(F.split("audit", "")).alias("place", "edit")).where("edit != ''")
    steps = letters.select("conv_id", "place", "edit", F.coalesce(F.count_if(F.col("edit") != "I").over(before), F.lit(0)).alias("row"))
    rows = in_order(turns).withColumn("row", F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")) - 1)
    given = rows.select(F.col("conv_id").alias("of"), F.col("row").alias("at"), "role", "text")
    met = steps.join(given, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("row") == F.col("at")) & (F.col("edit") != "I"), "left").where("edit != 'D'")
    numbered = met.withColumn("turn", F.row_number().over(by_place) - 1).withColumn("led", F.max(F.when(F.col("edit") == "K", F.col("role").startswith("s"))).over(Window.partitionBy("conv_id")))
    turn_role = F.when((F.col("turn") - F.coalesce(F.col("led").cast("int"), F.lit(0))) % 2 == 0, "user").otherwise("assistant")
    return numbered.select("conv_id", "turn", F.when(F.col("edit") == "K", F.col("role")).otherwise(turn_role).alias("role"), F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"))
