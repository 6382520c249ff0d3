"""Repair of chat conversations whose turns are missing, doubled, empty, cut off or under a wrong role.

A conversation is legal when it has an optional system turn and then pairs of a
user and an assistant turn, or no turn at all. The cheapest edits that make it
legal are found by iterative deepening A*: a depth-first search that tries edits in
ASCII order and gives up a branch once its cost so far, plus what the rest costs at
least, exceeds a bound. The bound grows until a path is accepted. What a failed
state has shown about the cost of the rest is kept in a table, so no later search
enters it again with too small a budget.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, RELABEL, TRUNCATED = 2, 5, 1, 5
BLANKS = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
LEGAL_NEIGHBOURS = ("su", "ua", "au")
#: What the turns so far end with, and which role a user or assistant turn can then take.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: ("u", USER), SYSTEM: ("u", USER), USER: ("a", ASSISTANT), ASSISTANT: ("u", USER)}
ROLES = {"u": "user", "a": "assistant"}
COMPLETE = (START, ASSISTANT)
#: Code of a turn that must go. Others have their role's initial, in upper case where the text is cut off.
UNUSABLE = "-"


def moves(codes: str, at: int, state: int) -> Iterator[tuple[str, int, int, int]]:
    """Edits at turn ``at`` in ASCII order: the edit, its cost, and the turn and state that follow."""
    code = codes[at] if at < len(codes) else ""
    role, after = NEXT[state]
    if code:
        yield "D", DELETE, at + 1, state
    yield "I", INSERT, at, after
    if code and code != UNUSABLE:
        cut_off = TRUNCATED * code.isupper()
        if code.lower() == role:
            yield "K", cut_off, at + 1, after
        elif code.lower() == "s" and state == START:
            yield "K", cut_off, at + 1, SYSTEM
        if code.lower() != role:
            yield "R", RELABEL + cut_off, at + 1, after


@lru_cache(maxsize=1 << 16)
def cheapest_edits(codes: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits (Delete, Insert, Keep, Relabel) that make the turns legal.

    Of edits that cost the same, the first in ASCII order are taken.
    """
    at_least = [0]
    for code in reversed(codes):
        at_least.append(at_least[-1] + DELETE * (code == UNUSABLE or code.isupper()))
    at_least.reverse()
    failed: dict[tuple[int, int], int] = {}

    def rest(at: int, state: int) -> int:
        return failed.get((at, state), at_least[at])

    while True:
        bound = rest(0, START)
        edits: list[str] = []
        # each frame: turn, state, budget, edits left to try, least total seen beyond the budget, cost of the edit that led here
        frames = [[0, START, bound, moves(codes, 0, START), float("inf"), 0]]
        while frames:
            frame = frames[-1]
            at, state, budget, untried, beyond, paid = frame
            if at == len(codes) and state in COMPLETE:
                return bound, "".join(edits)
            for edit, cost, next_at, next_state in untried:
                if (needed := cost + rest(next_at, next_state)) <= budget:
                    edits.append(edit)
                    frames.append([next_at, next_state, budget - cost, moves(codes, next_at, next_state),
                                   float("inf"), cost])
                    break
                beyond = frame[4] = min(beyond, needed)
            else:
                failed[at, state] = beyond
                frames.pop()
                if frames:
                    edits.pop()
                    frames[-1][4] = min(frames[-1][4], paid + beyond)


def turn_codes(turns: list[dict]) -> tuple[str, dict[str, int]]:
    """One letter for each turn, and how many have each fault. A turn's first fault counts."""
    codes, faults, seen = [], {"blank": 0, "duplicate": 0, "truncated": 0}, set()
    for turn in turns:
        role, text = turn["role"] or " ", (turn["text"] or "").rstrip(BLANKS)
        same, fault = (turn["role"], turn["text"]), None
        if not text:
            fault = "blank"
        elif same in seen:
            fault = "duplicate"
        elif text[-1] not in SENTENCE_ENDS:
            fault = "truncated"
        seen.add(same)
        if fault:
            faults[fault] += 1
        initial = role[0] if role[0] in "sua" else "o"
        codes.append(initial if not fault else initial.upper() if fault == "truncated" else UNUSABLE)
    return "".join(codes), faults


def edited(turns: list[dict], edits: str) -> list[dict]:
    """The turns after ``edits``, with roles and texts."""
    result, state, left = [], START, iter(turns)
    for edit in edits:
        turn = next(left) if edit != "I" else {"text": ""}
        if edit == "D":
            continue
        role, after = NEXT[state]
        if edit == "K":
            result.append({"role": turn["role"], "text": turn["text"]})
            after = SYSTEM if turn["role"][0] == "s" else after
        else:
            result.append({"role": ROLES[role], "text": turn["text"]})
        state = after
    return result


def repair(turns: list[dict]) -> dict:
    """Faults, cheapest edits and repaired turns of one conversation, given its turns in order."""
    codes, faults = turn_codes(turns)
    cost, edits = cheapest_edits(codes)
    numbers = {turn["turn"] for turn in turns} - {None}
    initials = [(turn["role"] or " ")[0] for turn in turns]
    return faults | {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "illegal": sum(a + b not in LEGAL_NEIGHBOURS for a, b in zip(initials, initials[1:])),
        "cost": cost, "edits": edits, "turns": edited(turns, edits)}


def repaired(turns: Column) -> Column:
    """``repair`` of a column that holds the sorted turns of whole conversations."""
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    result = pa.struct([(name, pa.int64()) for name in counts] + [("edits", pa.string()), (
        "turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])

    @F.arrow_udf(", ".join(f"{name} long" for name in counts)
                 + ", edits string, turns array<struct<role: string, text: string>>")
    def repair_all(conversations: pa.Array) -> pa.Array:
        return pa.array([repair(turns.as_py()) for turns in conversations], result)

    return repair_all.asNondeterministic()(turns)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation of ``turns(conv_id, turn, role, text)``, with its repaired turns.

    Returns ``conv_id``, ``gaps`` (missing turn numbers), ``blank``, ``duplicate`` and
    ``truncated`` turns, ``illegal`` neighbours, and ``cost``, ``edits`` and ``turns`` of
    the repair. Turns are taken by number, null first, and by role and text where numbers
    repeat. Null texts are blank, a null role is none of the known ones, and null ids form one
    conversation. ``conversations(conv_id)`` adds ids that have no turns left; they get
    zeros and no edits. An empty table gives an empty result. A conversation is handled
    as one record, like a text, so it has to fit into a task.
    """
    rows = turns.select("conv_id", F.struct("turn", "role", "text").alias("one"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    return (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("found"))
            .select("conv_id", repaired(F.col("found")).alias("result")).select("conv_id", "result.*"))


def turns_digest(turns: Column) -> Column:
    """SHA-256 of the turns written as ``role:text``, one below the other."""
    return F.sha2(F.array_join(F.transform(turns, lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"])),
                               "\n"), 256)
