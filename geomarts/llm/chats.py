"""Repair of chat turn orders at the least cost, and rendering for training.

A legal chat may open with a system turn and then alternates user and assistant,
ending with the assistant. Each recorded turn can be kept, merged into the turn before
it, given another role, or preceded by empty turns, each at a price. Dynamic
programming over the automaton of legal turns picks the cheapest repair of a whole
conversation.

Costs of consecutive stretches combine like matrices, so long conversations are
repaired stretch by stretch: every stretch is priced for each state it could begin
in, the cheapest chain of states is chosen per conversation, and the stretches are
then rendered with their states known. No task holds more than one stretch.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.llm.batches import runs

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {"system": SYSTEM, "user": USER, "assistant": ASSISTANT}
NAMES = ("", "system", "user", "assistant")
NEXT = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
# Giving a role to a turn recorded without a known one is cheaper than changing a role.
MERGE, NAME, RELABEL, INSERT = 1, 1, 2, 3
# Turn numbers per stretch.
STRETCH_TURNS = 1000
NEVER = 10**12


def _routes() -> dict[tuple[int, int], tuple[int, ...]]:
    """For each state and role the shortest run of empty turns that lets the role follow."""
    found = {}
    for state in NEXT:
        waiting = [(state, ())]
        while waiting:
            at, passed = waiting.pop(0)
            for role in NEXT[at]:
                if (state, role) not in found:
                    found[state, role] = passed
                    waiting.append((role, (*passed, role)))
    return found


ROUTES = _routes()


def _moves(role: int | None) -> dict[int, list[tuple[int, int, bool, tuple[int, ...]]]]:
    """What a turn of ``role`` can do in each state: (cost, state after, merged, empty turns before)."""
    moves = {}
    for state in NEXT:
        moves[state] = options = []
        if state != START:
            options.append((MERGE + (RELABEL if role not in (None, state) else 0), state, True, ()))
        for (at, target), empty in ROUTES.items():
            if at == state:
                cost = INSERT * len(empty) + (0 if role == target else RELABEL if role else NAME)
                options.append((cost, target, False, empty))
    return moves


MOVES = {role: _moves(role) for role in (None, SYSTEM, USER, ASSISTANT)}
# Cost of closing a chat in each state: an assistant turn must come last.
CLOSING = {state: INSERT * (len(ROUTES[state, ASSISTANT]) + 1) for state in (SYSTEM, USER)} | {START: 0, ASSISTANT: 0}


def stretch_costs(roles: list[int | None], entry: int) -> tuple[list[int], list[list[tuple | None]]]:
    """Least cost to leave a stretch in each state, and the move that led to each state at each turn."""
    costs = [0 if state == entry else NEVER for state in NEXT]
    steps = []
    for role in roles:
        after: list[int] = [NEVER] * 4
        came: list[tuple | None] = [None] * 4
        for state, options in MOVES[role].items():
            if costs[state] < NEVER:
                for cost, target, merged, empty in options:
                    if costs[state] + cost < after[target]:
                        after[target] = costs[state] + cost
                        came[target] = (state, merged, empty)
        costs = after
        steps.append(came)
    return costs, steps


def repair(roles: list[int | None], entry: int = START, leave: int | None = None) -> list[tuple[int, bool, tuple[int, ...]]]:
    """The cheapest repair: for each turn its role, whether it is merged, and the empty turns before it.

    ``leave`` is the state to end in; without it the conversation must be closable.
    """
    costs, steps = stretch_costs(roles, entry)
    state = min(NEXT, key=lambda s: costs[s] + CLOSING[s]) if leave is None else leave
    out = []
    for came in reversed(steps):
        before, merged, empty = came[state]
        out.append((state, merged, empty))
        state = before
    return out[::-1]


def _turns(rows: pa.Table) -> tuple[list[int | None], list[str]]:
    """Roles and texts of a stretch; a row equal to the one before it counts once."""
    roles, texts, last = [], [], None
    for row in zip(rows["turn"].to_pylist(), rows["role"].to_pylist(), rows["text"].to_pylist(), strict=True):
        if row != last:
            roles.append(ROLES.get((row[1] or "").strip().lower()))
            texts.append(row[2] or "")
        last = row
    return roles, texts


def _opened(role: int, state: int) -> str:
    """What stands before a turn's text; the turn before it is closed here."""
    return ("<|end|>\n" if state != START else "") + f"<|{NAMES[role]}|>\n"


def repair_chats(turns: DataFrame) -> DataFrame:
    """Repair and render every conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are taken in the order
    of ``turn``, then role and text; null turn numbers come first and identical rows count
    once. A null text is empty; a null or unknown role is given one, which
    costs less than changing a known one. Rows without a ``conv_id`` are left out.

    Returns one row per stretch of a conversation (one for all but very long ones):
    ``conv_id``, ``part`` (from 0 in order), ``rendered``, ``n_turns`` (recorded turns),
    ``n_merged``, ``n_relabelled`` and ``n_inserted``. Each turn is rendered as
    ``<|role|>``, a line break, its text and ``<|end|>``; merged texts are parted by an
    empty line. A conversation's parts joined in order are the whole chat.
    """
    stretch = F.coalesce(F.floor(F.col("turn") / STRETCH_TURNS), F.lit(0)).cast("long")
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), stretch.alias("stretch"), F.col("turn").cast("long").alias("turn"), "role", "text"
    )
    dealt = rows.repartition("conv_id", "stretch").sortWithinPartitions("conv_id", "stretch", "turn", "role", "text")

    def priced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in runs(batches, 2):
            roles, _ = _turns(part)
            costs = [c for entry in NEXT for c in stretch_costs(roles, entry)[0]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([part[0][0].as_py()]), pa.array([part[1][0].as_py()]), pa.array([costs], pa.list_(pa.int64()))],
                ["conv_id", "stretch", "costs"],
            )

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chat in runs(batches, 1):
            costs, best, came = chat["costs"].to_pylist(), [0, NEVER, NEVER, NEVER], []
            for table in costs:
                ways = [min((best[a] + table[4 * a + b], a) for a in NEXT) for b in NEXT]
                best, back = [w[0] for w in ways], [w[1] for w in ways]
                came.append(back)
            state, leave, enter = min(NEXT, key=lambda s: best[s] + CLOSING[s]), [], []
            for back in reversed(came):
                leave.append(state)
                state = back[state]
                enter.append(state)
            n = len(costs)
            yield pa.RecordBatch.from_arrays(
                [chat["conv_id"].combine_chunks(), chat["stretch"].combine_chunks(), pa.array(range(n), pa.int64()),
                 pa.array(enter[::-1], pa.int64()), pa.array(leave[::-1], pa.int64()), pa.array([i == n - 1 for i in range(n)])],
                ["conv_id", "stretch", "part", "enter", "leave", "last"],
            )

    prices = dealt.mapInArrow(priced, "conv_id long, stretch long, costs array<long>")
    prices = prices.repartition("conv_id").sortWithinPartitions("conv_id", "stretch")
    states = prices.mapInArrow(chosen, "conv_id long, stretch long, part long, enter long, leave long, last boolean")

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in runs(batches, 2):
            first = {c: part[c][0].as_py() for c in ("conv_id", "part", "enter", "leave", "last")}
            roles, texts = _turns(part)
            out, state, counts = [], first["enter"], [0, 0, 0]
            for role, text, (target, merged, empty) in zip(roles, texts, repair(roles, first["enter"], first["leave"]), strict=True):
                for role_between in empty:
                    out.append(_opened(role_between, state))
                    state = role_between
                out += ["\n\n" if merged else _opened(target, state), text]
                counts = [counts[0] + merged, counts[1] + (role != target), counts[2] + len(empty)]
                state = target
            if first["last"]:
                for role_after in (*ROUTES[state, ASSISTANT], ASSISTANT) if state != ASSISTANT else ():
                    out.append(_opened(role_after, state))
                    counts[2] += 1
                    state = role_after
                out.append("<|end|>\n")
            values = [first["conv_id"], first["part"], "".join(out), len(roles), *counts]
            yield pa.RecordBatch.from_pylist([dict(zip(names, values, strict=True))], schema=kinds)

    names = ["conv_id", "part", "rendered", "n_turns", "n_merged", "n_relabelled", "n_inserted"]
    kinds = pa.schema([(name, pa.string() if name == "rendered" else pa.int64()) for name in names])
    full = rows.join(states, ["conv_id", "stretch"]).select(
        "conv_id", "stretch", "part", "enter", "leave", "last", "turn", "role", "text"
    )
    full = full.repartition("conv_id", "stretch").sortWithinPartitions("conv_id", "stretch", "turn", "role", "text")
    return full.mapInArrow(rendered, ", ".join(f"{name} {'string' if name == 'rendered' else 'long'}" for name in names))
