"""Repairing the structure of conversations at the lowest cost.

A well-formed conversation has at most one system turn at its start, then user and
assistant turns by turns, and ends with the assistant. Turns can be kept, given another
role, deleted or inserted, each at a cost.

What a turn allows depends only on its symbol: its role and its fault. So a conversation
is a row of runs of equal symbols. Costs are carried back over a whole run by the binary
powers of its symbol's min-plus transition between the states below; the choices are then
unrolled from the front.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, partial, reduce
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.tables import stored
from sensorlake.session import ship_package

WHITE_SPACE = " \t\n\x0b\f\r"
FAULTS = ["blank", "duplicate", "truncated"]
ROLES = {"u": "user", "a": "assistant"}

# States: nothing kept yet, or the last kept turn was the system's, a user's, an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
NEVER = 1 << 60

_EDITS = "conversation long, at long, step long, fault string, edit string, initial string"


class Costs(NamedTuple):
    """What an edit costs; ``truncated`` is added for a truncated turn that isn't deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


def _added(state: int) -> int:
    """The state after a turn of the role that can follow."""
    return ASSISTANT if state == USER else USER


@lru_cache(None)
def _choices(symbol: str, costs: Costs) -> list[list[tuple[str, int, int]]]:
    """The edits of a turn from each state, as (edit, state after it, cost), in the order of their initials.

    A symbol is the first letter of the role and that of the fault.
    """
    role, fault = symbol[0], symbol[1:]
    more = costs.truncated if fault == "t" else 0
    found = []
    for state in STATES:
        edits = [("D", state, costs.delete)]
        if fault not in ("b", "d"):
            if role == "s" and state == START:
                edits.append(("K", SYSTEM, more))
            elif role == ("a" if state == USER else "u"):
                edits.append(("K", _added(state), more))
            edits.append(("R", _added(state), costs.rerole + more))
        found.append(edits)
    return found


Matrix = tuple[tuple[int, ...], ...]


def _times(a: Matrix, b: Matrix) -> Matrix:
    return tuple(tuple(min(min(a[i][k] + b[k][j] for k in STATES), NEVER) for j in STATES) for i in STATES)


def _after(a: Matrix, costs: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(min(min(a[i][k] + costs[k] for k in STATES), NEVER) for i in STATES)


@lru_cache(None)
def _inserted(costs: Costs) -> Matrix:
    """The cheapest insertions between any two states."""
    one = tuple(tuple(0 if i == j else costs.insert if j == _added(i) else NEVER for j in STATES) for i in STATES)
    return _times(_times(one, one), one)


@lru_cache(None)
def _power(symbol: str, exponent: int, costs: Costs) -> Matrix:
    """The transition over ``2**exponent`` turns of a symbol, insertions before each included."""
    if exponent:
        half = _power(symbol, exponent - 1, costs)
        return _times(half, half)
    turn = [[NEVER] * 4 for _ in STATES]
    for state, edits in enumerate(_choices(symbol, costs)):
        for _, to, cost in edits:
            turn[state][to] = min(turn[state][to], cost)
    return _times(_inserted(costs), tuple(map(tuple, turn)))


def _runs(symbols: list[str]) -> list[tuple[str, int]]:
    return [(s, len(list(same))) for s, same in groupby(symbols)]


def _powers(run: tuple[str, int], costs: Costs) -> Iterator[Matrix]:
    symbol, n = run
    return (_power(symbol, i, costs) for i in range(n.bit_length()) if n >> i & 1)


def end_costs(costs: Costs) -> tuple[int, ...]:
    """What it costs to end in each state: the assistant has the last word, or nothing is left."""
    return _after(_inserted(costs), (0, NEVER, NEVER, 0))


def transition(symbols: list[str], costs: Costs) -> Matrix:
    """The transition over all the symbols."""
    powers = [p for run in _runs(symbols) for p in _powers(run, costs)]
    return reduce(_times, powers)


def unroll(symbols: list[str], state: int, end: tuple[int, ...], costs: Costs, last: bool = True) -> tuple[list[list[tuple[str, str]]], int]:
    """The cheapest edits from a state, given the costs from each state after the symbols.

    Returns the edits of every symbol, insertions before it included, as (edit, initial of
    the new role), then those at the end if it is the ``last`` part, and the state reached.
    Of equally cheap edits, those whose initials come first are taken.
    """
    runs = _runs(symbols)
    after = [end]
    for run in reversed(runs):
        after.append(reduce(lambda v, p: _after(p, v), _powers(run, costs), after[-1]))
    out: list[list[tuple[str, str]]] = []

    def insert() -> None:
        nonlocal state
        state = _added(state)
        out[-1].append(("I", "-sua"[state]))

    for (symbol, n), behind in zip(runs, reversed(after[:-1]), strict=True):
        one, inner = _power(symbol, 0, costs), [behind]
        for _ in range(n):
            inner.append(_after(one, inner[-1]))
        for here, then in zip(inner[:0:-1], inner[-2::-1], strict=True):
            out.append([])
            while True:
                edits = {e: (to, cost) for e, to, cost in _choices(symbol, costs)[state]}
                good = [e for e, (to, cost) in edits.items() if cost + then[to] == here[state]]
                if "D" not in good and costs.insert + here[_added(state)] == here[state]:
                    insert()
                    continue
                state = edits[good[0]][0]
                out[-1].append((good[0], "" if good[0] == "D" else "-sua"[state]))
                break
    if last:
        out.append([])
        while end[state]:
            insert()
    return out, state


def _ordered(turns: DataFrame) -> DataFrame:
    """The turns with a number ``at`` in their order, and the fault that each has by itself."""
    letter = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = F.when(letter == "", "blank").when(~letter.isin(".", "!", "?"), "truncated")
    order = ["conversation", "turn", "role", "same"]
    turns = turns.withColumns({"same": F.md5(F.concat(F.md5("role"), "text")), "fault": fault})
    turns = turns.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(turns.withColumn("at", F.monotonically_increasing_id()))


def _parts(turns: DataFrame) -> DataFrame:
    """The symbols of each conversation in order, cut where its turns were dealt to several tasks."""
    # The first of equal turns, found without bringing them together.
    first = turns.groupBy("conversation", "same").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    turns = turns.select("conversation", "at", "role", "fault").join(first, "at", "left")
    repeated = F.when(F.col("first").isNull() & ~F.col("fault").eqNullSafe(F.lit("blank")), "duplicate")
    role = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("-")
    symbol = F.concat(role, F.coalesce(F.left(F.coalesce(repeated, "fault"), F.lit(1)), F.lit("")))
    own = F.array_sort(F.collect_list(F.struct("at", symbol.alias("symbol"))))
    return stored(turns.groupBy("conversation", F.shiftright("at", 33).alias("part")).agg(own.alias("turns")))


def _borders(parts: DataFrame, costs: Costs) -> dict[tuple, tuple[int, tuple[int, ...], bool]]:
    """For each part of a conversation that lies in several: the state it starts in, the
    costs after it, and whether it is the last one.

    Parts are ranges of all turns, so there are at most two such ones for each partition and
    those that lie within one conversation; only their small transitions are gathered.
    """
    split = parts.withColumn("of", F.count("*").over(Window.partitionBy("conversation"))).where("of > 1").drop("of")

    def transitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            whole = [[x for row in transition([s["symbol"] for s in t], costs) for x in row] for t in b.column("turns").to_pylist()]
            yield pa.record_batch([b.column("conversation"), b.column("part"), pa.array(whole, pa.list_(pa.int64()))], ["conversation", "part", "costs"])

    found: dict[tuple, dict[int, tuple]] = {}
    for r in split.mapInArrow(transitions, "conversation long, part long, costs array<long>").collect():
        found.setdefault(r.conversation, {})[r.part] = tuple(tuple(r.costs[i : i + 4]) for i in range(0, 16, 4))
    after = {}
    for conversation, own in found.items():
        end = end_costs(costs)
        for part in sorted(own, reverse=True):
            after[conversation, part], end = end, _after(own[part], end)

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            keys = zip(b.column("conversation").to_pylist(), b.column("part").to_pylist(), strict=True)
            states = []
            for key, turns in zip(keys, b.column("turns").to_pylist(), strict=True):
                symbols = [t["symbol"] for t in turns]
                states.append([unroll(symbols, s, after[key], costs, last=False)[1] for s in STATES])
            yield pa.record_batch([b.column("conversation"), b.column("part"), pa.array(states, pa.list_(pa.int64()))], ["conversation", "part", "states"])

    if not after:
        return {}
    reached = {(r.conversation, r.part): r.states for r in split.mapInArrow(ends, "conversation long, part long, states array<long>").collect()}
    borders = {}
    for conversation, own in found.items():
        state = START
        for part in sorted(own):
            borders[conversation, part] = state, after[conversation, part], part == max(own)
            state = reached[conversation, part][state]
    return borders


def _edits(batches: Iterator[pa.RecordBatch], borders: dict, costs: Costs) -> Iterator[pa.RecordBatch]:
    whole, names = (START, end_costs(costs), True), {f[0]: f for f in FAULTS}
    for b in batches:
        out = []
        for conversation, part, turns in zip(*(b.column(c).to_pylist() for c in ("conversation", "part", "turns")), strict=True):
            state, end, last = borders.get((conversation, part), whole)
            edits, _ = unroll([t["symbol"] for t in turns], state, end, costs, last)
            for turn, own in zip(turns, edits, strict=False):
                fault = names.get(turn["symbol"][1:])
                out += [(conversation, turn["at"], k, None if e[0] == "I" else fault, *e) for k, e in enumerate(own)]
            # What is inserted at the end follows the last turn.
            out += [(conversation, turns[-1]["at"], (1 << 32) + k, None, *e) for own in edits[len(turns) :] for k, e in enumerate(own)]
        kinds = [pa.int64()] * 3 + [pa.string()] * 3
        columns = list(zip(*out, strict=True)) or [[]] * 6
        yield pa.record_batch([pa.array(x, t) for x, t in zip(columns, kinds, strict=True)], [x.split()[0] for x in _EDITS.split(", ")])


def repair(
    turns: DataFrame,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    costs: Costs = Costs(),
) -> DataFrame:
    """The edits that make every conversation well-formed at the lowest total cost.

    Roles are told by their first letter: s, u or a. The first fault of a turn counts: a text
    without anything but ASCII white space is ``blank``; a role and text seen before in the
    conversation make a ``duplicate``; a text that doesn't end with ``.``, ``!`` or ``?`` is
    ``truncated``. Blank and duplicate turns have to go.

    Returns a row for every edit: ``conversation``; ``at`` and ``step``, by which the edits are
    in order; ``edit``, which is Keep, Rerole, Delete or Insert by its initial; ``turn``, ``role``,
    ``text`` and ``fault`` of the turn before the edit, NULL for an insertion; and ``new_role``,
    NULL if deleted. Of equally cheap repairs, the one whose initials come first is chosen.

    Turns are ordered by number, NULL first, and those with the same number by role and
    content. A NULL role or text counts as one space. Rows with a NULL id are one conversation.
    A conversation may be of any length: its turns are dealt out over many tasks.
    """
    ship_package(turns.sparkSession)
    space = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" "))
    rows = turns.select(
        F.col(id_column).cast("long").alias("conversation"), F.col(turn_column).cast("long").alias("turn"), space(role_column).alias("role"), space(text_column).alias("text")
    )
    rows = _ordered(rows)
    parts = _parts(rows)
    edits = parts.mapInArrow(partial(_edits, borders=_borders(parts, costs), costs=costs), _EDITS)
    found = edits.join(rows.select("at", *(F.col(c).alias(f"old_{c}") for c in ("turn", "role", "text"))), "at")
    before = [F.when(F.col("edit") != "I", F.col(f"old_{c}")).alias(c) for c in ("turn", "role", "text")]
    given = F.when(F.col("edit") == "K", F.col("old_role"))
    for letter, name in ROLES.items():
        given = given.when(F.col("initial") == letter, name)
    return found.select("conversation", "at", "step", "edit", *before, "fault", given.alias("new_role"))


class _Summary:
    """What the edits of one conversation add up to."""

    def __init__(self, costs: Costs) -> None:
        self.costs, self.audit, self.cost = costs, [], 0
        self.turns, self.first, self.last = 0, None, None
        self.faults, self.illegal, self.before = dict.fromkeys(FAULTS, 0), 0, None
        self.hash, self.between = hashlib.sha256(), ""

    def add(self, edit: str, turn: int | None, role: str | None, text: str | None, fault: str | None, new_role: str | None) -> None:
        self.audit.append(edit)
        self.cost += {"K": 0, "R": self.costs.rerole, "D": self.costs.delete, "I": self.costs.insert}[edit]
        if edit != "I":
            if turn is not None and turn != self.last:
                self.turns, self.last = self.turns + 1, turn
                self.first = turn if self.first is None else self.first
            if fault:
                self.faults[fault] += 1
                self.cost += self.costs.truncated if fault == "truncated" and edit != "D" else 0
            self.illegal += self.before is not None and self.before + role[:1] not in ("su", "ua", "au")
            self.before = role[:1]
        if edit != "D":
            self.hash.update(f"{self.between}{new_role}:{text or ''}".encode())
            self.between = "\n"

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.hash.hexdigest()


_SUMMARY = "conversation long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def summary(edits: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """A row for each conversation with what was wrong and what its repair adds up to.

    ``gaps`` are the turn numbers that are missing between the smallest and the largest;
    ``blank``, ``duplicate`` and ``truncated`` count faults, and ``illegal`` the neighbouring turns
    whose roles can't follow each other. ``cost`` and ``audit``, the initials of all edits, tell
    of the repair; ``repaired_sha256`` is that of the repaired turns as ``role:text`` lines.

    The digest has to read a conversation in order. It does so turn by turn, without holding it.
    """
    ship_package(edits.sparkSession)
    columns = ["edit", "turn", "role", "text", "fault", "new_role"]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in _SUMMARY.split(", ")]
        kinds = [pa.int64()] * 7 + [pa.string()] * 2
        rows = lambda done: pa.record_batch([pa.array(x, t) for x, t in zip(zip(*done, strict=True), kinds, strict=True)], names)
        current, state = None, None
        for b in batches:
            done = []
            for conversation, *edit in zip(*(b.column(c).to_pylist() for c in ("conversation", *columns)), strict=True):
                if state is None or conversation != current:
                    if state is not None:
                        done.append((current, *state.row()))
                    current, state = conversation, _Summary(costs)
                state.add(*edit)
            if done:
                yield rows(done)
        if state is not None:
            yield rows([(current, *state.row())])

    ordered = edits.repartition("conversation").sortWithinPartitions("conversation", "at", "step")
    return ordered.select("conversation", *columns).mapInArrow(summed, _SUMMARY)
