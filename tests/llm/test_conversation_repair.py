"""Conversation repair against a search over all edits, turn by turn.

All conversations here are made up for the test.
"""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

import pytest
from pyspark.sql import functions as F

from sensorlake.llm.conversation_repair import START, STATES, Costs, end_costs, repair, summary, transition, unroll

SPACE = " \t\n\x0b\f\r"


@pytest.fixture(autouse=True)
def spread(spark):
    """Keep small tables in several partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def cheapest(turns: tuple[tuple[str, str | None], ...], costs: Costs) -> tuple[int, str, list[str]]:
    """The least (cost, initials of the edits, roles) over every repair with up to two insertions in a row."""

    @lru_cache(None)
    def best(i: int, last: str, room: int):
        found = [(0, "", ())] if i == len(turns) and last in ("", "a") else []
        following = "a" if last == "u" else "u"
        options = [(costs.insert, "I", following, i, room - 1)] if room else []
        if i < len(turns):
            role, fault = turns[i]
            options.append((costs.delete, "D", None, i + 1, 2))
            if fault not in ("blank", "duplicate"):
                more = costs.truncated if fault else 0
                options.append((costs.rerole + more, "R", following, i + 1, 2))
                if role == following or (role == "s" and last == ""):
                    options.append((more, "K", role, i + 1, 2))
        for cost, edit, role, at, left in options:
            then = best(at, role or last, left)
            if then:
                found.append((cost + then[0], edit + then[1], ((role,) if role else ()) + then[2]))
        return min(found, default=None)

    return best(0, "", 2)


def faults(turns):
    """The turns in order, each with its first fault."""
    seen, out = set(), []
    for turn, role, text in turns:
        last = text.rstrip(SPACE)[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else None if last in ".!?" else "truncated"
        seen.add((role, text))
        out.append((turn, role, text, fault))
    return out


@pytest.mark.parametrize("costs", [Costs(), Costs(3, 4, 2, 1), Costs(1, 9, 1, 0)])
def test_runs_and_parts_give_the_cheapest_edits(costs):
    rng = random.Random(4)
    names = {"": None, "t": "truncated", "b": "blank", "d": "duplicate"}
    for _ in range(300):
        symbols = [rng.choice("suua-") + rng.choice(["", "", "", "t", "b"]) for _ in range(rng.randrange(1, 5)) for _ in range(rng.randrange(1, 5))]
        symbols = [s for s in symbols for _ in range(rng.choice([1, 1, 3]))][:11]
        cost, audit, _ = cheapest(tuple((s[0], names[s[1:]]) for s in symbols), costs)
        edits, _ = unroll(symbols, START, end_costs(costs), costs)
        assert "".join(e for own in edits for e, _ in own) == audit
        cut = rng.randrange(len(symbols))
        if cut:
            after = tuple(min(a + b for a, b in zip(row, end_costs(costs), strict=True)) for row in transition(symbols[cut:], costs))
            assert min(transition(symbols[:cut], costs)[START][s] + after[s] for s in STATES) == cost
            first, state = unroll(symbols[:cut], START, after, costs, last=False)
            second, _ = unroll(symbols[cut:], state, end_costs(costs), costs)
            assert "".join(e for own in first + second for e, _ in own) == audit


@pytest.fixture(scope="module")
def conversations(spark):
    rng, rows = random.Random(5), []
    for c in range(60):
        roles = ["system"] * (c % 3 == 0) + ["user", "assistant"] * rng.randrange(0, 5) + ["user"] * (c % 5 == 0)
        for t, role in enumerate(roles):
            text = rng.choice(["Yes.", "No!", f"Number {t}?", f"Broken off {t}", "", " \t", f"Fine {t}. \n", "é."])
            rows += [(c, t * (1 + c % 2), rng.choice([role] * 6 + ["user", "tool"]), text)] * rng.choice([1, 1, 1, 2])
    # One conversation holds most of all turns.
    rows += [(99, t, "user" if t % 2 else "assistant", f"Turn {t}{'.' if t % 11 else ''}") for t in range(280)]
    rows += [(None, None, None, None), (100, None, "user", "Hello."), (100, None, None, "Hello."), (100, 4, "assistant", None), (100, 9, "assistant", "Bye.")]
    schema = "conv_id long, turn int, role string, text string, at string, fault int"
    return spark.createDataFrame([(*r, "x", 1) for r in rows], schema).repartition(6)


def test_repairs_equal_a_search_over_all_edits(conversations):
    own: dict = {}
    for r in conversations.collect():
        own.setdefault(r.conv_id, []).append((r.turn, " " if r.role is None else r.role, " " if r.text is None else r.text))
    edits = repair(conversations)
    assert edits.where("conversation = 99").select(F.shiftright("at", 33)).distinct().count() > 1
    found = {r.conversation: r for r in summary(edits).collect()}
    assert set(found) == set(own)
    for c, turns in own.items():
        key = lambda t: (t[0] is not None, t[0] or 0, t[1], hashlib.md5((hashlib.md5(t[1].encode()).hexdigest() + t[2]).encode()).hexdigest())
        marked = faults(sorted(turns, key=key))
        cost, audit, roles = cheapest(tuple((role[:1], fault) for _, role, _, fault in marked), Costs())
        left, texts = iter(marked), []
        for edit in audit:
            turn = None if edit == "I" else next(left)
            if edit != "D":
                texts.append("" if turn is None else turn[2])
        names = {"s": "system", "u": "user", "a": "assistant"}
        lines = "\n".join(f"{names[r]}:{t}" for r, t in zip(roles, texts, strict=True))
        numbers = {t for t, *_ in marked if t is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        counts = [sum(f == fault for *_, f in marked) for fault in ("blank", "duplicate", "truncated")]
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:], strict=False))
        assert tuple(found[c])[1:] == (gaps, *counts, illegal, cost, audit, hashlib.sha256(lines.encode()).hexdigest()), c


def test_edits_tell_the_repaired_turns(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "user", "Hello."), (1, 2, "user", "Hi."), (2, 0, "system", "Be kind.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = repair(turns).orderBy("conversation", "at", "step").select("conversation", "edit", "text", "fault", "new_role").collect()
    assert [tuple(r) for r in found] == [
        (1, "K", "Hi.", None, "user"), (1, "R", "Hello.", None, "assistant"), (1, "D", "Hi.", "duplicate", None), (2, "D", "Be kind.", None, None),
    ]
    assert summary(repair(turns.limit(0))).count() == 0
