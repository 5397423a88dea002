"""Cheapest repairs against a search through all edits."""

from __future__ import annotations

import random
import re

from sentimill.llm.conversation_repair import cheapest_repair, repair_conversations

REGULAR = re.compile(r"(s?(ua)+)?")


def all_repairs(turns: str, at: int = 0, roles: str = "", cost: int = 0, audit: str = "", added: int = 0,
                limit: int = 99):
    """(cost, audit) of every way to a regular conversation, with up to two insertions in a place."""
    if cost > limit:
        return
    if at == len(turns) and REGULAR.fullmatch(roles):
        yield cost, audit
    if added < 2:
        for role in "ua":
            yield from all_repairs(turns, at, roles + role, cost + 5, audit + "I", added + 1, limit)
    if at < len(turns):
        turn, rest = turns[at], (at + 1,)
        yield from all_repairs(turns, *rest, roles, cost + 2, audit + "D", 0, limit)
        if turn != "-":
            stays = cost + 5 * turn.isupper()
            yield from all_repairs(turns, *rest, roles + turn.lower(), stays, audit + "K", 0, limit)
            for role in "ua":
                yield from all_repairs(turns, *rest, roles + role, stays + 1, audit + "R", 0, limit)


def test_cheapest_repair_equals_full_search():
    rng = random.Random(7)
    for _ in range(250):
        turns = "".join(rng.choices("suaxUA-SX", k=rng.randint(0, 5)))
        assert cheapest_repair(turns) == min(all_repairs(turns, limit=2 * len(turns))), turns


def test_long_conversations_are_repaired_whole():
    part = "ua" * 700 + "u-aax"
    cost, audit = cheapest_repair("s" + part * 3)
    assert len(audit.replace("I", "")) == 1 + 3 * len(part) and cost == sum(
        {"K": 0, "R": 1, "D": 2, "I": 5}[edit] for edit in audit)


# Made-up chat turns: (conversation, number, role, text).
TURNS = [
    (1, 0, "user", "Hello there."), (1, 1, "assistant", "Hi!"),
    (2, 5, "assistant", "An answer first."), (2, 9, "user", "Cut of"), (2, None, "system", "Be kind."),
    (3, 1, "user", "Same."), (3, 1, "user", "Same."), (3, 2, "assistant", "\t \n"), (3, 2**62, "tool", "Data."),
    (3, -2**63, "user", "So?"), (4, 1, None, None), (None, None, "user", "Who?"), (None, 3, "assistant", "Nobody."),
]


def test_reports_and_messages(spark):
    table = spark.createDataFrame([(*turn, 7) for turn in TURNS],
                                  "conv_id bigint, turn bigint, role string, text string, messages int").repartition(3)
    found = {r.conv_id: r for r in repair_conversations(table).collect()}
    counts = {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in found.items()}
    assert counts == {
        1: (0, 0, 0, 0, 0, 0, "KK"), 2: (3, 0, 0, 1, 1, 3, "RKD"),
        3: (2**63 - 1, 1, 1, 0, 3, 7, "DKDDR"), 4: (0, 1, 0, 0, 0, 2, "D"), None: (0, 0, 0, 0, 0, 0, "KK")}
    assert [tuple(m) for m in found[3].messages] == [("user", "Same."), ("assistant", "Data.")]
    assert [tuple(m) for m in found[2].messages] == [("user", "Be kind."), ("assistant", "An answer first.")]
    assert found[4].messages == [] and [m.text for m in found[None].messages] == ["Who?", "Nobody."]
    assert repair_conversations(table.limit(0)).count() == 0
