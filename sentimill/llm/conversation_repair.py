"""Cheapest repairs that turn damaged conversations into regular ones.

A regular conversation is empty, or pairs of a user's and an assistant's turn,
after at most one system turn.  Turns are read by a generalised LR parser for
that grammar which may also delete a turn, give it another role or insert an
empty one, each at a price.  Its stacks share their lower parts; where two have
the same top, only the one with the smaller (cost, audit) goes on, since what
may follow depends on the top alone.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rules: conversation -> nothing | pairs | "s" pairs;  pairs -> "u" "a" | pairs "u" "a".
# States: 0 start, 2 after "s", 3 and 7 after "u", 4 and 5 after pairs, 6 and 8 after "a".
SHIFT = {0: {"s": 2, "u": 3}, 2: {"u": 3}, 3: {"a": 6}, 4: {"u": 7}, 5: {"u": 7}, 7: {"a": 8}}
REDUCE = {6: 2, 8: 3}  # symbols on the right-hand side of the rule that is complete
GOTO = {0: 4, 2: 5}  # where "pairs" leads
ACCEPT = (0, 4, 5)

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}
BLANKS = " \t\n\x0b\x0c\r"
SETTLE_TURNS = 1000
ROWS = 1000


def push(stack: tuple, symbol: str) -> tuple | None:
    """The stack (top state, stack below) after reading a symbol; None if it cannot follow."""
    state = SHIFT.get(stack[0], {}).get(symbol)
    if state is None:
        return None
    stack = (state, stack)
    while stack[0] in REDUCE:
        for _ in range(REDUCE[stack[0]]):
            stack = stack[1]
        stack = (GOTO[stack[0]], stack)
    return stack


def offer(tops: dict[int, tuple], cost: int, audit: str, stack: tuple | None) -> bool:
    """Let a stack go on if no cheaper one has the same top."""
    if stack is None or stack[0] in tops and tops[stack[0]][:2] <= (cost, audit):
        return False
    tops[stack[0]] = cost, audit, stack
    return True


def with_insertions(tops: dict[int, tuple]) -> dict[int, tuple]:
    """Add what inserted turns lead to."""
    waiting = list(tops.values())
    while waiting:
        cost, audit, stack = waiting.pop()
        for symbol in ROLES:
            after = push(stack, symbol)
            if offer(tops, cost + INSERT_COST, audit + INSERT, after):
                waiting.append(tops[after[0]])
    return tops


def cheapest_repair(turns: str) -> tuple[int, str]:
    """The least cost, and the edits' initials in order (of equally cheap ones the first in ASCII order).

    ``turns`` has a letter per turn: the initial of its role, upper case if
    its text is truncated, or ``-`` if it must go.
    """
    if len(turns) <= 64:
        return _short_repair(turns)
    return _repair(turns)


def _repair(turns: str) -> tuple[int, str]:
    tops, settled = {0: (0, "", (0, None))}, []
    for number, turn in enumerate(turns, 1):
        before, tops = with_insertions(tops), {}
        for cost, audit, stack in before.values():
            offer(tops, cost + DELETE_COST, audit + DELETE, stack)
            if turn != "-":
                stays = cost + TRUNCATED_COST * turn.isupper()
                offer(tops, stays, audit + KEEP, push(stack, turn.lower()))
                for symbol in ROLES:
                    offer(tops, stays + REROLE_COST, audit + REROLE, push(stack, symbol))
        if number % SETTLE_TURNS == 0:  # what all audits share need not be copied any more
            shared = os.path.commonprefix([audit for _, audit, _ in tops.values()])
            settled.append(shared)
            tops = {top: (cost, audit[len(shared):], stack) for top, (cost, audit, stack) in tops.items()}
    tops = with_insertions(tops)
    cost, audit = min(tops[top][:2] for top in ACCEPT if top in tops)
    return cost, "".join(settled) + audit


_short_repair = functools.lru_cache(maxsize=1 << 17)(_repair)  # most conversations are alike in this


def repaired(turns: list[dict]) -> dict:
    """The report and the messages of one conversation, given its turns in order."""
    seen, letters, after = set(), [], ""
    blank = duplicate = truncated = illegal = 0
    for number, turn in enumerate(turns):
        role, text = turn["role"], turn["text"].strip(BLANKS)
        key = role, turn["text"]
        initial = role[:1]
        if not text:
            blank += 1
            letters.append("-")
        elif key in seen:
            duplicate += 1
            letters.append("-")
        else:
            cut = text[-1] not in ".!?"
            truncated += cut
            letter = initial if initial in ("s", "u", "a") else "x"
            letters.append(letter.upper() if cut else letter)
        seen.add(key)
        illegal += number > 0 and after + initial not in ("su", "ua", "au")
        after = initial
    cost, audit = cheapest_repair("".join(letters))
    messages, left = [], iter(turns)
    for edit in audit:
        turn = {"role": "", "text": ""} if edit == INSERT else next(left)
        if edit == DELETE:
            continue
        role = turn["role"]
        if edit != KEEP:
            role = ROLES["a" if messages and messages[-1]["role"][:1] == "u" else "u"]
        messages.append({"role": role, "text": turn["text"]})
    numbers = {turn["turn"] for turn in turns} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return {"gaps": min(gaps, 2**63 - 1), "blank": blank, "duplicate": duplicate, "truncated": truncated,
            "illegal": illegal, "cost": cost, "audit": audit, "messages": messages}


REPORT = [("gaps", "bigint", pa.int64()), ("blank", "bigint", pa.int64()), ("duplicate", "bigint", pa.int64()),
          ("truncated", "bigint", pa.int64()), ("illegal", "bigint", pa.int64()), ("cost", "bigint", pa.int64()),
          ("audit", "string", pa.string()),
          ("messages", "array<struct<role:string,text:string>>",
           pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and its repaired ``messages``.

    Turns are taken by number, null first; equal numbers by role and text, so
    that copies are neighbours.  A turn counts as ``blank`` without any visible
    character, else as ``duplicate`` if an earlier turn has its role and text,
    else as ``truncated`` if it does not end with ``.``, ``!`` or ``?``.
    ``gaps`` is how many numbers are missing, ``illegal`` how many neighbours
    have roles that may not follow one another.  Blank and duplicate turns are
    always deleted.  A null role or text counts as one space.  Turns with a null
    ``conv_col`` are one conversation.  Other columns are not used, and an empty
    table gives no rows.  A conversation is one row of the result, so it has to
    fit into one.
    """
    blank = F.lit(" ")
    grouped = turns.select(
        F.col(conv_col).alias("conversation"),
        F.struct(F.col(turn_col).cast("bigint").alias("turn"), F.coalesce(role_col, blank).alias("role"),
                 F.coalesce(text_col, blank).alias("text")).alias("turn")) \
        .groupBy("conversation").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS):
                part = batch.slice(i, ROWS)
                rows = [repaired(turns) for turns in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array([row[name] for row in rows], kind) for name, _, kind in REPORT)],
                    names=[conv_col, *(name for name, _, _ in REPORT)])

    kind = turns.schema[conv_col].dataType.simpleString()
    return grouped.mapInArrow(repairs, ", ".join([f"`{conv_col}` {kind}", *(f"{n} {t}" for n, t, _ in REPORT)]))
