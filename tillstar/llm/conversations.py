"""Repair of chat transcripts whose turns got lost, blanked, cut, doubled or mislabelled.

A sound conversation alternates between user and assistant, starts with the user,
ends with the assistant and may open with one system turn. As a grammar over the
roles' first letters, with ``C`` for a conversation and ``T`` for its exchanges::

    C -> T | s T | (nothing)        T -> u a | T u a

Turns are read by a generalised LR parser. Besides keeping a turn it may delete it,
give it another role, or insert an empty turn, each at a cost. All parses go on side
by side as stacks that share their lower parts; of those with equal tops only the one
with the least cost lives on, and at equal costs the one whose edits, written as
letters, come first in the alphabet. What is left are at most six stacks, so the
parser's next move depends on little and is remembered.

Turns stream through a task in order. A turn is passed on as soon as all living
parses agree on its edit, so that no conversation is ever held as a whole. The
content of deleted turns is not passed on.

Cases: a NULL role or text counts as one space; a blank turn and one whose role and
text were seen earlier must go; a text that does not end a sentence costs extra
unless it goes; turns are read by number, NULL first, and equal numbers by role and
text; turns with a NULL conversation id are one conversation; an empty table gives
no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.words import map_rows

# Costs of the edits; a cut-off text adds its cost to every edit but deletion.
DELETE, REROLE, INSERT, CUT_OFF = 2, 1, 5, 5
NEW_ROLES = {"u": "user", "a": "assistant"}
FAULTS = ("blank", "duplicate", "truncated")

# The parser's table: the state after a letter, the length of the rule complete in a
# state, the state after an exchange, and the states in which a conversation may end.
_SHIFT = {(0, "s"): 1, (0, "u"): 3, (1, "u"): 3, (2, "u"): 5, (4, "u"): 5, (3, "a"): 6, (5, "a"): 7}
_COMPLETE = {6: 2, 7: 3}
_EXCHANGE = {0: 2, 1: 4}
_FINAL = {0, 2, 4}

#: A stack is (state, stack below), an edit (letter, new role's letter).
_EMPTY = (0, None)
#: Living parses as (cost above the cheapest, stack), in alphabetical order of their edits.
_START = ((0, _EMPTY),)
#: Turns after which it is tried to pass on what is agreed.
_HOLD = 64


def _push(stack: tuple, letter: str) -> tuple | None:
    """The stack after a letter and the reductions it allows, or None."""
    state = _SHIFT.get((stack[0], letter))
    if state is None:
        return None
    stack = (state, stack)
    if state in _COMPLETE:
        for _ in range(_COMPLETE[state]):
            stack = stack[1]
        stack = (_EXCHANGE[stack[0]], stack)
    return stack


def _merge(found: list[tuple]) -> list[tuple]:
    """Of parses (cost, rank, edits, stack) with equal tops, the least."""
    best: dict[int, tuple] = {}
    for parse in found:
        top = parse[3][0]
        if top not in best or parse[:3] < best[top][:3]:
            best[top] = parse
    return list(best.values())


def _with_inserts(parses: tuple) -> list[tuple]:
    """All parses, also after turns put in at this place."""
    found = fresh = [(cost, rank, (), stack) for rank, (cost, stack) in enumerate(parses)]
    while fresh:
        fresh = [(cost + INSERT, rank, (*edits, ("I", letter)), after)
                 for cost, rank, edits, stack in fresh for letter in NEW_ROLES
                 if (after := _push(stack, letter))]
        merged = _merge(found + fresh)
        fresh = [parse for parse in fresh if parse in merged]
        found = merged
    return found


@lru_cache(maxsize=1 << 16)
def read_turn(parses: tuple, letter: str, fault: str | None) -> tuple[int, tuple, tuple]:
    """The parses after one more turn: added cost, parses, and (parse before, edits) of each."""
    found = []
    extra = CUT_OFF if fault == "truncated" else 0
    for cost, rank, edits, stack in _with_inserts(parses):
        found.append((cost + DELETE, rank, (*edits, ("D", "")), stack))
        if fault in ("blank", "duplicate"):
            continue
        if kept := _push(stack, letter):
            found.append((cost + extra, rank, (*edits, ("K", "")), kept))
        found += [(cost + extra + REROLE, rank, (*edits, ("R", new)), after) for new in NEW_ROLES
                  if (after := _push(stack, new))]
    found = sorted(_merge(found), key=lambda parse: parse[1:3])
    least = min(parse[0] for parse in found)
    return (least, tuple((cost - least, stack) for cost, _, _, stack in found),
            tuple((rank, edits) for _, rank, edits, _ in found))


@lru_cache(maxsize=1 << 16)
def end_turns(parses: tuple) -> tuple[int, tuple]:
    """The parse that ends best, and what it still inserts."""
    return min(parse[:3] for parse in _with_inserts(parses) if parse[3][0] in _FINAL)[1:]


def _agreed(steps: list[tuple], living: int) -> tuple[int, int]:
    """How many turns all parses agree on, and which parse of the last of them."""
    alive = set(range(living))
    for at in range(len(steps) - 1, -1, -1):
        if len(alive) == 1:
            return at + 1, alive.pop()
        alive = {steps[at][1][parse][0] for parse in alive}
    return 0, 0


def repair_rows(rows: Iterator[tuple]) -> Iterable[tuple]:
    """Edits of (conversation, turn, role, text, fault) rows that come in order."""
    def passed_on(steps: list[tuple], parse: int) -> Iterator[tuple]:
        chosen = []
        for _, moves in reversed(steps):
            parse, edits = moves[parse]
            chosen.append(edits)
        for (row, _), edits in zip(steps, reversed(chosen)):
            key, turn, role, text, fault = row
            yield from ((key, edit, None, None, NEW_ROLES[new], "", None) for edit, new in edits[:-1])
            edit, new = edits[-1]
            yield (key, edit, turn, role, None if edit == "D" else NEW_ROLES[new] if new else role,
                   None if edit == "D" else text, fault)

    def finish() -> Iterator[tuple]:
        parse, edits = end_turns(parses)
        yield from passed_on(steps, parse)
        yield from ((current, edit, None, None, NEW_ROLES[new], "", None) for edit, new in edits)

    steps: list[tuple] = []
    parses, current, try_at = _START, None, _HOLD
    first = True
    for row in rows:
        if first or row[0] != current:
            if not first:
                yield from finish()
            steps, parses, current, try_at, first = [], _START, row[0], _HOLD, False
        key, turn, role, text, fault = row
        _, parses, moves = read_turn(parses, role[:1], fault)
        steps.append(((key, turn, role, None if fault in FAULTS[:2] else text, fault), moves))
        if len(steps) >= try_at:
            size, parse = _agreed(steps, len(parses))
            yield from passed_on(steps[:size], parse)
            del steps[:size]
            try_at = 2 * len(steps) + _HOLD
    if not first:
        yield from finish()


def _fault(text: Column, copy: Column) -> Column:
    content = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return (F.when(content == "", "blank").when(copy, "duplicate")
            .when(~F.right(content, F.lit(1)).isin(".", "!", "?"), "truncated"))


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The cheapest repair of every conversation, as one row per edit.

    ``edit`` is K (kept), R (new role), D (deleted) or I (inserted); ``role`` and
    ``text`` are those after the repair, ``given_role`` and ``turn`` those before.
    The rows of a conversation follow each other in one partition, in order.
    """
    kinds = {c: turns.schema[c].dataType.simpleString() for c in (id_col, turn_col)}
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"),
                        F.coalesce(F.col(role_col), F.lit(" ")).alias("role"),
                        F.coalesce(F.col(text_col), F.lit(" ")).alias("text"))
    # Dealt by conversation once; both sorts below stay within the tasks.
    copies = Window.partitionBy("id", "role", F.sha2("text", 256)).orderBy("turn")
    rows = (rows.repartition("id").withColumn("copy", F.row_number().over(copies) > 1)
            .withColumn("fault", _fault(F.col("text"), F.col("copy")))
            .sortWithinPartitions("id", "turn", "role", "text", "copy"))
    return map_rows(rows, ["id", "turn", "role", "text", "fault"],
                    f"`{id_col}` {kinds[id_col]}, edit string, `{turn_col}` {kinds[turn_col]}, "
                    "given_role string, role string, text string, fault string", repair_rows)


def summarize_repairs(repaired: DataFrame) -> DataFrame:
    """Faults, cost, edits and digest of each conversation from its repair.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring given roles that
    cannot follow each other. ``repaired_sha256`` covers the repaired turns as
    ``role:text`` lines. Takes the rows of ``repair_conversations`` as they come.
    """
    costs = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}

    def fold(rows: Iterator[tuple]) -> Iterable[tuple]:
        def result() -> tuple:
            gaps = last - low + 1 - numbers if numbers else 0
            return (current, gaps, *(faults[name] for name in FAULTS), illegal, cost, "".join(audit),
                    digest.hexdigest())

        current, started = None, False
        for key, edit, turn, given, role, text, fault in rows:
            if not started or key != current:
                if started:
                    yield result()
                started, current, before, low, last = True, key, None, None, None
                numbers = illegal = cost = 0
                faults, audit, digest = dict.fromkeys(FAULTS, 0), [], hashlib.sha256()
                joint = ""
            audit.append(edit)
            cost += costs[edit]
            if edit != "I":
                illegal += before is not None and before + given[:1] not in ("su", "ua", "au")
                before = given[:1]
                if turn is not None and turn != last:
                    low, last, numbers = turn if low is None else low, turn, numbers + 1
                if fault:
                    faults[fault] += 1
                    cost += CUT_OFF if fault == "truncated" and edit != "D" else 0
            if edit != "D":
                digest.update(f"{joint}{role}:{text}".encode("utf-8", "surrogatepass"))
                joint = "\n"
        if started:
            yield result()

    kind = repaired.schema[0].dataType.simpleString()
    return map_rows(repaired, repaired.columns,
                    f"`{repaired.columns[0]}` {kind}, gaps long, blank long, duplicate long, truncated long, "
                    "illegal long, cost long, audit string, repaired_sha256 string", fold)
