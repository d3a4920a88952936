"""Conversation repair against a search through all edits."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from tillstar.llm.conversations import repair_conversations, summarize_repairs

SOUND = re.compile("(s?(ua)+)?")
ROLES = {"u": "user", "a": "assistant"}
# Extra columns carry names that the operator uses for its own results.
SCHEMA = "fault string, conv_id long, turn int, role string, text string, edit int"


def faults_of(rows: list[tuple]) -> list[str | None]:
    found, seen = [], set()
    for _, role, text in rows:
        last = re.sub(r"[\x20\x09-\x0D]+$", "", text)[-1:]
        found.append("blank" if not last else "duplicate" if (role, text) in seen
                     else None if last in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(rows: list[tuple], faults: list) -> tuple:
    """Least (cost, audit, repaired) over every mix of edits, by plain enumeration."""
    inserts = [(5 * n, "I" * n, [(role, "") for role in chosen]) for n in (0, 1, 2)
               for chosen in itertools.product(ROLES.values(), repeat=n)]

    def edits(row: tuple, fault: str | None) -> list[tuple]:
        _, role, text = row
        extra = 5 if fault == "truncated" else 0
        free = [] if fault in ("blank", "duplicate") else [
            (extra, "K", [(role, text)]), *((extra + 1, "R", [(new, text)]) for new in ROLES.values())]
        return [(2, "D", []), *free]

    places = [inserts]
    for row, fault in zip(rows, faults):
        places += [edits(row, fault), inserts]
    best = None
    for choice in itertools.product(*places):
        cost, audit = sum(c[0] for c in choice), "".join(c[1] for c in choice)
        if best is None or (cost, audit) < best[:2]:
            repaired = [turn for c in choice for turn in c[2]]
            if SOUND.fullmatch("".join(role[:1] for role, _ in repaired)):
                best = cost, audit, repaired
    return best


def by_states(rows: list[tuple], faults: list) -> tuple[int, str]:
    """Least (cost, audit) of a long conversation, from whole edit strings by what may follow."""
    after = {"start": {"s": "system", "u": "asked"}, "system": {"u": "asked"}, "asked": {"a": "answered"},
             "answered": {"u": "asked"}}
    best = {"start": (0, "")}

    def insert() -> None:
        for _ in range(3):
            for state, (cost, audit) in list(best.items()):
                for letter in ROLES:
                    if new := after[state].get(letter):
                        best[new] = min(best.get(new, (10 ** 9, "")), (cost + 5, audit + "I"))

    for (_, role, _), fault in zip(rows, faults):
        insert()
        found: dict = {}
        extra = 5 if fault == "truncated" else 0
        for state, (cost, audit) in best.items():
            options = [(state, cost + 2, "D")]
            if fault not in ("blank", "duplicate"):
                options += [(after[state].get(letter), cost + extra + price, edit)
                            for letter, price, edit in ((role[:1], 0, "K"), ("u", 1, "R"), ("a", 1, "R"))]
            for new, price, edit in options:
                if new:
                    found[new] = min(found.get(new, (10 ** 9, "")), (price, audit + edit))
        best = found
    insert()
    return min(best[state] for state in ("start", "answered") if state in best)


def made_up(rng: random.Random, turns: int) -> list[tuple]:
    """Turns made up for the test, with blank, cut, doubled and mislabelled ones."""
    texts = ["Fine.", "Why?", "cut off", " \t", "", "Yes! \n", "é"]
    return [(at, rng.choice(["user", "assistant", "assistant", "user", "system", "tool", " "]),
             rng.choice(texts) if rng.random() < 0.4 else f"Turn {rng.random()}.") for at in range(turns)]


def repair(spark, conversations: dict) -> dict:
    rows = [("x", key, *row, 1) for key, turns in conversations.items() for row in turns]
    random.Random(3).shuffle(rows)
    found = summarize_repairs(repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5))).collect()
    assert len({row.conv_id for row in found}) == len(found)
    return {row.conv_id: row for row in found}


def test_repairs_equal_a_search_through_all_edits(spark):
    rng = random.Random(11)
    conversations = {key: made_up(rng, rng.randint(1, 3)) for key in range(60)}
    found = repair(spark, conversations)
    assert found.keys() == conversations.keys()
    for key, rows in conversations.items():
        faults = faults_of(rows)
        cost, audit, repaired = cheapest(rows, faults)
        text = "\n".join(f"{role}:{text}" for role, text in repaired)
        row = found[key]
        assert (row.cost, row.audit, row.repaired_sha256) == (
            cost, audit, hashlib.sha256(text.encode()).hexdigest()), rows
        assert (row.blank, row.duplicate, row.truncated) == tuple(
            faults.count(name) for name in ("blank", "duplicate", "truncated"))
        pairs = [a[1][:1] + b[1][:1] for a, b in itertools.pairwise(rows)]
        assert row.illegal == sum(pair not in ("su", "ua", "au") for pair in pairs)


def test_long_conversations(spark):
    rng = random.Random(12)
    conversations = {key: made_up(rng, rng.choice([30, 900])) for key in range(20)}
    # A third of all turns in one conversation, most of them copies of one turn.
    conversations[99] = [(at, "user", "Same." if at % 50 else f"{at}?") for at in range(9000)]
    found = repair(spark, conversations)
    for key, rows in conversations.items():
        assert (found[key].cost, found[key].audit) == by_states(rows, faults_of(rows))


def test_nulls_gaps_and_empty_tables(spark):
    rows = [("x", 1, None, "user", "Hi.", 1), ("x", 1, 7, "assistant", "Yes.", 1), ("x", 1, 3, "user", "So?", 1),
            ("x", 1, 3, None, None, 1), ("x", None, None, "user", "Hi.", 1), ("x", None, None, "assistant", "Ho.", 1)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = {row.conv_id: row for row in summarize_repairs(repair_conversations(table)).collect()}
    assert (found[1].gaps, found[1].blank) == (3, 1)
    assert (found[None].gaps, found[None].audit) == (0, "RR")
    kept = [(r.role, r.text) for r in repair_conversations(table.where("conv_id = 1")).collect() if r.edit != "D"]
    assert "".join(role[0] for role, _ in kept) == "ua"
    assert summarize_repairs(repair_conversations(table.limit(0))).collect() == []
