"""Conversation repair: brute force over all edits, the Spark report against plain Python, and odd rows."""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache
from itertools import groupby

from kestrel.llm import turn_repair
from kestrel.llm.turn_repair import EndingAutomaton

SOUND = re.compile(r"(s?(ua)+)?")


@lru_cache(maxsize=None)
def cheapest(signature: str, done: str = "") -> tuple[int, str]:
    """Brute force: the least (cost, edits) that turn the roles ``done`` and the rest of ``signature`` into a sound row."""
    options = [(0, "")] if not signature and SOUND.fullmatch(done.strip("+")) else []
    possible = re.compile(r"s?(ua)*u?")
    sign, rest = signature[:1], signature[1:]
    steps = [("I", 2, role, signature) for role in "ua"] if done.count("+") < 2 else []
    if sign:
        cut = sign in "SUA_"
        steps.append(("D", 3, "", rest))
        if sign != "d":
            steps += [("R", 2 + cut, role, rest) for role in "ua"] + [("K", 0 + cut, sign.lower(), rest)]
    for edit, cost, role, after in steps:
        roles = done.replace("+", "") + role
        if possible.fullmatch(roles):
            # Only the last role matters for what follows; a plus counts inserted turns in a row.
            short = {"s": "s", "u": "u", "a": "ua"}.get(roles[-1:], "")
            more, edits = cheapest(after, short + ("+" * (done.count("+") + 1) if edit == "I" else ""))
            options.append((cost + more, edit + edits))
    return min(options, default=(10 ** 6, ""))


def test_repairs_equal_brute_force():
    rng = random.Random(3)
    signatures = {"".join(rng.choices("suaduaUA-S_", k=rng.randint(0, 9))) for _ in range(3000)}
    automaton = EndingAutomaton()
    for signature in sorted(signatures, key=lambda s: s[::-1]):
        assert automaton.repair(signature) == cheapest(signature), signature
    endings = {signature[at:] for signature in signatures for at in range(len(signature))}
    assert automaton.built == len(endings)  # each ending once


def report_of(turns: list[tuple]) -> dict:
    """Plain Python: the whole report of each conversation; equal turns must be equal rows."""
    report = {}
    turns = sorted(turns, key=lambda t: (t[0], t[1] is not None, t[1] or 0))
    for conv_id, group in groupby(turns, key=lambda t: t[0]):
        rows, seen, faults, signature = list(group), set(), [], ""
        for _, _, role, text in rows:
            role, text = role or "", text or ""
            solid = text.strip(" \t\n\x0b\x0c\r")
            fault = "blank" if not solid else "duplicate" if (role, text) in seen else "" if solid[-1] in ".!?" else "truncated"
            seen.add((role, text))
            faults.append(fault)
            sign = role[:1] if role[:1] and role[:1] in "sua" else "-"
            signature += "d" if fault in ("blank", "duplicate") else sign.replace("-", "_").upper() if fault else sign
        numbers = {t[1] for t in rows if t[1] is not None}
        initials = [(t[2] or "")[:1] for t in rows]
        cost, audit = cheapest(signature)
        lines, rest, state = [], list(rows), ""
        for edit in audit:
            wanted = "assistant" if state == "u" else "user"
            role, text = (wanted, "") if edit == "I" else rest.pop(0)[2:]
            if edit != "D":
                role = role if edit == "K" else wanted
                state = role[0]
                lines.append(f"{role}:{text or ''}")
        report[conv_id] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                           *(faults.count(name) for name in ("blank", "duplicate", "truncated")),
                           sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
                           cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
    return report


def made_up_turns() -> list[tuple]:
    """Made-up conversations with every fault: nulls, blanks, repeats, cut texts, wrong and unknown roles, gaps."""
    rng, turns = random.Random(8), []
    for conv_id in range(300):
        for turn in range(rng.randint(1, 9)):
            if rng.random() < 0.85:
                role = rng.choice(["user", "assistant", "system", "tool", "", None] if rng.random() < 0.3 else [("user", "assistant")[turn % 2]])
                row = (conv_id, turn, role, rng.choice(["Yes.", "No!", "Why? \n", "cut off", "", " \t", None, f"Text {turn}."]))
                turns += [row] * rng.choice([1, 1, 1, 2])
    return turns + [(1000, None, "assistant", "No number."), (1000, 5, "user", "Later.")] + \
        [(2000, turn, "user", f"Line {turn}.") for turn in range(3000)]


def test_report_equals_plain_python(spark):
    schema = "conv_id long, turn long, role string, text string"
    turns = made_up_turns()
    expected = report_of([t for t in turns if t[0] < 2000])
    frame = spark.createDataFrame(turns, schema).selectExpr("*", "'x' AS audit", "1 AS place").repartition(7)
    ids = spark.createDataFrame([(i,) for i in (*expected, 2000, 5000, 5000)], "conv_id long")
    found = {row["conv_id"]: tuple(row)[1:] for row in turn_repair.repair_report(frame, ids).collect()}
    long = found.pop(2000)
    assert found.pop(5000) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert found == expected
    # 3,000 user turns in a row: an answer is inserted after each, or every other one renamed.
    assert long[4:6] == (2999, 3000) and len(long[6]) == 3000 and set(long[6]) == {"K", "R"}


def test_repaired_turns_are_sound_and_empty_tables_work(spark):
    turns = spark.createDataFrame(made_up_turns(), "conv_id int, turn int, role string, text string")
    rows = turn_repair.repaired_turns(turns, turn_repair.repair_plans(turns)).collect()
    roles: dict = {}
    for row in sorted(rows, key=lambda r: (r["conv_id"], r["place"])):
        roles.setdefault(row["conv_id"], []).append(row["role"][0])
    assert all(SOUND.fullmatch("".join(found)) for found in roles.values()) and {row["edit"] for row in rows} == {"K", "R", "I"}
    assert turn_repair.repair_report(turns.limit(0)).count() == 0
