"""Conversation repair against a search through all edits."""

import hashlib
import heapq
import random
import re

from carelens.llm import repair

SOUND = re.compile("(s?(ua)+)?")
ROLES = {"u": "user", "a": "assistant", "s": "system"}


def cheapest(turns):
    """Cost, initials and result of the cheapest edits, alphabetically first, by a search over all edits."""
    queue, seen = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, i, roles, lines = heapq.heappop(queue)
        if i == len(turns) and SOUND.fullmatch(roles):
            return cost, audit, "\n".join(lines)
        state = (i, roles[-1:], len(roles) == 1)
        if state in seen or not re.fullmatch("s?(ua)*u?", roles):
            continue
        seen.add(state)
        for r in "ua":
            heapq.heappush(queue, (cost + 3, audit + "I", i, roles + r, (*lines, f"{ROLES[r]}:")))
        if i < len(turns):
            role, text, fault = turns[i]
            heapq.heappush(queue, (cost + 4, audit + "D", i + 1, roles, lines))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                heapq.heappush(queue, (cost + more, audit + "K", i + 1, roles + (role or "?")[0], (*lines, f"{role}:{text}")))
                for r in "ua":
                    heapq.heappush(queue, (cost + 3 + more, audit + "R", i + 1, roles + r, (*lines, f"{ROLES[r]}:{text}")))


def report(rows):
    """The expected report of one conversation's (turn, role, text) rows."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, *((r[0],) if r[0] is not None else ()), r[1], r[2]))
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    seen, turns = set(), []
    for _, role, text in rows:
        end = text.strip(" \t\n\x0b\x0c\r")[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
        seen.add((role, text))
        turns.append((role, text, fault))
    initials = [(r or " ")[0] for r, _, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit, repaired = cheapest(turns)
    counts = [sum(f == name for _, _, f in turns) for name in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, audit, hashlib.sha256(repaired.encode()).hexdigest()


def _conversations(rng):
    """Made-up turns with all kinds of faults."""
    rows = []
    for conv in range(150):
        for turn in range(rng.randrange(1, 9)):
            role = rng.choice(("user", "assistant", "user", "assistant", "system", None, "tool"))
            text = rng.choice(("Yes.", "No", "So?", "é! ", "\n\t", None, f"Line {rng.randrange(99)}.", "cut\x0b", "Why: 'a\nb'!"))
            rows += [(conv, rng.choice((turn, turn, turn + 3, None)), role, text)] * rng.choice((1, 1, 1, 2))
    rows += [(500, turn, ("user", "assistant")[(turn + (turn > 300)) % 2], f"Turn {turn}" + "." * (turn % 7 > 0)) for turn in range(700)]
    rows += [(501, 5, "user", "Same.")] * 300
    return rows


SCHEMA = "conv_id long, turn int, role string, text string"


def test_repairs_match_search(spark, monkeypatch):
    monkeypatch.setattr(repair, "CHUNK_BITS", 3)  # so that conversations lie in many chunks
    rows = _conversations(random.Random(3))
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c,) for c in {r[0] for r in rows} | {900}], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair.repair_reports(turns, ids).collect()}
    expected = {900: (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())}
    for conv in {r[0] for r in rows}:
        expected[conv] = report([r[1:] for r in rows if r[0] == conv])
    assert got == expected


def test_guessed_costs_are_revised():
    rng = random.Random(8)
    for _ in range(300):
        codes = "".join(rng.choice("suaoxSUAO") for _ in range(rng.randrange(12)))
        guess, after = ((0, *(rng.randrange(-6, 7) for _ in range(3))) for _ in "ab")
        before = repair.chunk_costs(codes, guess)
        assert repair.revised_costs(codes, guess, after, before) == repair.chunk_costs(codes, after)


def test_repaired_turns_and_other_columns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi!", 7), (1, 1, "user", "There?", 8)], SCHEMA + ", place int")
    rows = repair.repair_conversations(turns).orderBy("conv_id", "chunk", "step").select("edit", "role", "text").collect()
    assert [tuple(r) for r in rows] == [("K", "user", "Hi!"), ("R", "assistant", "There?")]


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair.repair_conversations(empty).collect() == []
    assert repair.repair_reports(empty, empty.select("conv_id")).collect() == []
