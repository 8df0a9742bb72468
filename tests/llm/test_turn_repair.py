"""Repair of conversations against a search over whole conversations. All turns are made up for the test."""

import hashlib
import heapq
import random
import re

import pytest

from tillroll.llm import turn_repair

TURNS = "conv_id long, turn long, role string, text string, id string, piece string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def expected_report(rows):
    """Faults and the cheapest repair of one conversation's ``(turn, role, text)`` rows."""
    rows = sorted(((t, r or " ", " " if x is None else x) for t, r, x in rows), key=lambda y: (y[0] is not None, y[0] or 0, *y[1:]))
    seen, faults = set(), []
    for _, role, text in rows:
        letters = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("b" if not letters else "d" if (role, text) in seen else "t" if letters[-1] not in ".!?" else "")
        seen.add((role, text))
    initials = [role[0] for _, role, _ in rows]
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, out = heapq.heappop(queue)
        if i == len(rows) and last in ("", "a"):
            break
        if (i, last) in done:
            continue
        done.add((i, last))
        new = FOLLOWS[last].replace("s", "")
        for role in new:
            heapq.heappush(queue, (cost + 3, audit + "I", i, role, (*out, (NAMES[role], ""))))
        if i < len(rows):
            heapq.heappush(queue, (cost + 4, audit + "D", i + 1, last, out))
            if faults[i] not in ("b", "d"):
                stays = cost + 3 * (faults[i] == "t")
                if initials[i] in FOLLOWS[last]:
                    heapq.heappush(queue, (stays, audit + "K", i + 1, initials[i], (*out, rows[i][1:])))
                for role in new:
                    heapq.heappush(queue, (stays + 3, audit + "R", i + 1, role, (*out, (NAMES[role], rows[i][2]))))
    numbers = {t for t, _, _ in rows} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    digest = hashlib.sha256("\n".join(f"{r}:{x}" for r, x in out).encode()).hexdigest()
    return (gaps, *map(faults.count, "bdt"), illegal, cost, audit, digest), list(out)


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(5)
    texts = ["Yes.", "No!", "Why?", "and then", "", " \t", None, "Line\nbreak.", "é?"] + [f"Text {i}." for i in range(200)]
    found = {}
    for key in range(80):
        length = 300 if key == 7 else rng.randint(1, 9)
        turns = [(t, "assistant" if t % 2 else "user", rng.choice(texts)) for t in range(length)]
        for _ in range(length // 3):
            at = rng.randrange(length)
            change = rng.choice(["role", "number", "copy"])
            if change == "role":
                turns[at] = (turns[at][0], rng.choice(["system", "tool", None, "user", ""]), turns[at][2])
            elif change == "number":
                turns[at] = (rng.choice([None, 500, -3]), *turns[at][1:])
            else:
                turns.append(turns[at])
        found[key] = turns
    return found


@pytest.fixture(scope="module")
def turns(spark, conversations):
    rows = [(key, *turn, "clash", "clash") for key, own in conversations.items() for turn in own]
    return spark.createDataFrame([*rows, (None, 0, "user", "No key.", "", "")], TURNS)


def test_report_matches_a_search_over_whole_conversations(spark, turns, conversations):
    keys = spark.createDataFrame([(k,) for k in [*conversations, 7, 999, None]], "conv_id long")
    report = {r[0]: tuple(r[1:]) for r in turn_repair.repair_report(turns, keys).collect()}
    assert report.pop(999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert report == {key: expected_report(own)[0] for key, own in conversations.items()}


def test_repaired_turns(turns, conversations):
    found = {}
    for row in turn_repair.repair_turns(turns).orderBy("conv_id", "place").collect():
        found.setdefault(row.conv_id, []).append((row.place, row.role, row.text))
    expected = {key: [(i, *t) for i, t in enumerate(expected_report(own)[1], 1)] for key, own in conversations.items()}
    assert found == {key: own for key, own in expected.items() if own}


def test_cheapest_edits_come_first_in_letter_order():
    # A lone answer gets a question.
    assert turn_repair.join_pieces([turn_repair._options("a")]) == (3, "IK", "ua")
    # Of two questions, giving one to the assistant is cheapest.
    assert turn_repair.join_pieces([turn_repair._options("uu")]) == (3, "KR", "ua")
    assert turn_repair.join_pieces([turn_repair._options("x")]) == (4, "D", "-")


def test_no_turns(spark, turns):
    keys = spark.createDataFrame([(1,)], "conv_id long")
    assert turn_repair.repair_turns(turns.limit(0)).count() == 0
    assert turn_repair.repair_report(turns.limit(0), keys).count() == 1
