"""Repair of the turn structure of conversations.

A sound conversation has at most one system turn, at its start, and then pairs of a user and an assistant
turn; no turn is blank or repeats an earlier one. The cheapest edits that get there are a shortest path over a
lattice: one node for each place between two turns and each last role so far, one arc for each edit.

The path is found by auction. Every node has a price, at most the cost of an arc plus the price behind it. A
path grows from the start along the arcs where both are equal; where there is none, its last node's price rises
to the least offer and the path steps back. When it arrives, the arcs at equality hold all cheapest paths, and
the first one in the order of the edits' letters is read off.

Long conversations are cut into pieces of 64 turns. Each piece is solved for every role before and after it, on
any executor, and the pieces of a conversation are joined by their costs.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.staging import Staging

PIECE = 64
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
SPACE = " \t\n\x0b\x0c\r"
#: Stands before all pieces: turns without a number come first.
UNNUMBERED = -(2 ** 58)

#: What may follow: nothing yet (0), a system turn (1), a user turn (2), an assistant turn (3).
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
ENDS = (0, 3)


def _edits(turns: str) -> list[list[tuple[str, int, int, str]]]:
    """The arcs of each node: letter of the edit, cost, next node, and role of the turn it leaves.

    A turn is the first letter of its role, in upper case if its text is cut off; ``?`` and ``!`` stand for
    other roles, ``x`` for a turn that has to go.
    """
    arcs = []
    for i in range(len(turns) + 1):
        turn = turns[i] if i < len(turns) else ""
        role, extra = ("?", TRUNCATED) if turn == "!" else (turn.lower(), TRUNCATED * turn.isupper())
        for state, follows in enumerate(FOLLOWS):
            own = [("I", INSERT, 4 * i + after, to) for to, after in follows.items() if to != "s"]
            if turn:
                own.append(("D", DELETE, 4 * (i + 1) + state, "-"))
            if turn and turn != "x":
                own += [("R", REROLE + extra, 4 * (i + 1) + after, to) for to, after in follows.items() if to != "s" and to != role]
                if role in follows:
                    own.append(("K", extra, 4 * (i + 1) + follows[role], role))
            arcs.append(own)
    return arcs


def _least_prices(turns: str) -> list[int]:
    """What the turns from each node on cost in any case: the prices an auction starts from."""
    prices, ahead = [0] * 4, 0
    for turn in reversed(turns):
        ahead += DELETE if turn == "x" else TRUNCATED if turn == "!" or turn.isupper() else 0
        prices += [ahead] * 4
    return prices[::-1]


def cheapest_edits(turns: str, before: int, after: int) -> tuple[int, str, str]:
    """The cheapest edits from one role to another: their cost, their letters and the roles they leave
    (``-`` where a turn goes). Of equally cheap ones, those whose letters come first."""
    arcs, prices = _edits(turns), _least_prices(turns)
    start, goal = before, 4 * len(turns) + after
    path = [start]
    while path[-1] != goal:
        node = path[-1]
        offer, ahead = min((cost + prices[to], to) for _, cost, to, _ in arcs[node])
        if prices[node] < offer:
            prices[node] = offer
            if len(path) > 1:
                path.pop()
        else:
            path.append(ahead)
    # Every arc of a cheapest path is tight, but not every tight arc leads to the goal.
    into: dict[int, list[int]] = {}
    for node, own in enumerate(arcs):
        for _, cost, to, _ in own:
            if prices[node] == cost + prices[to]:
                into.setdefault(to, []).append(node)
    leads, todo = {goal}, [goal]
    while todo:
        new = [node for node in into.get(todo.pop(), ()) if node not in leads]
        leads.update(new)
        todo += new
    node, letters, roles = start, "", ""
    while node != goal:
        letter, _, to, role = min(a for a in arcs[node] if a[2] in leads and prices[node] == a[1] + prices[a[2]])
        node, letters, roles = to, letters + letter, roles + role
    return prices[start] - prices[goal], letters, roles


@lru_cache(maxsize=20_000)
def _options(turns: str) -> list[dict]:
    """The cheapest edits of a piece for each role before and after it."""
    found = []
    for before in range(4):
        for after in range(4):
            # Only deletions lead back to the start, and only the start or a system turn to a system turn.
            if after == 0 and before or after == 1 and before > 1 or (before, after) == (0, 1) and not set("sS") & set(turns):
                continue
            cost, edits, roles = cheapest_edits(turns, before, after)
            found.append({"before": before, "after": after, "cost": cost, "edits": edits, "roles": roles})
    return found


def _solve(batches):
    """For each piece: its turns and faults, and its options."""
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            turns = list(row["turns"])
            for place in row["seen"] or ():
                turns[place] = "d" if turns[place] != "x" else "x"
            turns = "".join(turns)
            cut = sum(turn == "!" or turn.isupper() for turn in turns)
            out.append({
                "id": row["id"], "piece": row["piece"], "initials": row["initials"], "blank": turns.count("x"),
                "duplicate": turns.count("d"), "truncated": cut, "options": _options(turns.replace("d", "x")),
            })
        yield pa.RecordBatch.from_pylist(out, _PIECES)


_OPTION = pa.struct([("before", pa.int8()), ("after", pa.int8()), ("cost", pa.int64()), ("edits", pa.string()), ("roles", pa.string())])
_PIECES = pa.schema([
    ("id", pa.int64()), ("piece", pa.int64()), ("initials", pa.string()), ("blank", pa.int64()), ("duplicate", pa.int64()),
    ("truncated", pa.int64()), ("options", pa.list_(_OPTION)),
])
_PIECES_SQL = (
    "id long, piece long, initials string, blank long, duplicate long, truncated long, "
    "options array<struct<before: tinyint, after: tinyint, cost: bigint, edits: string, roles: string>>"
)


def join_pieces(pieces: list[list[dict]]) -> tuple[int, str, str]:
    """The cheapest edits of a whole conversation from the options of its pieces."""
    best, edits, roles = {0: (0, "", "")}, [], []
    for options in pieces:
        reached: dict[int, tuple[int, str, str]] = {}
        for option in options:
            if option["before"] in best:
                cost, done, left = best[option["before"]]
                new = (cost + option["cost"], done + option["edits"], left + option["roles"])
                reached[option["after"]] = min(new, reached.get(option["after"], new))
        # What all candidates have in common is settled.
        settled = len(commonprefix([done for _, done, _ in reached.values()]))
        some = next(iter(reached.values()))
        edits.append(some[1][:settled])
        roles.append(some[2][:settled])
        best = {state: (cost, done[settled:], left[settled:]) for state, (cost, done, left) in reached.items()}
    cost, done, left = min(best[state] for state in ENDS if state in best)
    return cost, "".join(edits) + done, "".join(roles) + left


def _conversations(batches):
    """For each conversation: its cost, its edits, and its share of them for each piece."""
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            cost, edits, roles = join_pieces([p["options"] for p in row["pieces"]])
            initials = "".join(p["initials"] for p in row["pieces"])
            illegal = max(0, len(initials) - 1) - sum(map(initials.count, ("su", "ua", "au")))
            shares, start, left = [], 0, 0
            for number, piece in enumerate(row["pieces"], 1):
                end, places = start, []
                while end < len(edits) and (number == len(row["pieces"]) or len(places) - places.count(None) < len(piece["initials"])):
                    places.append(None if edits[end] == "I" else end - start - places.count(None) + 1)
                    end += 1
                shares.append({"piece": piece["piece"], "edits": edits[start:end], "roles": roles[start:end], "places": places, "before": left})
                left += end - start - roles.count("-", start, end)
                start = end
            faults = {name: row[name] for name in ("blank", "duplicate", "truncated")}
            out.append({"id": row["id"], **faults, "illegal": illegal, "cost": cost, "audit": edits, "shares": shares})
        yield pa.RecordBatch.from_pylist(out, _CONVERSATIONS)


_SHARE = pa.struct([
    ("piece", pa.int64()), ("edits", pa.string()), ("roles", pa.string()), ("places", pa.list_(pa.int32())), ("before", pa.int64()),
])
_CONVERSATIONS = pa.schema([
    *[(name, pa.int64()) for name in ("id", "blank", "duplicate", "truncated", "illegal", "cost")],
    ("audit", pa.string()), ("shares", pa.list_(_SHARE)),
])
_CONVERSATIONS_SQL = (
    "id long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "shares array<struct<piece: bigint, edits: string, roles: string, places: array<int>, before: bigint>>"
)


def _pieces(rows: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """The turns of each piece, in order. A null role or text is read as one space."""
    read = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" "))
    turns = rows.select(F.col(key).cast("long").alias("id"), F.col(turn).cast("long").alias("turn"), read(role).alias("role"), read(text).alias("text"))
    return (
        turns.where("id is not null")
        .withColumn("piece", F.coalesce(F.floor(F.col("turn") / PIECE), F.lit(UNNUMBERED)))
        .groupBy("id", "piece").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    )


def _seen_before(pieces: DataFrame) -> DataFrame:
    """The places in each piece whose role and text an earlier turn of the conversation has."""
    content = F.transform("turns", lambda t: F.sha2(F.concat_ws("\n", t["role"], t["text"]), 256))
    places = pieces.select("id", "piece", F.posexplode(content).alias("place", "content")).withColumn("at", F.struct("piece", "place"))
    first = places.groupBy("id", "content").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1")
    return places.join(first, ["id", "content"]).where("at <> first").groupBy("id", "piece").agg(F.collect_list("place").alias("seen"))


def _letter(turn):
    """A turn as one letter, see ``_edits``."""
    end = F.right(F.rtrim(turn["text"], F.lit(SPACE)), F.lit(1))
    initial = F.left(turn["role"], F.lit(1))
    known, cut = initial.isin("s", "u", "a"), ~end.isin(".", "!", "?")
    return (
        F.when(end == "", "x").when(known & cut, F.upper(initial)).when(known, initial).when(cut, "!").otherwise("?")
    )


def _repair(rows: DataFrame, key: str, turn: str, role: str, text: str) -> tuple[DataFrame, DataFrame]:
    """The faults and edits of each conversation, and the repaired turns of each piece."""
    staging = Staging(rows.sparkSession, "turns")
    pieces = staging.put(_pieces(rows, key, turn, role, text), "pieces")
    initial = lambda t: F.when(t["role"] == "", " ").otherwise(F.left(t["role"], F.lit(1)))
    letters = pieces.select(
        "id", "piece", F.array_join(F.transform("turns", initial), "").alias("initials"),
        F.array_join(F.transform("turns", _letter), "").alias("turns"),
    )
    solved = letters.join(_seen_before(pieces), ["id", "piece"], "left").mapInArrow(_solve, _PIECES_SQL)
    counts = [F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated")]
    whole = solved.groupBy("id").agg(*counts, F.collect_list(F.struct("piece", "initials", "options")).alias("pieces"))
    in_order = whole.withColumn("pieces", F.array_sort("pieces", lambda a, b: F.when(a["piece"] < b["piece"], -1).otherwise(1)))
    conversations = staging.put(in_order.mapInArrow(_conversations, _CONVERSATIONS_SQL), "conversations")

    shares = conversations.select("id", F.explode("shares").alias("share")).select("id", "share.*")
    edits = F.arrays_zip(F.split("edits", "").alias("edit"), F.split("roles", "").alias("role"), F.col("places").alias("place"))
    own = lambda e: F.get("turns", e["place"] - 1)
    repaired = F.transform(F.filter(edits, lambda e: (e["role"] != "-") & (e["role"] != "")), lambda e: F.struct(
        F.when(e["edit"] == "K", own(e)["role"]).when(e["role"] == "u", "user").otherwise("assistant").alias("role"),
        F.coalesce(own(e)["text"], F.lit("")).alias("text"), e["edit"].alias("edit"),
    ))
    return conversations, pieces.join(shares, ["id", "piece"]).select("id", "piece", "before", repaired.alias("turns"), F.col("turns.turn").alias("numbers"))


def repair_turns(rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Conversations with the cheapest sound turn structure: ``key``, ``place`` (from 1), ``role``, ``text``
    and ``edit`` (K kept, R given another role, I inserted, without text).

    Keeping a turn is free, another role costs 3, a deletion 4 and an inserted turn 3; a turn that stays though
    its text is cut off (no ``.``, ``!`` or ``?`` at its end) costs 3. Blank turns and those whose role and text
    came before have to go. Of equally cheap repairs the one whose edits come first as text is taken.

    Turns go by number, those without one first; turns of one number go by role and text. A null role or text
    is read as one space, and rows without a key are left out.
    """
    _, pieces = _repair(rows, key, turn, role, text)
    turns = pieces.select("id", "before", F.posexplode("turns").alias("at", "turn"))
    return turns.select(F.col("id").alias(key), (F.col("before") + F.col("at") + 1).alias("place"), "turn.role", "turn.text", "turn.edit")


def _digests(batches):
    """A running hash of each conversation; its pieces follow each other in order."""
    current, digest, lines = None, hashlib.sha256(), 0

    def done():
        return pa.RecordBatch.from_pydict({"id": pa.array([current], pa.int64()), "digest": [digest.hexdigest()]})

    for batch in batches:
        for key, text in zip(batch["id"].to_pylist(), batch["lines"].to_pylist()):
            if key != current:
                if current is not None:
                    yield done()
                current, digest, lines = key, hashlib.sha256(), 0
            if text:
                digest.update(("\n" * (lines > 0) + text).encode())
                lines += 1
    if current is not None:
        yield done()


def repair_report(
    rows: DataFrame, keys: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
) -> DataFrame:
    """What is wrong with each conversation and what its repair costs (see ``repair_turns``), for every key in ``keys``.

    ``gaps`` counts the turn numbers missing between the first and the last one; ``blank``, ``duplicate`` and
    ``truncated`` the turns by their first fault; ``illegal`` the neighbours whose roles may not follow each other.
    ``audit`` holds the edits' letters, deletions (D) included, and ``repaired_sha256`` is the hash of the repaired
    turns, a line ``role:text`` for each. A conversation without turns has zeros and empty texts.
    """
    conversations, pieces = _repair(rows, key, turn, role, text)
    numbers = pieces.select("id", F.array_distinct(F.filter("numbers", lambda n: n.isNotNull())).alias("n"))
    gaps = numbers.groupBy("id").agg(
        F.coalesce(F.max(F.array_max("n")) - F.min(F.array_min("n")) + 1 - F.sum(F.size("n")), F.lit(0)).alias("gaps")
    )
    lines = pieces.select("id", "piece", F.array_join(F.transform("turns", lambda t: F.concat_ws(":", t["role"], t["text"])), "\n").alias("lines"))
    digests = lines.repartition("id").sortWithinPartitions("id", "piece").mapInArrow(_digests, "id long, digest string")
    found = conversations.drop("shares").join(gaps, "id").join(digests, "id")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return keys.select(F.col(key).cast("long").alias("id")).dropna().distinct().join(found, "id", "left").select(
        F.col("id").alias(key), *[count(n) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("digest", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"),
    )
