"""The nearest vectors of many query vectors, by a graph of near neighbours.

The graph is built by NN-descent: neighbours of neighbours are likely neighbours. Each vector starts with the
nearest of those that share a random cell with it. In every round the vectors that list a vector, or are
listed by it, meet; those not compared before are compared, and each keeps the nearest it has seen. Only
vectors that entered a list in the last round bring new meetings, so the work dies down.

A query then walks the graph: it holds the nearest vectors found so far, asks for the neighbours of those it
has not asked for yet, and stops when none of them leads on. Comparisons use half-precision copies of the unit
vectors; the scores of the best are computed again from the given ones, in double precision.

Vectors travel in blocks: those that meet in one block are sent there once, whatever the number of meetings.
"""

from __future__ import annotations

from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.staging import Staging
from tillroll.llm.vectors import sound_vectors

#: Neighbours kept for each vector, and vectors that a query holds while it searches.
NEIGHBOURS, HELD = 20, 250
#: Vectors that are compared with each other at once, and entries of all vectors that meet in one block.
MEETING, BLOCK_ENTRIES = 64, 500_000
#: Blocks at least, so that small tables are spread over several tasks too.
LEAST_BLOCKS = 8
#: The graph is done when no larger share of its links is new.
SETTLED = 0.15
#: A search is done when a round brings no larger share of new vectors.
LAST_STEPS = 0.01
#: Vectors found whose scores are computed from the given vectors.
RESCORED = 64


def _unit_rows(batches):
    """Sound vectors that are not zero, with a half-precision copy of length 1."""
    for batch in batches:
        kept, values, lengths = sound_vectors(batch["vector"])
        starts = np.cumsum(lengths) - lengths
        largest = np.maximum.reduceat(np.abs(values), starts) if len(values) else np.zeros(0)
        scaled = values / np.repeat(np.where(largest > 0, largest, 1), lengths)
        norms = np.sqrt(np.add.reduceat(scaled ** 2, starts)) if len(values) else np.zeros(0)
        codes = (scaled / np.repeat(np.where(norms > 0, norms, 1), lengths)).astype(np.float16)
        good = np.flatnonzero(largest > 0)
        yield pa.RecordBatch.from_pydict({
            **{name: batch[name].take(pa.array(kept[good])) for name in ("id", "vector", "asks")},
            "code": pa.array([codes[starts[i]:starts[i] + lengths[i]].tobytes() for i in good], pa.binary()),
            "width": pa.array(lengths[good], pa.int64()),
        })


def _codes(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float16).reshape(len(column), -1).astype(np.float32)


def _lists(ids: np.ndarray, scores: np.ndarray, owner: np.ndarray, owners: int) -> pa.Array:
    """For each owner the found ids with how far they are; the rows are in order of owners."""
    starts = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=owners)))).astype(np.int32)
    return pa.ListArray.from_arrays(starts, pa.StructArray.from_arrays([pa.array(-scores, pa.float32()), pa.array(ids, pa.int64())], ["far", "id"]))


FOUND = "array<struct<far: float, id: bigint>>"


def _cells(depth: int, width: int, trees: int = 2):
    """The first meetings: by the sides of random planes on which a vector lies, and once by chance."""
    planes = np.random.default_rng(width).standard_normal((width, trees * depth))

    def rows(batches):
        for batch in batches:
            sides = (_codes(batch["code"]) @ planes > 0).reshape(len(batch), trees, depth) if len(batch) else np.zeros((0, trees, depth))
            cells = sides @ (1 << np.arange(depth)) + (np.arange(trees) << depth)
            chance = batch["chance"].to_numpy()[:, None] % (1 << depth) + (trees << depth)
            both = np.concatenate([cells, chance], axis=1).astype(np.int64)
            yield pa.RecordBatch.from_pydict({
                "member": batch["id"].take(pa.array(np.repeat(np.arange(len(batch)), trees + 1))), "centre": both.ravel(),
                "fresh": np.ones(both.size, bool),
            })
    return rows


def _meet(neighbours: int):
    def rows(table: pa.Table) -> pa.Table:
        """Compares the members of each meeting and returns the nearest new ones of each vector."""
        table = table.combine_chunks()
        units, ids, floors = _codes(table["code"]), table["id"].to_numpy(), table["floor"].to_numpy()
        places = table["meetings"].combine_chunks()
        member = np.repeat(np.arange(len(ids)), np.diff(places.offsets.to_numpy()))
        centre, fresh = places.flatten().field("centre").to_numpy(), places.flatten().field("fresh").to_numpy(zero_copy_only=False)
        # Two that list each other meet twice; once is enough. Large meetings are dealt out by chance.
        order = np.lexsort((~fresh, member, centre))
        again = np.concatenate(([False], (np.diff(centre[order]) == 0) & (np.diff(member[order]) == 0)))
        order = order[~again]
        order = order[np.lexsort((np.random.default_rng(len(ids)).random(len(order)), centre[order]))]
        first = np.concatenate(([True], np.diff(centre[order]) != 0))
        rank = np.arange(len(order)) - np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))
        seat = rank % MEETING
        number = np.cumsum(seat == 0) - 1
        seats = np.full((number[-1] + 1, MEETING), -1)
        seats[number, seat] = order
        best, waiting = [np.zeros(0, np.int64)], 0
        for at in range(0, len(seats), 256):
            some = seats[at:at + 256]
            who, new, there = member[some], fresh[some] & (some >= 0), some >= 0
            near = units[who] @ units[who].transpose(0, 2, 1)
            compared = (new[:, :, None] | new[:, None, :]) & there[:, :, None] & there[:, None, :] & ~np.eye(MEETING, dtype=bool)
            group, a, b = np.nonzero((near > floors[who][:, :, None]) & compared)
            best.append(_packed(who[group, a], near[group, a, b], who[group, b], len(ids)))
            waiting += len(group)
            if waiting > 8_000_000:
                best, waiting = [_nearest(np.concatenate(best), len(ids), neighbours)], 0
        owner, score, other = _unpacked(_nearest(np.concatenate(best), len(ids), neighbours), len(ids))
        found = _lists(ids[other], score, owner, len(ids))
        return pa.table({"id": ids, "found": found}).filter(pa.array(np.bincount(owner, minlength=len(ids)) > 0))
    return rows


def _packed(owner: np.ndarray, score: np.ndarray, other: np.ndarray, size: int) -> np.ndarray:
    """One whole number for each pair, so that sorting gives the nearest of each owner first."""
    bits = size.bit_length()
    far = ((1.5 - score.astype(float)) / 3 * (2 ** (63 - 2 * bits) - 1)).astype(np.int64)
    return (owner << (63 - bits)) | (far << bits) | other


def _unpacked(pairs: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    bits = size.bit_length()
    far = (pairs >> bits) & (2 ** (63 - 2 * bits) - 1)
    return pairs >> (63 - bits), 1.5 - 3 * far / (2 ** (63 - 2 * bits) - 1), pairs & (2 ** bits - 1)


def _nearest(pairs: np.ndarray, size: int, most: int) -> np.ndarray:
    """The nearest ``most`` of each owner, each once."""
    pairs = np.unique(pairs)
    owner, places = pairs >> (63 - size.bit_length()), np.arange(len(pairs))
    first = np.concatenate(([True], np.diff(owner) != 0))[:len(pairs)]
    return pairs[places - np.maximum.accumulate(np.where(first, places, 0)) < most]


def _round(nodes: DataFrame, members: DataFrame, blocks: int, neighbours: int) -> DataFrame:
    """One round of meetings: ``nodes`` with the lists that come out of it."""
    # A vector that very many list holds several meetings, in different blocks.
    crowds = members.groupBy("centre").count().where(F.col("count") > 16 * MEETING)
    parts = F.coalesce(F.pmod(F.xxhash64("member"), F.ceil(F.col("count") / (16 * MEETING))), F.lit(0))
    dealt = members.join(crowds, "centre", "left").withColumn("centre", F.xxhash64("centre", parts))
    sent = dealt.groupBy(F.col("member").alias("id"), F.pmod("centre", F.lit(blocks)).cast("int").alias("block")).agg(
        F.collect_list(F.struct("centre", "fresh")).alias("meetings")
    )
    full = F.size("near") >= neighbours
    floor = F.when(full, -F.element_at("near", -1)["far"]).otherwise(F.lit(-2.0)).cast("float").alias("floor")
    met = sent.join(nodes.select("id", "code", floor), "id").groupBy("block").applyInArrow(_meet(neighbours), f"id long, found {FOUND}")
    found = met.groupBy("id").agg(F.flatten(F.collect_list("found")).alias("found"))
    entry = lambda x, fresh: F.struct(x["id"].alias("id"), F.lit(fresh).alias("fresh"), x["far"].alias("far"))
    both = F.concat(F.transform("near", lambda x: entry(x, False)), F.transform(F.coalesce("found", F.array()), lambda x: entry(x, True)))
    # One entry for each vector, the older one if there are two.
    merged = nodes.join(found, "id", "left").select("id", "code", F.array_sort(both).alias("all"))
    once = F.filter("all", lambda x, i: (i == 0) | (F.get("all", i - 1)["id"] != x["id"]))
    by_distance = F.array_sort(F.transform(once, lambda x: F.struct(x["far"].alias("far"), x["id"].alias("id"), x["fresh"].alias("fresh"))))
    return merged.select("id", "code", F.slice(by_distance, 1, neighbours).alias("near"))


def neighbour_graph(units: DataFrame, width: int, staging: Staging, neighbours: int = NEIGHBOURS) -> DataFrame:
    """The near neighbours of all vectors: ``id``, ``code`` and ``near``, nearest first."""
    count = units.count()
    blocks = max(LEAST_BLOCKS, ceil(count * width / BLOCK_ENTRIES))
    depth = max(0, ceil(log2(max(1, count) / MEETING)))
    none = F.array().cast("array<struct<far: float, id: bigint, fresh: boolean>>").alias("near")
    first = units.select("id", "code", F.pmod(F.xxhash64("id"), F.lit(2 ** 31)).alias("chance"))
    members = first.mapInArrow(_cells(depth, width), "member long, centre long, fresh boolean")
    nodes, number = staging.put(_round(units.select("id", "code", none), members, blocks, neighbours), "graph-0"), 0
    while True:
        fresh, links = nodes.agg(F.sum(F.size(F.filter("near", lambda x: x["fresh"]))), F.sum(F.size("near"))).first()
        if not fresh or fresh < SETTLED * links:
            return nodes
        links = nodes.select("id", F.explode("near").alias("to")).select("id", F.col("to.id").alias("to"), "to.fresh")
        members = links.select(F.col("id").alias("member"), F.col("to").alias("centre"), "fresh").union(links.select("to", "id", "fresh"))
        number += 1
        nodes = staging.put(_round(nodes, members, blocks, neighbours), f"graph-{number}")
        staging.drop(f"graph-{number - 1}")


def _ask(blocks: int):
    """Sends the vectors that a query asks for to their blocks."""
    def rows(batches):
        for batch in batches:
            asks = batch["asks"].flatten()
            query = np.repeat(np.arange(len(batch)), np.diff(batch["asks"].offsets.to_numpy()))
            block = asks.to_numpy() % blocks
            order = np.lexsort((block, query))
            first = np.flatnonzero(np.concatenate(([True], (np.diff(query[order]) != 0) | (np.diff(block[order]) != 0)))[:len(order)])
            who = pa.array(query[order][first])
            ends = np.append(first, len(order)).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "block": block[order][first], "id": batch["id"].take(who), "code": batch["code"].take(who),
                "asks": pa.ListArray.from_arrays(ends, asks.take(pa.array(order))),
            })
    return rows


def _answer(batches):
    """Scores what queries ask for. The vectors of a block come before the questions to it."""
    current, ids, codes, known = None, [], [], None
    for batch in batches:
        block, asked = batch["block"].to_numpy(), pc.is_valid(batch["asks"]).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.concatenate(([True], (np.diff(block) != 0) | (np.diff(asked.astype(int)) != 0)))[:len(block)])
        for start, end in zip(cuts, np.append(cuts[1:], len(block))):
            part = batch.slice(start, end - start)
            if block[start] != current:
                current, ids, codes, known = block[start], [], [], None
            if not asked[start]:
                ids.append(part["id"].to_numpy())
                codes.append(_codes(part["code"]))
                continue
            if known is None:
                order = np.argsort(np.concatenate(ids))
                known = np.concatenate(ids)[order], np.concatenate(codes)[order]
            asks = part["asks"].flatten().to_numpy()
            query = np.repeat(np.arange(len(part)), np.diff(part["asks"].offsets.to_numpy()))
            units, scores = _codes(part["code"]), np.empty(len(asks), np.float32)
            for at in range(0, len(asks), 100_000):
                some = slice(at, at + 100_000)
                scores[some] = np.einsum("ij,ij->i", units[query[some]], known[1][np.searchsorted(known[0], asks[some])])
            yield pa.RecordBatch.from_pydict({"id": part["id"], "found": _lists(asks, scores, query, len(part))})


def _search(graph: DataFrame, queries: DataFrame, width: int, staging: Staging, held: int) -> DataFrame:
    """The nearest vectors that each query finds in the graph: ``id`` and ``held``, nearest first."""
    blocks = max(LEAST_BLOCKS, ceil(graph.count() * width / BLOCK_ENTRIES))
    # A vector's ways lead to those it lists and to some that list it, chosen by chance.
    listed = graph.select("id", F.explode("near.id").alias("to"))
    chance = Window.partitionBy("to").orderBy(F.xxhash64("id", "to"), "id")
    back = listed.withColumn("n", F.row_number().over(chance)).where(F.col("n") <= 2 * NEIGHBOURS).groupBy(F.col("to").alias("id")).agg(F.collect_list("id").alias("back"))
    ways = staging.put(graph.join(back, "id", "left").select("id", F.array_union("near.id", F.coalesce("back", F.array())).alias("ways")), "ways")
    vectors = graph.select((F.pmod("id", F.lit(blocks))).alias("block"), "id", "code", F.lit(None).cast("array<long>").alias("asks"))

    entry = lambda name, fresh: F.transform(name, lambda x: F.struct(x["far"].alias("far"), x["id"].alias("id"), F.lit(fresh).alias("fresh")))
    state = graph.join(queries.select("id").distinct(), "id", "left_semi").select(
        "id", "code", entry("near", True).alias("held"), F.concat(F.array("id"), "near.id").alias("seen")
    )
    state, number = staging.put(state, "search-0"), 0
    while True:
        ahead = state.select("id", F.explode(F.filter("held", lambda x: x["fresh"])["id"]).alias("to"))
        reached = ahead.join(ways.withColumnRenamed("id", "to"), "to").groupBy("id").agg(F.flatten(F.collect_list("ways")).alias("ways"))
        asks = F.array_except(F.coalesce("ways", F.array()), "seen")
        asking = staging.put(state.join(reached, "id", "left").select("id", "code", "held", "seen", asks.alias("asks")), f"asks-{number}")
        new, seen = asking.agg(F.sum(F.size("asks")), F.sum(F.size("seen"))).first()
        if not new or new < LAST_STEPS * seen:
            return state.select("id", "held")
        asked = asking.select("id", "code", "asks").mapInArrow(_ask(blocks), "block long, id long, code binary, asks array<long>")
        both = vectors.unionByName(asked).repartition("block").sortWithinPartitions("block", F.col("asks").isNotNull())
        found = both.mapInArrow(_answer, f"id long, found {FOUND}").groupBy("id").agg(F.flatten(F.collect_list("found")).alias("found"))
        merged = F.array_sort(F.concat(entry("held", False), entry(F.coalesce("found", F.array().cast(FOUND)), True)))
        state = asking.join(found, "id", "left").select(
            "id", "code", F.slice(merged, 1, held).alias("held"), F.concat("seen", "asks").alias("seen")
        )
        number += 1
        state = staging.put(state, f"search-{number}")
        staging.drop(f"search-{number - 1}", f"asks-{number - 1}")


def _cosines(batches):
    """The cosine of two vectors, in double precision."""
    for batch in batches:
        sides = []
        for name in ("own", "vector"):
            _, values, lengths = sound_vectors(batch[name])
            rows = values.reshape(len(batch), lengths[0] if len(lengths) else 0)
            rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=0)
            sides.append(rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None])
        yield pa.RecordBatch.from_pydict({"id": batch["id"], "node": batch["node"], "score": np.einsum("ij,ij->i", *sides)})


def nearest_vectors(
    vectors: DataFrame, queries: Column, count: int = 5, key: str = "vec_id", vector: str = "embedding",
    neighbours: int = NEIGHBOURS, held: int = HELD,
) -> DataFrame:
    """The ``count`` nearest other vectors found for each row where ``queries`` holds: ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``, the cosine in double precision; ties go to the smaller key.

    The search is approximate: on 50,000 random vectors in 64 dimensions, the hardest case, it finds over nine in
    ten of the true nearest. To search with vectors from elsewhere, add them to the table.

    Vectors that are null, empty, zero, or hold a null or non-finite entry take no part, and neither do those of
    another length than most have (the shorter one in a tie) and rows without a key. Repeated rows count once.
    """
    staging = Staging(vectors.sparkSession, "nearest")
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"))
    sound = rows.where("id is not null").mapInArrow(_unit_rows, f"id long, vector {vectors.schema[vector].dataType.simpleString()}, asks boolean, code binary, width long")
    widths = sound.groupBy("width").count().orderBy(F.desc("count"), "width").first()
    width = widths[0] if widths else 1
    # Copies are one node of the graph, which has the smallest key.
    sound = staging.put(sound.where(F.col("width") == width), "sound")
    nodes = staging.put(sound.groupBy("vector").agg(F.min("id").alias("id"), F.first("code").alias("code"), F.count("*").alias("n")), "nodes")
    own = sound.where("asks").select(F.col("id").alias("query_id"), "vector").distinct().join(nodes, "vector").select("query_id", "id")
    own = staging.put(own, "queries")
    copies = sound.join(nodes.where("n > 1").select("vector", F.col("id").alias("node")), "vector").select("node", "id").distinct()
    by_key = Window.partitionBy("node").orderBy("id")
    copies = copies.withColumn("r", F.row_number().over(by_key)).where(F.col("r") <= count + 1)

    graph = neighbour_graph(nodes.select("id", "code"), width, staging, neighbours)
    found = _search(graph, own, width, staging, held)
    pairs = found.select("id", F.explode(F.concat(F.array("id"), F.slice("held", 1, max(RESCORED, 2 * count))["id"])).alias("node"))
    pairs = pairs.join(nodes.select("id", F.col("vector").alias("own")), "id").join(nodes.select(F.col("id").alias("node"), "vector"), "node")
    scored = pairs.select("id", "node", "own", "vector").mapInArrow(_cosines, "id long, node long, score double")
    order = lambda group, by: F.row_number().over(Window.partitionBy(group).orderBy(F.desc("score"), by))
    # The node itself may hold copies of the query.
    best = scored.withColumn("r", order("id", "node")).where(F.col("r") <= count + 1).select("id", "node", "score")
    ids = best.join(copies.select("node", F.col("id").alias("copy")), "node", "left").withColumn("vec_id", F.coalesce("copy", "node"))
    answers = own.join(ids.select("id", "vec_id", "score"), "id").where("query_id <> vec_id")
    return answers.withColumn("rank", order("query_id", "vec_id")).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
