"""Near-duplicate documents.

Documents are sets of word shingles, and each set has a signature of small MinHash values. Two sets are
as similar as their signatures agree, so similar documents are close in Hamming distance. To find all
pairs within a distance the signatures are split into chunks: with fewer than two errors per chunk on
average, some chunk has one error at most (the pigeonhole principle). Every chunk is therefore indexed once
for each value that an error may have changed, with that value left out. What meets in an index entry is
then confirmed on the full sets, unless their parities already show that too many shingles differ.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.components import connected_components
from tillroll.llm.hashing import mix, word_hashes
from tillroll.llm.staging import Staging

#: Chunks of a signature and values in a chunk. All pairs that differ in fewer than 2 * CHUNKS of the
#: CHUNKS * VALUES values meet; a pair with similarity 0.8 is missed about once in three million.
CHUNKS, VALUES = 14, 6
#: Pairs that differ in more values than this are not compared in full. At similarity 0.8 that takes
#: more than six standard deviations of bad luck.
FAR = 42

#: Words in a shingle where a caller doesn't choose. More words tell documents with scattered changes further apart.
WORDS_PER_SHINGLE = 5
SIMILAR = 80  # per cent
#: 64-bit numbers in the parity of a set.
PARITY = 16

_RANDOM = np.random.default_rng(20210301)
_FACTORS = _RANDOM.integers(0, 2**63, CHUNKS * VALUES, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None, size: int = WORDS_PER_SHINGLE) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles; a shorter text is one shingle, an empty one none."""
    words = word_hashes(text)
    order = np.cumprod(np.full(size + 1, 0x9E3779B97F4A7C15, np.uint64), dtype=np.uint64)
    if len(words) < size:
        return mix(np.sum(words * order[1:len(words) + 1], keepdims=True) + np.uint64(len(words))) if len(words) else words
    total = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        total += words[i:len(words) - size + 1 + i] * order[i + 1]
    return np.unique(mix(total))


def signature(own: np.ndarray) -> np.ndarray:
    """One byte from the smallest hash of a set under each of CHUNKS * VALUES hash functions."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(own), 4096):
        np.minimum(least, (own[at:at + 4096] * _FACTORS[:, None]).min(axis=1), out=least)
    return (mix(least) >> np.uint64(56)).astype(np.uint8)


def parity(own: np.ndarray) -> np.ndarray:
    """One bit for each part of the hash space: whether an odd number of the set's hashes lie in it."""
    bits = np.bincount((own >> np.uint64(54)).astype(np.int64), minlength=64 * PARITY) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def index_keys(signatures: np.ndarray) -> np.ndarray:
    """The index entries of each signature: every chunk with each one of its values left out."""
    chunks = signatures.reshape(-1, CHUNKS, VALUES).astype(np.int64)
    keys = np.empty((len(chunks), CHUNKS, VALUES), np.int64)
    for out in range(VALUES):
        key = np.arange(CHUNKS, dtype=np.int64) * VALUES + out
        for value in range(VALUES):
            if value != out:
                key = (key << 8) | chunks[:, :, value]
        keys[:, :, out] = key
    return keys.reshape(len(chunks), -1)


def _sketch(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch["text"]:  # one set at a time: all sets of a batch take more memory than its texts
                own = shingles(text.as_py(), size)
                found.append((len(own), hashlib.blake2b(own.tobytes(), digest_size=16).digest(), signature(own).tobytes(), parity(own)))
            kinds = {"n": pa.int64(), "same": pa.binary(), "signature": pa.binary(), "parity": pa.list_(pa.int64())}
            columns = zip(*found) if found else [()] * len(kinds)
            yield pa.RecordBatch.from_pydict({"id": batch["id"]} | {c: pa.array(v, kinds[c]) for c, v in zip(kinds, columns)})
    return rows


def _sets(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for id_, text in zip(batch["id"].to_pylist(), batch["text"]):
                own = shingles(text.as_py(), size).view(np.int64)
                yield pa.RecordBatch.from_pydict({"id": [id_], "own": pa.array([own], pa.list_(pa.int64()))})
    return rows


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            keys = index_keys(np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint8))
            ids = np.repeat(batch["id"].to_numpy(zero_copy_only=False), keys.shape[1])
            yield pa.RecordBatch.from_pydict({"key": keys.ravel(), "id": ids})


@F.arrow_udf(T.IntegerType())
def _distance(a: pa.Array, b: pa.Array) -> pa.Array:
    width = CHUNKS * VALUES
    left, right = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(-1, width) for x in (a, b))
    return pa.array((left != right).sum(axis=1), pa.int32())


def _may_link(n: Column, parity: Column, other_n: Column, other_parity: Column) -> Column:
    """Whether two sets can be similar enough, judged by their sizes and parities.

    Each shingle that only one set holds turns over one bit, so no more bits than shingles differ. In large sets
    many bits are turned back; there the bound is the expected number of differing bits plus a margin that
    chance exceeds less than once in ten billion pairs.
    """
    most = (n + other_n) * ((100 - SIMILAR) / (100 + SIMILAR))  # shingles that linked sets don't share
    bits = 64 * PARITY
    expected = (1 - F.exp(most * (-2 / bits))) * (bits / 2) + F.sqrt(most * 12)
    differ = sum((F.bit_count(parity[i].bitwiseXOR(other_parity[i])) for i in range(PARITY)), F.lit(0))
    return (F.abs(n - other_n) <= most) & (differ <= F.least(most, expected))


def _confirm(pairs: DataFrame, sketches: DataFrame, docs: DataFrame, words: int, staging: Staging, name: str) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    a, b = (sketches.select(F.col("id").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in ("n", "signature", "parity"))) for x in "ab")
    near = (
        pairs.join(a, "a")
        .join(b, (pairs["b"] == b["b"]) & _may_link(F.col("n_a"), F.col("parity_a"), F.col("n_b"), F.col("parity_b")))
        .where(_distance("signature_a", "signature_b") <= FAR).select("a", pairs["b"], (F.col("n_a") + F.col("n_b")).alias("sizes"))
    )
    near = staging.put(near, f"{name}-near")
    wanted = near.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    # The wanted documents grow with the corpus, so neither side is one to broadcast.
    sets = staging.put(docs.join(wanted.hint("merge"), "id", "left_semi").mapInArrow(_sets(words), "id long, own array<long>"), f"{name}-sets")
    both = near.join(sets.select(F.col("id").alias("b"), F.col("own").alias("own_b")), "b").join(
        sets.select(F.col("id").alias("a"), F.col("own").alias("own_a")), "a"
    )
    # Shared against union, where the union is both sizes less what is shared.
    linked = (100 + SIMILAR) * F.size(F.array_intersect("own_a", "own_b")) >= SIMILAR * F.col("sizes")
    links = staging.put(both.where(linked).select("a", "b"), f"{name}-links")
    staging.drop(f"{name}-sets")
    return links


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS_PER_SHINGLE) -> DataFrame:
    """The group of every document: ``key``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their sets of shingles, each ``words`` words in a row, share at least 80 per cent of their
    union, and ``component_id`` is the smallest key that links lead to. Documents without words, null
    texts included, are linked with nothing. One document of each group is ``kept``: the one with the
    smallest key. Keys are whole numbers; rows that share a key are one document of the larger group.
    """
    staging = Staging(docs.sparkSession, "near-duplicates")
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    sketches = staging.put(docs.mapInArrow(_sketch(words), "id long, n long, same binary, signature binary, parity array<long>"), "sketches")
    # Documents with equal sets are linked to the first of them, which alone is compared with others.
    firsts = staging.put(
        sketches.where("n > 0").groupBy("same").agg(F.min("id").alias("first"), F.count("*").alias("copies"),
                                                    *(F.first(c).alias(c) for c in ("n", "signature", "parity"))), "firsts",
    )
    copies = sketches.join(firsts.where("copies > 1").select("same", "first"), "same").select(F.col("first").alias("a"), F.col("id").alias("b"))
    distinct = firsts.select(F.col("first").alias("id"), "n", "signature", "parity")

    entries = distinct.select("id", "signature").mapInArrow(_index, "key long, id long")
    sizes = entries.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    shared = staging.put(entries.join(sizes.hint("merge"), "key"), "shared")
    # First each document is compared with the one in its entries that meets most others: a few pairs per
    # document, however large a group is. Copies are nearer to what they were made from than to each other,
    # so this joins nearly all that belongs together.
    met = shared.groupBy("id").agg(F.sum("size").alias("met"))
    hubs = shared.join(met, "id").groupBy("key").agg(F.max_by("id", F.struct("met", -F.col("id"))).alias("hub"))
    stars = staging.put(
        shared.join(hubs, "key").where("hub <> id")
        .select(F.least("hub", "id").alias("a"), F.greatest("hub", "id").alias("b")).distinct(), "stars",
    )
    links = _confirm(stars, distinct, docs, words, staging, "stars")
    found = connected_components(links)
    # Then, where an entry still has documents of several groups, those outside its largest group are
    # compared with all that aren't in their own group.
    placed = shared.join(found, "id", "left").select("key", "id", F.coalesce("component", "id").alias("group"))
    mixed = (
        placed.groupBy("key").agg(F.mode("group", True).alias("main"), F.min("group").alias("x"), F.max("group").alias("y"))
        .where("x < y").select("key", "main")
    )
    left = staging.put(placed.join(mixed, "key").join(distinct.select("id", "n", "parity"), "id"), "left")
    outside = left.where(F.col("group") != F.col("main")).select(
        F.col("key").alias("at"), F.col("id").alias("other"), F.col("group").alias("of_other"),
        F.col("n").alias("other_n"), F.col("parity").alias("other_parity"),
    )
    # All is judged within the join, which thus yields few pairs even where many alike documents meet.
    apart = (F.col("key") == F.col("at")) & (F.col("group") != F.col("of_other"))
    pairs = (
        left.join(outside, apart & _may_link(*map(F.col, ("n", "parity", "other_n", "other_parity"))))
        .select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()
        .join(stars, ["a", "b"], "left_anti")
    )
    more = _confirm(pairs, distinct, docs, words, staging, "rest")
    groups = connected_components(links.union(more).union(copies))
    return (
        sketches.groupBy("id").agg(F.max("n").alias("n_shingles")).join(groups, "id", "left")
        .select(F.col("id").alias(key), "n_shingles", F.coalesce("component", "id").alias("component_id"))
        .withColumn("kept", F.col(key) == F.col("component_id"))
    )


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS_PER_SHINGLE) -> DataFrame:
    """One document of each group of near-duplicates, as it came; rows without a key stay."""
    groups = near_duplicate_groups(docs, key, text, words)
    return docs.join(groups.where("not kept").select(key), key, "left_anti").select(*docs.columns)
