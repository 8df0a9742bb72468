"""Passages that documents repeat from earlier documents.

Every string of 50 bytes is filed under its anchor, the string of 20 bytes inside it with the smallest
hash, so that equal strings always meet. Strings that start one after the other mostly share their anchor and
travel as one piece of text. Pieces whose anchor occurs in one text only can't be repeats and stay where they
are; equal pieces fold into one that belongs to the first document. The rest is indexed: a Burrows-Wheeler
transform is built over the pieces and cut into runs, the length that neighbouring suffixes share is
measured at the ends of runs alone, and streaming through the text gives all other lengths, because each
is one less than the one before it. Suffixes that share 50 bytes are one string, whose first document keeps it.
Where one anchor has more text than an index takes, its pieces are taken apart into their strings, which are
spread over all tasks by their own hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.hashing import mix
from tillroll.llm.staging import Staging

LENGTH, GRAM = 50, 20
#: Bytes of text hashed at a time, and bytes of pieces in one index.
SLICE_BYTES = 1 << 18
INDEX_BYTES = 1 << 20

_ODD = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.full(SLICE_BYTES + LENGTH, _ODD, np.uint64), dtype=np.uint64)
_INVERSES = np.cumprod(np.full(SLICE_BYTES + LENGTH, pow(_ODD, -1, 2**64), np.uint64), dtype=np.uint64)


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which the hash of any part of the data follows."""
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * _POWERS[:len(data)])))


def part_hashes(sums: np.ndarray, starts, ends) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * _INVERSES[starts])


def anchors(sums: np.ndarray) -> np.ndarray:
    """For each string of LENGTH bytes, by its start, the smallest hash of the GRAM-byte strings in it."""
    hashes = part_hashes(sums, slice(len(sums) - GRAM), slice(GRAM, None))
    width, reach = LENGTH - GRAM + 1, 1
    while 2 * reach <= width:
        hashes = np.minimum(hashes[:-reach], hashes[reach:])
        reach *= 2
    return np.minimum(hashes[:len(hashes) - (width - reach)], hashes[width - reach:])


class Pieces(NamedTuple):
    """Pieces of some texts: the number of the text, the place in it, and the place in ``data``."""

    data: bytes
    text: np.ndarray
    start: np.ndarray
    low: np.ndarray
    high: np.ndarray
    anchor: np.ndarray
    hash: np.ndarray


def slices(texts: Iterable[bytes]) -> Iterator[list[tuple[int, int, bytes]]]:
    """Number, place and bytes of parts of the texts, gathered up to SLICE_BYTES; every string of LENGTH bytes is in one."""
    out, size = [], 0
    for number, text in enumerate(texts):
        for at in range(0, len(text) - LENGTH + 1, SLICE_BYTES):
            part = text[at:at + SLICE_BYTES + LENGTH - 1]
            if size + len(part) >= SLICE_BYTES + LENGTH:
                yield out
                out, size = [], 0
            out.append((number, at, part))
            size += len(part)
    if out:
        yield out


def pieces(texts: Iterable[bytes]) -> Iterator[Pieces]:
    """The strings in a row that share an anchor, together. Many short texts are hashed at once."""
    for parts in filter(None, slices(texts)):
        numbers, places = (np.array([part[i] for part in parts]) for i in (0, 1))
        sizes = np.array([len(part) for _, _, part in parts])
        data = b"".join(part for _, _, part in parts)
        sums = prefix_sums(np.frombuffer(data, np.uint8))
        found = anchors(sums).view(np.int64)
        first = np.cumsum(sizes) - sizes
        own = np.repeat(np.arange(len(parts)), sizes)[:len(found)]
        at = np.arange(len(found)) - first[own]
        beyond = at - (sizes - LENGTH)[own]  # above 0 where a string reaches into the next text
        begins = np.concatenate(([True], found[1:] != found[:-1])) | (at % (8 * LENGTH) == 0)  # also in text that repeats one string
        edges = np.flatnonzero((begins & (beyond <= 0)) | (beyond == 1))
        ends, inside = np.append(edges[1:], len(found)) + LENGTH - 1, beyond[edges] <= 0
        low, high = edges[inside], ends[inside]
        yield Pieces(data, numbers[own[low]], places[own[low]] + at[low], low, high, found[low], part_hashes(sums, low, high).view(np.int64))


def _encoded(texts: pa.Array) -> Iterator[bytes]:
    return (text.as_py().encode() for text in texts)


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for found in pieces(_encoded(batch["text"])):
            order = np.lexsort((found.anchor, found.text))
            anchor, text = found.anchor[order], found.text[order]
            new = np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])))
            text = pa.array(text[new])
            yield pa.RecordBatch.from_pydict({"anchor": anchor[new], "content": batch["content"].take(text), "id": batch["id"].take(text)})


def _piece_rows(with_text: bool):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in pieces(_encoded(batch["text"])):
                # An anchor that one text shares is shared by all that hold it.
                first, last = found.text[0], found.text[-1]
                shared = batch["anchors"].slice(first, last - first + 1).flatten().to_numpy()
                chosen = np.flatnonzero(np.isin(found.anchor, shared))
                low, high = found.low[chosen], found.high[chosen]
                out = {"anchor": found.anchor[chosen], "piece": found.hash[chosen], "id": batch["id"].take(pa.array(found.text[chosen]))}
                if with_text:
                    out["bytes"] = pa.array([found.data[a:b] for a, b in zip(low.tolist(), high.tolist())], pa.binary())
                else:
                    start = found.start[chosen]
                    out |= {"start": start.astype(np.int32), "end": (start + high - low).astype(np.int32)}
                yield pa.RecordBatch.from_pydict(out)
    return rows


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """The suffix array of symbols below 512, by doubling the length that suffixes are sorted by."""
    n = len(symbols)
    key, padded = np.zeros(n, np.uint64), np.concatenate((symbols, np.zeros(7, symbols.dtype))).astype(np.uint64)
    for i in range(7):
        key = (key << np.uint64(9)) | padded[i:n + i]
    order, slots, rank, reach = np.arange(n), np.arange(n), np.zeros(n, np.uint64), 7
    while True:
        # Suffixes that are still alike keep their slots together and are sorted among themselves.
        by = np.argsort(key)
        ordered, order[slots] = key[by], order[slots][by]
        new = np.concatenate(([True], ordered[1:] != ordered[:-1]))
        rank[order[slots]] = slots[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))] + 1
        slots = slots[~(new & np.append(new[1:], True))]
        if not len(slots):
            return order
        after = order[slots] + reach
        key = (rank[order[slots]] << np.uint64(32)) | np.where(after < n, rank[np.minimum(after, n - 1)], np.uint64(0))
        reach *= 2


def shared_lengths(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each place in the text, how many symbols its suffix shares with the suffix sorted before it.

    Symbol 0 ends a piece and equals nothing. Only suffixes at the ends of runs of the Burrows-Wheeler
    transform are compared. Elsewhere the same symbol stands before both suffixes, so that the suffixes one
    place earlier are neighbours too and share one symbol more: the length follows from the place before.
    """
    before = symbols[order - 1]  # the transform
    ends = np.flatnonzero(np.concatenate(([True], (before[1:] != before[:-1]) | (before[1:] == 0))))
    one, two = order[ends], order[ends - 1]
    lengths = np.zeros(len(ends), np.int64)
    padded = np.append(symbols, 0)
    going, step = np.arange(1, len(ends)), 0  # the first suffix has none before it
    while len(going):
        left = padded[np.minimum(one[going] + step, len(symbols))]
        going = going[(left != 0) & (left == padded[np.minimum(two[going] + step, len(symbols))])]
        step += 1
        lengths[going] = step
    sampled = np.zeros(len(symbols), np.int64)
    sampled[one] = np.arange(len(one)) + 1
    place = np.arange(len(symbols))
    last = np.maximum.accumulate(np.where(sampled > 0, place, 0))
    return np.maximum(lengths[sampled[last] - 1] - (place - last), 0)


def repeated_strings(parts: list[bytes], owners: np.ndarray) -> list[tuple[int, int, int]]:
    """Spans (part, start, end) covered by strings of LENGTH bytes that a part with a smaller owner holds."""
    sizes = np.array([len(p) + 1 for p in parts])
    text = np.frombuffer(b"\0".join(parts) + b"\0", np.uint8).astype(np.int64) + 1
    closing = np.cumsum(sizes) - 1
    text[closing] = 0
    order = suffix_order(text)
    lengths = shared_lengths(text, order)
    part = np.repeat(np.arange(len(parts)), sizes)
    first = np.flatnonzero(np.concatenate(([True], lengths[order][1:] < LENGTH)))  # where a new string begins
    owner = owners[part][order]
    least = np.repeat(np.minimum.reduceat(owner, first), np.diff(np.append(first, len(text))))
    repeated = np.zeros(len(text) + 1, bool)
    repeated[order] = least < owner
    edges = np.flatnonzero(repeated[1:] != repeated[:-1]) + 1
    edges = np.concatenate(([0], edges)) if repeated[0] else edges
    starts, ends = edges[::2], edges[1::2]
    base = closing[part[starts]] - sizes[part[starts]] + 1
    return list(zip(part[starts].tolist(), (starts - base).tolist(), (ends - base + LENGTH - 1).tolist()))


def _index_group(table: pa.Table) -> pa.Table:
    """Indexes pieces; an anchor with one piece has nothing to compare."""
    found = table["anchor"].to_numpy()
    _, which, counts = np.unique(found, return_inverse=True, return_counts=True)
    table = table.filter(pa.array(counts[which] > 1))
    owners = table["owner"].to_numpy()
    spans = repeated_strings(table["bytes"].to_pylist(), owners) if len(owners) else []
    which = np.array([p for p, _, _ in spans], np.int64)
    return pa.table({
        "anchor": table["anchor"].to_numpy()[which], "piece": table["piece"].to_numpy()[which],
        "low": pa.array([a for _, a, _ in spans], pa.int32()), "high": pa.array([b for _, _, b in spans], pa.int32()),
    })


def _string_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash and place of every string of LENGTH bytes in each piece."""
    for batch in batches:
        for found, piece, owner, data in zip(*(batch[c].to_pylist() for c in ("anchor", "piece", "owner", "bytes"))):
            sums = prefix_sums(np.frombuffer(data, np.uint8))
            own = part_hashes(sums, slice(len(sums) - LENGTH), slice(LENGTH, None)).view(np.int64)
            yield pa.RecordBatch.from_pydict({
                "anchor": np.full(len(own), found), "piece": np.full(len(own), piece), "owner": np.full(len(own), owner),
                "string": own, "low": np.arange(len(own), dtype=np.int32),
            })


def repeats_by_string(owned: DataFrame) -> DataFrame:
    """What ``_index_group`` finds, without bringing the pieces of an anchor together."""
    strings = owned.select("anchor", "piece", "owner", "bytes").mapInArrow(
        _string_rows, "anchor long, piece long, owner long, string long, low int"
    )
    firsts = strings.groupBy("anchor", "string").agg(F.min("owner").alias("first"), F.max("owner").alias("last")).where("first < last")
    return (
        strings.join(firsts.select("anchor", "string", "first"), ["anchor", "string"]).where("owner > first")
        .select("anchor", "piece", "low", (F.col("low") + LENGTH).alias("high"))
    )


def cut(text: bytes, starts, ends) -> bytes:
    """What is left of a text without the given spans."""
    return b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)]))


def _apply_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for id_, text, spans in zip(batch["id"].to_pylist(), _encoded(batch["text"]), batch["spans"]):
            merged: list[list[int]] = []
            for a, b in sorted((s["start"], s["end"]) for s in spans.as_py()):
                if merged and a <= merged[-1][1]:
                    merged[-1][1] = max(b, merged[-1][1])
                else:
                    merged.append([a, b])
            starts, ends = [a for a, _ in merged], [b for _, b in merged]
            out.append((id_, starts, ends, hashlib.sha256(cut(text, starts, ends)).hexdigest()))
        columns = list(zip(*out)) or [()] * 4
        kinds = (pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.string())
        yield pa.RecordBatch.from_pydict(dict(zip(("id", "starts", "ends", "kept_sha256"), map(pa.array, columns, kinds))))


def find_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """What each document repeats: ``key``, ``n_bytes``, ``starts``, ``ends`` and ``kept_sha256``.

    Bytes of the UTF-8 text from ``starts[i]`` up to ``ends[i]`` are covered by strings of 50 bytes that also
    occur in a document with a smaller key; such strings are judged on the input, not on what is left of
    it. ``kept_sha256`` is the hex digest of the other bytes. A null text is empty and repeats nothing.
    Keys are whole numbers, each on one row.
    """
    staging = Staging(docs.sparkSession, "repeats")
    docs = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    heads = staging.put(docs.select("id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("sha")), "heads")
    long = docs.where(F.octet_length("text") >= LENGTH)

    # Anchors that texts with different contents share, gathered for the first document of each content.
    entries = long.select("id", F.xxhash64("text").alias("content"), "text").mapInArrow(
        _anchor_rows, "anchor long, content long, id long"
    )
    same = Window.partitionBy("anchor")
    shared = staging.put(
        entries.withColumn("x", F.min("content").over(same)).withColumn("y", F.max("content").over(same)).where("x < y")
        .groupBy("content", "id").agg(F.collect_list("anchor").alias("anchors"))
        .groupBy("content").agg(F.min_by(F.struct("id", "anchors"), "id").alias("first")).select("first.*"), "anchors",
    )
    texts = staging.put(long.join(shared, "id"), "texts")

    rows = texts.mapInArrow(_piece_rows(True), "anchor long, piece long, id long, bytes binary")
    owned = staging.put(
        rows.groupBy("anchor", "piece").agg(F.min("id").alias("owner"), F.first("bytes").alias("bytes")), "pieces"
    )
    size = owned.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0
    large = owned.groupBy("anchor").agg(F.sum(F.octet_length("bytes")).alias("size")).where(F.col("size") > INDEX_BYTES).select("anchor")
    group = F.pmod(F.xxhash64("anchor"), F.lit(size // INDEX_BYTES + 1))
    # Large anchors are few: no more than the indexes.
    large = F.broadcast(staging.put(large, "large"))
    inside = (
        owned.join(large, "anchor", "left_anti").groupBy(group.alias("group"))
        .applyInArrow(_index_group, "anchor long, piece long, low int, high int")
        .union(repeats_by_string(owned.join(large, "anchor", "left_semi")))
    )
    inside = inside.groupBy("anchor", "piece").agg(F.collect_list(F.struct("low", "high")).alias("inside"))
    spans = staging.put(owned.select("anchor", "piece", "owner").join(inside, ["anchor", "piece"], "left"), "spans")
    staging.drop("pieces")
    places = texts.mapInArrow(_piece_rows(False), "anchor long, piece long, id long, start int, end int")
    whole = F.array(F.struct(F.col("start"), F.col("end")))
    parts = F.transform("inside", lambda s: F.struct((F.col("start") + s["low"]).alias("start"), (F.col("start") + s["high"]).alias("end")))
    marked = staging.put(
        places.join(spans, ["anchor", "piece"]).where("id > owner or inside is not null")
        .select("id", F.when(F.col("id") > F.col("owner"), whole).otherwise(parts).alias("spans"))
        .groupBy("id").agg(F.flatten(F.collect_list("spans")).alias("spans")), "marked",
    )
    cuts = texts.select("id", "text").join(marked, "id").mapInArrow(
        _apply_spans, "id long, starts array<int>, ends array<int>, kept_sha256 string"
    )
    firsts = heads.groupBy("sha").agg(F.min("id").alias("first"))
    copy = (F.col("id") > F.col("first")) & (F.col("n_bytes") >= LENGTH)
    none = F.array().cast("array<int>")
    return heads.join(firsts, "sha").join(cuts, "id", "left").select(
        F.col("id").alias(key), "n_bytes",
        F.when(copy, F.array(F.lit(0))).otherwise(F.coalesce("starts", none)).alias("starts"),
        F.when(copy, F.array(F.col("n_bytes").cast("int"))).otherwise(F.coalesce("ends", none)).alias("ends"),
        F.when(copy, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "sha")).alias("kept_sha256"),
    )


def repeats_report(docs: DataFrame) -> DataFrame:
    """How many bytes of each document are repeats, in how many runs, and a digest of the rest."""
    removed = F.aggregate(F.arrays_zip("starts", "ends"), F.lit(0).cast("long"), lambda n, s: n + s["ends"] - s["starts"])
    return find_repeats(docs).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("starts").cast("long").alias("n_spans"), "kept_sha256"
    )


def readable_rest(text: str, starts, ends) -> str:
    """What is left of a text without the given spans of bytes; a character goes only with all its bytes."""
    data = text.encode()
    part = lambda i: i < len(data) and data[i] & 0xC0 == 0x80  # inside a character
    low, high = [], []
    for a, b in zip(starts, ends):
        while part(a):
            a += 1
        while part(b):
            b -= 1
        low.append(a)
        high.append(max(a, b))
    return cut(data, low, high).decode()


@F.arrow_udf(T.StringType())
def _rest(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    return pa.array((
        readable_rest(text.as_py(), a.as_py(), b.as_py()) if text.is_valid and a.is_valid else text.as_py()
        for text, a, b in zip(texts, starts, ends)
    ), pa.string())


def drop_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without what they repeat from earlier ones; a document that repeats everything goes.

    A column ``n_chars`` is brought up to date. All else stays as it came. Rows of one key hold one text; they
    are one document, and each of them stays if it does.
    """
    found = find_repeats(docs, key, text).where("size(starts) > 0").select(F.col(key).alias("__key"), "starts", "ends")
    found = found.dropDuplicates(["__key"])
    joined = docs.withColumnsRenamed({"starts": "__starts", "ends": "__ends"}).join(found, F.col(key) == F.col("__key"), "left")
    rest = joined.withColumn(text, _rest(text, "starts", "ends")).where(F.col("starts").isNull() | (F.trim(text) != ""))
    if "n_chars" in docs.columns:
        rest = rest.withColumn("n_chars", F.when(F.col("starts").isNull(), F.col("n_chars")).otherwise(F.length(text)))
    return rest.drop("__key", "starts", "ends").withColumnsRenamed({"__starts": "starts", "__ends": "ends"}).select(*docs.columns)
