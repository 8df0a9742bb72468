"""Benchmark passages inside training documents.

A benchmark item is cut into windows of consecutive words, and a document is contaminated where it
holds a whole window. This is a set join with full containment, so its necessary prefix is one
token: the rarest word of a window, by its frequency in the documents. Only positions that hold such a
word are looked at; the place of the word in its window gives the start, the ends of the document
bound it, and the words there are then compared one by one with the window.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.staging import Staging

WINDOW = 13
#: Windows held in memory at a time. A larger benchmark is searched for in several passes.
BLOCK_WINDOWS = 500_000
#: Windows per piece of a long item; a block is a whole number of pieces.
PIECE_WINDOWS = 4_096

#: ASCII letters in lower case and digits stay, other ASCII characters part words, the rest stays.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256)
)

FOUND = "n_words long, starts array<int>, ends array<int>, items array<string>"


def words(text: str | None) -> list[bytes]:
    return text.encode().translate(_WORD_BYTES).split() if text else []


def _pieces(benchmark: DataFrame, item: str, text: str, window: int) -> DataFrame:
    """The items' words, long items cut into overlapping pieces that share no window."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, text in zip(batch["item"].to_pylist(), batch["text"].to_pylist()):
                own = words(text)
                n_windows = max(1, len(own) - window + 1)
                for at in range(0, n_windows if own else 0, PIECE_WINDOWS):
                    piece = b" ".join(own[at:at + PIECE_WINDOWS + window - 1]).decode()
                    yield pa.RecordBatch.from_pydict(
                        {"item": [name], "words": [piece], "n_windows": [min(PIECE_WINDOWS, n_windows - at)]}
                    )

    source = benchmark.select(
        F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), F.col(text).alias("text")
    )
    return source.mapInArrow(cut, "item string, words string, n_windows long").distinct()


def _frequencies(docs: DataFrame, text: str, vocabulary: frozenset[bytes]) -> dict[bytes, int]:
    """How often each word of the vocabulary occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for value in batch["text"].to_pylist():
                total.update(filter(shared.value.__contains__, words(value)))
        yield pa.RecordBatch.from_pydict({
            "word": pa.array([w.decode() for w in total], pa.string()), "n": pa.array(total.values(), pa.int64())
        })

    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long")
    rows = counted.groupBy("word").agg(F.sum("n").alias("n")).collect()  # as many as the block has words, at most
    return {r["word"].encode(): r["n"] for r in rows}


def window_index(pieces: list[tuple[str, bytes]], window: int, frequency: dict[bytes, int]) -> tuple[dict, dict]:
    """Windows with the items that hold them; rarest words with their (offset, window length)."""
    items: dict[bytes, set[str]] = defaultdict(set)
    places: dict[bytes, set[tuple[int, int]]] = defaultdict(set)
    for item, text in pieces:
        own = text.split()
        size = min(window, len(own))
        for start in range(len(own) - size + 1):
            part = own[start:start + size]
            offset = min(range(size), key=lambda i: (frequency.get(part[i], 0), part[i], i))
            items[b" ".join(part)].add(item)
            places[part[offset]].add((offset, size))
    return dict(items), {word: sorted(found) for word, found in places.items()}


def find_windows(own: list[bytes], items: dict, places: dict) -> tuple[list[tuple[int, int]], set[str]]:
    """Start and end of each benchmark window in a document's words, and the items they come from."""
    runs, names = [], set()
    for at in [i for i, word in enumerate(own) if word in places]:
        for offset, size in places[own[at]]:
            start = at - offset
            if start >= 0 and start + size <= len(own):
                if found := items.get(b" ".join(own[start:start + size])):
                    runs.append((start, start + size))
                    names |= found
    return runs, names


def merge_runs(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Runs without overlaps, in order; runs that touch become one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def _search(docs: DataFrame, text: str, index: tuple[dict, dict]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @F.pandas_udf(FOUND)
    def search(texts: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for value, starts, ends, items in zip(texts, before["starts"], before["ends"], before["items"]):
            own = words(value)
            runs, names = find_windows(own, *shared.value)
            runs = merge_runs(runs + list(zip(starts, ends)))
            rows.append((len(own), [a for a, _ in runs], [b for _, b in runs], sorted(names.union(items))))
        return pd.DataFrame(rows, columns=["n_words", "starts", "ends", "items"])

    return docs.withColumn("found", search(F.col(text), F.col("found")))


def find_benchmark(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
    window: int = WINDOW, block_windows: int = BLOCK_WINDOWS,
) -> DataFrame:
    """Adds ``found`` to each document: a struct of ``n_words``, ``starts``, ``ends`` and ``items``.

    Words from ``starts[i]`` up to ``ends[i]`` are covered by windows of the benchmark; ``items`` are the
    sorted ids, as text, of the items those come from. An item with fewer words than a window is one
    window. Texts without words, null ones included, hit nothing and are hit by nothing. Repeated items
    count under each of their ids; a null id is the empty text. A column named ``found`` is replaced.
    """
    staging = Staging(docs.sparkSession, "benchmark")
    pieces = staging.put(_pieces(benchmark, item, item_text, window), "pieces")
    total = pieces.agg(F.sum("n_windows")).first()[0] or 0
    blocks = int(np.ceil(total / block_windows))
    empty = F.from_json(F.lit('{"starts":[],"ends":[],"items":[]}'), FOUND)
    out = docs.withColumn("found", empty)
    for block in range(max(1, blocks)):
        part = pieces.where(F.pmod(F.xxhash64("item", "words"), F.lit(max(1, blocks))) == block)
        rows = [(r["item"], r["words"].encode()) for r in part.collect()]  # about block_windows windows
        vocabulary = frozenset(w for _, own in rows for w in own.split())
        out = _search(out, text, window_index(rows, window, _frequencies(docs, text, vocabulary) if rows else {}))
        if blocks > 1:  # one index in a worker's memory at a time
            out = staging.put(out, f"after-{block}")
    return out


def _n_hit() -> Column:
    return F.aggregate(
        F.arrays_zip("found.starts", "found.ends"), F.lit(0).cast("long"), lambda n, run: n + run["ends"] - run["starts"]
    )


def _contaminated(one_in: int) -> Column:
    return (_n_hit() > 0) & (_n_hit() * one_in >= F.col("found.n_words"))


def contamination_report(docs: DataFrame, benchmark: DataFrame, one_in: int = 20) -> DataFrame:
    """Words, hit words and benchmark items of each document, and whether it is contaminated.

    A document is contaminated if the benchmark covers at least one word in ``one_in``.
    """
    return find_benchmark(docs.select("doc_id", "text"), benchmark).select(
        "doc_id", "found.n_words", _n_hit().alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), _contaminated(one_in).alias("contaminated"),
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, one_in: int = 20) -> DataFrame:
    """The documents that aren't contaminated, as they came, whatever other columns they have."""
    found = find_benchmark(docs.withColumnRenamed("found", "__found_as_given"), benchmark)
    return found.where(~_contaminated(one_in)).drop("found").withColumnRenamed("__found_as_given", "found")
