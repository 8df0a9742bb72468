"""Perplexity of documents under a hierarchical Pitman-Yor language model.

Every word has a restaurant for the words that follow it, and all these share one parent restaurant.
Customers (tokens) sit at tables by the Chinese restaurant process; each table sends one customer to the
parent, so a word that follows many words weighs more there than one that often follows the same. The
parent's own tables draw from all known words and the unknown one alike.

The model is a table of word pairs that grows with the corpus. Seatings are drawn by Gibbs sampling for all
pairs at once: a pair needs to know only how many tables its restaurant had in the sweep before, so that a
restaurant of any size is spread over many tasks. After each word, the probabilities of all known words and of
the unknown word add up to one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.hashing import mix, word_hashes
from tillroll.llm.staging import Staging

#: Stands before the first and after the last word of a document.
END = np.uint64(0xE2D0F7E57)
STRENGTH = 1.0
#: Sweeps over all restaurants, and seatings of the last one that are averaged.
SWEEPS, SAMPLES = 3, 5


def tokens(text: str | None) -> np.ndarray:
    return np.append(word_hashes(text), END)


def held_out(key: str = "doc_id") -> Column:
    """A fifth of all documents, which the model doesn't learn from."""
    return F.crc32(F.col(key).cast("string")) % 5 == 1


def token_pairs(texts: list[str | None]) -> tuple[np.ndarray, ...]:
    """Each token of the texts with the one before it, and the number of its text."""
    found = [tokens(text) for text in texts]
    before = [np.concatenate((own[-1:], own[:-1])) for own in found]
    return np.concatenate(before), np.concatenate(found), np.repeat(np.arange(len(found)), [len(own) for own in found])


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of all documents, counted in those that are learned from."""
    for batch in batches:
        if batch.num_rows:
            before, own, text = token_pairs(batch["text"].to_pylist())
            learned = np.array(batch["train"].to_pylist(), float)[text]
            _, at, which = np.unique(mix(before) + own, return_index=True, return_inverse=True)
            yield pa.RecordBatch.from_pydict({
                "context": before[at].view(np.int64), "word": own[at].view(np.int64),
                "n": np.bincount(which, learned, len(at)).astype(np.int64),
            })


def _document_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            before, own, text = token_pairs(batch["text"].to_pylist())
            yield pa.RecordBatch.from_pydict({
                "id": batch["id"].take(pa.array(text)), "context": before.view(np.int64), "word": own.view(np.int64),
            })


def seat(customers: np.ndarray, others: np.ndarray, parent: np.ndarray, discount: float, rng) -> np.ndarray:
    """Tables for each dish, given the tables that ``others`` take up in its restaurant.

    Customers come one after the other; to a dish with over a hundred they come in groups of a hundredth.
    """
    tables = np.ones(len(customers))
    seated = np.ones(len(customers))
    going = np.flatnonzero(customers > 1)
    while len(going):
        group = np.minimum(np.maximum(1, seated[going] // 100), customers[going] - seated[going]).astype(np.int64)
        new = (STRENGTH + discount * (others[going] + tables[going])) * parent[going]
        tables[going] += rng.binomial(group, new / (new + seated[going] - discount * tables[going]))
        seated[going] += group
        going = going[seated[going] < customers[going]]
    return tables


def discount_of(once: int, twice: int) -> float:
    """The discount that suits how many things were counted once and twice."""
    return min(0.95, max(0.05, once / (once + 2 * twice))) if once else 0.5


def _seat_all(discount: float, samples: int, seed: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Draws new tables, on average over ``samples``; the first key of a batch seeds its draws."""
        for batch in batches:
            if batch.num_rows:
                rng = np.random.default_rng([seed, batch[0][0].as_py() % 2**64])
                customers, others, above = (batch[c].to_numpy().astype(float) for c in ("n", "others", "above"))
                drawn = sum(seat(customers, others, above, discount, rng) for _ in range(samples)) / samples
                kept = {c: batch[c] for c in batch.schema.names if c not in ("others", "above", "tables")}
                yield pa.RecordBatch.from_pydict(kept | {"tables": drawn})
    return rows


def _discount(counts: DataFrame, column: str) -> float:
    return discount_of(*counts.agg(F.count_if(F.col(column) == 1), F.count_if(F.col(column) == 2)).first())


def _with_tables(own: DataFrame, key: str, seated: DataFrame) -> DataFrame:
    """Adds all tables of a restaurant or of a word; a pair seen once always has one."""
    drawn = seated.groupBy(key).agg(F.sum("tables").alias("drawn"))
    return own.join(drawn, key, "left").withColumn("tables", F.col("single") + F.coalesce("drawn", F.lit(0.0))).drop("drawn")


def _parent(words: DataFrame, kinds: int, staging: Staging, sweep: int) -> tuple[DataFrame, float]:
    """The parent's probability of each known word (``word``, ``count``, ``above``) and of the unknown word."""
    discount, each = _discount(words, "tables"), 1 / (kinds + 1)
    customers = words.select("word", "count", F.col("tables").alias("n"))
    seated = staging.put(
        customers.withColumns({"others": F.lit(kinds - 1.0), "above": F.lit(each)}).sortWithinPartitions("word")
        .mapInArrow(_seat_all(discount, 1, sweep), "word long, count long, n double, tables double"), f"parent-{sweep}",
    )
    total, tables = seated.agg(F.coalesce(F.sum("n"), F.lit(0.0)), F.coalesce(F.sum("tables"), F.lit(0.0))).first()
    unknown = (STRENGTH + discount * tables) / (STRENGTH + total) * each
    return seated.select("word", "count", ((F.col("n") - discount * F.col("tables")) / (STRENGTH + total) + unknown).alias("above")), unknown


def fit_pairs(cells: DataFrame, staging: Staging) -> tuple[DataFrame, int, int]:
    """The probability ``chance`` of each pair in ``cells`` (context, word, n); the tokens and the words learned from.

    Pairs with ``n`` 0 are judged like the others. ``count`` is how often the word was seen at all.
    """
    seen = cells.where("n > 0")
    single = F.count_if(F.col("n") == 1).alias("single")
    words = staging.put(seen.groupBy("word").agg(F.sum("n").alias("count"), single), "words")
    contexts = staging.put(seen.groupBy("context").agg(F.sum("n").alias("customers"), single), "contexts")
    total, kinds = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    discount = _discount(seen, "n")
    seated = seen.where("n > 1").withColumn("tables", F.lit(1.0))
    for sweep in range(SWEEPS):
        parent, unknown = _parent(_with_tables(words, "word", seated), kinds, staging, sweep)
        restaurants = _with_tables(contexts, "context", seated).select("context", F.col("tables").alias("all"))
        asked = (
            seated.join(restaurants, "context").join(parent.select("word", "above"), "word")
            .select("context", "word", "n", "above", (F.col("all") - F.col("tables")).alias("others"))
            .sortWithinPartitions("context", "word")
        )
        draw = _seat_all(discount, SAMPLES if sweep == SWEEPS - 1 else 1, sweep)
        seated = staging.put(asked.mapInArrow(draw, "context long, word long, n long, tables double"), f"seated-{sweep}")
        if sweep:
            staging.drop(f"seated-{sweep - 1}")
            staging.drop(f"parent-{sweep - 1}")
    restaurants = _with_tables(contexts, "context", seated).select(
        "context", (STRENGTH + F.col("customers")).alias("size"), (STRENGTH + discount * F.col("tables")).alias("open")
    )
    size = F.coalesce("size", F.lit(STRENGTH))
    own = F.when(F.col("n") > 0, F.col("n") - discount * F.col("tables")).otherwise(0.0)
    # A pair seen once has one table, so that most pairs needn't be looked up among the seated ones.
    pairs = cells.where("n <= 1").select("context", "word", "n", F.lit(1.0).alias("tables")).unionByName(seated)
    return (
        pairs.join(restaurants, "context", "left").join(parent, "word", "left")
        .select("context", "word", "n", F.coalesce("count", F.lit(0)).alias("count"),
                ((own + F.coalesce("open", F.lit(STRENGTH)) * F.coalesce("above", F.lit(unknown))) / size).alias("chance"))
    ), total, kinds


def score_documents(docs: DataFrame, train: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores all documents with a model of those for which ``train`` is true.

    Gives ``key``, ``n_tokens``, ``n_known`` (tokens that occur in the training documents),
    ``train_tokens``, ``base_score`` and ``score``: base-10 logarithms of the text's probability under
    smoothed word frequencies and under this model. A text is lower-cased in ASCII and parted by white
    space, and its end counts as a token, so that null and empty texts have one. The perplexity is
    ``10 ** (-score / n_tokens)``. Rows that share a key count as one document.
    """
    staging = Staging(docs.sparkSession, "language-model")
    every = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    cells = staging.put(
        every.select("text", "train").mapInArrow(_count_pairs, "context long, word long, n long")
        .groupBy("context", "word").agg(F.sum("n").alias("n")), "cells",
    )
    model, total, kinds = fit_pairs(cells, staging)
    pair = F.xxhash64("context", "word").alias("pair")
    judged = staging.put(model.select(pair, "count", F.log10("chance").alias("score")), "judged")
    staging.drop("cells")
    asked = every.select("id", "text").mapInArrow(_document_pairs, "id long, context long, word long").select("id", pair)
    base = F.log10((F.col("count") + 0.5) / (total + 0.5 * (kinds + 1)))
    return asked.join(judged, "pair").groupBy("id").agg(
        F.count("*").alias("n_tokens"), F.count_if(F.col("count") > 0).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        F.sum(base).alias("base_score"), F.sum("score").alias("score"),
    ).withColumnRenamed("id", key)


def perplexity_report(docs: DataFrame) -> DataFrame:
    """Scores of all documents under a model of four fifths of them."""
    scores = score_documents(docs.select("doc_id", "text"), ~held_out())
    return scores.withColumn("held_out", held_out()).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
