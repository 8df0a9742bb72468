"""Toxicity of documents, judged by clause.

Words are read as symbols (insult, threat, target, negation, reported speech), and a cascade of small
finite-state transducers rewrites them: one marks what is negated, one what is reported, one what is
aimed at somebody. The composed machine reads each document once and counts the clauses it matched by
kind. Weights for these kinds, and the stems that count as insults, are learned from labelled documents.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of each symbol in English, French, German and Spanish. Learned stems and plurals are added to the insults.
WORDS = {
    "insult": "idiot idiotic moron moronic imbecile cretin halfwit dimwit nitwit dunce fool dumb dumbass stupid brainless "
              "scum scumbag lowlife loser trash garbage filth vermin maggot parasite clown buffoon pathetic worthless useless "
              "disgusting despicable repulsive vile coward liar creep pervert weirdo freak psycho lunatic bastard bitch "
              "asshole arsehole jackass dickhead prick twat wanker tosser bellend shithead douchebag slut whore bigot hypocrite "
              "crétin imbécile connard connasse conne salaud salope abruti débile ordure enfoiré enculé bouffon minable "
              "dummkopf arschloch arschlöcher idioten trottel vollidiot depp blödmann schwachkopf mistkerl drecksack schlampe "
              "wichser abschaum versager hurensohn miststück "
              "idiota estúpido estúpida imbécil imbéciles pendejo pendeja gilipollas cabrón cabrona cabrones tonto tarado "
              "basura escoria puta inútil",
    "threat": "kill murder strangle slaughter tuerai tuer umbringen töten mataré matar",
    "target": "you your youre he she they them tu vous toi ton du dich dein ihr sie tú usted ustedes",
    "negation": "not never no isnt arent dont ne pas jamais nicht kein keine nie nunca jamás",
    "report": "said says called wrote quoted claimed reported dit sagte schrieb dijo escribió",
}
EVENTS = ("insult", "threat")
#: What is counted for each document: matched clauses of both kinds, then those with each mark.
FEATURES = ("insult", "threat", "aimed", "negated", "reported")
#: Weights, bias last, that hold as far as the labelled documents don't say otherwise.
PRIOR = np.array([2.0, 2.0, 0.5, -1.0, -1.0, -2.5])

#: Labelled toxic documents that a stem has to be in, and how many stems chance may bring in.
LEAST, BY_CHANCE = 5, 0.01

TOKENS = re.compile(r"[^\W\d_]+|[.!?;:\n]")
STEM_LENGTHS = range(4, 9)


def stems_of(word: str) -> list[str]:
    """What a word can be recognised by: its beginnings, and the whole word marked by a closing ``$``."""
    return [word[:n] for n in STEM_LENGTHS if n <= len(word)] + [word + "$"]


@dataclass(frozen=True)
class Transducer:
    """Arcs from (state, symbol) to (state, symbol). Without an arc the symbol and the state stay."""

    arcs: dict[tuple[int, str], tuple[int, str]]

    def step(self, state: int, symbol: str) -> tuple[int, str]:
        return self.arcs.get((state, symbol), (state, symbol))


def marker(trigger: str, mark: str, reach: int, symbols: set[str]) -> Transducer:
    """Puts ``mark`` on events up to ``reach`` words after a trigger in the same clause."""
    arcs = {}
    for state in range(reach + 1):
        for symbol in symbols:
            after = max(0, state - 1)
            if symbol == "end":
                arcs[state, symbol] = (0, symbol)
            elif symbol == trigger:
                arcs[state, symbol] = (reach, "word")
            elif state and symbol.split("+")[0] in EVENTS:
                arcs[state, symbol] = (after, f"{symbol}+{mark}")
            else:
                arcs[state, symbol] = (after, symbol)
    return Transducer(arcs)


def compose(cascade: list[Transducer], alphabet: set[str]) -> dict[tuple[int, str], tuple[int, str]]:
    """One machine that feeds each symbol through the cascade; its states are numbered from 0."""
    start = (0,) * len(cascade)
    numbers, todo, arcs = {start: 0}, [start], {}
    while todo:
        states = todo.pop()
        for first in alphabet:
            symbol, after = first, []
            for machine, state in zip(cascade, states):
                state, symbol = machine.step(state, symbol)
                after.append(state)
            if (target := tuple(after)) not in numbers:
                numbers[target] = len(numbers)
                todo.append(target)
            arcs[numbers[states], first] = (numbers[target], symbol)
    return arcs


def grammar() -> dict[tuple[int, str], tuple[int, str]]:
    alphabet = {"word", "end", *WORDS}
    cascade = []
    for trigger, mark, reach in (("negation", "negated", 3), ("report", "reported", 12), ("target", "aimed", 5)):
        marked = {s + m for s in EVENTS for m in ("", "+negated", "+reported", "+negated+reported")}
        cascade.append(marker(trigger, mark, reach, alphabet | marked))
    return compose(cascade, alphabet)


class ClauseCounter:
    """Counts matched clauses of a text with the composed grammar and a lexicon of stems."""

    def __init__(self, stems: frozenset[str]):
        self.arcs = grammar()
        self.words = {f"{word}s": "insult" for word in WORDS["insult"].split()}
        self.words |= {word: symbol for symbol, words in WORDS.items() for word in words.split()}
        self.stems = stems
        self.known: dict[str, str] = {}

    def symbol(self, token: str) -> str:
        if len(self.known) > 100_000:  # a cache: what it forgets is looked up again
            self.known = {}
        found = self.words.get(token) or (
            "end" if not token.isalpha() else
            "insult" if any(stem in self.stems for stem in stems_of(token)) else "word"
        )
        self.known[token] = found
        return found

    def count(self, text: str | None) -> list[float]:
        tokens = TOKENS.findall((text or "").lower())
        symbols = [self.known.get(t) or self.symbol(t) for t in tokens]
        totals = dict.fromkeys(FEATURES, 0)
        if any(event in symbols for event in EVENTS):
            state, clause = 0, set()
            for symbol in (*symbols, "end"):
                state, out = self.arcs[state, symbol]
                if out == "end":
                    for name in clause:
                        totals[name] += 1
                    clause = set()
                elif out != "word" and out.split("+")[0] in EVENTS:
                    clause.update(out.split("+"))
        return [float(np.log1p(n)) for n in totals.values()]


@dataclass(frozen=True)
class ToxicityModel:
    stems: frozenset[str]
    weights: tuple[float, ...]  # one for each of FEATURES, then the bias


def stem_contexts(text: str | None) -> dict[str, int]:
    """The stems of a text, each with one bit (of 62) for every word that it follows."""
    found: dict[str, int] = {}
    before = ""
    for token in TOKENS.findall((text or "").lower()):
        if token.isalpha():
            bit = 1 << zlib.crc32(before.encode()) % 62
            for stem in stems_of(token):
                found[stem] = found.get(stem, 0) | bit
        before = token
    return found


def _count_stems(rows: DataFrame, wanted: frozenset[str] | None) -> dict[str, int]:
    """Documents that hold each stem.

    With ``wanted`` None these are the stems that at least LEAST rows hold and that follow several
    different words. Copies of one document repeat its words in one context, an insult has many.
    """
    shared = rows.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple[int, int]] = {}  # documents and contexts of each stem
        for batch in batches:
            for text in batch["text"]:
                found = stem_contexts(text.as_py())
                for stem in found if shared.value is None else shared.value.intersection(found):
                    n, bits = held.get(stem, (0, 0))
                    held[stem] = n + 1, bits | found[stem]
        numbers = list(zip(*held.values())) or [(), ()]
        yield pa.RecordBatch.from_pydict({
            "stem": pa.array(held, pa.string()), "n": pa.array(numbers[0], pa.int64()), "contexts": pa.array(numbers[1], pa.int64()),
        })
        pa.default_memory_pool().release_unused()  # the worker lives on

    counted = (
        rows.select("text").mapInArrow(count, "stem string, n long, contexts long")
        .groupBy("stem").agg(F.sum("n").alias("n"), F.bit_count(F.bit_or("contexts")).alias("contexts"))
    )
    if wanted is None:
        varied = F.col("contexts") >= F.least(F.lit(20), F.col("n") / 2)
        counted = counted.where((F.col("n") >= LEAST) & varied)
    # Bounded by the number of labelled documents that are used.
    return {r["stem"]: r["n"] for r in counted.collect()}


def choose_stems(toxic: dict[str, int], clean: dict[str, int], n_toxic: int, n_clean: int, odds: float) -> frozenset[str]:
    """Stems whose share of toxic documents is ``odds`` times their share of clean ones, beyond chance.

    If toxic and clean documents held a stem alike, the probability of a count as high as the one found
    would be at most e to the power of minus its evidence (Chernoff's bound). All stems are tested at
    once, so the evidence has to grow with their number.

    A longer stem that is about as frequent stands for a shorter one, and a stem that begins with a
    chosen one is left out.
    """
    share = n_toxic / (n_toxic + n_clean)

    def evidence(n: int, other: int) -> float:
        return n * math.log(n / (n + other) / share) + (other * math.log(other / (n + other) / (1 - share)) if other else 0)

    needed = math.log(max(1, len(toxic)) / BY_CHANCE)
    good = {
        s for s, n in toxic.items()
        if n / n_toxic >= odds * (clean.get(s, 0) + 0.5) / max(1, n_clean) and evidence(n, clean.get(s, 0)) >= needed
    }
    vague = {s[:-1] for s in good if toxic[s] >= 0.9 * toxic.get(s[:-1], 0)}
    best = good - vague
    return frozenset(s for s in best if not any(s[:n] in best for n in range(STEM_LENGTHS[0], len(s))))


def fit_weights(features: np.ndarray, labels: np.ndarray, rounds: int = 25, trust: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton steps, held near the prior weights by ``trust``."""
    x = np.hstack([features, np.ones((len(features), 1))])
    w = PRIOR.copy()
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - labels) + trust * (w - PRIOR)
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + trust * np.eye(len(w)), gradient)
    return w


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_labels: int = 100_000, odds: float = 20.0
) -> ToxicityModel:
    """Learns insulting stems and clause weights from ``labels`` (doc_id, toxic as 0 or 1).

    At most about ``max_labels`` labelled documents are used, chosen by a hash of their id; more labels
    change neither the memory nor the time this takes. Null labels are left out. Without any label the
    built-in words and weights hold.
    """
    labels = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, max_labels / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id", F.lit("labelled")), F.lit(1_000_000)) < share * 1_000_000)
    # Bounded by max_labels: two numbers a row.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sizes = {r["toxic"]: r["count"] for r in chosen.groupBy("toxic").count().collect()}
    stems: frozenset[str] = frozenset()
    if sizes.get(1):
        toxic = _count_stems(rows.where("toxic = 1"), None)
        clean = _count_stems(rows.where("toxic = 0"), frozenset(toxic))
        stems = choose_stems(toxic, clean, sizes[1], sizes.get(0, 0), odds)
    seen = count_clauses(rows, stems).select("toxic", "clauses").toPandas()
    if seen.empty:
        return ToxicityModel(stems, tuple(PRIOR))
    weights = fit_weights(np.array(seen["clauses"].tolist()), seen["toxic"].to_numpy(float))
    return ToxicityModel(stems, tuple(weights.tolist()))


def count_clauses(docs: DataFrame, stems: frozenset[str]) -> DataFrame:
    """Adds ``clauses``: for each of FEATURES, the logarithm of one more than the matched clauses."""

    @F.arrow_udf("array<double>")
    def clauses(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = ClauseCounter(stems)
        for batch in batches:
            yield pa.array((counter.count(text.as_py()) for text in batch), pa.list_(pa.float64()))
        pa.default_memory_pool().release_unused()  # the worker lives on

    return docs.withColumn("clauses", clauses(F.col("text")))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Adds ``score``, from 0 to 1 and higher for toxic texts; null and empty texts match no clause.

    Columns named ``score`` and ``clauses`` are replaced; ``clauses`` holds what the score is made of.
    """
    *weights, bias = model.weights
    total = F.lit(bias) + sum(F.col("clauses")[i] * w for i, w in enumerate(weights))
    return count_clauses(docs, model.stems).withColumn("score", 1 / (1 + F.exp(-total)))


def training_fold(key: str = "doc_id"):
    """Whether a document's labels may be learned from; a fifth of all documents is held out."""
    return F.crc32(F.col(key).cast("string")) % 5 != 0


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score and verdict for every document, learned without the labels of the held-out fifth."""
    model = fit_toxicity(docs, labels.where(training_fold()))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", (~training_fold()).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, most: float = 0.5) -> DataFrame:
    """The documents that score below ``most``, as they came, whatever other columns they have."""
    model = fit_toxicity(docs, labels.where(training_fold()))
    aside = {name: f"__{name}_as_given" for name in ("score", "clauses")}
    kept = score_toxicity(docs.withColumnsRenamed(aside), model).where(F.col("score") < most).drop(*aside)
    return kept.withColumnsRenamed({given: name for name, given in aside.items()})
