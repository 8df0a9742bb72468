"""Operators that compare documents with each other, against brute force. All texts are made up here."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import embedding_duplicates, language_model, mixing, near_duplicates, repeats
from tillroll.llm.components import connected_components
from tillroll.llm.staging import Staging

DOCS = "doc_id long, text string, signature string"


@pytest.fixture(scope="module")
def texts():
    """Documents with exact and near copies, shared passages, and odd rows."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(400)]
    some = lambda n: rng.choices(words, k=n)
    passage = " ".join(some(40))
    rows = [" ".join(some(rng.randint(1, 120))) for _ in range(60)]
    for source in range(12):
        for changes in (0, 1, 2, 4, 8):
            copy = rows[source].split()
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append(" ".join(copy))
    rows += [f"{' '.join(some(9))} {passage} {' '.join(some(9))}" for _ in range(6)]
    return list(enumerate([*rows, None, "", " \t\n", "One two", "one TWO", "ha " * 400, "ha " * 300, "é" * 60, "é" * 40]))


def groups(nodes, linked):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in linked:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {n: root(n) for n in nodes}


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicates(spark, texts, size):
    sets = {}
    for i, text in texts:
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(own[k:k + size]) for k in range(max(1, len(own) - size + 1))} if own else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = groups(sets, links)
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], DOCS)
    got = near_duplicates.near_duplicate_groups(docs, words=size).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(sets[i]), expected[i]) for i in sets}
    kept = near_duplicates.drop_near_duplicates(docs, words=size)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(expected.values())
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_documents_with_scattered_changes_both_stay(spark):
    words = [f"w{i}" for i in range(1000)]
    changed = [f"x{i}" if i % 40 == 20 else w for i, w in enumerate(words)]  # 25 words: 0.82 by fours, 0.78 by fives
    docs = spark.createDataFrame([(1, " ".join(words), "x"), (2, " ".join(changed), "x")], DOCS)
    assert near_duplicates.drop_near_duplicates(docs).count() == 2
    assert near_duplicates.drop_near_duplicates(docs, words=4).count() == 1


def test_parities_never_show_more_than_differs():
    rng = np.random.default_rng(5)
    for size, changed in ((1, 1), (40, 3), (300, 60), (5000, 900)):
        hashes = rng.integers(0, 2**64, size + changed, np.uint64)
        one, two = near_duplicates.parity(hashes[:size]), near_duplicates.parity(hashes[changed:])
        bits = sum(int(x).bit_count() for x in (one ^ two).view(np.uint64))
        assert 0 < bits <= 2 * min(size, changed)
    assert not near_duplicates.parity(hashes[:0]).any()


def test_repeats(spark, texts):
    first, expected = {}, {}
    for i, text in texts:
        data = (text or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - 49):
            if first.setdefault(data[k:k + 50], i) < i:
                gone[k:k + 50] = [True] * 50
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        rest = bytes(b for b, g in zip(data, gone) if not g)
        expected[i] = (len(data), sum(gone), runs, hashlib.sha256(rest).hexdigest())
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], DOCS)
    assert {r[0]: tuple(r)[1:] for r in repeats.repeats_report(docs).collect()} == expected
    rest = {r["doc_id"]: r["text"] for r in repeats.drop_repeats(docs).collect()}
    assert all(rest[i] == t for i, t in texts if expected[i][1] == 0)
    assert not any(i in rest for i, e in expected.items() if e[0] and e[0] == e[1])
    assert repeats.repeats_report(docs.limit(0)).count() == 0


def test_suffixes_are_sorted():
    random = np.random.default_rng(1)
    for size, letters in ((1, 1), (300, 1), (300, 2), (500, 60)):
        text = np.append(random.integers(1, letters + 1, size), 0)
        assert repeats.suffix_order(text).tolist() == sorted(range(size + 1), key=lambda i: text[i:].tolist())


def test_an_anchor_with_much_text_is_spread_over_tasks(spark, monkeypatch):
    # One short line in every document, each time with other text around it; two documents share more than that.
    rng = random.Random(3)
    some = lambda: "".join(rng.choices("abcdefgh ", k=60))
    line = "Printed on recycled paper, 2019."
    rows = [(i, some() + line + some(), "x") for i in range(200)]
    rows.append((200, some() + rows[7][1][40:110] + some(), "x"))
    docs = spark.createDataFrame(rows, DOCS)
    indexed = []
    for size in (repeats.INDEX_BYTES, 2000):
        monkeypatch.setattr(repeats, "INDEX_BYTES", size)
        by_string = repeats.repeats_by_string
        monkeypatch.setattr(repeats, "repeats_by_string", lambda owned: indexed.append(owned.count()) or by_string(owned))
        found = {r["doc_id"]: (r["starts"], r["ends"]) for r in repeats.find_repeats(docs).collect() if r["starts"]}
        assert found == {200: ([60], [130])}
        monkeypatch.setattr(repeats, "repeats_by_string", by_string)
    assert indexed[0] == 0 and indexed[1] >= 100


def test_embeddings(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "LEAF", 20)
    monkeypatch.setattr(embedding_duplicates, "BLOCK", 30)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 16))
    vectors = [centres[i % 40 if i % 3 else 0] + 0.25 * rng.standard_normal(16) for i in range(300)]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    rows += [(300, None, 0), (301, [0.0] * 16, 0), (302, [float("nan")] * 16, 0), (303, [None] * 16, 1), (304, rows[0][1], None), (305, [1.0], 1)]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows[:300]}
    links = [(a, b) for a in unit for b in unit if a < b and a % 2 == b % 2 and unit[a] @ unit[b] >= 0.93]
    assert len(links) > 100
    count, expected = Counter(n for link in links for n in link), groups([r[0] for r in rows], links)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embedding_duplicates.duplicate_vectors(table).collect()}
    found = sum(n for n, _ in got.values()) / 2
    assert found >= 0.99 * len(links) and all(n <= count[i] for i, (n, _) in got.items())
    if found == len(links):
        assert got == {i: (count[i], expected[i]) for i in expected}


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 150)] + [(5, 5), (3, 2), (2, 3), (None, 1)]
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 10 for i in range(10, 61)}, **{i: 100 for i in range(100, 150)}, 5: 5, 2: 2, 3: 2}


def test_language_model(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], DOCS)
    own = {i: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + ["\n"] for i, t in texts}
    counts = Counter(w for i, ws in own.items() if zlib.crc32(str(i).encode()) % 5 != 1 for w in ws)
    total, kinds = sum(counts.values()), len(counts)
    got = {r["doc_id"]: r for r in language_model.perplexity_report(docs).collect()}
    for i, ws in own.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in ws)
        row = got[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(ws), sum(w in counts for w in ws), total)
        assert row["base_score"] == pytest.approx(base) and row["score"] < 0
    held = [r for r in got.values() if r["held_out"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_language_model_learns_what_follows_every_word(spark):
    rows = [(i, " ".join(f"a{k} b{k}" for k in range(i % 10, 10_000, 10)), "x") for i in range(40)]
    docs = spark.createDataFrame(rows, DOCS)
    for row in language_model.score_documents(docs, F.col("doc_id") < 30).where("doc_id >= 30").collect():
        assert row["score"] > 0.7 * row["base_score"]  # each word follows from the one before


def test_chances_after_a_word_add_up_to_one(spark):
    counts = {("a", "b"): 5, ("a", "c"): 1, ("b", "a"): 3, ("c", "a"): 1, ("b", "c"): 2}
    number = {"a": 1, "b": 2, "c": 3, "unknown": 4}
    cells = spark.createDataFrame(
        [(number[x], number[y], counts.get((x, y), 0)) for x in number for y in number], "context long, word long, n long"
    )
    model, total, kinds = language_model.fit_pairs(cells, Staging(spark, "test"))
    assert (total, kinds) == (12, 3)
    assert all(r[1] == pytest.approx(1) for r in model.groupBy("context").agg(F.sum("chance")).collect())


def test_pairs_seen_once_are_judged_without_looking_up_pairs(spark):
    cells = spark.createDataFrame([(1, 2, 3), (1, 3, 1), (2, 1, 0)], "context long, word long, n long")
    model, _, _ = language_model.fit_pairs(cells, Staging(spark, "test"))
    plan = model._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftOuter" in plan and not re.search(r"context#\d+L = context#\d+L\) AND \(word", plan)
    assert sorted((r.context, r.word, r.n) for r in model.collect()) == [(1, 2, 3), (1, 3, 1), (2, 1, 0)]


@pytest.mark.parametrize("weights", [
    {"a": 0.5, "b": 0.3, "c": 0.15, None: 0.05},
    {"a": 2 ** 0.5, "b": 3 ** 0.5, "c": 0.0004, None: 0.1},
    {f"s{i}": (i + 1) ** 0.5 for i in range(1500)},
])
def test_schedule_stays_within_a_block_of_every_target(weights):
    total, length = sum(weights.values()), 30_000
    served = Counter()
    for source, number, slot in mixing.schedule(weights, dict.fromkeys(weights, length)):
        if slot == length:
            break
        assert number == served[source]
        served[source] += 1
        assert abs(served[source] - (slot + 1) * weights[source] / total) < 1 + 1e-6
        if slot % 997 == 0:
            assert all(abs(served[s] - (slot + 1) * w / total) < 1 + 1e-6 for s, w in weights.items())
    assert sum(served.values()) == length


def test_mixture_of_many_sources(spark):
    docs = spark.createDataFrame([(i, "x" * 10, f"s{i % 1200}") for i in range(2400)], "doc_id long, text string, source string")
    order = mixing.mixture_order(docs, mixing.tempered_weights(docs), block_chars=10).collect()
    assert sorted(r["slot"] for r in order) == list(range(2400))


def test_mixture_keeps_all_documents(spark, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP_DOCS", 10)
    rows = [(i, "x" * (i % 50), None if i % 7 == 0 else f"s{i % 3}") for i in range(300)] + [(300, None, "s0"), (300, None, "s0")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = mixing.tempered_weights(docs)
    mixed = mixing.mix_sources(docs, weights, block_chars=100).collect()
    assert sorted(r["doc_id"] for r in mixed) == sorted(r[0] for r in rows)
    assert [(r["slot"], r["place"]) for r in mixed] == sorted((r["slot"], r["place"]) for r in mixed)
    assert mixing.mix_sources(docs.limit(0), {}).count() == 0
    with pytest.raises(ValueError):
        mixing.mix_sources(docs, {"s0": 1.0})
