"""Shingle joins, vector codes and importance draws, held against brute force."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from llm.corpus import documents, prose, texts
from tendero.llm import jaccard_join, resampling, vector_codes


def shingles_by_hand(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    return {tuple(words[i:i + 3]) for i in range(len(words) - 2)} or ({tuple(words)} if words else set())


def components_by_hand(rows: list[str | None], percent: int) -> dict[int, tuple[int, int]]:
    sets = [shingles_by_hand(text) for text in rows]
    root = list(range(len(rows)))

    def top(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    for b, right in enumerate(sets):
        for a, left in enumerate(sets[:b]):
            if left and right and 100 * len(left & right) >= percent * len(left | right):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {at: (len(found), top(at)) for at, found in enumerate(sets)}


def near_copies(n_words: int, copies: int, seed: int, most_edits: int) -> list[str]:
    rng = random.Random(seed)
    base = prose("en", n_words, seed).split()
    found = []
    for _ in range(copies):
        words = list(base)
        for _ in range(rng.randint(0, most_edits)):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(30)}"
        found.append(" ".join(words))
    return found


@pytest.fixture
def shared_passages() -> list[str | None]:
    common = prose("de", 40, 500)
    return [*texts()[:34], *near_copies(120, 60, 70, 7), *near_copies(60, 40, 71, 3),
            *(common + prose("en", 30 + at, 600 + at) for at in range(20)), "one", "ONE", "two  WORDS", None]


def test_documents_with_nearly_the_same_shingles(spark, shared_passages):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.jaccard_components(
        documents(spark, shared_passages), shingle_words=3, percent=90).collect()}
    expected = components_by_hand(shared_passages, 90)
    assert got == expected
    assert len({root for _, root in expected.values()}) < len(expected) - 30


def test_shingle_join_in_slices_with_frequent_shingles(spark, shared_passages, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SLICE", 7)
    monkeypatch.setattr(jaccard_join, "OFTEN", 2)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.jaccard_components(
        documents(spark, shared_passages), shingle_words=3, percent=80).collect()}
    assert got == components_by_hand(shared_passages, 80)


def test_shingle_join_with_null_and_repeated_ids(spark):
    text = prose("en", 50, 1)
    docs = spark.createDataFrame([(None, text), (5, text), (5, "other words here"), (5, text + " more"),
                                  (None, None), (3, "")], "doc_id int, text string")
    got = jaccard_join.jaccard_components(docs, shingle_words=3, percent=90).collect()
    assert sorted((str(r["doc_id"]), r["n_shingles"], str(r["component_id"])) for r in got) == [
        ("3", 0, "3"), ("5", 1, "5"), ("5", 48, "5"), ("5", 49, "5"), ("None", 0, "None"), ("None", 48, "5")]


def test_near_copies_meet_in_few_blocks_of_the_shingle_join(spark):
    words = prose("en", 900, 81).split()
    near = [*words[:400], "edit1", *words[400:]]
    quoted = words[:300]  # shares shingles, but is too short to be linked
    docs = documents(spark, [" ".join(row) for row in (words, near, quoted)]).select(F.col("doc_id").alias("id"), "text")
    join = jaccard_join.Join(docs, 3, 90)
    found = join.blocks.join(join.sets.select("place", "id"), "place").groupBy("token").agg(
        F.sort_array(F.collect_list("id")).alias("ids")).collect()
    # one block for the shingles that only the long texts have, and one for those of all three
    assert [row["ids"] for row in found] == [[0, 1], [0, 1]]


def test_sketches_never_overstate_how_far_sets_are_apart():
    rng = np.random.default_rng(8)
    described = jaccard_join.describe(pd.DataFrame({"shingle": np.empty(0, np.uint64), "n": []}), 3, 90)
    words = [f"w{x}" for x in rng.integers(0, 10**6, 9000)]
    rows = [" ".join([*words[:size], *(f"x{x}" for x in rng.integers(0, 999, size // 20))])
            for size in (1, 3, 40, 1100, 1150, 1190, 1210, 1300, 5000, 9000)]
    found = [described(row) for row in rows]
    sketches = np.frombuffer(b"".join(row[4] for row in found), np.uint8).reshape(len(rows), -1)
    apart = jaccard_join.sketched_apart(sketches, np.array([row[0] for row in found]) >= jaccard_join.LARGE)
    a, b = np.triu_indices(len(rows), 1)
    sets = [set(jaccard_join.shingle_hashes(row, 3).tolist()) for row in rows]
    exact = np.array([len(sets[x] ^ sets[y]) for x, y in zip(a, b)])
    assert (apart(a, b) <= exact).all() and (apart(a, b) > exact / 8).all()


def test_nearest_entries_equal_a_full_search():
    rng = np.random.default_rng(5)
    for spread in (3, 1000):
        entries = rng.integers(-spread, spread, (40, 4))
        entries[7] = entries[30]
        parts = np.concatenate([rng.integers(-spread, spread, (500, 4)), entries])
        distances = ((parts[:, None] - entries[None]) ** 2).sum(2)
        index, best = vector_codes.nearest(parts, entries)
        assert (index == distances.argmin(1)).all() and (best == distances.min(1)).all()


def codes_by_hand(vectors: dict[int, list[float]], entries: int, rounds: int) -> tuple[dict, list]:
    scaled = {key: [math.floor(1024 * x) for x in vector] for key, vector in vectors.items()}
    width = len(next(iter(scaled.values()))) // 4
    parts = {key: [vector[i * width:(i + 1) * width] for i in range(4)] for key, vector in scaled.items()}
    books = [[parts[key][i] for key in sorted(parts)[:entries]] for i in range(4)]

    def assign() -> dict:
        return {key: [min((sum((a - b) ** 2 for a, b in zip(part, entry)), at) for at, entry in enumerate(book))
                      for part, book in zip(own, books)] for key, own in parts.items()}

    for _ in range(rounds):
        found = assign()
        for i, book in enumerate(books):
            for at in range(len(book)):
                mine = [parts[key][i] for key in parts if found[key][i][1] == at]
                if mine:
                    book[at] = [sum(column) // len(mine) for column in zip(*mine)]
    return {key: (bytes(at for _, at in own), sum(d for d, _ in own)) for key, own in assign().items()}, books


def test_vector_codes(spark):
    rng = random.Random(9)
    vectors = {key: [rng.gauss(0, 0.2) for _ in range(8)] for key in range(10, 90)}
    vectors |= {key: vectors[10] for key in (91, 92)}
    odd = [(1, None), (2, []), (3, [0.1] * 7 + [None]), (4, [math.nan] * 8), (5, [math.inf] + [0.0] * 7),
           (200, [0.1] * 4), (201, [1e30] + [0.0] * 7), (202, [0.1] * 9)]
    frame = spark.createDataFrame([(key, vector, "x", 1) for key, vector in [*vectors.items(), *odd]],
                                  "vec_id long, embedding array<double>, code string, _c int").repartition(5)
    books = vector_codes.train(frame, n_entries=16)
    expected, books_by_hand = codes_by_hand(vectors, 16, 4)
    assert books.tolist() == books_by_hand
    got = vector_codes.compress(frame.drop("code"), books).collect()
    assert {r["vec_id"]: (bytes(r["code"]), r["error"]) for r in got} == expected


def test_vector_codes_without_vectors(spark):
    frame = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert vector_codes.compress(frame, vector_codes.train(frame)).count() == 0


def features_by_hand(text: str | None) -> list[int]:
    lowered = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return [crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def draws_by_hand(rows: list[str | None], target: list[str | None], percent: int) -> dict[int, tuple]:
    corpus, wanted = (Counter(x for text in some for x in features_by_hand(text)) for some in (rows, target))
    size, of_target = corpus.total(), wanted.total()
    found = {}
    for at, text in enumerate(rows):
        own = features_by_hand(text)
        weight = sum(math.floor(1000 * math.log((wanted[x] + 1) * (size + 10_000)
                                                / ((corpus[x] + 1) * (of_target + 10_000)))) for x in own)
        h = int(hashlib.sha256(f"42:{at}".encode()).hexdigest()[:8], 16)
        found[at] = (len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    large = [at for at, own in found.items() if own[0] >= 57]  # 20 words have 57 n-grams
    drawn = sorted(large, key=lambda at: (-found[at][2], at))[:len(large) * percent // 100]
    return {at: (*own, drawn.index(at) + 1 if at in drawn else None) for at, own in found.items()}


@pytest.mark.parametrize("at_once", [300, 2_000_000])
def test_importance_draws(spark, monkeypatch, at_once):
    monkeypatch.setattr(resampling, "AT_ONCE", at_once)
    rows, target = [*texts(), "a\x00b--c"], [prose("fr", 300, 900), None, "one two"]
    got = resampling.resample(documents(spark, rows).repartition(6), documents(spark, target), percent=30)
    assert {r["doc_id"]: tuple(r)[1:] for r in got.collect()} == draws_by_hand(rows, target, 30)


def test_draws_prefer_the_targets_language(spark):
    rows = [prose(lang, 100, seed) for seed in range(1000, 1040) for lang in ("en", "de", "fr")]
    target = documents(spark, [prose("de", 2000, 1)])
    drawn = resampling.resample(documents(spark, rows), target, percent=20).where("rank IS NOT NULL").collect()
    assert len(drawn) == 24 and all(row["doc_id"] % 3 == 1 for row in drawn)


def test_draws_from_empty_tables(spark):
    empty = documents(spark, [])
    assert resampling.resample(empty, documents(spark)).count() == 0
    large = sum(len(features_by_hand(text)) >= 57 for text in texts())
    assert resampling.resample(documents(spark), empty).where("rank IS NOT NULL").count() == large // 20 > 0
    assert jaccard_join.jaccard_components(empty).count() == 0


def test_slices_keep_every_text():
    values = pa.array(["x" * 10, None, "y" * 5_000_000, "", "z"])
    assert [t for some in resampling.slices(values) for t in some.to_pylist()] == [
        "" if v is None else v for v in values.to_pylist()]
    assert list(resampling.slices(pa.array([], pa.string()))) == []


def test_positions_follow_the_order(spark):
    rows = spark.range(1000).select((F.col("id") * 7919 % 1000 % 300).alias("x"), "id").repartition(7)
    got = resampling.with_positions(rows, F.desc("x"), F.col("id")).orderBy("position").collect()
    assert [r["position"] for r in got] == list(range(1, 1001))
    assert [(r["x"], r["id"]) for r in got] == sorted(((r["x"], r["id"]) for r in got), key=lambda r: (-r[0], r[1]))
