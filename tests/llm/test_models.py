"""Trained operators: held-out accuracy, probabilities and scores by hand."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

import tendero.llm.word_scores
from llm.corpus import documents, prose, texts
from tendero.llm import context_tree, language_id, toxicity
from tendero.llm.word_scores import END, TEXT_WEIGHT, word_scores


def test_languages_of_held_out_texts(spark):
    rows = [(at, prose(lang, 40, at), lang) for at, lang in enumerate(["en", "de", "fr"] * 60)]
    rows += [(900, None, "en"), (901, "12 !", "en"), (902, "the", None)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert all(model.predict(prose(lang, 30, 1000 + at))["lang"] == lang
               for lang in ("en", "de", "fr") for at in range(20))
    got = {r["doc_id"]: r["p"] for r in documents(spark).select(
        "doc_id", language_id.language(F.col("text"), model).alias("p")).collect()}
    for at, text in enumerate(texts()):
        known = any(map(str.isalpha, text or ""))
        assert (got[at]["lang"] == "und") == (not known) and 0 <= got[at]["score"] <= 1


def test_language_model_without_labels(spark):
    model = language_id.train(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert model.predict("some text") == {"lang": "und", "score": 0.0}


def test_toxic_words_are_learnt(spark):
    # made up for the test: "vile..." and "foul..." words stand for insults
    def text(at: int) -> str:
        insults = [f"vile{'abc'[at % 3]}", "foulish"][:1 + at % 2] * (at % 3 + 1)
        return prose("en", 60, at) + " ".join(insults if at % 4 == 0 else [])

    rows = [(at, text(at), int(at % 4 == 0)) for at in range(600)] + [(700, None, 1), (701, "x", None)]
    model = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    verdicts = [model.predict(text(at))["toxic"] == (at % 4 == 0) for at in range(1000, 1200)]
    assert sum(verdicts) >= 195
    got = documents(spark).select(toxicity.severity(F.col("text"), model).alias("s")).select("s.*")
    assert got.where("severity BETWEEN 0 AND 3").count() == len(texts())
    assert not model.predict(None)["toxic"]


def test_byte_model_is_a_distribution_and_learns(spark):
    taught = documents(spark).select("text")
    lengths = context_tree.train(taught)
    assert np.exp2(-lengths.bits.astype(float)).sum(1) == pytest.approx(1, abs=1e-4)
    shared = spark.sparkContext.broadcast(lengths)
    bits = {r["doc_id"]: r["bits"] for r in documents(spark).select(
        "doc_id", context_tree.code_length(F.col("text"), shared).alias("bits")).collect()}
    assert bits[8] < 4 * len(texts()[8]) and bits[0] == bits[1]


def test_context_tree_weights_by_hand():
    """One context: the mixture of all depths, worked out with plain fractions."""
    # the byte 0 was seen 3 times, always after two bytes 0
    lengths = context_tree.code_lengths(np.array([0]), np.array([3]))
    seen = 1 / 2 * 3 / 4 * 5 / 6
    ones = (0 + 0.5) / (3 + 1)  # every depth saw the same, so the mixture is the estimate
    assert 2 ** -float(lengths.of(np.array([0]))[0]) == pytest.approx((1 - ones) ** 8, rel=1e-5)
    # after other bytes only the shallower contexts know anything
    stay_root = seen / 2 / (seen / 2 + (seen / 2 + seen / 2) / 2)
    zero = stay_root * (1 - ones) + (1 - stay_root) * 0.5
    assert 2 ** -float(lengths.of(np.array([7 << 16 | 7 << 8]))[0]) == pytest.approx(zero ** 8, rel=1e-5)


def tree_bits(counts: dict[bytes, int], lengths: context_tree.CodeLengths) -> Callable[[bytes], float]:
    """Code lengths of words by the tree's definition, one node at a time."""
    seen, longer = Counter(), defaultdict(set)

    def decisions(word: bytes) -> Iterator[tuple[bytes, int, int]]:
        for at, byte in enumerate(word + b" "):
            for bit in range(8):
                yield (b" " * 7 + word[:at])[-7:], 1 << bit | byte >> 8 - bit, byte >> 7 - bit & 1

    for word, c in counts.items():
        for context, decision, one in decisions(word):
            for depth in range(2, 8):
                seen[context[-depth:], decision, one] += c
                if depth < 7:
                    longer[context[-depth:], decision].add(context[-depth - 1:])

    def certain(chance: float) -> float:  # as far as a chance may be
        return min(max(chance, 1e-12), 1 - 1e-12)

    @cache
    def chance(context: bytes, decision: int) -> float:
        if len(context) > 2:
            zeros, ones = seen[context, decision, 0], seen[context, decision, 1]
            return certain((ones + chance(context[1:], decision)) / (zeros + ones + 1))
        bit = decision.bit_length() - 1
        mass = [0.0, 0.0]
        for byte in range(256):
            if 1 << bit | byte >> 8 - bit == decision:
                mass[byte >> 7 - bit & 1] += 2 ** -float(lengths.of(context[0] << 16 | context[1] << 8 | byte))
        return certain(mass[1] / sum(mass))

    @cache
    def own(context: bytes, decision: int) -> float:
        zeros, ones = seen[context, decision, 0], seen[context, decision, 1]
        if len(context) == 2:
            one = chance(context, decision)
            return ones * math.log(one) + zeros * math.log(1 - one)
        one = chance(context[1:], decision)
        return (math.lgamma(one + ones) - math.lgamma(one) + math.lgamma(1 - one + zeros)
                - math.lgamma(1 - one) - math.lgamma(1 + zeros + ones))

    @cache
    def deep(context: bytes, decision: int) -> float:
        return sum(own(c, decision) if len(c) == 7 else
                   np.logaddexp(own(c, decision), deep(c, decision)) - math.log(2)
                   for c in longer[context, decision])

    def bits(word: bytes) -> float:
        total = 0.0
        for context, decision, one in decisions(word):
            found = chance(context, decision)
            for depth in range(6, 1, -1):
                node = context[-depth:]
                stay = 1 / (1 + np.exp(min(deep(node, decision) - own(node, decision), 700)))
                found = stay * chance(node, decision) + (1 - stay) * found
            total -= math.log2(found if one else 1 - found)
        return total

    return bits


def test_long_contexts_are_weighted(spark):
    words = {b"1abcdx": 40, b"2abcdy": 40, b"nation": 9, b"stations": 3, b"internationally": 2, b"nationwide": 0}
    lengths = context_tree.train(spark.createDataFrame(
        [(" ".join([word.decode()] * c),) for word, c in words.items()], "text string"))
    expected = tree_bits(words, lengths)
    rows = spark.createDataFrame([(at, *word) for at, word in enumerate(words.items())],
                                 "word long, spelling binary, c long")
    got = {r["word"]: r["bits"] for r in context_tree.word_bits(rows, spark.sparkContext.broadcast(lengths)).collect()}
    assert [got[at] for at in range(len(words))] == pytest.approx(list(map(expected, words)), abs=1e-3)
    # only the first byte tells whether x or y comes last
    shallow = [float(lengths.of(context_tree.triples([word]))[:-1].sum()) for word in words]
    assert all(got[at] < shallow[at] - 0.5 for at in (0, 1))


def test_bytes_after_a_long_context_are_a_distribution(spark):
    lengths = context_tree.train(spark.createDataFrame([("a station, a nation",)], "text string"))
    found = context_tree.in_context([b"station"])[6] >> np.uint64(8) << np.uint64(8) | np.arange(256, dtype=np.uint64)
    for n in (np.zeros(256, np.int64), np.arange(256) % 7):
        bits = context_tree.deep_code_lengths(found, n, lengths)
        assert np.exp2(-bits).sum() == pytest.approx(1, abs=1e-6)


def test_word_scores(spark):
    rows = texts()
    training = [at % 3 != 1 for at in range(len(rows))]
    words = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
             for text in rows]
    counts = Counter(w for own, taught in zip(words, training) if taught for w in own)
    counts[None] = sum(training)
    total, size = sum(counts.values()), len(counts)
    docs = documents(spark).select("doc_id", "text", (F.col("doc_id") % 3 != 1).alias("training"))
    spelling = context_tree.train(docs.where("training").select("text"))
    got = word_scores(docs, spark.sparkContext.broadcast(spelling)).collect()
    assert len(got) == len(rows)

    spelled = {END if w is None else w.encode(): counts[w] for w in {*counts, *(w for own in words for w in own)}}
    bits = cache(tree_bits(spelled, spelling))

    def log_share(token: str | None) -> float:
        return -bits(END if token is None else token.encode()) * math.log(2)

    for row in got:
        tokens = [*words[row["doc_id"]], None]
        assert (row["n_tokens"], row["train_tokens"]) == (len(tokens), total)
        assert row["n_known"] == sum(counts[w] > 0 for w in tokens)
        assert row["base_score"] == pytest.approx(
            sum(math.log10((counts[w] + 1) / (total + size + 1)) for w in tokens))
        # token by token, each with those before it in the text
        score, before = 0.0, Counter()
        for at, token in enumerate(tokens):
            share = log_share(token)
            score += (math.log(TEXT_WEIGHT * math.exp(share) + before[token]) if before[token]
                      else math.log(TEXT_WEIGHT) + share) - math.log(TEXT_WEIGHT + at)
            before[token] += 1
        assert row["score"] == pytest.approx(score / math.log(10), rel=1e-3, abs=1e-2)


def test_scores_dont_depend_on_which_counts_are_joined(spark, monkeypatch):
    docs = documents(spark).select("doc_id", "text", (F.col("doc_id") % 3 > 0).alias("training"))
    spelling = spark.sparkContext.broadcast(context_tree.train(docs.where("training").select("text")))

    def scores() -> dict:
        return {r["doc_id"]: tuple(r)[1:] for r in word_scores(docs, spelling).collect()}

    expected = scores()
    for frequent in (0, 5):
        monkeypatch.setattr(tendero.llm.word_scores, "FREQUENT", frequent)
        got = scores()
        assert got.keys() == expected.keys()
        assert all(got[at] == pytest.approx(expected[at]) for at in got)
