"""Toxicity grades by cumulative-link ordinal regression.

One set of weights over sparse text features gives each text a position on a
single scale; ordered thresholds cut the scale into grades. The expected grade
is the text's severity.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, IntegerType, StructField,
                               StructType)
from xxhash import xxh32_intdigest

from tendero.llm.columns import column_function
from tendero.llm.linear import Ftrl, steady_sample

#: Hashed features, as a power of two.
FEATURE_BITS = 18
#: Letters of a word's start that are a feature besides the word.
STEM = 4
#: A flagged text's grade rises at so many features that only flagged texts have.
GRADE_STEPS = (0, 4, 10)
#: A text is toxic if a grade over zero is likelier than this, and its features say so:
#: where many labelled texts are toxic, one without telling features isn't.
TOXIC_FROM, LEAST_EVIDENCE = 0.25, 0.5
SEVERITY = StructType([StructField("severity", DoubleType(), False),
                       StructField("toxic", BooleanType(), False)])

_words = re.compile(r"[^\W\d_]+").findall


def features(text: str | None) -> np.ndarray:
    """The hashed words and word starts that a text has."""
    words = set(_words((text or "").lower()))
    stems = {f"{word[:STEM]}-" for word in words if len(word) > STEM}
    places = {xxh32_intdigest(word) >> (32 - FEATURE_BITS) for word in words | stems}
    return np.fromiter(places, np.int64, len(places))


@dataclass
class ToxicityModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def predict(self, text: str | None) -> dict[str, object]:
        """Expected grade, and whether a grade over zero is likely enough."""
        evidence = self.weights[features(text)].sum()
        above = sigmoid(evidence - self.thresholds)
        return {"severity": float(above.sum()),
                "toxic": bool(above[0] > TOXIC_FROM and evidence > LEAST_EVIDENCE)}


def sigmoid(values: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -40, 40)))


def grades(examples: list[np.ndarray], flagged: np.ndarray) -> np.ndarray:
    """Grade flagged texts by how many features they have that no other text has."""
    counts = np.zeros((2, 1 << FEATURE_BITS), np.int64)
    for present, flag in zip(examples, flagged):
        counts[int(flag), present] += 1
    telling = (counts[0] == 0) & (counts[1] >= 5)
    found = np.array([telling[present].sum() for present in examples])
    return np.where(flagged, np.searchsorted(GRADE_STEPS, found, side="right"), 0)


def fit(examples: list[np.ndarray], labels: np.ndarray, passes: int = 8) -> ToxicityModel:
    """Fit weights and thresholds to graded texts, grade 0 being harmless."""
    learner = Ftrl(1 << FEATURE_BITS, 1, rate=0.3, l1=6.0, l2=0.05)
    thresholds = np.arange(len(GRADE_STEPS), dtype=float) * 2 + 2
    order = np.random.default_rng(7)
    for done in range(passes):
        for at in order.permutation(len(examples)):
            present, grade = examples[at], labels[at]
            weights = learner.weights(present)
            edges = np.concatenate([[0.0], sigmoid(thresholds - weights.sum()), [1.0]])
            low, high = edges[grade], edges[grade + 1]
            learner.learn(present, weights, np.full((len(present), 1), 1 - low - high))
            slope, chance = edges * (1 - edges), max(high - low, 1e-6)
            rate = 0.05 / (done + 1)
            if grade < len(thresholds):
                thresholds[grade] += rate * min(slope[grade + 1] / chance, 1)
            if grade:
                thresholds[grade - 1] -= rate * min(slope[grade] / chance, 1)
            thresholds = np.maximum.accumulate(thresholds)
    return ToxicityModel(learner.weights()[:, 0], thresholds)


def train(labelled: DataFrame, text: str = "text", toxic: str = "toxic", key: str = "doc_id",
          sample_rows: int = 12_000) -> ToxicityModel:
    """Fit a model to about `sample_rows` of the documents labelled 0 or 1.

    Rows with a null label or text teach nothing; without any, no text is toxic.
    """
    known = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"),
                            F.col(toxic).alias("toxic")).where(
        "toxic IS NOT NULL AND text IS NOT NULL")
    function: Callable[[str], list[int]] = lambda value: features(value).tolist()
    present = column_function(lambda: function, ArrayType(IntegerType(), False))
    sample = steady_sample(known, "key", sample_rows / max(known.count(), 1)).select(
        present(F.col("text")).alias("features"), "toxic").toPandas()
    examples = [np.array(row, np.int64) for row in sample["features"]]
    return fit(examples, grades(examples, sample["toxic"].to_numpy() > 0))


def severity(text: Column, model: ToxicityModel) -> Column:
    """Each whole text's expected grade, `severity`, and the verdict `toxic`.

    Null and empty texts have no features: they are never toxic, and their
    severity is that of a text that tells nothing.
    """
    return column_function(lambda: model.predict, SEVERITY)(text)
