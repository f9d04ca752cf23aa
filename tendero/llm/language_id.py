"""Language identification by sparse multinomial logistic regression.

Features are character n-grams of the letters, hashed and weighted by TF-IDF.
Document frequencies cover all labelled documents; the weights are fitted to a
sample of them with follow-the-regularised-leader, and a temperature then makes
the scores honest probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, StringType, StructField,
                               StructType)

from tendero.llm.columns import column_function
from tendero.llm.linear import Ftrl

#: Hashed features, as a power of two.
FEATURE_BITS = 14
LENGTHS = (1, 2, 3)
UNKNOWN = "und"
PREDICTION = StructType([StructField("lang", StringType(), False),
                         StructField("score", DoubleType(), False)])

_other = re.compile(r"[\W\d_]+")


def grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The hashed character n-grams of a text and how often each occurs."""
    letters = f" {_other.sub(' ', text.lower()).strip()} "
    codes = np.frombuffer(letters.encode("utf-32-le"), "<u4").astype(np.uint64)
    counts = np.zeros(1 << FEATURE_BITS, np.int64)
    rolling = np.zeros(len(codes) + 1, np.uint64)
    for n in range(1, max(LENGTHS) + 1):
        rolling = (rolling[:-1] + codes[n - 1:]) * np.uint64(0x9E3779B97F4A7C15)
        if n in LENGTHS:
            places = (rolling ^ (rolling >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
            counts += np.bincount((places >> np.uint64(64 - FEATURE_BITS)).astype(np.int64),
                                  minlength=len(counts))
    features = np.flatnonzero(counts)
    return features.astype(np.int32), counts[features]


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def document_frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many of a task's texts have each feature."""
    totals = np.zeros(1 << FEATURE_BITS, np.int64)
    for batch in batches:
        for text in batch.iloc[:, 0]:
            totals[grams(text)[0]] += 1
    yield pd.DataFrame({"feature": np.arange(len(totals)), "n": totals})


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vector(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = np.log1p(counts) * self.idf[features]
        return values / (np.linalg.norm(values) or 1.0)

    def predict(self, text: str | None) -> dict[str, object]:
        if not has_letter(text) or not self.languages:
            return {"lang": UNKNOWN, "score": 0.0}
        features, counts = grams(text)
        shares = softmax(self.vector(features, counts) @ self.weights[features] / self.temperature)
        best = int(shares.argmax())
        return {"lang": self.languages[best], "score": float(min(shares[best], 1.0))}


def softmax(values: np.ndarray) -> np.ndarray:
    raised = np.exp(values - values.max(-1, keepdims=True))
    return raised / raised.sum(-1, keepdims=True)


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
          rows_per_language: int = 800, passes: int = 4) -> LanguageModel:
    """Fit a model to labelled documents.

    The weights come from a sample of about `rows_per_language` documents of
    each language, the document frequencies from all. Rows without a label or
    letters teach nothing; without any, every text is of unknown language.
    """
    known = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"),
                            F.col(lang).alias("lang")).where(
        "lang IS NOT NULL AND text IS NOT NULL")
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    frequencies = (known.select("text").mapInPandas(document_frequencies, "feature int, n long")
                   .groupBy("feature").agg(F.sum("n").alias("n")).toPandas())
    idf = np.zeros(1 << FEATURE_BITS)
    idf[frequencies["feature"]] = np.log((1 + sum(sizes.values())) / (1 + frequencies["n"])) + 1
    model = LanguageModel(languages, idf, np.zeros((len(idf), len(languages))))
    if not languages:
        return model

    function: Callable[[str], list[int]] = lambda value: np.concatenate(grams(value)).tolist()
    wanted = F.lit(False)
    for name, size in sizes.items():
        picked = F.pmod(F.xxhash64("key"), F.lit(size)) < rows_per_language
        wanted = wanted | ((F.col("lang") == name) & picked)
    counted = column_function(lambda: function, ArrayType(IntegerType(), False))
    sample = known.where(wanted).select("lang", counted(F.col("text")).alias("grams")).toPandas()
    order = np.random.default_rng(7).permutation(len(sample))
    examples = []
    for place in order:
        features, counts = np.array(sample["grams"][place]).reshape(2, -1)
        examples.append((features, model.vector(features, counts),
                         languages.index(sample["lang"][place])))
    held = examples[::5] if len(examples) >= 50 else []
    taught = [x for at, x in enumerate(examples) if at % 5] if held else examples
    learner = Ftrl(len(idf), len(languages))
    for _ in range(passes):
        for features, values, label in taught:
            weights = learner.weights(features)
            error = softmax(values @ weights)
            error[label] -= 1
            learner.learn(features, weights, values[:, None] * error)
    model.weights = learner.weights()
    if held:
        scores = np.array([values @ model.weights[features] for features, values, _ in held])
        labels = np.array([label for *_, label in held])
        model.temperature = min(
            np.geomspace(0.05, 5, 60),
            key=lambda t: -np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean())
    return model


def language(text: Column, model: LanguageModel) -> Column:
    """The predicted `lang` of each whole text and its probability, `score`.

    Texts that are null or have no letter are `und` with score 0.
    """
    return column_function(lambda: model.predict, PREDICTION)(text)
