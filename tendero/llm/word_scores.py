"""Language-model scores of texts: how likely a context tree finds their words.

A word's probability is that of its bytes under a context tree which learnt
from the training texts, so every word has one. A text's own words grow
likelier as they return, as if `TEXT_WEIGHT` tokens of the corpus had come
before it.

A small number of words make up most of every text. What is known of them goes
to all tasks, which score them where the text is; only the rows of other words
are sent to join theirs.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType
from xxhash import xxh64_intdigest

from tendero.llm.columns import column_function
from tendero.llm.context_tree import CodeLengths, word_bits, words_of
from tendero.session import stored

#: Tokens that the corpus' words count for beside a text's own.
TEXT_WEIGHT = 3000.0
#: Frequent words that every task knows; what is known of all others is joined.
FREQUENT = 1 << 17
#: Distinct words that a task counts before it hands them on.
AT_ONCE = 500_000
#: The end of a text, spelled as a word that no text can have.
END = b"\n"

WORDS = ArrayType(StructType([StructField("word", LongType(), False),
                              StructField("n", IntegerType(), False)]), False)
SCORED = StructType([StructField("n_tokens", LongType(), False), StructField("n_known", LongType(), False),
                     StructField("logs", DoubleType(), False), StructField("own_logs", DoubleType(), False),
                     StructField("others", WORDS, False)])


def word_hash(word: bytes) -> int:
    return xxh64_intdigest(word) - (1 << 63)


def tokens_of(text: str | None) -> list[bytes]:
    """A text's words and its end."""
    return [*words_of(text), END]


def word_counts(docs: DataFrame) -> DataFrame:
    """All words of `text`, each with a hash and its count `c` where `training` is true."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(counts: Counter) -> pa.RecordBatch:
            return pa.record_batch({"word": np.fromiter(map(word_hash, counts), np.int64, len(counts)),
                                    "spelling": pa.array(counts, pa.binary()),
                                    "c": np.fromiter(counts.values(), np.int64, len(counts))})

        counts: Counter = Counter()
        for batch in batches:
            for text, training in zip(batch.column("text"), batch.column("training")):
                tokens = tokens_of(text.as_py())
                counts.update(tokens if training.as_py() else dict.fromkeys(tokens, 0))
                if len(counts) > AT_ONCE:
                    yield found(counts)
                    counts = Counter()
        yield found(counts)

    return (docs.select("text", "training").mapInArrow(count, "word long, spelling binary, c long")
            .groupBy("word", "spelling").agg(F.sum("c").alias("c")))


def word_logs(n: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """The log probability of all occurrences of words in a text, less what all words share.

    `n` is a word's count in the text and `bits` its code length.
    """
    log_share = -bits * math.log(2)
    logs = log_share + math.log(TEXT_WEIGHT)
    # the word's first occurrence in a text, then those that it has made likelier
    for at in np.flatnonzero(n > 1):
        weight = TEXT_WEIGHT * math.exp(log_share[at])
        logs[at] += math.lgamma(weight + n[at]) - math.lgamma(weight + 1)
    return logs


def score_text(text: str | None, frequent: np.ndarray, counts: np.ndarray,
               bits: np.ndarray) -> tuple[int, int, float, float, list[tuple[int, int]]]:
    """Sums over a text's frequent words, and each other distinct word with its count."""
    words = Counter(tokens_of(text))
    n = np.fromiter(words.values(), np.int64, len(words))
    hashes = np.fromiter(map(word_hash, words), np.int64, len(words))
    place = np.minimum(np.searchsorted(frequent, hashes), max(len(frequent) - 1, 0))
    here = frequent[place] == hashes if len(frequent) else np.zeros(len(words), bool)
    c, often, others = counts[place[here]], n[here], zip(hashes[~here].tolist(), n[~here].tolist())
    return (int(n.sum()), int(often[c > 0].sum()), float((often * np.log10(c + 1)).sum()),
            float(word_logs(often, bits[place[here]]).sum()), list(others))


def log_gamma(x: Column) -> Column:
    """The natural log of the gamma function from 1 on, to within 0.001."""
    return ((x - 0.5) * F.ln(x) - x + math.log(2 * math.pi) / 2
            + 1 / (12 * x) - 1 / (360 * x * x * x))


def other_words(texts: DataFrame, words: DataFrame) -> DataFrame:
    """The sums over words that tasks didn't know, by text."""
    @F.arrow_udf(returnType=DoubleType())
    def logs(n: pa.Array, bits: pa.Array) -> pa.Array:
        return pa.array(word_logs(*(values.to_numpy(zero_copy_only=False) for values in (n, bits))))

    rows = texts.select("place", F.explode("others").alias("w")).select("place", "w.*")
    return (rows.join(words, "word").select("place", "n", "c", logs("n", "bits").alias("own"))
            .groupBy("place").agg(
                F.sum(F.when(F.col("c") > 0, F.col("n")).otherwise(0)).alias("more_known"),
                F.sum(F.col("n") * F.log10(F.col("c") + 1)).alias("more_logs"), F.sum("own").alias("more_own")))


def word_scores(docs: DataFrame, spelling: Broadcast[CodeLengths]) -> DataFrame:
    """Score documents by a context tree and by how often their words occur in the training ones.

    `docs` has `doc_id`, `text` and `training` (boolean); `spelling` was trained
    on the texts of the training ones. A document's tokens are its words and one
    end. Returns `doc_id`, `training`, `n_tokens`, `n_known` (tokens seen in
    training), `train_tokens` (all training tokens), `base_score`, the sum of
    log10((c + 1) / (N + V + 1)) over the tokens, and `score`, the language
    model's log10 probability of them all. Null texts count as empty. Rows that
    repeat an id are scored each. Words are told apart by 64-bit hashes.
    """
    words = stored(word_bits(word_counts(docs), spelling), "word-bits")
    tokens, vocabulary = words.where("c > 0").agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    # stored first: collected directly, so many words of every partition would go to the driver
    top = stored(words.orderBy(F.desc("c"), "word").limit(FREQUENT), "frequent-words").toPandas().sort_values("word")
    frequent = docs.sparkSession.sparkContext.broadcast(
        (top["word"].to_numpy(np.int64), top["c"].to_numpy(np.int64), top["bits"].to_numpy(float)))

    def prepare() -> Callable[[str | None], tuple]:
        known = frequent.value
        return lambda text: score_text(text, *known)

    scored = column_function(prepare, SCORED)
    texts = stored(docs.select("doc_id", "training", scored(F.col("text")).alias("s")).select(
        "doc_id", "training", "s.*", F.monotonically_increasing_id().alias("place")), "scored-texts")
    found = texts.drop("others").join(stored(other_words(texts, words), "other-words"), "place", "left")

    def both(name: str, more: str) -> Column:
        return F.col(name) + F.coalesce(more, F.lit(0))

    passed = log_gamma(F.lit(TEXT_WEIGHT) + F.col("n_tokens")) - log_gamma(F.lit(TEXT_WEIGHT))
    return found.select(
        "doc_id", "training", "n_tokens", both("n_known", "more_known").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (both("logs", "more_logs") - F.col("n_tokens") * F.log10(F.lit(tokens + vocabulary + 1.0))).alias("base_score"),
        ((both("own_logs", "more_own") - passed) / math.log(10)).alias("score"))
