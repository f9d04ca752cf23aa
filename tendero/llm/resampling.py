"""Draw training documents that resemble a target, by importance weights.

Texts are described by hashed n-grams. How much likelier a bucket is in the
target than in the corpus gives its gain; a document's weight adds up the gains
of its n-grams. Gumbel noise on the weights turns the highest scores into a
sample without replacement in proportion to importance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tendero.session import stored

#: Everything between words: ASCII but its letters, after lower-casing.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Bytes of text whose n-grams are worked out at once; a longer text is taken whole.
AT_ONCE = 2_000_000

WEIGHED = StructType([StructField(name, LongType(), False) for name in ("n_words", "n_features", "weight")])


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Cut a batch of texts into runs of about `AT_ONCE` bytes."""
    texts = texts.fill_null("")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + AT_ONCE, "right")))
        yield texts[start:stop]
        start = stop


def features(texts: pa.Array, longest: int, n_buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets of all n-grams of some texts, the text of each, and the texts' word counts.

    Words and then pairs of an n-gram and the word after it are numbered by
    dictionaries, so that each distinct one is hashed once.
    """
    split = pc.split_pattern_regex(pc.ascii_lower(texts), SEPARATORS)
    words, owner = pc.list_flatten(split), pc.list_parent_indices(split)
    real = pc.greater(pc.binary_length(words), 0)  # separators at the ends leave empty words
    words, owner = words.filter(real).dictionary_encode(), owner.filter(real).to_numpy()
    word = words.indices.to_numpy().astype(np.int64)
    following = [b" " + value.encode() for value in words.dictionary.to_pylist()]
    hashes = np.array([crc32(value[1:]) for value in following], np.int64)
    gram, found, owners = word, [hashes[word]], [owner]
    for length in range(2, longest + 1):
        same = owner[:max(len(owner) - length + 1, 0)] == owner[length - 1:]
        pairs = pa.array((gram[:len(same)] * max(len(following), 1) + word[length - 1:])[same]).dictionary_encode()
        before, after = np.divmod(pairs.dictionary.to_numpy(), max(len(following), 1))
        # the hash of joined bytes goes on from that of the first
        hashes = np.fromiter(map(crc32, map(following.__getitem__, after.tolist()), hashes[before].tolist()),
                             np.int64, len(before))
        gram = np.zeros(len(same), np.int64)
        gram[same] = pairs.indices.to_numpy()
        found.append(hashes[gram[same]])
        owners.append(owner[:len(same)][same])
    return (np.concatenate(found) % n_buckets, np.concatenate(owners),
            np.bincount(owner, minlength=len(texts)))


def bucket_counts(texts: DataFrame, longest: int, n_buckets: int) -> np.ndarray:
    """How many n-grams of a table's only column of texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for some in slices(batch.column(0)):
                counts += np.bincount(features(some, longest, n_buckets)[0], minlength=n_buckets)
        yield pa.record_batch({"bucket": np.flatnonzero(counts), "n": counts[counts > 0]})

    found = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(n_buckets, np.int64)
    counts[found["bucket"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much likelier each bucket is in the target, one n-gram added to each."""
    size, of_corpus, of_target = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (of_corpus + size) / ((s + 1) * (of_target + size))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weighed(text: Column, gains: np.ndarray, longest: int) -> Column:
    """Each whole text's `n_words`, `n_features` and `weight`; null is empty."""

    @F.arrow_udf(returnType=WEIGHED)
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [np.empty((3, 0), np.int64)]
            for some in slices(batch):
                bucket, owner, n_words = features(some, longest, len(gains))
                weight = np.bincount(owner, gains[bucket], len(some))  # sums below 2^53 are exact
                parts.append(np.stack([n_words, np.bincount(owner, minlength=len(some)), weight.astype(np.int64)]))
            yield pa.StructArray.from_arrays(list(map(pa.array, np.concatenate(parts, 1))), WEIGHED.names)

    return weigh.asNondeterministic()(text)


def noise(key: Column, seed: int) -> Column:
    """Thousandths of standard Gumbel noise, the same for a key whenever it is drawn."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    return F.floor(-1000 * F.ln(-F.ln(uniform)))


def with_positions(rows: DataFrame, *order: Column) -> DataFrame:
    """Number all rows from 1 in an order, each range of it in a task of its own."""
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("_place", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("_place", 33)
    # a row a partition
    sizes = sorted(placed.groupBy(part.alias("part")).count().collect())
    starts = accumulate((row["count"] for row in sizes), initial=0)
    table = rows.sparkSession.createDataFrame(
        [(row["part"], start) for row, start in zip(sizes, starts)], "_part long, _start long")
    return placed.join(F.broadcast(table), part == F.col("_part")).withColumn(
        "position", F.col("_start") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    ).drop("_place", "_part", "_start")


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 5,
             least_words: int = 20, longest: int = 3, n_buckets: int = 10_000, seed: int = 42) -> DataFrame:
    """Weigh all documents by their likeness to the target's texts and draw `percent` in a hundred.

    Returns each row's id, `n_features`, `weight`, `score` and `rank`: 1, 2, 3
    and so on for the drawn, null for others. Documents of fewer than
    `least_words` words are weighed but not drawn, nor counted for the share.
    Ties go to the smaller id, null ids last. Null and empty texts have no
    features and weight 0; rows that repeat an id are drawn each. An empty
    target prefers rare n-grams.
    """
    gains = bucket_gains(bucket_counts(docs.select(text), longest, n_buckets),
                         bucket_counts(target.select(text), longest, n_buckets))
    found = stored(docs.select(F.col(key).alias("id"), weighed(F.col(text), gains, longest).alias("w")).select(
        "id", "w.*", (F.col("w.weight") + noise(F.col("id"), seed)).alias("score")), "weighed")
    drawn = found.where(F.col("n_words") >= least_words).count() * percent // 100
    eligible = F.col("n_words") >= least_words
    ranked = with_positions(found, eligible.desc(), F.desc("score"), F.asc_nulls_last("id"))
    return ranked.select(F.col("id").alias(key), "n_features", "weight", "score",
                         F.when(eligible & (F.col("position") <= drawn), F.col("position")).alias("rank"))
