"""Compress vectors by product quantisation with an equal-average search.

Components become integers and vectors are cut into equal parts. Each part
position has a codebook, which starts as that part of the first vectors and is
refined by rounds that assign all parts and average them. A vector's code names
the nearest entry for each part.

An entry's squared distance is at least the squared gap between the two sums of
components, divided by their number. So entries are sorted by sum and tried
outward from a part's own sum, until the gap alone exceeds the best distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

#: Parts that are searched at once.
AT_ONCE = 4096
#: Sums of a part's scaled components stay below this, so that squares fit 64 bits.
LARGEST_SUM = 2**30

CODED = StructType([StructField("code", BinaryType()), StructField("error", LongType())])


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest entry and its squared distance; the lower index wins ties."""
    order = np.argsort(entries.sum(1), kind="stable")
    ordered, sums = entries[order], entries.sum(1)[order]
    own = parts.sum(1)
    best = np.full(len(parts), np.iinfo(np.int64).max)
    index = np.full(len(parts), len(entries))
    above = np.searchsorted(sums, own)
    below = above - 1
    rows = np.arange(len(parts))
    while len(rows):
        low, high = below[rows], above[rows]
        gap_low = np.where(low >= 0, own[rows] - sums[low], 4 * LARGEST_SUM)
        gap_high = np.where(high < len(sums), sums[np.minimum(high, len(sums) - 1)] - own[rows],
                            4 * LARGEST_SUM)
        gap = np.minimum(gap_low, gap_high)
        # the square is divided, as the best distance times the dimension may not fit
        going = (gap < 4 * LARGEST_SUM) & (-(-gap * gap // parts.shape[1]) <= best[rows])
        rows, low, high, down = rows[going], low[going], high[going], (gap_low <= gap_high)[going]
        tried = np.where(down, low, high)
        below[rows[down]] -= 1
        above[rows[~down]] += 1
        distance = ((parts[rows] - ordered[tried]) ** 2).sum(1)
        found = order[tried]
        better = (distance < best[rows]) | ((distance == best[rows]) & (found < index[rows]))
        best[rows[better]], index[rows[better]] = distance[better], found[better]
    return index, best


def scaled(vectors: pa.Array, scale: int, n_parts: int) -> np.ndarray:
    """Equally long vectors as integers, cut into parts: vector, part, component."""
    values = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    return values.astype(np.int64).reshape(len(vectors), n_parts, -1)


def usable(vectors: DataFrame, key: str, vector: str, n_parts: int, scale: int) -> DataFrame:
    """Drop rows that can't be coded: see `train`."""
    size = F.size(vector)
    whole = vectors.where(F.col(vector).isNotNull() & (size > 0) & (size % n_parts == 0))
    # NaN is larger than any number
    finite = whole.where(F.forall(vector, lambda x: x.isNotNull() & (
        F.abs(x) < F.lit(float(LARGEST_SUM)) * n_parts / (scale * size))))
    first = finite.orderBy(F.asc_nulls_last(key), vector).select(size.alias("size")).first()
    return finite.where(size == (first["size"] if first else 0))


def train(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", n_parts: int = 4,
          n_entries: int = 256, rounds: int = 4, scale: int = 1024) -> np.ndarray:
    """The codebooks that all usable vectors teach: part, entry, component.

    Each starts with the vectors of the `n_entries` smallest keys, or all there
    are. Each round assigns all parts and replaces every entry by the mean of
    its parts, rounded down; entries without parts stay.

    Rows are left out if the vector is null or empty, holds a null, NaN or
    infinite component or one too large for exact 64-bit distances (65,536 in
    parts of 16 at scale 1024), can't be cut into equal parts or has another
    length than the usable vector with the smallest key.
    """
    rows = usable(vectors, key, vector, n_parts, scale)
    start = rows.orderBy(F.asc_nulls_last(key), vector).limit(n_entries).select(vector).toArrow()
    if not start.num_rows:
        return np.zeros((n_parts, 0, 0), np.int64)
    books = scaled(start.column(0).combine_chunks(), scale, n_parts).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        totals, counts = assigned(rows.select(vector), books, scale)
        used = counts > 0
        books[used] = totals[used] // counts[used][:, None]
    return books


def assigned(vectors: DataFrame, books: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums and numbers of the parts nearest to each entry, added up in each task first."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for start in range(0, len(batch), AT_ONCE):
                parts = scaled(batch.column(0)[start:start + AT_ONCE], scale, len(books))
                for at, entries in enumerate(books):
                    index, _ = nearest(parts[:, at], entries)
                    np.add.at(totals[at], index, parts[:, at])
                    counts[at] += np.bincount(index, minlength=len(entries))
        sums = np.concatenate([totals.ravel(), counts.ravel()])
        slots = np.flatnonzero(sums)
        yield pa.record_batch({"slot": slots, "total": sums[slots]})

    found = (vectors.mapInArrow(add, "slot long, total long")
             .groupBy("slot").agg(F.sum("total").alias("total")).toPandas())
    sums = np.zeros(books.size + books.shape[0] * books.shape[1], np.int64)
    sums[found["slot"].to_numpy(np.int64)] = found["total"].to_numpy(np.int64)
    return sums[:books.size].reshape(books.shape), sums[books.size:].reshape(books.shape[:2])


def coded(vector: Column, books: np.ndarray, scale: int) -> Column:
    """Each usable vector's code, one byte a part, and its squared distance in all."""

    @F.arrow_udf(returnType=CODED)
    def code(vectors: pa.Array) -> pa.Array:
        codes, errors = [np.empty((0, len(books)), np.uint8)], [np.empty(0, np.int64)]
        for start in range(0, len(vectors), AT_ONCE):
            parts = scaled(vectors[start:start + AT_ONCE], scale, len(books))
            found = [nearest(parts[:, at], entries) for at, entries in enumerate(books)]
            codes.append(np.stack([index for index, _ in found], 1).astype(np.uint8))
            errors.append(sum(distance for _, distance in found))
        return pa.StructArray.from_arrays(
            [pa.array(map(bytes, np.concatenate(codes)), pa.binary()), pa.array(np.concatenate(errors))],
            ["code", "error"])

    return code(vector)


def compress(vectors: DataFrame, books: np.ndarray, key: str = "vec_id", vector: str = "embedding",
             scale: int = 1024) -> DataFrame:
    """Add `code` (a byte a part, at most 256 entries) and `error` to every usable vector.

    Rows that `train` leaves out are dropped. Vectors repeated under one key are coded each.
    """
    rows = usable(vectors, key, vector, len(books), scale)
    return rows.withColumn("_coded", coded(F.col(vector), books, scale)).select(
        *vectors.columns, F.col("_coded.code").alias("code"), F.col("_coded.error").alias("error"))
