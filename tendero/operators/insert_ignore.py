"""Which rows an insert that skips key conflicts would add, first row wins.

Inserting rows one at a time and skipping any row whose primary or unique key
is already taken is inherently sequential when a table has two keys: a
skipped row takes nothing, so it never blocks a later one. This computes the
same result in rounds of set operations instead of a loop over rows:

* a candidate that comes first on every one of its keys among the remaining
  candidates is inserted (every earlier row sharing a key was skipped);
* candidates sharing a key with a row just inserted are skipped;
* repeat with what is left.

Each round is distributed: the first row per key value is a plain
aggregate, so a key value shared by a huge number of rows is reduced
map-side. Only key values that several rows share are joined back, from a
stored table, so that a placeholder e-mail on very many rows can be split
over tasks. The first round settles every row without a conflict; later
rounds only see rows in conflict chains, and each round's outcome is written
to the shared work folder to keep lineage short. With a single key one
aggregate settles everything.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendero.session import stored

ORDER = "__orden"


def ordering(cols: Sequence[str]) -> Column:
    """A sortable struct of ``cols``, ascending with nulls first.

    Struct comparison treats null fields as smallest, which is nulls-first.
    """
    return F.struct(*[F.col(c) for c in cols])


def without_taken(batch: DataFrame, taken: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """``batch`` rows none of whose keys appears in ``taken``."""
    if taken is None:
        return batch
    for k in keys:
        batch = batch.join(taken.select(k).where(F.col(k).isNotNull()), k, "left_anti")
    return batch


def _shared_keys(cand: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that several rows have, each in its own column, with the first row's order."""
    values = [cand.where(F.col(k).isNotNull()).select(
        *[F.col(c) if c == k else F.lit(None).cast(cand.schema[c].dataType).alias(c) for c in keys], ORDER)
        for k in keys]
    return stored(reduce(DataFrame.union, values).groupBy(*keys).agg(
        F.min(ORDER).alias("__min"), F.count(F.lit(1)).alias("__n")).where("__n > 1").drop("__n"), "shared-keys")


def insert_ignore(batch: DataFrame, keys: Sequence[str], order: Column,
                  existing: DataFrame | None = None) -> DataFrame:
    """Rows of ``batch`` that a sequential insert-or-skip would insert.

    ``order`` gives the insertion order and must be unique per batch row
    (deduplicate exact copies first, or add a unique tiebreak). ``existing``
    holds rows already stored; they take their keys first. A null key value
    collides with nothing. The result has the columns of ``batch``.

    The first remaining row wins on all its keys, so every round settles some
    rows and the rounds end.
    """
    cols = batch.columns
    cand = without_taken(batch, existing, keys).withColumn(ORDER, order)
    if len(keys) == 1:
        k = keys[0]
        firsts = (cand.where(F.col(k).isNotNull()).groupBy(k)
                  .agg(F.min_by(F.struct(*cols), F.col(ORDER)).alias("__r"))
                  .select("__r.*"))
        return firsts.unionByName(cand.where(F.col(k).isNull()).select(*cols))

    accepted: list[DataFrame] = []
    while True:
        shared = _shared_keys(cand, keys)
        flagged, wins = cand, F.lit(True)
        for k in keys:
            first = F.col("__min").alias(f"__min_{k}")
            flagged = flagged.join(shared.where(F.col(k).isNotNull()).select(k, first), k, "left")
            wins &= F.col(f"__min_{k}").isNull() | (F.col(ORDER) == F.col(f"__min_{k}"))
        decided = stored(flagged.select(*cols, ORDER, wins.alias("__gana")), "insert-round")
        winners = decided.where("__gana").select(*cols, ORDER)
        accepted.append(winners.select(*cols))
        rest = without_taken(decided.where(~F.col("__gana")).select(*cols, ORDER), winners, keys)
        if rest.isEmpty():
            break
        cand = rest
    out = accepted[0]
    for a in accepted[1:]:
        out = out.unionByName(a)
    return out
