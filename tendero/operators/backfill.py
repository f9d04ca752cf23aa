"""Fill only the null fields of a table from a one-row-per-key patch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def backfill(base: DataFrame, patch: DataFrame, key: str, mapping: dict[str, str]) -> DataFrame:
    """Left-join ``patch`` on ``key`` and fill each null ``base`` column from
    its mapped patch column; non-null values never change.

    ``patch`` must hold at most one row per key, so base rows are never
    multiplied. Base columns keep their order and types.
    """
    aliased = patch.select(F.col(key).alias("__k"),
                           *[F.col(src).alias(f"__p_{dst}") for dst, src in mapping.items()])
    joined = base.join(aliased, base[key] == aliased["__k"], "left")
    filled = {dst: F.coalesce(base[dst], F.col(f"__p_{dst}").cast(base.schema[dst].dataType))
              for dst in mapping}
    return joined.select(*[filled[c].alias(c) if c in filled else base[c] for c in base.columns])
