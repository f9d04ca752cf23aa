"""SimHash near-duplicates: documents whose fingerprints differ in few bits.

Equal fingerprints collapse first. Two fingerprints within the radius agree on
at least two of `radius + 2` bands of bits, so they meet in a block for each
pair of bands. Each block is compared exactly in tiles, exclusive-or and bit
counts at a time; a pair of tiles whose population counts lie further apart
than the radius is skipped. Blocks too large for one task are dealt out in
slices that meet pairwise.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from tendero.llm.columns import column_function
from tendero.operators.components import smallest_reachable
from tendero.session import stored

SEED = 42
#: Fingerprints compared at once, on each side.
TILE = 256
#: Fingerprints of one block that a slice holds.
SLICE = 4096


def simhash(text: str | None, shingle_words: int) -> int:
    """The signed 64-bit fingerprint of one text; 0 without words."""
    words = (text or "").encode().lower().split()  # lower-cases only A-Z
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64,
                         len(words) - size + 1)
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65_536):
        octets = hashes[start:start + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Each whole text's fingerprint as a long.

    A bit is set if it is set in over half the XXH64 hashes of the text's
    shingles: runs of `shingle_words` words, repeats included, A-Z lower-cased
    and joined by spaces. Shorter texts are one shingle; null, empty and blank
    texts have fingerprint 0.
    """
    function: Callable[[str | None], int] = lambda value: simhash(value, shingle_words)
    return column_function(lambda: function, LongType())(text)


def close_roots(fingerprints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint, the place of the first one that close ones lead to."""
    weights = np.bitwise_count(fingerprints)
    order = np.argsort(weights, kind="stable")
    values, weights = fingerprints[order], weights[order].astype(np.int64)
    roots = np.arange(len(values))
    for i in range(0, len(values), TILE):
        for j in range(i, len(values), TILE):
            if weights[j] - weights[min(i + TILE, len(values)) - 1] > radius:
                break  # later tiles weigh even more
            near = np.bitwise_count(values[i:i + TILE, None] ^ values[None, j:j + TILE]) <= radius
            left, right = np.nonzero(near)
            left, right = left + i, right + j
            while (roots[left] != roots[right]).any():
                low = np.minimum(roots[left], roots[right])
                np.minimum.at(roots, roots[left], low)
                np.minimum.at(roots, roots[right], low)
                while (roots != roots[roots]).any():
                    roots = roots[roots]
    places = np.empty(len(values), np.int64)
    places[order] = order[roots]
    return places


def block_links(radius: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Compare the blocks of a partition, whose rows come block by block."""
    block = ["bands", "key", "low", "high"]

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        values = rows["fp"].to_numpy().view(np.uint64)
        keys = rows[block].to_numpy()
        edges = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
        roots = np.concatenate([start + close_roots(values[start:end], radius) for start, end in
                                zip([0, *edges], [*edges, len(values)])])
        linked = roots != np.arange(len(roots))
        return pd.DataFrame({"fp": rows["fp"][linked],
                             "near": rows["fp"].to_numpy()[roots[linked]]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = None
        for batch in batches:
            rows = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
            last = (rows[block] == rows[block].iloc[-1]).all(axis=1).to_numpy()
            waiting = rows[last].reset_index(drop=True)  # its block may go on
            if not last.all():
                yield compare(rows[~last].reset_index(drop=True))
        if waiting is not None:
            yield compare(waiting)

    return run


def near_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links `fp`, `near` that join all distinct fingerprints within the radius.

    Fingerprints that a chain of close ones joins inside a block are linked to
    one of them, so links never outnumber rows.
    """
    edges = [64 * i // (radius + 2) for i in range(radius + 3)]
    bands = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [int(np.uint64(a | b).view(np.int64)) for a, b in combinations(bands, 2)]
    keyed = fingerprints.select("fp", F.posexplode(F.array(
        *(F.col("fp").bitwiseAND(F.lit(mask)) for mask in masks))).alias("bands", "key"))
    # stored, so that the rows of a large block can be split over tasks
    shared = stored(keyed.groupBy("bands", "key").count().where("count > 1"), "shared-blocks")
    own = F.pmod(F.xxhash64("fp"), "slices")
    tiles = (keyed.join(shared, ["bands", "key"])
             .withColumn("slices", F.ceil(F.col("count") / SLICE))
             .select("fp", "bands", "key", own.alias("own"),
                     F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("other"))
             .select("fp", "bands", "key", F.least("own", "other").alias("low"),
                     F.greatest("own", "other").alias("high")))
    by = ["bands", "key", "low", "high"]
    return (tiles.repartition(*by).sortWithinPartitions(*by)
            .mapInPandas(block_links(radius), "fp long, near long"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """One row per document: its id, `fingerprint` (long) and `component_id`.

    Documents are linked if their fingerprints differ in at most `radius` bits;
    `component_id` is the smallest id that links lead to, the document's own
    included. Rows that repeat an id are fingerprinted each.
    """
    prints = stored(docs.select(F.col(key).alias("id"), fingerprint(F.col(text), shingle_words)
                                .alias("fp")), "fingerprints")
    distinct = prints.groupBy("fp").agg(F.min("id").alias("first"))
    roots = smallest_reachable(near_links(distinct, radius))
    placed = distinct.join(roots, distinct.fp == roots.node, "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    least = stored(placed.groupBy("root").agg(F.min("first").alias("component_id")), "least-ids")
    members = stored(placed.join(least, "root").select("fp", "component_id"), "members")
    return prints.join(members, "fp").select(
        F.col("id").alias(key), F.col("fp").alias("fingerprint"), "component_id")
