"""Documents that share nearly all their word shingles, by a grouped prefix join.

A document is the set of its shingles. In one order of all shingles, rare ones
first, two sets as similar as asked share one of the first few shingles of
each: their prefixes. Equal sets collapse into one, and sets of one size with
the same prefix form a group, which enters a block for each shingle of its
prefix once, whatever its number of members.

Only components are wanted, so a block doesn't give all its pairs. First each
group is held against the nearest one before and after it in a block, and each
member against the first of its group. What these links join needs no further
look; pairs of groups that are still apart and may hold similar members are
then expanded and compared, first the closest pair between any two components
and then all that this leaves apart. So no link is lost, and a large group of
near copies costs few comparisons of whole sets.

Sketches bound how much two sets differ and rule most pairs out: each shingle
that only one set has changes one bit of a parity by hash, and a count by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BinaryType, LongType, StructField, StructType,
)
from xxhash import xxh3_128_digest, xxh64_intdigest

from tendero.llm.columns import column_function
from tendero.operators.components import smallest_reachable
from tendero.session import stored

#: Shingles counted at once when frequent ones are looked for, and how many make one frequent.
CHUNK, OFTEN = 1 << 21, 8
#: So many of the most frequent shingles are put last in the order; any order gives the same links.
FREQUENT = 1 << 18
#: Blocks hold a sketch of so many bytes. For sets below `LARGE` half of it is a parity and half
#: counts by range of hashes; larger sets would flip too many bits and have counts by finer range.
SKETCH, LARGE = 128, 1200
#: Groups of one block that a slice holds, and pairs compared at once.
SLICE, AT_ONCE = 4096, 1 << 16

DESCRIBED = StructType([
    StructField("n", LongType(), False), StructField("digest", BinaryType(), False),
    StructField("group", BinaryType(), False), StructField("prefix", ArrayType(LongType(), False), False),
    StructField("sketch", BinaryType(), False), StructField("parity", BinaryType(), False)])


def parity(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Whether an odd number of hashes fall on each of some bits, a power of two."""
    odd = np.bincount((hashes & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool), bitorder="little")


def shingle_hashes(text: str | None, shingle_words: int) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes.

    Words lie between ASCII white space, with A-Z lower-cased. Fewer words than
    a shingle has are one shingle; a text without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    size = min(shingle_words, len(words))
    mixed = np.zeros(len(words) - size + 1, np.uint64)
    for at in range(size):
        mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15)
        mixed += hashes[at:at + len(mixed)]
    return np.unique(mixed)


def frequent_shingles(docs: DataFrame, text: str, shingle_words: int) -> pd.DataFrame:
    """The most frequent shingles, sorted, with their counts as far as chunks of texts tell."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def frequent(waiting: list[np.ndarray]) -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(waiting), return_counts=True)
            often = counts >= OFTEN
            return pa.record_batch({"shingle": values[often].view(np.int64), "n": counts[often]})

        waiting, size = [np.empty(0, np.uint64)], 0
        for batch in batches:
            for value in batch.column(0):
                waiting.append(shingle_hashes(value.as_py(), shingle_words))
                size += len(waiting[-1])
                if size >= CHUNK:
                    yield frequent(waiting)
                    waiting, size = [waiting[0]], 0
        yield frequent(waiting)

    counted = (docs.select(text).mapInArrow(count, "shingle long, n long")
               .groupBy("shingle").agg(F.sum("n").alias("n")))
    return counted.orderBy(F.desc("n"), "shingle").limit(FREQUENT).toPandas().assign(
        shingle=lambda found: found["shingle"].to_numpy(np.int64).view(np.uint64)).sort_values("shingle")


def describe(frequent: pd.DataFrame, shingle_words: int, percent: int) -> Callable[[str | None], tuple]:
    """What the join needs of a text: size, digests of its set and group, prefix and sketches."""
    last = np.append(frequent["shingle"].to_numpy(np.uint64), np.uint64(2**64 - 1))
    counts = np.append(frequent["n"].to_numpy(np.int64), 0)

    def described(text: str | None) -> tuple[int, bytes, bytes, np.ndarray, bytes, bytes]:
        hashes = shingle_hashes(text, shingle_words)
        size = len(hashes)
        places = np.searchsorted(last, hashes)
        order = np.lexsort((hashes, np.where(last[places] == hashes, counts[places], 0)))
        # two sets that share `percent` of their union share as much of each, so miss at most the rest
        prefix = hashes[order[:size - -(-percent * size // 100) + 1]]
        ranges = np.bincount((hashes >> np.uint64(57)).astype(np.int64), minlength=SKETCH)
        short = b""
        if size < LARGE:
            short, ranges = parity(hashes, 4 * SKETCH).tobytes(), ranges.reshape(-1, 2).sum(1)
        sketch = short + np.minimum(ranges, 255).astype(np.uint8).tobytes()
        return (size, xxh3_128_digest(hashes.tobytes()),
                xxh3_128_digest(prefix.tobytes() + size.to_bytes(8, "little")),
                prefix.view(np.int64), sketch, parity(hashes, max(512, 1 << size.bit_length())).tobytes())

    return described


def most_apart(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many shingles only one of two linked sets can have, by the sum of their sizes."""
    return sizes - 2 * -(-percent * sizes // (100 + percent))


def sketched_apart(sketches: np.ndarray, large: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """How many shingles only one set of a pair has, at least, by the sketches of some sets."""
    odd = np.ascontiguousarray(sketches[:, :SKETCH // 2]).view(np.uint64)
    fine = sketches.astype(np.int16)
    coarse = np.where(large[:, None], fine.reshape(-1, SKETCH // 2, 2).sum(2), fine[:, SKETCH // 2:])

    def apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        found = np.abs(coarse[a] - coarse[b]).sum(1)
        small, both = ~large[a] & ~large[b], large[a] & large[b]
        bits = np.bitwise_count(odd[a[small]] ^ odd[b[small]]).sum(1, dtype=np.int64)
        found[small] = np.maximum(found[small], bits)
        found[both] = np.abs(fine[a[both]] - fine[b[both]]).sum(1)
        return found

    return apart


def near_pairs(percent: int, every: bool) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Pairs of groups in a partition's blocks that may hold linked sets.

    Rows come block by block, smaller sets first. Either every pair whose
    components differ, or for each group the nearest one on each side.
    """
    block = ["token", "low", "high"]

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        keys = rows[block].to_numpy()
        number = np.cumsum(np.append(0, (keys[1:] != keys[:-1]).any(1)))
        place, n, component, reach, own = (
            rows[c].to_numpy(np.int64) for c in ("place", "n", "component", "reach", "own"))
        crossing = keys[:, 1] != keys[:, 2]  # two slices meet: pairs inside one are compared elsewhere
        sketches = np.frombuffer(b"".join(rows["sketch"]), np.uint8).reshape(-1, SKETCH)
        apart = sketched_apart(sketches, n >= LARGE)
        before, after = np.ones(len(rows), bool), np.ones(len(rows), bool)
        found, left, step = [], np.arange(len(rows)), 0
        while len(left):
            step += 1
            left = left[left + step < len(rows)]
            # what is too large for a set, or past its block, stays so in later steps
            left = left[(number[left] == number[left + step])
                        & (100 * n[left] >= percent * n[left + step])]
            wanted = ((component[left] != component[left + step])
                      & (~crossing[left] | (own[left] != own[left + step])))
            if not every:
                wanted &= after[left] | before[left + step]
            for start in range(0, len(left), AT_ONCE):
                a = left[start:start + AT_ONCE][wanted[start:start + AT_ONCE]]
                b = a + step
                near = apart(a, b) <= most_apart(n[a] + n[b], percent) + reach[a] + reach[b]
                a, b = a[near], b[near]
                after[a] = before[b] = False
                found.append(np.stack([place[a], place[b]]))
        pairs = np.unique(np.sort(np.concatenate([np.empty((2, 0), np.int64), *found], 1), 0), axis=1)
        return pd.DataFrame({"a": pairs[0], "b": pairs[1]})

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


@F.arrow_udf(returnType=LongType())
def common(left: pa.Array, right: pa.Array) -> pa.Array:
    """How many hashes two packed sets share."""
    return pa.array([len(np.intersect1d(np.frombuffer(a.as_buffer(), np.uint64),
                                        np.frombuffer(b.as_buffer(), np.uint64), assume_unique=True))
                     for a, b in zip(left, right)], pa.int64())


@F.arrow_udf(returnType=LongType())
def least_apart(left: pa.Array, right: pa.Array) -> pa.Array:
    """How many shingles only one of two sets has, at least, by their parities."""
    def folded(value: np.ndarray, size: int) -> np.ndarray:
        return np.bitwise_xor.reduce(value.reshape(-1, size))

    found = []
    for a, b in zip(left, right):
        a, b = np.frombuffer(a.as_buffer(), np.uint8), np.frombuffer(b.as_buffer(), np.uint8)
        size = min(len(a), len(b))
        found.append(int(np.bitwise_count(folded(a, size) ^ folded(b, size)).sum(dtype=np.int64)))
    return pa.array(found, pa.int64())


class Join:
    """The steps of one join; tables between them lie in the shared work folder."""

    def __init__(self, docs: DataFrame, shingle_words: int, percent: int):
        self.docs, self.shingle_words, self.percent = docs, shingle_words, percent
        frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs, "text", shingle_words))
        described = column_function(lambda: describe(frequent.value, shingle_words, percent), DESCRIBED)
        self.sets = stored(docs.select("id", described(F.col("text")).alias("set")).select(
            "id", "set.*", F.monotonically_increasing_id().alias("place")), "shingle-sets")
        distinct = stored(self.sets.where("n > 0").groupBy("group", "digest").agg(
            F.min("place").alias("place"), F.min("id").alias("first")), "distinct-sets")
        heads = stored(distinct.groupBy("group").agg(F.min("place").alias("head")), "groups")
        #: one row per distinct set: its place, digest, smallest id and the first set of its group
        self.members = stored(distinct.join(heads, "group").drop("group"), "group-members")
        self.blocks = self._blocks(heads)

    def _blocks(self, heads: DataFrame) -> DataFrame:
        """Groups by the prefix shingles that they share with others.

        Near copies share most of their prefixes. Of shingles that the same groups have one is
        kept, as each would give the same pairs, and a group stays in a block only if the next
        smaller or larger one there is near enough in size.
        """
        tokens = (self.sets.join(heads.select(F.col("head").alias("place")), "place", "left_semi")
                  .select("place", "n", F.explode("prefix").alias("token"))
                  .where("token IS NOT NULL").repartition("token"))
        # the groups that have a shingle, by two hashes; counting reads the same shuffle as the join below
        own = F.xxhash64("place", "n")
        shared = (tokens.groupBy("token").agg(F.count(F.lit(1)).alias("groups"), F.bit_xor(own).alias("mixed"),
                                              F.bit_xor(F.xxhash64(own, F.lit(1))).alias("again"))
                  .where("groups > 1").groupBy("groups", "mixed", "again").agg(F.min("token").alias("token"))
                  .select("token", F.ceil(F.col("groups") / SLICE).alias("slices")))
        # blocks of several slices are too large to be sorted in one task, and stay whole
        sliced = F.col("slices") > 1
        by_size = Window.partitionBy("token", F.when(sliced, F.col("place"))).orderBy("n", "place")
        near = ((100 * F.lag("n").over(by_size) >= self.percent * F.col("n"))
                | (100 * F.col("n") >= self.percent * F.lead("n").over(by_size)))
        return stored(tokens.join(shared, "token").withColumn("near", sliced | near).where("near").drop("near"),
                      "blocks")

    def candidates(self, groups: DataFrame | None) -> DataFrame:
        """Pairs of groups that may hold linked sets.

        `groups` has each group's `component` and `reach`, the most by which a
        member differs from the first; without it only the nearest are paired.
        """
        rows = self.blocks.join(self.sets.select("place", "sketch"), "place")
        if groups is None:
            rows = rows.withColumns({"component": F.col("place"), "reach": F.lit(0).cast("long")})
        else:
            rows = rows.join(groups, "place")
        own = F.pmod(F.xxhash64("place"), "slices")
        by = ["token", "low", "high"]
        rows = (rows.withColumn("own", own)
                .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))
                .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
                .drop("slices", "other"))
        return (rows.repartition(*by).sortWithinPartitions(*by, "n", "place")
                .mapInPandas(near_pairs(self.percent, every=groups is not None), "a long, b long").distinct())

    def compared(self, pairs: DataFrame) -> DataFrame:
        """Compare whole sets: adds `apart`, how many shingles only one has, and `linked`."""
        pairs = stored(pairs, "pairs")
        needed = stored(pairs.select(F.col("a").alias("place")).union(pairs.select("b")).distinct()
                        .join(self.sets.select("place", "id", "digest"), "place"), "compared-sets")
        size = self.shingle_words

        def prepare() -> Callable[[str | None], tuple[bytes, bytes]]:
            def packed(text: str | None) -> tuple[bytes, bytes]:
                hashes = shingle_hashes(text, size).tobytes()
                return xxh3_128_digest(hashes), hashes
            return packed

        both = StructType([StructField("digest", BinaryType()), StructField("hashes", BinaryType())])
        ids = needed.select(F.col("id").alias("needed")).distinct()
        texts = self.docs.join(ids, F.col("id").eqNullSafe(F.col("needed")), "left_semi")
        hashes = stored(texts.select(column_function(prepare, both)(F.col("text")).alias("set")).select("set.*")
                        .join(needed.select("digest", "place"), "digest")
                        .dropDuplicates(["place"]).select("place", "hashes"), "compared-hashes")
        sizes = (F.octet_length("left") + F.octet_length("right")) / 8
        return stored(
            pairs.join(hashes.toDF("a", "left"), "a").join(hashes.toDF("b", "right"), "b")
            .select("a", "b", sizes.cast("long").alias("sizes"), common("left", "right").alias("common"))
            .select("a", "b", (F.col("sizes") - 2 * F.col("common")).alias("apart"),
                    (100 * F.col("common") >= self.percent * (F.col("sizes") - F.col("common"))).alias("linked")),
            "compared-pairs")

    def near(self, pairs: DataFrame) -> DataFrame:
        """Keep pairs of sets that may be linked by their long parities; adds `least`, a bound."""
        pairs = stored(pairs, "member-pairs")
        left, right = (self.sets.select(F.col("place").alias(name), F.col("n").alias(f"n_{name}"),
                                        F.col("parity").alias(f"parity_{name}")) for name in "ab")
        sizes = F.col("n_a") + F.col("n_b")
        most = sizes - 2 * F.ceil(self.percent * sizes / (100 + self.percent))
        return stored(pairs.join(left, "a").join(right, "b").select(
            "a", "b", most.alias("most"), least_apart("parity_a", "parity_b").alias("least"))
            .where("least <= most").drop("most"), "near-pairs")

    def still_apart(self, pairs: DataFrame, placed: DataFrame) -> DataFrame:
        """Pairs whose sets have different components, `low` and `high`."""
        a, b = (placed.select(F.col("place").alias(name), F.col("component").alias(f"of_{name}")) for name in "ab")
        return stored(pairs.join(a, "a").join(b, "b").where("of_a != of_b").select(
            "a", "b", "least", F.least("of_a", "of_b").alias("low"), F.greatest("of_a", "of_b").alias("high")),
            "pairs-apart")

    def with_components(self, links: DataFrame) -> DataFrame:
        """The distinct sets with the `component` that links give them."""
        roots = stored(smallest_reachable(links), "roots").toDF("place", "root")
        return stored(self.members.join(roots, "place", "left").withColumn(
            "component", F.coalesce("root", "place")).drop("root"), "set-components")

    def components(self) -> DataFrame:
        """All distinct sets with their final `component`."""
        own = self.members.where("place != head").select(F.col("head").alias("a"), F.col("place").alias("b"))
        first = self.compared(self.near(self.candidates(None)).select("a", "b").union(own))
        links = first.where("linked").select("a", "b")
        placed = self.with_components(links)
        reach = (first.join(own, ["a", "b"], "left_semi").groupBy(F.col("a").alias("place"))
                 .agg(F.max("apart").alias("reach")))
        parts = placed.groupBy(F.col("head").alias("place")).agg(
            F.min("component").alias("component"), F.max("component").alias("highest"))
        # a group in several components is apart from every other, and from itself
        split = F.col("component") != F.col("highest")
        groups = stored(parts.join(reach, "place", "left").select(
            "place", F.when(split, -1 - F.col("place")).otherwise(F.col("component")).alias("component"),
            F.coalesce("reach", F.lit(0)).alias("reach")), "group-components")
        itself = groups.where("component < 0").select(F.col("place").alias("a"), F.col("place").alias("b"))
        group_pairs = stored(self.candidates(groups).union(itself), "group-pairs")
        left, right = (placed.select(F.col("head").alias(group), F.col("place").alias(name))
                       for group, name in (("a", "x"), ("b", "y")))
        pairs = (group_pairs.join(left, "a").join(right, "b").where("x != y")
                 .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
                 .join(first, ["a", "b"], "left_anti"))
        near = self.near(pairs)
        for closest in (True, False):
            pairs = self.still_apart(near, placed)
            if pairs.isEmpty():
                break
            chosen = pairs
            if closest:
                chosen = pairs.groupBy("low", "high").agg(F.min_by(F.struct("a", "b"), "least").alias("p")).select("p.*")
            more = self.compared(chosen.select("a", "b")).where("linked").select("a", "b")
            if not more.isEmpty():
                links = links.union(more)
                placed = self.with_components(links)
        return placed


def jaccard_components(docs: DataFrame, key: str = "doc_id", text: str = "text",
                       shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: its id, `n_shingles` and `component_id`.

    Two documents are linked if the shingles that both have are at least
    `percent` in a hundred of those that either has. `component_id` is the
    smallest id that links lead to, the document's own included. Null, empty
    and blank texts have no shingle and no link. Rows that repeat an id count
    each; a row without an id has the component's smallest id, if any row has one.
    """
    join = Join(docs.select(F.col(key).alias("id"), F.col(text).alias("text")), shingle_words, percent)
    placed = join.components()
    least = stored(placed.groupBy("component").agg(F.min("first").alias("component_id")), "component-ids")
    found = stored(placed.join(least, "component").select("digest", "component_id"), "components")
    return join.sets.join(found, "digest", "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("n") == 0, F.col("id")).otherwise(F.col("component_id")).alias("component_id"))
