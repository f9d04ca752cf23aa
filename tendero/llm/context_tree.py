"""Code lengths of words by context-tree weighting over bytes.

Texts are taken as lower-cased words, each followed by a space. Contexts don't
reach back over a word's start, so a word costs the same wherever it stands.
Each byte is eight binary decisions, and each decision is predicted in every
context of 0 to `DEPTH` preceding bytes. Context-tree weighting mixes the
estimates of all depths by how well each described the training texts.

The tree is built in two parts. Contexts of at most two bytes have at most 2^24
code lengths whatever the corpus' size, so tasks receive them as one table.
Longer contexts grow with the corpus: Spark brings those with the same last two
bytes together, where the tree below these two bytes is weighted as a whole,
and takes the code lengths back to the distinct words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tendero.llm.columns import column_function
from tendero.session import stored

#: The bytes that end a word and a text.
SPACE, END = b" \n"
#: Texts are taken together to about so many bytes when their triples are counted.
CHUNK = 4_000_000
#: Preceding bytes that the longest contexts have.
DEPTH = 7
#: A long context's estimate starts from that of the next shorter one, as if seen so many times.
STRENGTH = 1.0
#: Neighbouring words whose bytes are looked up together, as a power of two.
NEIGHBOURS = 14
#: Bytes in context that are weighted together, unless more have the same two bytes before them.
AT_ONCE = 1 << 19

#: Logs of the products' first values; Stirling's series gives the others.
_halves = np.concatenate([[0.0], np.cumsum(np.log(np.arange(64) + 0.5))])
_wholes = np.concatenate([[0.0], np.cumsum(np.log(np.arange(64) + 1.0))])


def words_of(text: str | None) -> list[bytes]:
    """A text's words between ASCII white space, with A-Z lower-cased; null has none."""
    return (text or "").encode().lower().split()


def triples(words: Iterable[bytes]) -> np.ndarray:
    """Each byte of some words with the two before it, as one number.

    A space ends each word, and a line feed ends them all. Before a word's
    first byte there are only spaces.
    """
    data = np.frombuffer(b"  " + b" ".join([*words, b"\n"]), np.uint8).astype(np.uint32)
    before = np.where(data[1:-1] == SPACE, SPACE, data[:-2])
    return before << 16 | data[1:-1] << 8 | data[2:]


def count_triples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The triples of a task's texts with their counts, in chunks."""
    def summed(waiting: list[np.ndarray]) -> pd.DataFrame:
        values, counts = np.unique(np.concatenate(waiting), return_counts=True)
        return pd.DataFrame({"triple": values.astype(np.int64), "n": counts})

    waiting: list[np.ndarray] = []
    size = 0
    for batch in batches:
        for text in batch.iloc[:, 0]:
            waiting.append(triples(words_of(text)))
            size += len(waiting[-1])
            if size > CHUNK:
                yield summed(waiting)
                waiting, size = [], 0
    if waiting:
        yield summed(waiting)


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The log probability of a decision's outcomes by sequential KT estimates."""
    def product(counts: np.ndarray, exact: np.ndarray, series: Callable) -> np.ndarray:
        return np.where(counts < len(exact), exact[np.minimum(counts, len(exact) - 1)],
                        series(np.maximum(counts, 1)))

    def halves(n: np.ndarray) -> np.ndarray:  # log of 1/2 * 3/2 * ... * (n - 1/2)
        return n * np.log(n) - n + np.log(2) / 2 - 1 / (24 * n)

    def wholes(n: np.ndarray) -> np.ndarray:  # log of 1 * 2 * ... * n
        return n * np.log(n) - n + np.log(2 * np.pi * n) / 2 + 1 / (12 * n)

    return (product(zeros, _halves, halves) + product(ones, _halves, halves)
            - product(zeros + ones, _wholes, wholes))


def decisions(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Zeros and ones seen at each of the 255 decisions, from counts or chances by byte.

    Decision 1 is the highest bit; 2d and 2d + 1 follow a zero or a one at d.
    """
    below = np.zeros((*counts.shape[:-1], 512), counts.dtype)
    below[..., 256:] = counts
    for node in range(255, 0, -1):
        below[..., node] = below[..., 2 * node] + below[..., 2 * node + 1]
    return below[..., 0:512:2][..., :256], below[..., 1:512:2][..., :256]


class CodeLengths(NamedTuple):
    """Bits for each byte in each context of two bytes.

    `row` has the row of `bits` for every context; contexts that training texts
    don't have share one for each last byte.
    """

    row: np.ndarray
    bits: np.ndarray

    def of(self, triple: np.ndarray) -> np.ndarray:
        return self.bits[self.row[triple >> 8], triple & 255]


def code_lengths(triple: np.ndarray, n: np.ndarray) -> CodeLengths:
    """Weight the contexts of at most two bytes by counts of triples, numbered as `triples` does."""
    order = np.argsort(triple >> 8 & 255, kind="stable")
    triple, n = triple[order], n[order]
    ends = np.searchsorted(triple >> 8 & 255, np.arange(257))

    def pair_counts(last: int) -> tuple[np.ndarray, np.ndarray]:
        """The bytes seen before a last byte, and counts for each and one not seen."""
        mine = slice(ends[last], ends[last + 1])
        before, place = np.unique(triple[mine] >> 16, return_inverse=True)
        counts = np.zeros((len(before) + 1, 256), np.int64)
        counts[place, triple[mine] & 255] = n[mine]
        return before, counts

    single = np.stack([pair_counts(last)[1].sum(0) for last in range(256)])
    # a node's own estimate against the weighted product of its children
    deep = np.stack([log_estimate(*decisions(pair_counts(last)[1])).sum(0) for last in range(256)])
    own = log_estimate(*decisions(single))
    stay_single = sigmoid(own - deep)
    weighted = np.logaddexp(own, deep) - np.log(2)
    root = decisions(single.sum(0))
    stay_root = sigmoid(log_estimate(*root) - weighted.sum(0))

    def chance_of_one(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
        return (ones + 0.5) / (zeros + ones + 1)

    row, tables, size = np.zeros(1 << 16, np.int32), [], 0
    at_root = chance_of_one(*root)
    for last in range(256):
        before, counts = pair_counts(last)
        stay = stay_single[last]
        ones = (stay * chance_of_one(*decisions(single[last]))
                + (1 - stay) * chance_of_one(*decisions(counts)))
        ones = stay_root * at_root + (1 - stay_root) * ones
        bits = np.zeros((len(counts), 512))
        for node in range(1, 256):
            bits[:, 2 * node] = bits[:, node] - np.log2(1 - ones[:, node])
            bits[:, 2 * node + 1] = bits[:, node] - np.log2(ones[:, node])
        tables.append(bits[:, 256:].astype(np.float32))
        row[np.arange(256) << 8 | last] = size + len(before)
        row[before << 8 | last] = size + np.arange(len(before))
        size += len(counts)
    return CodeLengths(row, np.concatenate(tables))


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -700, 700)))


def train(texts: DataFrame) -> CodeLengths:
    """The code lengths in contexts of at most two bytes, learnt from a table's only column of texts.

    Null texts count as empty. Without rows every byte takes eight bits.
    """
    counts = (texts.mapInPandas(count_triples, "triple long, n long")
              .groupBy("triple").agg(F.sum("n").alias("n")).toPandas())
    return code_lengths(counts["triple"].to_numpy(np.int64), counts["n"].to_numpy(np.int64))


def code_length(text: Column, lengths: Broadcast[CodeLengths]) -> Column:
    """Bits that contexts of at most two bytes need for each whole text and its end; null is empty."""
    def prepare() -> Callable[[str | None], float]:
        table = lengths.value
        return lambda value: float(table.of(triples(words_of(value))).sum(dtype=np.float64))

    return column_function(prepare, DoubleType())(text)


def in_context(words: list[bytes]) -> np.ndarray:
    """Each byte of some words, and the space after each, with the `DEPTH` bytes before it.

    The byte is lowest in its number and the one just before it highest. Before
    a word's first byte there are only spaces.
    """
    data = np.frombuffer(b" " * DEPTH + b" ".join([*words, b""]), np.uint8)
    found = data[DEPTH:].astype(np.uint64)
    inside = np.ones(len(found), bool)
    for back in range(1, DEPTH + 1):
        before = data[DEPTH - back:len(data) - back]
        inside &= before != SPACE
        found |= np.where(inside, before, SPACE).astype(np.uint64) << np.uint64(64 - 8 * back)
    return found


def log_rising(start: np.ndarray, times: np.ndarray) -> np.ndarray:
    """The log of start * (start + 1) * ..., with so many factors."""
    def log_gamma(x: np.ndarray) -> np.ndarray:  # Stirling's series, three steps up
        y = x + 3
        return (y - 0.5) * np.log(y) - y + 1 / (12 * y) - 1 / (360 * y ** 3) - np.log(x * (x + 1) * (x + 2))

    found = np.zeros(len(times))
    some = times > 0
    found[some] = log_gamma(start[some] + times[some]) - log_gamma(start[some])
    return found


def chances_of_one(key: np.ndarray, ones: np.ndarray, n: np.ndarray, shallow: np.ndarray) -> np.ndarray:
    """The weighted chance of a one for each row of a decision in context.

    `key` is sorted and has the contexts' bytes, the last one highest; `ones`
    and `n` count ones and all outcomes. `shallow` has the chance by contexts of
    at most two bytes for each row.
    """
    # nodes by depth, from the longest contexts to those of two bytes
    first, levels = np.arange(len(key)), []
    for depth in range(DEPTH, 1, -1):
        node = key[first] >> np.uint64(8 * (DEPTH - depth))
        starts = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
        ones, n = np.add.reduceat(ones, starts), np.add.reduceat(n, starts)
        levels.append((starts, np.diff(np.append(starts, len(first))), ones, n))
        first = first[starts]
    levels.reverse()

    chance = shallow[first]
    seen = levels[0][2:]
    estimates = [(chance, seen[0] * np.log(chance) + (seen[1] - seen[0]) * np.log1p(-chance))]
    for (_, children, *_), (_, _, ones, n) in zip(levels, levels[1:]):
        chance = np.repeat(chance, children)
        own = (log_rising(STRENGTH * chance, ones) + log_rising(STRENGTH * (1 - chance), n - ones)
               - log_rising(np.full(len(n), STRENGTH), n))
        chance = np.clip((ones + STRENGTH * chance) / (n + STRENGTH), 1e-12, 1 - 1e-12)
        estimates.append((chance, own))

    # a node's own estimate against the weighted product of its children
    weighted, stay = estimates[-1][1], [np.ones(len(estimates[-1][1]))]
    for (starts, *_), (_, own) in zip(levels[-2::-1], estimates[-2::-1]):
        deep = np.add.reduceat(weighted, starts)
        stay.append(sigmoid(own - deep))
        weighted = np.logaddexp(own, deep) - np.log(2)
    found, left = np.zeros(len(first)), np.ones(len(first))
    for (_, children, *_), (chance, _), here in zip(levels, estimates, reversed(stay)):
        found, left = found + left * here * chance, left * (1 - here)
        found, left = np.repeat(found, children), np.repeat(left, children)
    return found


def deep_code_lengths(found: np.ndarray, n: np.ndarray, lengths: CodeLengths) -> np.ndarray:
    """Bits for distinct bytes in context, numbered as `in_context` does, seen `n` times in training.

    All bytes with the same two before them have to be given at once.
    """
    two, place = np.unique(found >> np.uint64(48), return_inverse=True)
    two = two.astype(np.int64)
    zeros, ones = decisions(np.exp2(-lengths.bits[lengths.row[(two & 255) << 8 | two >> 8]].astype(float)))
    shallow = ones / np.maximum(zeros + ones, 1e-300)
    context, byte = found >> np.uint64(8), (found & np.uint64(255)).astype(np.int64)
    bits = np.zeros(len(found))
    for bit in range(8):
        decision, one = 1 << bit | byte >> 8 - bit, byte >> 7 - bit & 1
        key = (decision - (1 << bit)).astype(np.uint64) << np.uint64(56) | context
        order = np.argsort(key, kind="stable")
        chance = np.empty(len(found))
        chance[order] = chances_of_one(key[order], (n * one)[order], n[order],
                                       np.clip(shallow[place, decision], 1e-12, 1 - 1e-12)[order])
        bits -= np.log2(np.where(one == 1, chance, 1 - chance))
    return bits


def bytes_in_context(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct bytes in context of neighbouring words, with their counts in training."""
    for batch in batches:
        words, c = batch.column("spelling").to_pylist(), batch.column("c").to_numpy()
        chunk = batch.column("chunk").to_numpy()
        ends = [0, *(np.flatnonzero(chunk[1:] != chunk[:-1]) + 1), len(chunk)]
        for start, end in zip(ends, ends[1:]):
            if start == end:
                continue
            found, place = np.unique(in_context(words[start:end]), return_inverse=True)
            sizes = np.fromiter((len(word) + 1 for word in words[start:end]), np.int64, end - start)
            n = np.zeros(len(found), np.int64)
            np.add.at(n, place, np.repeat(c[start:end], sizes))
            yield pa.record_batch({"chunk": np.full(len(found), chunk[start]),
                                   "found": found.view(np.int64), "n": n})


def weighted_below(lengths: Broadcast[CodeLengths]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds code lengths to bytes in context, which come sorted."""
    def weigh(rows: pa.Table) -> pa.RecordBatch:
        found, place = np.unique(rows["found"].to_numpy().view(np.uint64), return_inverse=True)
        n = np.zeros(len(found), np.int64)
        np.add.at(n, place, rows["n"].to_numpy())
        bits = deep_code_lengths(found, n, lengths.value)
        return pa.record_batch({"chunk": rows["chunk"].to_numpy(), "found": rows["found"].to_numpy(),
                                "bits": bits[place].astype(np.float32)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += len(batch)
            if size >= AT_ONCE:
                rows = pa.Table.from_batches(waiting)
                two = rows["found"].to_numpy() >> 48
                whole = int(np.searchsorted(two, two[-1]))  # the last two bytes' rows may go on
                if whole:
                    yield weigh(rows[:whole])
                waiting = rows[whole:].to_batches()
                size -= whole
        if size:
            yield weigh(pa.Table.from_batches(waiting))

    return run


def word_bits(words: DataFrame, lengths: Broadcast[CodeLengths]) -> DataFrame:
    """The code length of each word and the space after it, in contexts back to `DEPTH` bytes.

    `words` has a `word` id, its `spelling` (binary) and `c`, how often training
    texts have it, which may be 0. Returns `word`, `c` and `bits`.
    """
    # words with the same start lie together, so that it is looked up once for all of them
    words = stored(words.repartitionByRange("spelling").sortWithinPartitions("spelling").withColumn(
        "chunk", F.shiftright(F.monotonically_increasing_id(), NEIGHBOURS)), "spelled-words")
    found = (words.select("chunk", "spelling", "c").mapInArrow(bytes_in_context, "chunk long, found long, n long")
             .repartition(F.shiftright("found", 48)).sortWithinPartitions("found")
             .mapInArrow(weighted_below(lengths), "chunk long, found long, bits float"))

    def add_up(own: pa.Table, found: pa.Table) -> pa.Table:
        known = found["found"].to_numpy().view(np.uint64)
        order = np.argsort(known)
        spelled = own["spelling"].to_pylist()
        place = order[np.searchsorted(known, in_context(spelled), sorter=order)]
        starts = np.cumsum([0, *(len(word) + 1 for word in spelled[:-1])])
        bits = np.add.reduceat(found["bits"].to_numpy()[place], starts, dtype=np.float64)
        return pa.table({"word": own["word"], "c": own["c"], "bits": bits})

    return words.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(
        add_up, "word long, c long, bits double")
