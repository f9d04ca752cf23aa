"""Benchmark passages in documents, found by winnowing.

Every run of `GRAM` words has a hash, and of each `WINDOW` runs in a row the
smallest hash is kept. Two texts that share `GRAM + WINDOW - 1` words in a row
therefore keep a common fingerprint. Documents and benchmark items are joined
on fingerprints, and each hit is extended word by word on both sides to the
whole shared span.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendero.session import stored

#: A shared span of so many words counts; shorter items count whole.
SPAN = 13
GRAM = 5
WINDOW = SPAN - GRAM + 1

#: What lies between words, once A-Z are lower-cased.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def named(value: Column, use: Callable[[Column], Column]) -> Column:
    """Let an expression use a value many times that is worked out once."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """A text's words; none for null."""
    lowered = F.translate(text, CAPITALS, CAPITALS.lower())
    return F.coalesce(F.array_remove(F.split(lowered, BETWEEN_WORDS), ""),
                      F.array().cast("array<string>"))


def places(count: Column) -> Column:
    """0 up to a count, which may be 0 or less."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))


def gram_hashes(text_words: Column, gram: int) -> Column:
    """A hash for each run of `gram` words."""
    return named(F.transform(text_words, lambda word: F.xxhash64(word)), lambda hashes: F.transform(
        places(F.size(hashes) - gram + 1),
        lambda at: F.xxhash64(*(hashes[at + i] for i in range(gram)))))


def winnowed(text_words: Column, gram: int, window: int) -> Column:
    """The distinct smallest hashes of each `window` runs in a row."""
    def smallest(hashes: Column) -> Column:
        if window == 1:
            return hashes
        return F.transform(places(F.size(hashes) - window + 1),
                           lambda at: F.least(*(hashes[at + i] for i in range(window))))

    return F.array_distinct(named(gram_hashes(text_words, gram), smallest))


def hit_contexts(text_words: Column, gram: int, window: int) -> Column:
    """For each place whose hash winnowing keeps: the hash, the place, and the words around.

    `reach` is the window, `before` has the up to `window - 1` words before the run, nearest first,
    `inside` the run and `after` as many words after it.
    """
    def around(own: Column, hashes: Column, kept: Column) -> Column:
        def context(at: Column) -> Column:
            reach, after = F.least(at, F.lit(window - 1)), at + gram
            return F.struct(
                hashes[at].alias("hash"), at.alias("at"), F.lit(window).alias("reach"),
                F.transform(places(reach), lambda i: own[at - i - 1]).alias("before"),
                F.transform(places(F.lit(gram)), lambda i: own[at + i]).alias("inside"),
                F.transform(places(F.least(F.size(own) - after, F.lit(window - 1))),
                            lambda i: own[after + i]).alias("after"))

        return F.transform(F.filter(places(F.size(hashes)),
                                    lambda at: F.array_contains(kept, hashes[at])), context)

    return named(text_words, lambda own: named(gram_hashes(own, gram), lambda hashes: named(
        winnowed(own, gram, window), lambda kept: around(own, hashes, kept))))


def shared_start(left: Column, right: Column) -> Column:
    """How many elements two arrays of words have in common from their start."""
    differs = F.array_position(F.zip_with(left, right, lambda a, b: a.eqNullSafe(b)), False)
    return F.when(differs > 0, differs - 1).otherwise(F.size(left)).cast("int")


def shared_spans(docs: DataFrame, items: DataFrame, short: list[int]) -> DataFrame:
    """Spans that documents share with items: `SPAN` words or more, or whole shorter items.

    Both have `id` and `words`; `short` has the lengths of shorter items. Returns
    `id`, `item_id`, and the `first` and `last` word of what is shared around a
    common fingerprint. Places of an item with equal words around them count
    once, so a phrase that item and document repeat doesn't multiply.
    """
    text_words = F.col("words")
    kinds = [(GRAM, WINDOW), *((length, 1) for length in short)]
    own_kind = [F.when(F.size("words") == gram if window == 1 else F.size("words") >= SPAN,
                       hit_contexts(text_words, gram, window)) for gram, window in kinds]
    marks = items.select(F.col("id").alias("item_id"), F.explode(F.flatten(F.array_compact(F.array(*own_kind))))
                         .alias("b")).select("item_id", F.col("b").dropFields("at").alias("b"))
    marks = stored(marks.distinct(), "benchmark-marks")
    prints = docs.select("id", F.explode(F.flatten(F.array(
        *(winnowed(text_words, *kind) for kind in kinds)))).alias("hash"))
    met = prints.join(marks.select(F.col("b.hash").alias("hash")), "hash", "left_semi")
    # stored, so that the planner knows how few they are before it moves any text
    touched = docs.join(stored(met.select("id").distinct(), "touched"), "id", "left_semi")
    hits = (touched.select("id", F.explode(F.flatten(F.array(
        *(hit_contexts(text_words, *kind) for kind in kinds)))).alias("d"))
        .join(marks, F.expr("d.hash = b.hash AND d.inside = b.inside AND d.reach = b.reach")))
    before, after = shared_start(F.col("d.before"), F.col("b.before")), shared_start(
        F.col("d.after"), F.col("b.after"))
    gram = F.size("d.inside")
    return hits.select("id", "item_id", (F.col("d.at") - before).alias("first"),
                       (F.col("d.at") + gram - 1 + after).alias("last"),
                       (gram + F.col("d.reach") - 1).alias("least")).where(
        "last - first + 1 >= least").drop("least")


def contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id",
                  text: str = "text", item: str = "item_id") -> DataFrame:
    """One row per document: how much of it benchmark items hold.

    A document's word is hit if it lies in 13 words in a row, or in a whole
    shorter item, that an item has too. Returns the id, `n_words`, `n_hit`,
    `items` (the sorted ids, as strings, of the items found) and
    `contaminated`: at least one word in twenty is hit. Null texts have no
    words. Documents that repeat an id share the id's hits; items that repeat
    one are one item.
    """
    docs = docs.select(F.col(key).alias("id"), words(F.col(text)).alias("words"))
    items = benchmark.select(F.col(item).cast("string").alias("id"),
                             words(F.col("text")).alias("words")).where("size(words) > 0")
    short = items.select(F.size("words").alias("n")).where(F.col("n") < SPAN).distinct()
    lengths = sorted(row["n"] for row in short.collect())  # at most 12
    spans = stored(shared_spans(docs, items, lengths).distinct(), "shared-spans")
    hit = (spans.select("id", F.explode(F.sequence("first", "last")).alias("at")).distinct()
           .groupBy("id").agg(F.count("*").alias("n_hit")))
    found = (spans.select("id", "item_id").distinct()
             .groupBy("id").agg(F.array_sort(F.collect_list("item_id")).alias("items")))
    n_words, n_hit = F.size("words").cast("long"), F.coalesce("n_hit", F.lit(0).cast("long"))
    return (docs.select("id", n_words.alias("n_words"))
            .join(hit.join(found, "id"), "id", "left")
            .select(F.col("id").alias(key), "n_words", n_hit.alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated")))
