"""Prepare a text corpus for training: filter, deduplicate, decontaminate, encode.

Each stage works on all documents that the one before kept, and is written to
the shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.llm import byte_bpe, language_id
from tendero.llm.decontamination import contamination
from tendero.llm.quality_rules import quality
from tendero.llm.queries import documents, tokenizer_file
from tendero.llm.simhash import near_duplicates
from tendero.session import stored

#: A document goes if its language is less certain than this.
LEAST_LANGUAGE_SCORE = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves too much."""
    judged = docs.select(F.struct("*").alias("doc"), quality(F.col("text")).alias("quality"))
    return judged.where("quality.kept").select("doc.*")


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language that the labelled ones teach.

    Without labels nothing tells languages apart: all documents with letters stay.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = docs.select(F.struct("*").alias("doc"),
                         language_id.language(F.col("text"), model).alias("language"))
    return judged.where((F.col("language.lang") != language_id.UNKNOWN) & (
        F.col("language.score") >= LEAST_LANGUAGE_SCORE)).select("doc.*")


def numbered(docs: DataFrame) -> DataFrame:
    """Each row as `doc`, with its `text` and a `place` of its own, as ids may be null or repeat."""
    # stored, so that a row keeps its number however often it is read
    return stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("place")),
                  "numbered").withColumn("text", F.col("doc.text"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Of rows that repeat that id one stays; one without an id stays only if none has any.
    """
    rows = numbered(docs)
    order = F.struct(F.col("doc.doc_id").isNull().alias("no_id"), "doc.doc_id", "place")
    groups = near_duplicates(rows.select(order.alias("key"), "text"), key="key", shingle_words=3, radius=2)
    kept = groups.where("key.place = component_id.place").select("key.place")
    return rows.join(kept, "place", "left_semi").select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    rows = numbered(docs)
    found = contamination(rows, benchmark, key="place").where("contaminated").select("place")
    return rows.join(found, "place", "left_anti").select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents that remain, ready for training."""
    ids = byte_bpe.encode(F.col("text"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return docs.select("doc_id", "lang", "source", ids.alias("ids")).withColumn(
        "n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("language identification", keep_known_language),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
