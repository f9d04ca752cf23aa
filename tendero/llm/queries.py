"""One job per corpus operator, each over a whole table.

Each takes the session and the folder with one `<table>.parquet` per table.
"""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.llm import byte_bpe, context_tree, language_id, toxicity, vector_codes, warc
from tendero.llm.decontamination import contamination
from tendero.llm.jaccard_join import jaccard_components
from tendero.llm.license_scan import license_scan
from tendero.llm.quality_rules import quality
from tendero.llm.resampling import resample
from tendero.llm.simhash import near_duplicates
from tendero.llm.token_counts import token_count
from tendero.llm.word_scores import word_scores
from tendero.session import fresh_dir, stored

#: Longest training sequence, in tokens.
MAX_TOKENS = 1024
#: Capture time of pages, whose table has none.
CAPTURED = "1970-01-01T00:00:00Z"


def tokenizer_file(name: str) -> str:
    """A vocabulary file's path in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a training sequence."""
    n_tokens = token_count(F.col("text"), tokenizer_file("byte_bpe_50k.json"))
    return documents(spark, tables_dir).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        n_tokens.alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition measures of every document, and whether it is kept."""
    return documents(spark, tables_dir).select(
        "doc_id", quality(F.col("text")).alias("quality")).select("doc_id", "quality.*")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate component."""
    found = near_duplicates(documents(spark, tables_dir), shingle_words=3, radius=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    coded = byte_bpe.round_trip(F.col("text"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return documents(spark, tables_dir).select("doc_id", coded.alias("coded")).select(
        "doc_id", (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"), F.sha2("coded.decoded", 256).alias("decoded_sha256"))


def document_language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability under the language model and by add-one word counts.

    Both learn from documents outside a seventh that is held out by id.
    """
    docs = documents(spark, tables_dir).select(
        "doc_id", "text", (F.crc32(F.col("doc_id").cast("string")) % 7 != 2).alias("training"))
    spelling = context_tree.train(docs.where("training").select("text"))
    return word_scores(docs, spark.sparkContext.broadcast(spelling)).select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's predicted language.

    The model learns from documents outside a quarter that is held out by id.
    """
    docs = documents(spark, tables_dir).withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = language_id.train(docs.where("NOT held_out"))
    return docs.select("doc_id", "held_out", language_id.language(F.col("text"), model).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's expected toxicity grade, learnt from the labelled documents."""
    docs = documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.train(docs.select("doc_id", "text").join(labels, "doc_id"))
    return docs.select("doc_id", toxicity.severity(F.col("text"), model).alias("s")).select("doc_id", "s.*")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page as WARC records and report each capture as read back."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select(
        "page_id", "url", F.col("html").cast("binary").alias("payload"))
    folder = fresh_dir(spark, "warc")
    warc.write_warc(pages, folder, CAPTURED)
    found = warc.captures(stored(warc.read_warc(spark, folder, payloads=False), "records"))
    return found.select(
        F.col("metadata.fields")["page-id"].cast("long").alias("page_id"),
        "response.payload_bytes", "response.payload_digest",
        F.col("response.type").alias("record_type"),
        F.col("metadata.fields")["first-page-id"].cast("long").alias("refers_to"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document states."""
    return documents(spark, tables_dir).select(
        "doc_id", license_scan(F.col("text")).alias("found")).select("doc_id", "found.*")


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document benchmark items hold, and which items."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = contamination(documents(spark, tables_dir), benchmark)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def document_overlap_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of shingles and its component of documents with nearly the same ones."""
    return jaccard_components(documents(spark, tables_dir), shingle_words=3, percent=90)


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding's code and error, with the error of all that share its label."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding", "label")
    books = vector_codes.train(vectors)
    coded = stored(vector_codes.compress(vectors, books).drop("embedding"), "vector-codes")
    by_label = stored(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")),
                      "label-errors")
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's weight by its likeness to the benchmark, and the rank of the twentieth drawn."""
    return resample(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
