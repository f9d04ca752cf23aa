"""Stages of the corpus pipeline on small documents made up for the tests."""

from __future__ import annotations

import corpus_pipeline
from llm.corpus import prose

SCHEMA = "doc_id long, text string, lang string"


def test_documents_with_letters_stay_without_language_labels(spark):
    rows = [(1, prose("en", 30, 1), None), (2, "12 !", None), (3, None, None), (4, "été", None)]
    kept = corpus_pipeline.keep_known_language(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert {row["doc_id"] for row in kept.collect()} == {1, 4}


def test_one_row_of_each_near_duplicate_group_stays_whatever_its_id(spark):
    texts = [prose("en", 60, seed) for seed in range(4)]
    rows = [(None, texts[0], "a"), (7, texts[1], "b"), (7, texts[1], "b"), (None, texts[1], "b"),
            (7, texts[2], "c"), (None, texts[3], "d"), (None, texts[3], "d"), (9, texts[2], "c")]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert kept.columns == ["doc_id", "text", "lang"]
    assert sorted((row["lang"], row["doc_id"]) for row in kept.collect()) == [
        ("a", None), ("b", 7), ("c", 7), ("d", None)]


def test_contaminated_documents_go_whatever_their_id(spark, tmp_path):
    texts = [prose("en", 60, seed) for seed in range(3)]
    spark.createDataFrame([(1, texts[0])], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    rows = [(None, texts[0], "a"), (None, texts[1], "b"), (5, texts[0], "c"), (5, texts[2], "d")]
    kept = corpus_pipeline.drop_contaminated(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    assert sorted(row["lang"] for row in kept.collect()) == ["b", "d"]
