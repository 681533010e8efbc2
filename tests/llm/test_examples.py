"""Tests for selecting the classifiers' labelled training examples."""

import pytest
from pyspark.sql.functions import col, length, lit, when

from flightlag.llm import queries
from flightlag.llm.examples import collect_with_byte_limit, sample_labelled_texts
from tests.comparing import assert_rows, collect_rows
from tests.llm.texts import make_corpus, make_dirty_corpus


def test_byte_limit_drops_examples_without_truncating_them(spark, caplog):
    docs = make_corpus(spark, [f"{i:>100}" for i in range(50)])
    examples = sample_labelled_texts(
        docs, docs.withColumn("good", lit(1)), "good", max_examples=30
    )
    all_rows, limited_rows = (
        collect_with_byte_limit(examples, length("text"), limit)
        for limit in (3_000, 1_001)
    )
    assert len(all_rows) == 30 and limited_rows == all_rows[:11]
    assert caplog.text.count("hold only") == 1 and "11 of 30 examples" in caplog.text


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_scores_ignore_held_out_labels_and_duplicate_rows(
    spark, tables, tmp_path, query
):
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    for label_col in ("quality", "toxic"):
        flipped = when(queries.in_fold(0), 1 - col(label_col)).otherwise(col(label_col))
        labels = labels.withColumn(label_col, flipped)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    make_dirty_corpus(docs, "score", "label").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_rows(query(spark, str(tmp_path)), collect_rows(query(spark, tables)))
