"""Test each pipeline stage on injected cases. The toxic term is an invented word."""

import random

import pytest

import corpus_pipeline
from tests.llm.texts import (
    book,
    collect_by_id,
    make_corpus,
    apply_word_edits,
    prose,
    make_dirty_corpus,
)

RNG = random.Random(12)
CLEAN_TEXTS = [f"{prose(RNG, 200)}.\n{prose(RNG, 30)}." for _ in range(60)]
TOXIC_TEXTS = [f"{prose(RNG, 30)}. You grobnak." for _ in range(20)]
QUESTION = prose(RNG, 20)
FOOTER = "All rights reserved by nobody in 2024"
LINES = [prose(RNG, 15) for _ in range(12)]
INJECTED_TEXTS = {
    80: CLEAN_TEXTS[0],
    81: "\n".join(
        f"{apply_word_edits(RNG, line, 1)} anew" for line in CLEAN_TEXTS[1].split("\n")
    ),
    82: f"{prose(RNG, 40)} {QUESTION}",
    83: f"{prose(RNG, 40)}\n{FOOTER}",
    84: f"{prose(RNG, 40)}\n{FOOTER.replace('4', '5')}",
    85: None,
    86: "\n".join(LINES),
    87: "\n".join([*LINES[:-1], f"{LINES[-1]} and some more"]),
    88: book(),
    89: f"{prose(RNG, 40)} Quuxly.",
}
TEXTS = [*CLEAN_TEXTS, *TOXIC_TEXTS, *INJECTED_TEXTS.values()]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id >= 60)) for doc_id in range(80)], "doc_id long, toxic int"
    )
    labels_df.write.parquet(f"{path}/labels.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, QUESTION), (2, "quuxly")], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    make_corpus(spark, []).write.parquet(f"{path}/documents.parquet")
    return str(path)


def test_each_stage_removes_only_expected_documents(spark, folder):
    docs = make_dirty_corpus(
        make_corpus(spark, TEXTS),
        "toxicity",
        "n_lines_removed",
        "others",
        "component_id",
    )
    docs = docs.selectExpr("*", "bigint(length(text)) AS n_chars")
    schema, remaining_ids = docs.dtypes, set(range(len(TEXTS)))
    removed_ids_by_stage = [range(60, 80), [80, 87], [81], [82, 89]]
    for (_, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        result_df = stage(spark, docs, folder)
        docs = spark.createDataFrame(result_df.collect(), result_df.schema)
        remaining_ids -= set(removed_ids)
        assert docs.dtypes == schema
        assert collect_by_id(docs, "toxicity", "n_lines_removed") == dict.fromkeys(
            remaining_ids, ("other", "other")
        )
    expected = {doc_id: TEXTS[doc_id] for doc_id in remaining_ids} | {
        84: TEXTS[84].split("\n")[0]
    }
    assert collect_by_id(docs, "text", "n_chars") == {
        doc_id: (text, text and len(text)) for doc_id, text in expected.items()
    }
    assert {
        row.doc_id for row in corpus_pipeline.pack(spark, docs, folder).collect()
    } == remaining_ids


def test_empty_corpus_produces_empty_output(spark, folder):
    assert corpus_pipeline.run(spark, folder).isEmpty()
