"""The corpus pipeline, stage by stage. The offensive word is made up for the test."""

from functools import reduce

import pytest

import corpus_pipeline
from smogline.storage import materialize
from tests.llm.support import make_documents, random_words, with_clashing_columns

PASSAGE = random_words("passage", 60)
INJECTED_DOCS = {
    1000: [*random_words(1000, 40), "grubbok"],
    1001: random_words(1001, 200),
    1002: [*random_words(1001, 200), "edited"],
    1003: random_words(1003, 90) + PASSAGE,
    1004: PASSAGE + random_words(1004, 90),
    1005: PASSAGE,
    # Must be kept: its near-duplicate with the lower ID is dropped as toxic before deduplication.
    1006: random_words(1000, 40),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    words_by_doc = {
        doc_id: random_words(doc_id, 30) + ["grubbok"] * (doc_id < 30)
        for doc_id in range(150)
    } | INJECTED_DOCS
    rows = [(doc_id, " ".join(words)) for doc_id, words in words_by_doc.items()]
    rows += [
        rows[100],
        (2000, None),
        (2001, ""),
        (None, "no id"),
        (2002, " ".join(random_words("long", 60_000))),
    ]
    metadata_exprs = [
        "string(NULL) AS lang",
        "'s' AS source",
        "bigint(length(text)) AS n_chars",
    ]
    with_clashing_columns(
        make_documents(spark, rows).selectExpr("*", *metadata_exprs)
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    labels_df = spark.range(150).selectExpr(
        "id AS doc_id", "1 AS quality", "int(id < 30) AS toxic"
    )
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_each_stage_consumes_previous_stage_output(spark, folder, monkeypatch):
    outputs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "materialize",
        lambda df: outputs.append(materialize(df)) or outputs[-1],
    )
    pieces_df = corpus_pipeline.run(spark, folder)

    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    assert all(stage_df.dtypes == docs_df.dtypes for stage_df in outputs[:-1])
    raw, non_toxic, deduplicated, trimmed = (
        set(stage_df.collect()) for stage_df in [docs_df, *outputs[:-1]]
    )
    assert raw >= non_toxic >= deduplicated
    assert {row.doc_id for row in raw - non_toxic} == {*range(30), 1000}
    assert {row.doc_id for row in non_toxic - deduplicated} == {1002}
    assert {row.doc_id for row in deduplicated - trimmed} == {1004, 1005}
    remaining_text = " ".join(random_words(1004, 90))
    assert [(row.text, row.n_chars, row.n_words) for row in trimmed - deduplicated] == [
        (remaining_text, len(remaining_text), "extra")
    ]
    packed_doc_ids = [row.doc_id for row in pieces_df.where("start = 0").collect()]
    assert sorted(packed_doc_ids, key=repr) == sorted(
        (row.doc_id for row in trimmed), key=repr
    )


def test_empty_input(spark, folder):
    empty_df = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert (
        reduce(
            lambda df, stage: stage[1](spark, df, folder),
            corpus_pipeline.STAGES,
            empty_df,
        ).collect()
        == []
    )
