"""Pipeline tests on a synthetic corpus seeded with one case for each stage."""

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from millrace.llm.queries import PIECE_MODEL
from millrace.llm.tables import SCHEMAS
from millrace.llm.vocabularies import vocabulary_path
from tests.building import create_dataframe
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import generate_text, write_corpus

BENCHMARK_ITEM = generate_text(999, 30)
CLEAN_DOCUMENTS = {doc_id: generate_text(doc_id, 60) for doc_id in range(60)} | {
    60: generate_text(60, 3000),
    61: None,
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    texts = {
        doc_id: f"{text}\nAccept our cookies" if doc_id < 20 else text
        for doc_id, text in CLEAN_DOCUMENTS.items()
    }
    texts |= {
        doc_id: f"snarg {generate_text(doc_id, 40)} blort krunk"
        for doc_id in range(100, 120)
    }
    texts |= {
        200: CLEAN_DOCUMENTS[3],
        201: CLEAN_DOCUMENTS[60] + " x",
        202: "",
        300: f"{BENCHMARK_ITEM}!",
        301: f"{generate_text(301, 900)} {BENCHMARK_ITEM}",
    }
    texts |= dict.fromkeys(range(400, 412), CLEAN_DOCUMENTS[30])
    docs = [
        (doc_id, text, "xx", f"site{doc_id % 12}", len(text or ""))
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, 1, int(100 <= doc_id < 120)) for doc_id in texts]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents=docs,
        labels=labels,
        benchmark=[(1, BENCHMARK_ITEM)],
    )


def test_pipeline_applies_each_stage_and_keeps_clean_documents(
    spark, corpus_dir, folder
):
    result = corpus_pipeline.run(spark, corpus_dir, folder.path).select(
        "doc_id", "n_chars", "lossless", "piece_ids"
    )
    tokenizer = SentencePieceProcessor(model_file=vocabulary_path(PIECE_MODEL))
    expected_texts = CLEAN_DOCUMENTS | {61: "", 301: generate_text(301, 900) + " "}
    decoded = [(*row[:3], tokenizer.decode(row[3])) for row in collect_rows(result)]
    assert_same_rows(
        decoded,
        [(doc_id, len(text), True, text) for doc_id, text in expected_texts.items()],
    )
    stage_outputs = [
        spark.read.parquet(f"{folder.path}/{name}.parquet")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [docs.count() for docs in stage_outputs] == [79, 79, 64, 63]
    assert all(docs.columns == corpus_pipeline.COLUMNS for docs in stage_outputs)


def test_boilerplate_is_removed_everywhere_and_duplicates_keep_their_content(
    spark, corpus_dir
):
    body = f"{generate_text(500, 40)}\n{generate_text(501, 40)}"
    footer = "All rights reserved."
    expected_texts = {
        doc_id: generate_text(doc_id, 20) for doc_id in range(10)
    } | dict.fromkeys(range(10, 22), body)
    expected_texts[22] = f"{body}\nOne more line."
    texts = {doc_id: f"{text}\n{footer}" for doc_id, text in expected_texts.items()} | {
        23: footer
    }
    docs = [
        (doc_id, text, "xx", f"site{doc_id % 12}", len(text))
        for doc_id, text in texts.items()
    ]
    result = corpus_pipeline.remove_boilerplate(
        spark, create_dataframe(spark, SCHEMAS["documents"], docs), corpus_dir
    )
    assert_same_rows(
        result.select("doc_id", "text"), [*expected_texts.items(), (23, "")]
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_nulls_duplicates_and_column_name_collisions(
    side_by_side, corpus_dir, stage
):
    def check(spark, stage):
        docs = create_dataframe(
            spark,
            SCHEMAS["documents"],
            [(None,) * 5, (1, "a b c", "xx", "site", 5)] * 2,
        )
        result = stage(
            spark,
            docs.selectExpr("*", "1 AS score", "2 AS n_removed", "3 AS contaminated"),
            corpus_dir,
        )
        expected_copies = 1 if stage is corpus_pipeline.drop_near_duplicates else 2
        assert_same_rows(
            result.select("doc_id", "n_chars"), [(None, None), (1, 5)] * expected_copies
        )

    side_by_side(check)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, documents=[], labels=[], benchmark=[])
    assert_same_rows(corpus_pipeline.run(spark, data_dir), [])
