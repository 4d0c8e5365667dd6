"""Corpus pipeline tests. The documents and email address are synthetic."""

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tallyloom.llm import jobs, stages
from tests.llm.support import EDGE_CASE_TEXTS, generate_prose, get_tokenizer_path
from tests.support import create_df, read_output_table

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, n_chars bigint, predicted string, component_id string"
BENCHMARK_ITEM_TEXT = generate_prose(900, 30)


def write_corpus(spark, corpus_dir, texts, labels):
    tables = {
        "documents": create_df(
            spark,
            DOCUMENT_SCHEMA,
            [(n, text, None, 0, "clash", "clash") for n, text in texts],
        ),
        "labels": create_df(spark, "doc_id bigint, quality int", labels),
        "benchmark": create_df(
            spark, "item_id bigint, text string", [(1, BENCHMARK_ITEM_TEXT)]
        ),
    }
    for name, table in tables.items():
        table.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, output_dir):
    clean_docs = {n: generate_prose(n, 150) for n in range(40)}
    noisy_docs = {n: generate_prose(n, 150).replace(" ", "$$ ") for n in range(40, 60)}
    injected_docs = {
        70: clean_docs[3].upper().lower(),
        71: f"{generate_prose(71, 99)} {BENCHMARK_ITEM_TEXT}",
        72: f"{generate_prose(72, 150)} made.up@example.org",
    }
    labels = [(n, int(n in clean_docs)) for n in range(60)]
    input_dir = write_corpus(
        spark, tmp_path, (clean_docs | noisy_docs | injected_docs).items(), labels
    )
    encoded = corpus_pipeline.run(spark, input_dir, output_dir).collect()

    tables = [
        read_output_table(spark, output_dir, name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        table.schema == create_df(spark, DOCUMENT_SCHEMA, []).schema for table in tables
    )
    texts_by_stage = [
        {row.doc_id: row.text for row in table.collect()} for table in tables
    ]
    assert [texts.keys() - clean_docs.keys() for texts in texts_by_stage] == [
        {70, 71, 72},
        {71, 72},
        {72},
        {72},
    ]
    assert (
        clean_docs.items() <= texts_by_stage[-1].items()
        and "made.up@" in texts_by_stage[2][72]
        and "made.up@" not in texts_by_stage[3][72]
    )
    assert tables[-1].filter("n_chars != length(text)").isEmpty()
    processor = SentencePieceProcessor(
        model_file=get_tokenizer_path(jobs.SENTENCEPIECE_MODEL_FILE)
    )
    assert {
        row.doc_id: processor.decode(row.token_ids) for row in encoded
    } == texts_by_stage[-1]


@pytest.mark.parametrize(
    ("texts", "survivors"),
    [
        ([], []),
        (
            [*enumerate(EDGE_CASE_TEXTS), (4, "one"), (None, "no id")],
            [0, 4, *range(4, len(EDGE_CASE_TEXTS)), None],
        ),
    ],
    ids=["empty", "odd"],
)
def test_pipeline_handles_edge_case_corpora(spark, tmp_path, texts, survivors):
    result = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, texts, []))
    assert sorted((row.doc_id for row in result.collect()), key=str) == sorted(
        survivors, key=str
    )


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, output_dir):
    def fail(*_):
        raise RuntimeError("stopped")

    def drop_first(_, docs, __):
        return docs.orderBy("doc_id").offset(1)

    input_dir = write_corpus(spark, tmp_path, [(1, "a"), (2, "b"), (3, "c")], [])
    with pytest.raises(RuntimeError, match="stopped"):
        stages.run_stages(
            spark, [("one", drop_first), ("two", fail)], input_dir, output_dir
        )
    resumed = stages.run_stages(
        spark, [("one", fail), ("two", drop_first)], input_dir, output_dir
    )
    assert [row.doc_id for row in resumed.collect()] == [3]
