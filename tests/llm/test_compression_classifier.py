import zlib

import pytest

from tallyloom.llm import compression_classifier, jobs
from tests.llm.support import (
    make_corpus,
    sort_rows,
    make_edge_case_rows,
    generate_prose,
    read_table_rows,
)
from tests.support import create_df

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_classifies_held_out_documents_with_calibrated_scores(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    true_labels = dict(read_table_rows(input_dir, "labels", "doc_id", "quality"))
    rows = jobs.quality_scores(spark, input_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    held_out = [
        (row, true_labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    for label, min_recall in ((1, 0.98), (0, 0.85)):
        predictions = [row.predicted for row, quality in held_out if quality == label]
        assert predictions.count(label) / len(predictions) > min_recall
    assert sum(row.score - quality for row, quality in held_out) / len(
        held_out
    ) == pytest.approx(0, abs=0.02)


def test_held_out_labels_do_not_leak_into_scores(spark):
    rows = [
        (
            n,
            (
                generate_prose(n, 80).replace(" ", " ## ")
                if n % 3 == 0
                else generate_prose(n, 80)
            ),
        )
        for n in range(90)
    ]
    true_labels = [(n, int(n % 3 != 0)) for n, _ in rows]
    flipped_labels = [
        (n, label ^ (zlib.crc32(str(n).encode()) % 5 == 0)) for n, label in true_labels
    ]
    baseline_result, flipped_result = (
        sort_rows(
            jobs.classify_quality(
                make_corpus(spark, rows, num_partitions),
                create_df(spark, LABEL_SCHEMA, labels),
            ).collect()
        )
        for labels, num_partitions in ((true_labels, 2), (flipped_labels, 5))
    )
    assert baseline_result == flipped_result
    assert {(row[0], row[3]) for row in baseline_result} == set(true_labels)


def test_edge_case_rows_score_one_half_without_valid_labels(spark):
    docs = make_corpus(spark, make_edge_case_rows())
    labels = create_df(
        spark, LABEL_SCHEMA, [(1, None), (None, 1), (2, 0), (2, 1), (3, 7), (999, 1)]
    )
    scored = compression_classifier.score(
        docs, compression_classifier.fit(docs, labels)
    )
    assert sort_rows(scored.select("doc_id", "score").collect()) == sort_rows(
        (n, 0.5) for n, _ in make_edge_case_rows()
    )


def test_filter_by_quality_matches_scores_and_preserves_columns(spark):
    docs = make_corpus(spark, make_edge_case_rows())
    classifier = compression_classifier.CompressionClassifier(
        (generate_prose(9, 500).encode(),), (b"again " * 9,), (0, 1, 0)
    )
    expected_ids = [
        row.doc_id
        for row in compression_classifier.score(docs, classifier).collect()
        if row.score >= 0.6
    ]
    filtered_rows = compression_classifier.filter_by_quality(
        docs, classifier, 0.6
    ).collect()
    assert 0 < len(filtered_rows) < docs.count()
    assert sort_rows(filtered_rows) == sort_rows(
        row for row in docs.collect() if row.doc_id in expected_ids
    )


def test_handles_single_class_labels_and_empty_corpus(spark):
    docs = make_corpus(spark, make_edge_case_rows())
    labels = create_df(spark, LABEL_SCHEMA, [(n, 1) for n in range(-3, 15)] * 2)
    classifier = compression_classifier.fit(docs, labels)
    assert all(
        0.5 < row.score <= 1
        for row in compression_classifier.score(docs, classifier).collect()
    )
    assert jobs.classify_quality(make_corpus(spark, []), labels).isEmpty()
