import random
import re
from collections import Counter

import pytest

from tallyloom.expected_sql import load_expected_sql
from tallyloom.llm import jobs, quality_rules
from tests.llm.support import (
    make_corpus,
    sort_rows,
    make_edge_case_rows,
    generate_prose,
    run_sql_on_documents,
    uses_python_workers,
    read_table_rows,
    words,
)
from tests.support import assert_same_table

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_reference_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(tokens) < 50 or 2 * n_repeat_words > len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_handles_edge_case_rows_and_base_check_boundaries(spark):
    unique_words = [f"w{n}" for n in range(60)]
    boundary_cases = [
        unique_words[:49],
        unique_words[:50],
        unique_words[:45] + unique_words[:15],
        unique_words[:44] + unique_words[:15],
        ["a"] * 3,
    ]
    rows = [*make_edge_case_rows(), *enumerate(map(" ".join, boundary_cases), start=50)]
    result = quality_rules.apply_quality_rules(make_corpus(spark, rows))
    assert sort_rows(result.select(BASE_COLUMNS).collect()) == sort_rows(
        (n, *compute_reference_metrics(text)) for n, text in rows
    )
    assert result.filter(
        "kept and base_failed or quality_probability not between 0 and 1"
    ).isEmpty()
    assert not uses_python_workers(
        quality_rules.compute_text_metrics(make_corpus(spark, rows))
    ) and not uses_python_workers(result)


def test_sample_results_match_reference_sql_and_labels(spark, sample_dir):
    result = jobs.rule_verdicts(spark, sample_dir)
    expected = run_sql_on_documents(
        sample_dir, load_expected_sql("base_quality_measures")
    )
    assert_same_table(result.select(BASE_COLUMNS).toArrow(), expected)
    true_labels = dict(read_table_rows(sample_dir, "labels", "doc_id", "quality"))
    base_passed_rows = result.filter("not base_failed").collect()
    labeled_predictions = [
        (true_labels[row.doc_id], row.kept)
        for row in base_passed_rows
        if row.doc_id in true_labels
    ]
    for label, min_recall in ((1, 0.99), (0, 0.9)):
        predictions = [
            prediction
            for quality, prediction in labeled_predictions
            if quality == label
        ]
        assert predictions.count(label) / len(predictions) > min_recall


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = random.Random(3)
    accuracies = [0.95, 0.85, 0.75, 0.6, 0.5]
    true_labels = rng.choices([1, -1], [0.7, 0.3], k=30_000)
    vote_weights = [[accuracy, 1 - accuracy, 0.4] for accuracy in accuracies]
    votes = (
        tuple(rng.choices([label, -label, 0], weights)[0] for weights in vote_weights)
        for label in true_labels
    )
    model = quality_rules.fit_label_model(Counter(votes), len(accuracies))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)


def test_one_bad_vote_can_be_outvoted(spark):
    rows = [
        (
            n,
            (
                generate_prose(n, 90).replace(" ", "### ")
                if n % 4 == 0
                else generate_prose(n, 90)
            ),
        )
        for n in range(40)
    ]
    rows.append((41, generate_prose(41, 90).removesuffix(".")))
    results_by_id = {
        row.doc_id: row
        for row in quality_rules.apply_quality_rules(make_corpus(spark, rows)).collect()
    }
    assert results_by_id[41].votes.finished_lines == quality_rules.BAD
    assert {n for n, row in results_by_id.items() if not row.kept} == set(
        range(0, 40, 4)
    )


def test_keeps_all_clean_documents_and_handles_empty_corpus(spark):
    assert (
        quality_rules.apply_quality_rules(
            make_corpus(spark, [(n, generate_prose(n, 90)) for n in range(60)])
        )
        .filter("not kept")
        .isEmpty()
    )
    assert quality_rules.apply_quality_rules(make_corpus(spark, [])).isEmpty()
