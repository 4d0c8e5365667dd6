import random

import pytest

from tallyloom.expected_sql import load_expected_sql
from tallyloom.llm import jobs, parcels, repeated_passages
from tests.llm.support import (
    make_corpus,
    sort_rows,
    make_edge_case_rows,
    generate_prose,
    run_sql_on_documents,
    words,
)
from tests.support import assert_same_table


def run_reference_removal(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        doc_words, removed = words(text), set()
        for start in range(len(doc_words) - window + 1):
            if (passage := tuple(doc_words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        deduplicated_text = " ".join(
            word for pos, word in enumerate(doc_words) if pos not in removed
        )
        results[doc_id, text] = (
            doc_id,
            len(doc_words),
            len(removed),
            sorted(removed),
            deduplicated_text,
        )
    return sort_rows(results[row] for row in rows)


def run_passage_removal(spark, rows, **options):
    result = repeated_passages.remove_repeats(
        make_corpus(spark, rows), **options
    ).collect()
    return sort_rows(
        (*row[:3], [pos for span in row.removed for pos in range(*span)], row.text)
        for row in result
    )


@pytest.mark.parametrize(("window", "phrase"), [(1, 1), (6, 2), (7, 7), (9, 3)])
def test_highly_repetitive_texts_match_reference(spread_spark, window, phrase):
    rng = random.Random(window)
    rows = [
        (n, " ".join(rng.choices("abA", k=rng.randrange(60))))
        for n in rng.sample(range(-99, 999), 150)
    ]
    assert run_passage_removal(
        spread_spark, rows, window=window, phrase=phrase, common_phrases=5
    ) == run_reference_removal(rows, window)


def test_edge_cases_duplicates_and_widely_shared_passage_match_reference(spark):
    shared_words = words(generate_prose(7, 45))
    rows = [
        *make_edge_case_rows(),
        *(
            (
                100 + n,
                f"{generate_prose(n + 10, n % 7)} {' '.join(shared_words)}\n{generate_prose(n + 90, n % 5)}",
            )
            for n in range(60)
        ),
        (50, " ".join(shared_words[:19])),
        (51, "\t".join(shared_words[3:23])),
        (52, generate_prose(1, 30_000)),
        (53, generate_prose(3, 60)),
    ]
    assert run_passage_removal(spark, rows) == run_reference_removal(rows, 20)


def test_multi_stage_shuffle_with_compaction_and_chunked_buckets_matches_reference(
    spark, monkeypatch
):
    monkeypatch.setattr(parcels, "FAN_OUT", 3)
    monkeypatch.setattr(parcels, "BLOCK_BYTES", 100)
    monkeypatch.setattr(repeated_passages, "_INPUT_BYTES_PER_BUCKET", 400)
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 500)
    monkeypatch.setattr(repeated_passages, "_BYTES_BEFORE_FOLDING", 100)
    rows = [
        (n, f"{generate_prose(n, 30)} {generate_prose(n % 4, 50)}") for n in range(40)
    ]
    assert len(parcels.fan_outs(make_corpus(spark, rows), 400)) == 3
    assert run_passage_removal(spark, rows) == run_reference_removal(rows, 20)


def test_shared_passage_is_kept_once_for_duplicate_doc_ids(spark):
    result = run_passage_removal(
        spark,
        [(1, f"first {generate_prose(1, 25)}"), (1, f"{generate_prose(1, 25)} second")],
    )
    assert sorted(row[2] for row in result) == [0, 25]


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "too short")]], ids=["no rows", "no windows"]
)
def test_empty_or_short_input_matches_reference(spark, rows):
    assert run_passage_removal(spark, rows) == run_reference_removal(rows, 20)


def test_sample_matches_expected_sql(spark, sample_dir):
    expected = run_sql_on_documents(
        sample_dir, load_expected_sql("repeated_passage_removal")
    )
    assert_same_table(
        jobs.repeated_passage_removal(spark, sample_dir).toArrow(), expected
    )
