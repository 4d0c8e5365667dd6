import random
from itertools import combinations

import pytest
from numpy.lib.stride_tricks import sliding_window_view

from tallyloom.llm import decontamination, jobs
from tests.llm.support import (
    make_corpus,
    sort_rows,
    make_edge_case_rows,
    generate_prose,
    read_table_rows,
)
from tests.support import create_df

BENCHMARK_SCHEMA = "item_id bigint, text string"
BENCHMARK_ITEM_WORDS = [f"item{n}" for n in range(13)]


def find_contaminated_docs(spark, rows, items, **options):
    result = decontamination.flag_contaminated(
        make_corpus(spark, rows), create_df(spark, BENCHMARK_SCHEMA, items), **options
    ).collect()
    assert sort_rows([row.doc_id] for row in result) == sort_rows([n] for n, _ in rows)
    return {row.doc_id: row.item_ids for row in result if row.contaminated}


def test_matches_any_two_substitutions_but_not_three(spark):
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    passages = [
        " ".join(
            "other" if i in positions else word
            for i, word in enumerate(BENCHMARK_ITEM_WORDS)
        )
        for positions in substitutions
    ]
    rows = [
        (n, f"{generate_prose(n, n % 3)} {passage} {generate_prose(n, n % 2)}")
        for n, passage in enumerate(passages)
    ]
    assert find_contaminated_docs(
        spark, rows, [(7, " ".join(BENCHMARK_ITEM_WORDS))]
    ) == {n: [7] for n in range(78)}


@pytest.mark.parametrize(
    "crowd", [decontamination.HOT_SEED_THRESHOLD, 0], ids=["compared", "looked up"]
)
def test_overlaps_match_brute_force_window_comparison(spread_spark, crowd):
    rng = random.Random(5)
    docs, items = (
        [rng.choices("abc", k=rng.randrange(13, 50)) for _ in range(size)]
        for size in (120, 8)
    )
    expected = {
        (doc_id, item_id)
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
        if (sliding_window_view(doc, 13)[:, None] != sliding_window_view(item, 13))
        .sum(axis=2)
        .min()
        <= 2
    }
    docs, items = (list(enumerate(map(" ".join, texts))) for texts in (docs, items))
    docs, items = make_corpus(spread_spark, docs), create_df(
        spread_spark, BENCHMARK_SCHEMA, items
    )
    overlaps = decontamination.find_overlaps(docs, items, crowd=crowd)
    assert {(row.doc_id, row.item_id) for row in overlaps.collect()} == expected
    assert len(expected) > 20


@pytest.mark.parametrize(
    "crowd", [decontamination.HOT_SEED_THRESHOLD, 8], ids=["compared", "looked up"]
)
def test_shared_template_matches_all_or_none_of_its_items(spark, crowd):
    def wrap_template(template, prefix):
        return f"{prefix}a {prefix}b {prefix}c {prefix}d {template} {prefix}e {prefix}f {prefix}g {prefix}h"

    short_template = "pick the best one of the answers below"
    long_template = " ".join(BENCHMARK_ITEM_WORDS[:11])
    items = [
        (n, wrap_template(short_template if n < 40 else long_template, f"q{n}"))
        for n in range(80)
    ] + [(80, f"now {short_template}")]
    rows = [(n, wrap_template(short_template, f"d{n}")) for n in range(40)]
    rows += [
        (40, wrap_template(long_template, "d")),
        (41, items[7][1]),
        (42, f"so now {short_template}"),
        (43, long_template),
    ]
    single_substitution_matches = {n: [80] for n in range(40)}
    assert find_contaminated_docs(
        spark, rows, items, crowd=crowd
    ) == single_substitution_matches | {40: [*range(40, 80)], 41: [7, 80], 42: [80]}


@pytest.mark.parametrize(
    "crowd", [decontamination.HOT_SEED_THRESHOLD, 0], ids=["compared", "looked up"]
)
def test_substitution_limit_scales_with_short_item_length(spark, crowd):
    items = {size: [f"s{size}w{i}" for i in range(size)] for size in range(1, 13)}
    rows = []
    expected = {}
    for size, item in items.items():
        for positions in (
            positions
            for count in range(3)
            for positions in combinations(range(size), count)
        ):
            n = len(rows)
            passage = " ".join(
                "other" if i in positions else word for i, word in enumerate(item)
            )
            rows.append(
                (n, f"{generate_prose(n, n % 3)} {passage} {generate_prose(n, n % 2)}")
            )
            if len(positions) <= (size >= 7):
                expected[n] = [size]
    assert (
        find_contaminated_docs(
            spark,
            rows,
            [(size, " ".join(item)) for size, item in items.items()],
            crowd=crowd,
        )
        == expected
    )


@pytest.mark.parametrize(
    "crowd", [decontamination.HOT_SEED_THRESHOLD, 0], ids=["compared", "looked up"]
)
def test_reports_nested_and_duplicate_items(spark, crowd):
    passage = " ".join(BENCHMARK_ITEM_WORDS)
    items = [
        (1, f"before {passage} after"),
        (2, passage),
        (3, passage),
        (4, generate_prose(1, 20)),
    ]
    assert find_contaminated_docs(spark, [(9, passage)], items, crowd=crowd) == {
        9: [1, 2, 3]
    }


def test_handles_edge_case_rows_and_items(spark):
    short_item = "which of these nine short words is not here"
    items = [
        (1, " ".join(BENCHMARK_ITEM_WORDS)),
        (5, " ".join(BENCHMARK_ITEM_WORDS)),
        (2, None),
        (3, "one"),
        (4, short_item),
        (4, short_item),
        (6, ""),
    ]
    rows = [
        *make_edge_case_rows()[:-1],
        (
            20,
            generate_prose(4, 20_000)
            + " "
            + ", \n- ".join(BENCHMARK_ITEM_WORDS).upper(),
        ),
        (21, f"Q: {short_item}?"),
        (22, short_item.replace("here", "there")),
        (23, " ".join(BENCHMARK_ITEM_WORDS[:7])),
        (24, " ".join(BENCHMARK_ITEM_WORDS[7:])),
        (25, " ".join(BENCHMARK_ITEM_WORDS[1:])),
        (None, short_item),
    ]
    assert find_contaminated_docs(spark, rows, items) == {
        1: [3],
        2: [3],
        5: [3],
        20: [1, 5],
        21: [4],
        22: [4],
        None: [4],
    }
    clean_docs = decontamination.drop_contaminated(
        make_corpus(spark, rows), create_df(spark, BENCHMARK_SCHEMA, items)
    )
    assert (
        clean_docs.columns == make_corpus(spark, []).columns
        and clean_docs.count() == len(rows) - 7
    )


def test_overlap_spans_entire_repetitive_document(spark):
    docs = make_corpus(spark, [(1, "a " * 100_000)])
    items = create_df(spark, BENCHMARK_SCHEMA, [(2, "a " * 20)])
    seed_count = sum(100_000 - len(mask) + 1 for mask in decontamination.SEED_MASKS)
    assert sort_rows(decontamination.find_overlaps(docs, items).collect()) == [
        (1, 2, seed_count, 0, 100_000 - 7)
    ]


def test_empty_tables(spark):
    assert (
        find_contaminated_docs(spark, make_edge_case_rows(), [])
        == find_contaminated_docs(spark, [], [(1, " ".join(BENCHMARK_ITEM_WORDS))])
        == {}
    )


def test_rejects_masks_that_could_miss_an_overlap(spark):
    with pytest.raises(ValueError, match="No mask fits"):
        decontamination.find_overlaps(
            make_corpus(spark, []),
            create_df(spark, BENCHMARK_SCHEMA, []),
            masks=["1111111"],
        )


def test_flags_all_sample_documents_with_exact_matches(spark, sample_dir):
    items = [
        " ".join(text.split())
        for (text,) in read_table_rows(sample_dir, "benchmark", "text")
    ]
    texts = {
        n: " ".join(text.split())
        for n, text in read_table_rows(sample_dir, "documents", "doc_id", "text")
    }
    exact_match_ids = {
        n for n, text in texts.items() if any(item in text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in jobs.benchmark_contamination(spark, sample_dir)
        .filter("contaminated")
        .collect()
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) < 2 * len(exact_match_ids)
    )
