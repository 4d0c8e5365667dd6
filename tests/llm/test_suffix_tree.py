import math
import random
import time
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from tallyloom.llm import jobs, parcels, suffix_branches, suffix_tree, word_numbers
from tallyloom.llm.blocks import mix
from tallyloom.llm.suffix_branches import BACKOFF_WEIGHTS, DISCOUNT
from tallyloom.session import get_source_size_bytes
from tests.llm.support import (
    make_corpus,
    sort_rows,
    split_lowercase_words,
    make_edge_case_rows,
    generate_prose,
    read_table_rows,
)
from tests.support import create_df


class ReferenceSuffixTree:
    """Dictionary-based reference implementation of the suffix tree language model."""

    def __init__(self, texts, max_depth, min_count, min_divergence):
        self.max_depth = max_depth
        self.after = defaultdict(Counter)
        self.backoff = {}
        for context, token in (event for text in texts for event in self.events(text)):
            for start in range(len(context) + 1):
                self.after[context[start:]][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.after.items()
        }
        for context in sorted(self.after, key=len)[1:]:
            if self.totals[context] >= min_count:
                divergence, weight = max(
                    (self.divergence(context, weight), -weight)
                    for weight in BACKOFF_WEIGHTS
                )
                if divergence >= min_divergence:
                    self.backoff[context] = -weight

    def events(self, text):
        tokens = [None, *split_lowercase_words(text), None]
        return [
            (tuple(tokens[max(pos - self.max_depth, 0) : pos]), tokens[pos])
            for pos in range(1, len(tokens))
        ]

    def probability(self, context, token, held_out_count=0, weight=None):
        counts = self.after.get(context, Counter())
        count = counts[token] - held_out_count
        total = self.totals.get(context, 0) - held_out_count
        if not context:
            return (count + 1) / (total + len(counts) + 1)
        backoff_prob = self.probability(context[1:], token, held_out_count)
        weight = weight or self.backoff.get(context)
        if weight is None:
            return backoff_prob
        distinct_count = len(counts) - (held_out_count and count == 0)
        return (1 - weight) * max(count - DISCOUNT, 0) / (
            total - DISCOUNT * distinct_count
        ) + weight * backoff_prob

    def divergence(self, context, weight):
        gains = (
            count
            * math.log(
                self.probability(context, token, 1, weight)
                / self.probability(context[1:], token, 1)
            )
            for token, count in self.after[context].items()
        )
        return sum(gains) / self.totals[context]

    def score(self, text):
        events = self.events(text)
        in_vocab_count = sum(token in self.after[()] for _, token in events)
        base_score = sum(math.log10(self.probability((), token)) for _, token in events)
        return (
            len(events),
            in_vocab_count,
            self.totals[()],
            base_score,
            sum(math.log10(self.probability(*event)) for event in events),
        )


def generate_markov_text(seed, length):
    """Generate space-separated digits, most of which are the sum of the previous two modulo 5."""
    rng = random.Random(seed)
    tokens = [rng.randrange(5), rng.randrange(5)]
    while len(tokens) < length:
        tokens.append(sum(tokens[-2:]) % 5 if rng.random() < 0.8 else rng.randrange(7))
    return " ".join(map(str, tokens))


def list_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_scores_match_reference(spread_spark):
    training_rows = [
        *make_edge_case_rows(),
        *((100 + n, generate_markov_text(n, 120)) for n in range(30)),
    ]
    scoring_rows = [
        *training_rows,
        (500, generate_markov_text(99, 50)),
        (501, "never seen 1 2 3"),
    ]
    settings = {"max_depth": 3, "min_count": 4, "min_divergence": 0.01}
    model = suffix_tree.fit(
        make_corpus(spread_spark, training_rows), trunk_share=4e-4, **settings
    )
    reference = ReferenceSuffixTree([text for _, text in training_rows], **settings)
    assert model.tree.retained.sum() - 1 + model.branches.count() == len(
        reference.backoff
    )
    assert max(map(len, reference.backoff)) >= 2 and not model.tree.retained.all()
    actual = sort_rows(
        suffix_tree.score(make_corpus(spread_spark, scoring_rows), model).collect()
    )
    expected = sort_rows((n, *reference.score(text)) for n, text in scoring_rows)
    assert [(row[0], row[1:]) for row in actual] == [
        (row[0], pytest.approx(row[1:], rel=1e-6)) for row in expected
    ]


def test_context_is_retained_by_count_regardless_of_relative_frequency(spark):
    rows = [
        *((n, "again " * 50_000) for n in range(8)),
        *((10 + n, "rare pair") for n in range(8)),
    ]
    model = suffix_tree.fit(make_corpus(spark, rows))
    reference = ReferenceSuffixTree([text for _, text in rows], 4, 8, 0.01)
    assert ("rare",) in reference.backoff
    [actual] = suffix_tree.score(
        make_corpus(spark, [(1, "a rare pair")]), model
    ).collect()
    assert actual == pytest.approx((1, *reference.score("a rare pair")), rel=1e-6)


@pytest.mark.parametrize("trunk_share", [1, 0.02])
def test_trunk_share_does_not_affect_scores(spark, monkeypatch, trunk_share):
    monkeypatch.setattr(parcels, "FAN_OUT", 3)
    rows = [
        *make_edge_case_rows()[:16],
        *(
            (100 + n, f"{generate_markov_text(n, 120)} {generate_prose(n % 5, 30)}")
            for n in range(30)
        ),
    ]
    model = suffix_tree.fit(
        make_corpus(spark, rows), trunk_share=trunk_share, min_count=4
    )
    reference = ReferenceSuffixTree([text for _, text in rows], 4, 4, 0.01)
    assert (
        model.branches.count()
        == len(reference.backoff) - (model.tree.retained.sum() - 1)
        > 100
    )
    scoring_rows = [
        *rows,
        (500, generate_markov_text(99, 50)),
        (501, "never seen 1 2 3"),
    ]
    actual = sorted(
        suffix_tree.score(make_corpus(spark, scoring_rows), model).collect()
    )
    assert actual == [
        pytest.approx((n, *reference.score(text)), rel=1e-6) for n, text in scoring_rows
    ]


def test_multi_stage_shuffle_with_more_buckets_than_tasks_does_not_affect_scores(
    spark, monkeypatch
):
    monkeypatch.setattr(parcels, "FAN_OUT", 3)
    monkeypatch.setattr(parcels, "BLOCK_BYTES", 300)
    monkeypatch.setattr(parcels, "_TABLE_BYTES_PER_BUCKET", 400)
    monkeypatch.setattr(suffix_tree, "_INPUT_BYTES_PER_BUCKET", 400)
    rows = [
        (n, f"{generate_markov_text(n, 60)} {generate_prose(n, 30)}") for n in range(25)
    ]
    docs_df = make_corpus(spark, rows)
    settings = {"max_depth": 2, "min_count": 4, "min_divergence": 0.01}
    model = suffix_tree.fit(docs_df, trunk_share=1e-3, **settings)
    reference = ReferenceSuffixTree([text for _, text in rows], **settings)
    assert (
        len(parcels.fan_outs(docs_df, 400)) >= 3
        and get_source_size_bytes(model.counts) > 16 * 400
    )
    assert model.counts.count() == len(reference.after[()])
    scoring_rows = [*rows, (99, "never seen 1 2")]
    actual = sorted(
        suffix_tree.score(make_corpus(spark, scoring_rows), model).collect()
    )
    assert actual == [
        pytest.approx((n, *reference.score(text)), rel=1e-6) for n, text in scoring_rows
    ]


def test_unranked_words_and_saturated_bloom_filter_do_not_affect_scores(
    spark, monkeypatch
):
    monkeypatch.setattr(word_numbers, "MAX_RANKED_WORDS", 3)
    monkeypatch.setattr(suffix_branches, "_MAX_SIEVE_CELLS", 1)
    rows = [
        (n, f"{generate_markov_text(n, 120)} {generate_prose(n % 5, 30)}")
        for n in range(30)
    ]
    model = suffix_tree.fit(make_corpus(spark, rows), trunk_share=0.2, min_count=4)
    reference = ReferenceSuffixTree([text for _, text in rows], 4, 4, 0.01)
    assert len(model.ranking.hashes) == 3 and suffix_branches.build_bloom_filter(
        model.branches
    ).tolist() == [2**64 - 1]
    scoring_rows = [*rows, (99, "never seen 1 2 3")]
    actual = sorted(
        suffix_tree.score(make_corpus(spark, scoring_rows), model).collect()
    )
    assert actual == [
        pytest.approx((n, *reference.score(text)), rel=1e-6) for n, text in scoring_rows
    ]


def test_windows_are_deduplicated_and_truncated_to_longest_retained_context(spark):
    root = np.zeros(1, np.uint64)
    tokens = np.array(
        [[5, 6, 7, 8], [5, 9, 7, 8], [5, 6, 7, 9], [4, 6, 7, 8]], np.uint64
    )
    retained_key = mix(mix(root, tokens[0, 1]), tokens[0, 2]).view(np.int64).item()
    bloom_filter = suffix_branches.build_bloom_filter(
        create_df(spark, "context bigint", [(retained_key,)])
    )
    pruned, positions, inverse_indices = suffix_branches.prune_windows(
        suffix_branches.Windows(np.zeros(4, int), tokens), root, bloom_filter
    )
    assert pruned.tokens.tolist() == [
        [5, 6, 7, word_numbers.NULL_WORD_ID],
        [4, 6, 7, word_numbers.NULL_WORD_ID],
    ]
    assert (positions.tolist(), inverse_indices.tolist()) == ([0, 2, 3], [0, 0, 1])


def test_contexts_with_rare_words_or_bigrams_are_pruned_before_shuffle(
    spark, monkeypatch
):
    shuffle_inputs = []
    original_relay = suffix_tree.relay
    monkeypatch.setattr(
        suffix_tree,
        "relay",
        lambda df, *args: shuffle_inputs.append(df) or original_relay(df, *args),
    )
    rare_word_rows = [
        (n, " ".join(f"once{n}x{pos}" for pos in range(100))) for n in range(30)
    ]
    rare_bigram_rows = [
        (n, " ".join(map(str, random.Random(n).sample(range(100), 100))))
        for n in range(30, 60)
    ]
    suffix_tree.fit(make_corpus(spark, rare_word_rows + rare_bigram_rows))
    window_batches = [
        suffix_branches.Windows.of(parcels.unpack(row.parcel))
        for row in shuffle_inputs[-1].collect()
    ]
    assert sum(len(batch.node) for batch in window_batches) < 6000 / 10


@pytest.mark.parametrize("trunk_share", [1, 0.03])
def test_min_count_boundary_with_edge_case_rows(spark, trunk_share):
    edge_cases = [
        (None, "no id"),
        (1, None),
        (1, ""),
        (2, " \n"),
        *[(3, "just often enough")] * 3,
        *[(4, "one too few")] * 2,
    ]
    rows = [
        *edge_cases,
        *(
            (
                100 + n,
                f"{generate_markov_text(n, 12)} once{n} {generate_markov_text(n % 7, 5)} in{n % 8}",
            )
            for n in range(20)
        ),
    ]
    model = suffix_tree.fit(
        make_corpus(spark, rows), trunk_share=trunk_share, min_count=3
    )
    reference = ReferenceSuffixTree([text for _, text in rows], 4, 3, 0.01)
    assert ("just",) in reference.backoff and ("one",) not in reference.backoff
    assert model.tree.retained.sum() - 1 + model.branches.count() == len(
        reference.backoff
    )
    actual = sort_rows(suffix_tree.score(make_corpus(spark, rows), model).collect())
    expected = sort_rows((n, *reference.score(text)) for n, text in rows)
    assert [(row[0], row[1:]) for row in actual] == [
        (row[0], pytest.approx(row[1:], rel=1e-6)) for row in expected
    ]


def test_per_token_tree_lookup_runs_only_where_a_longer_context_may_exist(monkeypatch):
    hashes = np.arange(1, 101, dtype=np.uint64)
    codes = np.arange(10_000) % 100
    unigram_keys = mix(np.zeros(2, np.uint64), hashes[:2])
    keys = np.array([0, *unigram_keys, *mix(unigram_keys[1:], hashes[:1])], np.uint64)
    tree = suffix_tree.Tree(
        keys, np.array([0, 1, 1, 2]), np.array([0, 0, 0, 2]), *np.ones((3, 4))
    )
    lookup_sizes = []
    monkeypatch.setattr(
        suffix_tree,
        "mix",
        lambda left, right: lookup_sizes.append(len(left)) or mix(left, right),
    )
    assert (
        suffix_tree._deepest_nodes(tree, hashes, codes).tolist()
        == [0, 1, 3, *[0] * 97] * 100
    )
    assert sum(lookup_sizes) == len(hashes) + 100


def test_fit_and_score_clean_up_shuffle_files(spark):
    rows = [(n, generate_prose(n, 2000)) for n in range(100)]
    existing_files = list_shuffle_files(spark)
    docs_df = create_df(spark, "doc_id bigint, text string", rows)
    scores_df = suffix_tree.score(docs_df, suffix_tree.fit(docs_df, trunk_share=1))
    assert len(scores_df.collect()) == len(rows)
    time.sleep(1)  # Spark removes shuffle files asynchronously.
    assert (
        sum(file.stat().st_size for file in list_shuffle_files(spark) - existing_files)
        < sum(len(text) for _, text in rows) / 10
    )


def test_reference_distributions_sum_to_one():
    reference = ReferenceSuffixTree(
        [generate_markov_text(n, 200) for n in range(10)], 3, 4, 0.01
    )
    for context in reference.backoff:
        assert sum(
            reference.probability(context, token)
            for token in [*reference.after[()], "unknown"]
        ) == pytest.approx(1)


def test_model_beats_add_one_smoothed_baseline_on_held_out_documents(spark, sample_dir):
    texts = dict(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    held_out_ids = {n for n in texts if zlib.crc32(str(n).encode()) % 7 == 2}
    unigram_model = ReferenceSuffixTree(
        [text for n, text in texts.items() if n not in held_out_ids], 0, 1, 0
    )
    rows = jobs.language_model_scores(spark, sample_dir).collect()
    assert sorted(row[:6] for row in rows) == [
        pytest.approx((n, n in held_out_ids, *unigram_model.score(text)[:4]), rel=1e-11)
        for n, text in sorted(texts.items())
    ]
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_empty_input(spark):
    model = suffix_tree.fit(make_corpus(spark, []))
    assert suffix_tree.score(make_corpus(spark, []), model).isEmpty()
    assert sort_rows(
        suffix_tree.score(make_corpus(spark, [(1, "a b")]), model).collect()
    ) == [(1, 3, 0, 0, 0.0, 0.0)]
