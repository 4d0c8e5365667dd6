import random
from itertools import product

import numpy as np
import pytest
import xxhash

from tallyloom.llm import hamming_join, jobs, simhash
from tallyloom.llm.components import connected_components
from tests.llm.support import (
    make_corpus,
    sort_rows,
    split_lowercase_words,
    make_edge_case_rows,
    generate_prose,
    read_table_rows,
)
from tests.support import create_df


def compute_reference_fingerprint(text):
    words = split_lowercase_words(text)
    shingles = [
        " ".join(words[pos : pos + 3])
        for pos in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        2**bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(2**bit)) > len(hashes)
    )


def compute_reference_components(ids, edges):
    components = {n: {n} for n in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {n: min(members) for n, members in components.items()}


def compute_all_pairs_components(fingerprints, distance):
    ids = list(fingerprints)
    values = np.array(list(fingerprints.values()), np.uint64)
    matching_pairs = np.argwhere(np.bitwise_count(values[:, None] ^ values) <= distance)
    return compute_reference_components(
        ids, [(ids[i], ids[j]) for i, j in matching_pairs]
    )


def test_sample_groups_match_all_pairs_reference(spark, sample_dir):
    fingerprints = {
        n: compute_reference_fingerprint(text)
        for n, text in read_table_rows(sample_dir, "documents", "doc_id", "text")
    }
    expected = [
        (n, f"{fingerprints[n]:016x}", component)
        for n, component in compute_all_pairs_components(fingerprints, 2).items()
    ]
    assert sort_rows(
        jobs.near_duplicate_groups(spark, sample_dir).collect()
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    ("distance", "partitions", "slot_limit"),
    [(0, None, 256), (1, None, 5), (2, 2, 256), (2, 3, 20), (3, None, 100)],
)
def test_hamming_edges_yield_same_components_as_all_pairs(
    spread_spark, distance, partitions, slot_limit
):
    rng = random.Random(distance)
    values = [0, 2**64 - 1]
    for _ in range(700):
        flip_mask = sum(2**bit for bit in rng.sample(range(64), rng.randrange(1, 5)))
        values.append(
            rng.choice([values[1], rng.choice(values), rng.getrandbits(64)]) ^ flip_mask
        )
    fingerprints = dict(enumerate(sorted(set(values), key=lambda _: rng.random())))
    signed_rows = [
        (n, value - 2**64 * (value >= 2**63)) for n, value in fingerprints.items()
    ]
    fingerprints_df = create_df(
        spread_spark, "id bigint, fingerprint bigint", signed_rows
    )
    edges = hamming_join.find_hamming_edges(
        fingerprints_df, distance, partitions, slot_limit
    ).collect()
    assert all(
        low < high and (fingerprints[low] ^ fingerprints[high]).bit_count() <= distance
        for high, low in edges
    )
    assert compute_reference_components(
        fingerprints, edges
    ) == compute_all_pairs_components(fingerprints, distance)


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(1).exponential(size=(3, 5, 40)).cumsum(axis=1)
    costs -= costs[:, :1]
    thresholds = hamming_join.allocate_thresholds(costs)
    feasible = [
        choice for choice in product(range(-1, 4), repeat=3) if sum(choice) == 3 - 3 + 1
    ]
    for point in range(40):
        optimal = min(
            feasible, key=lambda choice: costs[range(3), np.add(choice, 1), point].sum()
        )
        assert tuple(thresholds[:, point]) == optimal


def test_correlated_bits_share_a_partition():
    same_parity = np.equal.outer(np.arange(64) % 2, np.arange(64) % 2) * -0.5
    assert sorted(map(sorted, hamming_join.partition_bits(same_parity, 2))) == [
        [*range(0, 64, 2)],
        [*range(1, 64, 2)],
    ]


def test_connected_components_label_long_chains_and_hubs_with_min_id(spark):
    chain = random.Random(2).sample(range(100), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, n) for n in range(200, 300)),
        (700, 701),
        (700, 701),
    ]
    components_df = connected_components(
        create_df(
            spark, "high bigint, low bigint", [(max(edge), min(edge)) for edge in edges]
        )
    )
    expected = compute_reference_components({n for edge in edges for n in edge}, edges)
    assert sort_rows(components_df.collect()) == sort_rows(
        (n, min_id) for n, min_id in expected.items() if n != min_id
    )


def test_edge_case_rows_match_reference(spread_spark):
    rows = [
        *make_edge_case_rows(),
        (40, generate_prose(1, 30_000) + " more"),
        (None, "ONE"),
    ]
    fingerprints = {
        n: compute_reference_fingerprint(text) for n, text in rows if n is not None
    }
    component_ids = {
        fingerprints[n]: component
        for n, component in compute_all_pairs_components(fingerprints, 2).items()
    }
    expected = [
        (
            n,
            compute_reference_fingerprint(text),
            component_ids.get(compute_reference_fingerprint(text)),
        )
        for n, text in rows
    ]
    actual = simhash.find_near_duplicates(make_corpus(spread_spark, rows)).collect()
    assert sort_rows(
        (n, value % 2**64, component) for n, value, component in actual
    ) == sort_rows(expected)
    assert component_ids[0] == -3 and component_ids[fingerprints[40]] == 13


def test_empty_input(spark):
    assert simhash.drop_near_duplicates(make_corpus(spark, [])).isEmpty()
