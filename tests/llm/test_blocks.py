import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm import blocks

# Low-cardinality keys, including some that differ only in their least significant bits.
KEYS = st.lists(
    st.integers(0, 5) | st.integers(2**64 - 5, 2**64 - 1) | st.integers(0, 2**64 - 1)
)
no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(KEYS)
def test_sort_with_order_is_stable(keys):
    sorted_keys, order = blocks.sort_with_order(np.array(keys, np.uint64))
    assert (sorted_keys.tolist(), order.tolist()) == (
        sorted(keys),
        sorted(range(len(keys)), key=keys.__getitem__),
    )


@no_deadline
@given(
    st.lists(st.tuples(*[st.integers(0, 3) | st.integers(2**31 - 3, 2**31 - 1)] * 2))
)
def test_equal_pairs_form_one_group(pairs):
    first, second, order, offsets = blocks.group_pairs(
        *np.array(pairs, np.int32).reshape(-1, 2).T
    )
    distinct = list(zip(first.tolist(), second.tolist()))
    assert distinct == sorted(set(pairs))
    assert (
        [pairs[i] for i in order]
        == [distinct[group] for group in blocks.parent_indices(offsets)]
        == sorted(pairs)
    )


@no_deadline
@given(KEYS)
def test_factorize_keys_assigns_codes_in_first_seen_order(keys):
    first_indices, codes = blocks.factorize_keys(np.array(keys, np.uint64))
    distinct = list(dict.fromkeys(keys))
    assert (first_indices.tolist(), codes.tolist()) == (
        list(map(keys.index, distinct)),
        list(map(distinct.index, keys)),
    )


@no_deadline
@given(KEYS, KEYS)
def test_hash_lookup_matches_dict(keys, other_keys):
    index_by_key = {key: index for index, key in enumerate(keys)}
    lookup = blocks.build_hash_lookup(
        np.array(list(index_by_key), np.uint64),
        np.array(list(index_by_key.values()), np.int64),
        -1,
    )
    assert lookup(np.array(keys + other_keys, np.uint64)).tolist() == [
        index_by_key.get(key, -1) for key in keys + other_keys
    ]
