"""NumPy and Arrow helpers for processing blocks of texts within a task.

The items of all texts in a block are stored in one flat array. ``offsets`` holds the start index of each text's items,
followed by the total item count.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 4 * 2**20
XXH64_SEED = 42  # Matches the seed of Spark's xxhash64.

_ITEMS_IN_CPU_CACHE = 2**14


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of about ``block_bytes`` bytes of text. Individual texts are never split."""
    for batch in batches:
        for start, stop in split_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), block_bytes
        ):
            yield batch.slice(start, stop - start)


def split_by_weight(
    weights: np.ndarray, target_weight: int
) -> Iterator[tuple[int, int]]:
    """Return consecutive, non-empty index ranges, each with a total weight of about ``target_weight`` or less."""
    prefix_sums = lengths_to_offsets(weights)
    split_points = np.linspace(
        0, prefix_sums[-1], prefix_sums[-1] // target_weight + 1, endpoint=False
    )
    return pairwise(
        np.unique([*np.searchsorted(prefix_sums, split_points), len(weights)]).tolist()
    )


def cache_sized_slices(num_items: int) -> Iterator[slice]:
    """Return consecutive slices small enough for their intermediate results to fit in the CPU cache."""
    return (
        slice(start, start + _ITEMS_IN_CPU_CACHE)
        for start in range(0, num_items, _ITEMS_IN_CPU_CACHE)
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and per-text offsets."""
    trimmed = pc.ascii_trim_whitespace(texts).cast(pa.string())
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), lengths_to_offsets(
        pc.list_value_length(word_lists).fill_null(0).to_numpy()
    )


def join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Join each text's words with single spaces."""
    return pc.binary_join(to_list_array(words, offsets), " ")


def to_list_array(items: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Group a flat array of items into one list per text."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def strings_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all strings and their offsets."""
    if len(strings) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.string())
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. This is the inverse of ``strings_to_bytes``."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(np.ascontiguousarray(data))
    )


def dictionary_encode(items: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct items in order of first occurrence, and each item's index into that dictionary."""
    encoded = pc.dictionary_encode(items)
    return encoded.dictionary, encoded.indices.to_numpy()


def xxh64(strings: pa.Array) -> np.ndarray:
    """Compute the unsigned XXH64 hash of each string."""
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, byte_strings, repeat(XXH64_SEED)),
        np.uint64,
        len(byte_strings),
    )


def mix(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15)
    mixed += second
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed


def scramble(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every input bit affects all output bits."""
    mixed = values ^ values >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the span per pass. Combined spans may overlap."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert per-text item counts to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the text that each item belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def index_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of each sliding window of ``width`` items within a text, and the per-text window offsets."""
    window_counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return index_ranges(offsets[:-1], window_counts), lengths_to_offsets(window_counts)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive items that are equal in all ``keys``."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def invert_permutation(order: np.ndarray) -> np.ndarray:
    """Return the inverse permutation, which maps each index to its position in ``order``."""
    inverse = np.empty_like(order)
    inverse[order] = np.arange(len(order))
    return inverse


def sort_with_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted uint64 ``keys`` and their stable argsort indices.

    NumPy's ``sort`` is many times faster than ``argsort``, so each key's index is packed into its low bits.
    """
    index_bits = len(keys).bit_length()
    truncated_bits = max(int(keys.max(initial=0)).bit_length() + index_bits - 64, 0)
    packed = keys >> truncated_bits
    packed <<= index_bits
    packed |= np.arange(len(keys), dtype=np.min_scalar_type(len(keys)))
    packed.sort()
    order = packed.view(np.int64) & (1 << index_bits) - 1
    if not truncated_bits:
        packed >>= index_bits
        return packed, order
    ordered_keys = keys.take(order)
    if (ordered_keys[1:] >= ordered_keys[:-1]).all():
        return ordered_keys, order
    # Only keys that differ solely in the truncated bits are out of order. A stable sort is fast on nearly sorted data.
    fixup_order = np.argsort(ordered_keys, kind="stable")
    return ordered_keys[fixup_order], order[fixup_order]


def group_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group index pairs. Return the distinct pairs' first and second values, the sort order and the group offsets."""
    bits = int(second.max(initial=0)).bit_length()
    keys = np.left_shift(first, bits, dtype=np.int64)
    keys |= second
    keys, order = sort_with_order(keys.view(np.uint64))
    offsets = run_offsets(keys)
    distinct_keys = keys.view(np.int64).take(offsets[:-1])
    return distinct_keys >> bits, distinct_keys & (1 << bits) - 1, order, offsets


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the ascending first-occurrence indices of the distinct uint64 keys, and each key's index into them."""
    keys, order = sort_with_order(keys)
    duplicates = np.flatnonzero(keys[1:] == keys[:-1]) + 1
    offsets = run_offsets(keys.take(duplicates))
    duplicate_indices = order.take(duplicates)
    canonical_indices = np.repeat(
        order.take(duplicates.take(offsets[:-1]) - 1), np.diff(offsets)
    )
    is_first = np.ones(len(keys), bool)
    is_first[duplicate_indices] = False
    first_indices = np.flatnonzero(is_first)
    codes = np.empty(len(keys), np.int64)
    codes[first_indices] = np.arange(len(first_indices))
    codes[duplicate_indices] = codes.take(canonical_indices)
    return first_indices, codes


def build_hash_lookup(
    hashes: np.ndarray, values: np.ndarray, default: float
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that maps each query hash to its value, or to ``default`` if it is not found.

    The top bits of a hash select its bucket in the sorted ``hashes``. The few linear probing steps are vectorised
    across all queries, so that their memory accesses overlap instead of stalling one at a time.
    """
    hashes, order = sort_with_order(hashes)
    bits = max(len(hashes).bit_length(), 1)
    bucket_offsets = np.zeros(1 + (1 << bits), np.min_scalar_type(len(hashes)))
    np.cumsum(
        np.bincount((hashes >> 64 - bits).view(np.int64), minlength=1 << bits),
        out=bucket_offsets[1:],
    )
    hashes, values = np.append(hashes, ~np.uint64(0)), np.append(
        default, values.take(order)
    )

    def lookup(queries: np.ndarray) -> np.ndarray:
        positions = bucket_offsets.take((queries >> 64 - bits).view(np.int64)).astype(
            np.int64
        )
        pending = np.flatnonzero(hashes.take(positions) < queries)
        while len(pending):
            positions[pending] = next_positions = positions.take(pending) + 1
            pending = pending.compress(
                hashes.take(next_positions) < queries.take(pending)
            )
        return values.take(
            (positions + 1) * (hashes.take(positions) == queries), mode="wrap"
        )

    return lookup
