"""Suffix tree branches: contexts that are too rare for the trunk and too numerous to broadcast to every task.

A branch is a context whose parent is in the trunk, plus all longer contexts that have it as a suffix. Each branch
precedes only a small fraction of the tokens, so a single task can count, test and look up an entire branch. Contexts
are stored as 64-bit hashes, and words as numeric ids (``word_numbers``).
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.blocks import (
    to_list_array,
    cache_sized_slices,
    factorize_keys,
    group_pairs,
    build_hash_lookup,
    index_ranges,
    mix,
    lengths_to_offsets,
    parent_indices,
    run_offsets,
    sort_with_order,
)
from tallyloom.llm.parcels import (
    BucketPayloads,
    assign_buckets,
    concat_payloads,
    partition_by_bucket,
    pack,
)
from tallyloom.llm.word_numbers import (
    NULL_WORD_ID,
    mask_in_place,
    compact,
    split_hashes,
    widen,
)

BRANCH_SCHEMA = "branch bigint, context bigint, backoff double, next_words array<bigint>, next_counts array<bigint>"
DISCOUNT = 0.75
BACKOFF_WEIGHTS = (0.02, 0.1, 0.2, 0.35, 0.5, 0.65, 0.8, 0.95)
# Long sequences of word ids rarely repeat, so a higher compression level gains nothing.
PAYLOAD_COMPRESSION_LEVEL = 1

_BLOOM_CONTEXTS_PER_CELL = 8
_MAX_SIEVE_CELLS = 2**22
# Bit offsets into a context hash that select its Bloom filter cell and the bits to set within that cell.
_BLOOM_CELL_SHIFT = 40
_BLOOM_BIT_SHIFTS = (22, 28, 34)


@dataclass(frozen=True)
class LazyTokenRows:
    """A lazy ``Windows.tokens`` matrix whose rows are gathered from the texts' ``words`` on access.

    Each row starts at its ``position``, skips the ``depth`` tokens of its node, and reads ``length`` more.
    """

    words: np.ndarray
    position: np.ndarray
    depth: np.ndarray
    length: np.ndarray
    shape: tuple[int, int]

    def take(self, rows: np.ndarray, axis: Literal[0]) -> np.ndarray:
        """Return the selected rows with all columns, like ``ndarray.take``."""
        return self[rows, :]

    def __getitem__(self, index: tuple[np.ndarray | slice, slice]) -> np.ndarray:
        """Return the selected rows, from the first column up to the column slice's stop."""
        rows = index[0]
        width = index[1].stop or self.shape[1]
        position = self.position[rows].astype(np.int64)
        length = self.length[rows]
        start = position - self.depth[rows]
        tokens = np.empty((width, len(position)), np.uint64)
        self.words.take(position, out=tokens[0], mode="wrap")
        for level, level_words in enumerate(tokens[1:], start=1):
            mask_in_place(
                self.words.take(start - level, out=level_words, mode="wrap"),
                level <= length,
            )
        return tokens.T


class Windows(NamedTuple):
    """Context windows: for each token position, the deepest matching trunk ``node`` and a row of ``tokens``.

    Each row holds word ids: the target token, then the tokens preceding the node's context from newest to oldest,
    padded with ``NULL_WORD_ID``.
    """

    node: np.ndarray
    tokens: np.ndarray | LazyTokenRows

    def columns(self, positions: np.ndarray) -> list:
        """Encode the selected positions as columns for ``pack``, run-length encoding their branches."""
        node, (targets, branch_words, *history) = (
            self.node.take(positions),
            self.tokens.take(positions, axis=0).T,
        )
        runs = run_offsets(node, branch_words)
        branch_columns = [
            np.diff(runs).astype(np.uint32),
            node[runs[:-1]].astype(np.uint32),
            *split_hashes(branch_words[runs[:-1]]),
        ]
        return [
            *branch_columns,
            *(
                part
                for word_ids in (targets, *history)
                for part in split_hashes(word_ids)
            ),
        ]

    @classmethod
    def of(cls, columns: Sequence) -> "Windows":
        """Decode the output of ``columns``, or several such outputs concatenated."""
        run_lengths, node, *word_columns = columns
        branch_words, targets, *history = map(
            widen, word_columns[::2], word_columns[1::2]
        )
        return cls(
            np.repeat(node, run_lengths),
            np.array([targets, np.repeat(branch_words, run_lengths), *history]).T,
        )


def partition_windows(
    windows: Windows, trunk_keys: np.ndarray, buckets: int, prior_buckets: int = 1
) -> dict[int, np.ndarray]:
    """Hash-partition positions by branch, keeping similar windows adjacent within each bucket.

    ``prior_buckets`` is the number of buckets that earlier partitioning steps have already split the data into.
    """
    bucket_ids = np.empty(len(windows.node), np.min_scalar_type(buckets))
    sort_keys = np.empty(len(windows.node), np.uint64)
    for batch in cache_sized_slices(len(bucket_ids)):
        node, (targets, branch_words) = windows.node[batch], windows.tokens[batch, :2].T
        bucket_ids[batch] = assign_buckets(
            mix(trunk_keys.take(node), branch_words) // np.uint64(prior_buckets),
            buckets,
        )
        sort_keys[batch] = (
            node.astype(np.uint64) << 28
            | (branch_words & 0x3FFFF) << 10
            | np.minimum(targets, 0x3FF)
        )
    _, sort_order = sort_with_order(sort_keys)
    order, bucket_slices = partition_by_bucket(bucket_ids.take(sort_order))
    return {
        bucket_id: sort_order[order[bucket_slice]]
        for bucket_id, bucket_slice in bucket_slices
    }


def count(columns: Sequence, trunk_keys: np.ndarray, min_count: int) -> bytes:
    """Count next words for each context seen at least ``min_count`` times, given ``Windows.columns`` of whole branches.

    Packs the hashes of unranked words, each branch's node, and four columns per level: the contexts, the number of
    (context, next word) pairs in each, and each pair's source and count. The source is a word at the first level, and
    the index of the parent context's pair for that word at deeper levels.
    """
    run_lengths, node, *word_columns = columns
    encoded_columns = map(compact, word_columns[::2], word_columns[1::2])
    run_ids = parent_indices(lengths_to_offsets(run_lengths))
    first_level, (source, decode_targets) = next(encoded_columns), next(encoded_columns)
    # The first level's column has one row per run of windows; deeper levels have one row per window.
    rows = run_ids
    context = node.take(run_ids)
    keys = trunk_keys
    level_columns = []
    for word_codes, decode_words in chain([first_level], encoded_columns):
        parent, oldest_codes, order, offsets = group_pairs(
            context, word_codes.take(rows)
        )
        context_counts = np.diff(offsets)
        frequent_contexts = np.flatnonzero(
            (context_counts >= min_count) & (oldest_codes != NULL_WORD_ID)
        )
        parent, starts, context_counts = (
            column[frequent_contexts] for column in (parent, offsets, context_counts)
        )
        keys = mix(keys[parent], decode_words(oldest_codes[frequent_contexts]))
        context = parent_indices(lengths_to_offsets(context_counts))
        frequent_rows = order.take(index_ranges(starts, context_counts))
        pair_contexts, pair_sources, order, offsets = group_pairs(
            context, source.take(frequent_rows)
        )
        rows = (rows.take(frequent_rows) if level_columns else frequent_rows).take(
            order
        )
        source = parent_indices(offsets)
        if not level_columns:
            pair_sources, hashes = split_hashes(decode_targets(pair_sources))
            level_columns += [hashes, parent.astype(np.uint32)]
        sizes, counts = np.diff(run_offsets(pair_contexts)), np.diff(offsets)
        level_columns += [
            keys.view(np.int64),
            *(column.astype(np.uint32) for column in (sizes, pair_sources, counts)),
        ]
    return pack(*level_columns, level=PAYLOAD_COMPRESSION_LEVEL)


def trunk_pairs(count_columns: list) -> tuple[np.ndarray, np.ndarray]:
    """Return the word and parent trunk node of each repeated first-level pair in the unpacked counts.

    A pair that occurs once has zero leave-one-out probability, so its parent's probability does not affect the test.
    """
    hashes, node, _, sizes, ranks, counts, *_ = count_columns
    return widen(ranks, hashes)[counts > 1], np.repeat(node, sizes)[counts > 1]


def retain_divergent(
    count_columns: list, trunk_probs: np.ndarray, min_divergence: float
) -> Iterator[pa.RecordBatch]:
    """Yield the contexts in the unpacked counts that pass the divergence test, as ``BRANCH_SCHEMA`` batches.

    ``trunk_probs`` holds the leave-one-out probability of each pair returned by ``trunk_pairs``.
    """
    hashes, _, *level_columns = count_columns
    for start in range(0, len(level_columns), 4):
        keys, sizes, source, counts = (
            column.astype(np.int64) for column in level_columns[start : start + 4]
        )
        if start == 0:
            word_ids = widen(source, hashes).view(np.int64)
            branch = np.repeat(keys, sizes)
            parent_probs = np.ones(len(counts))
            parent_probs[counts > 1] = trunk_probs
        else:
            word_ids = word_ids[source]
            branch = branch[source]
            parent_probs = parent_probs[source]
        offsets = lengths_to_offsets(sizes)
        context = parent_indices(offsets)
        total = np.bincount(context, counts)
        ratio = (
            discounted_probability(counts, total[context], sizes[context], left_out=1)
            / parent_probs
        )
        gains = [
            np.bincount(context, counts * np.log(weight + (1 - weight) * ratio))
            for weight in BACKOFF_WEIGHTS
        ]
        backoff = best_backoff(np.array(gains) / total, min_divergence)
        parent_probs = parent_probs * (
            backoff[context] + (1 - backoff[context]) * ratio
        )
        node_columns = {
            "branch": branch[offsets[:-1]],
            "context": keys,
            "backoff": backoff,
        }
        next_word_columns = {
            "next_words": to_list_array(word_ids, offsets),
            "next_counts": to_list_array(counts, offsets),
        }
        yield pa.record_batch(node_columns | next_word_columns).filter(backoff < 1)


def discounted_probability(
    counts: np.ndarray, total: np.ndarray, distinct: np.ndarray, left_out: int
) -> np.ndarray:
    """Return P(token | context) under absolute discounting, holding out ``left_out`` occurrences of the token."""
    discounted_counts = np.maximum(counts - left_out - DISCOUNT, 0)
    discounted_total = (
        total
        - DISCOUNT * distinct
        - np.maximum(counts - DISCOUNT, 0)
        + discounted_counts
    )
    return discounted_counts / np.maximum(discounted_total, 1 - DISCOUNT)


def best_backoff(divergence: np.ndarray, min_divergence: float) -> np.ndarray:
    """Return the backoff weight that maximizes each context's divergence, or 1 if that is below ``min_divergence``.

    ``divergence`` has one row per weight in ``BACKOFF_WEIGHTS``.
    """
    return np.where(
        divergence.max(0) >= min_divergence,
        np.take(BACKOFF_WEIGHTS, divergence.argmax(0)),
        1,
    )


def partition_contexts(batch: pa.RecordBatch, buckets: int) -> BucketPayloads:
    """Hash-partition ``BRANCH_SCHEMA`` rows by branch and pack one payload per bucket."""
    context = batch["context"].to_numpy()
    sizes = pc.list_value_length(batch["next_words"]).to_numpy()
    word_ids, counts = (
        batch[name].flatten().to_numpy() for name in ("next_words", "next_counts")
    )
    weight_indices = np.searchsorted(
        BACKOFF_WEIGHTS, batch["backoff"].to_numpy()
    ).astype(np.uint8)
    offsets = lengths_to_offsets(sizes)

    def pack_rows(rows: np.ndarray) -> bytes:
        pair_indices = index_ranges(offsets[rows], sizes[rows])
        uint32_columns = (
            column.astype(np.uint32)
            for column in (sizes[rows], counts.take(pair_indices))
        )
        return pack(
            context[rows],
            weight_indices[rows],
            *uint32_columns,
            *split_hashes(word_ids.take(pair_indices).view(np.uint64)),
            level=PAYLOAD_COMPRESSION_LEVEL,
        )

    order, bucket_slices = partition_by_bucket(
        assign_buckets(batch["branch"].to_numpy().view(np.uint64), buckets)
    )
    return [
        (bucket_id, pack_rows(order[bucket_slice]))
        for bucket_id, bucket_slice in bucket_slices
    ]


def build_context_lookup(
    unpacked_payloads: list, trunk_keys: np.ndarray
) -> Callable[[Windows], tuple[np.ndarray, np.ndarray]]:
    """Build a lookup returning each position's probability contribution from its branch and the trunk's weight."""
    keys, weight_indices, sizes, counts, ranks, hashes = concat_payloads(
        [np.zeros((6, 0), np.int64), *unpacked_payloads]
    )
    keys = keys.view(np.uint64)
    backoff = np.take(BACKOFF_WEIGHTS, weight_indices)
    context = parent_indices(lengths_to_offsets(sizes))
    pair_probs = discounted_probability(
        counts, np.bincount(context, counts)[context], sizes[context], left_out=0
    )
    get_backoff = build_hash_lookup(keys, backoff, 1)
    get_probability = build_hash_lookup(
        mix(widen(ranks, hashes), keys[context]), pair_probs, 0
    )

    def score_windows(windows: Windows) -> tuple[np.ndarray, np.ndarray]:
        (targets, *history), lookup_keys = windows.tokens.T, trunk_keys.take(
            windows.node
        )
        active_rows = np.arange(len(targets))
        branch_probs = np.zeros(len(targets))
        trunk_weights = np.ones(len(targets))
        for level_words in history:
            word_ids = level_words.take(active_rows)
            non_null = np.flatnonzero(word_ids != NULL_WORD_ID)
            active_rows = active_rows.take(non_null)
            lookup_keys = mix(lookup_keys.take(non_null), word_ids.take(non_null))
            level_backoff = get_backoff(lookup_keys)
            matches = np.flatnonzero(level_backoff < 1)
            rows = active_rows.take(matches)
            level_backoff = level_backoff.take(matches)
            level_probs = get_probability(
                mix(targets.take(rows), lookup_keys.take(matches))
            )
            branch_probs[rows] = (
                1 - level_backoff
            ) * level_probs + level_backoff * branch_probs[rows]
            trunk_weights[rows] *= level_backoff
        return branch_probs, trunk_weights

    return score_windows


def build_bloom_filter(branches: DataFrame) -> np.ndarray:
    """Build a Bloom filter of at most 32 MB from the hashes in the ``context`` column (see ``BRANCH_SCHEMA``)."""
    num_cells = min(
        1 << (branches.count() // _BLOOM_CONTEXTS_PER_CELL).bit_length(),
        _MAX_SIEVE_CELLS,
    )
    cell = (
        (F.shiftrightunsigned("context", _BLOOM_CELL_SHIFT) % num_cells)
        .cast("int")
        .alias("cell")
    )
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(context, {shift}) % 64))"
        for shift in _BLOOM_BIT_SHIFTS
    )
    cells = (
        branches.groupBy(cell)
        .agg(F.bit_or(F.expr(bitmask_sql)).alias("marks"))
        .toArrow()
    )
    bloom_filter = np.zeros(num_cells, np.int64)
    bloom_filter[cells["cell"].to_numpy()] = cells["marks"].to_numpy()
    return bloom_filter.view(np.uint64)


def might_contain(sieve: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Test each hash against the Bloom filter ``sieve``. False positives are possible, but false negatives are not."""
    cell = sieve.take((keys >> _BLOOM_CELL_SHIFT & len(sieve) - 1).view(np.int64))
    all_bits_set = 1
    for shift in _BLOOM_BIT_SHIFTS:
        all_bits_set = all_bits_set & cell >> (keys >> shift & 63)
    return all_bits_set != 0


def prune_windows(
    windows: Windows, trunk_keys: np.ndarray, sieve: np.ndarray
) -> tuple[Windows, np.ndarray, np.ndarray]:
    """Truncate each window to its longest context in the Bloom filter ``sieve``, which every retained context passes.

    Returns the deduplicated windows, the positions with a match, and each such position's index into those windows.
    """
    match_keys = trunk_keys.take(windows.node)
    match_lengths = np.zeros(len(windows.node), np.int32)
    for batch in cache_sized_slices(len(match_lengths)):
        keys, (targets, *history) = match_keys[batch], windows.tokens[batch, :].T
        for level, level_words in enumerate(history, start=1):
            keys = mix(keys, level_words)
            rows = np.flatnonzero(
                might_contain(sieve, keys) & (level_words != NULL_WORD_ID)
            )
            match_lengths[batch][rows], match_keys[batch][rows] = level, keys[rows]
        match_keys[batch] = mix(targets, match_keys[batch])
    positions = np.flatnonzero(match_lengths > 0)
    first_indices, inverse_indices = factorize_keys(match_keys.take(positions))
    unique_positions = positions.take(first_indices)
    tokens = np.empty((len(unique_positions), windows.tokens.shape[1]), np.uint64)
    for batch in cache_sized_slices(len(unique_positions)):
        columns = windows.tokens[unique_positions[batch], :].T
        mask_in_place(
            columns,
            np.arange(len(columns))[:, None] <= match_lengths[unique_positions[batch]],
        )
        tokens[batch] = columns.T
    return Windows(windows.node[unique_positions], tokens), positions, inverse_indices
