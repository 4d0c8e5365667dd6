"""Corpus-wide passage deduplication using super-k-mer partitioning. The first occurrence is kept.

A window's minimizer is the lowest hash among its short phrases (n-grams), so identical windows always share a minimizer
and adjacent windows usually do. Consecutive windows with the same minimizer are shuffled to its bucket as one string,
called a *run*. Within each bucket, windows are sorted and compared word by word. Hashes only determine partitioning,
never whether a window is a duplicate.

The bucket count scales with the input size so that each bucket fits in memory. Very large counts use two shuffle hops.
"""

import functools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.blocks import (
    BLOCK_BYTES,
    to_list_array,
    dictionary_encode,
    index_ranges,
    join_words,
    mix,
    lengths_to_offsets,
    parent_indices,
    run_offsets,
    rolling_reduce,
    split_words,
    iter_text_blocks,
    window_starts,
    xxh64,
)
from tallyloom.llm.documents import select_id_and_text
from tallyloom.llm.parcels import (
    PAYLOAD_SCHEMA,
    BucketPayloads,
    assign_buckets,
    concat_payloads,
    partition_by_bucket,
    iter_buckets,
    fan_outs,
    pack,
    payloads_to_batch,
    relay,
)

_INPUT_BYTES_PER_BUCKET = 16 * 2**20
_SHELVES = 127
_COMMON_PHRASE_BLOCK_COUNT = 4
_BYTES_BEFORE_FOLDING = 64 * 2**20
_SPANS_TYPE = "array<struct<start: int, stop: int>>"


class _Runs(NamedTuple):
    """A columnar batch of runs, each covering ``length`` words from ``start`` in document ``(rank, variant)``.

    ``text`` is empty for known duplicates of an earlier run. ``route`` is a partition key derived from the minimizer.
    It encodes the bucket for each remaining hop, then a sub-partition used to process the final bucket in chunks.
    """

    text: pa.Array
    route: np.ndarray
    rank: np.ndarray
    variant: np.ndarray
    start: np.ndarray
    length: np.ndarray

    def take(self, indices: np.ndarray) -> "_Runs":
        return _Runs(*(column.take(indices) for column in self))


def remove_repeats(
    docs_df: DataFrame, window: int = 20, phrase: int = 5, common_phrases: int = 2**17
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs earlier in the corpus.

    Earlier means a smaller ``doc_id``, or an earlier start in the same text. Windows are compared on the original
    input. Returns ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` ranges of word positions, and the remaining
    words joined by single spaces as ``text``. No words are removed from texts shorter than one window.

    Null ids sort last. Different texts with the same id are ordered by hash, and duplicate rows are treated as the same
    document and each get the same result. Null text has no words, other columns are ignored, and empty input produces
    empty output.

    ``phrase`` is the minimizer length in words. To limit bucket skew, the ``common_phrases`` most frequent phrases are
    used as minimizers only when a window has no alternative. Neither setting affects the result.
    """
    if not 1 <= phrase <= window:
        raise ValueError("phrase must be between 1 and window")
    texts_df = select_id_and_text(docs_df).withColumns(
        {
            "rank": F.coalesce("doc_id", F.lit(2**63 - 1)),
            "variant": F.hash("text", F.isnull("doc_id")),
        }
    )
    hops = fan_outs(docs_df, _INPUT_BYTES_PER_BUCKET)
    common_hashes = _common_phrases(texts_df, phrase, common_phrases)
    emit_runs = functools.partial(_emit_runs, window, phrase, common_hashes, hops)
    payloads_df = texts_df.drop("doc_id").mapInArrow(emit_runs, PAYLOAD_SCHEMA)
    runs_df = relay(
        payloads_df, hops, lambda chunk, hop: _partition_runs(_Runs(*chunk), hops[hop])
    )
    spans_df = runs_df.mapInArrow(
        functools.partial(_find_repeats, window),
        "rank bigint, variant int, start int, stop int",
    )
    doc_spans_df = spans_df.groupBy("rank", "variant").agg(
        F.collect_set(F.struct("start", "stop")).alias("spans")
    )
    joined_df = texts_df.join(doc_spans_df, ["rank", "variant"], "left").select(
        "doc_id", "text", "spans"
    )
    return joined_df.mapInArrow(
        _remove_spans,
        f"doc_id bigint, n_words bigint, n_removed bigint, removed {_SPANS_TYPE}, text string",
    )


def _phrase_hashes(words: pa.Array, phrase: int) -> np.ndarray:
    """Compute a 63-bit hash of the phrase starting at each word."""
    vocabulary, codes = dictionary_encode(words)
    return rolling_reduce(xxh64(vocabulary)[codes], phrase, mix) >> np.uint64(1)


def _common_phrases(texts_df: DataFrame, phrase: int, limit: int) -> np.ndarray:
    def count_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            words, _ = split_words(pc.unique(block["text"]))
            hashes, counts = np.unique(
                _phrase_hashes(words, phrase), return_counts=True
            )
            yield pa.record_batch(
                {"phrase": hashes.view(np.int64), "seen": counts}
            ).filter(counts >= _COMMON_PHRASE_BLOCK_COUNT)

    block_counts_df = texts_df.select("text").mapInArrow(
        count_phrases, "phrase bigint, seen bigint"
    )
    ranked_df = (
        block_counts_df.groupBy("phrase")
        .agg(F.sum("seen").alias("seen"))
        .orderBy(F.desc("seen"), "phrase")
    )
    return ranked_df.limit(limit).toArrow()["phrase"].to_numpy().view(np.uint64)


def _emit_runs(
    window: int,
    phrase: int,
    common: np.ndarray,
    hops: list[int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    common_index = pd.Index(common)
    for block in iter_text_blocks(batches):
        words, offsets = split_words(block["text"])
        hashes = _phrase_hashes(words, phrase)
        hashes[common_index.get_indexer(hashes) >= 0] |= np.uint64(2**63)
        starts, window_offsets = window_starts(offsets, window)
        minimizers = rolling_reduce(hashes, window - phrase + 1, np.minimum)[starts]
        doc_indices = parent_indices(window_offsets)
        boundaries = run_offsets(minimizers, doc_indices)
        run_minimizers = minimizers[boundaries[:-1]]
        doc_indices = doc_indices[boundaries[:-1]]
        start = starts[boundaries[:-1]]
        length = np.diff(boundaries) + window - 1
        runs = _Runs(
            join_words(
                words.take(index_ranges(start, length)), lengths_to_offsets(length)
            ),
            run_minimizers % np.uint64(math.prod(hops) * _SHELVES),
            block["rank"].to_numpy()[doc_indices],
            block["variant"].to_numpy()[doc_indices],
            (start - offsets[doc_indices]).astype(np.int32),
            length.astype(np.int32),
        )
        yield payloads_to_batch(_partition_runs(runs, hops[0]))


def _partition_runs(runs: _Runs, fan_out: int) -> BucketPayloads:
    order, bucket_slices = partition_by_bucket(assign_buckets(runs.route, fan_out))
    sorted_runs = _deduplicate_runs(
        runs._replace(route=runs.route // np.uint64(fan_out))
    ).take(order)
    return [
        (bucket, pack(*(column[bucket_slice] for column in sorted_runs)))
        for bucket, bucket_slice in bucket_slices
    ]


def _deduplicate_runs(runs: _Runs) -> _Runs:
    """Clear the text of runs identical to an earlier run, since all their windows are already known duplicates."""
    is_duplicate = _has_earlier_occurrence(
        dictionary_encode(runs.text)[1], runs.rank, runs.variant, runs.start
    )
    return runs._replace(text=pc.if_else(is_duplicate, "", runs.text))


def _has_earlier_occurrence(group: np.ndarray, *place: np.ndarray) -> np.ndarray:
    """Flag items for which another item in the same ``group`` sorts strictly earlier by the ``place`` keys."""
    order = np.lexsort([*reversed(place), group])
    boundaries = run_offsets(group[order])
    first_indices = np.empty_like(order)
    first_indices[order] = np.repeat(order[boundaries[:-1]], np.diff(boundaries))
    return np.logical_or.reduce([key != key[first_indices] for key in place])


def _find_repeats(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, chunks in iter_buckets(batches):
        yield from _repeats_in_bucket(window, map(_Runs._make, chunks))


def _repeats_in_bucket(
    window: int, run_chunks: Iterator[_Runs]
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's duplicate spans, periodically deduplicating buffered runs so copies don't exhaust memory."""
    buffered, max_buffer_bytes = [], _BYTES_BEFORE_FOLDING
    for runs in run_chunks:
        if sum(chunk.text.nbytes for chunk in buffered) > max_buffer_bytes:
            runs, buffered = (
                _deduplicate_runs(_Runs(*concat_payloads([*buffered, runs]))),
                [],
            )
            max_buffer_bytes = max(max_buffer_bytes, 2 * runs.text.nbytes)
        is_duplicate = pc.binary_length(runs.text).to_numpy() == 0
        yield _build_span_batch(*(column[is_duplicate] for column in runs[2:]))
        buffered.append(runs.take(np.flatnonzero(~is_duplicate)))
    num_partitions = min(
        sum(runs.text.nbytes for runs in buffered) // BLOCK_BYTES + 1, _SHELVES
    )
    for partition in range(num_partitions if buffered else 0):
        partition_chunks = [
            runs.take(np.flatnonzero(runs.route % num_partitions == partition))
            for runs in buffered
        ]
        yield _find_duplicate_windows(_Runs(*concat_payloads(partition_chunks)), window)


def _find_duplicate_windows(runs: _Runs, window: int) -> pa.RecordBatch:
    """Return the spans of duplicate windows, discarding unique windows by hash and comparing the rest word by word."""
    words, offsets = split_words(runs.text)
    codes = dictionary_encode(words)[1]
    starts, window_offsets = window_starts(offsets, window)
    hashes = rolling_reduce(codes.astype(np.uint64), window, mix)[starts]
    order = np.argsort(hashes)
    hash_counts = np.diff(run_offsets(hashes[order]))
    candidates = np.sort(order[np.repeat(hash_counts > 1, hash_counts)])
    starts = starts[candidates]
    run_indices = parent_indices(window_offsets)[candidates]
    window_codes = sliding_window_view(np.pad(codes, (0, window)), window)[starts]
    group = np.unique(
        window_codes.ravel().view(f"V{window * codes.itemsize}"), return_inverse=True
    )[1]
    sort_keys = (
        runs.rank[run_indices],
        runs.variant[run_indices],
        (runs.start[run_indices] + starts - offsets[run_indices]).astype(np.int32),
    )
    is_duplicate = _has_earlier_occurrence(group, *sort_keys)
    rank, variant, start = (key[is_duplicate] for key in sort_keys)
    boundaries = run_offsets(rank, variant, start - np.arange(len(start)))
    return _build_span_batch(
        rank[boundaries[:-1]],
        variant[boundaries[:-1]],
        start[boundaries[:-1]],
        np.diff(boundaries) + window - 1,
    )


def _build_span_batch(
    rank: np.ndarray, variant: np.ndarray, start: np.ndarray, length: np.ndarray
) -> pa.RecordBatch:
    stop = (start + length).astype(np.int32)
    return pa.record_batch(
        {"rank": rank, "variant": variant, "start": start, "stop": stop}
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        words, offsets = split_words(block["text"])
        spans = block["spans"].flatten()
        base_offsets = np.repeat(
            offsets[:-1], pc.list_value_length(block["spans"]).fill_null(0).to_numpy()
        )
        start_counts, stop_counts = (
            np.bincount(
                base_offsets + spans.field(field_name).to_numpy(),
                minlength=len(words) + 1,
            )
            for field_name in ("start", "stop")
        )
        is_kept = np.cumsum(start_counts - stop_counts)[:-1] == 0
        kept_offsets = lengths_to_offsets(is_kept)[offsets]
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_words": np.diff(offsets),
                "n_removed": np.diff(offsets - kept_offsets),
                "removed": _removed_ranges(is_kept, offsets),
                "text": join_words(words.filter(is_kept), kept_offsets),
            }
        )


def _removed_ranges(is_kept: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Return the maximal contiguous ranges of removed words for each text."""
    doc_indices = parent_indices(offsets)
    boundaries = run_offsets(is_kept, doc_indices)
    is_removed = ~is_kept[boundaries[:-1]]
    start = boundaries[:-1][is_removed]
    stop = boundaries[1:][is_removed]
    relative_bounds = [
        (bound - offsets[doc_indices[start]]).astype(np.int32)
        for bound in (start, stop)
    ]
    return to_list_array(
        pa.StructArray.from_arrays(relative_bounds, ["start", "stop"]),
        np.searchsorted(start, offsets),
    )
