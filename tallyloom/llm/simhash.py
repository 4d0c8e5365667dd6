"""Group near-duplicate texts by their SimHash fingerprints (Charikar, 2002)."""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.blocks import (
    index_ranges,
    join_words,
    lengths_to_offsets,
    split_words,
    iter_text_blocks,
    xxh64,
)
from tallyloom.llm.components import connected_components
from tallyloom.llm.documents import select_id_and_text, exclude_documents
from tallyloom.llm.hamming_join import find_hamming_edges
from tallyloom.operators.joins import join_lookup
from tallyloom.session import materialize

_VOTES_PER_BYTE = 255


def compute_fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Return ``doc_id`` and a 64-bit ``fingerprint``: the bitwise strict majority of the shingles' XXH64 hashes.

    A shingle is ``shingle`` consecutive words, ASCII-lowercased and joined by spaces; every occurrence counts.
    A text with fewer words forms a single shingle, and a text with no words has fingerprint 0.
    """
    if shingle < 1:
        raise ValueError("A shingle needs at least one word")
    return select_id_and_text(docs).mapInArrow(
        functools.partial(_fingerprint_batches, shingle),
        "doc_id bigint, fingerprint bigint",
    )


def find_near_duplicates(
    docs: DataFrame, shingle: int = 3, distance: int = 2, **options
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the lowest id in the document's connected component.

    Edges connect fingerprints whose Hamming distance is at most ``distance``. Fingerprints are deduplicated before the
    search, so groups of exact duplicates may be any size. A row with a null id adds no edges; it takes the component of
    its fingerprint, or null if no other row has it. Null and empty texts share fingerprint 0. Duplicate rows are
    preserved, other columns are ignored, and empty input produces empty output.

    ``options`` tune ``hamming_join.find_hamming_edges`` and do not affect the result.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle), "fingerprints")
    vertices = materialize(
        fingerprints.dropna().groupBy("fingerprint").agg(F.min("doc_id").alias("id")),
        "points",
    )
    component_roots = connected_components(
        find_hamming_edges(vertices, distance, **options)
    )
    joined = vertices.join(component_roots, F.col("id") == F.col("high"), "left")
    components = joined.select(
        "fingerprint", F.coalesce("low", "id").alias("component_id")
    )
    return join_lookup(fingerprints, components, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the rows of ``docs`` that have the lowest id in their component, preserving all columns.

    Rows that share an id are kept or dropped together.
    """
    components = find_near_duplicates(docs, **options)
    return exclude_documents(
        docs, components.filter(~F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _fingerprint_batches(
    shingle: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        words, offsets = split_words(pc.ascii_lower(block["text"]))
        shingle_sizes = np.minimum(np.diff(offsets), shingle)
        shingle_counts = np.diff(offsets) - shingle_sizes + (shingle_sizes > 0)
        starts = index_ranges(offsets[:-1], shingle_counts)
        lengths = np.repeat(shingle_sizes, shingle_counts)
        hashes = xxh64(
            join_words(
                words.take(index_ranges(starts, lengths)), lengths_to_offsets(lengths)
            )
        )
        majority_bits = (
            2 * _count_bit_votes(hashes, shingle_counts) > shingle_counts[:, None]
        )
        fingerprint = (
            np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
        )
        yield pa.record_batch({"doc_id": block["doc_id"], "fingerprint": fingerprint})


def _count_bit_votes(hashes: np.ndarray, shingle_counts: np.ndarray) -> np.ndarray:
    """Count how many of each text's hashes have each bit set.

    Each addition counts eight bit positions at once, one per byte lane, over segments short enough to avoid overflow.
    """
    offsets = lengths_to_offsets(shingle_counts)
    segment_starts = np.union1d(
        offsets[:-1][shingle_counts > 0], np.arange(0, len(hashes), _VOTES_PER_BYTE)
    )
    prefix_sums = np.zeros((len(segment_starts) + 1, 8, 8), np.int64)
    for bit in range(8):
        segment_sums = np.add.reduceat(
            hashes >> np.uint64(bit) & np.uint64(0x0101010101010101), segment_starts
        )
        prefix_sums[1:, :, bit] = (
            segment_sums.view(np.uint8).reshape(-1, 8).cumsum(axis=0)
        )
    return np.diff(
        prefix_sums[np.searchsorted(segment_starts, offsets)], axis=0
    ).reshape(-1, 64)
