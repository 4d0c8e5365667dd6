"""Compact word IDs that reduce shuffle size: frequent words are identified by rank, all others by hash."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.blocks import (
    build_hash_lookup,
    parent_indices,
    run_offsets,
    sort_with_order,
)
from tallyloom.llm.word_codes import word_hashes

NULL_WORD_ID = 0
MAX_RANKED_WORDS = 2**18

_HASHED_MARKER = 1
_FIRST_RANK = 2
# Limits the number of ranking candidates regardless of corpus size.
_MIN_RANKED_SHARE = 2**-22


class Ranking(NamedTuple):
    """The ``hashes`` of the most frequent words, sorted by descending count."""

    hashes: np.ndarray

    @classmethod
    def of(cls, words: DataFrame, total: int) -> "Ranking":
        """Build a ranking from the ``word`` and ``count`` columns for a corpus of ``total`` tokens."""

        def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    {
                        "count": batch["count"],
                        "hash": word_hashes(batch["word"]).view(np.int64),
                    }
                )

        frequent_df = words.where(F.col("count") > max(total * _MIN_RANKED_SHARE, 1))
        hashed_df = frequent_df.mapInArrow(hash_words, "count bigint, hash bigint")
        top_words = (
            hashed_df.orderBy(F.desc("count"), "hash")
            .limit(MAX_RANKED_WORDS)
            .select("hash")
            .toArrow()
        )
        return cls(pd.unique(top_words["hash"].to_numpy()).view(np.uint64))

    def numbers_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map word hashes to word IDs."""
        rank = build_hash_lookup(self.hashes, np.arange(len(self.hashes)), -1)(hashes)
        return np.where(rank < 0, hashes, (rank + _FIRST_RANK).astype(np.uint64))

    def hashes_of(self, word_ids: np.ndarray) -> np.ndarray:
        """Map word IDs back to hashes. This is the inverse of ``numbers_of``."""
        hashes = word_ids.copy()
        is_ranked = word_ids < _FIRST_RANK + len(self.hashes)
        hashes[is_ranked] = self.hashes[word_ids[is_ranked] - _FIRST_RANK]
        return hashes


def split_hashes(word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split word IDs into ranks (with a marker replacing each hash) and hashes, which compress better separately."""
    ranks = word_ids.astype(np.uint32)
    hash_indices = np.flatnonzero(ranks != word_ids)
    ranks[hash_indices] = _HASHED_MARKER
    return ranks, word_ids[hash_indices].view(np.int64)


def widen(ranks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Reconstruct word IDs from the output of ``split_hashes``, or from several concatenated outputs."""
    word_ids = ranks.astype(np.uint64)
    word_ids[np.flatnonzero(ranks == _HASHED_MARKER)] = hashes.view(np.uint64)
    return word_ids


def compact(
    ranks: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, Callable[[np.ndarray], np.ndarray]]:
    """Return small, order-preserving codes for ``split_hashes`` output and a function that decodes them to word IDs.

    Ranks and ``NULL_WORD_ID`` map to themselves. Distinct hashes are assigned the codes after the highest rank.
    """
    (hashes, order), first_hash_code = (
        sort_with_order(hashes.view(np.uint64)),
        int(ranks.max(initial=0)) + 1,
    )
    runs = run_offsets(hashes)
    codes = ranks.astype(np.min_scalar_type(-first_hash_code - len(runs)))
    unique_hashes = hashes[runs[:-1]]
    codes[np.flatnonzero(ranks == _HASHED_MARKER)[order]] = (
        first_hash_code + parent_indices(runs)
    )

    def decode(word_codes: np.ndarray) -> np.ndarray:
        word_ids = word_codes.astype(np.uint64)
        hash_indices = np.flatnonzero(word_codes >= first_hash_code)
        word_ids[hash_indices] = unique_hashes[
            word_codes[hash_indices] - first_hash_code
        ]
        return word_ids

    return codes, decode


def mask_in_place(word_ids: np.ndarray, keep_mask: np.ndarray) -> None:
    """Set IDs outside ``keep_mask`` to ``NULL_WORD_ID`` (0). Multiplying is much faster than masked assignment."""
    word_ids *= keep_mask
