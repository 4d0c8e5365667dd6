"""Vectorized word tokenization and dictionary encoding that avoids per-word string handling.

Words under 16 bytes are packed, with their length, into two 64-bit integers. Only longer words are read as strings.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tallyloom.llm.blocks import (
    strings_to_bytes,
    cache_sized_slices,
    dictionary_encode,
    scramble,
    bytes_to_strings,
    xxh64,
)

END_TOKEN = "\n"

_MAX_INLINE_BYTES = 16
# Bit masks, indexed by word length, that select a word's bytes from its two 64-bit integers.
_PREFIX_MASKS = (
    np.tri(_MAX_INLINE_BYTES + 1, _MAX_INLINE_BYTES, -1, np.uint8) * 255
).view("<u8")


class Tokens(NamedTuple):
    """Dictionary-encoded tokens: distinct ``words``, their ``hashes``, and per-token ``codes`` that index into both."""

    words: pa.Array
    hashes: np.ndarray
    codes: np.ndarray


def tokenize(texts: pa.Array) -> Tokens:
    """Split texts on ASCII whitespace, lowercase ASCII letters, and append ``END_TOKEN`` to each text."""
    content, text_offsets = strings_to_bytes(
        pc.binary_join_element_wise(
            "", pc.ascii_lower(texts).cast(pa.string()), END_TOKEN, "", " "
        )
    )
    in_word = (content != ord(" ")) & (content - ord("\t") > ord("\r") - ord("\t"))
    in_word[text_offsets[1:] - len(END_TOKEN + " ")] = True
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    words_and_separators = bytes_to_strings(content, boundaries)
    keys, prefixes, lengths = _compute_string_keys(
        words_and_separators, content, boundaries, step=2
    )
    codes, unique_keys = pd.factorize(keys, size_hint=len(keys) // 4)
    representatives = np.empty(len(unique_keys), np.int64)
    representatives[codes] = np.arange(len(codes))
    if all(
        (values.take(representatives).take(codes) == values).all()
        for values in (prefixes, lengths)
    ):
        return Tokens(
            words_and_separators.take(2 * representatives), scramble(unique_keys), codes
        )
    # Key collision: fall back to comparing the words as strings.
    words, codes = dictionary_encode(words_and_separators[::2])
    return Tokens(words, word_hashes(words), codes)


def word_hashes(words: pa.Array) -> np.ndarray:
    """Return the unsigned 64-bit hash that ``tokenize`` assigns to each word."""
    return scramble(_compute_string_keys(words, *strings_to_bytes(words), step=1)[0])


def _compute_string_keys(
    strings: pa.Array, content: np.ndarray, offsets: np.ndarray, step: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute a key, prefix and capped length for every ``step``-th string. Strings matching on all three are equal."""
    starts = offsets[:-1:step]
    stops = offsets[1::step]
    keys, prefixes, lengths = (
        np.empty(len(starts), dtype) for dtype in (np.uint64, np.uint64, np.uint8)
    )
    byte_windows = np.ndarray(
        len(content) + 1,
        f"V{_MAX_INLINE_BYTES}",
        np.pad(content, (0, _MAX_INLINE_BYTES)),
        strides=1,
    )
    for chunk in cache_sized_slices(len(starts)):
        length = np.minimum(stops[chunk] - starts[chunk], _MAX_INLINE_BYTES)
        prefix, suffix = (
            byte_windows[starts[chunk]].view("<u8").reshape(-1, 2)
            & _PREFIX_MASKS.take(length, axis=0)
        ).T
        prefixes[chunk], lengths[chunk] = prefix, length
        keys[chunk] = scramble(prefixes[chunk]) + (
            suffix | length.view(np.uint64) << 56
        )
    long_indices = np.flatnonzero(lengths == _MAX_INLINE_BYTES)
    unique_strings, codes = dictionary_encode(strings.take(long_indices * step))
    keys[long_indices], prefixes[long_indices] = xxh64(unique_strings)[codes], codes
    return keys, prefixes, lengths
