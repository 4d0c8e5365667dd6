"""Batch encoding with a ``tokenizers`` tokenizer, using a cache to avoid re-encoding frequent words."""

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyloom.llm.blocks import (
    to_list_array,
    strings_to_bytes,
    dictionary_encode,
    split_by_weight,
    invert_permutation,
    lengths_to_offsets,
    bytes_to_strings,
)

CACHED_BYTES = 48 * 2**20

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_BYTES_PER_CALL = 2**11


class CachingEncoder:
    """Produces the same IDs as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A standard byte-level BPE tokenizer starts a new token at every single space between two words. Texts are split at
    these boundaries, and the IDs of recently used chunks are cached. Other tokenizers encode each text in full.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        settings = json.loads(definition)
        self._works_by_word = _works_by_word(settings)
        added_tokens = {
            token["id"]: token["content"].encode() for token in settings["added_tokens"]
        }
        self._starts_word = np.arange(256) > ord(" ")
        self._starts_word[
            [
                *_UNICODE_SPACE_LEAD_BYTES,
                *(content[0] for content in added_tokens.values()),
            ]
        ] = False
        id_to_token = {
            token_id: token for token, token_id in self._tokenizer.get_vocab().items()
        } | added_tokens
        self._token_bytes = np.bincount(
            list(id_to_token), list(map(len, id_to_token.values()))
        ).astype(np.int64)
        self._chunks = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        if not self._works_by_word:
            encoded = [self._encode_whole(text) for text in texts.to_pylist()]
            return np.fromiter(
                chain.from_iterable(encoded), np.uint32
            ), lengths_to_offsets(list(map(len, encoded)))
        content, offsets = strings_to_bytes(texts)
        is_boundary = self._fresh_starts(content)
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary)
        unique_chunks, codes = dictionary_encode(bytes_to_strings(content, starts))
        ids = self._look_up(unique_chunks).take(codes)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(starts, offsets)
        ].astype(np.int64)

    def _encode_whole(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _fresh_starts(self, content: np.ndarray) -> np.ndarray:
        """Return a mask over byte offsets, end included, marking where tokenization is independent of earlier text."""
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-2] = (
            (content[:-2] > ord(" "))
            & (content[1:-1] == ord(" "))
            & self._starts_word[content[2:]]
        )
        return is_boundary

    def _look_up(self, chunks: pa.Array) -> pa.ListArray:
        positions = pc.index_in(self._chunks, value_set=chunks)
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(chunks)), hits)
        combined_ids = pa.concat_arrays(
            [
                self._ids.filter(positions.is_valid()),
                self._encode_chunks(chunks.take(misses)),
            ]
        )
        ids = combined_ids.take(invert_permutation(np.concatenate([hits, misses])))
        retained = np.flatnonzero(positions.is_null().to_numpy(zero_copy_only=False))
        retained = retained[
            : len(retained)
            * CACHED_BYTES
            // max(self._chunks.nbytes + self._ids.nbytes, CACHED_BYTES)
        ]
        self._chunks = pa.concat_arrays([chunks, self._chunks.take(retained)])
        self._ids = pa.concat_arrays([ids, self._ids.take(retained)])
        return ids

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        """Concatenate and encode chunks that tokenize independently, then split the IDs by token byte length."""
        content, offsets = strings_to_bytes(chunks)
        needs_split = ~self._fresh_starts(content)[offsets] | (
            np.diff(offsets, append=offsets[-1]) < 2
        )
        needs_split[
            [start for start, _ in split_by_weight(np.diff(offsets), _BYTES_PER_CALL)]
        ] = True
        texts = bytes_to_strings(content, offsets[needs_split]).to_pylist()
        ids = np.fromiter(
            chain.from_iterable(map(self._encode_whole, texts)), np.uint32
        )
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


def _works_by_word(settings: dict) -> bool:
    """Return whether the tokenizer splits words with the standard regex and its tokens cover exactly the input bytes."""
    pre_tokenizer = settings["pre_tokenizer"] or {}
    model = settings["model"]
    return (
        settings["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            for token in settings["added_tokens"]
        )
    )
