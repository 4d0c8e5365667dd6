"""SentencePiece encoding using a lookup table of distinct chunks, and decoding.

If no piece of a model crosses a word boundary, a text's token ids are the concatenated ids of its marker-prefixed
words. Each distinct word in the corpus can then be tokenized once, in its hash bucket, and its ids joined back to
every occurrence.
"""

import functools
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyloom.llm.blocks import (
    to_list_array,
    strings_to_bytes,
    dictionary_encode,
    invert_permutation,
    lengths_to_offsets,
    bytes_to_strings,
    xxh64,
)
from tallyloom.llm.documents import select_id_and_text
from tallyloom.llm.parcels import (
    BucketPayloads,
    assign_buckets,
    concat_payloads,
    partition_by_bucket,
    id_columns,
    pack,
    distributed_lookup,
    unpack,
)

WORD_BOUNDARY_MARKER = "▁"
# About 300 MB. Beyond this limit, a bucket evicts its newest entries and tokenizes them again if they recur.
CHUNKS_PER_BUCKET = 2**21

_ENCODED_SCHEMA = "doc_id bigint, token_ids array<int>"
_OCCURS_ONCE = 0


def encode(docs: DataFrame, model_path: str, decode_again: bool = False) -> DataFrame:
    """Return ``doc_id`` and ``token_ids``, matching SentencePiece's ``encode`` without BOS or EOS ids.

    Null or empty text yields no ids. The model is read from ``model_path`` once and sent to the executors. A model
    whose pieces span words raises ``ValueError``. ``decode_again`` adds a ``decoded`` column, equivalent to calling
    ``decode`` on the ids but without sending them to a second worker.

    Every row is encoded without truncation, including duplicates and rows with a null id. Other columns are ignored,
    and empty input produces empty output.
    """
    model = Path(model_path).read_bytes()
    _validate_word_boundaries(SentencePieceProcessor(model_proto=model))
    texts = select_id_and_text(docs).withColumn("text", F.make_valid_utf8("text"))
    build_lookup = functools.partial(_build_chunk_lookup, model, CHUNKS_PER_BUCKET)
    if not decode_again:
        return distributed_lookup(
            texts,
            _build_chunk_requests,
            build_lookup,
            _assemble_token_ids,
            _ENCODED_SCHEMA,
        )

    def assemble_and_decode(layout: bytes, answers: list[bytes]) -> pa.Table:
        encoded = _assemble_token_ids(layout, answers)
        processor = SentencePieceProcessor(model_proto=model)
        return encoded.append_column(
            "decoded", _decode_token_ids(processor, encoded["token_ids"].chunk(0))
        )

    return distributed_lookup(
        texts,
        _build_chunk_requests,
        build_lookup,
        assemble_and_decode,
        f"{_ENCODED_SCHEMA}, decoded string",
    )


def decode(token_ids: Column | str, model_path: str) -> Column:
    """Decode an array of token ids with SentencePiece's ``decode``. A null or empty array yields an empty string."""
    model = Path(model_path).read_bytes()

    @F.arrow_udf("string")
    def decode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(
            functools.partial(
                _decode_token_ids, SentencePieceProcessor(model_proto=model)
            ),
            batches,
        )

    return decode_pieces(token_ids)


def split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into word chunks and per-text offsets. Chunks omit the leading marker, which ``encode`` restores.

    A run of spaces stays with the following word, because adjacent markers can merge. For the same reason, there is
    no split after the last byte of a literal marker or at a trailing space.
    """
    content, offsets = strings_to_bytes(texts)
    non_empty = np.flatnonzero(np.diff(offsets))
    is_delimiter = content == ord(" ")
    is_delimiter[1:] &= (content[:-1] != ord(" ")) & (
        content[:-1] != WORD_BOUNDARY_MARKER.encode()[-1]
    )
    is_delimiter[offsets[non_empty]] = is_delimiter[offsets[non_empty + 1] - 1] = False
    is_start = is_delimiter.copy()
    is_start[offsets[non_empty]] = True
    starts = np.flatnonzero(is_start)
    lengths = np.diff(starts, append=len(content)) - is_delimiter[starts]
    return bytes_to_strings(
        content[~is_delimiter], lengths_to_offsets(lengths)
    ), np.searchsorted(starts, offsets)


def _decode_token_ids(
    processor: SentencePieceProcessor, lists: pa.ListArray
) -> pa.Array:
    ids = lists.values.to_numpy()
    offsets = lists.offsets.to_pylist()
    return pa.array(
        [
            processor.decode(ids[start:stop].tolist())
            for start, stop in pairwise(offsets)
        ],
        pa.string(),
    )


def _validate_word_boundaries(processor: SentencePieceProcessor) -> None:
    pieces = map(processor.id_to_piece, range(processor.get_piece_size()))
    if multiword_piece := next(
        (
            piece
            for piece in pieces
            if re.search(f"[^{WORD_BOUNDARY_MARKER}]{WORD_BOUNDARY_MARKER}", piece)
        ),
        None,
    ):
        raise ValueError(
            f"The piece {multiword_piece!r} spans two words, so words cannot be segmented on their own"
        )
    if processor.encode("a b") != processor.encode("a") + processor.encode("b"):
        raise ValueError(
            "The model does not mark the first word of a text like the others"
        )


def _build_chunk_requests(
    block: pa.RecordBatch, buckets: int
) -> tuple[bytes, BucketPayloads]:
    chunks, offsets = split_chunks(block["text"])
    unique_chunks, codes = dictionary_encode(chunks)
    # Ranking by descending frequency lets the codes compress to little more than their entropy. Chunks that occur
    # once sort last and in text order, so they need no explicit rank.
    frequency = np.bincount(codes)
    frequency_order = np.argsort(-frequency, kind="stable")
    ranks = np.where(
        frequency > 1, invert_permutation(frequency_order) + 1, _OCCURS_ONCE
    ).astype(np.uint32)[codes]
    unique_chunks = unique_chunks.take(frequency_order)
    bucket_ids = assign_buckets(xxh64(unique_chunks), buckets)
    order, bucket_slices = partition_by_bucket(bucket_ids)
    requests = [
        (bucket_id, pack(unique_chunks.take(order[bucket_slice])))
        for bucket_id, bucket_slice in bucket_slices
    ]
    return (
        pack(*id_columns(block["doc_id"]), np.diff(offsets), ranks, bucket_ids),
        requests,
    )


def _build_chunk_lookup(
    model: bytes, capacity: int, _: Iterable[bytes]
) -> Callable[[bytes], bytes]:
    """Build a bucket's request handler, backed by a lazily populated cache of token ids per chunk."""
    processor = SentencePieceProcessor(model_proto=model)
    cache = {}

    def handle_request(request: bytes) -> bytes:
        chunks = unpack(request)[0].cast(pa.binary()).to_numpy(zero_copy_only=False)
        if cache_misses := [chunk for chunk in chunks if chunk not in cache]:
            encoded = processor.encode(cache_misses, num_threads=1)
            id_bytes = np.fromiter(chain.from_iterable(encoded), np.int32).tobytes()
            byte_ranges = pairwise(
                (4 * lengths_to_offsets(list(map(len, encoded)))).tolist()
            )
            cache.update(
                zip(cache_misses, (id_bytes[start:stop] for start, stop in byte_ranges))
            )
        results = [cache[chunk] for chunk in chunks]
        while len(cache) > capacity:
            cache.popitem()
        return pack(
            np.fromiter(map(len, results), np.uint32) // 4,
            np.frombuffer(b"".join(results), np.int32),
        )

    return handle_request


def _assemble_token_ids(layout: bytes, answers: list[bytes]) -> pa.Table:
    doc_ids, null_mask, chunk_counts, ranks, bucket_ids = unpack(layout)
    codes = ranks - 1
    singletons = np.flatnonzero(ranks == _OCCURS_ONCE)
    codes[singletons] = np.arange(len(bucket_ids) - len(singletons), len(bucket_ids))
    lengths, ids = concat_payloads(
        [[np.zeros(0, np.uint32), np.zeros(0, np.int32)], *map(unpack, answers)]
    )
    chunk_tokens = (
        to_list_array(ids, lengths_to_offsets(lengths))
        .take(invert_permutation(partition_by_bucket(bucket_ids)[0]))
        .take(codes)
    )
    offsets = chunk_tokens.offsets.to_numpy()[lengths_to_offsets(chunk_counts)]
    return pa.table(
        {
            "doc_id": pa.array(doc_ids, mask=null_mask),
            "token_ids": to_list_array(chunk_tokens.values, offsets),
        }
    )
