"""Utilities for shuffling word-level items without the overhead of one Spark row per item.

One row per word would make the shuffle many times larger than the corpus. Instead, each text block partitions its
distinct items into buckets and emits one compressed payload per bucket (the ``parcel`` column). Even an item that
appears in a third of the corpus is therefore shuffled only once per block.
"""

import functools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tallyloom.llm.blocks import (
    BLOCK_BYTES,
    strings_to_bytes,
    split_by_weight,
    lengths_to_offsets,
    run_offsets,
    bytes_to_strings,
    iter_text_blocks,
)
from tallyloom.session import get_source_size_bytes

BucketPayloads = Sequence[tuple[int, bytes]]

PAYLOAD_SCHEMA = "bucket int, parcel binary"
# Above this many buckets, a block's payloads are so small that serializing them costs more than processing their items.
FAN_OUT = 4096

_TABLE_BYTES_PER_BUCKET = 8 * 2**20
_TABLE_BYTES_PER_BATCH = 16 * 2**20
_LOOKUP_SCHEMA = f"{PAYLOAD_SCHEMA}, block bigint, layout binary"
_STRING_TYPE_CODE = 0


class LookupTable(NamedTuple):
    """A stored table (``rows``) and a function (``deal``) that partitions a batch into a given number of buckets."""

    rows: DataFrame
    deal: Callable[[pa.RecordBatch, int], BucketPayloads]


def pack(*columns: np.ndarray | pa.Array, level: int = 3) -> bytes:
    """Serialize numeric and string arrays of any lengths into one payload, compressed at Zstandard ``level``."""
    header, planes = [len(columns)], []
    for column in columns:
        if isinstance(column, pa.Array):
            content, offsets = strings_to_bytes(column)
            header += [_STRING_TYPE_CODE, len(column)]
            planes += [*_byte_planes(np.diff(offsets).astype(np.uint32)), content]
        else:
            header += [ord(column.dtype.char), len(column)]
            planes += _byte_planes(column)
    planes.insert(0, np.array(header, np.uint32))
    stream = zstandard.ZstdCompressor(level=level).compressobj(
        size=sum(plane.nbytes for plane in planes)
    )
    # Flushing the compression block gives each plane its own entropy coding, which helps unless the plane is tiny.
    chunks = [
        stream.compress(plane)
        + (
            stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            if plane.nbytes > 256
            else b""
        )
        for plane in planes
    ]
    return b"".join([*chunks, stream.flush()])


def unpack(parcel: bytes) -> list[np.ndarray | pa.Array]:
    """Deserialize a payload created by ``pack`` into its arrays."""
    raw, position = zstandard.decompress(parcel), 0

    def read_bytes(count: int) -> np.ndarray:
        nonlocal position
        position += count
        return np.frombuffer(raw, np.uint8, count, position - count)

    def read_numbers(dtype: np.dtype, count: int) -> np.ndarray:
        if dtype.kind != "u":
            return (
                read_bytes(dtype.itemsize * count)
                .reshape(dtype.itemsize, count)
                .T.ravel()
                .view(dtype)
            )
        plane = read_bytes(count)
        continued_indices = np.flatnonzero(plane > 127)
        if not len(continued_indices):
            return plane.astype(dtype)
        values = np.zeros(count, dtype)
        values[continued_indices] = read_numbers(dtype, len(continued_indices)) << 7
        values |= plane & 127
        return values

    def read_strings(count: int) -> pa.Array:
        offsets = lengths_to_offsets(read_numbers(np.dtype(np.uint32), count))
        return bytes_to_strings(read_bytes(int(offsets[-1])), offsets)

    header = (
        read_bytes(8 * int(read_bytes(4).view(np.uint32)[0]))
        .view(np.uint32)
        .reshape(-1, 2)
        .tolist()
    )
    return [
        (
            read_strings(count)
            if type_code == _STRING_TYPE_CODE
            else read_numbers(np.dtype(chr(type_code)), count)
        )
        for type_code, count in header
    ]


def concat_payloads(
    payloads: Sequence[Sequence[np.ndarray | pa.Array]],
) -> list[np.ndarray | pa.Array]:
    """Concatenate unpacked payloads that share a schema. Requires at least one payload."""
    return [
        (pa.concat_arrays if isinstance(chunks[0], pa.Array) else np.concatenate)(
            chunks
        )
        for chunks in zip(*payloads)
    ]


def bucket_count(df: DataFrame) -> int:
    """Return the shuffle partition count, capped at the larger of ``FAN_OUT`` and the cluster's default parallelism."""
    return min(
        _shuffle_partitions(df),
        max(FAN_OUT, df.sparkSession.sparkContext.defaultParallelism),
    )


def fan_outs(df: DataFrame, bytes_per_bucket: int) -> list[int]:
    """Return the fan-out of each shuffle hop, targeting one final bucket per ``bytes_per_bucket`` of source files."""
    hops = [
        max(
            math.ceil((get_source_size_bytes(df) or 0) / bytes_per_bucket),
            bucket_count(df),
        )
    ]
    while hops[-1] > FAN_OUT:
        hops[-1:] = FAN_OUT, math.ceil(hops[-1] / FAN_OUT)
    return hops


def assign_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each hash to a bucket id, using the smallest dtype that fits."""
    return (hashes % np.uint64(num_buckets)).astype(np.min_scalar_type(num_buckets))


def partition_by_bucket(
    bucket: np.ndarray,
) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """Return the indices that stably sort items by bucket, and each non-empty bucket with its slice of them."""
    order = np.argsort(bucket, kind="stable")
    ranges = pairwise(run_offsets(bucket[order]).tolist())
    return order, [
        (int(bucket[order[start]]), slice(start, stop)) for start, stop in ranges
    ]


def payloads_to_batch(parcels: BucketPayloads) -> pa.RecordBatch:
    """Convert ``(bucket, payload)`` pairs to a record batch with ``PAYLOAD_SCHEMA``."""
    buckets = [bucket for bucket, _ in parcels]
    payloads = [payload for _, payload in parcels]
    return pa.record_batch(
        {
            "bucket": pa.array(buckets, pa.int32()),
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


def deliver(parcels: DataFrame, num_buckets: int) -> DataFrame:
    """Repartition payloads by bucket, sorting within partitions if there are more buckets than partitions."""
    num_partitions = min(num_buckets, _shuffle_partitions(parcels))
    shuffled_df = parcels.repartitionById(
        num_partitions, parcels["bucket"] % num_partitions
    )
    return (
        shuffled_df
        if num_buckets == num_partitions
        else shuffled_df.sortWithinPartitions("bucket")
    )


def relay(
    parcels: DataFrame,
    hops: Sequence[int],
    forward: Callable[[list, int], BucketPayloads],
) -> DataFrame:
    """Shuffle payloads already partitioned into ``hops[0]`` buckets, subdividing every bucket at each later hop.

    ``forward(chunk, hop)`` partitions a chunk of unpacked payloads into ``hops[hop]`` sub-buckets.
    """

    def split_buckets(
        hop: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for bucket, chunks in iter_buckets(batches):
            for chunk in chunks:
                yield payloads_to_batch(
                    [
                        (bucket * hops[hop] + sub_bucket, payload)
                        for sub_bucket, payload in forward(chunk, hop)
                    ]
                )

    shuffled_df = deliver(parcels, hops[0])
    for hop in range(1, len(hops)):
        shuffled_df = deliver(
            shuffled_df.mapInArrow(
                functools.partial(split_buckets, hop), PAYLOAD_SCHEMA
            ),
            math.prod(hops[: hop + 1]),
        )
    return shuffled_df


def iter_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[list]]]:
    """Yield each bucket in a partition with its payloads, unpacked and concatenated into size-bounded chunks."""

    def iter_chunks(bucket_batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for payloads in map(itemgetter("parcel"), bucket_batches):
            for start, stop in split_by_weight(
                pc.binary_length(payloads).to_numpy(), BLOCK_BYTES
            ):
                yield concat_payloads(
                    list(map(unpack, payloads[start:stop].to_pylist()))
                )

    return (
        (bucket, iter_chunks(bucket_batches))
        for bucket, bucket_batches in _rows_by_bucket(batches)
    )


def distributed_lookup(
    texts_df: DataFrame,
    build_requests: Callable[[pa.RecordBatch, int], tuple[bytes, BucketPayloads]],
    load_bucket: Callable[[Iterable[bytes]], Callable[[bytes], bytes]],
    merge_responses: Callable[[bytes, list[bytes]], pa.Table],
    schema: str,
    table: LookupTable | None = None,
) -> DataFrame:
    """Join each text's items to a lookup table of any size and map the results back to their original positions.

    1. ``build_requests(block, num_buckets)`` returns a block's layout (its item positions) and its lookup requests.
    2. ``load_bucket(payloads)`` loads one bucket of ``table`` and returns a request handler.
    3. ``merge_responses(layout, responses)`` receives the responses in bucket order and returns rows of ``schema``.

    The layout is split evenly across the request rows, so the texts are read once and never shuffled. The bucket count
    scales with the stored size of ``table``, and a task loads one bucket at a time, so each fits in memory.
    """
    table_df, partition_table = table or (None, None)
    table_bytes = (get_source_size_bytes(table_df) or 0) if table else 0
    num_buckets = max(
        bucket_count(texts_df), math.ceil(table_bytes / _TABLE_BYTES_PER_BUCKET)
    )

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_index, block in enumerate(iter_text_blocks(batches, 2 * BLOCK_BYTES)):
            layout, requests = build_requests(block, num_buckets)
            batch = payloads_to_batch(requests or [(0, None)])
            checksummed_layout = np.frombuffer(
                xxhash.xxh64_digest(layout) + layout, np.uint8
            )
            layout_chunks = [
                chunk.tobytes()
                for chunk in np.array_split(checksummed_layout, len(batch))
            ]
            block_ids = np.full(
                len(batch), TaskContext.get().partitionId() << 32 | block_index
            )
            yield batch.append_column("block", pa.array(block_ids)).append_column(
                "layout", pa.array(layout_chunks, pa.binary())
            )

    def emit_table_payloads(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            payloads_to_batch(partition_table(batch, num_buckets))
            for batch in _coalesce_batches(batches, _TABLE_BYTES_PER_BATCH)
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, bucket_batches in _rows_by_bucket(batches):
            yield from process_bucket(bucket_batches)

    def process_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        handler = None
        for is_request, tagged_batches in groupby(
            _tag_request_batches(batches), itemgetter(0)
        ):
            if not is_request:
                handler = load_bucket(
                    payload.as_py()
                    for _, batch in tagged_batches
                    for payload in batch["parcel"]
                )
                continue
            handler = handler or load_bucket([])
            for _, batch in tagged_batches:
                responses = [
                    request and handler(request)
                    for request in batch["parcel"].to_pylist()
                ]
                yield batch.set_column(1, "parcel", pa.array(responses, pa.binary()))

    def assemble_block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("bucket")
        checksummed_layout = b"".join(rows["layout"].to_pylist())
        if xxhash.xxh64_digest(checksummed_layout[8:]) != checksummed_layout[:8]:
            raise RuntimeError(
                "A repeated task was given other texts than before; store the input first"
            )
        return merge_responses(
            checksummed_layout[8:], rows["parcel"].drop_null().to_pylist()
        )

    # Sort so that a task retried after executor loss produces the same blocks.
    requests_df = texts_df.sortWithinPartitions(*texts_df.columns).mapInArrow(
        emit_requests, _LOOKUP_SCHEMA
    )
    if table is None:
        shuffled_df = deliver(requests_df, num_buckets)
    else:
        combined_df = requests_df.unionByName(
            table_df.mapInArrow(emit_table_payloads, PAYLOAD_SCHEMA),
            allowMissingColumns=True,
        )
        shuffled_df = deliver(combined_df, num_buckets).sortWithinPartitions(
            "bucket", "block"
        )
    return (
        shuffled_df.mapInArrow(process_partition, _LOOKUP_SCHEMA)
        .groupBy("block")
        .applyInArrow(assemble_block, schema)
    )


def id_columns(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split ids into values and a null mask for ``pack``. Restore them with ``pa.array(values, mask=null_mask)``."""
    return ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False)


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Combine batches until they reach ``size`` bytes, as small batches produce payloads that are mostly overhead."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= size:
            yield from pa.Table.from_batches(buffered).combine_chunks().to_batches()
            buffered, buffered_bytes = [], 0
    if buffered:
        yield from pa.Table.from_batches(buffered).combine_chunks().to_batches()


def _byte_planes(values: np.ndarray) -> list[np.ndarray]:
    """Split values into one plane per byte position, since bytes at the same position compress well together.

    Unsigned values are usually small, so they are varint-encoded: seven data bits per plane plus a continuation bit.
    """
    if values.dtype.kind != "u":
        return list(
            np.ascontiguousarray(
                np.ascontiguousarray(values)
                .view(np.uint8)
                .reshape(-1, values.itemsize)
                .T
            )
        )
    has_continuation = values > 127
    plane = values.astype(np.uint8) | has_continuation.view(np.uint8) * 128
    return [
        plane,
        *(
            _byte_planes(values.compress(has_continuation) >> 7)
            if has_continuation.any()
            else []
        ),
    ]


def _rows_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group a partition's consecutive rows by bucket."""
    batch_slices = (
        batch.slice(start, stop - start)
        for batch in batches
        for start, stop in pairwise(run_offsets(batch["bucket"].to_numpy()).tolist())
    )
    return groupby(batch_slices, lambda batch_slice: batch_slice["bucket"][0].as_py())


def _tag_request_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[bool, pa.RecordBatch]]:
    """Split batches into ``(is_request, batch)`` pairs. Lookup table rows have a null ``block`` and sort first."""
    for batch in batches:
        num_table_rows = batch["block"].null_count
        if num_table_rows:
            yield False, batch.slice(0, num_table_rows)
        if num_table_rows < len(batch):
            yield True, batch.slice(num_table_rows)
