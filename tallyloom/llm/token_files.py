"""Compact, random-access storage for token IDs.

All documents form a single token stream, sorted by ascending ``doc_id``. Each dataset directory has two Parquet tables:

- ``segments``: one file per shard of the stream. Each row stores a group of complete documents: their IDs and lengths,
  their tokens encoded with ``patched_frames``, and an index of block offsets.
- ``shards``: the stream offset of each shard. It is written last, and the dataset is only readable once it exists.

Parquet is only a container. It lets Spark commit each file exactly once on any file system, even if tasks are retried.
"""

import functools
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.llm.blocks import (
    BLOCK_BYTES,
    split_by_weight,
    lengths_to_offsets,
    iter_text_blocks,
)
from tallyloom.llm.documents import select_id_and_text
from tallyloom.llm.patched_frames import decode, encode
from tallyloom.llm.word_cache import CachingEncoder
from tallyloom.sources import filesystem

SEGMENT_TOKENS = 2**17

_SEGMENT_SCHEMA = (
    "shard bigint, first_token bigint, end_token bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "block_starts array<int>, blocks binary"
)
_SHARD_SCHEMA = "shard bigint, shard_start bigint, n_tokens bigint"
_PARQUET_WRITE_OPTIONS = {
    "parquet.block.size": str(16 * 2**20),
    "parquet.enable.dictionary": "false",
}


def write_tokens(
    docs_df: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    percentile: float = 90,
) -> None:
    """Tokenize each text without special tokens, append ``end_id``, and write the stream to a new directory, ``path``.

    Null or empty texts produce only ``end_id``. Rows with duplicate IDs are all written, sorted by text, and null IDs
    sort last. Other columns are ignored. Empty input produces a readable, empty dataset.

    ``percentile`` is the percentage of values in each block that must fit within the block's bit width.
    """
    if not 0 <= end_id < 2**32 or not 0 <= percentile <= 100:
        raise ValueError(
            "end_id must be an unsigned 32-bit number, and percentile between 0 and 100"
        )
    spark = docs_df.sparkSession
    sort_order = F.asc_nulls_last("doc_id")
    tokenizer = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )
    sorted_df = (
        select_id_and_text(docs_df)
        .repartitionByRange(sort_order)
        .sortWithinPartitions(sort_order, "text")
    )
    pack_partition = functools.partial(_pack_segments, tokenizer, end_id, percentile)
    segments_df = sorted_df.withColumn("text", F.make_valid_utf8("text")).mapInArrow(
        pack_partition, _SEGMENT_SCHEMA
    )
    segments_df.write.options(**_PARQUET_WRITE_OPTIONS).parquet(
        filesystem.join(path, "segments"), compression="none"
    )
    tokenizer.unpersist()

    sizes_df = (
        _read_segments(spark, path)
        .groupBy("shard")
        .agg(F.max("end_token").alias("n_tokens"))
    )
    shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    sizes_df.select(
        "shard", shard_start.alias("shard_start"), "n_tokens"
    ).write.parquet(filesystem.join(path, "shards"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, stream offset (``start``), ``n_tokens`` and ``ids`` (little-endian uint32)."""
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return _with_stream_offsets(_read_segments(spark, path), path).mapInArrow(
        _unpack_documents, schema
    )


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the token range ``[start, stop)`` as chunks, each with its own ``start`` offset and ``ids``.

    Files and row groups outside the range are skipped, and only blocks that overlap it are decoded.
    """

    def slice_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _iter_segments(batches):
            offset = segment["start"].as_py()
            ids = _decode_segment(
                segment,
                max(start - offset, 0),
                min(stop, segment["stop"].as_py()) - offset,
            )
            yield pa.record_batch(
                {"start": [max(start, offset)], "ids": [ids.tobytes()]}
            )

    shard_start = F.col("shard_start")
    shard_end = F.col("shard_start") + F.col("n_tokens")
    min_shard, max_shard = (
        _read_shards(spark, path)
        .filter((shard_start < stop) & (shard_end > start))
        .agg(F.min("shard"), F.max("shard"))
        .first()
    )
    segments_df = _with_stream_offsets(
        _read_segments(spark, path).filter(
            F.col("shard").between(min_shard, max_shard)
        ),
        path,
    )
    overlapping_df = segments_df.filter(
        F.greatest("start", F.lit(start)) < F.least("stop", F.lit(stop))
    )
    return overlapping_df.mapInArrow(slice_segments, "start bigint, ids binary")


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SEGMENT_SCHEMA).parquet(filesystem.join(path, "segments"))


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(filesystem.join(path, "shards"))


def _with_stream_offsets(segments_df: DataFrame, path: str) -> DataFrame:
    """Add each segment's ``start`` and ``stop`` stream offsets. There is at most one shard per shuffle partition."""
    joined_df = segments_df.join(
        F.broadcast(_read_shards(segments_df.sparkSession, path)), "shard"
    )
    offset = F.col("shard_start")
    return joined_df.withColumns(
        {"start": offset + F.col("first_token"), "stop": offset + F.col("end_token")}
    )


def _pack_segments(
    tokenizer: Broadcast,
    end_id: int,
    percentile: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
    if "encoder" not in tokenizer.value:
        tokenizer.value["encoder"] = CachingEncoder(tokenizer.value["definition"])
    tokens_written = 0
    for block in iter_text_blocks(batches, 2 * BLOCK_BYTES):
        ids, offsets = tokenizer.value["encoder"].encode(block["text"])
        lengths = np.diff(offsets) + 1
        for start, stop in split_by_weight(lengths, SEGMENT_TOKENS):
            doc_ends = offsets[start + 1 : stop + 1] - offsets[start]
            tokens = np.insert(ids[offsets[start] : offsets[stop]], doc_ends, end_id)
            encoded_blocks, block_starts = encode(tokens, percentile)
            yield pa.record_batch(
                {
                    "shard": [TaskContext.get().partitionId()],
                    "first_token": [tokens_written],
                    "end_token": [tokens_written + len(tokens)],
                    "doc_ids": pa.array(
                        [block["doc_id"][start:stop].to_pylist()], pa.list_(pa.int64())
                    ),
                    "lengths": [lengths[start:stop]],
                    "block_starts": [block_starts.astype(np.int32)],
                    "blocks": [encoded_blocks],
                }
            )
            tokens_written += len(tokens)


def _iter_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    for batch in batches:
        yield from batch.to_struct_array()


def _decode_segment(segment: pa.StructScalar, start: int, stop: int) -> np.ndarray:
    return decode(
        segment["blocks"].as_buffer(),
        segment["block_starts"].values.to_numpy(),
        start,
        stop,
    )


def _unpack_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for segment in _iter_segments(batches):
        lengths = segment["lengths"].values
        offsets = lengths_to_offsets(lengths.to_numpy())
        buffers = [
            None,
            pa.py_buffer((4 * offsets).astype(np.int32)),
            pa.py_buffer(_decode_segment(segment, 0, offsets[-1])),
        ]
        yield pa.record_batch(
            {
                "doc_id": segment["doc_ids"].values,
                "start": segment["start"].as_py() + offsets[:-1],
                "n_tokens": lengths,
                "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
            }
        )
