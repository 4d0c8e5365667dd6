"""Read plain or gzipped WARC files (ISO 28500) into a DataFrame of records."""

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.blocks import BLOCK_BYTES

_GZIP_MAGIC = b"\x1f\x8b"
_VALIDATOR_HEADERS = ("ETag", "Last-Modified")
_RECORD_FIELDS = ("warc_head", "http_head", "payload")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC records at ``path`` into the schema expected by ``revisits.resolve_revisits``.

    Each task holds one file (up to 2 GB) in memory and parses it record by record. Records without an HTTP response
    use their entire content block as the payload. Missing or unparseable headers are null; corrupt files fail the job.

    Some crawlers omit the HTTP headers from revisit records and store the validators in ``WARC-Etag`` and
    ``WARC-Last-Modified``. Each is used as a fallback when the corresponding HTTP header is missing.
    """
    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    records_df = files_df.mapInArrow(
        _parse_files, "warc_head string, http_head string, payload binary"
    )

    def extract_warc_field(name: str) -> Column:
        return F.nullif(
            F.regexp_extract("warc_head", rf"(?im)^{name}:[ \t]*<?(.*?)>?[ \t]*$", 1),
            F.lit(""),
        )

    def parse_header(line: Column) -> Column:
        name, value = (F.btrim(F.split(line, ":", 2)[i], F.lit(" \t")) for i in (0, 1))
        return F.struct(name.alias("name"), value.alias("value"))

    def build_fallback_header(name: str) -> Column:
        is_missing = ~F.col("http_head").rlike(f"(?im)^{name}[ \t]*:")
        return F.when(
            is_missing, F.concat(F.lit(f"{name}:"), extract_warc_field(f"WARC-{name}"))
        )

    http_lines = F.split(F.regexp_replace("http_head", r"\r?\n[ \t]+", " "), r"\r?\n")
    lines = F.concat(
        http_lines, F.array(*map(build_fallback_header, _VALIDATOR_HEADERS))
    )
    return records_df.select(
        extract_warc_field("WARC-Record-ID").alias("record_id"),
        extract_warc_field("WARC-Type").alias("warc_type"),
        extract_warc_field("WARC-Target-URI").alias("target_uri"),
        extract_warc_field("WARC-Date").try_cast("timestamp").alias("warc_date"),
        extract_warc_field("WARC-Profile").alias("profile"),
        F.regexp_extract("http_head", r"^HTTP/\S+ (\d{3})", 1)
        .try_cast("int")
        .alias("http_status"),
        F.transform(
            F.filter(lines, lambda line, i: (i > 0) & line.contains(":")), parse_header
        ).alias("http_headers"),
        "payload",
    )


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            for record in _iter_records(
                gzip.open(stream) if stream.peek(2)[:2] == _GZIP_MAGIC else stream,
                path.as_py(),
            ):
                records.append(dict(zip(_RECORD_FIELDS, record)))
                buffered_bytes += sum(map(len, record))
                if buffered_bytes > BLOCK_BYTES:
                    yield pa.RecordBatch.from_pylist(records)
                    records, buffered_bytes = [], 0
    if records:
        yield pa.RecordBatch.from_pylist(records)


def _iter_records(stream: BinaryIO, path: str) -> Iterator[tuple[str, str, bytes]]:
    """Yield each record's WARC headers, HTTP headers and payload. Records are delimited only by ``Content-Length``."""
    warc_head = b""
    for line in stream:
        if line.strip():
            warc_head += line
        elif warc_head:
            length_match = re.match(
                rb"(?is)WARC/.*?\nContent-Length:\s*(\d+)", warc_head
            )
            if not length_match or len(
                block := stream.read(int(length_match[1]))
            ) < int(length_match[1]):
                break
            http_match = re.match(rb"(?s)HTTP/.*?(?:\r?\n\r?\n|\Z)", block)
            http_head = http_match[0] if http_match else b""
            yield warc_head.decode(errors="replace"), http_head.decode(
                "latin-1"
            ), block[len(http_head) :]
            warc_head = b""
    if warc_head:
        raise ValueError(f"{path} has a damaged record that begins {warc_head[:80]!r}")
