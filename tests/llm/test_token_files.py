import zlib
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyloom.llm import jobs, patched_frames, token_files, word_cache
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_edge_case_rows,
    generate_prose,
    read_table_rows,
    get_tokenizer_path,
)

FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    " ",
    " ",
    "\x85",
    "\x1c",
    "a",
    "é",
    "'",
    "s",
    "7",
    "!",
    "<",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def definition():
    return Path(get_tokenizer_path(jobs.BYTE_TOKENIZER_FILE)).read_text(
        encoding="utf-8"
    )


@pytest.fixture(scope="module")
def tokenizer(definition):
    return Tokenizer.from_str(definition)


@pytest.fixture(scope="module")
def encoder(definition):
    return word_cache.CachingEncoder(definition)


def encode_with_library(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_with_cache(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 9) | st.integers(0, 2**32 - 1), max_size=40),
    st.integers(1, 20),
    st.data(),
)
def test_encode_decode_round_trips_any_range(values, repeats, data):
    numbers = np.repeat(np.array(values, np.uint32), repeats)
    encoded, offsets = patched_frames.encode(
        numbers, data.draw(st.sampled_from([0, 50, 90, 100]))
    )
    start, stop = sorted(data.draw(st.integers(0, len(numbers))) for _ in range(2))
    assert (
        patched_frames.decode(encoded, offsets, 0, len(numbers)).tolist()
        == numbers.tolist()
    )
    assert (
        patched_frames.decode(encoded, offsets, start, stop).tolist()
        == numbers[start:stop].tolist()
    )


def test_outlier_is_patched_without_increasing_block_bit_width():
    numbers = np.tile([1000, 1001], 64)
    numbers[5] = 1001 + 2 * 0x1234
    encoded, offsets = patched_frames.encode(numbers)
    assert encoded == (1000).to_bytes(4, "little") + bytes(
        [1, 1, 3]
    ) + b"\xaa" * 16 + bytes([5, 0x34, 0x12])
    assert offsets.tolist() == [0, 26]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=5)
)
def test_splitting_at_word_boundaries_preserves_token_ids(tokenizer, encoder, texts):
    assert encode_with_cache(encoder, texts) == [
        encode_with_library(tokenizer, text) for text in texts
    ]


def test_cache_eviction_preserves_token_ids(monkeypatch, tokenizer, encoder):
    monkeypatch.setattr(word_cache, "CACHED_BYTES", 2000)
    for text in (generate_prose(seed, 300) for seed in range(5)):
        assert encode_with_cache(encoder, [text]) == [
            encode_with_library(tokenizer, text)
        ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    definition = Path(get_tokenizer_path("word_bpe_49k.json")).read_text(
        encoding="utf-8"
    )
    tokenizer = Tokenizer.from_str(definition)
    encoder = word_cache.CachingEncoder(definition)
    assert encode_with_cache(encoder, EDGE_CASE_TEXTS[1:]) == [
        encode_with_library(tokenizer, text) for text in EDGE_CASE_TEXTS[1:]
    ]


def test_edge_case_rows_are_written_in_order_and_support_random_access(
    spread_spark, tokenizer, output_dir
):
    rows = [
        *make_edge_case_rows(),
        (5, "a second text under one id"),
        (30, generate_prose(6, 70_000)),
        (31, "last"),
    ]
    token_files.write_tokens(
        make_corpus(spread_spark, rows),
        output_dir,
        get_tokenizer_path(jobs.BYTE_TOKENIZER_FILE),
        2,
    )
    expected, token_stream = [], []
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is None, row[0], row[1] or "")
    ):
        expected.append(
            (len(token_stream), doc_id, [*encode_with_library(tokenizer, text), 2])
        )
        token_stream += expected[-1][2]
    actual = token_files.read_documents(spread_spark, output_dir).collect()
    assert (
        sorted(
            (row.start, row.doc_id, np.frombuffer(row.ids, "<u4").tolist())
            for row in actual
        )
        == expected
    )
    for start, stop in [
        (0, 1),
        (131, 100_000),
        (len(token_stream) - 9, len(token_stream) + 9),
        (7, 7),
        (10**9, 10**10),
    ]:
        chunks = sorted(
            token_files.read_range(spread_spark, output_dir, start, stop).collect()
        )
        assert (
            np.frombuffer(b"".join(chunk.ids for chunk in chunks), "<u4").tolist()
            == token_stream[start:stop]
        )


def test_empty_input(spark, output_dir):
    token_files.write_tokens(
        make_corpus(spark, []),
        output_dir,
        get_tokenizer_path(jobs.BYTE_TOKENIZER_FILE),
        2,
    )
    assert token_files.read_documents(spark, output_dir).isEmpty()


def test_sample_export_matches_library_tokenizer(spark, tokenizer, sample_dir):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    ):
        ids = np.array([*encode_with_library(tokenizer, text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(map(tuple, jobs.token_file_export(spark, sample_dir).collect()))
        == expected
    )
