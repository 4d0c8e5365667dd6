import hashlib
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallyloom.llm import jobs, sentence_pieces
from tests.llm.support import (
    make_corpus,
    sort_rows,
    make_edge_case_rows,
    read_table_rows,
    get_tokenizer_path,
)
from tests.support import create_df


@pytest.fixture(scope="module")
def model():
    return get_tokenizer_path(jobs.SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def processor(model):
    return SentencePieceProcessor(model_file=model)


@settings(deadline=None, max_examples=400)
@given(st.lists(st.text("  ▁ab\n\téā.", max_size=24), max_size=4))
def test_chunked_encoding_matches_full_text_encoding(processor, texts):
    chunks, offsets = sentence_pieces.split_chunks(pa.array(texts, pa.string()))
    ids = [processor.encode(chunk) for chunk in chunks.to_pylist()]
    assert [sum(ids[start:stop], []) for start, stop in pairwise(offsets)] == list(
        map(processor.encode, texts)
    )


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows(), [(1, None), (2, "")], []],
    ids=["odd", "no words", "no rows"],
)
def test_encoding_and_decoding_match_sentencepiece(
    spread_spark, processor, model, rows
):
    encoded = sentence_pieces.encode(make_corpus(spread_spark, rows), model)
    actual = encoded.withColumn(
        "text", sentence_pieces.decode("token_ids", model)
    ).collect()
    expected = [(doc_id, processor.encode(text or "")) for doc_id, text in rows]
    assert sort_rows(actual) == sort_rows(
        (doc_id, ids, processor.decode(ids)) for doc_id, ids in expected
    )


def test_chunk_table_overflow_does_not_change_token_ids(
    spread_spark, processor, model, monkeypatch
):
    monkeypatch.setattr(sentence_pieces, "CHUNKS_PER_BUCKET", 3)
    encoded = sentence_pieces.encode(
        make_corpus(spread_spark, make_edge_case_rows()), model
    ).collect()
    assert sort_rows(encoded) == sort_rows(
        (doc_id, processor.encode(text or "")) for doc_id, text in make_edge_case_rows()
    )


def test_null_ids_decode_to_empty_string(spark, model):
    assert (
        create_df(spark, "ids array<int>", [(None,)])
        .select(sentence_pieces.decode("ids", model))
        .first()[0]
        == ""
    )


def test_sample_digests_match_sentencepiece(spark, processor, sample_dir):
    def compute_digests(text):
        ids = processor.encode(text or "")
        serialized_ids = ",".join(map(str, ids))
        decoded = processor.decode(ids)
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest()
            for value in (serialized_ids, decoded)
        )

    expected = [
        (doc_id, *compute_digests(text))
        for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert sort_rows(
        jobs.sentence_piece_round_trip(spark, sample_dir).collect()
    ) == sort_rows(expected)
