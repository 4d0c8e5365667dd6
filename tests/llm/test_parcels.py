import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm import blocks, jobs, parcels, sentence_pieces
from tests.llm.support import (
    make_corpus,
    sort_rows,
    generate_prose,
    get_tokenizer_path,
    words,
)


@settings(deadline=None)
@given(
    st.lists(st.text()),
    st.lists(st.integers(-(2**63), 2**63 - 1)),
    st.lists(st.booleans()),
)
def test_pack_unpack_round_trip(texts, numbers, flags):
    columns = [
        pa.array(["cut off", *texts])[1:],
        np.array(numbers, np.int64),
        np.array(flags, bool),
    ]
    assert [column.tolist() for column in parcels.unpack(parcels.pack(*columns))] == [
        texts,
        numbers,
        flags,
    ]


@settings(deadline=None)
@given(st.lists(st.text(" \t\n\x0b\x0c\r\x1c\x85 aé", max_size=9)), st.integers(1, 30))
def test_text_blocks_preserve_all_words(texts, block_size):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    list_arrays = [
        blocks.to_list_array(*blocks.split_words(block["text"]))
        for block in blocks.iter_text_blocks([batch], block_size)
    ]
    assert [
        doc_words for array in list_arrays for doc_words in array.to_pylist()
    ] == list(map(words, texts))


def test_encode_recovers_from_lost_shuffle_output(spread_spark):
    docs = make_corpus(spread_spark, [(n, generate_prose(n, 50)) for n in range(60)])
    encoded = sentence_pieces.encode(
        docs, get_tokenizer_path(jobs.SENTENCEPIECE_MODEL_FILE)
    )
    expected = sort_rows(encoded.collect())
    spread_spark.sparkContext._jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        spread_spark.conf.get("spark.executor.id")
    )
    assert sort_rows(encoded.collect()) == expected


def test_coalesces_small_batches_up_to_size_limit():
    coalesced = list(
        parcels._coalesce_batches((pa.record_batch({"n": [n]}) for n in range(7)), 24)
    )
    assert [batch["n"].to_pylist() for batch in coalesced] == [
        [0, 1, 2],
        [3, 4, 5],
        [6],
    ]
