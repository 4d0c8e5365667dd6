import numpy as np
import pyarrow as pa

from tallyloom.llm import word_codes
from tests.llm.support import split_lowercase_words, make_edge_case_rows

# Synthetic words that differ only in their length, their last byte or a trailing null byte.
SIMILAR_WORDS_TEXT = " ".join(
    "a" * length + suffix
    for length in range(35)
    for suffix in ["", "b", "\0", "\x0f", "é"]
)
TEXTS = [
    *(text or "" for _, text in make_edge_case_rows()),
    SIMILAR_WORDS_TEXT,
    SIMILAR_WORDS_TEXT,
    "x".join(map(chr, range(256))),
]


def assert_matches_regex_split(tokens, texts):
    assert tokens.words.take(tokens.codes).to_pylist() == [
        token
        for text in texts
        for token in [*split_lowercase_words(text), word_codes.END_TOKEN]
    ]
    assert len(tokens.words.unique()) == len(tokens.words)


def test_distinct_words_get_unique_codes_and_position_independent_hashes():
    for start, stop in [(0, len(TEXTS)), (5, 12), (0, 1)]:
        tokens = word_codes.tokenize(pa.array(TEXTS)[start:stop])
        assert_matches_regex_split(tokens, TEXTS[start:stop])
        assert tokens.hashes.tolist() == word_codes.word_hashes(tokens.words).tolist()
        assert len(set(tokens.hashes.tolist())) == len(tokens.words)


def test_key_collisions_do_not_merge_distinct_words(monkeypatch):
    monkeypatch.setattr(word_codes, "scramble", np.zeros_like)
    assert_matches_regex_split(word_codes.tokenize(pa.array(TEXTS)), TEXTS)


def test_hash_collisions_do_not_merge_distinct_long_words(monkeypatch):
    monkeypatch.setattr(
        word_codes, "xxh64", lambda words: np.zeros(len(words), np.uint64)
    )
    assert_matches_regex_split(word_codes.tokenize(pa.array(TEXTS)), TEXTS)


def test_empty_input_returns_no_hashes():
    assert len(word_codes.word_hashes(pa.array([], pa.string()))) == 0
