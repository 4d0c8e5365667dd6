"""Text quality classification based on zstandard dictionary compression.

Separate dictionaries are trained on good and bad texts. The difference between the two compressed sizes is divided by
the square root of their sum, since its noise grows at that rate, and calibrated with logistic regression. Highly
repetitive text compresses well without either dictionary, so the worse compression ratio is also used as a feature.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.blocks import iter_text_blocks
from tallyloom.llm.documents import select_id_and_text, text_or_empty
from tallyloom.session import map_concurrently, materialize

COMPRESSION_LEVEL = 3
PASSAGE_CHARS = 2048

# Compression ratios are noisy for short texts, so smooth them with this many pseudo-bytes at a ratio of 0.5.
_SMOOTHING_BYTES = 100
_RIDGE_PENALTY = 0.1
_NEWTON_TOLERANCE = 1e-9


@dataclass(frozen=True)
class CompressionClassifier:
    """Per-label dictionaries and regression weights for the intercept, size difference and compression ratio."""

    good_dictionaries: tuple[bytes, ...]
    bad_dictionaries: tuple[bytes, ...]
    weights: tuple[float, float, float] = (0.0, 0.0, 0.0)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 8000,
    max_passages: int = 4000,
    dictionary_bytes: int = 2**15,
) -> CompressionClassifier:
    """Train a classifier on the documents whose ``label`` column in ``labels`` is 1 (good) or 0 (bad).

    Up to ``max_examples`` documents per class are sampled by id hash and split into two folds. Each fold trains one
    dictionary per class on up to ``max_passages`` passages of ``PASSAGE_CHARS`` characters. For calibration, full
    documents are compressed with the other fold's dictionaries and reweighted to the original class distribution.
    Scoring averages the compressed sizes across both folds.

    Null and conflicting labels are ignored. With no labels every score is 0.5; with a single class, scores are close
    to that class's label.
    """
    label_col = F.col(label).cast("int")
    valid_labels = (
        labels.filter(label_col.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label_col).alias("label"))
        .filter("label in (0, 1)")
    )
    doc_labels = materialize(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi"), "labels"
    )
    class_counts = dict(doc_labels.groupBy("label").count().collect())
    sampled_ids = [
        _sample_doc_ids(doc_labels.filter(F.col("label") == class_id), max_examples)
        for class_id in (0, 1)
    ]
    texts = _filter_by_doc_ids(
        select_id_and_text(docs), sampled_ids[0] + sampled_ids[1]
    )
    examples = materialize(
        texts.groupBy("doc_id").agg(F.min("text").alias("text")), "examples"
    )

    def fit_fold(fold: int) -> tuple[bytes, bytes, pa.Table]:
        bad_dict, good_dict = (
            _train_dictionary(
                _filter_by_doc_ids(examples, ids[fold::2]),
                max_passages,
                dictionary_bytes,
            )
            for ids in sampled_ids
        )
        held_out = _filter_by_doc_ids(
            examples, [doc_id for ids in sampled_ids for doc_id in ids[1 - fold :: 2]]
        )
        return (
            good_dict,
            bad_dict,
            score(held_out, CompressionClassifier((good_dict,), (bad_dict,))).toArrow(),
        )

    good_dicts, bad_dicts, fold_scores = zip(
        *map_concurrently(docs.sparkSession, fit_fold, (0, 1))
    )
    held_out_scores = pa.concat_tables(fold_scores).sort_by("doc_id")
    is_good = np.isin(held_out_scores["doc_id"].to_numpy(), sampled_ids[1])
    class_weights = np.array(
        [
            class_counts.get(class_id, 0) / max(len(sampled_ids[class_id]), 1)
            for class_id in (0, 1)
        ]
    )
    features = _build_features(
        held_out_scores["size_difference"].to_numpy(),
        held_out_scores["compression_ratio"].to_numpy(),
    )
    return CompressionClassifier(
        good_dicts,
        bad_dicts,
        _fit_logistic_regression(features, is_good, class_weights[is_good.astype(int)]),
    )


def score(docs: DataFrame, classifier: CompressionClassifier) -> DataFrame:
    """Return ``doc_id``, ``score`` (probability of the good label), ``size_difference`` and ``compression_ratio``.

    Null or empty text is scored normally, with a size difference of 0 and a ratio of 0.5. Every row is scored on its
    full text, including duplicates and rows with a null id. Other columns are ignored. Empty input gives empty output.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            yield pa.record_batch(
                {"doc_id": block["doc_id"], **_score_texts(classifier, block["text"])}
            )

    schema = (
        "doc_id bigint, score double, size_difference double, compression_ratio double"
    )
    return select_id_and_text(docs).mapInArrow(score_batches, schema)


def filter_by_quality(
    docs: DataFrame, classifier: CompressionClassifier, threshold: float
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``, preserving all columns. Requires no shuffle."""

    @F.arrow_udf("double")
    def score_quality(texts: pa.Array) -> pa.Array:
        return pa.array(_score_texts(classifier, texts)["score"])

    return docs.filter(score_quality(text_or_empty()) >= threshold)


def _score_texts(
    classifier: CompressionClassifier, texts: pa.Array
) -> dict[str, np.ndarray]:
    encoded_texts = texts.cast(pa.binary()).to_pylist()
    good_sizes, bad_sizes = (
        np.mean(
            [
                [len(compressor.compress(text)) for text in encoded_texts]
                for compressor in map(_build_compressor, dictionaries)
            ],
            0,
        )
        for dictionaries in (classifier.good_dictionaries, classifier.bad_dictionaries)
    )
    difference = (bad_sizes - good_sizes) / np.sqrt(bad_sizes + good_sizes)
    ratio = (np.maximum(good_sizes, bad_sizes) + _SMOOTHING_BYTES / 2) / np.add(
        list(map(len, encoded_texts)), _SMOOTHING_BYTES
    )
    probability = _logistic(_build_features(difference, ratio) @ classifier.weights)
    return {
        "score": probability,
        "size_difference": difference,
        "compression_ratio": ratio,
    }


def _sample_doc_ids(labelled: DataFrame, limit: int) -> list[int]:
    return (
        labelled.orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
        .toArrow()["doc_id"]
        .to_pylist()
    )


def _filter_by_doc_ids(texts: DataFrame, doc_ids: list[int]) -> DataFrame:
    ids_df = texts.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(doc_ids, pa.int64())})
    )
    return texts.join(F.broadcast(ids_df), "doc_id", "left_semi")


def _train_dictionary(examples: DataFrame, max_passages: int, size: int) -> bytes:
    passage = F.explode(
        F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PASSAGE_CHARS}}}+"), 0)
    )
    passages = (
        examples.select(passage.alias("passage"))
        .orderBy(F.xxhash64("passage"), "passage")
        .limit(max_passages)
    )
    samples = passages.toArrow()["passage"].cast(pa.binary()).to_pylist()
    if len(samples) < 16 or sum(map(len, samples)) <= size:
        # Too little data to train on, so use the concatenated passages as a raw-content dictionary.
        return b"".join(samples)[-size:]
    return zstandard.train_dictionary(
        size, samples, k=200, d=6, level=COMPRESSION_LEVEL
    ).as_bytes()


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        level=COMPRESSION_LEVEL,
        dict_data=zstd_dict,
        write_content_size=False,
        write_dict_id=False,
    )


def _build_features(difference: np.ndarray, ratio: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(ratio)), np.arcsinh(difference), np.log(2 * ratio)]
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_logistic_regression(
    features: np.ndarray, is_good: np.ndarray, sample_weight: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression with Newton's method. The ridge penalty makes the optimum unique and finite."""
    if is_good.all() or not is_good.any():
        return float(np.log((is_good.sum() + 1) / ((~is_good).sum() + 1))), 0.0, 0.0
    scale = np.sqrt((features**2).mean(axis=0)).clip(min=1e-6)
    scaled, sample_weight = features / scale, sample_weight / sample_weight.mean()

    def loss(coefficients: np.ndarray) -> float:
        log_odds = scaled @ coefficients
        return (
            sample_weight @ (np.logaddexp(0, log_odds) - is_good * log_odds)
            + _RIDGE_PENALTY / 2 * coefficients @ coefficients
        )

    coef = np.zeros(len(scale))
    step = np.ones(len(scale))
    while np.abs(step).max() > _NEWTON_TOLERANCE:
        probability = _logistic(scaled @ coef)
        gradient = (
            scaled.T @ (sample_weight * (probability - is_good)) + _RIDGE_PENALTY * coef
        )
        hessian = (
            scaled.T * sample_weight * probability * (1 - probability)
        ) @ scaled + _RIDGE_PENALTY * np.eye(len(scale))
        step = np.linalg.solve(hessian, gradient)
        while (
            loss(coef - step) >= loss(coef) and np.abs(step).max() > _NEWTON_TOLERANCE
        ):
            step /= 2
        coef = coef - step
    return tuple((coef / scale).tolist())
