"""Corpus jobs. Each takes a session and a directory with ``documents`` and, where needed, ``labels`` or ``benchmark``.

Tokenizer files are loaded from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm import (
    compression_classifier,
    decontamination,
    quality_rules,
    repeated_passages,
    revisits,
    sentence_pieces,
    simhash,
    suffix_tree,
    surrogates,
    token_files,
    warc_files,
)
from tallyloom.llm.documents import in_fold
from tallyloom.sources.store import Outputs
from tallyloom.sources.tables import read_any_table

# Folds held out from training, as (fold index, number of folds).
LABEL_HOLDOUT_FOLD = (0, 5)
TEXT_HOLDOUT_FOLD = (2, 7)
QUALITY_THRESHOLD = 0.3
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
SURROGATE_KEY_SETTING = "spark.tallyloom.surrogates.secret"
# Makes trial runs reproducible. This key is public, so its surrogates are vulnerable to dictionary attacks.
TRIAL_SURROGATE_KEY = "tallyloom-trial-key"


def quality_scores(
    spark: SparkSession, input_dir: str, *, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Score document quality with the compression classifier, holding out a fifth of the labels for evaluation."""
    return classify_quality(
        _read_documents(spark, input_dir),
        read_any_table(spark, input_dir, "labels"),
        threshold,
    )


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each document's log probability under a suffix tree model trained on six sevenths of the corpus."""
    docs = _read_documents(spark, input_dir)
    is_held_out = in_fold(*TEXT_HOLDOUT_FOLD)
    scored = suffix_tree.score(docs, suffix_tree.fit(docs.filter(~is_held_out)))
    return scored.select("doc_id", is_held_out.alias("held_out"), *scored.columns[1:])


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark passage, and list the matching items."""
    benchmark = read_any_table(spark, input_dir, "benchmark")
    return decontamination.flag_contaminated(
        _read_documents(spark, input_dir), benchmark
    )


def near_duplicate_groups(
    spark: SparkSession, input_dir: str, *, shingle: int = 3, distance: int = 2
) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    grouped = simhash.find_near_duplicates(
        _read_documents(spark, input_dir), shingle, distance
    )
    return grouped.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_file_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    tokenizer_dir: str = "",
    end_id: int = 2,
) -> DataFrame:
    """Write the corpus as token files in ``tokens``, and read back each document's offset, length and checksum."""
    docs = _read_documents(spark, input_dir)
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER_FILE, tokenizer_dir)
    export = Outputs(spark, output_dir).folder("tokens")
    published_dir = export.publish(
        lambda folder: token_files.write_tokens(docs, folder, tokenizer_path, end_id)
    )
    exported_docs = token_files.read_documents(spark, published_dir)
    return exported_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def rule_verdicts(
    spark: SparkSession, input_dir: str, *, threshold: float = 0.5
) -> DataFrame:
    """Apply the quality rules and return each document's text metrics and whether it passes the filter."""
    evaluated = quality_rules.apply_quality_rules(
        _read_documents(spark, input_dir), threshold=threshold
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "quality_probability"
    )


def pseudonymised_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replace the PII in every document with surrogates, and count the replacements."""
    return surrogates.pseudonymise_with_report(
        _read_documents(spark, input_dir), get_surrogate_key(spark)
    )


def sentence_piece_round_trip(
    spark: SparkSession, input_dir: str, *, tokenizer_dir: str = ""
) -> DataFrame:
    """Encode and decode each document with SentencePiece, returning digests of the token ids and the decoded text."""
    model_path = get_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    return sentence_pieces.encode(
        _read_documents(spark, input_dir), model_path, decode_again=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passage_removal(
    spark: SparkSession, input_dir: str, *, window: int = 20
) -> DataFrame:
    """Remove previously seen passages, returning each document's removed word count and remaining text digest."""
    deduplicated = repeated_passages.remove_repeats(
        _read_documents(spark, input_dir), window
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def archive_revisits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve each "not modified" revisit record in a directory of WARC files to the page it refers to."""
    return revisits.resolve_revisits(warc_files.read_warc(spark, input_dir))


def classify_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, whether its label was ``held_out``, its ``score`` and the ``predicted`` label."""
    scored = compression_classifier.score(docs, fit_quality_classifier(docs, labels))
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        in_fold(*LABEL_HOLDOUT_FOLD).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def fit_quality_classifier(
    docs: DataFrame, labels: DataFrame
) -> compression_classifier.CompressionClassifier:
    """Train the quality classifier on the labels outside the holdout fold."""
    return compression_classifier.fit(
        docs, labels.filter(~in_fold(*LABEL_HOLDOUT_FOLD))
    )


def get_tokenizer_path(name: str, tokenizer_dir: str = "") -> str:
    """Return the path of a tokenizer file on the driver."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"Pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(folder, name)


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's surrogate secret. Spark redacts the setting in its logs because of its name."""
    return spark.conf.get(SURROGATE_KEY_SETTING, TRIAL_SURROGATE_KEY)


def _read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_any_table(spark, input_dir, "documents")
