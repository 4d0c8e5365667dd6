"""Operators wrapped as pipeline stages, each taking a session, the current documents and the input directory.

Stages that filter or rewrite documents preserve every input column, regardless of name and including nulls. Null text
is treated as empty, and long texts are not truncated. Rows that share a ``doc_id``, including a null one, are dropped
together if any of them is a near duplicate or contaminated. Empty input produces empty output.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm import (
    compression_classifier,
    decontamination,
    sentence_pieces,
    simhash,
    surrogates,
)
from tallyloom.llm.jobs import (
    SENTENCEPIECE_MODEL_FILE,
    QUALITY_THRESHOLD,
    fit_quality_classifier,
    get_surrogate_key,
    get_tokenizer_path,
)
from tallyloom.session import scratch_scope
from tallyloom.sources.store import Outputs
from tallyloom.sources.tables import read_any_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_low_quality(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Drop documents rejected by the compression classifier trained on ``labels``."""
    classifier = fit_quality_classifier(
        docs, read_any_table(spark, input_dir, "labels")
    )
    return compression_classifier.filter_by_quality(docs, classifier, QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Keep the lowest id in each SimHash component, using three-word shingles and a Hamming distance of at most 2."""
    return simhash.drop_near_duplicates(docs, shingle=3, distance=2)


def drop_contaminated(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from ``benchmark``."""
    return decontamination.drop_contaminated(
        docs, read_any_table(spark, input_dir, "benchmark")
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Replace personal data with surrogates, and recompute ``n_chars`` if that column exists."""
    pseudonymised = surrogates.pseudonymise(docs, get_surrogate_key(spark))
    if "n_chars" not in docs.columns:
        return pseudonymised
    return pseudonymised.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Tokenize documents with SentencePiece, returning ``doc_id``, ``token_ids`` and the token count ``n_tokens``."""
    encoded = sentence_pieces.encode(docs, get_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    input_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply named stages to ``documents``, writing each result as Parquet and reading it back for the next stage.

    Rerunning with the same ``output_dir`` resumes after the last completed stage.
    """
    docs = read_any_table(spark, input_dir, "documents")
    outputs = Outputs(spark, output_dir)
    is_resuming = True
    for name, stage in stages:
        table = outputs.table(name)
        is_resuming = is_resuming and table.exists()
        if not is_resuming:
            with scratch_scope(spark):
                table.replace(stage(spark, docs, input_dir))
        docs = table.read()
    return docs
