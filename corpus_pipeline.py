"""Convert raw documents to token ids: filter by quality, deduplicate, decontaminate, pseudonymise and tokenise.

spark-submit corpus_pipeline.py INPUT_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyloom.llm import stages
from tallyloom.session import build_session

STAGES = [
    ("quality_classifier", stages.drop_low_quality),
    ("simhash_near_dedup", stages.drop_near_duplicates),
    ("benchmark_decontamination", stages.drop_contaminated),
    ("pii_surrogates", stages.replace_personal_data),
    ("sentencepiece_encoding", stages.encode_pieces),
]


def run(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply ``STAGES`` to ``documents`` in ``input_dir``, which must also contain ``labels`` and ``benchmark``."""
    return stages.run_stages(spark, STAGES, input_dir, output_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input_dir", help="the folder that holds documents, labels and benchmark"
    )
    parser.add_argument(
        "output_dir",
        help="the folder for each stage's table; a stopped run resumes from it",
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.input_dir, arguments.output_dir)
