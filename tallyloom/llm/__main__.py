"""Command-line interface for the corpus jobs: ``python -m tallyloom.llm JOB --input DIR [--output DIR]``."""

from tallyloom.cli import main
from tallyloom.llm import jobs

COMMANDS = (
    jobs.quality_scores,
    jobs.rule_verdicts,
    jobs.language_model_scores,
    jobs.near_duplicate_groups,
    jobs.repeated_passage_removal,
    jobs.benchmark_contamination,
    jobs.pseudonymised_documents,
    jobs.sentence_piece_round_trip,
    jobs.token_file_export,
    jobs.archive_revisits,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in COMMANDS})
