"""Run a built-in text job with `python -m quaybook.llm JOB DATA_DIR`. Use `--help` for job descriptions."""

from __future__ import annotations

from collections.abc import Sequence

from quaybook.llm import queries
from quaybook.queries.__main__ import run_job

JOBS = (
    queries.quality_grades,
    queries.toxicity_scores,
    queries.exact_duplicate_groups,
    queries.near_duplicate_classes,
    queries.benchmark_contamination,
    queries.document_licences,
    queries.language_model_scores,
    queries.byte_bpe_round_trip,
    queries.token_file_contents,
)


def main(argv: Sequence[str] | None = None) -> None:
    run_job("quaybook.llm", {job.__name__: job for job in JOBS}, argv)


if __name__ == "__main__":
    main()
