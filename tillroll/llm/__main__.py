"""Command-line interface for the corpus jobs: ``python -m tillroll.llm JOB DATA_DIR``."""

from tillroll import cli
from tillroll.llm import jobs

JOBS = {
    job.__name__: job
    for job in (
        jobs.web_archive,
        jobs.url_verdicts,
        jobs.language_predictions,
        jobs.license_labels,
        jobs.quality_verdicts,
        jobs.near_duplicate_classes,
        jobs.benchmark_contamination,
        jobs.source_mix,
        jobs.hilbert_shards,
        jobs.token_files,
    )
}

if __name__ == "__main__":
    cli.main(jobs=JOBS, program="tillroll.llm")
