"""CLI entry point for the corpus jobs: ``python -m bindledger.llm JOB DATA_DIR [options]``."""

from bindledger.catalog import discover_jobs
from bindledger.cli import main
from bindledger.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs(queries))
