"""CLI entry point for corpus jobs: ``python -m lapsewise.llm JOB --data-dir FOLDER``."""

from lapsewise.cli import main
from lapsewise.jobs import discover_jobs
from lapsewise.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs(queries))
