"""Runs a corpus job: ``python -m swipewatch.llm JOB DATA_DIR [options]``."""

from swipewatch import cli
from swipewatch.llm import jobs

if __name__ == "__main__":
    cli.main(jobs=cli.discover_jobs(jobs))
