"""CLI entry point for the corpus jobs: ``python -m boardwright.llm JOB SOURCE [options]``."""

from boardwright.cli import main
from boardwright.llm import jobs

main(catalogue=jobs)
