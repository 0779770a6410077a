"""Command-line entry point for the corpus queries: ``python -m haulometer.llm <query> <data folder>``."""

from haulometer.cli import main
from haulometer.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
