"""Command-line interface: ``python -m settlebook.llm <job> <data_dir> [options]``."""

from settlebook.cli import main
from settlebook.llm import queries

if __name__ == "__main__":
    main(areas=[queries])
