"""Command-line entry point for the corpus jobs: ``python -m tillhouse.llm --help``."""

import sys

from tillhouse.cli import main
from tillhouse.llm import jobs

if __name__ == "__main__":
    sys.exit(main(modules=[jobs]))
