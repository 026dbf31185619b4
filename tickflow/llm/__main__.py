"""Entry point for `python -m tickflow.llm` and `spark-submit`."""

import sys

from tickflow.cli import main
from tickflow.llm.jobs import COMMANDS

if __name__ == "__main__":
    sys.exit(main(jobs=COMMANDS, program="tickflow.llm"))
