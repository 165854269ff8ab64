"""Command-line entry point for the corpus operators."""

from tallymill.cli import main
from tallymill.llm.commands import COMMANDS

if __name__ == "__main__":
    main(program="tallymill.llm", jobs=COMMANDS)
