"""Command-line entry point for the text corpus jobs."""

from shelflens import cli
from shelflens.llm import queries

if __name__ == "__main__":
    cli.main(cli.build_parser("shelflens.llm", [queries.__name__]))
