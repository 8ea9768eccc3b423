"""Entry point for ``python -m shelflens`` and spark-submit."""

from shelflens.cli import main

main()
