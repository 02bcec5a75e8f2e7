"""CLI entry point for ``python -m medweave`` and ``spark-submit``."""

from medweave.cli import main

main()
