"""CLI entry point. Run ``python -m wardsight`` or pass this file to spark-submit."""

from wardsight.cli import main

main()
