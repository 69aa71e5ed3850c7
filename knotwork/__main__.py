"""CLI entry point for `python -m knotwork` and `spark-submit`."""

from knotwork.cli import main

main()
