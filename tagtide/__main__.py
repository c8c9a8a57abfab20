"""CLI entry point for `python -m tagtide` and `spark-submit tagtide/__main__.py`."""

from tagtide.cli import main

main()
