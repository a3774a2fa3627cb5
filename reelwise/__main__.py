"""CLI entry point, also usable as the ``spark-submit`` application file."""

from reelwise.cli import main

main()
