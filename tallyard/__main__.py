"""Entry point for `python -m tallyard` and `spark-submit`."""

from tallyard.cli import main

main()
