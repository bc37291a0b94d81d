"""Entry point for `python -m spendtrail` and for spark-submit."""

from spendtrail.cli import main

main()
