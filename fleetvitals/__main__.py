"""Entry point for `python -m fleetvitals` and spark-submit."""

from fleetvitals.cli import main

main()
