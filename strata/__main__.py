"""Entry point for ``python -m strata`` and for ``spark-submit``."""

from strata.cli import main

main()
