"""CLI entry point for ``python -m feedvitals`` and ``spark-submit``."""

import sys

from feedvitals.cli import main

if __name__ == "__main__":
    sys.exit(main())
