"""Entry point for ``python -m reachbook`` and ``spark-submit``."""

import sys

from reachbook.cli import main

if __name__ == "__main__":
    sys.exit(main())
