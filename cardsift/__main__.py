"""Entry point for ``python -m cardsift`` and ``spark-submit``."""

import sys

from cardsift.cli import main

if __name__ == "__main__":
    sys.exit(main())
