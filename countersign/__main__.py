"""Entry point for ``python -m countersign`` and ``spark-submit``."""

import sys

from countersign.cli import main

if __name__ == "__main__":
    sys.exit(main())
