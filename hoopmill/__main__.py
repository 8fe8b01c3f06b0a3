"""CLI entry point for ``python -m hoopmill`` and ``spark-submit``."""

import sys

from hoopmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
