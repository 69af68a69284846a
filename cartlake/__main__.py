"""CLI entry point for ``python -m cartlake`` and ``spark-submit``."""

import sys

from cartlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
