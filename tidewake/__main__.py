"""CLI entry point for ``python -m tidewake`` and ``spark-submit``."""

import sys

from tidewake.cli import main

if __name__ == "__main__":
    sys.exit(main())
