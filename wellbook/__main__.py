"""CLI entry point for ``python -m wellbook`` and ``spark-submit wellbook/__main__.py``."""

import sys

from wellbook.cli import main

if __name__ == "__main__":
    sys.exit(main())
