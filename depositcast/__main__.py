"""CLI entry point for `python -m depositcast` and spark-submit."""

import sys

from depositcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
