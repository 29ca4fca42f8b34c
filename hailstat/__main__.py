"""CLI entry point for `python -m hailstat` and `spark-submit`."""

import sys

from hailstat.cli import main

if __name__ == "__main__":
    sys.exit(main())
