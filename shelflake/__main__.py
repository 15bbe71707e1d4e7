"""CLI entry point for `python -m shelflake` and `spark-submit`."""

import sys

from shelflake.cli import main

if __name__ == "__main__":
    sys.exit(main())
