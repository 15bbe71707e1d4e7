"""CLI entry point for `python -m shelflake.llm` and `spark-submit`."""

from shelflake.llm.cli import main

if __name__ == "__main__":
    main()
