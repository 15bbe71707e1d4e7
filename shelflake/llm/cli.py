"""Command-line interface: `python -m shelflake.llm JOB TABLES OUTPUT` writes a job's result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from shelflake.llm import queries
from shelflake.llm.shared_files import require_empty_folder
from shelflake.session import build_session

_JOBS = (
    queries.archived_pages,
    queries.document_quality,
    queries.rule_verdicts,
    queries.corpus_languages,
    queries.document_toxicity,
    queries.near_duplicates,
    queries.embedding_duplicates,
    queries.sentence_piece_ids,
    queries.packed_pieces,
    queries.training_order,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, failing fast if the output directory is not empty."""
    args = _build_parser().parse_args(argv)
    spark = build_session(f"shelflake-{args.job.__name__}")
    require_empty_folder(spark, args.output)
    args.job(spark, args.tables).write.mode("append").parquet(args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "python -m shelflake.llm", description="Prepare a corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in _JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "tables", help="the folder of the corpus's Parquet tables"
        )
        subparser.add_argument("output", help="a new or empty folder for the result")
        subparser.set_defaults(job=job)
    return parser
