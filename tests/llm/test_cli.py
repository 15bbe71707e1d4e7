"""Tests for running corpus jobs from the command line."""

from __future__ import annotations

import pytest

from shelflake.llm.cli import main
from tests.llm.made_up import generate_prose, write_tables


def test_writes_output_and_refuses_to_overwrite(spark, tmp_path):
    input_dir = write_tables(tmp_path, documents=[(1, generate_prose(1)), (2, None)])
    output_dir = str(tmp_path / "verdicts")
    main(["rule_verdicts", input_dir, output_dir])
    with pytest.raises(FileExistsError):
        main(["rule_verdicts", input_dir, output_dir])
    assert sorted(
        spark.read.parquet(output_dir).select("doc_id", "kept").collect()
    ) == [(1, True), (2, False)]
