"""Tests for the keyed permutation and for reading training shards from any slot."""

from __future__ import annotations

import dataclasses
import zlib
from pathlib import Path

import numpy as np
import pytest

from shelflake.llm.feistel import FeistelPermutation
from shelflake.llm.queries import training_order
from shelflake.llm.shared_files import publishing
from shelflake.llm.training_shards import ShardLayout, TrainingShards
from tests.llm.made_up import make_edge_case_documents, write_tables

LAYOUT = ShardLayout("first", window=4, pad_id=9, shard_sequences=16)
SEQUENCES = [
    None,
    [],
    [7],
    [7],
    *([number] * (1 + number % 4) for number in range(100, 146)),
]


def write(
    spark,
    shard_dir: Path,
    layout: ShardLayout = LAYOUT,
    sequences=SEQUENCES,
    partitions: int = 3,
    **options,
):
    packed = (
        None if ids is None else np.array(ids, "<u2").tobytes() for ids in sequences
    )
    rows = [(position, ids, "extra") for position, ids in enumerate(packed)]
    input_df = spark.createDataFrame(
        rows, "place long, ids binary, slot string"
    ).coalesce(partitions)
    return TrainingShards.write(input_df, str(shard_dir), layout, **options)


def read_shard_bytes(shard_dir: Path) -> bytes:
    return b"".join(path.read_bytes() for path in sorted(shard_dir.glob("shard-*.bin")))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    shard_dir = tmp_path_factory.mktemp("shards")
    write(spark, shard_dir)
    return shard_dir


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 65_537])
def test_permutation_is_bijective_and_round_trips(size):
    positions = np.arange(size)
    permutation = FeistelPermutation(size, "key")
    slots = permutation.forward(positions)
    np.testing.assert_array_equal(np.sort(slots), positions)
    np.testing.assert_array_equal(permutation.backward(slots), positions)


def test_slots_are_uncorrelated_across_positions_and_keys():
    positions = np.arange(50_000)
    slots_a, slots_b = (
        FeistelPermutation(10**11, key).forward(positions) for key in ("one", "other")
    )
    correlations = np.corrcoef([positions, slots_a, np.roll(slots_a, 1), slots_b])
    assert np.abs(correlations - np.eye(4)).max() < 0.02


def test_records_are_stored_at_fixed_slot_offsets(spark, folder):
    records = np.frombuffer(read_shard_bytes(folder), "<u2").reshape(len(SEQUENCES), 4)
    slots = FeistelPermutation(len(SEQUENCES), LAYOUT.key).forward(
        np.arange(len(SEQUENCES))
    )
    assert [path.stat().st_size for path in sorted(folder.glob("*.bin"))] == [
        128,
        128,
        128,
        16,
    ]
    index = (
        TrainingShards.open(spark, str(folder)).index(spark).orderBy("place").collect()
    )
    for row, ids, slot in zip(index, SEQUENCES, slots, strict=True):
        assert records[slot].tolist() == [*(ids or []), 9, 9, 9, 9][:4]
        assert (row.slot, row.n_tokens, row.record_crc32) == (
            slot,
            len(ids or []),
            zlib.crc32(records[slot]),
        )


@pytest.mark.parametrize("first_slot", [0, 21, 50])
def test_reading_resumes_at_any_slot(spark, folder, first_slot):
    rows = TrainingShards.open(spark, str(folder)).read(spark, first_slot).collect()
    assert [row.slot for row in rows] == list(range(first_slot, len(SEQUENCES)))
    assert (
        b"".join(row.record for row in rows)
        == read_shard_bytes(folder)[first_slot * LAYOUT.stride :]
    )


def test_record_order_depends_only_on_key(spark, folder, tmp_path):
    write(spark, tmp_path / "same", partitions=1, waves=1)
    write(spark, tmp_path / "other", dataclasses.replace(LAYOUT, key="second"), waves=1)
    assert (
        read_shard_bytes(tmp_path / "same")
        == read_shard_bytes(folder)
        != read_shard_bytes(tmp_path / "other")
    )


def test_failed_writes_publish_no_partial_output(spark, folder, tmp_path):
    with pytest.raises(FileExistsError):
        write(spark, folder)
    with pytest.raises(Exception, match="at most 4 whole ids"):
        write(spark, tmp_path, sequences=[[1, 2, 3, 4, 5]])
    with pytest.raises(InterruptedError), publishing(
        f"file:{tmp_path}/shard-0000000.bin"
    ) as stream:
        stream.write(b"half")
        raise InterruptedError
    assert [
        path.name for path in tmp_path.iterdir() if not path.name.startswith(".")
    ] == []


def test_detects_truncated_shard(spark, tmp_path):
    shards = write(spark, tmp_path, sequences=[[1], [2]])
    (tmp_path / "shard-0000000.bin").write_bytes(bytes(8))
    with pytest.raises(Exception, match="doesn't hold 2 records"):
        shards.read(spark).collect()


@pytest.mark.parametrize(
    "documents", [make_edge_case_documents(), []], ids=["odd", "empty"]
)
def test_shards_contain_all_corpus_tokens(spark, tmp_path, library_ids, documents):
    rows = training_order(spark, write_tables(tmp_path, documents=documents)).collect()
    assert sorted(row.slot for row in rows) == list(range(len(rows)))
    assert all(row.intact for row in rows)
    assert sum(row.n_tokens for row in rows) == sum(
        len(library_ids(row[1])) for row in documents
    )
