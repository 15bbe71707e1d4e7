"""Token sequences stored as pre-shuffled shards, in the order a trainer will read them.

A keyed permutation assigns each sequence a global position (its slot). Slot ranges are written as shards
of fixed-size records, so a trainer reads sequentially and can compute the offset to resume at any slot:

    <path>/shard-<number>.bin     records of `window` little-endian token ids, right-padded
    <path>/index/wave=<number>/   Parquet: each slot's length, checksum and source columns
    <path>/layout.json            commit marker, written last; without it, the output is incomplete
"""

from __future__ import annotations

import json
import math
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.llm.arrays import to_binary_array, flatten_bytes, lengths_to_offsets
from shelflake.llm.feistel import FeistelPermutation
from shelflake.llm.shared_files import open_shared, publishing, require_empty_folder
from shelflake.llm.workers import map_column, map_partitions
from shelflake.session import materialize, setting
from shelflake.sources.files import Folder

_LAYOUT_FILE = "layout.json"
_READ_BYTES = 4 << 20

# `monotonically_increasing_id` stores the row number in this many low bits, and the partition id above them.
_ROW_BITS = 33

# Makes Spark delete a query's shuffle files when it ends, rather than at a later garbage collection.
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class ShardLayout:
    """Shard format. `dtype` is the NumPy type of a token id, and `key` seeds the shuffle order."""

    key: str
    window: int = 1024
    dtype: str = "<u2"
    pad_id: int = 0
    shard_sequences: int = 16_384

    @property
    def id_bytes(self) -> int:
        return np.dtype(self.dtype).itemsize

    @property
    def stride(self) -> int:
        return self.window * self.id_bytes


@dataclass(frozen=True)
class TrainingShards:
    """A folder of shards covering slots 0 to `sequences` - 1."""

    uri: str
    layout: ShardLayout
    sequences: int

    @classmethod
    def write(
        cls, sequences: DataFrame, path: str, layout: ShardLayout, *, waves: int = 2
    ) -> TrainingShards:
        """Write the binary `ids` column to shards in the new folder `path`, and other columns to its index.

        The input is materialized once and numbered in order, so the same rows and key produce the
        same shards, and a retried task writes the same bytes. Shards are then written in `waves`
        passes, each of which needs shuffle space only for its share of the token ids.

        Every row gets a slot, including duplicates. Null or empty `ids` produce an all-padding record,
        and more than `window` ids raise an error. Columns that collide with generated index columns
        are replaced. Empty input produces a folder with no shards.
        """
        spark = sequences.sparkSession
        folder = require_empty_folder(sequences.sparkSession, path)
        with setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
            slotted_df, count = _with_slots(sequences, layout)
            shards = cls(folder.uri, layout, count)
            wave_size = max(1, math.ceil(shards.shard_count / waves))
            for wave, first_shard in enumerate(
                range(0, max(1, shards.shard_count), wave_size)
            ):
                shards._write_wave(slotted_df, first_shard, wave_size).write.parquet(
                    f"{path}/index/wave={wave}"
                )
        folder.publish_text(
            _LAYOUT_FILE, json.dumps({**asdict(layout), "sequences": count})
        )
        return shards

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> TrainingShards:
        folder = Folder(spark, path)
        metadata = json.loads(folder.read_text(_LAYOUT_FILE))
        num_sequences = metadata.pop("sequences")
        return cls(folder.uri, ShardLayout(**metadata), num_sequences)

    @property
    def shard_count(self) -> int:
        return -(-self.sequences // self.layout.shard_sequences)

    def shard_uri(self, shard_id: int) -> str:
        return f"{self.uri}/shard-{shard_id:07d}.bin"

    def index(self, spark: SparkSession) -> DataFrame:
        """Read the index: each `slot` with its `n_tokens`, `record_crc32` and source columns."""
        return spark.read.parquet(f"{self.uri}/index").drop("wave")

    def read(self, spark: SparkSession, first_slot: int = 0) -> DataFrame:
        """Read each `slot` and its padded `record` in order from `first_slot`, without scanning earlier slots."""
        first_shard = min(first_slot // self.layout.shard_sequences, self.shard_count)
        shards_df = spark.range(
            first_shard, self.shard_count, 1, max(1, self.shard_count - first_shard)
        )

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
            for shard_id in (
                value for batch in batches for value in batch["id"].to_pylist()
            ):
                yield from self._read_shard(shard_id, first_slot)

        return map_partitions(shards_df, read_shards, "slot long, record binary")

    def _slots_of(self, shard_id: int) -> range:
        shard_size = self.layout.shard_sequences
        return range(
            shard_id * shard_size, min((shard_id + 1) * shard_size, self.sequences)
        )

    def _read_shard(self, shard_id: int, first_slot: int) -> Iterator[pa.Table]:
        slots = self._slots_of(shard_id)
        stride = self.layout.stride
        batch_size = max(1, _READ_BYTES // stride)
        with open_shared(self.shard_uri(shard_id)) as stream:
            if stream.size() != len(slots) * stride:
                raise ValueError(
                    f"{self.shard_uri(shard_id)} doesn't hold {len(slots)} records"
                )
            for start in range(max(first_slot, slots.start), slots.stop, batch_size):
                count = min(batch_size, slots.stop - start)
                content = stream.read_at(count * stride, (start - slots.start) * stride)
                records = to_binary_array(
                    np.frombuffer(content, np.uint8), np.arange(count + 1) * stride
                )
                yield pa.table(
                    {"slot": np.arange(start, start + count), "record": records}
                )

    def _write_wave(
        self, slotted_df: DataFrame, first_shard: int, num_shards: int
    ) -> DataFrame:
        """Return the index rows for a range of shards. Evaluating them writes the shards, one per task."""
        partition_id = F.expr(
            f"int(slot div {self.layout.shard_sequences} - {first_shard})"
        )
        wave_df = slotted_df.where(
            partition_id.between(0, num_shards - 1)
        ).repartitionById(num_shards, partition_id)
        schema = (
            wave_df.drop("ids")
            .withColumn("record_crc32", F.lit(None).cast("long"))
            .schema
        )
        return map_partitions(
            wave_df.sortWithinPartitions("slot"), self._write_shard, schema
        )

    def _write_shard(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        if (first_batch := next(batches, None)) is None:
            return
        layout = self.layout
        with publishing(
            self.shard_uri(first_batch["slot"][0].as_py() // layout.shard_sequences)
        ) as stream:
            for batch in chain([first_batch], batches):
                records = np.full(
                    (batch.num_rows, layout.window), layout.pad_id, layout.dtype
                )
                token_mask = (
                    np.arange(layout.window) < np.asarray(batch["n_tokens"])[:, None]
                )
                records[token_mask] = flatten_bytes(batch["ids"])[0].view(layout.dtype)
                stream.write(records.tobytes())
                checksums = pa.array(map(zlib.crc32, records), pa.int64())
                yield pa.table(
                    batch.drop_columns("ids").append_column("record_crc32", checksums)
                )


def _with_slots(sequences: DataFrame, layout: ShardLayout) -> tuple[DataFrame, int]:
    """Return the materialized rows with `slot` and `n_tokens` added, and the row count."""
    spark = sequences.sparkSession
    ids = F.coalesce(F.col("ids").cast("binary"), F.lit(b""))
    is_valid = (F.length(ids) <= layout.stride) & (F.length(ids) % layout.id_bytes == 0)
    length_error = F.raise_error(
        f"a sequence must consist of at most {layout.window} whole ids"
    )
    columns = {
        "ids": ids,
        "n_tokens": F.when(is_valid, F.length(ids) / layout.id_bytes)
        .otherwise(length_error)
        .cast("long"),
        "slot": F.monotonically_increasing_id(),
    }
    with setting(spark, "spark.sql.parquet.compression.codec", "zstd"):
        materialized_df = materialize(
            sequences.drop("record_crc32", "wave").withColumns(columns), "sequences"
        )
    sizes = dict(
        materialized_df.groupBy(F.shiftright("slot", _ROW_BITS)).count().collect()
    )
    offsets = lengths_to_offsets(
        np.array([sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)])
    )
    permutation = FeistelPermutation(int(offsets[-1]), layout.key)

    def assign_slots(row_ids: pa.Array) -> pa.Array:
        partition_ids, row_numbers = np.divmod(np.asarray(row_ids), 1 << _ROW_BITS)
        return pa.array(permutation.forward(offsets[partition_ids] + row_numbers))

    return materialized_df.withColumn(
        "slot", map_column(spark, F.col("slot"), assign_slots, "long")
    ), int(offsets[-1])
