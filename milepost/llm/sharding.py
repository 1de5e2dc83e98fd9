"""Store a corpus as sharded Parquet files and reshard it with minimal data movement.

Documents are bucketed into blocks by text hash, and a manifest records the row and byte counts of each block in
each file. Resharding solves a minimum-cost flow from the current shard sizes to the new capacities to get the
bytes to transfer between each pair of shards. Each source shard then selects blocks to match, and only the files
containing those blocks are rewritten. Regardless of file count, the solver sees one total per shard, and each
source shard one total for each of its 1,536 blocks. Files are never modified or deleted, and a new manifest is
published atomically, so an interrupted job leaves the corpus unchanged.

A document's `size` is the UTF-8 byte length of its text (0 for null) plus 8. Every row is stored exactly once,
including duplicates and rows with a null id. Identical texts are co-located in one shard unless their block
exceeds the available capacity. Existing `size`, `block`, `part`, `shard` and `slot` columns are replaced. An empty
table produces an empty corpus.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from milepost.llm.flow import Flow, min_cost_flow
from milepost.llm.frames import temp_column_name, workspace
from milepost.operators.layout import broadcast_if_small
from milepost.sources.folders import Folder, escape_glob

ROW_OVERHEAD_BYTES = 8
BLOCKS_PER_PART = 256
PARTS_PER_SHARD = 6
# Blocks above this fraction of their shard are assigned first. A transfer may deviate from its planned size by
# the same amount to avoid splitting a block.
COARSE_FRACTION = 1 / 256

MANIFEST_SCHEMA = (
    "file string, shard int, block int, first_row bigint, rows bigint, bytes bigint"
)
TRANSFER_SCHEMA = pa.schema(
    {"shard": pa.int32(), "target": pa.int32(), "amount": pa.int64()}
)
BYTE_RANGE_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "block": pa.int32(),
        "first_byte": pa.int64(),
        "end_byte": pa.int64(),
        "target": pa.int32(),
    }
)


@dataclass(frozen=True)
class ReshardResult:
    """The planned bytes per (source shard, target shard), with the actual bytes moved and files rewritten."""

    flow: Flow
    moved_bytes: int
    rewritten_files: int


class ShardedCorpus:
    """A sharded corpus stored in a folder. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._folder = Folder(spark, location)

    @classmethod
    def create(
        cls, documents: DataFrame, location: str, num_shards: int
    ) -> ShardedCorpus:
        """Create a corpus by hash-partitioning documents on their text. The resulting shard sizes are uneven."""
        corpus = cls(documents.sparkSession, location)
        if corpus._versions():
            raise FileExistsError(f"{location} already holds a corpus")
        text = F.col("text").cast("string")
        sharded = documents.drop("slot", "part").withColumns(
            {
                "size": F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint")
                + ROW_OVERHEAD_BYTES,
                "block": F.pmod(
                    F.shiftright(F.xxhash64(text), 32),
                    BLOCKS_PER_PART * PARTS_PER_SHARD,
                ).cast("int"),
                "shard": F.pmod(F.xxhash64(text), num_shards).cast("int"),
            }
        )
        with workspace(corpus._spark, "sharding"):
            empty_manifest = corpus._spark.createDataFrame([], MANIFEST_SCHEMA).limit(0)
            corpus._commit(
                _with_parts(sharded).hint("rebalance", "shard", "part"),
                kept=empty_manifest,
            )
        return corpus

    def manifest(self) -> DataFrame:
        """Read the current manifest: the `shard`, `first_row`, `rows` and `bytes` of each block in each file."""
        return self._spark.read.schema(MANIFEST_SCHEMA).parquet(
            self._pattern(f"{self._current()}/manifest")
        )

    def sizes(self) -> list[int]:
        """Return the size of each shard in bytes, up to the last non-empty shard."""
        sizes = dict(self.manifest().groupBy("shard").sum("bytes").collect())
        return [sizes.get(shard, 0) for shard in range(max(sizes, default=-1) + 1)]

    def even_capacities(self, num_shards: int) -> list[int]:
        """Return the capacities that split the corpus evenly across `num_shards` shards."""
        return [-(-sum(self.sizes()) // num_shards)] * num_shards

    def read(self) -> DataFrame:
        """Read the documents with their `size`, `shard` and `slot`, the zero-based row index within the shard."""
        files = (
            self.manifest()
            .groupBy("file", "shard")
            .agg(F.sum("rows").alias("rows"), F.min("block").alias("block"))
        )
        cumulative_rows = F.sum("rows").over(
            Window.partitionBy("shard").orderBy("block", "file")
        )
        files = files.select(
            "file", "shard", (cumulative_rows - F.col("rows")).alias("first_slot")
        )
        position_col = temp_column_name()
        file_info_col = temp_column_name()
        df = self._scan(
            [file for file, in files.select("file").collect()], position_col
        )
        files = broadcast_if_small(files.select(F.struct("*").alias(file_info_col)))
        slot = F.col(file_info_col)["first_slot"] + F.col(position_col)["row"]
        joined = df.join(
            files, F.col(position_col)["file"] == F.col(file_info_col)["file"]
        )
        return joined.withColumn("slot", slot).drop(
            "block", position_col, file_info_col
        )

    def reshard(
        self, capacities: Sequence[int], costs: np.ndarray | None = None
    ) -> ReshardResult:
        """Redistribute the corpus into one shard per entry of `capacities`, whose total in bytes must cover it.

        `costs[source, target]` is an integer cost per byte, for non-uniform transfer costs. By default, staying in
        place is free and all moves cost the same. Documents are never split, so a shard may slightly exceed capacity.
        """
        flow = min_cost_flow(self.sizes(), capacities, costs)
        sources = {source for source, target in flow if source != target}
        planned = [
            dict(zip(TRANSFER_SCHEMA.names, (*edge, amount)))
            for edge, amount in flow.items()
            if edge[0] in sources
        ]
        if not planned:
            return ReshardResult(flow, 0, 0)
        transfers = self._spark.createDataFrame(
            pa.Table.from_pylist(planned, TRANSFER_SCHEMA)
        ).groupBy("shard")
        manifest = self.manifest()
        blocks = manifest.groupBy("shard", "block").agg(
            F.sum("rows").alias("rows"), F.sum("bytes").alias("bytes")
        )
        with workspace(self._spark, "resharding") as materialize:
            outgoing = (
                blocks.groupBy("shard")
                .cogroup(transfers)
                .applyInArrow(
                    _select_outgoing_ranges, from_arrow_schema(BYTE_RANGE_SCHEMA)
                )
            )
            moves = materialize(_to_row_ranges(manifest, outgoing))
            bytes_by_file = dict(moves.groupBy("file").sum("bytes").collect())
            if bytes_by_file:
                self._commit(
                    self._moved(list(bytes_by_file), moves),
                    kept=manifest.join(moves, "file", "left_anti"),
                )
        return ReshardResult(flow, sum(bytes_by_file.values()), len(bytes_by_file))

    def _moved(self, files: list[str], moves: DataFrame) -> DataFrame:
        """Read the given files and assign each row to its target shard."""
        position_col = temp_column_name()
        move_col = temp_column_name()
        position = F.col(position_col)
        move = F.col(move_col)
        same_block = (position["file"] == move["file"]) & (
            F.col("block") == move["block"]
        )
        join_condition = same_block & position["row"].between(
            move["first_row"], move["end_row"] - 1
        )
        moves = broadcast_if_small(moves.select(F.struct("*").alias(move_col)))
        df = self._scan(files, position_col).join(moves, join_condition, "left")
        return _with_parts(
            df.withColumn("shard", F.coalesce(move["target"], "shard")).drop(
                position_col, move_col
            )
        )

    def _commit(self, df: DataFrame, kept: DataFrame) -> None:
        """Write `df` to new files, then publish a manifest listing those files and the `kept` entries."""
        version = f"{len(self._versions()):06d}-{uuid.uuid4().hex[:8]}"
        df.drop("shard", "part").limit(0).write.parquet(
            self._folder.locate(f"{version}/schema")
        )
        sorted_df = df.sortWithinPartitions(
            "shard", "part", "block", "doc_id", F.xxhash64("text")
        )
        sorted_df.write.partitionBy("shard", "part").parquet(
            self._folder.locate(f"{version}/files")
        )

        position_col = temp_column_name()
        written = self._scan([f"{version}/files"], position_col, version).select(
            f"{position_col}.*", "shard", "block", "size"
        )
        entries = written.groupBy("file", "shard", "block").agg(
            F.min("row"), F.count("*"), F.sum("size")
        )
        kept.union(entries).hint("rebalance", "shard").write.parquet(
            self._folder.locate(f"{version}/manifest")
        )
        self._folder.touch(f"{version}/_PUBLISHED")

    def _scan(
        self, paths: list[str], position_col: str, version: str | None = None
    ) -> DataFrame:
        """Read stored rows, adding `shard` and a `position_col` struct with the source `file` and `row` index."""
        schema_path = self._pattern(f"{version or self._current()}/schema")
        reader = self._spark.read.schema(
            self._spark.read.parquet(schema_path).schema
        ).option("recursiveFileLookup", True)
        df = reader.parquet(schema_path, *map(self._pattern, sorted(paths)))
        metadata = df.metadataColumn("_metadata")
        file = F.substring_index(metadata["file_path"], "/", -5)
        shard = F.substring_index(F.substring_index(file, "/", 3), "=", -1).try_cast(
            "int"
        )
        return df.withColumns(
            {
                "shard": shard,
                position_col: F.struct(
                    file.alias("file"), metadata["row_index"].alias("row")
                ),
            }
        )

    def _versions(self) -> list[str]:
        return [
            marker.partition("/")[0] for marker in self._folder.glob("*/_PUBLISHED")
        ]

    def _current(self) -> str:
        versions = self._versions()
        if not versions:
            raise FileNotFoundError(f"{self._folder.location} holds no corpus")
        return versions[-1]

    def _pattern(self, path: str) -> str:
        return escape_glob(self._folder.locate(path))


def _with_parts(df: DataFrame) -> DataFrame:
    """Add `part` to group adjacent blocks into the same files, so moving a block range leaves other files untouched."""
    return df.withColumn("part", F.expr(f"int(block div {BLOCKS_PER_PART})"))


def _select_outgoing_ranges(blocks: pa.Table, transfers: pa.Table) -> pa.Table:
    """Select one shard's outgoing byte ranges by first-fit packing into its transfers, trying the shard itself first.

    Parts that fit entirely stay in place, so their files are not rewritten. Of the remaining blocks, large ones are
    assigned first, while the most capacity is available, and small ones then fill each transfer close to its size.
    """
    if not len(transfers):
        return BYTE_RANGE_SCHEMA.empty_table()
    shard = transfers["shard"][0].as_py()
    amounts = zip(transfers["target"].to_pylist(), transfers["amount"].to_pylist())
    free_bytes = dict(
        sorted(amounts, key=lambda transfer: (transfer[0] != shard, transfer[0]))
    )
    coarse_bytes = COARSE_FRACTION * max(free_bytes.values())
    parts = blocks["block"].to_numpy() // BLOCKS_PER_PART
    part_sizes = np.bincount(parts, blocks["bytes"].to_numpy())
    retained_parts = []
    for part in np.argsort(-part_sizes, kind="stable"):
        if 0 < part_sizes[part] <= free_bytes.get(shard, 0):
            free_bytes[shard] -= int(part_sizes[part])
            retained_parts.append(part)

    ranges, unassigned = [], blocks.filter(~np.isin(parts, retained_parts)).to_pylist()
    for block in sorted(
        unassigned,
        key=lambda block: (-max(block["bytes"], coarse_bytes), block["block"]),
    ):
        target = next(
            (target for target, free in free_bytes.items() if free >= block["bytes"]),
            max(free_bytes, key=free_bytes.get),
        )
        ranges += _assign_block(
            block,
            free_bytes,
            target if block["bytes"] <= free_bytes[target] + coarse_bytes else None,
        )
    return pa.Table.from_pylist(
        [byte_range for byte_range in ranges if byte_range["target"] != shard],
        BYTE_RANGE_SCHEMA,
    )


def _assign_block(
    block: dict, free_bytes: dict[int, int], fixed_target: int | None
) -> Iterator[dict]:
    """Assign a block to `fixed_target` if given, or split its rows across the targets with the most free capacity."""
    row = 0
    num_rows = block["rows"]
    num_bytes = block["bytes"]
    while row < num_rows:
        target = (
            max(free_bytes, key=free_bytes.get)
            if fixed_target is None
            else fixed_target
        )
        max_rows = (
            max(free_bytes[target] * num_rows // num_bytes, 1)
            if fixed_target is None and free_bytes[target] > 0
            else num_rows
        )
        end_row = min(row + max_rows, num_rows)
        first_byte = num_bytes * row // num_rows
        end_byte = num_bytes * end_row // num_rows
        free_bytes[target] -= end_byte - first_byte
        yield {
            **block,
            "first_byte": first_byte,
            "end_byte": end_byte,
            "target": target,
        }
        row = end_row


def _to_row_ranges(manifest: DataFrame, byte_ranges: DataFrame) -> DataFrame:
    """Convert per-block byte ranges to per-file row ranges, treating each block's files as concatenated."""
    cumulative_bytes = F.sum("bytes").over(
        Window.partitionBy("shard", "block").orderBy("file")
    )
    joined = manifest.withColumn("before", cumulative_bytes - F.col("bytes")).join(
        byte_ranges, ["shard", "block"]
    )

    def to_row_index(offset_col: str) -> Column:
        return F.expr(
            f"first_row + bigint(round(least(greatest({offset_col} - before, 0), bytes) / bytes * rows))"
        )

    first_row = to_row_index("first_byte")
    end_row = to_row_index("end_byte")
    moved_bytes = F.round((end_row - first_row) / F.col("rows") * F.col("bytes")).cast(
        "bigint"
    )
    return joined.where(first_row < end_row).select(
        "file",
        "block",
        first_row.alias("first_row"),
        end_row.alias("end_row"),
        moved_bytes.alias("bytes"),
        "target",
    )
