"""Store intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from milepost.sources.folders import Folder, escape_glob

Store = Callable[[DataFrame], DataFrame]


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    local_temp_dir = Folder(spark, f"file://{tempfile.gettempdir()}")
    sc.setCheckpointDir(
        local_temp_dir.locate(local_temp_dir.make_temporary("milepost"))
    )
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder for the lifetime of the application and return its location."""
    checkpoint_dir = Folder(spark, _get_checkpoint_dir(spark))
    return checkpoint_dir.locate(checkpoint_dir.make_temporary(purpose))


def materialize(rows: DataFrame, purpose: str, *partition_by: str) -> DataFrame:
    """Write rows to a scratch table and read them back.

    This truncates the lineage, avoids recomputation across consumers, and gives the optimizer accurate
    size statistics for downstream joins.
    """
    return _write_and_read(
        rows, create_scratch_folder(rows.sparkSession, purpose), *partition_by
    )


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function like `materialize` for intermediate results. Its tables are deleted on exit."""
    checkpoint_dir = Folder(spark, _get_checkpoint_dir(spark))
    with checkpoint_dir.temporary(purpose) as folder:
        yield lambda rows: _write_and_read(
            rows, checkpoint_dir.locate(f"{folder}/{uuid.uuid4().hex}")
        )


@contextmanager
def split_by(rows: DataFrame, column: str) -> Iterator[DataFrame]:
    """Yield a copy partitioned on disk by `column` to enable partition pruning. The copy is deleted on exit."""
    checkpoint_dir = Folder(rows.sparkSession, _get_checkpoint_dir(rows.sparkSession))
    with checkpoint_dir.temporary(f"by-{column}") as folder:
        yield _write_and_read(rows, checkpoint_dir.locate(folder), column)


class ScratchParts:
    """A scratch table whose named parts are written by separate jobs to isolate failures."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = create_scratch_folder(spark, purpose)
        self._locations: dict[str, str] = {}
        self._schema: StructType | None = None

    def write(self, name: str, rows: DataFrame) -> None:
        location = f"{self._folder}/{uuid.uuid4().hex}"
        rows.write.parquet(location)
        self._locations[name], self._schema = location, rows.schema

    def read(self, *names: str) -> DataFrame:
        """Read one or more previously written parts in a single scan."""
        return self._spark.read.schema(self._schema).parquet(
            *(escape_glob(self._locations[name]) for name in names)
        )


def _write_and_read(rows: DataFrame, location: str, *partition_by: str) -> DataFrame:
    rows.write.mode("append").partitionBy(*partition_by).parquet(location)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(
        escape_glob(location)
    )
    return materialized_df.select(*rows.columns) if partition_by else materialized_df
