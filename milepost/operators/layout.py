"""Helpers for controlling broadcasting, partitioning and expression evaluation."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StructType,
    TimestampType,
)

MAX_BROADCAST_BYTES = 32 << 20
# Per-row overhead in a join's hash table, excluding the values.
ROW_OVERHEAD_BYTES = 32


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total stored size of a DataFrame's inputs. Inputs of unknown size count as very large."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def _get_sql_conf(rows: DataFrame):
    return rows.sparkSession._jsparkSession.sessionState().conf()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the decoded rows fit within the broadcast limit. This scans `df`, so materialize it first."""
    row_bytes = _decoded_bytes(F.struct("*"), df.schema) + ROW_OVERHEAD_BYTES
    return (df.agg(F.sum(row_bytes)).collect()[0][0] or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it `is_broadcastable`; otherwise joins shuffle it."""
    return F.broadcast(df) if is_broadcastable(df) else df


def _decoded_bytes(value: Column, kind: DataType) -> Column:
    slot_bytes = F.lit(8).cast("bigint")
    if isinstance(kind, StructType):
        return sum(
            (_decoded_bytes(value[field.name], field.dataType) for field in kind),
            slot_bytes,
        )
    if isinstance(kind, ArrayType):
        array_bytes = F.aggregate(
            value, slot_bytes, lambda acc, x: acc + _decoded_bytes(x, kind.elementType)
        )
        return F.coalesce(array_bytes, slot_bytes)
    if isinstance(kind, (NumericType, BooleanType, DateType, TimestampType)):
        return slot_bytes
    return slot_bytes + F.coalesce(F.octet_length(value.cast("string")), F.lit(0))


def spread(rows: DataFrame, *row_key: str) -> DataFrame:
    """Repartition an input with few splits across all cores for heavy per-row work; leave large inputs unchanged."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if (
        _estimate_input_bytes(rows)
        >= parallelism * _get_sql_conf(rows).filesOpenCostInBytes()
    ):
        return rows
    return rows.repartition(parallelism, *row_key)


def with_column_computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column without letting downstream filters re-evaluate it.

    Predicate pushdown through a plain projection inlines the whole expression into the filter, once per
    reference. Spark cannot do that with the output of a generator.
    """
    return rows.withColumn(name, F.explode(F.array(value)))


def deduplicate_within_batches(rows: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle.

    Unlike a batch query, a streaming query does no partial aggregation before its deduplication shuffle,
    so without this step all duplicates of a row would be sent to a single task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate, rows.schema)


def create_string_df(spark: SparkSession, **columns: Iterable[str]) -> DataFrame:
    """Create a small DataFrame of string columns from local values, such as table names."""
    return spark.createDataFrame(
        pa.table(
            {name: pa.array(values, pa.string()) for name, values in columns.items()}
        )
    )
