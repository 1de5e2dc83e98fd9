"""Spark helpers shared by the corpus operators: batched text processing and document keys."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from milepost.llm.arrays import lengths_to_offsets
from milepost.llm.words import MAX_BLOCK_TEXTS
from milepost.operators.layout import broadcast_if_small, with_column_computed_once
from milepost.session import changed_settings
from milepost.sources.scratch import Store, scratch_tables

BLOCK_BYTES = 1 << 20
ARROW_BATCH_BYTES = 8 << 20

WORKSPACE_SETTINGS = {
    # Delete a step's shuffle files once its table is written, to free disk space for the next step.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function that stores intermediate results in the shared checkpoint directory until the context exits."""
    limit_arrow_batch_size(spark)
    with changed_settings(spark, WORKSPACE_SETTINGS), scratch_tables(
        spark, purpose
    ) as store:
        yield store


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size to limit Python worker memory, unless the session already sets a limit."""
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, str(ARROW_BATCH_BYTES))


def sanitized_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def document_key(documents: DataFrame) -> Column:
    """Return a composite key of id and text hash, which distinguishes documents even with null or duplicate ids."""
    doc_id = documents["doc_id"].cast("bigint")
    return F.struct(
        doc_id.alias("doc_id"), F.xxhash64(documents["text"]).alias("text_hash")
    )


def temp_column_name() -> str:
    """Return a temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield slices that split a column into blocks of whole texts. Only single-text blocks can exceed `block_bytes`."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        max_stop = (
            np.searchsorted(offsets, offsets[start] + block_bytes, side="right") - 1
        )
        stop = min(max(int(max_stop), start + 1), start + MAX_BLOCK_TEXTS)
        yield slice(start, stop)
        start = stop


def with_text_columns(
    documents: DataFrame,
    func: Callable,
    schema: str,
    *extra_cols: Column,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add or replace the columns in `schema` without a shuffle.

    `func` receives a block of whole texts and the corresponding rows of `extra_cols`. It returns either a
    mapping of the new columns by name, or one tuple of values per text.
    """
    limit_arrow_batch_size(documents.sparkSession)
    spark_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)

    def compute_blocks(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[block] for column in columns))
            for block in blocks(columns[0], block_bytes)
        )
        return pa.chunked_array(
            [_to_struct_array(result, arrow_type) for result in results], arrow_type
        ).combine_chunks()

    temp_col = temp_column_name()
    return flatten_struct(
        with_column_computed_once(
            documents,
            temp_col,
            F.arrow_udf(compute_blocks, spark_type)(sanitized_text(), *extra_cols),
        ),
        temp_col,
    )


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Flatten a struct column into top-level columns, replacing any with the same names."""
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: F.col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def join_by_key(documents: DataFrame, stored_df: DataFrame, how: str) -> DataFrame:
    """Join documents by `document_key` to a stored table's `key`, broadcasting it if small to avoid shuffling texts."""
    right_df = broadcast_if_small(stored_df)
    return documents.join(
        right_df, document_key(documents) == right_df["key"], how
    ).drop(right_df["key"])


def _to_struct_array(
    result: Mapping | list[tuple], arrow_type: pa.StructType
) -> pa.StructArray:
    if isinstance(result, Mapping):
        return pa.StructArray.from_arrays(
            [pa.array(result[field.name], field.type) for field in arrow_type],
            type=arrow_type,
        )
    return pa.array(result, arrow_type)
