"""Exact medians for groups with too many distinct values for Spark's in-memory `percentile`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.operators.joins import lookup_join


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, bucket_width: float
) -> DataFrame:
    """Compute the `median` of non-null `value_col` per non-null key, averaging the middle two for even counts.

    A histogram locates the one or two buckets containing the median, and only their distinct values are sorted.
    """
    value_counts = (
        df.dropna(subset=value_col)
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("size"))
    )
    value_counts = value_counts.withColumn(
        "bucket", F.floor(F.col(value_col) / bucket_width)
    )
    histogram = (
        value_counts.groupBy(*keys, "bucket")
        .agg(F.sum("size").alias("size"))
        .withColumns(
            {"below": F.lit(0), "total": F.sum("size").over(Window.partitionBy(*keys))}
        )
    )
    median_buckets = _filter_median_ranges(histogram, keys, "bucket").drop("size")
    candidates = lookup_join(value_counts, median_buckets, [*keys, "bucket"]).filter(
        "total IS NOT NULL"
    )
    middle_values = _filter_median_ranges(candidates, [*keys, "bucket"], value_col)
    return middle_values.groupBy(*keys).agg(F.avg(value_col).alias("median"))


def _filter_median_ranges(
    ranges: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Keep the ranges that contain a median rank among `total` values.

    Ranges are consecutive and hold `size` values each, with `below` values preceding the first range.
    """
    running_count = F.sum("size").over(Window.partitionBy(*keys).orderBy(order_col))
    with_offsets = ranges.withColumn(
        "below", F.col("below") + running_count - F.col("size")
    )
    return with_offsets.filter(
        "below <= total div 2 AND below + size > (total - 1) div 2"
    )
