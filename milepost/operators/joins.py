"""Skew-tolerant joins for data in which one key holds a large share of the rows.

A lookup join outputs no more rows than it reads, so adaptive query execution (AQE) can broadcast small dimensions
and split skewed partitions on its own. The cost of a many-to-many join depends on its output size, which Spark
does not anticipate. Its rows are therefore counted per key first, and the hot keys are salted.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.operators.layout import broadcast_if_small
from milepost.sources.scratch import materialize

Keys = str | Sequence[str]

# Up to this many matches per row, input size is a reasonable estimate of output size.
FEW_MATCHES = 16
PAIRS_PER_CELL = 40_000
PAIRS_PER_TASK = 2_000_000
MAX_SALTS_PER_KEY = 50_000
# Caps the broadcast table of salted keys. Any key beyond the cap holds at most 1/10,000 of the work and is
# joined unsalted, so the cap never affects the result.
MAX_SALTED_KEYS = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lookup_join(facts: DataFrame, dimension: DataFrame, on: Keys) -> DataFrame:
    """Left join to a dimension with one row per key.

    Spark splits a skewed partition only if it shuffled both sides for the join itself, and a deduplicated
    dimension is already partitioned by its key. Adding a hash of the key to the join keys forces that shuffle.
    """
    keys = _as_list(on)
    left, right = (
        df.withColumn("_key_hash", F.hash(*keys)) for df in (facts, dimension)
    )
    return left.join(right, [*keys, "_key_hash"], "left").drop("_key_hash")


def enrich(facts: DataFrame, dimensions: Sequence[tuple[DataFrame, Keys]]) -> DataFrame:
    """Join the facts to each dimension in turn using `lookup_join`."""
    return reduce(
        lambda rows, dimension: lookup_join(rows, *dimension), dimensions, facts
    )


def enrich_wide(
    facts: DataFrame, dimensions: Sequence[tuple[DataFrame, str]], *, row_key: str
) -> DataFrame:
    """Enrich a wide fact table with a unique `row_key`, passing only key columns through the dimension joins."""
    keys = [key for _, key in dimensions]
    return facts.join(
        enrich(facts.select(row_key, *keys), dimensions).drop(*keys), row_key, "left"
    )


def semi_join(facts: DataFrame, dimension: DataFrame, on: Keys) -> DataFrame:
    """Return the facts whose join key exists in `dimension`, which must have one row per key."""
    flagged_keys = dimension.select(*_as_list(on), F.lit(True).alias("_known"))
    return lookup_join(facts, flagged_keys, on).filter("_known").drop("_known")


def null_safe_semi_join(
    rows: DataFrame, materialized_df: DataFrame, on: Keys
) -> DataFrame:
    """Return the rows whose nullable key is in `materialized_df`. Small key sets are broadcast to avoid a shuffle."""
    return _filter_by_keys(rows, materialized_df, _as_list(on), "left_semi")


def null_safe_anti_join(
    rows: DataFrame, materialized_df: DataFrame, on: Keys
) -> DataFrame:
    """Return the rows whose nullable key is not in `materialized_df`; the complement of `null_safe_semi_join`."""
    return _filter_by_keys(rows, materialized_df, _as_list(on), "left_anti")


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    on: Keys,
    *,
    left_key: Keys,
    right_key: Keys,
    pairs_per_cell: int | None = None,
) -> DataFrame:
    """Many-to-many left join that salts hot keys. `left_key` and `right_key` identify rows within a join key.

    Keys are counted eagerly, so the returned plan reads each side once. `pairs_per_cell` is the target number of
    output rows per combination of left and right salt; lower it when each pair is expensive to process.
    """
    keys = _as_list(on)
    right = right.dropna(subset=keys)
    if right.groupBy(*keys).count().filter(F.col("count") > FEW_MATCHES).isEmpty():
        return lookup_join(left, right, keys)

    all_keys = union_all([left.selectExpr(*keys, "1 AS on_left"), right.select(*keys)])
    counts = (
        F.count("on_left").alias("left_rows"),
        F.expr("greatest(count_if(on_left IS NULL), 1) AS right_rows"),
    )
    key_sizes = all_keys.groupBy(F.struct(*keys).alias("_sliced_key")).agg(*counts)
    key_sizes = materialize(
        key_sizes.selectExpr("*", "double(left_rows) * right_rows AS pairs"),
        "key-sizes",
    )
    salt_counts = _compute_salt_counts(key_sizes, pairs_per_cell or PAIRS_PER_CELL)
    num_partitions = _estimate_partition_count(key_sizes)

    # Every left salt of a key is joined with every right salt, so each pair is produced exactly once. An explicit
    # partition count stops AQE from coalescing the salted partitions, whose inputs look small.
    salted_keys = [*keys, "_left_slice", "_right_slice"]
    left_salted = _salt_and_replicate(
        left, keys, salt_counts, _as_list(left_key), own="_left", other="_right"
    )
    right_salted = _salt_and_replicate(
        right, keys, salt_counts, _as_list(right_key), own="_right", other="_left"
    )
    right_salted = right_salted.drop("_left_slices", "_right_slices").withColumn(
        "_matched", F.lit(True)
    )
    return (
        left_salted.repartition(num_partitions, *salted_keys)
        .join(
            right_salted.repartition(num_partitions, *salted_keys), salted_keys, "left"
        )
        .filter("_matched OR _right_slices = 1")
        .drop(
            "_left_slice", "_right_slice", "_left_slices", "_right_slices", "_matched"
        )
    )


def many_to_one_outer_join(
    facts: DataFrame, dimension: DataFrame, on: Keys
) -> DataFrame:
    """Full outer join of `facts`, which may repeat keys, with a `dimension` that has one row per key.

    Spark can neither broadcast a full outer join nor split its skewed partitions, so this unions a
    lookup join with the unmatched rows of `dimension`.
    """
    keys = _as_list(on)
    unmatched = dimension.join(facts.select(*keys).distinct(), keys, "left_anti")
    return union_all([lookup_join(facts, dimension, keys), unmatched])


def _as_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _filter_by_keys(
    rows: DataFrame, materialized_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    lookup_keys = broadcast_if_small(
        materialized_df.select(F.struct(*keys).alias("_listed_key"))
    )
    return rows.join(lookup_keys, F.struct(*keys) == F.col("_listed_key"), how)


def _compute_salt_counts(key_sizes: DataFrame, pairs_per_cell: int) -> DataFrame:
    """Compute each side's salt count for the hottest keys. If both sides are large, their bucket sizes match."""

    def salt_count_sql(side: str, other: str) -> str:
        rows_per_salt = (
            f"greatest({isqrt(pairs_per_cell):d}, {pairs_per_cell:d} / {other}_rows)"
        )
        return f"least(ceil({side}_rows / {rows_per_salt}), {MAX_SALTS_PER_KEY:d}) AS _{side}_slices"

    hot_keys = (
        key_sizes.filter(F.col("pairs") > pairs_per_cell)
        .orderBy(F.desc("pairs"))
        .limit(MAX_SALTED_KEYS)
    )
    return materialize(
        hot_keys.selectExpr(
            "_sliced_key",
            salt_count_sql("left", "right"),
            salt_count_sql("right", "left"),
        ),
        "slices",
    )


def _estimate_partition_count(key_sizes: DataFrame) -> int:
    """Return a partition count that covers the output size, all cores and the session's shuffle setting."""
    spark = key_sizes.sparkSession
    shuffle_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    shuffle_partitions = int(
        shuffle_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    total_pairs = key_sizes.agg(F.sum("pairs")).collect()[0][0]
    return max(
        int(total_pairs // PAIRS_PER_TASK),
        2 * spark.sparkContext.defaultParallelism,
        shuffle_partitions,
    )


def _salt_and_replicate(
    rows: DataFrame,
    keys: list[str],
    salt_counts: DataFrame,
    row_key: list[str],
    *,
    own: str,
    other: str,
) -> DataFrame:
    """Assign each row a salt for its own side and replicate it for every salt of the other side.

    The salt is a hash of the row key rather than a random number, so a task retried after executor loss
    sends every row to the same partition. Keys are compared as structs so that null keys can be salted too.
    """
    return (
        rows.join(
            F.broadcast(salt_counts), F.struct(*keys) == F.col("_sliced_key"), "left"
        )
        .drop("_sliced_key")
        .withColumns(
            {
                f"{side}_slices": F.greatest(f"{side}_slices", F.lit(1))
                for side in (own, other)
            }
        )
        .withColumn(f"{own}_slice", F.pmod(F.xxhash64(*row_key), f"{own}_slices"))
        .withColumn(
            f"{other}_slice", F.expr(f"explode(sequence(0L, {other}_slices - 1))")
        )
    )
