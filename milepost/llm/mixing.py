"""Weighted source mixing with exact word budgets.

A source's budget consists of full epochs plus a remainder. Its documents are range-partitioned and sorted by a
seeded hash key, and prefix sums of their sizes locate the cutoff key where the remainder is exhausted. Only keys
and sizes are sorted: texts are selected against one cutoff per source, and a large source spans many partitions.

A document's size is its word count, split on ASCII whitespace; null text has size 0 and is never sampled.
A null source is treated like any other. Duplicate rows are each counted and sampled, and null IDs are allowed.
The output is deterministic for the same rows and seed, regardless of partitioning. Empty input returns no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.llm.frames import (
    temp_column_name,
    sanitized_text,
    with_text_columns,
    workspace,
)
from milepost.llm.words import tokenize_whitespace
from milepost.operators.layout import broadcast_if_small
from milepost.sources.scratch import Store, materialize

BUDGET_RATIO = 1.5
MAX_EPOCHS = 2


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, with sources in code point order and nulls last."""
    sources = (
        documents.select("source")
        .distinct()
        .select("*", F.isnull("source").alias("is_null"))
    )
    with workspace(documents.sparkSession, "weights") as store:
        ranked = _with_prefix_sums(
            sources.withColumn("size", F.lit(1)), [], ["is_null", "source"], store
        )
        weight = F.get(
            F.lit([float(weight) for weight in cycle]),
            (F.col("before") % len(cycle)).cast("int"),
        )
        return materialize(ranked.select("source", weight.alias("weight")), "weights")


def allocate_word_budget(
    documents: DataFrame,
    weights: DataFrame,
    *,
    budget_share: float = BUDGET_RATIO,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Add `size`, `source_size`, the source's `target`, and `taken` (words sampled from the document over all epochs).

    The budget is `budget_share` times the total word count, split across sources by `weight`. Sources without
    a positive weight get nothing, and multiple weights for a source are summed. Each target is capped at
    `max_epochs` times the source's size, and the excess is redistributed to the other sources. Each source
    contributes exactly its target, rounded to a whole word. Existing columns with these four names are replaced.
    """
    sized_docs = with_text_columns(
        documents,
        lambda texts: {"size": tokenize_whitespace(texts).counts},
        "size bigint",
    )
    sort_key = F.xxhash64(F.lit(seed), "doc_id", sanitized_text())
    with workspace(documents.sparkSession, "mixing") as store:
        key_sizes = sized_docs.groupBy(
            _source_key().alias("source"), sort_key.alias("key")
        )
        key_sizes = store(
            key_sizes.agg(F.sum("size").alias("size"), F.count("*").alias("copies"))
        )
        budgets = _compute_source_budgets(
            key_sizes, weights, budget_share, max_epochs, store
        )
        cutoffs = materialize(
            _find_cutoff_keys(
                _with_prefix_sums(key_sizes, ["source"], ["key"], store), budgets
            ),
            "cuts",
        )

    cutoff_col = temp_column_name()
    cutoff = F.col(cutoff_col)
    cutoffs_by_source = broadcast_if_small(
        cutoffs.select(F.struct("*").alias(cutoff_col))
    )
    joined = sized_docs.join(cutoffs_by_source, _source_key() == cutoff["source"])

    def with_allocation(df: DataFrame, preceding_copies: Column) -> DataFrame:
        size = F.col("size")
        words_at_cutoff = F.least(
            F.greatest(cutoff["words_left"] - preceding_copies * size, F.lit(0)), size
        )
        partial_epoch_words = (
            F.when(sort_key < cutoff["key"], size)
            .when(sort_key == cutoff["key"], words_at_cutoff)
            .otherwise(0)
        )
        allocated_words = cutoff["epochs"] * size + partial_epoch_words
        return df.withColumns(
            {
                "source_size": cutoff["source_size"],
                "target": cutoff["target"],
                "taken": allocated_words,
            }
        ).drop(cutoff_col)

    if cutoffs.filter("copies > 1").isEmpty():
        return with_allocation(joined, F.lit(0))
    is_at_cutoff = sort_key.eqNullSafe(cutoff["key"])
    row_number_col = temp_column_name()
    ranked_ties = _with_source_row_number(joined.filter(is_at_cutoff), row_number_col)
    return with_allocation(joined.filter(~is_at_cutoff), F.lit(0)).union(
        with_allocation(ranked_ties, F.col(row_number_col)).drop(row_number_col)
    )


def mix(documents: DataFrame, weights: DataFrame, **budget_options: float) -> DataFrame:
    """Return the mixed corpus with the columns of `documents`, passing `budget_options` to `allocate_word_budget`.

    A document appears once per epoch in which it is sampled. At most one row per source is truncated, after
    the word that exhausts the budget; its `n_chars` column, if present, is updated to the new length.
    """
    wrapped = documents.select("doc_id", "text", "source", F.struct("*").alias("row"))
    allocated = allocate_word_budget(wrapped, weights, **budget_options).filter(
        "taken > 0"
    )
    # Replace each word's last character with a marker. Offsets are preserved, so one search finds the nth word's end.
    marked_text = F.regexp_replace(
        F.translate("text", "#", "_"), r"[^\x20\x09-\x0D](?![^\x20\x09-\x0D])", "#"
    )
    length = (
        F.length(
            F.call_function(
                "substring_index", marked_text, F.lit("#"), F.col("words").cast("int")
            )
        )
        + 1
    )
    truncated_row = F.col("row").withField("text", F.left("text", length))
    if "n_chars" in documents.columns:
        truncated_row = truncated_row.withField(
            "n_chars", length.cast(documents.schema["n_chars"].dataType)
        )
    epochs = allocated.selectExpr(
        "text", "row", "size", "explode(sequence(taken, 1, -size)) AS words"
    )
    output_row = F.when(F.col("words") < F.col("size"), truncated_row).otherwise(
        F.col("row")
    )
    return epochs.select(output_row.alias("row")).select("row.*")


def _source_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("name"))


def _with_prefix_sums(
    df: DataFrame, group_cols: list[str], order_cols: list[str], store: Store
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `size` within each group.

    Sums are computed within each range partition, and only the partition totals are combined.
    """
    partitioned = store(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "range", F.spark_partition_id()
        )
    )
    partition_totals = partitioned.groupBy(*group_cols, "range").agg(
        F.sum("size").alias("size")
    )
    offsets = partition_totals.select(
        *group_cols, "range", _preceding_size_sum(group_cols, ["range"]).alias("base")
    )
    local_sums = partitioned.withColumn(
        "before", _preceding_size_sum([*group_cols, "range"], order_cols)
    )
    return (
        local_sums.join(offsets, [*group_cols, "range"])
        .withColumn("before", F.expr("base + before"))
        .drop("range", "base")
    )


def _preceding_size_sum(group_cols: list[str], order_cols: list[str]) -> Column:
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("size").over(window) - F.col("size")


def _compute_source_budgets(
    key_sizes: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_epochs: int,
    store: Store,
) -> DataFrame:
    """Compute each source's size and target, splitting the target into full `epochs` and a `remainder` of words.

    The rate (words per unit of weight) is increased until no additional source reaches its cap.
    """
    sizes = key_sizes.selectExpr("source", "size", "0D AS weight")
    positive_weights = weights.filter("weight > 0").select(
        _source_key(), F.lit(0), F.col("weight").cast("double")
    )
    aggregates = (F.sum("size").alias("source_size"), F.sum("weight").alias("weight"))
    sources = store(sizes.union(positive_weights).groupBy("source").agg(*aggregates))

    max_words = F.col("source_size") * max_epochs
    weight = F.col("weight")
    rate, next_rate = -1.0, 0.0
    while next_rate is not None and next_rate > rate:
        rate = next_rate
        is_capped = max_words <= weight * rate
        remaining_budget = F.sum("source_size") * budget_share - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        next_rate = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).collect()[0][0]
    return sources.withColumn("target", F.least(max_words, weight * rate)).selectExpr(
        "source",
        "source_size",
        "target",
        "bigint(round(target)) div greatest(source_size, 1) AS epochs",
        "bigint(round(target)) % greatest(source_size, 1) AS remainder",
    )


def _find_cutoff_keys(prefix_sums: DataFrame, budgets: DataFrame) -> DataFrame:
    """Add to each budget the cutoff `key` that exhausts its remainder, with that key's `copies` and `words_left`."""
    joined = prefix_sums.join(broadcast_if_small(budgets), "source").withColumn(
        "words_left", F.expr("remainder - before")
    )
    cutoffs = joined.filter("words_left BETWEEN 1 AND size")
    return budgets.join(
        cutoffs.select("source", "key", "copies", "words_left"), "source", "left"
    )


def _with_source_row_number(df: DataFrame, output_col: str) -> DataFrame:
    """Add a zero-based row number per source, ordered by content hash. Handles any number of identical rows."""
    row_struct = F.struct("*")
    wrapped = df.select(
        _source_key().alias("source"),
        F.xxhash64(row_struct.cast("string")).alias("contents"),
        F.monotonically_increasing_id().alias("serial"),
        F.lit(1).alias("size"),
        row_struct.alias("row"),
    )
    with workspace(df.sparkSession, "ties") as store:
        numbered = _with_prefix_sums(
            store(wrapped), ["source"], ["contents", "serial"], store
        )
        return materialize(
            numbered.select("row.*", F.col("before").alias(output_col)), "ties"
        )
