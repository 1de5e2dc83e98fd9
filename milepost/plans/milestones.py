"""Classify tasks as onboarding milestones and derive milestone dates for each customer."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from milepost.functions.classify import (
    MILESTONE_DATES,
    OTHER,
    TITLE_RULES,
    case_when,
    matches_like_pattern,
    milestone_type,
)
from milepost.functions.text import normalize_whitespace
from milepost.operators.layout import with_column_computed_once
from milepost.plans import silver
from milepost.sources.scratch import materialize
from milepost.sources.tables import InputTables

RULES_PER_PASS = 250


def with_milestone_type(
    tasks: DataFrame, rules: Mapping[str, Sequence[str]] = TITLE_RULES
) -> DataFrame:
    """Add a `milestone_type` column by matching `task_title` against the rules."""
    lowercased = tasks.withColumn("lower_title", F.lower("task_title"))
    typed_tasks = with_column_computed_once(
        lowercased, "milestone_type", milestone_type(F.col("lower_title"), rules)
    )
    return typed_tasks.drop("lower_title")


def load_typed_tasks(tables: InputTables, *columns: str) -> DataFrame:
    """Load the given columns of the current tasks, followed by `task_title` and `milestone_type`."""
    return with_milestone_type(silver.TASKS.load(tables, *columns, "task_title"))


def filter_milestone_tasks(typed_tasks: DataFrame) -> DataFrame:
    return typed_tasks.filter(F.col("milestone_type") != OTHER)


def pivot_milestone_dates(
    typed_tasks: DataFrame,
    group_keys: Sequence[str] = ("pm_company_id",),
    dates: Mapping[str, str] = MILESTONE_DATES,
) -> DataFrame:
    """Return the latest completion time of each milestone in `dates` for every company with a milestone task."""
    latest_completions = [
        F.expr(
            f"max(completed_at) FILTER (WHERE milestone_type = '{label}') AS {date_col}"
        )
        for label, date_col in dates.items()
    ]
    return (
        filter_milestone_tasks(typed_tasks)
        .groupBy(*group_keys)
        .agg(*latest_completions)
    )


def classify_by_rules(
    tasks: DataFrame, rules: DataFrame, rules_per_pass: int = RULES_PER_PASS
) -> DataFrame:
    """Add the label and priority of each task's first matching rule as `milestone_type` and `rule_priority`.

    The rules are compiled into one CASE expression to avoid shuffling tasks or cross joining them with the
    rules. A table of more than `rules_per_pass` rules is applied in batches, in priority order.
    """
    null_rule = F.lit(None).cast("struct<label:string,priority:bigint>")
    classified = tasks.withColumns(
        {"lower_title": F.lower("task_title"), "rule": null_rule}
    )
    for batch_index, batch in enumerate(_iter_rule_batches(rules, rules_per_pass)):
        if batch_index:
            classified = materialize(classified, "classified-tasks")
        cases = ((_rule_matches(rule), _rule_outcome(rule)) for rule in batch)
        classified = classified.withColumn("rule", F.coalesce("rule", case_when(cases)))
    return classified.select(
        *tasks.columns,
        F.coalesce("rule.label", F.lit(OTHER)).alias("milestone_type"),
        F.col("rule.priority").alias("rule_priority"),
    )


def _iter_rule_batches(rules: DataFrame, batch_size: int) -> Iterator[list[Row]]:
    remaining = rules
    while batch := remaining.orderBy("priority").take(batch_size):
        yield batch
        if len(batch) < batch_size:
            return
        remaining = rules.filter(F.col("priority") > batch[-1].priority)


def _rule_matches(rule: Row) -> Column:
    title_matches = (
        F.lit(True)
        if rule.title_pattern is None
        else matches_like_pattern(F.col("lower_title"), rule.title_pattern)
    )
    return (
        title_matches
        if rule.type_id is None
        else (F.col("task_type_id") == rule.type_id) & title_matches
    )


def _rule_outcome(rule: Row) -> Column:
    return F.struct(
        F.lit(rule.label).alias("label"), F.expr(f"{rule.priority:d}L AS priority")
    )


def rank_unclassified_titles(typed_tasks: DataFrame, top_n: int = 50) -> DataFrame:
    """Return the `top_n` unclassified titles by company count, normalising case and whitespace."""
    title_counts = (
        typed_tasks.filter(F.col("milestone_type") == OTHER)
        .groupBy(normalize_whitespace(F.lower("task_title")).alias("title"))
        .agg(
            F.count_distinct("pm_company_id").alias("companies"),
            F.count("*").alias("tasks"),
        )
        .filter("title != ''")
    )
    order_by = [F.desc("companies"), F.desc("tasks"), "title"]
    rank = F.row_number().over(Window.orderBy(*order_by))
    return title_counts.orderBy(*order_by).limit(top_n).select(rank.alias("place"), "*")


def task_milestone_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every current task using the built-in title rules."""
    return load_typed_tasks(InputTables(spark, data_dir), "task_id")


def milestones_by_mapping_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every current task using the onboarding team's rules table."""
    tables = InputTables(spark, data_dir)
    tasks = silver.TASKS.load(tables, "task_id", "task_title", "task_type_id")
    classified = classify_by_rules(tasks, tables.milestone_rules())
    return classified.select("task_id", "milestone_type", "rule_priority")


def unclassified_title_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 50 most widely used titles that match no built-in rule, as candidates for new rules."""
    return rank_unclassified_titles(
        load_typed_tasks(InputTables(spark, data_dir), "pm_company_id")
    )
