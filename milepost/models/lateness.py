"""Prediction of the probability that a task misses its due date, using features known at planning time."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.times import REPORT_TIME, days_between
from milepost.models.training import (
    MAX_ITERATIONS,
    TRAINING_CUTOFF,
    require_convergence,
    split_by_cutoff,
    save_and_reload_model,
)
from milepost.plans.milestones import load_typed_tasks
from milepost.sources.tables import InputTables

log = logging.getLogger(__name__)

PLANNING_COLUMNS = (
    "created_at",
    "due_date",
    "task_type_id",
    "project_stage_id",
    "assigned_user_id",
)
ROC_BINS = 10_000


def with_outcome(tasks: DataFrame, as_of: datetime) -> DataFrame:
    """Filter to tasks with a creation time that were due before `as_of`, and add the `was_late` label."""
    due_tasks = tasks.filter(
        F.isnotnull("created_at") & (F.col("due_date") < F.lit(as_of))
    )
    return due_tasks.withColumn(
        "was_late", F.expr("completed_at IS NULL OR completed_at > due_date")
    )


def with_features(typed_tasks: DataFrame) -> DataFrame:
    """Add `features` from the type of work, the bucketed time allowed and the assignee."""
    bucket = F.floor(
        3 * F.log1p(F.greatest(days_between("created_at", "due_date"), F.lit(0)))
    ).cast("string")
    inputs = {
        "time_allowed": bucket,
        "time_allowed_for_milestone": F.concat_ws("/", "milestone_type", bucket),
    }
    categorical_columns = [
        *inputs,
        "milestone_type",
        "task_type_id",
        "project_stage_id",
        "assigned_user_id",
    ]
    hasher = FeatureHasher(
        inputCols=categorical_columns, outputCol="features", numFeatures=1 << 14
    )
    return hasher.transform(typed_tasks.withColumns(inputs)).drop(*inputs)


def score(model: LogisticRegressionModel, typed_tasks: DataFrame) -> DataFrame:
    """Add `late_probability`."""
    probability = vector_to_array(F.col("probability"))[1].alias("late_probability")
    return model.transform(with_features(typed_tasks)).select(
        *typed_tasks.columns, probability
    )


def predict_lateness(
    tasks: DataFrame, cutoff: datetime, model_dir: str | None = None
) -> DataFrame:
    """Train a `was_late` classifier on tasks created before `cutoff` and score later ones."""
    history_df, test_df = split_by_cutoff(tasks, "created_at", cutoff)
    if history_df.isEmpty():
        return test_df.withColumn("late_probability", F.lit(0.5))
    train_df = with_features(history_df).withColumn(
        "label", F.col("was_late").cast("double")
    )
    # Without standardization, regularization shrinks rare categories the most, such as a new assignee.
    regression = LogisticRegression(
        family="binomial", regParam=0.001, standardization=False, tol=1e-3
    )
    model = regression.setMaxIter(MAX_ITERATIONS).fit(train_df)
    require_convergence(model.summary.totalIterations, "late-tasks")
    return score(
        save_and_reload_model(model, tasks.sparkSession, "late-tasks", model_dir),
        test_df,
    )


def area_under_roc(scored: DataFrame) -> float | None:
    """Approximate ROC AUC from a histogram of scores. Return None unless both classes are present."""
    histogram = scored.groupBy(F.floor(F.col("late_probability") * ROC_BINS)).agg(
        F.count_if("was_late"), F.count_if(~F.col("was_late"))
    )
    concordant_pairs = total_late = total_on_time = 0
    for _, late_count, on_time_count in sorted(histogram.collect()):
        concordant_pairs += late_count * (total_on_time + on_time_count / 2)
        total_late += late_count
        total_on_time += on_time_count
    return (
        concordant_pairs / (total_late * total_on_time)
        if total_late and total_on_time
        else None
    )


def predict_late_tasks(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Score recent tasks by their probability of missing the due date, and log the ROC AUC."""
    tasks = load_typed_tasks(
        InputTables(spark, data_dir), "task_id", "completed_at", *PLANNING_COLUMNS
    )
    examples = with_outcome(tasks, as_of).select(
        "task_id", "was_late", "milestone_type", *PLANNING_COLUMNS
    )
    scored = predict_lateness(examples, cutoff, model_dir).select(
        "task_id", "was_late", "late_probability"
    )
    log.info("late tasks: area under the ROC curve %s", area_under_roc(scored))
    return scored
