"""Customer segmentation by engagement, using k-means."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.times import REPORT_TIME
from milepost.models.training import MAX_ITERATIONS, require_convergence
from milepost.plans.workload import customer_engagement
from milepost.session import run_concurrently
from milepost.sources.scratch import materialize

log = logging.getLogger(__name__)

ENGAGEMENT_COUNTS = ("contacts", "completed_tasks", "open_tasks", "overdue_tasks")


def with_features(rows: DataFrame, counts: Sequence[str]) -> DataFrame:
    """Add `features`: log1p of each count column, standardized over all rows. Constant columns map to 0."""
    log_cols = [F.log1p(column) for column in counts]
    stats = rows.agg(
        *(
            F.struct(F.avg(value), F.stddev_pop(value), F.min(value) < F.max(value))
            for value in log_cols
        )
    )
    z_scores = [
        (value - mean) / stddev if has_variance else F.lit(0.0)
        for value, (mean, stddev, has_variance) in zip(log_cols, stats.first())
    ]
    return rows.withColumn("features", array_to_vector(F.array(*z_scores)))


def assign_segments(
    rows: DataFrame, counts: Sequence[str], num_segments: int = 4, starts: int = 3
) -> DataFrame:
    """Add `segment` from the lowest-cost of `starts` k-means runs, since one run can reach a poor local optimum.

    Many customers have identical counts, so k-means runs on distinct points weighted by frequency.
    """
    rows = materialize(rows, "engagement")
    if rows.isEmpty():
        return rows.withColumn("segment", F.lit(0))
    points = with_features(rows, counts)
    weighted = materialize(
        points.groupBy("features").agg(F.count("*").cast("double").alias("weight")),
        "points",
    )

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_segments,
            seed=seed,
            weightCol="weight",
            predictionCol="segment",
            tol=0.01,
        )
        model = kmeans.setMaxIter(MAX_ITERATIONS).fit(weighted)
        require_convergence(model.summary.numIter, "segments")
        return model

    best = min(
        run_concurrently(rows.sparkSession, fit, range(starts)),
        key=lambda model: model.summary.trainingCost,
    )
    return best.transform(points).drop("features")


def segment_profiles(segmented: DataFrame, counts: Sequence[str]) -> DataFrame:
    """Return the number of customers and the mean of each count column per segment."""
    means = [F.avg(column).alias(f"mean_{column}") for column in counts]
    return segmented.groupBy("segment").agg(F.count("*").alias("customers"), *means)


def segment_customers(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Cluster the customers in implementation into four segments, and log each segment's size and means."""
    engagement = customer_engagement(spark, data_dir, as_of).select(
        "pm_company_id", *ENGAGEMENT_COUNTS
    )
    segmented = assign_segments(engagement, ENGAGEMENT_COUNTS)
    for profile in sorted(segment_profiles(segmented, ENGAGEMENT_COUNTS).collect()):
        log.info("customer segment: %s", profile.asDict())
    return segmented
