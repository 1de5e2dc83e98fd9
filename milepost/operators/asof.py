"""An as-of join that avoids both a per-key cross join and sorting all of a key's rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.operators.joins import union_all


def asof_join(
    events: DataFrame, versions: DataFrame, on: str, time: str, period: str = "minute"
) -> DataFrame:
    """Add a `version` struct to each event: the latest `versions` row for its join key at or before the event time.

    Timestamp ties are broken by the greatest values in the other columns of `versions`, and events with no match
    get null. Each key's timeline is partitioned into periods that are scanned independently. Each period starts
    from a version carried forward by a second window, which processes only one row per key and period.
    """
    value_cols = [name for name in versions.columns if name not in (on, time)]
    changes = (
        versions.dropna(subset=[on, time])
        .groupBy(on, time)
        .agg(F.max(F.struct(time, *value_cols)).alias("version"))
    )
    timeline = union_all([events.withColumn("is_event", F.lit(True)), changes])
    timeline = timeline.withColumn("period", F.date_trunc(period, time))

    prior_periods_window = (
        Window.partitionBy(on)
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    period_start_versions = (
        timeline.groupBy(on, "period")
        .agg(F.max("version").alias("version"))
        .withColumn("version", F.max("version").over(prior_periods_window))
    )
    within_period_window = Window.partitionBy(on, "period").orderBy(
        F.asc_nulls_first(time)
    )
    return (
        union_all([timeline, period_start_versions])
        .withColumn("version", F.max("version").over(within_period_window))
        .filter("is_event")
        .select(*events.columns, "version")
    )
