"""Task workload reports by staff member, day, list and customer."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.functions.classify import is_overdue
from milepost.functions.times import REPORT_TIME, days_between
from milepost.plans import silver
from milepost.plans.marts import explode_distinct
from milepost.plans.milestones import load_typed_tasks
from milepost.sources.tables import InputTables


def _count_overdue_tasks(as_of: datetime) -> Column:
    return F.count_if(is_overdue("completed_at", "due_date", as_of)).alias(
        "overdue_tasks"
    )


def _count_open_tasks() -> Column:
    return F.count_if(F.isnull("completed_at")).alias("open_tasks")


def compute_staff_workload(
    tasks: DataFrame, users: DataFrame, as_of: datetime
) -> DataFrame:
    """Aggregate workload and average completion time per assignee, grouping unassigned tasks into one row."""
    workload = tasks.groupBy("assigned_user_id").agg(
        F.count("*").alias("tasks"),
        _count_open_tasks(),
        _count_overdue_tasks(as_of),
        F.count_distinct("pm_company_id").alias("customers"),
        F.avg(days_between("created_at", "completed_at")).alias("avg_days_to_complete"),
    )
    assignees = users.selectExpr(
        "user_id AS assigned_user_id", "full_name AS assigned_to"
    )
    return workload.join(assignees, "assigned_user_id", "left").select(
        *assignees.columns, *workload.columns[1:]
    )


def compute_daily_backlog(typed_tasks: DataFrame, as_of: datetime) -> DataFrame:
    """Compute tasks opened and closed, backlog and rolling 7-day closures per milestone type and day before `as_of`."""
    last_day = F.to_date(F.lit(as_of - timedelta(microseconds=1)))
    opened_event = "struct(date(created_at) AS calendar_day, 1 AS opened, 0 AS closed)"
    closed_event = (
        "struct(date(if(completed_at < created_at, created_at, completed_at)) AS calendar_day, "
        "0 AS opened, 1 AS closed)"
    )
    daily_counts = (
        typed_tasks.filter(F.col("created_at") < F.lit(as_of))
        .selectExpr("milestone_type", f"inline(array({opened_event}, {closed_event}))")
        .filter(F.col("calendar_day") <= last_day)
        .groupBy("milestone_type", F.col("calendar_day").alias("busy_day"))
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    )
    # There is now one row per type and day, so each window partition is bounded by the number of days.
    type_window = Window.partitionBy("milestone_type")
    gap_fill_end = F.coalesce(
        F.date_sub(F.lead("busy_day").over(type_window.orderBy("busy_day")), 1),
        last_day,
    )
    daily_window = type_window.orderBy("calendar_day")
    return (
        daily_counts.withColumn("quiet_until", gap_fill_end)
        .withColumn("calendar_day", F.explode(F.sequence("busy_day", "quiet_until")))
        .selectExpr(
            "milestone_type",
            "calendar_day",
            "if(calendar_day = busy_day, opened, 0) AS opened",
            "if(calendar_day = busy_day, closed, 0) AS closed",
        )
        .withColumns(
            {
                "backlog": F.sum(F.expr("opened - closed")).over(daily_window),
                "closed_7_days": F.sum("closed").over(
                    daily_window.rowsBetween(-6, Window.currentRow)
                ),
            }
        )
    )


def compute_list_progress(
    lists: DataFrame, tasks: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute task counts and completion metrics for every list, including lists with no tasks."""
    task_metrics = (
        explode_distinct(tasks, "list_ids", "list_id")
        .groupBy("list_id")
        .agg(
            F.count("*").alias("tasks"),
            F.count("completed_at").alias("completed_tasks"),
            _count_overdue_tasks(as_of),
            F.expr("count(completed_at) / count(*) AS completed_share"),
            F.max("completed_at").alias("last_completed_at"),
        )
    )
    lists_with_metrics = lists.select("list_id", "list_name").join(
        task_metrics, "list_id", "left"
    )
    return lists_with_metrics.fillna(0, ["tasks", "completed_tasks", "overdue_tasks"])


def engagement(
    companies: DataFrame, contacts: DataFrame, tasks: DataFrame, as_of: datetime
) -> DataFrame:
    """Summarize contacts, completed, open and overdue tasks, and recent activity per PM company."""
    created_at, completed_at = (
        F.when(F.col(name) < F.lit(as_of), F.col(name))
        for name in ("created_at", "completed_at")
    )
    task_metrics = tasks.groupBy("pm_company_id").agg(
        F.count("completed_at").alias("completed_tasks"),
        _count_open_tasks(),
        _count_overdue_tasks(as_of),
        F.count_if(completed_at >= F.lit(as_of - timedelta(days=30))).alias(
            "completed_30_days"
        ),
        F.max(F.greatest(created_at, completed_at)).alias("last_activity_at"),
    )
    contact_counts = contacts.groupBy("pm_company_id").agg(
        F.count("*").alias("contacts")
    )
    company_ids = companies.select("pm_company_id")
    return (
        company_ids.join(contact_counts, "pm_company_id", "left")
        .join(task_metrics, "pm_company_id", "left")
        .fillna(0)
    )


def assignee_workload(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return total, open and overdue tasks, customers served and average days to complete per assignee."""
    tables = InputTables(spark, data_dir)
    tasks = silver.TASKS.load(
        tables,
        "assigned_user_id",
        "pm_company_id",
        "created_at",
        "completed_at",
        "due_date",
    )
    return compute_staff_workload(tasks, silver.USERS.load(tables), as_of)


def daily_task_backlog(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return daily counts of tasks opened, closed and still open per milestone type, with rolling 7-day closures."""
    return compute_daily_backlog(
        load_typed_tasks(InputTables(spark, data_dir), "created_at", "completed_at"),
        as_of,
    )


def list_progress(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return progress metrics for every project list."""
    tables = InputTables(spark, data_dir)
    tasks = silver.TASKS.load(tables, "list_ids", "completed_at", "due_date")
    return compute_list_progress(
        silver.LISTS.load(tables, "list_id", "list_name"), tasks, as_of
    )


def customer_engagement(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return health indicators for each customer in implementation."""
    tables = InputTables(spark, data_dir)
    return engagement(
        silver.PM_COMPANIES.load(tables, "pm_company_id"),
        silver.COMPANY_USERS.load(tables, "pm_company_id"),
        silver.TASKS.load(
            tables, "pm_company_id", "created_at", "completed_at", "due_date"
        ),
        as_of,
    )
