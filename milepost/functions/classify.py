"""Business rules for classifying task titles, fleet sizes and dates."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

OTHER = "Other"
UNKNOWN = "Unknown"

# Milestone types mapped to LIKE patterns for the lowercased task title. The first match wins.
TITLE_RULES = {
    "CS Handoff": ("%cs handoff%", "%customer success handoff%"),
    "Welcome Call": ("%welcome%call%", "%discovery call%", "%kickoff%", "%kick-off%"),
    "Welcome Email": ("%welcome%email%",),
    "IM Assignment": ("%im assignment%", "%implementation manager%"),
    "Project Plan": ("%project plan%",),
    "Data Pull": (
        "%data import%",
        "%data cut%",
        "%data complete%",
        "%data pull%",
        "%data extract%",
    ),
    "Data Sign Off": ("%data sign%", "%data approval%"),
    "Training": ("%training%",),
    "Go Live": ("%go live%", "%go-live%", "%golive%"),
    "Sales Handoff": ("%sales handoff%",),
}

# The nine onboarding milestones in their expected order, mapped to their date columns.
MILESTONE_DATES = {
    "Welcome Email": "welcome_email_date",
    "IM Assignment": "im_assignment_date",
    "Welcome Call": "welcome_call_date",
    "Project Plan": "project_plan_date",
    "Data Pull": "data_pull_date",
    "Training": "training_date",
    "Data Sign Off": "data_signoff_date",
    "Go Live": "golive_date",
    "CS Handoff": "cs_handoff_date",
}

# Implementation statuses from most to least advanced, mapped to the date column each one requires.
STATUS_DATES = {
    "Complete": "cs_handoff_date",
    "Go Live Complete": "golive_date",
    "In Progress": "welcome_call_date",
    "Started": "welcome_email_date",
    "Pending Start": "close_date",
}

# Fleet-size cohorts mapped to their inclusive upper bound on daily routes. The largest cohort is unbounded.
COHORT_LIMITS = {"1-2 trucks": 2, "3-14 trucks": 14, "15-49 trucks": 49}
LARGEST_COHORT = "50+ trucks"


def case_when(cases: Iterable[tuple[Column, object]], default: object = None) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs; a null condition is treated as false."""
    expr = None
    for condition, value in cases:
        expr = F.when(condition, value) if expr is None else expr.when(condition, value)
    return F.lit(default) if expr is None else expr.otherwise(default)


def matches_like_pattern(text: Column, pattern: str) -> Column:
    """Check whether the whole string matches a LIKE pattern in which only % and _ are special."""
    is_match = text.like(pattern.replace("\\", "\\\\"))
    literals = [part for part in pattern.replace("_", "%").split("%") if part]
    if len(literals) > 1:
        # Spark evaluates these patterns as regexes; a substring prefilter avoids that cost for most rows.
        return text.contains(max(literals, key=len)) & is_match
    return is_match


def milestone_type(
    lower_title: Column, rules: Mapping[str, Sequence[str]] = TITLE_RULES
) -> Column:
    """Classify a lowercased task title as a milestone type, defaulting to 'Other'."""
    cases = (
        (
            reduce(
                or_,
                (matches_like_pattern(lower_title, pattern) for pattern in patterns),
            ),
            label,
        )
        for label, patterns in rules.items()
    )
    return case_when(cases, OTHER)


def milestone_status(completed_at: Column, status_state: Column) -> Column:
    """Derive a task's status. A completion timestamp takes precedence over the state, which is case-sensitive."""
    return (
        F.when(completed_at.isNotNull() | (status_state == "done"), "Completed")
        .when(status_state == "in_progress", "In Progress")
        .otherwise("Not Started")
    )


def size_cohort(daily_routes: Column) -> Column:
    """Return the fleet-size cohort. Zero and negative sizes map to the smallest cohort; null maps to 'Unknown'."""
    bounded_cases = [
        (daily_routes <= limit, cohort) for cohort, limit in COHORT_LIMITS.items()
    ]
    return case_when(
        [*bounded_cases, (daily_routes.isNotNull(), LARGEST_COHORT)], UNKNOWN
    )


def customer_stage(pm_company_id: Column | str) -> Column:
    """Return 'Implementation' if the customer has a PM company id, otherwise 'Sales Only'."""
    return F.when(F.isnotnull(pm_company_id), "Implementation").otherwise("Sales Only")


def implementation_status() -> Column:
    """Return the most advanced status whose date column is not null."""
    return case_when(
        ((F.isnotnull(date_col), status) for status, date_col in STATUS_DATES.items()),
        UNKNOWN,
    )


def presence(date: str) -> Column:
    """Replace a non-null date with true, since the implementation status depends only on which dates are set."""
    return F.when(F.isnotnull(date), True).alias(date)


def is_overdue(
    completed_at: Column | str, due_date: Column | str, as_of: datetime
) -> Column:
    """Check whether a task is still open after its due date; never returns null."""
    now = F.lit(as_of)
    return F.isnull(completed_at) & (F.coalesce(due_date, now) < now)
