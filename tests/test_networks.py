from collections import Counter

import pytest

from milepost.plans import networks
from tests import brute_force
from tests.brute_force import group_by
from tests.helpers import assert_same_rows, run_crosscheck_sql


def group_members_by_value(rows, column, get_member_id):
    """Group member IDs by the trimmed, lowercased value of `column`, skipping null and blank values."""
    groups = group_by(rows, lambda row: (row[column] or "").strip(" \t\r\n").lower())
    return [
        [get_member_id(row) for row in group]
        for value, group in groups.items()
        if value
    ]


def test_identity_clusters(spark, data_dir):
    crm = run_crosscheck_sql("current_crm_companies", data_dir)
    pm = run_crosscheck_sql("current_pm_companies", data_dir)
    contacts = run_crosscheck_sql("silver_pm_company_users", data_dir)
    clusters = brute_force.components(
        [f"crm:{row['id']}" for row in crm] + [f"pm:{row['id']}" for row in pm],
        [(f"pm:{row['id']}", f"crm:{row['crm_id']}") for row in pm]
        + group_members_by_value(crm, "domain", lambda row: f"crm:{row['id']}")
        + group_members_by_value(
            contacts, "email", lambda row: f"pm:{row['pm_company_id']}"
        ),
    )
    expected = [
        (member, min(cluster), len(cluster)) for member, cluster in clusters.items()
    ]
    assert_same_rows(networks.customer_identity_clusters(spark, data_dir), expected)


def test_list_groups(spark, data_dir):
    project_by_list = {
        row["id"]: row["subject_id"]
        for row in run_crosscheck_sql("current_lists", data_dir)
    }
    linked_ids = [
        (row["list_ids"] or []) + (row["foreign_list_ids"] or [])
        for row in run_crosscheck_sql("current_tasks", data_dir)
    ]
    expected = [
        (
            list_id,
            min(group),
            len(group),
            len({project_by_list[member] for member in group} - {None}),
        )
        for list_id, group in brute_force.components(
            project_by_list, linked_ids
        ).items()
    ]
    assert_same_rows(networks.linked_list_groups(spark, data_dir), expected)


def test_handoff_rank(spark, data_dir):
    users = [row["user_id"] for row in run_crosscheck_sql("silver_pm_users", data_dir)]
    pairs = [
        (row["created_by_user_id"], row["assigned_user_id"])
        for row in run_crosscheck_sql("current_tasks", data_dir)
    ]
    edges = [
        (src, dst, 1)
        for src, dst in pairs
        if src != dst and src in users and dst in users
    ]
    ranked = networks.staff_handoff_rank(spark, data_dir).collect()
    in_degrees = Counter(dst for _, dst, _ in edges)
    assert_same_rows(
        [row[:2] for row in ranked], [(user, in_degrees[user]) for user in users]
    )
    assert {row.user_id: row.score for row in ranked} == pytest.approx(
        brute_force.pagerank(users, edges), rel=1e-7
    )


def test_link_suggestions(spark, data_dir):
    def normalize_names(rows):
        return {
            row["id"]: "".join(
                char
                for char in (row["name"] or "").lower()
                if char.isalpha() or char.isdecimal()
            )
            for row in rows
        }

    crm = normalize_names(run_crosscheck_sql("current_crm_companies", data_dir))
    unlinked = normalize_names(
        row
        for row in run_crosscheck_sql("current_pm_companies", data_dir)
        if row["crm_id"] not in crm
    )
    assert_same_rows(
        networks.suggest_company_links(spark, data_dir),
        brute_force.find_similar_pairs(unlinked, crm, 0.7),
    )
