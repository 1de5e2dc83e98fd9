"""Graph and similarity reports: identity clusters, linked list groups, staff handoffs and CRM link suggestions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.text import null_if_empty, strip
from milepost.operators.components import connected_components
from milepost.operators.joins import lookup_join, semi_join, union_all
from milepost.operators.layout import with_column_computed_once
from milepost.operators.pagerank import pagerank
from milepost.operators.similarity import similarity_join
from milepost.plans import silver
from milepost.sources.scratch import materialize
from milepost.sources.tables import InputTables

MIN_NAME_SIMILARITY = 0.7


def _node(node_type: str, value: Column | str) -> Column:
    return F.concat(F.lit(f"{node_type}:"), value)


def _edges(df: DataFrame, node: Column, neighbour: Column) -> DataFrame:
    return df.select(node.alias("node"), neighbour.alias("neighbour")).dropna()


def build_identity_clusters(
    crm_companies: DataFrame, pm_companies: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Assign every CRM and PM company to a cluster connected by CRM ids, domains and contact emails."""
    crm_node = _node("crm", "crm_company_id")
    pm_node = _node("pm", "pm_company_id")
    domain_node, email_node = (
        _node(name, null_if_empty(F.lower(strip(name)))) for name in ("domain", "email")
    )
    edges = union_all(
        [
            _edges(
                semi_join(pm_companies, crm_companies, "crm_company_id"),
                pm_node,
                crm_node,
            ),
            _edges(crm_companies, crm_node, domain_node),
            _edges(
                semi_join(contacts, pm_companies, "pm_company_id"), pm_node, email_node
            ),
        ]
    )
    nodes = union_all(
        [
            crm_companies.select(crm_node.alias("node")),
            pm_companies.select(pm_node.alias("node")),
        ]
    )
    aggregations = (
        F.min("node").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
    )
    return connected_components(nodes, edges, *aggregations).withColumnRenamed(
        "node", "member"
    )


def build_list_groups(lists: DataFrame, tasks: DataFrame) -> DataFrame:
    """Assign every list to a connected component, linking lists that are referenced by the same task.

    Tasks that reference the same set of lists are deduplicated, so the graph does not grow with the task count.
    """
    list_ids_sql = "sort_array(array_distinct(array_compact(flatten(array_compact(array(list_ids, foreign_list_ids))))))"
    list_refs = (
        with_column_computed_once(tasks, "named", F.expr(list_ids_sql))
        .filter("size(named) > 1")
        .select("named")
        .distinct()
        .withColumn("tie", F.sha2(F.to_json("named"), 224))
        .select("tie", F.explode("named").alias("list_id"))
    )
    valid_refs = semi_join(list_refs, lists, "list_id")
    aggregations = (
        F.min("list_id").alias("group_id"),
        F.count("*").alias("group_lists"),
        F.count_distinct("project_id").alias("group_projects"),
    )
    nodes = lists.select(
        "list_id", "project_id", _node("list", "list_id").alias("node")
    )
    edges = _edges(valid_refs, _node("list", "list_id"), _node("tie", "tie"))
    return connected_components(nodes, edges, *aggregations).drop("project_id", "node")


def compute_handoff_rank(users: DataFrame, tasks: DataFrame) -> DataFrame:
    """Compute each user's count of tasks `received` from other users and PageRank `score` in the handoff graph."""
    staff = materialize(users.selectExpr("user_id AS node"), "staff")
    handoffs = (
        tasks.selectExpr("created_by_user_id AS source", "assigned_user_id AS target")
        .filter("source != target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    handoffs = semi_join(handoffs, staff.toDF("source"), "source")
    handoffs = materialize(
        semi_join(handoffs, staff.toDF("target"), "target"), "handoffs"
    )
    received_counts = handoffs.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("received")
    )
    ranked = pagerank(staff, handoffs).join(received_counts, "node", "left")
    return ranked.selectExpr(
        "node AS user_id", "coalesce(received, 0) AS received", "score"
    )


def build_link_suggestions(
    pm_companies: DataFrame,
    crm_companies: DataFrame,
    min_similarity: float = MIN_NAME_SIMILARITY,
) -> DataFrame:
    """Return all similarly named CRM companies for each PM company without a valid CRM id."""
    normalized_name = F.regexp_replace(
        F.lower("company_name"), r"[^\p{L}\p{Nd}]+", ""
    ).alias("text")
    crm_ids = crm_companies.selectExpr("crm_company_id", "true AS is_linked")
    unlinked = lookup_join(pm_companies, crm_ids, "crm_company_id").filter(
        "is_linked IS NULL"
    )
    pairs = similarity_join(
        unlinked.select(F.col("pm_company_id").alias("id"), normalized_name),
        crm_companies.select(F.col("crm_company_id").alias("id"), normalized_name),
        min_similarity,
    )
    return pairs.toDF("pm_company_id", "crm_company_id", "similarity")


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the CRM and PM company records that belong to the same customer group."""
    tables = InputTables(spark, data_dir)
    return build_identity_clusters(
        silver.CRM_COMPANIES.load(tables, "crm_company_id", "domain"),
        silver.PM_COMPANIES.load(tables, "pm_company_id", "crm_company_id"),
        silver.COMPANY_USERS.load(tables, "company_user_id", "pm_company_id", "email"),
    )


def linked_list_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group project lists that share tasks and therefore must be planned together."""
    tables = InputTables(spark, data_dir)
    tasks = silver.TASKS.load(tables, "list_ids", "foreign_list_ids")
    return build_list_groups(silver.LISTS.load(tables, "list_id", "project_id"), tasks)


def staff_handoff_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score staff by PageRank over task handoffs to identify the people onboarding depends on."""
    tables = InputTables(spark, data_dir)
    tasks = silver.TASKS.load(tables, "created_by_user_id", "assigned_user_id")
    return compute_handoff_rank(silver.USERS.load(tables, "user_id"), tasks)


def suggest_company_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest CRM matches by name similarity for PM companies whose CRM link is missing or invalid."""
    tables = InputTables(spark, data_dir)
    return build_link_suggestions(
        silver.PM_COMPANIES.load(
            tables, "pm_company_id", "crm_company_id", "company_name"
        ),
        silver.CRM_COMPANIES.load(tables, "crm_company_id", "company_name"),
    )
