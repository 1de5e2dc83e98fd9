"""Extraction run reports: pagination chain outcomes, record counts and retry overhead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.operators.paging import summarize_chains, is_paged, materialize_page_index
from milepost.sources.tables import InputTables


def summarize_runs(chains: DataFrame) -> DataFrame:
    """Aggregate pagination chain outcomes per run and resource, and add run-level totals."""
    resource_stats = chains.groupBy("run", "resource").agg(
        F.sum("records").alias("records"),
        F.count("*").alias("chains"),
        F.expr("count_if(stop_reason = 'failed') AS failed_chains"),
    )
    run_window = Window.partitionBy("run")
    return resource_stats.withColumn(
        "succeeded", F.col("failed_chains") == 0
    ).withColumns(
        {
            "run_records": F.sum("records").over(run_window),
            "run_endpoints": F.count("*").over(run_window),
            "run_succeeded": F.count_if("succeeded").over(run_window),
        }
    )


def summarize_retries(responses: DataFrame) -> DataFrame:
    """Summarize retry counts, outcomes and elapsed time per run and resource.

    A request counts as refused based on the HTTP status of its final response, so no response body is read.
    """
    request_key = F.when(is_paged(), F.concat_ws("/", "shard", "page_no")).otherwise(
        F.col("request_id")
    )
    request_stats = responses.groupBy("run", "resource", request_key).agg(
        F.count("*").alias("attempts"),
        F.expr("max_by(status, response_id) >= 400 AS is_refused"),
        F.expr(
            "unix_micros(max(fetched_at)) - unix_micros(min(fetched_at)) AS microseconds"
        ),
    )
    return request_stats.groupBy("run", "resource").agg(
        F.count("*").alias("requests"),
        F.expr("count_if(attempts > 1) AS retried"),
        F.expr("count_if(attempts > 1 AND NOT is_refused) AS recovered"),
        F.expr("count_if(attempts = 1 AND is_refused) AS refused_without_retry"),
        F.max("attempts").alias("most_attempts"),
        F.expr("sum(microseconds / 1e6) AS retry_seconds"),
    )


def paging_stop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where and why each pagination chain ended, to detect runs published with incomplete data."""
    return summarize_chains(
        materialize_page_index(InputTables(spark, data_dir).responses())
    )


def extraction_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's record counts, per endpoint and in total, and the number of endpoints without failures."""
    return summarize_runs(paging_stop_audit(spark, data_dir))


def request_retry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retry overhead and recovered requests per run and resource, to tune the request rate and backoff."""
    return summarize_retries(InputTables(spark, data_dir).responses())
