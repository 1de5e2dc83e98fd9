"""CRM extraction: parse captured API responses and write won deals and their companies to the landing zone."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.entities import CRM_COMPANIES, CRM_DEALS, TEXT, to_ddl
from milepost.functions.classify import case_when
from milepost.functions.text import null_safe_isin, null_if_empty, record_url
from milepost.functions.times import days, parse_close_date, run_time
from milepost.operators.joins import lookup_join
from milepost.operators.paging import (
    get_final_responses,
    is_cursor_paged,
    extract_page_records,
)
from milepost.plans.landing import publish_rows
from milepost.sources.landing import LandingZone
from milepost.sources.scratch import materialize
from milepost.sources.tables import InputTables

log = logging.getLogger(__name__)

# Properties requested from the CRM, and the object type codes used in its record URLs.
DEAL_PROPERTIES = (
    "dealname",
    "amount",
    "implementation_cost",
    "daily_routes",
    "closedate",
    "createdate",
    "dealstage",
    "pipeline",
    "lastmodifieddate",
)
COMPANY_PROPERTIES = (
    "name",
    "domain",
    "current_software",
    "createdate",
    "lastmodifieddate",
)
DEAL_TYPE = "0-3"
COMPANY_TYPE = "0-2"
WON_STAGE = "closedwon"

VERDICTS = ("no_closedate", "too_old", "not_won", "kept")


@dataclass(frozen=True)
class CrmSettings:
    """The lookback window for won deals and the base URL of the account's CRM records."""

    lookback_days: int = 540
    link_base: str = "https://crm.example/contacts/7001"


def deal_verdict(
    closedate: Column, dealstage: Column, as_of: Column, lookback_days: int
) -> Column:
    """Return the first qualification rule that a deal fails, or 'kept'. Future close dates are allowed."""
    closed_at = parse_close_date(closedate)
    rejection_rules = [
        (closed_at.isNull(), "no_closedate"),
        (closed_at < as_of - days(lookback_days), "too_old"),
        (~F.lower(dealstage).eqNullSafe(WON_STAGE), "not_won"),
    ]
    return case_when(rejection_rules, "kept")


def classify_deals(
    responses: DataFrame, settings: CrmSettings = CrmSettings()
) -> DataFrame:
    """Return every deal on a valid page, with flattened properties and its `verdict` as of the run time."""
    properties_ddl = to_ddl(dict.fromkeys(DEAL_PROPERTIES, TEXT))
    records = extract_page_records(
        responses.filter(is_cursor_paged()),
        f"id string, properties struct<{properties_ddl}>",
    )
    verdict = deal_verdict(
        F.col("closedate"), F.col("dealstage"), run_time("run"), settings.lookback_days
    )
    flattened_df = records.select("run", "record.id", "record.properties.*")
    return flattened_df.withColumn("verdict", verdict)


def build_qualification_funnel(
    classified_df: DataFrame, responses: DataFrame
) -> DataFrame:
    """Count scanned deals, in total and by verdict, for each run that requested deals."""
    counts = classified_df.groupBy("run").agg(
        F.count("*").alias("scanned"),
        *(
            F.expr(f"count_if(verdict = '{verdict}') AS {verdict}")
            for verdict in VERDICTS
        ),
    )
    return (
        responses.filter(is_cursor_paged())
        .select("run")
        .distinct()
        .join(counts, "run", "left")
        .fillna(0)
    )


def associations(responses: DataFrame) -> DataFrame:
    """Return the first `company_id` and the `companies` count (null on failure) per `run` and requested deal `id`."""
    final_responses = get_final_responses(
        responses, "associations", {"results": "array<struct<toObjectId:string>>"}
    )
    return final_responses.select(
        "run",
        F.col("request_id").alias("id"),
        null_if_empty(F.get("answer.results.toObjectId", 0)).alias("company_id"),
        F.expr(
            "if(answer IS NULL, NULL, coalesce(array_size(answer.results), 0L)) AS companies"
        ),
    )


def build_deal_records(
    classified_df: DataFrame,
    responses: DataFrame,
    settings: CrmSettings = CrmSettings(),
) -> DataFrame:
    """Return each qualified deal with its first associated company and the URLs of both records."""
    qualified_df = classified_df.filter("verdict = 'kept'")
    return lookup_join(qualified_df, associations(responses), ["id", "run"]).select(
        "run",
        "id",
        "company_id",
        record_url(settings.link_base, DEAL_TYPE, "id").alias("deal_url"),
        record_url(settings.link_base, COMPANY_TYPE, "company_id").alias("company_url"),
        *DEAL_PROPERTIES,
    )


def build_company_fetch_results(
    deals: DataFrame, responses: DataFrame, settings: CrmSettings = CrmSettings()
) -> DataFrame:
    """Return the companies referenced by each run's deals, keyed by the requested id, with a `fetched` flag."""
    properties_ddl = to_ddl(dict.fromkeys(COMPANY_PROPERTIES, TEXT))
    final_responses = get_final_responses(
        responses, "companies", {"properties": f"struct<{properties_ddl}>"}
    )
    company_ids = (
        deals.filter("company_id IS NOT NULL")
        .selectExpr("company_id AS request_id", "run")
        .distinct()
    )
    return company_ids.join(final_responses, ["request_id", "run"], "left").select(
        "run",
        F.col("request_id").alias("id"),
        record_url(settings.link_base, COMPANY_TYPE, "request_id").alias("company_url"),
        "answer.properties.*",
        F.isnotnull("answer").alias("fetched"),
    )


def find_association_issues(
    classified_df: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return each run's qualified deals that land with no company, or with only the first of several."""
    issue_rules = [
        (F.isnull("was_asked"), "not_asked"),
        (F.isnull("companies"), "failed"),
        (F.isnull("company_id"), "no_company"),
        (F.col("companies") > 1, "several_companies"),
    ]
    qualified_df = (
        classified_df.filter("verdict = 'kept' AND id IS NOT NULL")
        .select("id", "run")
        .distinct()
    )
    return (
        qualified_df.join(
            associations(responses).withColumn("was_asked", F.lit(True)),
            ["id", "run"],
            "left",
        )
        .select(
            "run",
            F.col("id").alias("deal_id"),
            case_when(issue_rules).alias("issue"),
            "company_id",
            "companies",
        )
        .filter("issue IS NOT NULL")
    )


def extract_deals(
    responses: DataFrame, zone: LandingZone, settings: CrmSettings = CrmSettings()
) -> DataFrame:
    """Land each run's recently won deals, log its funnel counts and return the landed records."""
    classified_df = classify_deals(responses, settings)
    deals = materialize(build_deal_records(classified_df, responses, settings), "deals")
    publish_rows(deals, CRM_DEALS, zone)
    for counts in sorted(
        build_qualification_funnel(classified_df, responses).collect()
    ):
        log.info("deals: %s", counts.asDict())
    return deals


def extract_companies(
    deals: DataFrame,
    responses: DataFrame,
    zone: LandingZone,
    settings: CrmSettings = CrmSettings(),
) -> DataFrame:
    """Land the companies of extracted deals under the same run ids. Failed fetches are logged and skipped."""
    fetch_results = materialize(
        build_company_fetch_results(deals, responses, settings), "companies"
    )
    companies = fetch_results.filter("fetched").drop("fetched")
    publish_rows(companies, CRM_COMPANIES, zone)
    failures = (
        fetch_results.filter("NOT fetched")
        .groupBy("run")
        .agg(F.count("*"), F.min("id"))
    )
    for run, count, example_id in sorted(failures.collect()):
        log.warning(
            "run %s: %d companies could not be fetched, such as %s",
            run,
            count,
            example_id,
        )
    return companies


def extract_crm(
    responses: DataFrame, zone: LandingZone, settings: CrmSettings = CrmSettings()
) -> DataFrame:
    """Run the full CRM extraction, deals first, and return the landed companies."""
    companies = extract_companies(
        extract_deals(responses, zone, settings), responses, zone, settings
    )
    for row in responses.filter(is_cursor_paged()).select("run").distinct().collect():
        zone.note_finished(CRM_DEALS.source, row.run)
    return companies


def filter_unfinished_runs(responses: DataFrame, zone: LandingZone) -> DataFrame:
    """Return the responses of runs that `extract_crm` has not completed, whether or not they had records to land."""
    finished_runs = zone.finished_runs(CRM_DEALS.source)
    return responses.filter(~null_safe_isin(F.col("run"), finished_runs))


def crm_extract_deals(
    spark: SparkSession,
    data_dir: str,
    landing_root: str | None = None,
    settings: CrmSettings = CrmSettings(),
) -> DataFrame:
    """Extract recently won deals from the captured pages, land them by run and return them."""
    return extract_deals(
        InputTables(spark, data_dir).responses(),
        LandingZone(spark, landing_root),
        settings,
    )


def crm_extract_companies(
    spark: SparkSession,
    data_dir: str,
    landing_root: str | None = None,
    settings: CrmSettings = CrmSettings(),
) -> DataFrame:
    """Land the won deals, then only the companies they reference, and return those companies."""
    return extract_crm(
        InputTables(spark, data_dir).responses(),
        LandingZone(spark, landing_root),
        settings,
    )


def deal_qualification_funnel(
    spark: SparkSession, data_dir: str, settings: CrmSettings = CrmSettings()
) -> DataFrame:
    """Report the number of deals scanned, kept and rejected (by first failing rule) per extraction run."""
    responses = InputTables(spark, data_dir).responses()
    return build_qualification_funnel(classify_deals(responses, settings), responses)


def deal_association_audit(
    spark: SparkSession, data_dir: str, settings: CrmSettings = CrmSettings()
) -> DataFrame:
    """Report won deals whose customer in the journey is missing or ambiguous, with the reason."""
    responses = InputTables(spark, data_dir).responses()
    return find_association_issues(classify_deals(responses, settings), responses)
