"""Extract valid pages from a log of API responses.

A request's final response is the one with the highest `response_id`. A chain is the sequence of pages for
one resource, run and shard. It stops before the first failed or empty page, or after the first page marked
as last. Pages up to the stop are valid; later ones were prefetched and are discarded.

Each body is parsed once, in the task that reads it. Chains are then resolved from per-page metadata using
aggregations and joins, so a long chain is never collected into a single task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.classify import case_when
from milepost.functions.json_values import (
    quote_numeric_literals,
    parse_leniently,
    parse_value,
)
from milepost.functions.text import null_if_empty
from milepost.operators.joins import lookup_join
from milepost.operators.layout import with_column_computed_once, spread
from milepost.operators.snapshots import newest
from milepost.sources.scratch import materialize

CHAIN_KEYS = ("resource", "run", "shard")
CURSOR_RESOURCE = "deals"
OFFSET_SUFFIX = "/search"


def is_cursor_paged() -> Column:
    """Match cursor-paginated CRM responses. Items are in `results`, and all but the last page have a next cursor."""
    return F.col("resource") == CURSOR_RESOURCE


def is_offset_paged() -> Column:
    """Match offset-paginated PM responses. Items are top-level or in `data` or `items`; the last page is not full."""
    return F.col("resource").endswith(OFFSET_SUFFIX)


def is_paged() -> Column:
    """Match paginated responses, as opposed to responses for a single id."""
    return is_cursor_paged() | is_offset_paged()


def with_items(responses: DataFrame, fields: str) -> DataFrame:
    """Parse page bodies, using `fields` as the record schema.

    Adds a `failed` flag, the page's `items` (with null for non-object items), and `after`, the cursor
    for the next page.
    """
    items_type = f"array<struct<{fields}>>"
    envelope = {
        "results": items_type,
        "data": items_type,
        "items": items_type,
        "paging": "struct<next:struct<after:string>>",
    }
    is_success = F.col("status") < 400
    is_array = is_offset_paged() & F.col("body").rlike(r"\A\s*+\[")
    array_items = F.try_variant_get(
        parse_value(quote_numeric_literals("body", items_type)), "$", items_type
    )
    parsed = with_column_computed_once(
        responses, "bare", F.when(is_success & is_array, array_items)
    )
    parsed = with_column_computed_once(
        parsed,
        "envelope",
        F.when(is_success & ~is_array, parse_leniently("body", envelope)),
    )
    item_cases = [
        (is_cursor_paged(), F.col("envelope.results")),
        (F.isnotnull("bare"), F.col("bare")),
        (F.array_size("envelope.data") > 0, F.col("envelope.data")),
        (F.lit(True), F.col("envelope.items")),
    ]
    return parsed.select(
        *responses.columns,
        F.expr("bare IS NULL AND envelope IS NULL AS failed"),
        case_when(item_cases).alias("items"),
        null_if_empty("envelope.paging.next.after").alias("after"),
    )


def get_final_responses(
    responses: DataFrame, resource: str, fields: Mapping[str, str]
) -> DataFrame:
    """Return the final response per `run` and `request_id` for a resource that is fetched by id.

    `answer` holds the given fields of the response body, and is null if the request failed.
    """
    resource_responses = responses.filter(
        (F.col("resource") == resource) & F.isnotnull("request_id")
    )
    parsed_body = F.when(F.col("status") < 400, parse_leniently("body", fields))
    parsed = resource_responses.select(
        "request_id", "run", "response_id", parsed_body.alias("answer")
    )
    return newest(parsed, ["request_id", "run"]).drop("response_id")


def repartition_page_responses(responses: DataFrame) -> DataFrame:
    """Filter to paginated responses and repartition small inputs across all cores."""
    return spread(responses.filter(is_paged()), "response_id")


def with_page_ending(parsed: DataFrame) -> DataFrame:
    """Return each response's page keys, `items`, `records` count and `ending`, given the columns of `with_items`.

    `ending` is 'failed', 'empty' or 'last' if the page would stop its chain, and null otherwise.
    """
    item_count = F.expr("coalesce(array_size(items), 0)")
    is_last = F.when(is_cursor_paged(), F.isnull("after")).otherwise(
        item_count < F.col("page_size")
    )
    ending = case_when(
        [(F.col("failed"), "failed"), (item_count == 0, "empty"), (is_last, "last")]
    )
    record_count = F.expr("coalesce(array_size(array_compact(items)), 0) AS records")
    return parsed.select(
        *CHAIN_KEYS,
        "page_no",
        "response_id",
        ending.alias("ending"),
        record_count,
        "items",
    )


def build_page_index(responses: DataFrame) -> DataFrame:
    """Aggregate `with_page_ending` output per page: `attempts` and the final `response_id`, `ending` and `records`."""
    final_response = F.max(F.struct("response_id", "ending", "records")).alias("answer")
    pages = responses.groupBy(*CHAIN_KEYS, "page_no").agg(
        final_response, F.count("*").alias("attempts")
    )
    return pages.select(*CHAIN_KEYS, "page_no", "answer.*", "attempts")


def materialize_page_index(responses: DataFrame) -> DataFrame:
    """Build and materialize the page index of a response log when the records themselves are not needed."""
    return materialize(
        build_page_index(
            with_page_ending(
                with_items(repartition_page_responses(responses), "id string")
            )
        ),
        "pages",
    )


def find_chain_stops(pages: DataFrame) -> DataFrame:
    """Return the `stop_page` and `stop_reason` of each terminated chain in a page index."""
    return (
        pages.filter("ending IS NOT NULL")
        .groupBy(*CHAIN_KEYS)
        .agg(
            F.min("page_no").alias("stop_page"),
            F.min_by("ending", "page_no").alias("stop_reason"),
        )
    )


def with_chain_stop(pages: DataFrame) -> DataFrame:
    """Add each chain's `stop_page` and `stop_reason`, and a per-page `is_valid` flag, to a page index."""
    is_valid = "stop_page IS NULL OR page_no < stop_page OR (page_no = stop_page AND stop_reason = 'last')"
    return lookup_join(pages, find_chain_stops(pages), CHAIN_KEYS).withColumn(
        "is_valid", F.expr(is_valid)
    )


def summarize_chains(pages: DataFrame) -> DataFrame:
    """Summarize each chain in a page index: stop page and reason, valid pages, records, discarded pages and retries."""
    return (
        with_chain_stop(pages)
        .groupBy(
            *CHAIN_KEYS,
            F.coalesce("stop_reason", F.lit("open")).alias("stop_reason"),
            "stop_page",
        )
        .agg(
            F.count_if("is_valid").alias("valid_pages"),
            F.expr("sum(if(is_valid, records, 0)) AS records"),
            F.expr("count_if(page_no > stop_page) AS void_pages"),
            F.expr("sum(attempts - 1) AS retries"),
        )
    )


def explode_valid_records(responses: DataFrame) -> DataFrame:
    """Explode materialized `with_page_ending` output into one row per `record` on a valid page, with its `pos`.

    Nearly all responses are valid, so anti joining on the few invalid ids avoids shuffling the records.
    """
    valid_pages = with_chain_stop(build_page_index(responses)).filter("is_valid")
    non_empty = responses.filter("records > 0")
    invalid_ids = materialize(
        non_empty.select("response_id").join(valid_pages, "response_id", "left_anti"),
        "void-answers",
    )
    valid_responses = non_empty.join(invalid_ids, "response_id", "left_anti")
    return valid_responses.selectExpr(
        *CHAIN_KEYS, "page_no", "posexplode(items) AS (pos, record)"
    ).filter("record IS NOT NULL")


def extract_page_records(responses: DataFrame, fields: str) -> DataFrame:
    """Extract the records on the valid pages of a response log, each as a struct of the given fields."""
    return explode_valid_records(
        materialize(
            with_page_ending(with_items(repartition_page_responses(responses), fields)),
            "answers",
        )
    )
