"""Command-line interface for scheduled and interactive use: python -m milepost COMMAND ..."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.catalog import jobs
from milepost.entities import RAW_ENTITIES, Entity, to_ddl
from milepost.plans import gate, publishing, raw_reports, refresh, retention, silver
from milepost.plans.crm_extract import CrmSettings, extract_crm, filter_unfinished_runs
from milepost.plans.landing import build_load_report
from milepost.plans.marks import sync_pm
from milepost.session import build_session
from milepost.sources.landing import LandingZone
from milepost.sources.raw import MAX_BAD_LINES, register_tables_with_undeclared_fields
from milepost.sources.tables import InputTables
from milepost.sources.warehouse import Warehouse
from milepost.streaming.following import follow_journey
from milepost.streaming.ingest import IngestedTables
from milepost.streaming.running import read_inbox, start

Arguments = argparse.Namespace

SILVER_GROUPS = {
    "crm": silver.CRM_TABLES,
    "pm": silver.PM_TABLES,
    "custom-fields": silver.CUSTOM_FIELD_TABLES,
}
LINE_REPORTS = {
    "bad-lines": raw_reports.bad_lines,
    "preview": raw_reports.preview,
    "drift": raw_reports.field_drift,
    "columns": raw_reports.infer_columns,
    "schemas": lambda lines_df: raw_reports.build_table_schemas(
        raw_reports.infer_columns(lines_df)
    ),
}


def utc_time(text: str) -> datetime:
    """Parse an ISO date, an ISO timestamp or 'now', assuming UTC when no offset is given."""
    timestamp = (
        datetime.now(timezone.utc) if text == "now" else datetime.fromisoformat(text)
    )
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


OPTIONS = {
    "job": {"help": "a name that the 'jobs' command lists"},
    "tables": {"choices": SILVER_GROUPS, "help": "which silver tables"},
    "report": {"choices": LINE_REPORTS, "help": "what to show"},
    "query": {
        "help": "a SELECT over views such as silver_pm_tasks, gold_fact_deals or view_customer_journey_summary"
    },
    "--data-dir": {"help": "the folder of the input tables"},
    "--landing-root": {"help": "the root of the landing zone"},
    "--warehouse-dir": {"help": "the folder of the stored tables"},
    "--archive-dir": {"help": "the folder of the table of archived runs"},
    "--namespace": {"help": "the catalog namespace that gold is published in"},
    "--runs-to-keep": {
        "type": int,
        "default": 1,
        "help": "how many committed runs of each entity stay landed",
    },
    "--entity": {"help": "an entity's name in the landing zone, such as tasks_search"},
    "--model-dir": {"help": "the folder that models are saved under"},
    "--inbox": {
        "help": "Parquet files arrive under its crm_deals, crm_companies, pm_companies and pm_tasks"
    },
    "--checkpoint": {"help": "the folder in which the stream saves its progress"},
    "--output": {"help": "the Parquet folder to write"},
    "--every": {"help": "keep running, at an interval such as '5 minutes'"},
    "--as-of": {
        "type": utc_time,
        "help": "the time that reports take as now: an ISO time or 'now'",
    },
    "--cutoff": {
        "type": utc_time,
        "help": "models learn from what began before this time",
    },
    "--run": {
        "help": "one run, such as 20250701T140002Z; it is extracted even if it has landed"
    },
    "--lookback-days": {
        "type": int,
        "default": CrmSettings.lookback_days,
        "help": "how long won deals are kept",
    },
    "--link-base": {
        "default": CrmSettings.link_base,
        "help": "the address under which the CRM shows records",
    },
    "--max-bad-lines": {
        "type": int,
        "default": MAX_BAD_LINES,
        "help": "the budget of bad lines per run",
    },
    "--min-row-share": {
        "type": float,
        "default": 0.0,
        "help": "refuse to shrink a table below this share of its rows",
    },
    "--with-extras": {
        "action": "store_true",
        "help": "also store optional columns such as due dates",
    },
}


def extract_crm_command(spark: SparkSession, args: Arguments) -> None:
    """Extract recently won deals and their companies from pending CRM runs into the landing zone."""
    responses_df = InputTables(spark, args.data_dir).responses()
    zone = LandingZone(spark, args.landing_root)
    selected_df = (
        responses_df.filter(F.col("run") == args.run)
        if args.run
        else filter_unfinished_runs(responses_df, zone)
    )
    extract_crm(selected_df, zone, CrmSettings(args.lookback_days, args.link_base))


def extract_pm_command(spark: SparkSession, args: Arguments) -> DataFrame:
    """Extract uncommitted PM runs into the landing zone and advance the high-water marks."""
    tables = InputTables(spark, args.data_dir)
    zone = LandingZone(spark, args.landing_root)
    return sync_pm(
        tables.responses(),
        zone,
        Warehouse(spark, args.warehouse_dir),
        tables.sync_marks(),
    )


def check_landing_command(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count the valid and malformed lines in each landed run."""
    return build_load_report(LandingZone(spark, args.landing_root), args.max_bad_lines)


def inspect_landing_command(spark: SparkSession, args: Arguments) -> DataFrame:
    """Profile landed files: malformed lines, a sample record per entity, schema drift or inferred types."""
    return LINE_REPORTS[args.report](
        LandingZone(spark, args.landing_root).read_entities(RAW_ENTITIES)
    )


def reveal_landing_command(spark: SparkSession, args: Arguments) -> None:
    """Rename landed files and directories that start with '_' or '.' so that Spark can read them."""
    for path in LandingZone(spark, args.landing_root).reveal_hidden_files():
        print(path)


def archive_landing_command(spark: SparkSession, args: Arguments) -> None:
    """Move superseded runs from the landing zone to an archive table and print their directories."""
    zone = LandingZone(spark, args.landing_root)
    archive = retention.RunArchive(spark, args.archive_dir)
    for archived_run in retention.archive_runs(zone, archive, args.runs_to_keep):
        print(archived_run.folder)


def restore_run_command(spark: SparkSession, args: Arguments) -> None:
    """Restore an archived run to the landing zone."""
    retention.RunArchive(spark, args.archive_dir).restore(
        args.entity, args.run, args.landing_root
    )


def raw_sql_command(spark: SparkSession, args: Arguments) -> DataFrame:
    """Query raw views such as raw_pm_tasks, which include undeclared fields."""
    register_tables_with_undeclared_fields(LandingZone(spark, args.landing_root))
    return spark.sql(args.query)


def gate_silver_command(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load new runs into a group of silver tables, blocking runs below the minimum row-count ratio (default 0.5)."""
    raw_dfs = refresh.raw_inputs(
        InputTables(spark, args.data_dir), SILVER_GROUPS[args.tables]
    )
    return gate.apply_quality_gate(
        raw_dfs,
        Warehouse(spark, args.warehouse_dir),
        args.min_row_share or gate.MIN_ROW_SHARE,
    )


def publish_command(spark: SparkSession, args: Arguments) -> None:
    """Publish the current gold tables and the journey view to the catalog."""
    publishing.publish_gold(Warehouse(spark, args.warehouse_dir), args.namespace)


def refresh_command(spark: SparkSession, args: Arguments) -> DataFrame:
    """Refresh silver and gold from the latest committed runs in the landing zone."""
    zone = LandingZone(spark, args.landing_root)
    warehouse = Warehouse(spark, args.warehouse_dir)
    refresh.refresh_from_landing(
        zone, warehouse, args.max_bad_lines, args.min_row_share
    )
    return refresh.count_gold(warehouse)


def refresh_silver_command(spark: SparkSession, args: Arguments) -> DataFrame:
    """Refresh one group of silver tables from the raw input tables."""
    raw_dfs = refresh.raw_inputs(
        InputTables(spark, args.data_dir), SILVER_GROUPS[args.tables]
    )
    silver_tables = refresh.refresh_silver(
        raw_dfs,
        Warehouse(spark, args.warehouse_dir),
        args.with_extras,
        args.min_row_share,
    )
    return refresh.account_for_rows(raw_dfs, silver_tables)


def refresh_gold_command(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rebuild the star schema from the stored silver tables."""
    warehouse = Warehouse(spark, args.warehouse_dir)
    refresh.refresh_gold(warehouse)
    return refresh.count_gold(warehouse)


def journey_command(spark: SparkSession, args: Arguments) -> DataFrame:
    """Read the customer journey from the stored gold tables."""
    return refresh.stored_journey(Warehouse(spark, args.warehouse_dir))


def sql_command(spark: SparkSession, args: Arguments) -> DataFrame:
    """Query the stored tables and the journey view."""
    refresh.register_tables(Warehouse(spark, args.warehouse_dir))
    return spark.sql(args.query)


def superseded_command(spark: SparkSession, args: Arguments) -> None:
    """Print the directories of superseded and orphaned table versions, for a retention policy to expire."""
    warehouse = Warehouse(spark, args.warehouse_dir)
    for table in warehouse.tables():
        for location in warehouse.superseded(table):
            print(location)


def _ingested_tables(spark: SparkSession, args: Arguments) -> IngestedTables:
    return IngestedTables(spark, f"{args.warehouse_dir}/raw/ingested")


def ingest_command(spark: SparkSession, args: Arguments) -> DataFrame:
    """Append newly landed files to typed raw tables and quarantine malformed lines."""
    tables = _ingested_tables(spark, args)
    start(
        tables.job(LandingZone(spark, args.landing_root)), args.checkpoint, args.every
    ).awaitTermination()
    return tables.load_counts()


def follow_command(spark: SparkSession, args: Arguments) -> None:
    """Refresh silver and gold whenever raw rows are ingested or arrive in an inbox directory."""

    def read_entity_stream(entity: Entity) -> DataFrame:
        if args.inbox:
            return read_inbox(
                spark, f"{args.inbox}/{entity.name}", to_ddl(entity.raw_columns)
            )
        return _ingested_tables(spark, args).stream(entity)

    silver_tables = silver.JOURNEY_TABLES if args.inbox else refresh.SILVER_TABLES
    job = follow_journey(
        {table: read_entity_stream(table.entity) for table in silver_tables},
        Warehouse(spark, args.warehouse_dir),
    )
    start(job, args.checkpoint, args.every).awaitTermination()


def run_command(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a built-in job or report on the input tables."""
    job = jobs().get(args.job)
    if job is None:
        raise SystemExit(f"there is no job {args.job!r}; the 'jobs' command lists them")
    option_names = ("warehouse_dir", "landing_root", "model_dir", "as_of", "cutoff")
    job_kwargs = {
        name: getattr(args, name)
        for name in option_names
        if getattr(args, name) is not None
    }
    if unsupported := sorted(
        job_kwargs.keys() - inspect.signature(job).parameters.keys()
    ):
        raise SystemExit(
            f"{args.job} does not take --{unsupported[0].replace('_', '-')}"
        )
    return job(spark, args.data_dir, **job_kwargs)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="milepost", description="Follow customers from sale to go-live."
    )
    parser.add_argument(
        "--master", help="the Spark master, such as local[8]; by default spark-submit's"
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="COMMAND")
    subparsers.add_parser("jobs", help="List the ready-made jobs and reports.")

    def add_command(
        name: str, command: Callable, required: str, optional: str = ""
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command, output=None)
        for option in required.split():
            subparser.add_argument(
                option,
                **OPTIONS[option],
                **({"required": True} if "--" in option else {}),
            )
        for option in optional.split():
            subparser.add_argument(option, **OPTIONS[option])

    add_command(
        "extract-crm",
        extract_crm_command,
        "--data-dir --landing-root",
        "--run --lookback-days --link-base",
    )
    add_command(
        "extract-pm", extract_pm_command, "--data-dir --landing-root --warehouse-dir"
    )
    add_command(
        "check-landing",
        check_landing_command,
        "--landing-root",
        "--max-bad-lines --output",
    )
    add_command(
        "inspect-landing", inspect_landing_command, "report --landing-root", "--output"
    )
    add_command("reveal-landing", reveal_landing_command, "--landing-root")
    add_command(
        "archive-landing",
        archive_landing_command,
        "--landing-root --archive-dir",
        "--runs-to-keep",
    )
    add_command(
        "restore-run",
        restore_run_command,
        "--entity --run --archive-dir --landing-root",
    )
    add_command("raw-sql", raw_sql_command, "query --landing-root", "--output")
    add_command(
        "refresh",
        refresh_command,
        "--landing-root --warehouse-dir",
        "--max-bad-lines --min-row-share",
    )
    add_command(
        "refresh-silver",
        refresh_silver_command,
        "tables --data-dir --warehouse-dir",
        "--with-extras --min-row-share",
    )
    add_command(
        "gate-silver",
        gate_silver_command,
        "tables --data-dir --warehouse-dir",
        "--min-row-share",
    )
    add_command("refresh-gold", refresh_gold_command, "--warehouse-dir")
    add_command("publish", publish_command, "--warehouse-dir --namespace")
    add_command("journey", journey_command, "--warehouse-dir", "--output")
    add_command("sql", sql_command, "query --warehouse-dir", "--output")
    add_command("superseded", superseded_command, "--warehouse-dir")
    add_command(
        "ingest",
        ingest_command,
        "--landing-root --warehouse-dir --checkpoint",
        "--every",
    )
    add_command(
        "follow", follow_command, "--warehouse-dir --checkpoint", "--inbox --every"
    )
    add_command(
        "run",
        run_command,
        "job --data-dir",
        "--output --warehouse-dir --landing-root --model-dir --as-of --cutoff",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.name == "jobs":
        for name, job in jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("milepost").setLevel(logging.INFO)
    result_df = args.command(
        SparkSession.getActiveSession() or build_session(args.master), args
    )
    if args.output:
        result_df.write.parquet(args.output)
    elif result_df is not None:
        result_df.show(50, truncate=False)
