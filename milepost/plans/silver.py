"""Silver layer: each entity's current records, deduplicated and mapped to business column names."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost import entities
from milepost.entities import Entity, to_ddl
from milepost.functions.numbers import safe_double, safe_long
from milepost.functions.text import full_name
from milepost.functions.times import timeframe_end, timeframe_start
from milepost.operators.joins import lookup_join
from milepost.operators.snapshots import (
    build_all_snapshots,
    filter_latest_run,
    build_snapshot,
    build_snapshot_from_materialized,
)
from milepost.sources.scratch import Store
from milepost.sources.tables import InputTables
from milepost.sources.warehouse import Warehouse


class DerivedColumn:
    """A silver column computed by applying a function to raw columns."""

    def __init__(self, function: Callable[..., Column], *inputs: str):
        self.function = function
        self.inputs = inputs


@dataclass(frozen=True, eq=False)
class SilverTable:
    """Maps an entity's raw columns to a silver table.

    `columns` are the table's standard columns and `extras` are optional. Methods take the names of the
    columns to select, defaulting to the standard ones; selecting fewer reduces the data read and shuffled.
    """

    entity: Entity
    columns: Mapping[str, str | DerivedColumn]
    extras: Mapping[str, str | DerivedColumn] = field(default_factory=dict)

    @property
    def name(self) -> str:
        """The table's name in the warehouse."""
        return f"silver/{self.entity.name}"

    def load(self, tables: InputTables, *names: str) -> DataFrame:
        """Load the current records from the entity's input table."""
        return self.from_raw(tables.raw(self.entity), *names)

    def from_raw(self, raw_df: DataFrame, *names: str) -> DataFrame:
        """Build the table from the latest run in a raw table."""
        return self.from_run(filter_latest_run(raw_df), *names)

    def from_run(self, run_df: DataFrame, *names: str) -> DataFrame:
        """Build the table from the rows of a single run."""
        return build_snapshot(run_df, *self.inputs(*names)).select(
            *self.expressions(*names)
        )

    def for_storage(
        self,
        run_df: DataFrame,
        stored_df: DataFrame | None = None,
        with_extras: bool = False,
        scratch: Store | None = None,
    ) -> DataFrame:
        """Build the table in its storage schema, merging `run_df` with any rows of the same run in `stored_df`.

        The internal `_unconverted` column preserves the raw values that silver drops or converts, so more rows
        of the run can be merged in later, regardless of which job wrote the table. If the input is cheap to
        reread, pass `scratch` to shuffle only the rows with duplicate IDs.
        """
        raw_to_silver = {
            source: name
            for name, source in self.columns.items()
            if isinstance(source, str)
        }
        raw_df = run_df.select(*self.entity.fields)
        extras = list(self.extras) if with_extras else []
        if stored_df is not None:
            raw_df = raw_df.union(
                stored_df.select(
                    *(
                        raw_to_silver.get(name, f"_unconverted.{name}")
                        for name in raw_df.columns
                    )
                )
            )
            extras = [name for name in self.extras if name in stored_df.columns]
        unconverted = F.struct(
            *(name for name in raw_df.columns if name not in raw_to_silver)
        )
        snapshot_df = (
            build_snapshot_from_materialized(raw_df, scratch)
            if scratch
            else build_snapshot(raw_df)
        )
        return snapshot_df.select(
            *self.expressions(*self.columns, *extras), unconverted.alias("_unconverted")
        )

    def per_run(self, raw_df: DataFrame, *names: str) -> DataFrame:
        """Build a snapshot of the table for each run, with `run` as the first column."""
        return build_all_snapshots(raw_df, "run", *self.inputs(*names)).select(
            "run", *self.expressions(*names)
        )

    def from_stored(
        self, stored_tables: Mapping[str, DataFrame], spark: SparkSession
    ) -> DataFrame:
        """Select this table's standard columns from `stored_tables`; the result is empty if it was never loaded."""
        if self.name in stored_tables:
            return stored_tables[self.name].select(*self.columns)
        empty_df = spark.sql(
            f"SELECT CAST(NULL AS struct<{to_ddl(self.entity.fields)}>) AS raw LIMIT 0"
        )
        return empty_df.select("raw.*").select(*self.expressions())

    def inputs(self, *names: str) -> list[str]:
        """Return the raw columns that the given silver columns depend on."""
        sources = self._origins(names).values()
        input_groups = (
            [source] if isinstance(source, str) else source.inputs for source in sources
        )
        return list(dict.fromkeys(column for group in input_groups for column in group))

    def expressions(self, *names: str) -> list[Column]:
        """Return the expressions that compute the given silver columns from raw columns."""
        return [
            (
                F.expr(f"`{source}` AS `{name}`")
                if isinstance(source, str)
                else source.function(*source.inputs).alias(name)
            )
            for name, source in self._origins(names).items()
        ]

    def _origins(self, names: tuple[str, ...]) -> Mapping[str, str | DerivedColumn]:
        all_columns = {**self.columns, **self.extras}
        return {name: all_columns[name] for name in names} or self.columns


_PERSON_COLUMNS = {
    "email": "email",
    "first_name": "first_name",
    "last_name": "last_name",
    "full_name": DerivedColumn(full_name, "first_name", "last_name"),
}
_TIMEFRAME_COLUMNS = {
    "timeframe_start": DerivedColumn(timeframe_start, "timeframe"),
    "timeframe_end": DerivedColumn(timeframe_end, "timeframe"),
}

DEALS = SilverTable(
    entities.CRM_DEALS,
    {
        "deal_id": "id",
        "crm_company_id": "company_id",
        "deal_name": "dealname",
        "deal_amount": DerivedColumn(safe_double, "amount"),
        "implementation_cost": DerivedColumn(safe_double, "implementation_cost"),
        "daily_routes": DerivedColumn(safe_long, "daily_routes"),
        "deal_stage": "dealstage",
        "pipeline": "pipeline",
        "close_date": "closedate",
        "create_date": "createdate",
        "last_modified_date": "lastmodifieddate",
        "deal_url": "deal_url",
        "company_url": "company_url",
    },
)
CRM_COMPANIES = SilverTable(
    entities.CRM_COMPANIES,
    {
        "crm_company_id": "id",
        "company_name": "name",
        "domain": "domain",
        "create_date": "createdate",
        "last_modified_date": "lastmodifieddate",
        "company_url": "company_url",
    },
    extras={"current_software": "current_software"},
)
PM_COMPANIES = SilverTable(
    entities.PM_COMPANIES,
    {
        "pm_company_id": "id",
        "crm_company_id": "crm_id",
        "company_name": "name",
        "company_description": "description",
    },
    extras={"created_at": "created_at"},
)
USERS = SilverTable(entities.PM_USERS, {"user_id": "id", **_PERSON_COLUMNS})
COMPANY_USERS = SilverTable(
    entities.PM_COMPANY_USERS,
    {"company_user_id": "id", "pm_company_id": "company_id", **_PERSON_COLUMNS},
)
LISTS = SilverTable(
    entities.PM_LISTS,
    {
        "list_id": "id",
        "project_id": "subject_id",
        "list_name": "name",
        **_TIMEFRAME_COLUMNS,
    },
    extras={"owner_user_ids": "owner_user_ids", "roles_users": "roles_users"},
)
TASKS = SilverTable(
    entities.PM_TASKS,
    {
        "task_id": "id",
        "pm_company_id": "assigned_company_id",
        "project_id": "project_id",
        "project_stage_id": "project_stage_id",
        "assigned_user_id": "assigned_user_id",
        "created_by_user_id": "created_by_user_id",
        "closed_by_user_id": "closed_by_user_id",
        "task_status_id": "status_id",
        "task_type_id": "type_id",
        "task_title": "name",
        "task_description": "description",
        "task_number": "number",
        "visibility": "visibility",
        "ticket_key": "ticket_key",
        "timeframe": "timeframe",
        "list_ids": "list_ids",
        "foreign_list_ids": "foreign_list_ids",
        "created_at": "creation_date",
        "completed_at": "close_date",
    },
    extras={"due_date": "due_date", "updated_at": "updated_at", **_TIMEFRAME_COLUMNS},
)
TASK_STATUSES = SilverTable(
    entities.PM_TASK_STATUSES,
    {
        "status_id": "id",
        "status_name": "name",
        "status_icon": "icon",
        "status_state": "state",
    },
)
TASK_TYPES = SilverTable(
    entities.PM_TASK_TYPES, {"type_id": "id", "type_name": "name", "type_icon": "icon"}
)
FIELD_GROUPS = SilverTable(
    entities.PM_FIELD_GROUPS, {"field_group_id": "id", "field_group_name": "name"}
)
FIELDS = SilverTable(
    entities.PM_FIELDS,
    {"field_id": "id", "field_group_id": "field_group_id", "field_name": "name"},
)
TAGS = SilverTable(
    entities.PM_TAGS,
    {"tag_id": "id", "field_id": "field_id", "tag_name": "name", "tag_color": "color"},
)

CRM_TABLES = (DEALS, CRM_COMPANIES)
PM_TABLES = (
    PM_COMPANIES,
    USERS,
    COMPANY_USERS,
    LISTS,
    TASKS,
    TASK_STATUSES,
    TASK_TYPES,
)
CUSTOM_FIELD_TABLES = (FIELD_GROUPS, FIELDS, TAGS)
JOURNEY_TABLES = (DEALS, CRM_COMPANIES, PM_COMPANIES, TASKS)


def enrich_tags(
    tags: DataFrame, fields: DataFrame, field_groups: DataFrame
) -> DataFrame:
    """Join each tag to its field and field group, leaving nulls where there is no match."""
    tags_with_fields = lookup_join(tags, fields, "field_id")
    return lookup_join(tags_with_fields, field_groups, "field_group_id").select(
        "tag_id",
        "tag_name",
        "tag_color",
        "field_id",
        "field_name",
        "field_group_id",
        "field_group_name",
    )


def silver_crm_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current won deals, with amounts and fleet size cast to numbers where valid."""
    return DEALS.load(InputTables(spark, data_dir))


def silver_crm_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently modified record for each current CRM company."""
    return CRM_COMPANIES.load(InputTables(spark, data_dir))


def silver_pm_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current, unarchived PM companies with their manually entered CRM IDs."""
    return PM_COMPANIES.load(InputTables(spark, data_dir))


def silver_pm_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current staff with their full names. This table also serves as the user dimension."""
    return USERS.load(InputTables(spark, data_dir))


def silver_pm_company_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current customer contacts with their company and full name."""
    return COMPANY_USERS.load(InputTables(spark, data_dir))


def silver_pm_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current project lists, with the timeframe split into start and end columns."""
    return LISTS.load(InputTables(spark, data_dir))


def silver_pm_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current, unarchived tasks."""
    return TASKS.load(InputTables(spark, data_dir))


def silver_custom_fields(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the field group, field and tag tables, and return every tag with its field and group."""
    tables = InputTables(spark, data_dir)
    silver_tables = {table.name: table.load(tables) for table in CUSTOM_FIELD_TABLES}
    stored_tables = Warehouse(spark, warehouse_dir).replace_all(silver_tables)
    return enrich_tags(
        stored_tables[TAGS.name],
        stored_tables[FIELDS.name],
        stored_tables[FIELD_GROUPS.name],
    )
