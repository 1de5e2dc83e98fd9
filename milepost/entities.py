"""Definitions of the entities extracted from the sales system (CRM) and the project management tool (PM)."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

TEXT = "string"
TIME = "timestamp"
FLAG = "boolean"
INTEGER = "bigint"
TEXT_ARRAY = "array<string>"
KEY_VALUE_ARRAY = "array<struct<key:string,value:string>>"


@dataclass(frozen=True, eq=False)
class Entity:
    """A source record type and its schema.

    `fields` starts with the id and the modification timestamp. The remaining fields, in order, break ties
    between versions of a record that have the same modification timestamp.
    """

    name: str
    source: str
    resource: str
    fields: Mapping[str, str]

    @property
    def landing_name(self) -> str:
        return self.resource.replace("/", "_")

    @property
    def folder(self) -> str:
        """The entity's directory in the landing zone."""
        return f"raw/{self.source}/{self.landing_name}"

    @property
    def raw_columns(self) -> dict[str, str]:
        """The schema of the entity's raw table, which contains all runs."""
        return {"id": TEXT, "run": TEXT, **self.fields}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def _crm_entity(resource: str, /, **fields: str) -> Entity:
    return Entity(
        f"crm_{resource}",
        "crm",
        resource,
        {"id": TEXT, "lastmodifieddate": TIME, **fields},
    )


def _pm_entity(endpoint: str, /, **fields: str) -> Entity:
    name = "pm_" + endpoint.replace("-", "_")
    return Entity(
        name, "pm", f"{endpoint}/search", {"id": TEXT, "updated_at": TIME, **fields}
    )


CRM_DEALS = _crm_entity(
    "deals",
    company_id=TEXT,
    closedate=TIME,
    daily_routes=TEXT,
    amount=TEXT,
    implementation_cost=TEXT,
    dealstage=TEXT,
    pipeline=TEXT,
    createdate=TIME,
    dealname=TEXT,
    deal_url=TEXT,
    company_url=TEXT,
)
CRM_COMPANIES = _crm_entity(
    "companies",
    name=TEXT,
    domain=TEXT,
    createdate=TIME,
    current_software=TEXT,
    company_url=TEXT,
)
PM_COMPANIES = _pm_entity(
    "companies",
    is_archived=FLAG,
    crm_id=TEXT,
    name=TEXT,
    created_at=TIME,
    description=TEXT,
)
PM_USERS = _pm_entity("users", email=TEXT, first_name=TEXT, last_name=TEXT)
PM_COMPANY_USERS = _pm_entity(
    "company-users", company_id=TEXT, email=TEXT, first_name=TEXT, last_name=TEXT
)
PM_LISTS = _pm_entity(
    "lists",
    subject_id=TEXT,
    name=TEXT,
    timeframe=TEXT_ARRAY,
    owner_user_ids=TEXT_ARRAY,
    roles_users=KEY_VALUE_ARRAY,
)
PM_TASKS = _pm_entity(
    "tasks",
    is_archived=FLAG,
    assigned_company_id=TEXT,
    name=TEXT,
    close_date=TIME,
    creation_date=TIME,
    due_date=TIME,
    status_id=TEXT,
    type_id=TEXT,
    assigned_user_id=TEXT,
    created_by_user_id=TEXT,
    closed_by_user_id=TEXT,
    project_id=TEXT,
    project_stage_id=TEXT,
    number=INTEGER,
    visibility=TEXT,
    ticket_key=TEXT,
    list_ids=TEXT_ARRAY,
    foreign_list_ids=TEXT_ARRAY,
    timeframe=TEXT_ARRAY,
    description=TEXT,
)
PM_TASK_STATUSES = _pm_entity("task-statuses", name=TEXT, state=TEXT, icon=TEXT)
PM_TASK_TYPES = _pm_entity("task-types", name=TEXT, icon=TEXT)
PM_FIELD_GROUPS = _pm_entity("field-groups", name=TEXT)
PM_FIELDS = _pm_entity("fields", name=TEXT, field_group_id=TEXT)
PM_TAGS = _pm_entity("tags", name=TEXT, field_id=TEXT, color=TEXT)

CRM_ENTITIES = (CRM_DEALS, CRM_COMPANIES)
PM_ENTITIES = (
    PM_COMPANIES,
    PM_USERS,
    PM_COMPANY_USERS,
    PM_LISTS,
    PM_TASKS,
    PM_TASK_STATUSES,
    PM_TASK_TYPES,
)
CUSTOM_FIELD_ENTITIES = (PM_FIELD_GROUPS, PM_FIELDS, PM_TAGS)

# Every PM endpoint is extracted, but the custom-field entities have no raw table by default.
PM_ENDPOINTS = PM_ENTITIES + CUSTOM_FIELD_ENTITIES
RAW_ENTITIES = CRM_ENTITIES + PM_ENTITIES
