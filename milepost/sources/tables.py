"""Read input tables, each a Parquet file or folder, with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost import entities
from milepost.entities import Entity, to_ddl
from milepost.operators.snapshots import with_run_hint
from milepost.session import configure_session
from milepost.sources.folders import NULL_PARTITION, Folder

RESPONSES_SCHEMA = (
    "response_id bigint, resource string, run string, shard bigint, page_no int, page_size int, "
    "request_id string, status int, fetched_at timestamp, body string"
)
LANDING_LINES_SCHEMA = (
    "file_path string, line_no bigint, landed_at timestamp, line_text string"
)
MARKS_SCHEMA = "entity string, updated_after timestamp"
RULES_SCHEMA = "priority bigint, title_pattern string, type_id string, label string"
LOOKUPS_SCHEMA = (
    "id string, run string, updated_at timestamp, entity string, name string, state string, "
    "icon string, field_group_id string, field_id string, color string"
)

# Small PM entities share the pm_lookups table. This maps each to its value in the `entity` column.
LOOKUP_ENTITIES = {
    entities.PM_TASK_STATUSES: "task_statuses",
    entities.PM_TASK_TYPES: "task_types",
    entities.PM_FIELD_GROUPS: "field_groups",
    entities.PM_FIELDS: "fields",
    entities.PM_TAGS: "tags",
}


class InputTables:
    """Reads input tables stored as NAME.parquet in a folder. Missing columns are read as null."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = configure_session(spark)
        self.location = str(location).rstrip("/")
        self._files = Folder(spark, self.location)

    def raw(self, entity: Entity) -> DataFrame:
        """Read all retained runs of an entity, adding a latest-run hint if the table is partitioned by run."""
        if entity in LOOKUP_ENTITIES:
            lookups_df = self._read("pm_lookups", LOOKUPS_SCHEMA)
            return lookups_df.filter(F.col("entity") == LOOKUP_ENTITIES[entity]).drop(
                "entity"
            )
        df = self._read(entity.name, to_ddl(entity.raw_columns))
        runs = self._files.partitions(f"{entity.name}.parquet", "run").keys() - {
            NULL_PARTITION
        }
        return with_run_hint(df, max(runs)) if runs else df

    def responses(self) -> DataFrame:
        """Read the API response log for both services, including retries."""
        return self._read("api_responses", RESPONSES_SCHEMA)

    def landing_lines(self) -> DataFrame:
        """Read the landing zone archive, with one row per line of each file."""
        return self._read("landing_lines", LANDING_LINES_SCHEMA)

    def sync_marks(self) -> DataFrame:
        """Read the high-water mark of each PM entity."""
        return self._read("sync_marks", MARKS_SCHEMA)

    def milestone_rules(self) -> DataFrame:
        """Read the onboarding team's rules for mapping titles and task types to milestones."""
        return self._read("milestone_rules", RULES_SCHEMA)

    def locate(self, name: str) -> str:
        """Return the path to a table's Parquet file or folder."""
        return f"{self.location}/{name}.parquet"

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.locate(name))
