"""Incrementally ingest landed files into typed raw tables with exactly-once semantics.

The entity tables and the quarantine are partitions of a single Parquet sink, so each micro-batch reads its
files once and commits to all tables atomically. An additional partition holds tombstones for the replaced
files of republished runs, whose rows are filtered out on read in favour of the new ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from milepost.entities import RAW_ENTITIES, TEXT, Entity, to_ddl
from milepost.operators.joins import union_all
from milepost.operators.layout import broadcast_if_small
from milepost.sources.archive import archived_path, commit_staged_files, stage_files
from milepost.sources.folders import ANY_FILE_AGE, escape_glob
from milepost.sources.landing import LandingZone
from milepost.sources.raw import merge_entity_fields, parse_lines
from milepost.sources.scratch import create_scratch_folder
from milepost.sources.tables import InputTables
from milepost.streaming.running import DELIVERIES, drain

QUARANTINE = "quarantine"
WITHDRAWN = "withdrawn"

_LINEAGE_COLUMNS = ("entity", "run", "source_file")
_ERROR_COLUMNS = ("reason", "bad_field", "line_text")


class IngestedTables:
    """Manages the typed raw tables and the quarantine table under one location."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        entities: Sequence[Entity] = RAW_ENTITIES,
    ):
        self.spark = spark
        self.location = str(location)
        self.entities = entities
        self._schema = to_ddl(
            {
                **dict.fromkeys(_LINEAGE_COLUMNS + _ERROR_COLUMNS, TEXT),
                **merge_entity_fields(entities),
                "table": TEXT,
            }
        )

    def job(
        self, zone: LandingZone, files_per_batch: int | None = None
    ) -> DataStreamWriter:
        """Build a stream writer that ingests every run's data files, committed or not, with no limit on bad lines."""
        lines_df = zone.stream_entities(self.entities, files_per_batch).filter(
            "run IS NOT NULL"
        )
        routed_df = parse_lines(lines_df, self.entities).withColumns(
            {
                "table": F.expr(f"if(reason IS NULL, entity, '{QUARANTINE}')"),
                "source_file": archived_path("source_file"),
                "line_text": F.expr("if(reason IS NULL, NULL, line_text)"),
            }
        )
        tombstones_df = zone.stream_replaced_files().select(
            archived_path("source_file").alias("source_file"),
            F.lit(WITHDRAWN).alias("table"),
        )
        writer = union_all(
            [
                routed_df.select(
                    *_LINEAGE_COLUMNS, *_ERROR_COLUMNS, "record.*", "table"
                ),
                tombstones_df,
            ]
        ).writeStream
        return (
            writer.format("parquet").partitionBy("table").option("path", self.location)
        )

    def table(self, entity: Entity) -> DataFrame:
        """Read an entity's raw table, including the `source_file` of each row."""
        return (
            self._rows()
            .filter(F.col("table") == entity.landing_name)
            .select(*entity.raw_columns, "source_file")
        )

    def stream(self, entity: Entity) -> DataFrame:
        """Stream an entity's raw rows as they are ingested, for use by downstream streaming jobs."""
        df = (
            self.spark.readStream.schema(self._schema)
            .options(**ANY_FILE_AGE)
            .parquet(escape_glob(self.location))
        )
        return df.filter(F.col("table") == entity.landing_name).select(
            *entity.raw_columns
        )

    def quarantine(self) -> DataFrame:
        return (
            self._rows()
            .filter(F.col("table") == QUARANTINE)
            .select(*_LINEAGE_COLUMNS, *_ERROR_COLUMNS)
        )

    def load_counts(self) -> DataFrame:
        """Count loaded rows, distinct loaded IDs and quarantined rows per entity and run."""
        is_loaded = F.col("table") != QUARANTINE
        return (
            self._rows()
            .groupBy("entity", "run")
            .agg(
                F.count_if(is_loaded).alias("loaded_rows"),
                F.count_distinct(F.when(is_loaded, F.col("id"))).alias("distinct_ids"),
                F.count_if(~is_loaded).alias("quarantined_rows"),
            )
        )

    def _rows(self) -> DataFrame:
        df = self.spark.read.schema(self._schema).parquet(escape_glob(self.location))
        tombstones_df = df.filter(F.col("table") == WITHDRAWN).select("source_file")
        return df.join(broadcast_if_small(tombstones_df), "source_file", "left_anti")


def stream_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived files into a landing zone in batches, ingest after each batch, and return the load counts."""
    zone = LandingZone(spark)
    work_dir = create_scratch_folder(spark, "ingest")
    staged_files = stage_files(InputTables(spark, data_dir).landing_lines(), zone)
    tables = IngestedTables(spark, f"{work_dir}/tables")
    writer = tables.job(zone)
    for batch_index in range(DELIVERIES):
        commit_staged_files(staged_files[batch_index::DELIVERIES], zone)
        drain(writer, f"{work_dir}/checkpoint")
    return tables.load_counts()
