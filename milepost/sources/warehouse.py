"""Versioned Parquet tables with atomic overwrites and upserts.

A refresh writes each table to a new TABLE/VERSION folder, then commits by creating the empty marker file
_releases/VERSION. Readers use a table's latest released version, so all tables in a release become visible
atomically and an interrupted refresh leaves only uncommitted folders that readers ignore.

A version is either a full snapshot or a patch containing the rows of all keys changed since a base version.
Provenance metadata (notes) is encoded in the names of empty files in the version's folder. Columns prefixed
with '_' hold internal state for the next write and are hidden from readers.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from milepost.operators.joins import null_safe_semi_join, null_safe_anti_join
from milepost.session import run_concurrently, configure_session
from milepost.sources.folders import Folder, escape_glob
from milepost.sources.scratch import create_scratch_folder

LOADED_AT = "loaded_at"
# Rewrite the full table when its patch would exceed this fraction of the base version's row count.
MAX_PATCH_SHARE = 0.25

_RELEASES = "_releases"
_NOTE_PREFIX = "_note-"

Notes = Mapping[str, str]


def _parse_release_number(version: str) -> int:
    return int(version.partition("-")[0])


def _drop_internal_columns(df: DataFrame) -> DataFrame:
    return df.drop(*(name for name in df.columns if name.startswith("_")))


class Warehouse:
    """Manages the tables under one location, e.g. 'silver/crm_deals'. Assumes a single writer per table."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        """Use a new scratch folder if `location` is not provided."""
        self.spark = configure_session(spark)
        self._folder = Folder(
            spark, location or create_scratch_folder(spark, "warehouse")
        )
        self.location = self._folder.location
        self._written_schemas: dict[tuple[str, str], StructType] = {}

    def tables(self) -> list[str]:
        """List the names of all tables with at least one version, released or not."""
        return sorted(
            {path.rpartition("/")[0] for path in self._folder.glob("*/*/[0-9]*")}
        )

    def versions(self, *tables: str) -> dict[str, str]:
        """Return a consistent snapshot of the tables' current versions, omitting tables that do not exist."""
        released = self._names_in(_RELEASES)
        versions_by_table = {
            table: self._names_in(table) & released for table in tables
        }
        return {
            table: max(versions)
            for table, versions in versions_by_table.items()
            if versions
        }

    def read_versions(self, versions: Mapping[str, str]) -> dict[str, DataFrame]:
        return {
            table: _drop_internal_columns(self.read_version(table, version))
            for table, version in versions.items()
        }

    def read_existing(self, *tables: str) -> dict[str, DataFrame]:
        """Read a consistent snapshot of the given tables, omitting any that do not exist."""
        return self.read_versions(self.versions(*tables))

    def read(self, table: str) -> DataFrame:
        existing_tables = self.read_existing(table)
        if not existing_tables:
            raise FileNotFoundError(f"{self.location} has no released table {table}")
        return existing_tables[table]

    def read_state(self, table: str) -> DataFrame | None:
        """Read a table without its load timestamp for merging with new rows, or return None before its first load."""
        existing_tables = self.read_existing(table)
        return existing_tables[table].drop(LOADED_AT) if existing_tables else None

    def notes(self, table: str, version: str | None = None) -> dict[str, str]:
        """Return the metadata recorded for a table version, defaulting to the current version."""
        version = version or self.versions(table).get(table)
        paths = (
            self._folder.glob(f"{escape_glob(table)}/{version}/{_NOTE_PREFIX}*")
            if version
            else []
        )
        return dict(
            unquote(path.rpartition(f"/{_NOTE_PREFIX}")[2]).split("=", 1)
            for path in paths
        )

    @contextmanager
    def release(self) -> Iterator[Release]:
        """Yield a release whose table writes are committed atomically if the block exits without an error."""
        release_number = (
            max(map(_parse_release_number, self._names_in(_RELEASES)), default=0) + 1
        )
        release = Release(self, f"{release_number:010d}-{uuid.uuid4().hex[:12]}")
        yield release
        self._folder.touch(f"{_RELEASES}/{release.version}")

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables in one release and return the stored rows without the load timestamp."""
        with self.release() as release:
            return release.write(tables)

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a single table. `df` can safely read from the table being replaced."""
        return self.replace_all({table: df})[table]

    def write_version(
        self, table: str, version: str, df: DataFrame, notes: Notes
    ) -> DataFrame:
        """Write a table version, which is not visible to readers until it is released."""
        df.write.parquet(self.locate(table, version))
        self._written_schemas[table, version] = df.schema
        for name, value in notes.items():
            self._folder.touch(
                f"{table}/{version}/{_NOTE_PREFIX}" + quote(f"{name}={value}", safe="")
            )
        return self.read_version(table, version)

    def read_version(self, table: str, version: str) -> DataFrame:
        """Read the full table as of a version, including internal columns."""
        version_df = self.read_folder(table, version)
        notes = self.notes(table, version)
        if "base" not in notes:
            return version_df
        return null_safe_anti_join(
            self.read_folder(table, notes["base"]), version_df, notes["keys"].split(",")
        ).unionByName(version_df)

    def read_folder(self, table: str, version: str) -> DataFrame:
        """Read only the data in a version's folder, which may be a patch rather than a full snapshot."""
        reader = self.spark.read
        if (table, version) in self._written_schemas:
            reader = reader.schema(self._written_schemas[table, version])
        return reader.parquet(escape_glob(self.locate(table, version)))

    def locate(self, table: str, version: str) -> str:
        return self._folder.locate(f"{table}/{version}")

    def superseded(self, table: str) -> list[str]:
        """List the locations of a table's superseded and abandoned versions for a retention policy to expire."""
        current_version = self.versions(table).get(table, "0")
        candidates = sorted(
            self._names_in(table)
            - {current_version, self.notes(table, current_version).get("base")}
        )
        return [
            self.locate(table, version)
            for version in candidates
            if _parse_release_number(version) <= _parse_release_number(current_version)
        ]

    def _names_in(self, folder: str) -> set[str]:
        return {
            path.rpartition("/")[2]
            for path in self._folder.glob(f"{escape_glob(folder)}/[0-9]*")
        }


class Release:
    """A set of table writes that share a load timestamp and are committed atomically."""

    def __init__(self, warehouse: Warehouse, version: str):
        self.version = version
        self._warehouse = warehouse
        self._loaded_at = datetime.now(timezone.utc)

    def write(
        self, tables: Mapping[str, DataFrame], notes: Mapping[str, Notes] | None = None
    ) -> dict[str, DataFrame]:
        """Write independent tables concurrently and return the stored rows without the load timestamp."""

        def write_table(table: str) -> DataFrame:
            return self._write(table, tables[table], (notes or {}).get(table, {}))

        return dict(
            zip(tables, run_concurrently(self._warehouse.spark, write_table, tables))
        )

    def upsert(
        self,
        table: str,
        updates_df: DataFrame,
        keys: Sequence[str],
        merge: Callable[[DataFrame | None], DataFrame] | None = None,
        full_merge: Callable[[DataFrame], DataFrame] | None = None,
        **notes: str,
    ) -> DataFrame:
        """Upsert `updates_df` by `keys` and return the full table without the load timestamp.

        `merge` receives existing rows, including at least all those matching the updated keys (or None if the
        table does not exist yet), and returns their replacements. By default, updates overwrite rows with
        matching keys. If provided, `full_merge` is used instead of `merge` when the table is fully rewritten.

        Small updates are stored as a patch, so the table is scanned once but not shuffled or rewritten.
        `updates_df` is read several times and should be materialized or cached.
        """

        def overwrite_by_key(existing_df: DataFrame | None) -> DataFrame:
            return (
                updates_df
                if existing_df is None
                else null_safe_anti_join(existing_df, updates_df, keys).unionByName(
                    updates_df
                )
            )

        merge = merge or overwrite_by_key
        warehouse = self._warehouse
        current_version = warehouse.versions(table).get(table)
        if current_version is None:
            return self._write(table, merge(None), notes)
        base_version = warehouse.notes(table, current_version).get(
            "base", current_version
        )
        existing_df = warehouse.read_version(table, current_version).drop(LOADED_AT)
        patch_df = (
            None
            if base_version == current_version
            else warehouse.read_folder(table, current_version).drop(LOADED_AT)
        )
        patch_row_count = updates_df.count() + (patch_df.count() if patch_df else 0)
        if (
            patch_row_count
            > MAX_PATCH_SHARE * warehouse.read_folder(table, base_version).count()
        ):
            return self._write(table, (full_merge or merge)(existing_df), notes)
        merged_df = merge(null_safe_semi_join(existing_df, updates_df, keys))
        patch_df = (
            null_safe_anti_join(patch_df, updates_df, keys).unionByName(merged_df)
            if patch_df
            else merged_df
        )
        return self._write(
            table, patch_df, {**notes, "base": base_version, "keys": ",".join(keys)}
        )

    def _write(self, table: str, df: DataFrame, notes: Notes) -> DataFrame:
        timestamped_df = df.withColumn(LOADED_AT, F.lit(self._loaded_at))
        return _drop_internal_columns(
            self._warehouse.write_version(table, self.version, timestamped_df, notes)
        ).drop(LOADED_AT)
