"""Landing zone that stores every run of every entity as gzipped JSON Lines.

Runs are written to raw/SOURCE/ENTITY/dt=yyyy-MM-dd/hr=HH/run=RUN. A _SUCCESS marker, written after the
data, commits its containing folder. This module never deletes landed data: when a run is republished or
archived, its files move to _replaced/ or _archived/, which are excluded when reading runs.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.entities import Entity
from milepost.functions.paths import (
    original_path,
    path_segment,
    path_value,
    escape_path,
    run_folder,
)
from milepost.session import configure_session
from milepost.sources.folders import ANY_FILE_AGE, Folder, escape_glob
from milepost.sources.scratch import create_scratch_folder

SUCCESS_MARKER = "_SUCCESS"
DATA_SUFFIX = ".json.gz"
REPLACED = "_replaced"
ARCHIVED = "_archived"
_RETIRING = "_retiring"
_FINISHED = "_finished"

# Gzip is not splittable (one task reads each file), so limit the file size.
LINES_PER_FILE = 100_000

GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
# Only the CSV writer supports a custom file extension. With a single column, quoting disabled and a
# separator that cannot appear in JSON, it writes each line unchanged.
_JSON_LINES_OPTIONS = {
    "extension": "json",
    "quote": "",
    "sep": "\x01",
    "maxRecordsPerFile": LINES_PER_FILE,
    **GZIP,
}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_READ_OPTIONS = {
    "recursiveFileLookup": "true",
    "pathGlobFilter": f"*{DATA_SUFFIX}",
    "lineSep": "\n",
}


@dataclass(frozen=True, order=True)
class LandedRun:
    """A single run of an entity and its folder in the landing zone."""

    run: str
    entity: str
    folder: str


class HiddenFilesError(ValueError):
    """Raised when data files have hidden paths that Spark would silently skip."""


def _parse_run_folders(folders: Iterable[str]) -> list[LandedRun]:
    """Parse folder paths into runs, oldest first, skipping paths without a run ID."""
    matches = ((folder, re.search("run=([^/]*)", folder)) for folder in folders)
    return sorted(
        LandedRun(original_path(match[1]), folder.split("/")[2], folder)
        for folder, match in matches
        if match
    )


class LandingZone:
    """Reads and writes runs under a root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        """Use a new scratch folder if `root` is not provided."""
        self.spark = configure_session(spark)
        self.files = Folder(spark, root or create_scratch_folder(spark, "landing"))

    def publish(self, source: str, records: DataFrame) -> list[LandedRun]:
        """Write each JSON `record` to the folder for its `entity` and `run`, and commit the runs oldest first.

        Existing runs, complete or not, are replaced one at a time. Runs absent from the input are
        unaffected, and nothing is written for a run without records.
        """
        with self.files.temporary("_publishing") as staging_dir:
            staged_runs = self.stage_runs(source, records, staging_dir)
            for run, folder in staged_runs.items():
                if self.files.matches(escape_glob(run.folder)):
                    self.files.move(
                        run.folder, f"{REPLACED}/{uuid.uuid4().hex}/{run.folder}"
                    )
                self.files.move(folder, run.folder)
                self.commit(run)
        return list(staged_runs)

    def stage_runs(
        self, source: str, records: DataFrame, staging_dir: str
    ) -> dict[LandedRun, str]:
        """Write all runs in one pass, each to a hidden staging folder, using the final file names."""
        lines_df = records.select(
            run_folder(source, "entity", "run").alias("place"), "record"
        )
        lines_df.write.mode("append").partitionBy("place").options(
            **_JSON_LINES_OPTIONS
        ).csv(self.files.locate(staging_dir))
        staged_folders = self.files.partitions(staging_dir, "place")
        return {
            run: staged_folders[run.folder]
            for run in _parse_run_folders(staged_folders)
        }

    def commit(self, run: LandedRun) -> None:
        self.files.touch(f"{run.folder}/{SUCCESS_MARKER}")

    def committed_folders(self, source: str = "*", entity: str = "*") -> list[str]:
        """List the folders with a success marker, across all sources and entities by default."""
        return [
            marker.rpartition("/")[0]
            for marker in self.files.find(f"raw/{source}/{entity}", SUCCESS_MARKER)
        ]

    def committed_runs(self, source: str = "*", entity: str = "*") -> list[LandedRun]:
        """List the committed run folders, oldest first. A run that spans an hour boundary has two."""
        return _parse_run_folders(self.committed_folders(source, entity))

    def published_runs(self, source: str) -> list[LandedRun]:
        """Return the committed runs that follow the `publish` layout, without listing their files."""
        return _parse_run_folders(
            path.rpartition("/")[0]
            for path in self.files.glob(
                f"raw/{source}/*/dt=*/hr=*/run=*/{SUCCESS_MARKER}"
            )
        )

    def latest_committed_run(self, entity: Entity) -> list[LandedRun]:
        """Return the committed folders of the entity's latest run with data, without listing older runs' files."""
        for _, runs in groupby(
            reversed(self._run_folders(entity)), lambda landed_run: landed_run.run
        ):
            markers = [
                marker
                for run in runs
                for marker in self.files.find(escape_glob(run.folder), SUCCESS_MARKER)
            ]
            if runs_with_data := list(
                filter(
                    self.has_data,
                    _parse_run_folders(path.rpartition("/")[0] for path in markers),
                )
            ):
                return runs_with_data
        return []

    def has_data(self, run: LandedRun) -> bool:
        return self.files.matches(self._data_in(run))

    def note_finished(self, source: str, run: str) -> None:
        """Record that all entities of a run have been extracted, including those that had no records."""
        self.files.touch(f"{_FINISHED}/{source}/{quote(run, safe='')}")

    def finished_runs(self, source: str) -> list[str]:
        return [
            unquote(path.rpartition("/")[2])
            for path in self.files.glob(f"{_FINISHED}/{source}/*")
        ]

    def retire(self, runs: Iterable[LandedRun]) -> None:
        """Move the runs' data files and markers to _archived/, completing any interrupted archival first.

        Each run folder is moved in a single operation. Any other files it contained are then restored.
        """
        self._finish_retiring()
        for run in runs:
            self.files.move(run.folder, f"{_RETIRING}/{quote(run.folder, safe='')}")
            self._finish_retiring()

    def reveal_hidden_files(self) -> list[str]:
        """Rename the paths that cause `HiddenFilesError` and return the original paths, which rows still report."""
        hidden_paths = self._hidden_under("raw")
        for path in reversed(hidden_paths):
            folder, _, name = path.rpartition("/")
            self.files.move(path, folder + escape_path(f"/{name}"))
        return hidden_paths

    def read_entities(self, entities: Iterable[Entity]) -> DataFrame:
        """Recursively read the lines of all data files for the given entities, committed or not.

        Columns: `source_file` (relative to the zone root), `source`, `entity`, `run` and `line_text`.
        Raises `HiddenFilesError` if Spark would skip any data files.
        """
        folders = [escape_glob(entity.folder) for entity in entities]
        self._refuse(self._hidden_under(f"{{{','.join(folders)}}}"))
        return self._read(folders)

    def read_all(self) -> DataFrame:
        """Like `read_entities`, but for every entity in the landing zone."""
        self._refuse(self._hidden_under("raw"))
        return self._read(["raw"])

    def read_runs(self, runs: Iterable[LandedRun]) -> DataFrame:
        """Like `read_entities`, but for the data files directly inside the given run folders."""
        runs = list(runs)
        for run in runs:
            self._refuse(
                self.files.glob(f"{escape_glob(run.folder)}/[_.]*{DATA_SUFFIX}")
            )
        return self._read([self._data_in(run) for run in runs])

    def other_files(self) -> DataFrame:
        """Return the `source_file` and `content` of files other than data and markers, such as incomplete uploads."""
        self.files.make("raw")
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self._pattern("raw"))
        )
        return files_df.filter(
            ~F.col("_metadata.file_name").endswith(DATA_SUFFIX)
        ).select(self._source_file(), "content")

    def stream_entities(
        self, entities: Iterable[Entity], files_per_batch: int | None = None
    ) -> DataFrame:
        """Like `read_entities`, but as a stream that processes each file once, regardless of its age.

        Files that are replaced or archived before they are processed are skipped.
        """
        self.files.make("raw")
        self._refuse(self._hidden_under("raw"))
        reader = self.spark.readStream.options(
            ignoreMissingFiles=True, **ANY_FILE_AGE, **_READ_OPTIONS
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        lines_df = self._with_lineage(reader.format("text").load(self._pattern("raw")))
        return lines_df.filter(
            F.substring_index("source_file", "/", 3).isin(
                [entity.folder for entity in entities]
            )
        )

    def stream_replaced_files(self) -> DataFrame:
        """Stream the original `source_file` of each data file replaced when its run is republished."""
        self.files.make(REPLACED)
        reader = (
            self.spark.readStream.format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
            .options(**ANY_FILE_AGE, **_READ_OPTIONS)
        )
        previous_path = F.regexp_replace(self._source_file(), f"^{REPLACED}/[^/]*/", "")
        return reader.load(self._pattern(REPLACED)).select(
            previous_path.alias("source_file")
        )

    def _run_folders(self, entity: Entity) -> list[LandedRun]:
        """Find the entity's outermost folders whose paths contain a run ID."""
        run_paths, pending = [], [entity.folder]
        while pending:
            for path in self.files.glob(f"{escape_glob(pending.pop())}/*"):
                if not path.endswith(DATA_SUFFIX):
                    (run_paths if "run=" in path else pending).append(path)
        return _parse_run_folders(run_paths)

    def _finish_retiring(self) -> None:
        for staging_dir in self.files.glob(f"{_RETIRING}/*"):
            original_folder = unquote(staging_dir.partition("/")[2])
            for path in self.files.glob(f"{escape_glob(staging_dir)}/*"):
                if not path.endswith((f"/{SUCCESS_MARKER}", DATA_SUFFIX)):
                    self.files.move(
                        path, original_folder + path.removeprefix(staging_dir)
                    )
            self.files.move(
                staging_dir, f"{ARCHIVED}/{uuid.uuid4().hex}/{original_folder}"
            )

    def _hidden_under(self, folder_glob: str) -> list[str]:
        """List data files, and folders containing them, whose names start with '_' or '.', outermost first."""
        hidden_paths = [
            path
            for path in self.files.find(folder_glob, "[_.]*")
            if not path.endswith(f"/{SUCCESS_MARKER}")
        ]
        data_glob = f"*{DATA_SUFFIX}"
        return [
            path
            for path in hidden_paths
            if path.endswith(DATA_SUFFIX)
            or self.files.find(escape_glob(path), data_glob)
        ]

    def _refuse(self, hidden_paths: Sequence[str]) -> None:
        if hidden_paths:
            raise HiddenFilesError(
                f"Spark cannot read {', '.join(hidden_paths)}; the command reveal-landing renames them"
            )

    def _pattern(self, path: str) -> str:
        return escape_glob(self.files.locate(path))

    def _source_file(self) -> Column:
        return original_path(
            self.files.relative_path(F.col("_metadata.file_path"))
        ).alias("source_file")

    @staticmethod
    def _data_in(run: LandedRun) -> str:
        return f"{escape_glob(run.folder)}/*{DATA_SUFFIX}"

    def _read(self, patterns: Sequence[str]) -> DataFrame:
        root = escape_glob(self.files.location)
        existing_paths = [
            f"{root}/{pattern}" for pattern in patterns if self.files.matches(pattern)
        ]
        return self._with_lineage(
            self.spark.read.options(**_READ_OPTIONS).format("text").load(existing_paths)
        )

    def _with_lineage(self, text_df: DataFrame) -> DataFrame:
        path = self.files.relative_path(F.col("_metadata.file_path"))
        lines_df = text_df.select(path.alias("path"), "value").withColumn(
            "source_file", original_path(F.col("path"))
        )
        return lines_df.select(
            "source_file",
            path_segment("source_file", 2).alias("source"),
            path_segment("source_file", 3).alias("entity"),
            path_value("source_file", "run").alias("run"),
            F.col("value").alias("line_text"),
        )
