"""Landing zone retention: move superseded runs to an archive table, from which they can be restored.

A run is removed from the landing zone only after it has been copied and verified. Each step is idempotent, so an
interrupted job neither loses nor duplicates data. The original files move to _archived/, where a retention policy
can expire them.
"""

from __future__ import annotations

import gzip
import uuid
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from milepost.functions.paths import parent_folder, path_segment, path_value
from milepost.functions.text import is_not_blank
from milepost.operators.joins import union_all
from milepost.sources.archive import archived_path, to_archive_rows, restore
from milepost.sources.folders import Folder, escape_glob
from milepost.sources.landing import SUCCESS_MARKER, REPLACED, LandedRun, LandingZone
from milepost.sources.scratch import create_scratch_folder
from milepost.sources.tables import InputTables

ARCHIVE_SCHEMA = "file_path string, line_no bigint, line_text string, folder string"
GZIP_SIGNATURE = b"\x1f\x8b"


class ArchiveMismatchError(RuntimeError):
    """Raised when the checksum of the archived copy does not match that of the landed lines."""


class RunArchive:
    """A Parquet table with one row per archived line, partitioned by run `folder`."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        """Open the archive at `location`, which defaults to a new scratch folder."""
        self.spark = spark
        self.files = Folder(spark, location or create_scratch_folder(spark, "archive"))

    def lines(self) -> DataFrame:
        self.files.make("")
        return self._read("")

    def add(self, landed_lines: DataFrame) -> None:
        """Write and verify the lines of complete folders, replacing any existing partitions for those folders.

        A checksum is computed during the write and compared with the checksum of the staged copy.
        """
        observation = Observation()
        lines = (
            to_archive_rows(landed_lines)
            .withColumn("folder", parent_folder("file_path"))
            .observe(observation, *_checksum())
        )
        with self.files.temporary("_adding") as staging_dir:
            lines.write.partitionBy("folder").parquet(
                self.files.locate(f"{staging_dir}/lines"), compression="zstd"
            )
            if (
                self._read(f"{staging_dir}/lines")
                .agg(*_checksum())
                .collect()[0]
                .asDict()
                != observation.get
            ):
                raise ArchiveMismatchError(
                    f"nothing was added to {self.files.location}"
                )
            for staged_path in self.files.partitions(
                f"{staging_dir}/lines", "folder"
            ).values():
                partition = staged_path.rpartition("/")[2]
                if self.files.matches(escape_glob(partition)):
                    self.files.move(partition, f"{REPLACED}/{uuid.uuid4().hex}")
                self.files.move(staged_path, partition)

    def restore(self, entity: str, run: str, landing_root: str) -> LandingZone:
        """Restore an archived run to a landing zone and mark it committed. The archive keeps its copy."""
        lines = self.lines().filter(
            (path_segment("folder", 3) == entity) & (path_value("folder", "run") == run)
        )
        if lines.isEmpty():
            raise FileNotFoundError(
                f"{self.files.location} has no run {run} of {entity}"
            )
        markers = lines.select(
            F.concat("folder", F.lit(f"/{SUCCESS_MARKER}")).alias("file_path"),
            F.lit(0).alias("line_no"),
        )
        return restore(union_all([lines, markers.distinct()]), landing_root)

    def _read(self, path: str) -> DataFrame:
        return self.spark.read.schema(ARCHIVE_SCHEMA).parquet(
            escape_glob(self.files.locate(path))
        )


def _checksum() -> tuple[Column, Column]:
    row_hash = F.xxhash64("file_path", "line_no", "line_text").cast("decimal(20)")
    return F.count("*").alias("lines"), F.sum(row_hash).alias("hashes")


def find_superseded_runs(zone: LandingZone, runs_to_keep: int = 1) -> list[LandedRun]:
    """Return the committed, non-empty run folders, excluding each entity's latest `runs_to_keep` runs."""
    if runs_to_keep < 1:
        raise ValueError(
            "at least one run must stay, or the next refresh would empty the tables"
        )
    committed_runs = list(filter(zone.has_data, zone.committed_runs()))
    runs_by_entity = defaultdict(set)
    for landed_run in committed_runs:
        runs_by_entity[landed_run.entity].add(landed_run.run)
    oldest_retained = {
        entity: sorted(run_ids)[-runs_to_keep:][0]
        for entity, run_ids in runs_by_entity.items()
    }
    return [
        landed_run
        for landed_run in committed_runs
        if landed_run.run < oldest_retained[landed_run.entity]
    ]


def archive_runs(
    zone: LandingZone, archive: RunArchive, runs_to_keep: int = 1
) -> list[LandedRun]:
    """Move superseded runs from the landing zone to the archive and return them."""
    superseded_runs = find_superseded_runs(zone, runs_to_keep)
    if superseded_runs:
        archive.add(zone.read_runs(superseded_runs))
    zone.retire(superseded_runs)
    return superseded_runs


def build_file_inventory(zone: LandingZone, archive: RunArchive) -> DataFrame:
    """List every non-marker file with its location (`place`) and the count and total length of its non-blank lines."""
    other_lines = zone.other_files().select(
        "source_file", F.explode(_decode_lines("content")).alias("line_text")
    )
    landed_lines = union_all([zone.read_all(), other_lines]).select(
        archived_path("source_file").alias("file_path"), "line_text"
    )
    source_dfs = [
        landed_lines.withColumn("place", F.lit("landing")),
        archive.lines().withColumn("place", F.lit("archive")),
    ]
    line_length = F.when(is_not_blank("line_text"), F.length("line_text"))
    metrics = (
        F.count(line_length).alias("lines"),
        F.coalesce(F.sum(line_length), F.lit(0)).alias("chars"),
    )
    path_columns = (
        path_segment("file_path", 3).alias("entity"),
        path_value("file_path", "run").alias("run"),
    )
    file_stats = union_all(source_dfs).groupBy("file_path", "place").agg(*metrics)
    return file_stats.select("file_path", *path_columns, "place", "lines", "chars")


def _decode_lines(content_column: str) -> Column:
    """Decode file contents into lines, detecting gzip by its magic bytes because the file name is unreliable."""

    def split_lines(contents: pa.Array) -> pa.Array:
        decompressed = (
            gzip.decompress(data) if data.startswith(GZIP_SIGNATURE) else data
            for data in contents.to_pylist()
        )
        return pa.array(
            [data.decode(errors="replace").split("\n") for data in decompressed],
            pa.list_(pa.string()),
        )

    return F.arrow_udf(split_lines, "array<string>")(content_column)


def landing_archive_runs(
    spark: SparkSession,
    data_dir: str,
    landing_root: str | None = None,
    archive_dir: str | None = None,
    runs_to_keep: int = 1,
) -> DataFrame:
    """Restore the landing zone, archive its superseded runs and return the file inventory."""
    zone = restore(InputTables(spark, data_dir).landing_lines(), landing_root)
    archive = RunArchive(spark, archive_dir)
    archive_runs(zone, archive, runs_to_keep)
    return build_file_inventory(zone, archive)
