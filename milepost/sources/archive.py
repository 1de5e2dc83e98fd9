"""Restore a landing zone from its archive, a table with one row per line of each file."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.paths import escape_path
from milepost.operators.layout import spread
from milepost.session import run_concurrently
from milepost.sources.landing import (
    DATA_SUFFIX,
    GZIP,
    LINES_PER_FILE,
    SUCCESS_MARKER,
    LandingZone,
)

_CONTINUATION_INFIX = ".continued-"


@dataclass(frozen=True)
class StagedFile:
    """A staged file that is not yet visible to readers, and its target path (`place`) in the landing zone."""

    staged_path: str
    place: str


def stage_files(
    archive_df: DataFrame, zone: LandingZone, lines_per_file: int = LINES_PER_FILE
) -> list[StagedFile]:
    """Write the archived files to a hidden staging folder in the landing zone, gzipped and in line order.

    Files are split into chunks of at most `lines_per_file` lines, which limits how much of one file a task writes
    or later reads. `archived_path` maps each chunk back to its original file. Null lines are written as empty lines.
    """
    chunk_index = F.expr(f"line_no div {lines_per_file:d}")
    suffix = F.when(F.col("file_path").endswith(DATA_SUFFIX), DATA_SUFFIX).otherwise("")
    continuation_path = F.concat(
        "file_path", F.lit(_CONTINUATION_INFIX), chunk_index.cast("string"), suffix
    )
    is_continuation = (chunk_index > 0) & ~F.col("file_path").endswith(
        f"/{SUCCESS_MARKER}"
    )
    target_path = escape_path(
        F.when(is_continuation, continuation_path).otherwise(F.col("file_path"))
    )
    lines_with_target = archive_df.withColumn("place", target_path)
    sorted_lines = spread(
        lines_with_target.repartition("place"), "place"
    ).sortWithinPartitions("place", "line_no")
    staging_dir = zone.files.make_temporary("_restoring")
    writer = (
        sorted_lines.select("place", "line_text")
        .write.mode("append")
        .partitionBy("place")
    )
    writer.options(**GZIP).text(zone.files.locate(staging_dir))
    staged_paths = zone.files.glob(f"{staging_dir}/place=*/*.gz")
    return [
        StagedFile(path, unquote(path.split("/")[1].removeprefix("place=")))
        for path in staged_paths
    ]


def commit_staged_files(files: Sequence[StagedFile], zone: LandingZone) -> None:
    """Move each staged file to its target path with a single rename, moving success markers last."""
    for is_marker in (False, True):
        batch = [
            file
            for file in files
            if file.place.endswith(f"/{SUCCESS_MARKER}") == is_marker
        ]
        run_concurrently(
            zone.spark,
            lambda file: zone.files.move(file.staged_path, file.place),
            batch,
        )


def restore(archive_df: DataFrame, root: str | None = None) -> LandingZone:
    """Restore the archived files under `root`, which defaults to a new scratch folder."""
    zone = LandingZone(archive_df.sparkSession, root)
    commit_staged_files(stage_files(archive_df, zone), zone)
    return zone


def to_archive_rows(lines: DataFrame) -> DataFrame:
    """Convert lines read directly from landing zone files to `file_path`, `line_no` and `line_text` rows."""
    chunk_index = F.regexp_extract(
        "source_file", rf"\{_CONTINUATION_INFIX}(\d+)", 1
    ).try_cast("bigint")
    line_offset = (
        F.row_number().over(Window.partitionBy("source_file").orderBy("read_order")) - 1
    )
    line_no = F.coalesce(chunk_index, F.lit(0)) * LINES_PER_FILE + line_offset
    indexed_lines = lines.withColumn("read_order", F.monotonically_increasing_id())
    return indexed_lines.select(
        archived_path("source_file").alias("file_path"),
        line_no.alias("line_no"),
        "line_text",
    )


def archived_path(restored_path: Column | str) -> Column:
    """Return a restored file's path in the archive by stripping any continuation suffix."""
    return F.substring_index(restored_path, _CONTINUATION_INFIX, 1)
