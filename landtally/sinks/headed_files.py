"""Write folders of CSV files with headers, staging and committing the files on the executors.

Spark's CSV writer cannot quote all strings while leaving numbers unquoted, and its text writer
supports neither headers nor a ``.csv`` suffix. This sink takes serialized records and runs two
jobs:

1. *Stage.* Tasks write their records to staged files (``draft``) in a hidden folder, under names
   unique to the task attempt, and return a manifest of those files. Spark keeps the result of one
   attempt per task, so files from failed and speculative attempts never enter the manifest. No
   output has changed at this point.
2. *Commit.* Files in the checkpointed manifest are numbered per output, and tasks move each one to
   ``<output>/part-<number>.csv``. A retried task skips the moves that are already complete.

Neither records nor file names pass through the driver. Each file is committed atomically, so a
single-file output is atomic too. If a job fails during the commit, rerun it to recover.

A rerun overwrites existing part files but never deletes any. If it produces fewer parts, the stale
ones are replaced with header-only files.
"""

import logging
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    row_number,
)
from pyspark.sql.pandas.types import from_arrow_schema

from landtally.errors import SettingsError
from landtally.storage import files
from landtally.storage.workspace import checkpoint
from landtally.tasks import (
    Batches,
    encode_lines,
    consecutive_groups,
    distribute_package,
)

log = logging.getLogger(__name__)

DEFAULT_ROWS_PER_FILE = 1_000_000

_PART_NAME_PATTERN = re.compile(r"part-.*\.csv")
_STAGED_FILE_SCHEMA = pa.schema(
    {
        "output": pa.string(),
        "draft": pa.string(),
        "records": pa.int64(),
        "bytes": pa.int64(),
    }
)


@dataclass(frozen=True)
class WriteSummary:
    """The number of outputs a write replaced, and the number of files and records it wrote."""

    outputs: int
    files: int
    records: int


def write_files_with_header(
    records: DataFrame,
    root: str,
    folder_name: Column,
    header: str,
    outputs: DataFrame | None = None,
) -> WriteSummary:
    """Write each ``record`` as a line, partitioned by ``output`` into subfolders of ``root``.

    ``folder_name`` must map each ``output`` to a unique name, and is evaluated once per file.
    An ``output`` listed in ``outputs`` that has no records gets one header-only file. Folders that
    appear in neither DataFrame are left untouched. Records per file are limited by the session's
    ``spark.sql.files.maxRecordsPerFile``, or by ``DEFAULT_ROWS_PER_FILE`` if that is not set.

    Executors access ``root`` through Arrow's file systems: a shared mount, HDFS, S3, GCS or Azure.
    """
    spark = records.sparkSession
    distribute_package(spark)
    max_records = int(spark.conf.get("spark.sql.files.maxRecordsPerFile"))
    job = _WriteJob(
        files.arrow_uri(spark, root),
        f"_drafts-{uuid.uuid4().hex}",
        f"{header}\n".encode(),
    )
    rows_per_file = max_records if max_records > 0 else DEFAULT_ROWS_PER_FILE

    # Rebalancing co-locates each output in a few partitions while still splitting skewed outputs.
    rebalanced_df = records.select("output", "record").hint("rebalance", "output")
    manifest = rebalanced_df.sortWithinPartitions("output").mapInArrow(
        lambda batches: job.draft(batches, rows_per_file),
        from_arrow_schema(_STAGED_FILE_SCHEMA),
    )
    try:
        file_system, root_path = FileSystem.from_uri(job.root)
        file_system.create_dir(f"{root_path}/{job.drafts}")
    except (OSError, pa.ArrowException) as error:
        raise SettingsError(f"Arrow cannot write to {job.root}: {error}") from error
    try:
        return _publish(job, checkpoint(manifest), outputs, folder_name)
    finally:
        try:
            file_system.delete_dir(f"{root_path}/{job.drafts}")
        except OSError as error:
            log.warning(
                "The drafts in %s/%s are left behind: %s", root, job.drafts, error
            )


@dataclass(frozen=True)
class _WriteJob:
    """Executor-side steps of a write. ``root`` is a URI and ``drafts`` its staging subfolder."""

    root: str
    drafts: str
    header: bytes

    def draft(self, batches: Batches, rows_per_file: int) -> Batches:
        """Stage records sorted by output, one file at a time, yielding a manifest row per file."""
        file_system, root = FileSystem.from_uri(self.root)
        for output, output_batches in consecutive_groups(batches, "output"):
            for _, chunks in groupby(
                _split_into_files(output_batches, rows_per_file), itemgetter(0)
            ):
                name, count = uuid.uuid4().hex, 0
                with file_system.open_output_stream(
                    f"{root}/{self.drafts}/{name}"
                ) as file:
                    size = file.write(self.header)
                    for _, records in chunks:
                        size += file.write(encode_lines(records))
                        count += len(records)
                entry = {
                    "output": output,
                    "draft": name,
                    "records": count,
                    "bytes": size,
                }
                yield pa.RecordBatch.from_pylist([entry], _STAGED_FILE_SCHEMA)

    def publish(self, batches: Batches) -> Batches:
        """Move staged files to their final paths and yield the manifest unchanged. Idempotent."""
        file_system, root = FileSystem.from_uri(self.root)

        def write_header_only_file(path: str) -> None:
            staged_path = f"{root}/{self.drafts}/{uuid.uuid4().hex}"
            with file_system.open_output_stream(staged_path) as file:
                file.write(self.header)
            file_system.move(staged_path, path)

        for batch in batches:
            for entry in batch.to_pylist():
                folder = f"{root}/{entry['folder']}"
                path = f"{folder}/{_part_name(entry['number'])}"
                file_system.create_dir(folder)
                if entry["draft"] is None:
                    write_header_only_file(path)
                else:
                    staged_path = f"{root}/{self.drafts}/{entry['draft']}"
                    _move_idempotently(file_system, staged_path, path, entry["bytes"])
                if entry["number"] == 0:
                    for stale_path in _find_stale_parts(
                        file_system, folder, entry["parts"]
                    ):
                        write_header_only_file(stale_path)
            yield batch


def _publish(
    job: _WriteJob, manifest: DataFrame, outputs: DataFrame | None, folder_name: Column
) -> WriteSummary:
    if outputs is not None:
        manifest = manifest.unionByName(
            outputs.select("output").distinct(), allowMissingColumns=True
        )
    # Window partitions stay small because the manifest has only one row per file.
    output_window = Window.partitionBy("output")
    numbered_df = manifest.withColumns(
        {
            "folder": folder_name,
            "number": row_number().over(output_window.orderBy(asc_nulls_last("draft")))
            - 1,
            "parts": greatest(F.count("draft").over(output_window), lit(1)),
        }
    ).where(col("number") < col("parts"))
    num_partitions = manifest.sparkSession.sparkContext.defaultParallelism
    repartitioned_df = numbered_df.repartition(num_partitions, "output", "number")
    totals = repartitioned_df.mapInArrow(
        job.publish, repartitioned_df.schema.toNullable()
    ).agg(
        count_if(col("number") == 0), F.count("*"), coalesce(F.sum("records"), lit(0))
    )
    return WriteSummary(*totals.first())


def _split_into_files(
    batches: Batches, rows_per_file: int
) -> Iterator[tuple[int, pa.Array]]:
    """Yield ``(file_index, chunk)`` pairs, with at most ``rows_per_file`` records per file."""
    rows_assigned = 0
    for batch in batches:
        records = batch["record"]
        while len(records):
            file_index, offset = divmod(rows_assigned, rows_per_file)
            chunk = records[: rows_per_file - offset]
            records = records[rows_per_file - offset :]
            rows_assigned += len(chunk)
            yield file_index, chunk


def _part_name(number: int) -> str:
    return f"part-{number:05d}.csv"


def _move_idempotently(
    file_system: FileSystem, draft: str, target_path: str, size: int
) -> None:
    """Move a staged file of ``size`` bytes, unless another task attempt has already moved it."""
    try:
        file_system.move(draft, target_path)
    except OSError:
        source, target = file_system.get_file_info([draft, target_path])
        if source.is_file or target.size != size:
            raise


def _find_stale_parts(file_system: FileSystem, folder: str, parts: int) -> list[str]:
    """Return the paths of existing part files that the ``parts`` new files do not overwrite."""
    new_names = set(map(_part_name, range(parts)))
    return [
        file_info.path
        for file_info in file_system.get_file_info(FileSelector(folder))
        if _PART_NAME_PATTERN.fullmatch(file_info.base_name)
        and file_info.base_name not in new_names
    ]
