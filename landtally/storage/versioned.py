"""A versioned, merge-on-read Parquet table with atomic commits.

An in-place overwrite can fail partway and lose rows. Instead, each commit writes a new directory
and then publishes a small manifest listing the table's directories. Until then readers see the
previous version, so an interrupted commit has no effect and is safe to retry.

Reads use an aggregation to select the rows of the latest commit for each key. They slow down as
commits accumulate, until :meth:`VersionedTable.compact` rewrites the table into one directory.

    <path>/data/<commit>/part-*.parquet
    <path>/versions/<number>.json
"""

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from landtally.errors import ConcurrentWriteError, SettingsError
from landtally.operators.joins import (
    broadcast_if_measured_small,
    null_safe_join,
    materialize_lookup,
)
from landtally.operators.sieve import split_by_bloom_filter
from landtally.storage import files
from landtally.storage.sizes import file_bytes
from landtally.storage.workspace import checkpoint

# Up to this size on disk, shuffling all rows is cheaper than Bloom filtering the unaffected ones.
BLOOM_FILTER_THRESHOLD_BYTES = 8 << 20


@dataclass(frozen=True)
class _Version:
    number: int
    schema: str
    # Data directories, oldest first, each mapped to its upsert key (empty for a full snapshot).
    folders: dict[str, Sequence[str]] = field(default_factory=dict)
    last_batch: int = -1


class VersionedTable:
    """A single-writer table at a specific version. Use :meth:`open` or :meth:`open_or_create`.

    Streaming writers pass a ``batch_id`` with each commit, so a replay of the last batch is skipped.
    """

    def __init__(self, spark: SparkSession, path: str, version: _Version):
        self._spark = spark
        self._path = path
        self._version = version

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> "VersionedTable":
        """Open the table at ``path``, at its latest version by default."""
        manifests = [
            n
            for n in files.list_names(spark, f"{path}/versions")
            if n.endswith(".json")
        ]
        if not manifests:
            raise FileNotFoundError(f"No table at {path}")
        manifest_name = manifests[-1] if version is None else f"{version:08d}.json"
        manifest_json = files.read_text(spark, f"{path}/versions/{manifest_name}")
        return cls(spark, path, _Version(**json.loads(manifest_json)))

    @classmethod
    def open_or_create(cls, path: str, initial_df: DataFrame) -> "VersionedTable":
        """Open the table at ``path``, creating it from ``initial_df`` if it does not exist."""
        table = cls.open_or_declare(path, initial_df)
        if table.version == 0:
            table._start_over(initial_df)
        return table

    @classmethod
    def open_or_declare(cls, path: str, df: DataFrame) -> "VersionedTable":
        """Open the table at ``path``, or an empty one with the schema of ``df`` (batch or stream)."""
        try:
            return cls.open(df.sparkSession, path)
        except FileNotFoundError:
            return cls(
                df.sparkSession, path, _Version(0, df.schema.toNullable().toDDL())
            )

    @property
    def version(self) -> int:
        """The version number, incremented by every upsert and rewrite."""
        return self._version.number

    def previous(self) -> "VersionedTable":
        """Return the table as of the previous version."""
        if self.version > 1:
            return self.open(self._spark, self._path, self.version - 1)
        return VersionedTable(
            self._spark, self._path, _Version(0, self._version.schema)
        )

    def read(self, groups: Sequence[str] = ()) -> DataFrame:
        """Read a snapshot of this version. Later commits are not visible.

        ``groups`` optionally names low-cardinality key columns. The result is the same, but upserts
        are first matched by group, using lookups materialized in shared storage.
        """
        return _drop_tombstones(self._newest(groups))

    def split_at_latest_change(
        self, groups: Sequence[str] = ()
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows unchanged by the latest commit and the rows it upserted."""
        latest = [
            folder for folder, key in list(self._version.folders.items())[-1:] if key
        ]
        is_earlier = col("_version") < self.version if latest else lit(True)
        return _drop_tombstones(
            self._newest(groups).where(is_earlier)
        ), _drop_tombstones(self._scan(latest))

    def has_taken(self, batch_id: int | None) -> bool:
        """Return whether ``batch_id`` is the last committed micro-batch. Raises if it is older."""
        if batch_id is not None and batch_id < self._version.last_batch:
            raise SettingsError(
                f"{self._path} is ahead of its stream; was the checkpoint lost?"
            )
        return batch_id == self._version.last_batch

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        batch_id: int | None = None,
        removes: Column | bool = False,
    ) -> None:
        """Upsert ``df``, replacing all existing rows with a matching ``key``.

        Rows where ``removes`` is true are tombstones. No existing data is read or rewritten.
        """
        if not self.has_taken(batch_id):
            folders = self._version.folders | {self._write(df, removes): key}
            last_batch = self._version.last_batch if batch_id is None else batch_id
            self._publish(folders=folders, last_batch=last_batch)

    def compact(self) -> None:
        """Rewrite the current rows into one directory so that reads are a plain scan again."""
        self._start_over(self.read())

    def superseded_folders(self) -> list[str]:
        """List the data directories this version does not use, for a retention job to delete."""
        return [
            f"{self._path}/data/{name}"
            for name in files.list_names(self._spark, f"{self._path}/data")
            if int(name.partition("-")[0]) <= self.version
            and name not in self._version.folders
        ]

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        schema = f"{self._version.schema}, _version int, _removes boolean"
        paths = [f"{self._path}/data/{folder}" for folder in folders]
        if not paths:
            return self._spark.createDataFrame([], schema).limit(0)
        return self._spark.read.schema(schema).parquet(*paths)

    def _newest(self, groups: Sequence[str]) -> DataFrame:
        """Return the stored rows, including tombstones, that no later commit has superseded.

        For large tables, only rows that may share a key with an upsert are shuffled.
        """
        folders = self._version.folders
        df = self._scan(folders)
        table_bytes = file_bytes(df)
        for key in sorted({tuple(key) for key in folders.values() if key}):
            changes_df = self._scan(
                folder for folder in folders if tuple(folders[folder]) == key
            )
            is_large = (
                table_bytes - file_bytes(changes_df) > BLOOM_FILTER_THRESHOLD_BYTES
            )
            if groups and set(groups) < set(key):
                # An upsert can only supersede rows in groups that exist in an earlier commit.
                existing_groups = (
                    self._scan(list(folders)[:-1]).select(*groups).distinct()
                )
                changes_df = null_safe_join(
                    changes_df, materialize_lookup(existing_groups), groups, "left_semi"
                )
            max_versions = changes_df.groupBy(*key).agg(
                F.max("_version").alias("_newest")
            )
            if set(groups) == set(key):
                # One row per changed group. A sort-merge join would sort whole groups in one task.
                changes_df = checkpoint(max_versions)
                max_versions = broadcast_if_measured_small(changes_df)
            elif is_large:
                # Based on size on disk, Spark would broadcast keys that take hundreds of megabytes.
                max_versions = max_versions.hint("merge")
            df, unaffected_df = (
                split_by_bloom_filter(df, changes_df, key) if is_large else (df, None)
            )
            is_current = isnull("_newest") | (col("_version") >= col("_newest"))
            df = (
                null_safe_join(df, max_versions, key, "left")
                .where(is_current)
                .drop("_newest")
            )
            if unaffected_df is not None:
                df = df.unionByName(unaffected_df)
        return df

    def _start_over(self, df: DataFrame) -> None:
        self._publish(folders={self._write(df, removes=False): ()})

    def _write(self, df: DataFrame, removes: Column | bool) -> str:
        folder = f"{self.version + 1:08d}-{uuid.uuid4().hex}"
        metadata_columns = {"_version": lit(self.version + 1), "_removes": lit(removes)}
        output_df = df.withColumns(metadata_columns).select(self._scan(()).columns)
        output_df.write.parquet(f"{self._path}/data/{folder}")
        return folder

    def _publish(self, **updates: object) -> None:
        version = replace(self._version, number=self.version + 1, **updates)
        path = f"{self._path}/versions/{version.number:08d}.json"
        try:
            files.publish_text(self._spark, path, json.dumps(asdict(version)))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self._path} changed after it was opened"
            ) from error
        self._version = version


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.where(~col("_removes")).drop("_version", "_removes")
