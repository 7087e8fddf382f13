"""Utilities for running this package's Arrow code inside Spark tasks."""

import io
import threading
import weakref
import zipfile
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import SparkSession

from landtally.storage.files import write_bytes_atomically
from landtally.storage.workspace import work_folder

Batches = Iterator[pa.RecordBatch]

_PACKAGE_DIR = Path(__file__).resolve().parent
_DISTRIBUTION_LOCK = threading.Lock()
_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors so they can import it without having it installed."""
    with _DISTRIBUTION_LOCK:
        if spark.sparkContext not in _contexts_with_package:
            path = f"{work_folder(spark, _PACKAGE_DIR.name)}.zip"
            write_bytes_atomically(spark, path, _build_package_archive())
            spark.sparkContext.addPyFile(path)
            _contexts_with_package.add(spark.sparkContext)


def consecutive_groups(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[object, Batches]]:
    """Lazily group consecutive rows by ``column``, without buffering a whole group in memory."""

    def split_into_runs(batch: pa.RecordBatch) -> Batches:
        run_ends = pc.run_end_encode(batch[column]).run_ends.to_pylist()
        return (batch[start:end] for start, end in pairwise([0, *run_ends]))

    return groupby(
        (run for batch in batches for run in split_into_runs(batch)),
        lambda x: x[column][0].as_py(),
    )


def encode_lines(lines: pa.Array) -> bytes:
    """Encode one or more non-null lines as UTF-8, each terminated by a line feed."""
    list_array = pa.ListArray.from_arrays([0, len(lines)], lines.cast(pa.binary()))
    return pc.binary_join(list_array, b"\n")[0].as_py() + b"\n"


def _build_package_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
