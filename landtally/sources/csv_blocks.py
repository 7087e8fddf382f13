"""Parsing CSV files with many tasks each, even if their fields hold line breaks.

Spark hands a task one block of a file, and the task cannot see whether its first line starts a
record or goes on with a quoted field. Spark's own reader therefore gives such a file to a single
task. But in RFC 4180 quotes come in pairs, so a line starts a record exactly if an even number of
quotes precedes it:

1. One pass counts, per block, the lines with an odd number of quotes.
2. A running sum over each file's blocks tells which of them begin inside a record.
3. A second pass parses the records that lie within a block, where they are read. The fragments of
   those that cross into the next block are set aside, at most two per block.
4. The fragments are grouped into records, which are parsed in the same way.

Only the fragments and one row per block are shuffled.
"""

import csv
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyarrow.csv import ConvertOptions, ParseOptions, ReadOptions, read_csv
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count_if,
    isnotnull,
    isnull,
    last,
    lead,
    make_valid_utf8,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from landtally.errors import MalformedCsvError
from landtally.functions.records import has_odd_quotes, has_unclosed_quoted_field
from landtally.session import session_settings
from landtally.sinks.tables import write_table
from landtally.storage.workspace import work_folder
from landtally.tasks import (
    Batches,
    encode_lines,
    consecutive_groups,
    distribute_package,
)

_QUOTE, _LINE_FEED = b'"\n'
# What may stand on the outer side of a field's quote. A doubled quote closes and opens again.
_QUOTE_ADJACENT_BYTES = list(b',"\r\n')
_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
# Where a line lies: the id of its block, and the offset of that block in its file.
_POSITION_COLUMNS = ("_block", "_offset")


def read_lines(spark: SparkSession, path: str, **options: object) -> DataFrame:
    """The lines of text files, for :func:`parse_csv_lines`. They keep their carriage returns."""
    return spark.read.options(**options).text(path, lineSep="\n")


def has_quoted_line_break(spark: SparkSession, path: str) -> bool:
    """Whether some line ends inside a quoted field. The search stops at the first that does.

    A quote in the middle of an unquoted field, as in ``5" pipe``, opens nothing.
    """
    lines = spark.read.text(path)
    line = col("value")
    # Counting quotes is much cheaper than matching fields, and settles it for most files.
    if lines.where(has_odd_quotes(line)).isEmpty():
        return False
    return not lines.where(has_unclosed_quoted_field(line)).isEmpty()


def parse_csv_lines(
    lines: DataFrame, names: Sequence[str] | None = None, null_text: str = ""
) -> DataFrame:
    """The records in the files of :func:`read_lines`, as text columns named by the header.

    Every file must start with the same header, which is ``names`` if they are given. Columns of
    partition folders follow the fields. A field is null if it is ``null_text`` without quotes.

    The files are parsed at once, into the shared folder. A record of another width, a quote inside
    an unquoted field or one that is never closed raises a :class:`MalformedCsvError`.
    """
    spark = lines.sparkSession
    distribute_package(spark)
    folder_columns = lines.columns[1:]
    path = col("_metadata.file_path")
    offset = col("_metadata.file_block_start")
    placed = lines.select(
        path.alias("_path"),
        xxhash64(path, offset).alias("_block"),
        offset.alias("_offset"),
        make_valid_utf8("value").alias("value"),
        *folder_columns,
    )
    # The size of a block follows the number of cores, which must not change between the passes.
    parallelism = spark.conf.get(_MIN_PARTITIONS_KEY, None) or str(
        spark.sparkContext.defaultParallelism
    )
    with session_settings(spark, {_MIN_PARTITIONS_KEY: parallelism}):
        names = names or _read_header(placed)
        opened_in = _continued_blocks(placed)
        parsed = _parse_blocks(placed.drop("_path"), names, null_text, opened_in)

    records = parsed.where(isnull("value"))
    if opened_in:
        in_order = sort_array(collect_list(struct("_offset", "value")))["value"]
        crossing = (
            parsed.where(isnotnull("value"))
            .groupBy("_block", *folder_columns)
            .agg(
                F.min("_offset").alias("_offset"),
                array_join(in_order, "").alias("value"),
            )
        )
        records = records.unionByName(_parse_blocks(crossing, names, null_text, {}))
    return records.drop(*_POSITION_COLUMNS, "value").toDF(*names, *folder_columns)


def _read_header(placed: DataFrame) -> list[str]:
    """The header of the file that is scanned first. Its names may hold a few line breaks too."""
    first_lines = placed.select("value").head(100)
    try:
        return next(
            filter(None, csv.reader(f"{line}\n" for (line,) in first_lines)), []
        )
    except csv.Error as error:
        raise MalformedCsvError(f"the header is no CSV record: {error}") from error


def _continued_blocks(placed: DataFrame) -> dict[int, int]:
    """For each block that begins inside a record, the block in which that record starts.

    The driver has listed every block to plan the scan, and these are a small part of them.
    """
    flips = count_if(has_odd_quotes(col("value")))
    blocks = placed.groupBy("_path", *_POSITION_COLUMNS).agg(flips.alias("flips"))
    in_file = Window.partitionBy("_path").orderBy("_offset")
    ends = blocks.select(
        "_path",
        lead("_block").over(in_file).alias("next_block"),
        last(when(col("flips") > 0, col("_block")), True)
        .over(in_file)
        .alias("opened_in"),
        (F.sum("flips").over(in_file) % 2 == 1).alias("is_open"),
    )
    continued = {}
    for end in ends.where("is_open").collect():
        if end.next_block is None:
            raise MalformedCsvError(f"a quote in {end['_path']} is never closed")
        continued[end.next_block] = end.opened_in
    return continued


def _parse_blocks(
    placed: DataFrame,
    names: Sequence[str],
    null_text: str,
    opened_in: Mapping[int, int],
) -> DataFrame:
    """A stored row for each whole record, with its fields, and for each fragment, as ``value``."""
    spark = placed.sparkSession
    fields = [
        StructField(f"_{position}", StringType()) for position in range(len(names))
    ]
    schema = StructType([*fields, *placed.schema.toNullable()])
    parser = _BlockParser(list(names), null_text, to_arrow_schema(schema))

    def parse_blocks(batches: Batches) -> Batches:
        for block, lines in consecutive_groups(batches, "_block"):
            yield from parser.parse(lines, opened_in.get(block))

    parsed = placed.mapInArrow(parse_blocks, schema)
    try:
        return write_table(parsed, work_folder(spark, "parsed"), "records")
    except (PySparkException, Py4JJavaError) as error:
        if found := re.search(f"{MalformedCsvError.__name__}: (.*)", str(error)):
            raise MalformedCsvError(found[1]) from error
        raise


@dataclass(frozen=True)
class _BlockParser:
    names: list[str]
    null_text: str
    schema: pa.Schema

    def parse(self, batches: Batches, opened_in: int | None) -> Batches:
        """The records and fragments in the lines of one block.

        A fragment gets the block in which its record starts, and an offset that orders it among
        the record's fragments. That offset is 0 only where the record is a file's first.
        """
        first = next(batches)
        place = first[:1].drop_columns("value").to_pylist()[0]
        is_inside = opened_in is not None
        expects_header = place["_offset"] == 0
        text = b""
        for batch in chain([first], batches):
            text += encode_lines(batch["value"])
            ends = _find_record_ends(text, is_inside)
            if not len(ends):
                continue
            start = ends[0] if is_inside else 0
            if is_inside:
                yield self._fragment(text[:start], place | {"_block": opened_in})
            whole = text[start : ends[-1]]
            text = text[ends[-1] :]
            is_inside = False
            if whole.strip(b"\r\n"):
                yield from self._records(whole, place, expects_header)
                expects_header = False
        if is_inside:
            yield self._fragment(text, place | {"_block": opened_in})
        elif text:
            yield self._fragment(text, place | {"_offset": 0 if expects_header else 1})

    def _fragment(self, text: bytes, place: dict) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [place | {"value": text.decode()}], self.schema
        )

    def _records(
        self, text: bytes, place: dict, has_header: bool
    ) -> list[pa.RecordBatch]:
        table = self._split_fields(text)
        if has_header:
            header, table = [
                column[0].as_py() or "" for column in table.columns
            ], table[1:]
            if [name.lower() for name in header] != [
                name.lower() for name in self.names
            ]:
                raise MalformedCsvError(
                    f"a file has the header {header} instead of {self.names}"
                )
        others = list(self.schema)[len(self.names) :]
        constants = [
            pa.repeat(pa.scalar(place.get(x.name), x.type), len(table)) for x in others
        ]
        return pa.Table.from_arrays(
            [*table.columns, *constants], schema=self.schema
        ).to_batches()

    def _split_fields(self, text: bytes) -> pa.Table:
        columns = self.schema.names[: len(self.names)]
        # Without the blank line, Arrow would take a label's leading U+FEFF for a byte order mark.
        text = b"\n" + text
        reading = ReadOptions(
            column_names=columns, block_size=len(text), use_threads=False
        )
        conversion = ConvertOptions(
            column_types=dict.fromkeys(columns, pa.string()),
            null_values=[self.null_text],
            strings_can_be_null=True,
            quoted_strings_can_be_null=False,
        )
        parsing = ParseOptions(newlines_in_values=True)
        try:
            return read_csv(pa.py_buffer(text), reading, parsing, conversion)
        except pa.ArrowInvalid as error:
            raise MalformedCsvError(str(error)) from error


def _find_record_ends(text: bytes, starts_inside: bool) -> np.ndarray:
    """The offsets after the line feeds that are outside quotes. ``text`` ends with a line feed."""
    data = np.frombuffer(text, np.uint8)
    quotes = np.flatnonzero(data == _QUOTE)
    line_feeds = np.flatnonzero(data == _LINE_FEED)
    opening = quotes[starts_inside::2]
    closing = quotes[not starts_inside :: 2]
    beside = np.concatenate([opening - 1, closing + 1])
    if len(stray := beside[~np.isin(data[beside], _QUOTE_ADJACENT_BYTES)]):
        excerpt = text[max(stray.min() - 30, 0) : stray.min() + 30].decode(
            errors="replace"
        )
        raise MalformedCsvError(
            f"a quote stands in the middle of a field, in {excerpt!r}"
        )
    return line_feeds[np.searchsorted(quotes, line_feeds) % 2 == starts_inside] + 1
