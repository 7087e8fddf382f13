"""Read and write CSV output partitioned by scenario, writing all scenarios in a single pass.

Each scenario is written to the folder ``<prefix>label=<scenario>``, with the label URL-encoded;
:func:`scenario_folder` returns that path. The folder contains ``part-00000.csv``, plus more parts
for large scenarios. The prefix is a plain string: ``out/`` gives ``out/label=...`` and ``out/v2_``
gives ``out/v2_label=...``. Strings are always quoted, numbers are not, and null is an unquoted
``NA``, so null, the empty string and the label ``NA`` remain distinct.
"""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    replace,
    sha2,
    substring,
    url_encode,
    when,
)

from landtally.functions.labels import MISSING_LABEL
from landtally.schema import REPORT_COLUMNS, REPORT_SCHEMA
from landtally.session import session_settings
from landtally.sinks.headed_files import WriteSummary, write_files_with_header
from landtally.sinks.report_csv import HEADER, NUMBER_TYPES, parse_report
from landtally.sources.csv_blocks import read_lines
from landtally.storage import files

# File systems allow 255 bytes per name. This leaves room for a prefix and for a long label's hash.
_MAX_LABEL_BYTES = 160


def write_by_scenario(
    report: DataFrame, prefix: str, scenarios: DataFrame | None = None
) -> WriteSummary:
    """Overwrite the output of each scenario in ``report`` or ``scenarios``, leaving others intact.

    Every file has a header, and a scenario with no report rows gets a header-only file. Nothing is
    overwritten until all rows are staged; see :mod:`landtally.sinks.headed_files` for details.
    """
    folder, stem = _split_prefix(prefix)
    output_key = col("scenario").alias("output")
    folder_name = _folder_name(stem, col("output"))
    records = report.select(output_key, _to_csv_record().alias("record"))
    outputs = None if scenarios is None else scenarios.select(output_key)
    return write_files_with_header(
        records, folder, folder_name, ",".join(HEADER), outputs
    )


def scenario_folder(spark: SparkSession, prefix: str, scenario: str | None) -> str:
    """Return a scenario's output path, handling long labels and special characters."""
    folder, stem = _split_prefix(prefix)
    folder_name = _folder_name(stem, lit(scenario).cast("string"))
    return f"{folder}/{spark.range(1).select(folder_name).first()[0]}"


def read_by_scenario(
    spark: SparkSession, prefix: str, scenario: str | None = None
) -> DataFrame:
    """Read back the exact rows written for one scenario, or for all scenarios under ``prefix``."""
    if scenario is None:
        path_glob = files.escape_glob("/".join(_split_prefix(prefix))) + "*"
    else:
        path_glob = files.escape_glob(scenario_folder(spark, prefix, scenario))
    if not files.glob_exists(spark, path_glob):
        return spark.createDataFrame([], REPORT_SCHEMA).limit(0)
    # Otherwise Spark looks for streaming metadata under the literal glob and warns of a missing path.
    with session_settings(
        spark, {"spark.sql.streaming.fileStreamSink.ignoreMetadata": "true"}
    ):
        lines = read_lines(
            spark, path_glob, recursiveFileLookup=True, pathGlobFilter="part-*.csv"
        )
    return parse_report(lines, MISSING_LABEL)


def _to_csv_record() -> Column:
    """Serialize a report row as a CSV record."""

    def format_field(name: str) -> Column:
        text = col(name).cast("string")
        quote = lit('"')
        if name not in NUMBER_TYPES:
            text = concat(quote, replace(text, quote, lit('""')), quote)
        return coalesce(text, lit(MISSING_LABEL))

    return concat_ws(",", *map(format_field, REPORT_COLUMNS))


def _folder_name(stem: str, scenario: Column) -> Column:
    """Build a unique folder name per scenario. Long labels are truncated and get a hash suffix."""
    escaped = url_encode(scenario)
    for char, replacement in (("+", "%20"), ("*", "%2A")):
        escaped = replace(escaped, lit(char), lit(replacement))
    digest = substring(sha2(scenario, 256), 1, 32)
    truncated = concat_ws("~", substring(escaped, 1, _MAX_LABEL_BYTES), digest)
    label = when(length(escaped) > _MAX_LABEL_BYTES, truncated).otherwise(escaped)
    return concat(lit(stem), coalesce(label, lit(f"~{MISSING_LABEL}")))


def _split_prefix(prefix: str) -> tuple[str, str]:
    """Split ``prefix`` into the parent folder and the name prefix of its scenario folders."""
    folder, stem = posixpath.split(prefix)
    return folder or ".", f"{stem}label="
