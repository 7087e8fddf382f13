"""A per-scenario export that can be interrupted at any point and resumed later.

The report is first staged in the progress directory, hash-partitioned by scenario into batches
called waves. Waves are then exported one at a time, and each is marked finished only after all its
outputs are written. A restart reads only the staged rows of the unfinished waves.

    <progress>/export.json           manifest with the export's source and output prefix
    <progress>/staged/wave=<n>/      the rows and the scenarios to export
    <progress>/finished/wave=<n>/    the names of the finished scenarios
"""

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64

from landtally.errors import SettingsError
from landtally.jobs.reports import legacy_report
from landtally.operators.columns import assign_constants
from landtally.operators.joins import null_safe_join
from landtally.operators.template import distinct_scenarios
from landtally.schema import REPORT_SCHEMA
from landtally.sinks.scenario_csv import read_by_scenario, write_by_scenario
from landtally.sources.model_output import scanning, stored_bytes
from landtally.storage import files

log = logging.getLogger(__name__)


class ScenarioExport:
    """A resumable export of one report. Reuse ``progress_dir`` to resume; use a new one to restart.

    ``source`` identifies the report's input. A progress directory is bound to the source and output
    prefix it was first used with; any other combination raises ``SettingsError``.
    """

    def __init__(
        self, spark: SparkSession, source: str, output_prefix: str, progress_dir: str
    ):
        self._spark = spark
        self._prefix = output_prefix
        self._staged = f"{progress_dir}/staged"
        self._finished = f"{progress_dir}/finished"

        manifest_path = f"{progress_dir}/export.json"
        expected = {"source": source, "prefix": output_prefix}
        if not files.exists(spark, manifest_path):
            files.publish_text(spark, manifest_path, json.dumps(expected))
        manifest = json.loads(files.read_text(spark, manifest_path))
        if manifest != expected:
            raise SettingsError(
                f"{progress_dir} belongs to the export of {manifest['source']} to {manifest['prefix']}; "
                f"use a new progress folder to export {source} to {output_prefix}"
            )

    def is_staged(self) -> bool:
        """Return whether the report is fully staged, so its source is no longer needed."""
        return files.is_complete(self._spark, self._staged)

    def stage(self, report: DataFrame, waves: int = 16) -> None:
        """Stage the report, partitioned by wave. Scenarios of placeholder rows also get an output.

        More ``waves`` means less work is lost on interruption, but each wave costs a few small
        jobs. This is a no-op if the report is already staged.
        """
        if self.is_staged():
            return
        flagged_df = (
            report
            if "is_row" in report.columns
            else assign_constants(report, is_row=True)
        )
        with_wave_df = flagged_df.withColumn("wave", pmod(xxhash64("scenario"), waves))
        with_wave_df.write.mode("overwrite").partitionBy("wave").parquet(self._staged)

    def run(self, max_waves: int | None = None) -> list[str]:
        """Export the unfinished waves, up to ``max_waves`` if given, and return their names."""
        waves = self.unfinished_waves()[:max_waves]
        reader = self._spark.read.schema(f"{REPORT_SCHEMA}, is_row boolean")
        for wave in waves:
            staged_df = reader.parquet(f"{self._staged}/{wave}")
            scenarios_df = distinct_scenarios(staged_df)
            write_by_scenario(staged_df.where("is_row"), self._prefix, scenarios_df)
            scenarios_df.write.mode("overwrite").parquet(f"{self._finished}/{wave}")
            log.info("Finished %s", wave)
        return waves

    def unfinished_waves(self) -> list[str]:
        """Return the staged waves that have not been exported yet."""
        if not self.is_staged():
            raise SettingsError(f"No report is staged at {self._staged}")
        staged = [
            name
            for name in files.list_names(self._spark, self._staged)
            if name.startswith("wave=")
        ]
        finished = self._finished_waves()
        return [wave for wave in staged if wave not in finished]

    def finished_scenarios(self) -> DataFrame:
        """Return the scenarios marked as finished."""
        paths = [f"{self._finished}/{wave}" for wave in self._finished_waves()]
        if not paths:
            return self._spark.createDataFrame([], "scenario string").limit(0)
        return self._spark.read.schema("scenario string").parquet(*paths)

    def finished_rows(self) -> DataFrame:
        """Return the exported rows of the finished scenarios."""
        exported_df = read_by_scenario(self._spark, self._prefix)
        return null_safe_join(
            exported_df, self.finished_scenarios(), ["scenario"], "left_semi"
        )

    def _finished_waves(self) -> list[str]:
        return [
            wave
            for wave in files.list_names(self._spark, self._finished)
            if files.is_complete(self._spark, f"{self._finished}/{wave}")
        ]


def open_legacy_export(
    spark: SparkSession,
    input_path: str,
    output_prefix: str,
    progress_dir: str,
    *,
    settings_dir: str | None = None,
    waves: int = 16,
) -> ScenarioExport:
    """Open a resumable export for legacy eleven-column input, converting it only if not yet staged.

    The input is identified by its path and size, and the settings by their directory.
    """
    input_bytes = stored_bytes(spark, input_path)
    source = (
        f"{input_path} ({input_bytes} bytes, settings {settings_dir or 'built in'})"
    )
    export = ScenarioExport(spark, source, output_prefix, progress_dir)
    if not export.is_staged():
        with scanning():
            export.stage(legacy_report(spark, input_path, settings_dir), waves)
    return export
