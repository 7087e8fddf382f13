"""Export a report while forcing every sink task to fail once after its work and be retried.

This is a standalone script because a local session only retries tasks if configured to at startup.
"""

import sys
from pathlib import Path

from pyspark import TaskContext

from landtally.session import build_session
from landtally.sinks import headed_files
from landtally.sinks.scenario_csv import write_by_scenario
from tests.support import report_row, reports


def main(output_dir: str) -> None:
    def fail_first_attempt(results, step):
        yield from results
        if TaskContext.get().attemptNumber() == 0:
            Path(output_dir, f"failed-{step}").touch()
            raise OSError("made-up loss of a task")

    class FlakyWriteJob(headed_files._WriteJob):
        def draft(self, *args):
            return fail_first_attempt(super().draft(*args), "draft")

        def publish(self, *args):
            return fail_first_attempt(super().publish(*args), "publish")

    headed_files._WriteJob = FlakyWriteJob
    settings = {
        "spark.sql.files.maxRecordsPerFile": "7",
        "spark.sql.shuffle.partitions": "2",
    }
    with build_session("local[2, 2]", settings) as spark:
        rows = [report_row(float(n), scenario=f"s{n % 5}") for n in range(100)]
        write_by_scenario(reports(spark, rows), f"{output_dir}/out/")


if __name__ == "__main__":
    main(sys.argv[1])
