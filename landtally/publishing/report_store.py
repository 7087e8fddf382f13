"""A report store that supports upserts by key and overwrites by scenario."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, when

from landtally.functions.numbers import magnitude
from landtally.operators.columns import assign_constants, union_by_name
from landtally.operators.joins import null_safe_join, materialize_lookup
from landtally.schema import REPORT_COLUMNS, REPORT_KEY, SUBMISSION_KEY
from landtally.storage.versioned import VersionedTable


class ReportStore:
    """A versioned table of report rows. Writes append changes without reading existing rows."""

    def __init__(self, path: str, initial_reports: DataFrame):
        """Open the store at ``path``, creating it from ``initial_reports`` if it does not exist."""
        self.table = VersionedTable.open_or_create(
            path, initial_reports.select(*REPORT_COLUMNS)
        )

    def reports(self) -> DataFrame:
        """Return the current report rows."""
        return self.table.read(groups=SUBMISSION_KEY)

    def reports_with_origin(self) -> DataFrame:
        """Return the current rows, tagged ``inserted``, ``updated`` or ``kept`` by the last write.

        Keys are compared only for scenarios present in both that write and the previous version.
        """
        unchanged_df, new_df = self.table.split_at_latest_change(groups=SUBMISSION_KEY)
        previous_df = self.table.previous().read(groups=SUBMISSION_KEY)
        common_submissions = materialize_lookup(
            _find_common_keys(previous_df, new_df, SUBMISSION_KEY)
        )
        previous_matched_df = null_safe_join(
            previous_df, common_submissions, SUBMISSION_KEY, "left_semi"
        )
        resubmitted_df = null_safe_join(
            new_df, common_submissions, SUBMISSION_KEY, "left_semi"
        )
        new_submissions_df = null_safe_join(
            new_df, common_submissions, SUBMISSION_KEY, "left_anti"
        )
        common_keys = materialize_lookup(
            _find_common_keys(previous_matched_df, resubmitted_df, REPORT_KEY)
        )
        updated_keys = assign_constants(common_keys, origin="updated")
        return union_by_name(
            assign_constants(unchanged_df, origin="kept"),
            null_safe_join(resubmitted_df, updated_keys, REPORT_KEY, "left").fillna(
                {"origin": "inserted"}
            ),
            assign_constants(new_submissions_df, origin="inserted"),
        )

    def upsert(self, report: DataFrame) -> None:
        """Insert all rows of ``report``, replacing any stored rows with the same key."""
        self.table.upsert(report.select(*REPORT_COLUMNS), REPORT_KEY)

    def replace_scenarios(
        self, report: DataFrame, submissions: DataFrame | None = None
    ) -> DataFrame:
        """Overwrite the scenarios in ``report`` and return a per-scenario change summary.

        Any model and scenario listed in ``submissions`` but absent from ``report`` is deleted.
        """
        changes_df = assign_constants(report.select(*REPORT_COLUMNS), is_row=True)
        if submissions is not None:
            submissions = submissions.select(*SUBMISSION_KEY)
            changes_df = union_by_name(changes_df, submissions, fill_missing=True)
        before_df = self.reports()
        self.table.upsert(changes_df, SUBMISSION_KEY, removes=isnull("is_row"))
        replaced_keys = self.table.split_at_latest_change()[1].select(*SUBMISSION_KEY)
        if submissions is not None:
            replaced_keys = replaced_keys.unionByName(submissions)
        return _summarise_changes(before_df, self.reports(), replaced_keys)


def _find_common_keys(
    stored_df: DataFrame, new_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the keys present in both inputs. Grouping avoids join fan-out on duplicate keys."""
    combined_df = union_by_name(
        assign_constants(stored_df.select(*key_columns), is_new=False),
        assign_constants(new_df.select(*key_columns), is_new=True),
    )
    in_both = F.min("is_new") != F.max("is_new")
    return (
        combined_df.groupBy(*key_columns)
        .agg(in_both.alias("both"))
        .where("both")
        .drop("both")
    )


def _summarise_changes(
    before_df: DataFrame, after_df: DataFrame, replaced_keys: DataFrame
) -> DataFrame:
    """Return the action taken and the row counts before and after, per model and scenario."""
    combined_df = union_by_name(
        assign_constants(after_df.select(*SUBMISSION_KEY, "value"), side="after"),
        assign_constants(before_df.select(*SUBMISSION_KEY), side="before"),
        assign_constants(replaced_keys, side="replaced"),
        fill_missing=True,
    )
    row_counts = {
        side: count_if(col("side") == side) for side in ("before", "after", "replaced")
    }
    action = (
        when(row_counts["replaced"] == 0, "kept")
        .when(row_counts["after"] == 0, "removed")
        .when(row_counts["before"] == 0, "added")
        .otherwise("replaced")
    )
    return combined_df.groupBy(*SUBMISSION_KEY).agg(
        action.alias("action"),
        row_counts["before"].alias("rows_before"),
        row_counts["after"].alias("rows_after"),
        magnitude().alias("magnitude"),
    )
