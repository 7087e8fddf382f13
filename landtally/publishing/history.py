"""Type 2 (SCD) history of delivered facts, for tracing the figures behind a dated report.

At any point in time, a fact's effective delivery is the latest version received so far. A delivery
that arrives after, or at the same time as, a newer version therefore never takes effect.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, isnull, lit, struct, when

from landtally.operators.running import WINDOW_ROWS, Grouping
from landtally.publishing.deliveries import get_latest_versions
from landtally.schema import RAW_COLUMNS, RAW_LABELS


def build_fact_history(
    deliveries: DataFrame, window_rows: int = WINDOW_ROWS
) -> DataFrame:
    """Return every delivery that took effect, excluding withdrawals, with its validity period.

    ``valid_from`` is inclusive. ``valid_to`` is exclusive, and null for the current version.
    ``ended_by`` is ``correction`` or ``withdrawal``. Replays and row order do not affect the
    result, and a fact with more than ``window_rows`` deliveries is split across several tasks.
    """
    grouping = Grouping.measured(deliveries, RAW_LABELS, window_rows)
    if grouping.large is not None:
        deliveries = get_latest_versions(deliveries, [*RAW_LABELS, "received_at"])
    version = struct("computed_at", "delivery_id")
    ranked_df = grouping.with_preceding(
        deliveries, "best", "max", version, ["received_at", version.desc()]
    )
    effective_df = ranked_df.where(isnull("best") | (version > col("best")))

    arrival = struct("received_at", "withdrawn")
    periods_df = grouping.with_preceding(
        effective_df, "next", "min", arrival, [desc("received_at")]
    )
    next_is_withdrawal = col("next.withdrawn")
    return periods_df.where(~col("withdrawn")).select(
        "delivery_id",
        *RAW_COLUMNS,
        col("received_at").alias("valid_from"),
        col("next.received_at").alias("valid_to"),
        when(next_is_withdrawal, "withdrawal")
        .when(~next_is_withdrawal, "correction")
        .alias("ended_by"),
    )


def get_facts_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the :func:`build_fact_history` rows valid at ``as_of``, a timezone-naive datetime."""
    as_of_ts = lit(as_of.isoformat()).cast("timestamp_ntz")
    not_expired = isnull("valid_to") | (as_of_ts < col("valid_to"))
    return history.where((col("valid_from") <= as_of_ts) & not_expired)
