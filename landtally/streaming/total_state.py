"""Stateful totals over a stream of corrections, with each total's members stored as keyed state.

A total is always recomputed from its members. Subtracting a superseded value would accumulate
floating-point error and could not undo a NaN. The state holds one entry per member (roughly one
per scenario run and member code), regardless of the number of corrections. Each micro-batch reads
only the state of the totals it affects.
"""

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    lit,
    md5,
    struct,
    to_json,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from landtally.streaming.feed import keep_latest_within_partition

_STATE_SCHEMA = (
    "members array<struct<member: string, computed: long, delivery_id: long, value: string, "
    "withdrawn: boolean>>"
)
_NULL_TIMESTAMP_SENTINEL = -(1 << 63)


def compute_updated_totals(
    recoded_df: DataFrame, group_key: Sequence[str], member: Sequence[str]
) -> DataFrame:
    """Emit ``value`` and ``source_rows`` for each total changed by a batch of recoded deliveries.

    Deliveries with the same ``group_key`` and ``member`` are versions of one fact; the latest by
    ``computed_at``, then ``delivery_id``, is used. ``source_rows`` is 0 if all members are withdrawn.
    """
    since_epoch = col("computed_at") - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    epoch_micros = (since_epoch.cast("decimal(24, 6)") * 1_000_000).cast("long")
    versions_df = recoded_df.select(
        to_json(struct(*group_key)).alias("total"),
        md5(to_json(struct(*member))).alias("member"),
        coalesce(epoch_micros, lit(_NULL_TIMESTAMP_SENTINEL)).alias("computed"),
        "delivery_id",
        # Encode values as strings and null as "", because pandas cannot distinguish null from NaN.
        coalesce(col("value").cast("string"), lit("")).alias("value"),
        "withdrawn",
    )

    def update_total(
        key: tuple[str], pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous = {
            entry[0]: tuple(entry) for entry in (state.get[0] if state.exists else ())
        }
        latest = dict(previous)
        for pdf in pdf_iter:
            for entry in map(tuple, pdf.to_numpy()[:, 1:]):
                latest[entry[0]] = max(
                    latest.get(entry[0], entry), entry, key=lambda x: x[1:3]
                )
        if latest != previous:
            state.update((list(latest.values()),))
            values = [
                value for *_, value, withdrawn in latest.values() if not withdrawn
            ]
            total = None if "" in values else repr(sum(map(float, sorted(values))))
            yield pd.DataFrame(
                {"total": key, "value": [total], "source_rows": [len(values)]}
            )

    updates_df = (
        keep_latest_within_partition(
            versions_df, ["total", "member"], ["computed", "delivery_id"]
        )
        .groupBy("total")
        .applyInPandasWithState(
            update_total,
            "total string, value string, source_rows long",
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    key_struct = from_json("total", recoded_df.select(*group_key).schema)
    return updates_df.withColumn("total", key_struct).select(
        "total.*", col("value").cast("double"), "source_rows"
    )
