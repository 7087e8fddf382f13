"""Streaming consumers that incrementally maintain tables from the delivery feed.

Each function processes all available data, stores its table and checkpoint under ``folder``, and
returns the table. Call it again to resume, including after a failure. Tables record their last
committed batch, so a batch that Spark replays after a restart is not applied twice. Each batch
writes only the changed rows.
``partitions`` is the number of state store partitions, which is fixed by the first call.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, struct, window

from landtally.operators.cleaning import clean_facts, trim_labels
from landtally.operators.rules import Rulebook, recode_facts
from landtally.operators.template import to_template
from landtally.plans.profiles import Profile
from landtally.plans.report import filter_report
from landtally.publishing.deliveries import get_latest_versions
from landtally.schema import FACT_KEY, RAW_LABELS
from landtally.storage.versioned import VersionedTable
from landtally.streaming.feed import (
    DEFAULT_STATE_PARTITIONS,
    run_available_now,
    deduplicate_stream,
)
from landtally.streaming.total_state import compute_updated_totals

LATE_ARRIVAL_THRESHOLD = "INTERVAL 3600 SECONDS"


def consume_report_rows(
    feed: DataFrame,
    profile: Profile,
    folder: str,
    partitions: int = DEFAULT_STATE_PARTITIONS,
) -> DataFrame:
    """Append the template rows of each delivery, for the rules that need no aggregation.

    Withdrawals are skipped and corrections are appended as new rows. Deduplication runs last, so
    that only reported rows are kept in state.
    """
    spark = feed.sparkSession
    dedup_key = ["delivery_id", "rule_id"]
    facts_df = clean_facts(feed.where(~col("withdrawn")), profile.conversion.padding)
    recoded_df = recode_facts(facts_df, profile.rulebook.unsummed())
    template_df = to_template(
        recoded_df, profile.model, profile.conversion.label_parts, carry=dedup_key
    )
    report_df = deduplicate_stream(filter_report(template_df, profile), dedup_key)
    writer = report_df.writeStream.format("parquet").option(
        "path", f"{folder}/report_rows"
    )
    run_available_now(spark, writer, f"{folder}/checkpoints/report_rows", partitions)
    return spark.read.schema(report_df.schema).parquet(f"{folder}/report_rows")


def consume_current_facts(
    feed: DataFrame, folder: str, partitions: int = DEFAULT_STATE_PARTITIONS
) -> DataFrame:
    """Upsert the latest delivery of each fact, including withdrawals, with a ``versions`` count."""
    deduplicated_df = deduplicate_stream(feed.drop("received_at"), ["delivery_id"])
    latest_df = get_latest_versions(
        deduplicated_df, also=[count("*").alias("versions")]
    )
    return _upsert_stream(
        latest_df, RAW_LABELS, folder, "current_facts", partitions
    ).select(
        *RAW_LABELS, "delivery_id", "computed_at", "value", "withdrawn", "versions"
    )


def consume_rule_totals(
    feed: DataFrame,
    rulebook: Rulebook,
    folder: str,
    partitions: int = DEFAULT_STATE_PARTITIONS,
) -> DataFrame:
    """Maintain the totals of the summed rules as facts are corrected and withdrawn."""
    key = ["rule_name", *FACT_KEY]
    # Raw labels identify a fact, so preserve them in a struct alongside the recoded labels.
    keyed_df = feed.drop("received_at").withColumn("fact", struct(*RAW_LABELS))
    recoded_df = recode_facts(clean_facts(keyed_df), rulebook.summed())
    totals_df = compute_updated_totals(recoded_df, key, member=["rule_id", "fact"])
    return _upsert_stream(
        totals_df, key, folder, "totals", partitions, removes=col("source_rows") == 0
    )


def consume_run_progress(
    feed: DataFrame, folder: str, partitions: int = DEFAULT_STATE_PARTITIONS
) -> DataFrame:
    """Count deliveries, withdrawals and late arrivals per run and hourly ``computed_at`` window."""
    is_late = col("received_at") > col("computed_at") + F.expr(LATE_ARRIVAL_THRESHOLD)
    events_df = feed.select(
        "delivery_id", "allrun", "computed_at", "received_at", "withdrawn"
    )
    aggregations = {
        "deliveries": count("*"),
        "withdrawals": count_if("withdrawn"),
        "late": count_if(is_late),
        "last_received_at": F.max("received_at"),
    }
    deduplicated_df = deduplicate_stream(
        events_df.where(isnotnull("computed_at")), ["delivery_id"]
    )
    hourly_df = (
        trim_labels(deduplicated_df, columns=["allrun"])
        .groupBy("allrun", window("computed_at", "1 hour"))
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .select("allrun", col("window.start").alias("hour_start"), *aggregations)
    )
    return _upsert_stream(
        hourly_df, ["allrun", "hour_start"], folder, "run_progress", partitions
    )


def _upsert_stream(
    changes_df: DataFrame,
    key: Sequence[str],
    folder: str,
    table_name: str,
    partitions: int,
    removes: Column | bool = False,
) -> DataFrame:
    """Upsert each micro-batch of ``changes_df`` into ``table_name`` and return the table."""
    table = VersionedTable.open_or_declare(f"{folder}/{table_name}", changes_df)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_taken(batch_id):
            # State is only updated when a batch is evaluated, so a replayed batch must run too.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            table.upsert(batch_df, key, batch_id, removes)

    writer = changes_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    run_available_now(
        changes_df.sparkSession,
        writer,
        f"{folder}/checkpoints/{table_name}",
        partitions,
    )
    return table.read()
