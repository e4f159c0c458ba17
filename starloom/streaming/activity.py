"""Streaming jobs that maintain daily check-in and tip totals.

Each micro-batch is aggregated and added to the stored daily totals, however late the data arrives.
The totals and the batch's quarantined rows are committed atomically.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.conversions import day_start
from starloom.operators.combine import union_all
from starloom.runtime import cached
from starloom.sources.feeds import bad_lines, good_lines, parse_tip_lines
from starloom.sources.raw import RawTables, SourcesLike
from starloom.sources.schemas import FEED_LINES, RAW_CHECKINS
from starloom.sources.table import BatchId
from starloom.spec import (
    DATE,
    LONG,
    REJECT_REASON,
    STRING,
    Partitioning,
    TableSpec,
    record,
)
from starloom.streaming.runner import (
    FileStreamSource,
    add_to_stored_totals,
    apply_batches,
)
from starloom.warehouse.checkins import explode_checkins, parse_checkin_time
from starloom.warehouse.model import CHECKINS
from starloom.warehouse.store import Warehouse
from starloom.warehouse.tips import cast_tips, with_drop_reason

# Quarantine schema for check-in tokens that cannot be parsed as timestamps.
UNPARSEABLE_CHECKINS = record(business_id=STRING, piece=STRING, occurrences=LONG)

DAILY_TIPS = TableSpec(
    "daily_tips",
    record(
        business_id=STRING,
        day=DATE,
        tip_count=LONG,
        late_count=LONG,
        compliment_count=LONG,
    ),
    primary_key=("business_id", "day"),
    partition_by=Partitioning.by_year("day"),
)


def stream_daily_checkins(
    spark: SparkSession, inbox: FileStreamSource, target: str | None = None
) -> DataFrame:
    """Add incoming check-ins to the stored daily counts and return the updated counts.

    Unparseable timestamps are quarantined.
    """
    table = Warehouse(spark, target).table(CHECKINS)
    has_valid_date = F.col("date").isNotNull()

    def process_batch(checkins_df: DataFrame, batch_id: BatchId) -> None:
        parsed_df = explode_checkins(checkins_df).withColumn(
            "date", day_start(parse_checkin_time())
        )
        invalid_token = F.when(~has_valid_date, F.col("piece")).alias("piece")
        with cached(
            parsed_df.groupBy("business_id", "date", invalid_token).count()
        ) as counts_df:
            deltas_df = counts_df.filter(has_valid_date).select(
                "business_id", "date", F.col("count").alias("checkins_count")
            )
            rejected_df = counts_df.filter(~has_valid_date).select(
                "business_id",
                "piece",
                F.col("count").alias("occurrences"),
                F.lit("unreadable_time").alias(REJECT_REASON),
            )
            table.merge(
                union_all([add_to_stored_totals(table, deltas_df), rejected_df]),
                batch_id,
            )

    apply_batches(inbox.read(spark, RAW_CHECKINS), inbox, table, process_batch)
    return table.read()


def stream_tip_counts(
    spark: SparkSession,
    sources: SourcesLike,
    inbox: FileStreamSource,
    target: str | None = None,
) -> DataFrame:
    """Add incoming CSV tips to the daily totals per business and return the updated totals.

    A tip is late if it is received more than 24 hours after its date. Lines that are malformed or
    lack an author, a business with a location or a valid date are quarantined with that reason.
    """
    raw = RawTables(spark, sources)
    table = Warehouse(spark, target).table(DAILY_TIPS)
    invalid_date_reason = F.when(F.col("date").isNull(), "unreadable_date")
    reason = F.coalesce(REJECT_REASON, "drop_reason", invalid_date_reason)
    is_late = F.col("received_at") > F.col("date") + F.expr("INTERVAL 24 HOURS")

    def process_batch(lines_df: DataFrame, batch_id: BatchId) -> None:
        tips_df = cast_tips(parse_tip_lines(lines_df, keep_text=True)).drop("text")
        with cached(
            with_drop_reason(tips_df, raw.business).withColumn(REJECT_REASON, reason)
        ) as validated_df:
            deltas_df = (
                good_lines(validated_df)
                .groupBy("business_id", F.col("date").cast("date").alias("day"))
                .agg(
                    F.count("*").alias("tip_count"),
                    F.count_if(is_late).alias("late_count"),
                    F.sum("compliment_count").alias("compliment_count"),
                )
            )
            table.merge(
                union_all(
                    [add_to_stored_totals(table, deltas_df), bad_lines(validated_df)]
                ),
                batch_id,
            )

    apply_batches(inbox.read(spark, FEED_LINES), inbox, table, process_batch)
    return table.read()
