"""Parse comma-separated check-in timestamps into rows and daily counts per business."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.conversions import day_start, lenient_timestamp
from starloom.runtime import repartition_evenly

# Matches a chunk of about 32,000 characters plus its trailing comma, without splitting a token.
_SLICE_PATTERN = r"(?s)([^,]*+.{0,32000}),"


def explode_checkins(checkins_df: DataFrame) -> DataFrame:
    """Return one ``(business_id, piece)`` row per comma-separated token, including invalid ones.

    One row can hold a large share of all check-ins, so rows are chunked and repartitioned to
    avoid skew.
    """
    chunks = F.regexp_extract_all(F.concat("date", F.lit(",")), F.lit(_SLICE_PATTERN))
    chunks_df = repartition_evenly(
        checkins_df.select("business_id", F.explode(chunks).alias("pieces"))
    )
    return chunks_df.select(
        "business_id", F.explode(F.split("pieces", ",")).alias("piece")
    )


def parse_checkin_time(require_time: bool = False) -> Column:
    """Parse the ``piece`` column from ``explode_checkins`` as a timestamp, or null if invalid."""
    return lenient_timestamp(F.col("piece"), require_time)


def count_checkins(
    checkins_df: DataFrame, *period_cols: Column, require_time: bool = False
) -> DataFrame:
    """Count valid check-in timestamps per business and period as ``checkin_count``.

    ``period_cols`` are grouping expressions over a column named ``time``.
    """
    parsed_df = explode_checkins(checkins_df).select(
        "business_id", parse_checkin_time(require_time).alias("time")
    )
    counts_df = parsed_df.groupBy("business_id", *period_cols).agg(
        F.count("time").alias("checkin_count")
    )
    # Filtering on the timestamp itself would make Spark parse every token twice.
    return counts_df.filter(F.col("checkin_count") > 0)


def extract_checkins(checkins_df: DataFrame) -> DataFrame:
    """Count check-ins per business and day. Invalid tokens group under a null date with count 0."""
    parsed_df = explode_checkins(checkins_df).select(
        "business_id", day_start(parse_checkin_time()).alias("date")
    )
    return parsed_df.groupBy("business_id", "date").agg(
        F.count("date").alias("checkins_count")
    )
