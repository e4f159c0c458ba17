"""Reports on check-in patterns over time.

Check-ins are pre-aggregated by day, hour or minute of the week, so the rows per business in
downstream joins and windows are bounded by the number of time buckets.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.measures import coalesce_zero
from starloom.operators.joins import skew_aware_join
from starloom.sources.raw import RawTables, SourcesLike
from starloom.sources.schemas import WEEKDAYS
from starloom.warehouse.checkins import count_checkins
from starloom.warehouse.dimensions import distinct_businesses

_MINUTES_PER_DAY = 24 * 60
_MINUTES_PER_WEEK = 7 * _MINUTES_PER_DAY

# An opening interval such as 9:30-17:0, with hours up to 23 and minutes up to 59.
_TIME_PATTERN = r"(?:[01]?\d|2[0-3]):[0-5]?\d"
_INTERVAL_PATTERN = rf"\A{_TIME_PATTERN}-{_TIME_PATTERN}\z"


def checkin_weekday_hour_profile(
    spark: SparkSession, sources: SourcesLike
) -> DataFrame:
    """Compute each business's check-in count and share by weekday (1 is Monday) and hour."""
    counts = count_checkins(
        RawTables(spark, sources).checkins,
        (F.weekday("time") + 1).alias("weekday"),
        F.hour("time").alias("hour"),
        require_time=True,
    )
    total = F.sum("checkin_count").over(Window.partitionBy("business_id"))
    return counts.withColumn("share", F.col("checkin_count") / total)


def rolling_checkins(spark: SparkSession, sources: SourcesLike) -> DataFrame:
    """Compute rolling 7- and 28-day totals and the streak length for each day with check-ins."""
    daily_counts = _daily_counts(RawTables(spark, sources).checkins)
    day = F.col("day")
    window = Window.partitionBy("business_id").orderBy("day")

    def rolling_total(num_days: int) -> Column:
        total = F.sum("checkin_count").over(window.rangeBetween(1 - num_days, 0))
        return total.alias(f"last_{num_days}_days")

    is_streak_start = ~F.lag(day).over(window).eqNullSafe(day - 1)
    return daily_counts.withColumn("run_start", F.when(is_streak_start, day)).select(
        "business_id",
        F.date_from_unix_date(day).alias("day"),
        "checkin_count",
        rolling_total(7),
        rolling_total(28),
        (day - F.max("run_start").over(window) + 1).alias("streak_days"),
    )


def checkins_around_reviews(
    spark: SparkSession, sources: SourcesLike, days: int = 7
) -> DataFrame:
    """Count a business's check-ins in the days before and after each of its reviews.

    Daily counts are collected into date buckets that overlap by ``days`` on either side. Each
    review joins to at most one bucket, which avoids the fan-out of a range join.
    """
    raw = RawTables(spark, sources)
    day = F.col("day")

    def to_bucket(epoch_day: Column) -> Column:
        return F.floor(epoch_day / (4 * days))

    buckets = (
        _daily_counts(raw.checkins)
        .withColumn(
            "block", F.explode(F.sequence(to_bucket(day - days), to_bucket(day + days)))
        )
        .groupBy("business_id", "block")
        .agg(F.collect_list(F.struct("day", "checkin_count")).alias("nearby"))
    )
    reviews = (
        raw.reviews.dropna(subset=["business_id", "date"])
        .select("review_id", "business_id", "stars", _epoch_day("date").alias("day"))
        .withColumn("block", to_bucket(day))
    )

    def count_checkins_between(start_day: Column, end_day: Column) -> Column:
        entries_in_range = F.filter(
            "nearby", lambda entry: entry["day"].between(start_day, end_day)
        )
        zero = F.lit(0).cast("long")
        return coalesce_zero(
            F.aggregate(entries_in_range["checkin_count"], zero, lambda acc, x: acc + x)
        )

    return skew_aware_join(reviews, buckets, ["business_id", "block"], "left").select(
        "review_id",
        "business_id",
        "stars",
        count_checkins_between(day - days, day - 1).alias("checkins_before"),
        count_checkins_between(day + 1, day + days).alias("checkins_after"),
    )


def checkins_by_opening_hours(spark: SparkSession, sources: SourcesLike) -> DataFrame:
    """Count each business's check-ins inside and outside its opening hours.

    A high count outside opening hours suggests that the listed hours are outdated.
    """
    raw = RawTables(spark, sources)
    opening_hours = distinct_businesses(raw.business, "hours").select(
        "business_id", parse_opening_intervals(F.col("hours")).alias("spans")
    )
    minute_of_week = (
        F.weekday("time") * _MINUTES_PER_DAY + F.hour("time") * 60 + F.minute("time")
    )
    counts = count_checkins(
        raw.checkins, minute_of_week.alias("minute"), require_time=True
    )

    def contains_checkin(interval: Column) -> Column:
        return (
            F.pmod(F.col("minute") - interval["start"], F.lit(_MINUTES_PER_WEEK))
            < interval["minutes"]
        )

    weekly_minutes = F.aggregate("spans.minutes", F.lit(0), lambda acc, x: acc + x)
    inside_count = coalesce_zero(
        F.sum(F.when(F.exists("spans", contains_checkin), F.col("checkin_count")))
    )
    # Force a sort-merge join: Spark estimates the size of the counts from the unexploded rows and
    # would otherwise broadcast them.
    return (
        opening_hours.withColumn("weekly_minutes", weekly_minutes)
        .join(counts.hint("merge"), "business_id", "left")
        .groupBy("business_id")
        .agg(
            F.max("weekly_minutes").alias("weekly_minutes"),
            inside_count.alias("checkins_inside"),
            (coalesce_zero(F.sum("checkin_count")) - inside_count).alias(
                "checkins_outside"
            ),
        )
        .filter(F.col("weekly_minutes") > 0)
    )


def parse_opening_intervals(hours: Column) -> Column:
    """Parse weekly opening hours into ``(start, minutes)`` intervals, dropping malformed ones.

    ``start`` is in minutes since Monday 00:00. An interval whose closing time is not after its
    opening time ends on the next day, so ``0:0-0:0`` lasts 24 hours.
    """

    def parse_minute_of_day(time_str: Column) -> Column:
        hour = F.substring_index(time_str, ":", 1)
        minute = F.substring_index(time_str, ":", -1)
        return hour.cast("int") * 60 + minute.cast("int")

    def parse_interval(text: Column, weekday: Column) -> Column:
        open_minute = parse_minute_of_day(F.substring_index(text, "-", 1))
        close_minute = parse_minute_of_day(F.substring_index(text, "-", -1))
        start = weekday * _MINUTES_PER_DAY + open_minute
        minutes = F.pmod(close_minute - open_minute - 1, F.lit(_MINUTES_PER_DAY)) + 1
        return F.when(
            text.rlike(_INTERVAL_PATTERN),
            F.struct(start.alias("start"), minutes.alias("minutes")),
        )

    return F.array_compact(
        F.transform(F.array(*[hours[day] for day in WEEKDAYS]), parse_interval)
    )


def _daily_counts(checkins: DataFrame) -> DataFrame:
    return count_checkins(checkins, _epoch_day("time").alias("day"))


def _epoch_day(time_col: str) -> Column:
    return F.unix_date(F.col(time_col).cast("date"))
