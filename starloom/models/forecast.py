"""Monthly check-in forecasts from a per-business level and global seasonality."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.measures import coalesce_zero
from starloom.runtime import materialize_with_metrics
from starloom.sources.raw import RawTables, SourcesLike
from starloom.warehouse.checkins import count_checkins

MONTHS = range(1, 13)

# Exponential decay: the weight of each year of history relative to the following year.
_YEARLY_DECAY = 0.7


def forecast_monthly_checkins(
    spark: SparkSession, sources: SourcesLike, year: int = 2024
) -> DataFrame:
    """Forecast each month of ``year`` from earlier check-ins, alongside the actual counts.

    Only businesses with a check-in in the previous year are included. Check-ins are modeled as
    Poisson with a rate of level times seasonality. The forecast is the median, which minimizes
    expected absolute error.
    """
    count = F.col("checkin_count")
    month = F.col("month")
    age = year - F.col("year")
    monthly_counts, totals = materialize_with_metrics(
        count_checkins(
            RawTables(spark, sources).checkins,
            F.year("time").alias("year"),
            F.month("time").alias("month"),
        ),
        **{str(m): F.sum(F.when((age > 0) & (month == m), count)) for m in MONTHS},
    )
    # Apply add-one (Laplace) smoothing so no month has zero probability.
    smoothed = [(totals[str(m)] or 0) + 1 for m in MONTHS]
    seasonality = [total / sum(smoothed) for total in smoothed]

    def sum_by_month(years_ago: int) -> Column:
        return F.array(
            *[F.sum(F.when((age == years_ago) & (month == m), count)) for m in MONTHS]
        )

    business_stats = monthly_counts.groupBy("business_id").agg(
        F.sum(F.when(age > 0, count * F.pow(F.lit(_YEARLY_DECAY), age - 1))).alias(
            "weighted"
        ),
        F.max(age * 12 - month).alias("months_of_history"),
        F.bool_or(age == 1).alias("is_active"),
        sum_by_month(0).alias("actual"),
        sum_by_month(1).alias("previous_year"),
    )
    level = F.col("weighted") / _exposure(F.col("months_of_history"), seasonality)
    return (
        business_stats.filter("is_active")
        .withColumn("level", level)
        .withColumn("month", F.explode(F.lit(list(MONTHS))))
        .select(
            "business_id",
            "month",
            coalesce_zero(F.element_at("actual", month)).alias("actual"),
            coalesce_zero(F.element_at("previous_year", month)).alias("previous_year"),
            _poisson_median(
                F.col("level") * F.element_at(F.lit(seasonality), month)
            ).alias("forecast"),
        )
    )


def _exposure(history_months: Column, seasonality: list[float]) -> Column:
    """Return the years from first check-in to the forecast, weighted by decay and seasonality."""
    oldest_weight = F.pow(F.lit(_YEARLY_DECAY), F.floor(history_months / 12))
    full_years = (1 - oldest_weight) / (1 - _YEARLY_DECAY)
    suffix_sums = F.lit([sum(seasonality[-n_months:]) for n_months in MONTHS])
    return full_years + oldest_weight * F.get(
        suffix_sums, F.pmod(history_months, F.lit(12))
    )


def _poisson_median(rate: Column) -> Column:
    """Approximate the Poisson median in closed form; it is 0 for rates up to ln 2."""
    median = F.when(rate > F.log(F.lit(2.0)), F.floor(rate + 1 / 3 - 0.02 / rate))
    return coalesce_zero(median).cast("double")
