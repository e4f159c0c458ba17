"""The business and location dimensions and their bridge table.

String comparisons are case-sensitive and do not trim whitespace.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.integrity import conform_schema
from starloom.operators.joins import skew_aware_join
from starloom.operators.ranking import number_rows
from starloom.warehouse.model import BUSINESS, GEOLOCATION

LOCATION_COLUMNS = ("state", "city")


def flatten_struct(df: DataFrame, column: str) -> DataFrame:
    """Replace a struct column with its fields. A null struct yields null in every field."""
    return df.select("*", f"{column}.*").drop(column)


def business_dim(business: DataFrame) -> DataFrame:
    """Build the business dimension, with one hours column per weekday and no city or state."""
    return flatten_struct(business, "hours").select(*BUSINESS.columns)


def distinct_businesses(business: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``business_id`` and the given columns, dropping duplicate rows."""
    return business.select("business_id", *columns).distinct()


def has_location() -> Column:
    """Return a predicate for businesses with a non-empty city and a non-null state.

    Other businesses are excluded from the tips and facts.
    """
    return (
        F.col("city").isNotNull() & (F.col("city") != "") & F.col("state").isNotNull()
    )


def businesses_with_location(business: DataFrame, *columns: str) -> DataFrame:
    """Return the ID and given columns of each distinct business that has a location."""
    return distinct_businesses(business.filter(has_location()), *columns)


def distinct_locations(business: DataFrame) -> DataFrame:
    """Return distinct (state, city) pairs with a non-empty city. The state may be null."""
    return business.filter(F.col("city") != "").select(*LOCATION_COLUMNS).distinct()


def assign_location_ids(locations: DataFrame, first_id: int = 1) -> DataFrame:
    """Assign consecutive IDs to distinct locations, ordered by state (nulls first) and city."""
    locations_with_ids = number_rows(
        locations, LOCATION_COLUMNS, "geolocation_id", first_id
    )
    return conform_schema(locations_with_ids, GEOLOCATION.schema)


def geolocation_dim(business: DataFrame) -> DataFrame:
    """Build the geolocation dimension, with surrogate keys starting at 1."""
    return assign_location_ids(distinct_locations(business))


def business_bridge(business: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Map each business that has a location to its ``geolocation_id``."""
    joined = skew_aware_join(
        businesses_with_location(business, *LOCATION_COLUMNS),
        geolocation,
        LOCATION_COLUMNS,
        skewed_like=business,
    )
    return joined.select("business_id", "geolocation_id")
