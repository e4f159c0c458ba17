"""Jobs that parse raw feed lines into typed tables.

Each line is parsed once. Valid records are written to the table, and all other lines are
quarantined with their original text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.feeds import HEADER, parse_business_lines, parse_tip_lines
from starloom.sources.raw import RawTables, SourcesLike
from starloom.sources.schemas import HOURS_COLUMNS
from starloom.spec import (
    DOUBLE,
    INT,
    LONG,
    REJECT_REASON,
    STRING,
    TIMESTAMP,
    TableSpec,
    record,
)
from starloom.warehouse.dimensions import flatten_struct
from starloom.warehouse.store import Warehouse
from starloom.warehouse.tips import cast_tips

PARSED_BUSINESSES = TableSpec(
    "parsed_businesses",
    record(
        line_id=LONG,
        business_id=STRING,
        address=STRING,
        city=STRING,
        state=STRING,
        categories=STRING,
        is_open=LONG,
        latitude=DOUBLE,
        longitude=DOUBLE,
        name=STRING,
        postal_code=STRING,
        **HOURS_COLUMNS,
    ),
    primary_key=("line_id",),
)

PARSED_TIPS = TableSpec(
    "parsed_tips",
    record(
        line_id=LONG,
        user_id=STRING,
        business_id=STRING,
        text=STRING,
        date=TIMESTAMP,
        compliment_count=INT,
    ),
    primary_key=("line_id",),
)


def parse_business_json(
    spark: SparkSession, sources: SourcesLike, target: str | None = None
) -> DataFrame:
    """Parse the business feed into typed records; return every line with a ``valid`` flag."""
    parsed = flatten_struct(
        parse_business_lines(RawTables(spark, sources).business_feed), "hours"
    )
    table = Warehouse(spark, target).table(PARSED_BUSINESSES)
    table.replace(parsed)
    line_id, *fields = PARSED_BUSINESSES.columns
    valid = table.read().select(line_id, F.lit(True).alias("valid"), *fields)
    return valid.union(table.rejected().select(line_id, F.lit(False), *fields))


def parse_tip_csv(
    spark: SparkSession, sources: SourcesLike, target: str | None = None
) -> DataFrame:
    """Parse the tip feed into typed tips; return every line as ``ok``, ``header`` or ``bad``."""
    parsed = cast_tips(parse_tip_lines(RawTables(spark, sources).tip_feed))
    table = Warehouse(spark, target).table(PARSED_TIPS)
    table.replace(parsed)
    line_id, *fields = PARSED_TIPS.columns
    valid = table.read().select(line_id, F.lit("ok").alias("status"), *fields)
    rejected_status = F.when(F.col(REJECT_REASON) == HEADER, "header").otherwise("bad")
    return valid.union(table.rejected().select(line_id, rejected_status, *fields))
