"""Job that normalizes comma-separated business categories into dimension and bridge tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import category_labels
from starloom.operators.joins import skew_aware_join
from starloom.operators.ranking import number_rows
from starloom.sources.raw import RawTables, SourcesLike
from starloom.spec import INT, STRING, ForeignKey, TableSpec, record
from starloom.warehouse.dimensions import distinct_businesses
from starloom.warehouse.store import Warehouse

CATEGORY = TableSpec(
    "category", record(category_id=INT, category=STRING), primary_key=("category_id",)
)
BUSINESS_CATEGORY = TableSpec(
    "business_category",
    record(business_id=STRING, category_id=INT, category=STRING),
    primary_key=("business_id", "category_id"),
    foreign_keys=(ForeignKey("category_id", "category"),),
)


def load_business_categories(
    spark: SparkSession, sources: SourcesLike, target: str | None = None
) -> DataFrame:
    """Load the category dimension with surrogate keys and its business bridge; return the bridge.

    This lets dashboards filter by category without string pattern matching.
    """
    warehouse = Warehouse(spark, target)
    labels = distinct_businesses(
        RawTables(spark, sources).business, "categories"
    ).select(
        "business_id", F.explode(category_labels(F.col("categories"))).alias("category")
    )
    category_dim = number_rows(
        labels.select("category").distinct(), ["category"], "category_id"
    )
    categories = warehouse.load(CATEGORY, category_dim).read()
    bridge = skew_aware_join(labels, categories, ["category"])
    return warehouse.load(BUSINESS_CATEGORY, bridge, category=categories).read()
