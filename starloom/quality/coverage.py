"""Source data completeness reports, intended for comparison across batches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from starloom.functions.measures import coalesce_zero
from starloom.functions.text import has_min_words
from starloom.keyphrases.extractor import MIN_WORDS
from starloom.operators.combine import union_all
from starloom.sources.raw import RawTables, SourcesLike
from starloom.spec import STRING

PROFILED_INPUTS = (
    "raw_business",
    "raw_checkins",
    "raw_users",
    "raw_reviews",
    "raw_tips",
    "raw_keywords",
)


def profile_source_columns(spark: SparkSession, sources: SourcesLike) -> DataFrame:
    """Count the null, empty and space-padded values of each source column, in one pass per source.

    ``max_length`` is the length of the longest string, which a database column must accommodate.
    """
    raw = RawTables(spark, sources)

    def profile_table(table_name: str) -> DataFrame:
        df = raw.read(table_name)
        profiles = df.agg(F.array(*map(_profile_column, df.schema)).alias("profiles"))
        return profiles.select(
            F.lit(table_name).alias("source_table"), F.inline("profiles")
        )

    return union_all(map(profile_table, PROFILED_INPUTS))


def keyphrase_coverage(spark: SparkSession, sources: SourcesLike) -> DataFrame:
    """Count the reviews per year that have no keyphrases or more than one keyphrase list.

    ``awaiting_extraction`` counts the reviews a backfill would process: those that meet the
    minimum word count but have no list.
    """
    raw = RawTables(spark, sources)
    reviews = raw.reviews.select(
        "review_id",
        F.year("date").alias("year"),
        has_min_words(F.col("text"), MIN_WORDS).alias("long"),
    )
    keyphrase_counts = raw.keywords.groupBy("review_id").agg(
        F.count("*").alias("lists"),
        coalesce_zero(F.sum(F.array_size("keywords"))).alias("phrases"),
    )
    list_count = coalesce_zero("lists")
    return (
        reviews.join(keyphrase_counts, "review_id", "left")
        .groupBy("year")
        .agg(
            F.count("*").alias("review_count"),
            F.count_if("long").alias("long_enough"),
            F.count_if(F.col("long") & (list_count == 0)).alias("awaiting_extraction"),
            F.count_if(F.col("phrases") == 0).alias("only_empty_lists"),
            F.count_if(list_count > 1).alias("several_lists"),
        )
    )


def _profile_column(column: StructField) -> Column:
    value = F.col(column.name)
    text = value if column.dataType == STRING else F.lit(None).cast(STRING)
    return F.struct(
        F.lit(column.name).alias("column_name"),
        F.count("*").alias("row_count"),
        F.count_if(value.isNull()).alias("null_count"),
        F.count_if(text == "").alias("empty_count"),
        F.count_if(text.startswith(" ") | text.endswith(" ")).alias("padded_count"),
        F.max(F.length(text)).alias("max_length"),
    )
