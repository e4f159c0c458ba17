"""Source definitions and DataFrame readers for the raw inputs."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from starloom.operators.integrity import conform_schema
from starloom.runtime import materialize, materialize_with_metrics
from starloom.sources import files
from starloom.sources.schemas import SCHEMAS
from starloom.sources.table import StoredTable
from starloom.spec import BROKEN_LINE, REJECT_REASON, TableSpec, record

log = logging.getLogger(__name__)


class Source(Protocol):
    """Interface for reading a raw input."""

    @property
    def columnar(self) -> bool:
        """Whether the source is columnar, making repeated column-pruned scans cheap."""

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read with the declared schema, adding ``broken_line`` if records can be malformed."""


def _scan_stored_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    table = StoredTable(spark, path, TableSpec(path, schema))
    if not table.exists():
        raise FileNotFoundError(f"there is no stored table at {path}")
    return table.read()


_SCANNERS_BY_FORMAT = {
    "parquet": files.scan_parquet,
    "json": files.scan_json_leniently,
    "json_array": files.scan_json_array,
    "csv": files.scan_csv,
    "table": _scan_stored_table,
}


@dataclass(frozen=True)
class FileSource:
    """A Parquet, JSON Lines, JSON array or CSV file or directory, or a stored table."""

    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.format not in _SCANNERS_BY_FORMAT:
            raise ValueError(
                f"format must be one of {sorted(_SCANNERS_BY_FORMAT)}, not {self.format!r}"
            )

    @property
    def columnar(self) -> bool:
        """Whether the source is columnar, making repeated column-pruned scans cheap."""
        return self.format in ("parquet", "table")

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the input with the declared schema."""
        return _SCANNERS_BY_FORMAT[self.format](
            spark, self.path, schema, **self.options
        )


@dataclass(frozen=True)
class RenamedSource:
    """A source wrapper whose ``names`` maps declared columns or nested fields to source names."""

    source: Source
    names: Mapping[str, str]

    @property
    def columnar(self) -> bool:
        """Whether the source is columnar, making repeated column-pruned scans cheap."""
        return self.source.columnar

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the input and rename its fields to match the declared schema."""
        df = self.source.read(spark, self._as_named_there(schema))
        target_schema = StructType([*schema, *df.schema[len(schema) :]])
        return conform_schema(df.toDF(*target_schema.names), target_schema)

    def _as_named_there(self, dtype: DataType) -> DataType:
        if not isinstance(dtype, StructType):
            return dtype
        return record(
            **{
                self.names.get(f.name, f.name): self._as_named_there(f.dataType)
                for f in dtype
            }
        )


@dataclass(frozen=True)
class Sources:
    """Raw input locations. Inputs not in ``tables`` default to ``<folder>/<name>.parquet``."""

    folder: str | None = None
    tables: Mapping[str, Source] = field(default_factory=dict)

    def __post_init__(self) -> None:
        unknown = sorted(set(self.tables) - set(SCHEMAS))
        if unknown:
            raise ValueError(
                f"unknown inputs {unknown}; the inputs are {sorted(SCHEMAS)}"
            )

    def locate(self, name: str) -> Source:
        """Resolve an input name to its source."""
        if name in self.tables:
            return self.tables[name]
        if self.folder is None:
            raise ValueError(f"no source is given for {name}")
        return FileSource(f"{self.folder}/{name}.parquet")


SourcesLike = Sources | str


class RawTables:
    """Exposes raw inputs as DataFrames. A plain path is treated as a directory of Parquet inputs."""

    def __init__(self, spark: SparkSession, sources: SourcesLike) -> None:
        self._spark = spark
        self._sources = (
            sources if isinstance(sources, Sources) else Sources(str(sources))
        )
        self._parsed: dict[tuple[str, ...], DataFrame] = {}
        self._broken_lines: dict[str, DataFrame] = {}

    def read(self, name: str) -> DataFrame:
        """Read the named input with its declared schema, excluding malformed records."""
        return self._read(name, (), land=False)

    def landed(self, name: str, without: Sequence[str] = ()) -> DataFrame:
        """Read an input for repeated use, excluding the columns in ``without``.

        Text files and database tables are materialized so they are parsed or fetched only once.
        """
        return self._read(name, without, land=not self._sources.locate(name).columnar)

    def broken_lines(self, name: str) -> DataFrame | None:
        """Return ``line`` and ``reject_reason`` for malformed records found on read, or None."""
        return self._broken_lines.get(name)

    def _read(self, name: str, without: Sequence[str], land: bool) -> DataFrame:
        schema = StructType(
            [column for column in SCHEMAS[name] if column.name not in without]
        )
        source = self._sources.locate(name)
        cache_key = (name, *schema.names)
        if cache_key not in self._parsed:
            df = source.read(self._spark, schema)
            if BROKEN_LINE in df.columns:
                df = self._set_broken_lines_aside(name, df)
            elif land:
                df = materialize(df)
            elif not source.columnar:
                return df
            self._parsed[cache_key] = df
        return self._parsed[cache_key]

    def _set_broken_lines_aside(self, name: str, df: DataFrame) -> DataFrame:
        df, metrics = materialize_with_metrics(df, broken=F.count(BROKEN_LINE))
        malformed_line = F.col(BROKEN_LINE)
        if metrics["broken"]:
            log.warning(
                "%s: %d lines are cut off or wrongly typed", name, metrics["broken"]
            )
            self._broken_lines[name] = df.filter(malformed_line.isNotNull()).select(
                malformed_line.alias("line"), F.lit(BROKEN_LINE).alias(REJECT_REASON)
            )
        return df.filter(malformed_line.isNull()).drop(BROKEN_LINE)

    def landed_review_details(self) -> DataFrame:
        """Read the reviews for repeated use, excluding the ``text`` column."""
        return self.landed("raw_reviews", without=["text"])

    @property
    def business(self) -> DataFrame:
        """Business records; any repeated rows for a business are exact duplicates."""
        return self.read("raw_business")

    @property
    def checkins(self) -> DataFrame:
        """Comma-separated check-in timestamps; a business may have multiple rows."""
        return self.read("raw_checkins")

    @property
    def users(self) -> DataFrame:
        """One row per user."""
        return self.read("raw_users")

    @property
    def reviews(self) -> DataFrame:
        """One row per review, including its text."""
        return self.read("raw_reviews")

    @property
    def tips(self) -> DataFrame:
        """Tips with string-typed columns and no primary key."""
        return self.read("raw_tips")

    @property
    def keywords(self) -> DataFrame:
        """Keyphrase lists, zero or more per review."""
        return self.read("raw_keywords")

    @property
    def business_feed(self) -> DataFrame:
        """Incremental business records as unparsed JSON lines."""
        return self.read("business_feed")

    @property
    def review_feed(self) -> DataFrame:
        """Review inserts and updates, possibly duplicated or out of order."""
        return self.read("review_feed")

    @property
    def user_feed(self) -> DataFrame:
        """New, updated and late-arriving users, possibly duplicated or out of order."""
        return self.read("user_feed")

    @property
    def tip_feed(self) -> DataFrame:
        """Incremental tips as unparsed CSV records."""
        return self.read("tip_feed")

    @property
    def stop_words(self) -> DataFrame:
        """Lowercase stop words to exclude from keyphrases."""
        return self.read("stop_words")
