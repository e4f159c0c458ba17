"""Table specifications: columns, data types and keys."""

from dataclasses import asdict, dataclass, replace
from typing import Any, Self

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
STRING_LIST = ArrayType(STRING)

# Optional control columns on rows written to a table: the reason a row is rejected, and a
# tombstone flag that deletes the stored row with the same key.
REJECT_REASON = "reject_reason"
DELETED = "deleted"

# Column holding the raw text of a malformed input line; also used as its reject reason.
BROKEN_LINE = "broken_line"


def record(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


@dataclass(frozen=True)
class ForeignKey:
    """A column whose non-null values must exist in the parent table's column of the same name.

    ``skewed`` is false when the date grain bounds the number of rows per parent key.
    """

    column: str
    parent: str
    skewed: bool = True


@dataclass(frozen=True)
class Partitioning:
    """Partitions a table's files by an integer SQL ``expression`` over one key ``column``."""

    column: str
    expression: str

    @classmethod
    def by_year(cls, column: str) -> Self:
        """Partition by year, for tables whose updates mostly affect recent dates."""
        return cls(column, f"year({column})")

    @classmethod
    def by_hash(cls, column: str, num_buckets: int = 16) -> Self:
        """Partition by hash bucket, for tables updated by opaque ID."""
        return cls(column, f"pmod(hash({column}), {num_buckets})")


@dataclass(frozen=True)
class TableSpec:
    """The name, schema and keys of a stored table.

    ``grouped_by_key`` means the rows are aggregated by all or part of the primary key, so validating
    the key adds no cost. ``generated_key`` means the load assigns a surrogate key.
    """

    name: str
    schema: StructType
    primary_key: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    grouped_by_key: bool = False
    generated_key: bool = False
    partition_by: Partitioning | None = None

    @property
    def columns(self) -> list[str]:
        """The column names in schema order."""
        return self.schema.fieldNames()

    def with_columns(self, **columns: DataType) -> Self:
        """Return a copy with additional columns, which are null in rows written without them."""
        return replace(self, schema=StructType([*self.schema, *record(**columns)]))

    def to_json(self) -> dict[str, Any]:
        """Serialize the spec to a JSON-compatible dict."""
        return asdict(self) | {"schema": self.schema.jsonValue()}

    @classmethod
    def from_json(cls, data: dict[str, Any]) -> Self:
        """Deserialize a spec produced by ``to_json``."""
        return cls(
            data["name"],
            StructType.fromJson(data["schema"]),
            tuple(data["primary_key"]),
            tuple(ForeignKey(**key) for key in data["foreign_keys"]),
            data["grouped_by_key"],
            data.get("generated_key", False),
            Partitioning(**data["partition_by"]) if data.get("partition_by") else None,
        )
