"""Read and write the tables in a warehouse directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.combine import sum_by_key
from starloom.operators.integrity import flag_violations
from starloom.runtime import (
    ScratchSpace,
    list_directory,
    new_scratch_path,
    create_literal_df,
)
from starloom.sources.raw import RawTables
from starloom.sources.table import Staged, StoredTable
from starloom.spec import TableSpec
from starloom.warehouse.dimensions import (
    LOCATION_COLUMNS,
    distinct_locations,
    assign_location_ids,
)
from starloom.warehouse.model import GEOLOCATION, INPUT_OF_TABLE, TABLES


class Warehouse:
    """A set of tables stored under ``target``, each in a subdirectory named after the table.

    ``target`` defaults to a new path in the shared scratch directory, which suits trial runs.
    """

    def __init__(self, spark: SparkSession, target: str | None = None) -> None:
        self.spark = spark
        self.path = target or new_scratch_path(spark, "warehouse")

    def table(self, spec: TableSpec) -> StoredTable:
        """Return a handle to the table defined by ``spec``, which may not exist yet."""
        return StoredTable(self.spark, f"{self.path}/{spec.name}", spec)

    def stored_tables(self) -> dict[str, StoredTable]:
        """Return all existing tables by name, each using the spec saved with its last change."""
        tables = {}
        for name in list_directory(self.spark, self.path):
            table = StoredTable.open(self.spark, f"{self.path}/{name}")
            if table is not None:
                tables[name] = table
        return tables

    def stage(
        self,
        spec: TableSpec,
        rows: DataFrame,
        raw: RawTables | None = None,
        **parents: DataFrame,
    ) -> Staged:
        """Validate types and keys, then write valid and rejected rows without publishing them.

        Rejected rows include malformed records from the table's input in ``raw``.
        """
        table = self.table(spec)
        staged = table.stage(flag_violations(rows, spec, parents))
        malformed = raw.broken_lines(INPUT_OF_TABLE.get(spec.name)) if raw else None
        return staged if malformed is None else staged + table.stage(malformed)

    def load(
        self,
        spec: TableSpec,
        rows: DataFrame,
        raw: RawTables | None = None,
        **parents: DataFrame,
    ) -> StoredTable:
        """Stage and publish the rows, overwriting the table and its quarantine."""
        table = self.table(spec)
        table.publish(self.stage(spec, rows, raw, **parents))
        return table

    def add_locations(self, business: DataFrame) -> DataFrame:
        """Append new business locations with the next available IDs and return all locations.

        Existing IDs never change, because facts reference them.
        """
        table = self.table(GEOLOCATION)
        incoming = distinct_locations(business)
        if not table.exists():
            table.replace(assign_location_ids(incoming))
            return table.read()
        with ScratchSpace() as scratch:
            new_locations = scratch.keep(
                incoming.subtract(table.read().select(*LOCATION_COLUMNS))
            )
            if not new_locations.isEmpty():
                table.append(
                    assign_location_ids(new_locations, self.last_location_id() + 1)
                )
        return table.read()

    def last_location_id(self) -> int:
        """Return the maximum stored location ID, or 0 if the table is empty."""
        return (
            self.table(GEOLOCATION).read().agg(F.max("geolocation_id")).first()[0] or 0
        )

    def read_all(self) -> dict[str, DataFrame]:
        """Read the current snapshot of all eight tables, keyed by name in dependency order."""
        missing = [spec.name for spec in TABLES if not self.table(spec).exists()]
        if missing:
            raise FileNotFoundError(
                f"{self.path} lacks the tables {', '.join(missing)}"
            )
        return {spec.name: self.table(spec).read() for spec in TABLES}

    def register_views(self) -> None:
        """Register the current snapshot of all eight tables as temp views for ``spark.sql``."""
        for name, df in self.read_all().items():
            df.createOrReplaceTempView(name)


def count_table_rows(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` for each ``table_name``, including empty tables."""
    zero_counts = create_literal_df(
        spark, [(name, 0) for name in tables], "table_name string, row_count long"
    )
    unit_counts = [
        df.select(F.lit(name).alias("table_name"), F.lit(1).alias("row_count"))
        for name, df in tables.items()
    ]
    return sum_by_key([zero_counts, *unit_counts], ["table_name"])
