"""Warehouse maintenance jobs: reset, describe and compact."""

from pyspark.sql import DataFrame, SparkSession

from starloom.runtime import map_concurrently, create_literal_df
from starloom.sources.table import StoredTable
from starloom.spec import TableSpec
from starloom.warehouse.model import TABLES
from starloom.warehouse.store import Warehouse, count_table_rows


def reset_warehouse(spark: SparkSession, target: str) -> DataFrame:
    """Drop the eight tables and recreate them empty, with their schemas and keys.

    Missing tables are simply created, and anything else at ``target`` is left untouched. Returns
    a description of the tables as read back from storage.
    """
    warehouse = Warehouse(spark, target)
    for spec in reversed(TABLES):
        warehouse.table(spec).drop()

    def create_empty_table(spec: TableSpec) -> None:
        warehouse.table(spec).replace(create_literal_df(spark, [], spec.schema))

    map_concurrently(spark, create_empty_table, TABLES)
    stored_tables = warehouse.stored_tables()
    return _describe_tables(
        spark, {spec.name: stored_tables[spec.name] for spec in TABLES}
    )


def describe_warehouse(spark: SparkSession, target: str) -> DataFrame:
    """List every stored table's recorded columns and primary key, along with its row count."""
    return _describe_tables(spark, Warehouse(spark, target).stored_tables())


def compact_warehouse(spark: SparkSession, target: str) -> DataFrame:
    """Compact each patched or appended table into one folder; list the folders no longer in use."""
    unused_folders = []
    for name, table in Warehouse(spark, target).stored_tables().items():
        manifest = table.manifest()
        if manifest.patches or len(manifest.base) > 1:
            table.compact()
        unused_folders += [(name, folder) for folder in table.unused_folders()]
    return create_literal_df(
        spark, unused_folders, "table_name string, unused_folder string"
    )


def _describe_tables(spark: SparkSession, tables: dict[str, StoredTable]) -> DataFrame:
    definitions = create_literal_df(
        spark,
        [
            (name, table.spec.columns, table.spec.primary_key)
            for name, table in tables.items()
        ],
        "table_name string, column_names array<string>, primary_key array<string>",
    )
    row_counts = count_table_rows(
        spark, {name: table.read() for name, table in tables.items()}
    )
    return definitions.join(row_counts, "table_name")
