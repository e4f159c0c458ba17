"""Helpers for writing small test inputs and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from starloom.plain_sql import load_job_queries, with_shared_relations
from starloom.sources.schemas import SCHEMAS

Records = Sequence[Mapping[str, Any]]

# Make small inputs use the same query plans as large ones. The non-UTC time zone and
# disabled ANSI mode expose any dependence on session settings.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.ansi.enabled": "false",
}


def parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 string without a time zone into a naive datetime."""
    return datetime.fromisoformat(text)


def write_input(path: Path, name: str, records: Records) -> None:
    """Write records of the named input as one Parquet file. Missing fields are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(records), to_arrow_schema(SCHEMAS[name])), path
    )


def write_inputs(folder: Path, **inputs: Records) -> str:
    """Write all raw inputs to ``folder``. Omitted inputs are written as empty tables."""
    for name in SCHEMAS:
        write_input(folder / f"{name}.parquet", name, inputs.get(name, []))
    return str(folder)


def read_input(folder: str, name: str) -> list[dict[str, Any]]:
    """Read the named raw input as a list of records."""
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a statement in DuckDB, with the inputs in ``folder`` registered as views."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return pa.table(conn.sql(sql).arrow())


def run_shared_sql(folder: str, query: str) -> pa.Table:
    """Run a query that uses the shared relations from the jobs' reference SQL."""
    return run_sql(folder, with_shared_relations(query))


def collect_sorted_rows(
    result: DataFrame | pa.Table | Iterable[Sequence],
) -> list[tuple]:
    """Return the rows as tuples in a deterministic order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns], strict=True)
    return sorted(map(tuple, result), key=_sort_key)


def assert_same_rows(actual: Any, expected: Any) -> None:
    """Assert that the rows match, ignoring order and floating-point rounding."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, folder: str, job: str) -> None:
    """Assert that a job's schema and rows match the output of its reference SQL."""
    expected = run_sql(folder, load_job_queries()[job])
    actual_schema = result.schema.simpleString()
    expected_schema = from_arrow_schema(
        expected.schema, prefer_timestamp_ntz=True
    ).simpleString()
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_same_rows(result, expected)


def _sort_key(row: tuple) -> tuple[str, str]:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), repr(
        [round(value, 6) for value in row if isinstance(value, float)]
    )


def _is_close(a: Any, b: Any) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
