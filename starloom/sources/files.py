"""Readers and writers for the supported input file formats.

Writers fail if the output directory exists; they never overwrite existing data.
"""

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StructField, StructType

from starloom.runtime import repartition_evenly, hadoop_path
from starloom.spec import BROKEN_LINE, STRING, record

_STRING_MAP = MapType(STRING, STRING)

# RFC 4180 with a header. No real field equals the null marker, so an unquoted empty field is read
# as null and a quoted one as the empty string.
_CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\uffff",
    "enforceSchema": "false",
}

# Spark's default format drops the microseconds.
_TIME_FORMAT = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_JSON_WRITE_OPTIONS = {**_TIME_FORMAT, "ignoreNullFields": "false"}
_CSV_WRITE_OPTIONS = {
    **_TIME_FORMAT,
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def scan_parquet(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Read Parquet files, validating that the first file has every column in ``schema``."""
    rows = spark.read.options(**options).schema(schema).parquet(path)
    for file_path in rows._jdf.inputFiles()[:1]:
        file_cols = _parquet_columns(spark, unquote(file_path))
        missing_cols = [name for name in schema.names if name.lower() not in file_cols]
        if missing_cols:
            raise ValueError(f"{path} lacks {', '.join(missing_cols)}")
    return rows


def scan_json(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Read JSON Lines, failing the job on a truncated line or a type mismatch.

    Fields of all-string structs, such as the weekdays in ``hours``, are matched case-insensitively.
    """
    reader = spark.read.options(**{"mode": "FAILFAST", **options})
    read_types = {
        f.name: _STRING_MAP if _is_string_struct(f.dataType) else f.dataType
        for f in schema
    }

    def get_map_value(map_col: str, key: str) -> Column:
        matches = F.map_filter(map_col, lambda name, _: F.lower(name) == key.lower())
        return F.get(F.map_values(matches), 0).alias(key)

    struct_cols = {
        f.name: F.when(
            F.isnotnull(f.name),
            F.struct(*[get_map_value(f.name, k) for k in f.dataType.names]),
        )
        for f in schema
        if _is_string_struct(f.dataType)
    }
    return reader.schema(record(**read_types)).json(path).withColumns(struct_cols)


def scan_json_leniently(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Like ``scan_json``, but return each corrupt record as a row with its text in ``broken_line``.

    Spark validates only the fields that a query uses, so materialize the full result before use.
    """
    permissive_options = {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": BROKEN_LINE,
    }
    read_schema = StructType([*schema, StructField(BROKEN_LINE, STRING)])
    return scan_json(spark, path, read_schema, **(permissive_options | options))


def scan_json_array(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Read UTF-8 files that each contain one JSON array of records.

    The files are not splittable, so records are repartitioned before further processing. A
    malformed file fails the job, because all its records would otherwise be silently lost.
    """
    defaults = {"multiLine": "true", "encoding": "UTF-8"}
    return repartition_evenly(scan_json(spark, path, schema, **(defaults | options)))


def scan_csv(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Read CSV files, matching schema columns to the header by name.

    All files must have the same header. Pass ``multiLine="false"`` if no field contains a line
    break, so that large files can be split across tasks.
    """
    options = _CSV_READ_OPTIONS | options
    header = spark.read.options(**options).csv(path).columns or schema.names
    missing_cols = [name for name in schema.names if name not in header]
    if missing_cols:
        raise ValueError(f"the header of {path} lacks {', '.join(missing_cols)}")
    fields_by_name = {field.name: field for field in schema}
    read_schema = StructType(
        [fields_by_name.get(name, StructField(name, STRING)) for name in header]
    )
    return (
        spark.read.options(**options)
        .schema(read_schema)
        .csv(path)
        .select(*schema.names)
    )


def sink_json(rows: DataFrame, path: str) -> None:
    """Write a directory of JSON Lines files with explicit null fields."""
    rows.write.options(**_JSON_WRITE_OPTIONS).json(path)


def sink_csv(rows: DataFrame, path: str) -> None:
    """Write a directory of CSV files that round-trip through ``scan_csv``."""
    rows.write.options(**_CSV_WRITE_OPTIONS).csv(path)


def _parquet_columns(spark: SparkSession, file_path: str) -> list[str]:
    """Return a file's lowercased data and partition column names without running a Spark job."""
    reader = spark._jvm.org.apache.parquet.hadoop.ParquetFileReader
    footer = reader.readFooter(
        spark._jsc.hadoopConfiguration(), hadoop_path(spark, file_path)[1]
    )
    data_cols = [
        field.getName() for field in footer.getFileMetaData().getSchema().getFields()
    ]
    return [
        name.lower() for name in [*data_cols, *re.findall(r"/([^/=]+)=", file_path)]
    ]


def _is_string_struct(data_type: DataType) -> bool:
    return isinstance(data_type, StructType) and all(
        field.dataType == STRING for field in data_type
    )
