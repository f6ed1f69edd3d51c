"""Lossless I/O for CSV with headers: preserves surrounding whitespace, quotes, backslashes, newlines and string arrays."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import format_name_list, parse_name_list
from tillroll.sources.files import SUCCESS_MARKER_OPTIONS
from tillroll.sources.schemas import Schema, to_ddl

_NAME_LIST_TYPE = "array<string>"
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as CSV with headers, overwriting ``path``. Sort order is preserved across part files."""
    serialized_arrays = {
        name: format_name_list(name)
        for name, dtype in df.dtypes
        if dtype == _NAME_LIST_TYPE
    }
    writer = (
        df.withColumns(serialized_arrays)
        .write.mode("overwrite")
        .partitionBy(*partition_by)
    )
    writer.options(
        partitionOverwriteMode="static", **_CSV_OPTIONS, **SUCCESS_MARKER_OPTIONS
    ).csv(path)


def read_csv_fields(
    spark: SparkSession,
    path: str,
    num_columns: int,
    pattern: str,
    partitions: Sequence[str],
) -> DataFrame:
    """Read all records, including headers, as ``num_columns`` string columns followed by the partition columns."""
    schema = dict.fromkeys(
        [*(f"_{i}" for i in range(num_columns)), *partitions], "string"
    )
    options = {
        **_CSV_OPTIONS,
        "header": False,
        "multiLine": True,
        "pathGlobFilter": pattern,
    }
    return spark.read.options(**options).schema(to_ddl(schema)).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Schema,
    optional_columns: Collection[str] = (),
) -> DataFrame:
    """Read a CSV file or a folder of CSV files, matching schema columns to the header by name.

    Extra columns are ignored. Missing ``optional_columns`` and empty fields are read as null. The read fails if a
    value cannot be parsed as its declared type or if headers differ between files.
    """
    header = spark.read.options(multiLine=True, **_CSV_OPTIONS).csv(path).columns
    missing_columns = [
        name for name in schema if name not in header and name not in optional_columns
    ]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}.")

    file_schema = {
        name: schema.get(name, "string").replace(_NAME_LIST_TYPE, "string")
        for name in header
    }
    # Only strings can contain newlines. Disable multiLine for numeric-only files (the large ones) to keep them splittable.
    reader = spark.read.options(
        multiLine="string" in file_schema.values(), enforceSchema=False, mode="FAILFAST"
    )
    df = reader.options(**_CSV_OPTIONS).schema(to_ddl(file_schema)).csv(path)

    def deserialize_column(name: str, dtype: str) -> Column | str:
        if name not in header:
            return F.lit(None).cast(dtype).alias(name)
        return parse_name_list(name).alias(name) if dtype == _NAME_LIST_TYPE else name

    return df.select(
        *(deserialize_column(name, dtype) for name, dtype in schema.items())
    )
