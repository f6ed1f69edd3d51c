"""Helpers for writing test datasets to disk and comparing results."""

from __future__ import annotations

import contextlib
import csv
import io
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.schemas import SOURCE_TABLES
from tillroll.sources.scratch import create_local_dataframe

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}
SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "VARCHAR[]": "array<string>",
    "INTEGER[]": "array<int>",
}


def write_table(path: Path, table: str, rows: Iterable[Sequence]) -> None:
    """Write rows of a source table as one Parquet file. Short rows are padded with nulls."""
    columns = SOURCE_TABLES[table]
    schema = pa.schema({name: ARROW_TYPES[dtype] for name, dtype in columns.items()})
    path.parent.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], schema
    )
    # Parquet statistics exclude NaN, and DuckDB would rely on them instead of the actual values.
    pq.write_table(arrow_table, path, write_statistics=False)


def write_source_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all source tables to a directory. Omitted tables are written empty."""
    for name in SOURCE_TABLES:
        write_table(folder / f"{name}.parquet", name, tables.get(name, ()))
    return str(folder)


def run_sql(query: str, folder: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query and return its Spark-style dtypes and rows. NaN is read as null, as in tillroll."""
    with duckdb.connect() as connection:
        for table, columns in SOURCE_TABLES.items():
            select_list = ", ".join(
                (
                    f"if(isnan({name}), NULL, {name}) AS {name}"
                    if dtype == "double"
                    else name
                )
                for name, dtype in columns.items()
            )
            connection.execute(
                f"CREATE VIEW {table} AS SELECT {select_list} FROM '{folder}/{table}.parquet'"
            )
        result = connection.sql(query)
        dtypes = [
            (name, SPARK_TYPES.get(str(dtype), str(dtype)))
            for name, dtype in zip(result.columns, result.types)
        ]
        return dtypes, result.fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def evaluate(
    spark: SparkSession, column: Column, values: Sequence, dtype: str = "string"
) -> list:
    """Evaluate an expression on the column ``value`` and return one result per input value, in order."""
    return [
        result
        for (result,) in collect_rows(
            create_local_dataframe(spark, zip(values), f"value {dtype}").select(column)
        )
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    return (
        df.groupBy(F.spark_partition_id())
        .count()
        .selectExpr("max(count) / sum(count)")
        .first()[0]
    )


def sum_plan_metric(df: DataFrame, node_name: str, metric: str) -> int:
    """Execute the plan and sum a metric over matching nodes. The plan must be built with AQE disabled."""
    df.collect()
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += (node.children().apply(i) for i in range(node.children().size()))
        if node.nodeName().startswith(node_name):
            total += node.metrics().apply(metric).value()
    return total


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = sorted(
        map(tuple, collect_rows(actual) if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(_is_close, actual_row, expected_row))
        ), (actual_row, expected_row)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, query: str, folder: str) -> list[tuple]:
    """Assert that the schema and rows match a reference SQL query, and return the query's rows."""
    dtypes, rows = run_sql(query, folder)
    assert df.dtypes == dtypes, (df.dtypes, dtypes)
    assert_same_rows(df, rows)
    return rows


def read_export(folder: Path) -> list[dict[str, str]]:
    """Read the records of a CSV export directory in file order, without Spark."""
    records = []
    for path in sorted(folder.glob("part-*.csv")):
        with path.open(encoding="utf-8", newline="") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def _sort_key(row: tuple) -> tuple:
    non_float_key = repr([value for value in row if not isinstance(value, float)])
    return (
        non_float_key,
        [value is None for value in row],
        [round(value, 7) for value in row if isinstance(value, float)],
    )


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, (int, float)):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
