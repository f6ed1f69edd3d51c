"""Read folders of externally delivered files into DataFrames, tracking the source file of each row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.joins import lookup_join
from tillroll.operators.ranking import with_rank, with_rank_per_group
from tillroll.sources.csv_files import read_csv_fields
from tillroll.sources.schemas import INTEREST_METRICS, RULE_METRICS, RULE_SIDES_AS_TEXT
from tillroll.sources.scratch import stage

_FILE_ORDER_COLUMNS = ("_block", "_row")
# Initial number of columns to read. If any header uses them all, the files are re-read with a wider schema.
_DEFAULT_COLUMN_COUNT = 32


def read_delivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``file_name``, 1-based ``line_no`` and ``line_text`` for each line. Large files are read in parallel."""
    lines = _with_file_metadata(spark.read.text(folder)).withColumnRenamed(
        "value", "line_text"
    )
    return with_rank_per_group(
        lines, "line_no", ["file_name"], _FILE_ORDER_COLUMNS
    ).select("file_name", "line_no", "line_text")


def read_rule_files(
    spark: SparkSession,
    folder: str,
    pattern: str = "*.csv",
    partitions: Sequence[str] = (),
) -> DataFrame:
    """Read all matching rule files, adding ``file_name``, ``rule_id`` and any ``partitions`` as string columns.

    Each file is parsed using its own header, and no rows are dropped. Antecedents and consequents remain strings.
    Malformed or missing metrics are null.
    """
    records, headers = _read_records_and_headers(
        spark, folder, pattern, partitions, _DEFAULT_COLUMN_COUNT
    )
    schema = {**RULE_SIDES_AS_TEXT, **RULE_METRICS, **INTEREST_METRICS}
    column_positions = headers.withColumns(
        {name: F.array_position("header", name).cast("int") for name in schema}
    )
    typed_columns = {
        name: F.get("fields", F.col(name) - 1).try_cast(dtype)
        for name, dtype in schema.items()
    }
    rules = (
        lookup_join(records, column_positions.drop("header"), ["_path"])
        .filter("_row > _top")
        .withColumns(typed_columns)
    )
    sort_columns = [*partitions, "file_name", "_row"]
    rules_with_ids = with_rank(
        rules.select(*sort_columns, *schema), "rule_id", sort_columns
    )
    return rules_with_ids.select("rule_id", "file_name", *partitions, *schema)


def _read_records_and_headers(
    spark: SparkSession,
    folder: str,
    pattern: str,
    partitions: Sequence[str],
    num_columns: int,
) -> tuple[DataFrame, DataFrame]:
    records = _with_file_metadata(
        read_csv_fields(spark, folder, num_columns, pattern, partitions)
    )
    fields = F.array(*records.columns[:num_columns]).alias("fields")
    records = stage(records.select("_path", "file_name", "_row", *partitions, fields))
    headers = records.groupBy("_path").agg(
        F.min_by("fields", "_row").alias("header"), F.min("_row").alias("_top")
    )
    headers = stage(headers)
    if headers.filter(F.get("header", num_columns - 1).isNotNull()).isEmpty():
        return records, headers
    return _read_records_and_headers(
        spark, folder, pattern, partitions, 4 * num_columns
    )


def _with_file_metadata(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "_metadata.file_path AS _path",
        "_metadata.file_block_start AS _block",
        "monotonically_increasing_id() AS _row",
    )
