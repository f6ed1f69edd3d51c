"""Parse, validate and deduplicate late-arriving order headers from CSV files with varying schemas."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.exact import is_finite
from tillroll.functions.text import split_csv_line
from tillroll.operators.joins import find_hot_keys, salted_join
from tillroll.operators.ranking import top_n_per_group
from tillroll.parallel import repartition_for_parsing
from tillroll.sources.schemas import GROCERY_ORDERS
from tillroll.sources.scratch import stage

OK = "ok"

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def parse_deliveries(lines: DataFrame) -> DataFrame:
    """Parse each non-empty line (``file_name``, ``line_no``, ``line_text``) using line 1 of its file as the header.

    ``status`` is the first that applies: 'bad_shape' if the header is missing or has a different field count,
    'bad_value' if an order field is neither empty nor a plain number of its type, 'no_order_id', or 'ok'. Only
    'ok' lines have values in the order columns, and only rejected lines keep their raw text. Unknown columns are
    ignored and missing ones are null. The result is staged so that downstream filters do not parse the lines again.
    """
    records = lines.filter("line_no != 1 AND line_text != ''")
    hot_keys = find_hot_keys(records, ["file_name"])
    records = repartition_for_parsing(records, "file_name", "line_no")
    records = salted_join(
        records, stage(_parse_headers(lines)), ["file_name"], "left", hot_keys
    )
    raw_cols = {
        f"{name}_text": F.get("fields", f"{name}_place") for name in GROCERY_ORDERS
    }
    typed_cols = {
        name: _parse_number(F.col(f"{name}_text"), data_type)
        for name, data_type in GROCERY_ORDERS.items()
    }
    has_bad_value = reduce(
        Column.__or__,
        ((F.col(f"{name}_text") != "") & F.isnull(name) for name in GROCERY_ORDERS),
    )
    status = (
        F.when(~F.col("width").eqNullSafe(F.size("fields")), "bad_shape")
        .when(has_bad_value, "bad_value")
        .when(F.isnull("order_id"), "no_order_id")
        .otherwise(OK)
    )
    tokenized = records.withColumn("fields", split_csv_line("line_text"))
    validated = (
        tokenized.withColumns(raw_cols)
        .withColumns(typed_cols)
        .withColumn("status", status)
    )
    is_ok = F.col("status") == OK
    order_cols = (F.when(is_ok, F.col(name)).alias(name) for name in GROCERY_ORDERS)
    rejected_text = F.when(~is_ok, F.col("line_text")).alias("line_text")
    return stage(
        validated.select("file_name", "line_no", rejected_text, "status", *order_cols)
    )


def get_latest_deliveries(parsed: DataFrame) -> DataFrame:
    """Return the latest valid record for each order, with its ``source_file`` and ``source_line``."""
    valid = parsed.filter(F.col("status") == OK)
    valid = valid.selectExpr(
        *GROCERY_ORDERS, "file_name AS source_file", "line_no AS source_line"
    )
    return top_n_per_group(
        valid, ["order_id"], [F.desc("source_file"), F.desc("source_line")], 1
    ).drop("rank")


def filter_newer_than_stored(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Drop incoming orders that are no newer than their stored version, so results do not depend on run order."""
    applied = stored.filter("source_file IS NOT NULL").selectExpr(
        "order_id AS applied_id",
        "source_file AS applied_file",
        "source_line AS applied_line",
    )
    is_stale = "order_id = applied_id AND (source_file, source_line) <= (applied_file, applied_line)"
    return incoming.join(applied, F.expr(is_stale), "left_anti")


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's field count and the zero-based index of each order column, or -1 if it is missing."""
    headers = lines.filter("line_no = 1").withColumn(
        "names", split_csv_line("line_text")
    )
    index_exprs = (
        f"int(array_position(names, '{name}')) - 1 AS {name}_place"
        for name in GROCERY_ORDERS
    )
    return headers.selectExpr("file_name", "size(names) AS width", *index_exprs)


def _parse_number(text: Column, data_type: str) -> Column:
    """Cast a plain numeric string to ``data_type``, returning null if it is malformed or overflows the type."""
    number = text.try_cast(data_type)
    is_valid = (
        text.rlike(_DECIMAL_PATTERN) & is_finite(number)
        if data_type == "double"
        else text.rlike(_INTEGER_PATTERN)
    )
    return F.when(is_valid, number)
