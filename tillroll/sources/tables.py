"""Read a shop's source tables by name from an input folder."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.csv_files import read_csv
from tillroll.sources.files import MissingInputError, join_path, exists
from tillroll.sources.handovers import read_delivered_lines, read_rule_files
from tillroll.sources.schemas import SOURCE_TABLES, Schema, to_ddl

# Readers for tables that may also be provided as a subfolder of raw, externally delivered files.
_EXTERNAL_READERS = {
    "order_files": read_delivered_lines,
    "saved_rules": read_rule_files,
    "segment_rule_files": partial(read_rule_files, pattern="rules_segment_*.csv"),
}


class Tables:
    """Loads ``NAME.parquet`` on demand, falling back to ``NAME.csv``. Only the tables that a job reads need to exist."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def __contains__(self, name: str) -> bool:
        return self._find(name) is not None

    def __getitem__(self, name: str) -> DataFrame:
        path = self.path(name)
        schema = SOURCE_TABLES[name]
        if path.endswith(".parquet"):
            df = self._spark.read.schema(to_ddl(schema)).parquet(path)
        elif path.endswith(".csv"):
            df = read_csv(self._spark, path, schema)
        else:
            df = _EXTERNAL_READERS[name](self._spark, path)
        return nan_to_null(df, schema)

    def path(self, name: str) -> str:
        """Return the table's path, or raise :class:`MissingInputError` if it does not exist."""
        path = self._find(name)
        if path is None:
            raise MissingInputError(
                f"Missing input: {self._folder} has neither {name}.parquet nor {name}.csv."
            )
        return path

    def _find(self, name: str) -> str | None:
        extensions = (
            (".parquet", ".csv", "")
            if name in _EXTERNAL_READERS
            else (".parquet", ".csv")
        )
        candidates = (
            join_path(self._folder, name + extension) for extension in extensions
        )
        return next((path for path in candidates if exists(self._spark, path)), None)


def nan_to_null(df: DataFrame, schema: Schema) -> DataFrame:
    """Replace NaN with null in double columns, so operators only need to handle one kind of missing value."""
    return df.selectExpr(
        *(
            f"nanvl({name}, NULL) AS {name}" if dtype == "double" else name
            for name, dtype in schema.items()
        )
    )
