"""Write job results to an output folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from tillroll.sources.csv_files import read_csv, write_csv
from tillroll.sources.files import join_path
from tillroll.sources.scratch import new_scratch_path


class OutputWriter:
    """Writes named outputs to a folder, overwriting existing ones.

    If no folder is given, outputs go to a scratch path, for callers that only need the returned DataFrame.
    """

    def __init__(self, spark: SparkSession, folder: str | None):
        self._spark = spark
        self.folder = new_scratch_path(spark) if folder is None else folder

    def csv(
        self,
        name: str,
        df: DataFrame,
        order: Sequence[Column | str] = (),
        partition_by: Sequence[str] = (),
    ) -> str:
        """Export ``df`` to ``NAME.csv``, optionally sorted or partitioned, and return the path."""
        path = join_path(self.folder, f"{name}.csv")
        write_csv(df.orderBy(*order) if order else df, path, partition_by)
        return path

    def confirmed_csv(
        self, name: str, df: DataFrame, order: Sequence[Column | str] = ()
    ) -> None:
        """Export with :meth:`csv`, then read the output back and verify its row count."""
        path = self.csv(name, df, order)
        expected_count = df.count()
        actual_count = read_csv(self._spark, path, dict(df.dtypes)).count()
        if actual_count != expected_count:
            raise OSError(
                f"{path} should hold {expected_count} rows, but {actual_count} were read back."
            )

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to ``NAME.parquet`` and return a DataFrame backed by the written files."""
        path = join_path(self.folder, f"{name}.parquet")
        df.write.mode("overwrite").parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)
