"""Persisted artifacts shared between the stages of a refresh and their downstream consumers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources import schemas
from tillroll.sources.csv_files import read_csv, write_csv
from tillroll.sources.files import (
    SUCCESS_MARKER_OPTIONS,
    MissingInputError,
    join_path,
    is_write_complete,
)

# Sized for the product names of a large catalog. If a column's dictionary overflows, Parquet falls back to plain encoding.
_DICTIONARY_BYTES = 16 * 2**20


@dataclass(frozen=True)
class Artifact:
    """A persisted table with a fixed name and schema, and the pipeline stage that produces it."""

    name: str
    stage: str
    format: str
    schema: schemas.Schema
    optional: tuple[str, ...] = ()

    @property
    def folder_name(self) -> str:
        """The name of the folder containing the table's data files."""
        return f"{self.name}.{self.format}"

    def path(self, folder: str) -> str:
        """Return the table's path within an output folder."""
        return join_path(folder, self.folder_name)

    def is_stored(self, spark: SparkSession, folder: str) -> bool:
        """Return whether the table exists and was fully written."""
        return is_write_complete(spark, self.path(folder))

    def write(self, df: DataFrame, folder: str) -> None:
        """Write the columns of ``df`` declared in the schema, overwriting any existing data."""
        df = df.select(
            *(
                name
                for name in self.schema
                if name not in self.optional or name in df.columns
            )
        )
        if self.format == "csv":
            write_csv(df, self.path(folder))
        else:
            # String columns are unsorted, so min/max statistics cost a comparison per row without enabling page skipping.
            string_columns = (name for name, dtype in df.dtypes if dtype == "string")
            options = {
                f"parquet.column.statistics.enabled#{name}": False
                for name in string_columns
            }
            options |= {
                "parquet.size.statistics.enabled": False,
                "parquet.dictionary.page.size": _DICTIONARY_BYTES,
            }
            df.write.mode("overwrite").options(
                **SUCCESS_MARKER_OPTIONS, **options
            ).parquet(self.path(folder))

    def require(self, spark: SparkSession, folder: str) -> str:
        """Return the table's path. If it is missing or incomplete, raise an error naming the stage to run first."""
        if not self.is_stored(spark, folder):
            raise MissingInputError(
                f"Missing input: {self.path(folder)}. Run the '{self.stage}' stage first."
            )
        return self.path(folder)

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the table using its declared schema."""
        path = self.require(spark, folder)
        if self.format == "csv":
            return read_csv(spark, path, self.schema, self.optional)
        return spark.read.schema(schemas.to_ddl(self.schema)).parquet(path)


MERGED_LINES = Artifact("merged_lines", "enrich", "parquet", schemas.MERGED_LINES)
PRICED_LINES = Artifact("priced_lines", "enrich", "parquet", schemas.PRICED_LINES)
CUSTOMER_SEGMENTS = Artifact(
    "customer_segments", "segment", "csv", schemas.CUSTOMER_SEGMENTS, ("total_spent",)
)
ALL_RULES = Artifact("all_rules", "mine", "csv", schemas.ALL_RULES)
BUSINESS_RULES = Artifact("business_rules", "mine", "csv", schemas.BUSINESS_RULES)
TOP_RULES_PER_ITEM = Artifact(
    "top_rules_per_item", "mine", "csv", schemas.TOP_RULES_PER_ITEM
)
ITEMSETS = Artifact("frequent_itemsets", "publish_itemsets", "csv", schemas.ITEMSETS)
RECOMMENDATIONS = Artifact(
    "recommendations",
    "publish_recommendations",
    "csv",
    schemas.PUBLISHED_RECOMMENDATIONS,
)

# Artifacts written by a full refresh.
ARTIFACTS = (
    MERGED_LINES,
    PRICED_LINES,
    CUSTOMER_SEGMENTS,
    ALL_RULES,
    BUSINESS_RULES,
    TOP_RULES_PER_ITEM,
)
