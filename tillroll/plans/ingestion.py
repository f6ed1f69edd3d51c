"""Ingestion jobs: raw file loading, catalog pricing, order line enrichment and data quality checks."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.draws import SEED
from tillroll.operators import deliveries, pricing, quality, statistics
from tillroll.parallel import run_concurrently
from tillroll.sources import schemas
from tillroll.sources.artifacts import MERGED_LINES, PRICED_LINES
from tillroll.sources.csv_files import read_csv
from tillroll.sources.files import MissingInputError, join_path, exists
from tillroll.sources.history import History, load_history, join_catalog
from tillroll.sources.outputs import OutputWriter
from tillroll.sources.tables import Tables, nan_to_null
from tillroll.sources.versioned import VersionedTable

RAW_FILE_NAMES = tuple(f"{name}.csv" for name in schemas.HISTORY_TABLES)
STORED_ORDERS = {
    **schemas.GROCERY_ORDERS,
    "source_file": "string",
    "source_line": "bigint",
}
DESCRIBED_TABLES = ("grocery_orders", "order_products", "products")


def load_raw_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_names: Sequence[str] = RAW_FILE_NAMES,
) -> DataFrame:
    """Convert the six raw CSV exports to Parquet so that downstream jobs get typed, prunable tables.

    ``file_names`` lists the order line, order, product, aisle, department and price files, in that order. Nothing
    is written if any file is missing. The output directory can be used as ``data_dir`` for every other job. Returns
    per-column counts for reconciliation with the source system.
    """
    paths = {
        name: join_path(data_dir, file)
        for name, file in zip(schemas.HISTORY_TABLES, file_names, strict=True)
    }
    missing = [path for path in paths.values() if not exists(spark, path)]
    if missing:
        raise MissingInputError(f"Missing input: {', '.join(missing)}.")
    writer = OutputWriter(spark, output_dir)

    def load_table(name: str) -> DataFrame:
        schema = schemas.SOURCE_TABLES[name]
        stored = writer.table(
            name, nan_to_null(read_csv(spark, paths[name], schema), schema)
        )
        return statistics.compute_reconciliation_stats(stored).select(
            F.lit(name).alias("table_name"), "*"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, (partial(load_table, name) for name in paths)),
    )


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich products with their aisle and department names.

    Returns one row per product, including those never ordered. A null or unmatched id yields a null name.
    """
    tables = Tables(spark, data_dir)
    return join_catalog(tables["products"], tables, "aisle", "department")


def generate_product_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Generate synthetic prices for an unpriced catalog so that rule revenue can be estimated.

    Each price is sampled from the typical range for the product's department and discounted by up to 20% for best
    sellers. The random value depends only on the seed and product id. Writes ``product_prices.csv`` and returns each
    product with its price and the inputs used to compute it.
    """
    tables = Tables(spark, data_dir)
    catalog = join_catalog(tables["products"], tables, "department")
    priced = pricing.with_random_prices(
        pricing.with_popularity(catalog, tables["order_products"]), seed
    )
    writer = OutputWriter(spark, output_dir)
    price_details = writer.table(
        "price_workings",
        priced.select(
            *schemas.PRODUCTS,
            "frequency",
            "freq_norm",
            "min_price",
            "max_price",
            "price",
        ),
    )
    writer.csv("product_prices", price_details.select(*schemas.PRODUCTS, "price"))
    return price_details


def enrich_order_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the denormalized order line table used for segmentation and mining.

    Writes ``merged_lines``, which joins each line to its order header, product, aisle and department, and
    ``priced_lines``, which adds the price and is returned. The row count is preserved; unmatched keys yield nulls.
    """
    reader = Tables(spark, data_dir)
    tables = {name: reader[name] for name in schemas.HISTORY_TABLES}
    # A sort-merge join leaves the lines sorted by order, which shrinks the files and speeds up later aggregations.
    history = History(
        tables["order_products"],
        {**tables, "grocery_orders": tables["grocery_orders"].hint("merge")},
    )
    folder = OutputWriter(spark, output_dir).folder
    MERGED_LINES.write(history.lines(*MERGED_LINES.schema), folder)
    PRICED_LINES.write(
        join_catalog(MERGED_LINES.read(spark, folder), tables, "price"), folder
    )
    return PRICED_LINES.read(spark, folder)


def ingest_order_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse incoming order files into typed orders and quarantine invalid lines.

    Each file is parsed using its own header, and malformed lines do not fail the load. Writes ``accepted_orders``
    and ``quarantined_lines``. Returns the status of every line, with the parsed values for accepted lines.
    """
    parsed = deliveries.parse_deliveries(Tables(spark, data_dir)["order_files"])
    is_valid = F.col("status") == deliveries.OK
    output_tables = {
        "accepted_orders": parsed.filter(is_valid).drop("line_text", "status"),
        "quarantined_lines": parsed.filter(~is_valid).drop(*schemas.GROCERY_ORDERS),
    }
    writer = OutputWriter(spark, output_dir)
    run_concurrently(
        spark, (partial(writer.table, name, df) for name, df in output_tables.items())
    )
    return parsed.drop("line_text")


def merge_order_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert late-arriving and corrected orders into a versioned orders table.

    The first run writes a full snapshot; after that only changes are stored. The latest record for an order replaces
    the entire row, so the merge is idempotent and files can be applied in any order or across several runs. Returns
    the merged table.
    """
    tables = Tables(spark, data_dir)
    updates = deliveries.get_latest_deliveries(
        deliveries.parse_deliveries(tables["order_files"])
    )
    target = VersionedTable(
        spark,
        join_path(OutputWriter(spark, output_dir).folder, "orders"),
        STORED_ORDERS,
        ["order_id"],
    )
    if target.latest_version() is None:
        null_lineage_columns = (
            "string(NULL) AS source_file",
            "bigint(NULL) AS source_line",
        )
        target.replace(
            tables["grocery_orders"].selectExpr("*", *null_lineage_columns), 0
        )
    target.upsert(
        deliveries.filter_newer_than_stored(updates, target.read()),
        target.latest_version() + 1,
    )
    return target.read().drop("source_line")


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues in the source tables that other jobs silently tolerate.

    Left joins turn orphaned foreign keys into nulls, and baskets hide duplicate lines. Returns one row per check
    with its checked and failed counts, including zero counts.
    """
    return quality.check_inputs(Tables(spark, data_dir))


def profile_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile column types and missing values in the six source tables."""
    tables = Tables(spark, data_dir)
    profiles = (
        statistics.profile(tables[name]).select(F.lit(name).alias("table_name"), "*")
        for name in schemas.HISTORY_TABLES
    )
    return reduce(DataFrame.union, profiles)


def profile_enriched_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values in each column of the enriched order lines.

    Nulls usually indicate unmatched join keys. Line counts are pre-aggregated by order and by product to avoid
    building the denormalized table.
    """
    history = load_history(spark, data_dir)
    line_count = F.count("*").alias("line_count")
    added_columns = [
        name for name in PRICED_LINES.schema if name not in schemas.ORDER_PRODUCTS
    ]
    order_columns = [name for name in added_columns if name in schemas.GROCERY_ORDERS]
    product_columns = [name for name in added_columns if name not in order_columns]
    profiles = [
        statistics.profile(history.lines(*schemas.ORDER_PRODUCTS)),
        statistics.profile(
            history.per_order(order_columns, line_count).drop("order_id"), "line_count"
        ),
        statistics.profile(
            history.per_product(product_columns, line_count).drop("product_id"),
            "line_count",
        ),
    ]
    return reduce(DataFrame.union, profiles)


def describe_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics with exact quartiles for the numeric columns of orders, order lines and products.

    Returns one row per table and column. Ids are included because outliers are an early sign of a bad export.
    """
    tables = Tables(spark, data_dir)
    measures, value_counts = [], []
    for table in DESCRIBED_TABLES:
        columns = {
            f"{table}.{name}": name
            for name, dtype in schemas.SOURCE_TABLES[table].items()
            if dtype != "string"
        }
        measures += columns
        value_counts.append(statistics.value_counts(tables[table], columns))
    summary = statistics.describe(reduce(DataFrame.union, value_counts), measures)
    name_exprs = (
        "split_part(measure, '.', 1) AS table_name",
        "split_part(measure, '.', 2) AS column_name",
    )
    return summary.selectExpr(*name_exprs, "*").drop("measure")
