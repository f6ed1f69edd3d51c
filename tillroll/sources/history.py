"""Order history: order lines with on-demand joins to their order and product attributes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from tillroll.operators.joins import lookup_join, salted_join
from tillroll.sources.artifacts import PRICED_LINES
from tillroll.sources.schemas import GROCERY_ORDERS, SOURCE_TABLES
from tillroll.sources.tables import Tables

Lookups = Tables | Mapping[str, DataFrame]

# Product dimension tables and their unique join keys. Each table is listed after the one that provides its key.
_CATALOG_KEYS = {
    "products": "product_id",
    "aisles": "aisle_id",
    "departments": "department_id",
    "product_prices": "product_id",
}


class History:
    """Order lines whose missing columns are joined on demand, as late in the plan as possible.

    The lines may be the narrow source table, a stream of it, or the persisted priced lines, which need no joins.
    Operators are written once against this class and get an efficient plan in each case. All joins are left joins
    on unique keys, so no line is dropped or duplicated and unmatched keys produce nulls. Streams are joined to
    order headers per micro-batch, since skewed orders can only be detected in a batch.
    """

    def __init__(self, lines: DataFrame, tables: Lookups | None = None):
        self._lines = lines
        self._tables = {} if tables is None else tables

    @property
    def has_headers(self) -> bool:
        """Whether the lines already include ``user_id``, as the persisted priced lines do."""
        return "user_id" in self._lines.columns

    def lines(self, *columns: str) -> DataFrame:
        """Return one row per order line with only the requested columns."""
        required_columns = {"order_id", "product_id", *columns}
        df = self._lines.select(
            *(name for name in self._lines.columns if name in required_columns)
        )
        headers = self._missing_headers(df, columns)
        if headers is not None:
            df = salted_join(df, headers, ["order_id"], "left")
        return join_catalog(df, self._tables, *columns).select(*columns)

    def per_order(
        self,
        attributes: Sequence[str],
        *aggregations: Column,
        using: Sequence[str] = (),
    ) -> DataFrame:
        """Compute ``aggregations`` over the lines of each ``order_id`` and add the order header ``attributes``.

        ``using`` lists the catalog columns that ``aggregations`` reference. Aggregating before the header join
        avoids skew by reducing even a very large order to a single row.
        """
        df = self._aggregate(
            join_catalog(self._lines, self._tables, *using),
            "order_id",
            attributes,
            aggregations,
        )
        headers = self._missing_headers(df, attributes)
        return df if headers is None else df.join(headers, "order_id", "left")

    def per_product(
        self, attributes: Sequence[str], *aggregations: Column
    ) -> DataFrame:
        """Compute ``aggregations`` over the lines of each ordered ``product_id`` and add the catalog ``attributes``."""
        return join_catalog(
            self._aggregate(self._lines, "product_id", attributes, aggregations),
            self._tables,
            *attributes,
        )

    def product_names(self) -> DataFrame:
        """Return ``product_id`` and ``product_name`` for all ordered products. May include products never ordered."""
        return self._lookup("products", "product_id", "product_name")

    def order_users(self, *attributes: str) -> DataFrame:
        """Return ``order_id``, ``user_id`` and ``attributes`` for at least the orders that have lines and a user."""
        return self._lookup("grocery_orders", "order_id", "user_id", *attributes)

    def _lookup(self, table_name: str, *columns: str) -> DataFrame:
        return (
            self._tables[table_name].select(*columns)
            if table_name in self._tables
            else self.lines(*columns).distinct()
        )

    def _missing_headers(
        self, df: DataFrame, columns: Sequence[str]
    ) -> DataFrame | None:
        missing_columns = [
            name
            for name in columns
            if name in GROCERY_ORDERS and name not in df.columns
        ]
        return (
            self._tables["grocery_orders"].select("order_id", *missing_columns)
            if missing_columns
            else None
        )

    @staticmethod
    def _aggregate(
        lines: DataFrame,
        group_key: str,
        attributes: Sequence[str],
        aggregations: Sequence[Column],
    ) -> DataFrame:
        return lines.groupBy(
            group_key, *(name for name in attributes if name in lines.columns)
        ).agg(*aggregations)


def join_catalog(df: DataFrame, tables: Lookups, *columns: str) -> DataFrame:
    """Left join the product, aisle, department and price tables as needed to add the ``columns`` missing from ``df``."""
    existing_columns = df.columns
    missing_columns = [name for name in columns if name not in existing_columns]
    required_columns, lookups = set(missing_columns), []
    for table_name, join_key in reversed(_CATALOG_KEYS.items()):
        if lookup_columns := [
            name
            for name in SOURCE_TABLES[table_name]
            if name in required_columns and name != join_key
        ]:
            lookups.append(
                (tables[table_name].select(join_key, *lookup_columns), join_key)
            )
            required_columns |= {join_key} - set(existing_columns)
    for lookup, join_key in reversed(lookups):
        df = lookup_join(df, lookup, [join_key], "left")
    return df.select(*existing_columns, *missing_columns) if missing_columns else df


def load_history(spark: SparkSession, folder: str) -> History:
    """Load the order history from the source tables in ``folder``, falling back to its persisted priced lines.

    To read the priced lines when both exist, pass the path of the priced lines table itself. Raises
    :class:`~tillroll.sources.files.MissingInputError` if neither exists.
    """
    parent, _, name = str(folder).rstrip("/").rpartition("/")
    if name == PRICED_LINES.folder_name:
        return History(PRICED_LINES.read(spark, parent or "."))
    tables = Tables(spark, folder)
    if "order_products" in tables:
        return History(tables["order_products"], tables)
    return History(PRICED_LINES.read(spark, folder))
