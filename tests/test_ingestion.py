"""Tests for raw file loading, price generation, order line enrichment and incremental merges."""

import csv
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from tests import shops
from tests.support import (
    assert_same_rows,
    read_export,
    collect_rows,
    run_sql,
    write_source_tables,
)
from tillroll.plans import customers, customers_sql, ingestion, ingestion_sql
from tillroll.sources.artifacts import MERGED_LINES
from tillroll.sources.files import MissingInputError
from tillroll.sources.schemas import HISTORY_TABLES, SOURCE_TABLES
from tillroll.sources.tables import Tables


def write_raw_files(output_dir: Path, shop: str) -> str:
    """Write the history tables as CSV files, with the column order reversed and one extra column."""
    output_dir.mkdir()
    for table in HISTORY_TABLES:
        records = [list(SOURCE_TABLES[table]), *run_sql(f"FROM {table}", shop)[1]]
        with (output_dir / f"{table}.csv").open(
            "w", encoding="utf-8", newline=""
        ) as csv_file:
            csv.writer(csv_file).writerows(
                [*reversed(record), "extra"] for record in records
            )
    return str(output_dir)


def test_raw_file_load_is_lossless_and_overwrites_previous_load(
    spark, corner_shop, awkward_shop, tmp_path
):
    output_dir = str(tmp_path / "loaded")
    ingestion.load_raw_files(
        spark, write_raw_files(tmp_path / "first", corner_shop), output_dir
    )
    profile_df = ingestion.load_raw_files(
        spark, write_raw_files(tmp_path / "second", awkward_shop), output_dir
    )

    expected = []
    for table in HISTORY_TABLES:
        rows = [
            [None if value == "" else value for value in row]
            for row in run_sql(f"FROM {table}", awkward_shop)[1]
        ]
        assert_same_rows(Tables(spark, output_dir)[table], rows)
        for (name, dtype), column in zip(SOURCE_TABLES[table].items(), zip(*rows)):
            values = [value for value in column if value is not None]
            char_count = sum(map(len, values)) if dtype == "string" else None
            expected.append(
                (table, name, len(rows), len(values), len(set(values)), char_count)
            )
    assert_same_rows(profile_df, expected)


def test_jobs_run_directly_on_raw_files(spark, corner_shop, tmp_path):
    features_df = customers.customer_features(
        spark, write_raw_files(tmp_path / "raw", corner_shop)
    )
    assert_same_rows(
        features_df, run_sql(customers_sql.CUSTOMER_FEATURES, corner_shop)[1]
    )
    assert tuple(features_df.filter("user_id = 1").first()) == pytest.approx(
        (1, 4, 11, 2.75, 4.234214, 5, 26.5)
    )


@pytest.mark.parametrize(
    "job", [ingestion.load_raw_files, ingestion.enrich_order_lines]
)
def test_missing_input_raises_before_writing_output(spark, corner_shop, tmp_path, job):
    raw_dir = write_raw_files(tmp_path / "raw", corner_shop)
    Path(raw_dir, "product_prices.csv").unlink()
    with pytest.raises(MissingInputError, match="product_prices.csv"):
        job(spark, raw_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_rerunning_enrichment_overwrites_both_outputs(
    spark, awkward_shop, corner_shop, tmp_path
):
    ingestion.enrich_order_lines(spark, awkward_shop, str(tmp_path))
    priced_df = ingestion.enrich_order_lines(spark, corner_shop, str(tmp_path))
    assert priced_df.count() == 23
    assert_same_rows(
        MERGED_LINES.read(spark, str(tmp_path)), collect_rows(priced_df.drop("price"))
    )


def test_generated_prices_depend_on_department_and_popularity(
    spark, awkward_shop, tmp_path
):
    tables = shops.awkward_shop()
    sales = Counter(product_id for _, product_id, *_ in tables["order_products"])
    max_sales = max(sales[product_id] for product_id, *_ in tables["products"])
    price_ranges = {0: (1.0, 4.0), 1: (4.0, 15.0)}
    priced_df = ingestion.generate_product_prices(spark, awkward_shop, str(tmp_path))
    assert_same_rows(
        priced_df.drop("price"),
        [
            (
                *row,
                sales[row[0]],
                sales[row[0]] / max_sales,
                *price_ranges.get(row[3], (1.0, 5.0)),
            )
            for row in tables["products"]
        ],
    )
    for row in priced_df.collect():
        discount_factor = 1 - 0.2 * row.freq_norm
        assert (
            row.min_price * discount_factor - 0.005
            <= row.price
            == round(row.price, 2)
            <= row.max_price * discount_factor + 0.005
        )
    records = read_export(tmp_path / "product_prices.csv")
    exported = [
        (int(record["product_id"]), float(record["price"])) for record in records
    ]
    assert_same_rows(priced_df.select("product_id", "price"), exported)

    reversed_shop = write_source_tables(
        tmp_path / "turned", **{name: rows[::-1] for name, rows in tables.items()}
    )
    assert_same_rows(
        ingestion.generate_product_prices(spark, reversed_shop), collect_rows(priced_df)
    )


def test_generated_prices_are_uniform_and_independent(spark, tmp_path):
    shop = write_source_tables(tmp_path, products=zip(range(20_000)))
    prices_a, prices_b = (
        np.array(
            [
                row.price
                for row in sorted(
                    ingestion.generate_product_prices(spark, shop, seed=seed).collect()
                )
            ]
        )
        for seed in (42, 43)
    )
    assert np.abs(np.sort(prices_a) - np.linspace(1, 5, len(prices_a))).max() < 0.06
    assert (
        abs(np.corrcoef(prices_a[1:], prices_a[:-1])[0, 1]) < 0.03
        and abs(np.corrcoef(prices_a, prices_b)[0, 1]) < 0.03
    )


def test_valid_lines_are_parsed_and_invalid_lines_are_quarantined_with_raw_text(
    spark, awkward_shop, tmp_path
):
    validation_results = collect_rows(
        ingestion.ingest_order_files(spark, awkward_shop, str(tmp_path))
    )
    raw_lines = {
        (name, line_number): text
        for name, line_number, text in shops.awkward_shop()["order_files"]
    }
    accepted = [(*row[:2], *row[3:]) for row in validation_results if row[2] == "ok"]
    rejected = [
        (*row[:2], raw_lines[row[:2]], row[2])
        for row in validation_results
        if row[2] != "ok"
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "accepted_orders.parquet")), accepted
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "quarantined_lines.parquet")), rejected
    )


def test_merge_handles_out_of_order_batches_and_interrupted_writes(
    spark, awkward_shop, tmp_path
):
    tables = shops.awkward_shop()
    output_dir = tmp_path / "stored"

    def merge_batch(run_name: str, *file_names: str):
        lines = [line for line in tables["order_files"] if line[0] in file_names]
        shop = write_source_tables(
            tmp_path / run_name,
            grocery_orders=tables["grocery_orders"],
            order_files=lines,
        )
        return ingestion.merge_order_files(spark, shop, str(output_dir))

    merge_batch("newest", "orders_2.csv")
    merge_batch("cut_short", "orders_0.csv", "orders_1.csv")
    max(output_dir.glob("orders/*/_SUCCESS")).unlink()
    merge_batch("repeated", "orders_0.csv", "orders_1.csv")
    assert_same_rows(
        merge_batch("oldest_again", "orders_0.csv"),
        run_sql(ingestion_sql.MERGED_ORDERS, awkward_shop)[1],
    )
