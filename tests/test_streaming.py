"""Check that streaming jobs match their batch equivalents despite late data, retries, crashes and restarts."""

import time
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from itertools import permutations
from pathlib import Path

import pytest

from tests import shops
from tests.support import assert_same_rows, run_sql, write_source_tables, write_table
from tillroll.plans import (
    customers_sql,
    ingestion_sql,
    merchandising_sql,
    recommendations_sql,
    shopping_sql,
)
from tillroll.sources.tables import Tables
from tillroll.sources.versioned import VersionedTable
from tillroll.streaming import jobs, pairs
from tillroll.streaming.runner import read_parquet_stream

TABLES = shops.awkward_shop()


def expected_pair_rules(
    lines: Sequence[tuple], products: Sequence[tuple], one_in: int = 500
) -> list[tuple]:
    names = {product_id: name for product_id, name, *_ in products}
    baskets = defaultdict(set)
    for order_id, product_id, *_ in lines:
        if names.get(product_id) is not None:
            baskets[order_id].add(names[product_id])
    item_counts = Counter(name for basket in baskets.values() for name in basket)
    n = len(baskets)
    pair_counts = Counter(
        pair for basket in baskets.values() for pair in permutations(basket, 2)
    )
    return [
        (
            a,
            c,
            count,
            count / n,
            count / item_counts[a],
            count * n / (item_counts[a] * item_counts[c]),
        )
        for (a, c), count in pair_counts.items()
        if count * one_in >= n
        and count * 10 >= item_counts[a]
        and count * n >= item_counts[a] * item_counts[c]
    ]


def rule_firing(shop: str) -> list[tuple]:
    carts_by_date, rows = defaultdict(dict), []
    for cart_id, requested_at, items in TABLES["carts"]:
        if requested_at:
            carts_by_date[requested_at.date()][cart_id] = set(items or ())
    for antecedent, consequent, _, support, *_ in run_sql(
        merchandising_sql.BUSINESS_RULES, shop
    )[1]:
        for date, carts in carts_by_date.items():
            fired = [
                consequent in cart for cart in carts.values() if antecedent in cart
            ]
            counts = (len(carts), len(fired), sum(fired))
            live_support = sum(fired) / len(carts)
            if fired:
                rows.append(
                    (
                        date,
                        antecedent,
                        consequent,
                        *counts,
                        live_support,
                        abs(live_support - support),
                    )
                )
    return rows


def make_sql_reference(query: str) -> Callable[[str], list[tuple]]:
    return lambda shop: run_sql(query, shop)[1]


STREAMS = [
    (
        jobs.stream_enrich_lines,
        "order_products",
        make_sql_reference(ingestion_sql.ENRICHED_ORDER_LINES),
    ),
    (
        jobs.stream_product_stats,
        "order_products",
        make_sql_reference(
            f"SELECT * EXCLUDE (sticky_rank) FROM ({shopping_sql.PRODUCT_REORDER_STATS})"
        ),
    ),
    (
        jobs.stream_customer_features,
        "order_products",
        make_sql_reference(customers_sql.CUSTOMER_FEATURES),
    ),
    (
        jobs.stream_pair_rules,
        "order_products",
        lambda _: expected_pair_rules(TABLES["order_products"], TABLES["products"]),
    ),
    (
        jobs.stream_cart_recommendations,
        "carts",
        make_sql_reference(recommendations_sql.CASCADE_RECOMMENDATIONS),
    ),
    (jobs.stream_rule_firing, "carts", rule_firing),
]
parametrize_streams = pytest.mark.parametrize(
    "job, table, expected", STREAMS, ids=[job.__name__ for job, *_ in STREAMS]
)


def delete_last_commit(output_dir: Path) -> None:
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    last_commit = max(output_dir.glob("_checkpoint/commits/[0-9]*"))
    for path in last_commit.parent.glob(f"*{last_commit.name}*"):
        path.unlink()


@parametrize_streams
@pytest.mark.usefixtures("spread_out")
def test_stream_matches_batch_after_crash_and_restart(
    spark, awkward_shop, configure, tmp_path, job, table, expected
):
    configure(
        {
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.shuffle.partitions": 3,
        }
    )
    input_dir = tmp_path / "arrivals"
    output_dir = tmp_path / "output"

    def ingest_parts(*parts: int):
        for part in parts:
            write_table(input_dir / f"{part}.parquet", table, TABLES[table][part::3])
        return job(
            spark, awkward_shop, str(input_dir), str(output_dir), files_per_batch=1
        ).finish()

    ingest_parts(2, 0)
    delete_last_commit(output_dir)
    assert_same_rows(ingest_parts(1), expected(awkward_shop))


@parametrize_streams
def test_handles_empty_batches_and_lookup_tables(
    spark, empty_shop, configure, tmp_path, job, table, expected
):
    configure({"spark.sql.shuffle.partitions": 2})
    for batch_id, rows in enumerate([[], TABLES[table][:20], []]):
        write_table(tmp_path / "arrivals" / f"{batch_id}.parquet", table, rows)
    result = job(
        spark,
        empty_shop,
        str(tmp_path / "arrivals"),
        str(tmp_path / "output"),
        files_per_batch=1,
    ).finish()
    assert result.count() == (20 if job is jobs.stream_enrich_lines else 0)


def test_pair_rules_stay_exact_across_retries_and_data_drift(
    spark, tmp_path, monkeypatch
):
    products = [(product_id, f"name {product_id}") for product_id in range(6)]
    tables = Tables(spark, write_source_tables(tmp_path / "shop", products=products))
    batches = [
        [(order_id, product_id) for order_id in range(12) for product_id in (0, 1)]
        + [(20, 2), (20, 3), (21, 2)],
        [(0, 0), (0, 4), (22, 1)],
        [
            (21, 3),
            (0, 2),
            *(
                (order_id, product_id)
                for order_id in range(30, 90)
                for product_id in (2, 3)
            ),
        ],
    ]

    def run_stream():
        lines = read_parquet_stream(spark, str(tmp_path / "arrivals"), "order_products")
        return pairs.start_pair_rules_stream(
            lines, tables, str(tmp_path / "output"), min_support=0.2
        ).finish()

    def fail_on_pair_counts(
        table: VersionedTable, df, version: int, original_replace=VersionedTable.replace
    ) -> None:
        if "low" in df.columns:
            raise OSError("cut short")
        original_replace(table, df, version)

    for batch_id, batch in enumerate(batches):
        write_table(
            tmp_path / "arrivals" / f"{batch_id}.parquet", "order_products", batch
        )
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="cut short"
        ):
            patch.setattr(VersionedTable, "replace", fail_on_pair_counts)
            run_stream()
        assert_same_rows(
            run_stream(),
            expected_pair_rules(sum(batches[: batch_id + 1], []), products, one_in=5),
        )


def test_bulk_order_pairs_are_pruned_from_state_once_items_are_infrequent(
    spark, tmp_path
):
    products = [(product_id, f"name {product_id}") for product_id in range(1500)]
    shop = write_source_tables(tmp_path / "shop", products=products)
    input_dir = tmp_path / "arrivals"
    output_dir = tmp_path / "output"
    bulk_lines = [(-1, product_id) for product_id in range(1500)] + [
        (-2, product_id) for product_id in range(30)
    ]

    def ingest_and_count_pairs(
        batch_id: int, extra_lines: list[tuple], order_ids: range
    ) -> int:
        lines = [
            (order_id, product_id) for order_id in order_ids for product_id in (0, 1)
        ]
        write_table(
            input_dir / f"{batch_id}.parquet", "order_products", extra_lines + lines
        )
        jobs.stream_pair_rules(spark, shop, str(input_dir), str(output_dir)).finish()
        return spark.read.parquet(str(max(output_dir.glob("pair_counts/*")))).count()

    assert ingest_and_count_pairs(0, bulk_lines, range(898)) == 30 * 29 // 2
    assert ingest_and_count_pairs(1, [], range(898, 20_898)) == 1


def test_running_stream_updates_output_after_each_batch(spark, corner_shop, tmp_path):
    (tmp_path / "arrivals").mkdir()
    running_job = jobs.stream_product_stats(
        spark, corner_shop, str(tmp_path / "arrivals"), str(tmp_path), "1 second"
    )
    try:
        for batch_id, (line, stats) in enumerate(
            [((1, 7, 1, None), (1, None)), ((2, 7, 1, 1), (2, 1.0))]
        ):
            write_table(tmp_path / "outbox.parquet", "order_products", [line])
            (tmp_path / "outbox.parquet").rename(
                tmp_path / "arrivals" / f"{batch_id}.parquet"
            )
            deadline = time.monotonic() + 60
            while (
                not (tmp_path / "_checkpoint" / "commits" / str(batch_id)).exists()
                and time.monotonic() < deadline
            ):
                running_job.query.awaitTermination(0.2)
            assert_same_rows(running_job.read(), [("Soda", *stats)])
    finally:
        running_job.query.stop()
