"""Tests that the refresh runs each stage once, resumes after an interruption and detects changed input."""

import logging

import pyarrow.parquet as pq
import pytest

from tests import shops
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    run_sql,
    write_source_tables,
)
from tillroll.plans import (
    customers,
    ingestion,
    merchandising,
    merchandising_sql,
    refresh,
    refresh_sql,
    segmentation,
)
from tillroll.sources.artifacts import BUSINESS_RULES, CUSTOMER_SEGMENTS
from tillroll.sources.files import MissingInputError


@pytest.fixture
def run(spark, tmp_path, caplog):
    """Return a function that runs the refresh on the example tables and returns the executed stages and row counts."""
    raw_dir = write_source_tables(tmp_path / "raw", **shops.corner_shop())
    caplog.set_level(logging.INFO, "tillroll")

    def run_stages(*stages: str) -> tuple[list[str], list[tuple]]:
        caplog.clear()
        output_dirs = str(tmp_path / "new" / "interim"), str(
            tmp_path / "new" / "processed"
        )
        row_counts = collect_rows(
            refresh.full_refresh(spark, raw_dir, *output_dirs, stages or refresh.STAGES)
        )
        return [
            record.args[0]
            for record in caplog.records
            if record.msg.startswith("Running")
        ], row_counts

    return run_stages


def test_missing_input_and_unknown_stage_raise_descriptive_errors(run):
    with pytest.raises(MissingInputError, match="Run the 'enrich' stage first"):
        run("mine")
    with pytest.raises(ValueError, match="enrich, segment, mine"):
        run("polish")


def test_resumed_refresh_matches_uninterrupted_run(
    spark, run, corner_shop, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    assert run("enrich")[0] == ["enrich"]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "mine_priced_rules", raise_interrupted)
        run()
    executed_stages, row_counts = run()
    assert executed_stages == ["mine"]
    assert_same_rows(
        row_counts, run_sql(refresh_sql.ARTIFACT_ROW_COUNTS, corner_shop)[1]
    )
    assert run() == ([], row_counts)

    processed_dir = tmp_path / "new" / "processed"
    (processed_dir / "customer_segments.csv" / "_SUCCESS").unlink()
    with pytest.raises(MissingInputError, match="'segment' stage"):
        merchandising.dashboard_kpis(spark, corner_shop, str(processed_dir))
    assert run() == (["segment"], row_counts)

    expected_segments = collect_rows(segmentation.segment_customers(spark, corner_shop))
    assert_same_rows(CUSTOMER_SEGMENTS.read(spark, processed_dir), expected_segments)
    assert_same_rows(
        BUSINESS_RULES.read(spark, processed_dir),
        run_sql(merchandising_sql.BUSINESS_RULES, corner_shop)[1],
    )
    kpis_df = merchandising.dashboard_kpis(spark, corner_shop, str(processed_dir))
    assert_same_rows(kpis_df, run_sql(merchandising_sql.DASHBOARD_KPIS, corner_shop)[1])


def test_changed_raw_tables_trigger_reprocessing(run, tmp_path):
    run("enrich", "segment")
    tables = shops.corner_shop()
    write_source_tables(
        tmp_path / "raw", **{**tables, "order_products": tables["order_products"][:11]}
    )
    executed_stages, row_counts = run("enrich", "segment")
    assert executed_stages == ["enrich", "segment"] and sorted(
        count for *_, count in row_counts
    ) == [1, 11, 11]


def test_features_from_stored_lines_match_raw_without_object_hash_aggregate(
    spark, awkward_shop, tmp_path
):
    ingestion.enrich_order_lines(spark, awkward_shop, str(tmp_path))
    features_df = customers.customer_features(spark, str(tmp_path))
    assert "ObjectHashAggregate" not in get_physical_plan(features_df)
    assert_same_rows(
        features_df, collect_rows(customers.customer_features(spark, awkward_shop))
    )


def test_stored_lines_have_min_max_statistics_for_ids_but_not_names(run, tmp_path):
    run("enrich")
    row_group = pq.read_metadata(
        max((tmp_path / "new/interim/priced_lines.parquet").glob("*.parquet"))
    ).row_group(0)
    columns = map(row_group.column, range(row_group.num_columns))
    columns_with_min_max = {
        col.path_in_schema
        for col in columns
        if col.is_stats_set and col.statistics.has_min_max
    }
    assert (
        "order_id" in columns_with_min_max
        and "product_name" not in columns_with_min_max
    )
