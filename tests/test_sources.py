"""Tests for reading and writing tables. The malformed files are synthetic test data."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.shops import EDGE_CASE_NAMES
from tests.support import assert_same_rows, read_export, collect_rows
from tillroll.parallel import run_concurrently
from tillroll.plans import ingestion, rule_review
from tillroll.sources import scratch
from tillroll.sources.csv_files import read_csv, write_csv
from tillroll.sources.files import (
    SUCCESS_MARKER_OPTIONS,
    MissingInputError,
    ManagedFolder,
)
from tillroll.sources.outputs import OutputWriter
from tillroll.sources.schemas import to_ddl
from tillroll.sources.scratch import create_local_dataframe
from tillroll.sources.tables import Tables
from tillroll.sources.versioned import VersionedTable

STOCK_SCHEMA = {"product_id": "bigint", "units": "int"}


@pytest.mark.parametrize("first", ["plain", "a\r\nb", "a\rb", "#hash", "\ufeffmark"])
def test_csv_round_trip_is_lossless(spark, tmp_path, first):
    schema = {
        "name": "string",
        "names": "array<string>",
        "figure": "double",
        "flag": "boolean",
    }
    strings = [first, *EDGE_CASE_NAMES, "NaN", "x" * 100_000]
    strings += ['"', '""', "\\", '\\"', " ", "\t", "\n", "\r", "x\r\n", "a\0b"]
    doubles = [0.1 + 0.2, float("inf"), -1e-300, None]
    rows = [
        (text, [text, "", "it's"], doubles[n % 4], n % 2 == 0)
        for n, text in enumerate(strings)
    ]
    rows += [(None, None, None, None)] * 2
    write_csv(
        create_local_dataframe(spark, rows, to_ddl(schema)).coalesce(1),
        str(tmp_path / "out"),
    )
    assert_same_rows(read_csv(spark, str(tmp_path / "out"), schema), rows)


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    path = tmp_path / "stock.csv"
    path.write_bytes(
        '\ufeffunits,note,product_id\r\n3,"two\r\nlines",7\r\n,,8\r\n'.encode()
    )
    assert_same_rows(read_csv(spark, str(path), STOCK_SCHEMA), [(7, 3), (8, None)])


def test_read_csv_raises_on_schema_mismatch(spark, tmp_path):
    path = tmp_path / "stock.csv"
    path.write_text("product_id\n7\n")
    with pytest.raises(ValueError, match="lacks the columns units"):
        read_csv(spark, str(path), STOCK_SCHEMA)
    path.write_text("product_id,units\n7,many\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_csv(spark, str(path), STOCK_SCHEMA).collect()


def test_exports_preserve_sort_order_across_part_files(spark, spread_out, tmp_path):
    path = OutputWriter(spark, str(tmp_path)).csv(
        "numbers", spark.range(500).repartition(4), order=["id"]
    )
    assert len(list(Path(path).glob("part-*"))) > 1
    assert [int(record["id"]) for record in read_export(Path(path))] == list(range(500))


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="carts.parquet"):
        Tables(spark, str(tmp_path))["carts"]


def test_ingests_raw_order_csv_files(spark, configure, tmp_path):
    configure(
        {"spark.sql.files.maxPartitionBytes": 500, "spark.sql.files.openCostInBytes": 0}
    )
    orders_dir = tmp_path / "order_files"
    orders_dir.mkdir()
    (orders_dir / "late orders+1.csv").write_text(
        "user_id,order_id\n" + "".join(f"1,{n}\n" for n in range(2, 400))
    )
    (orders_dir / "odd.csv").write_text("order_id\n\nseven\n")
    expected = [("late orders+1.csv", n, "ok", n) for n in range(2, 400)] + [
        ("odd.csv", 3, "bad_value", None)
    ]
    actual_df = ingestion.ingest_order_files(spark, str(tmp_path))
    assert_same_rows(
        actual_df.select("file_name", "line_no", "status", "order_id"), expected
    )


def test_reads_external_rule_csv_files(spark, tmp_path):
    rules_dir = tmp_path / "segment_rule_files"
    rules_dir.mkdir()
    header = "antecedents,consequents,support,confidence,lift\n"
    (rules_dir / "rules_segment_0.csv").write_text(
        header + "\"frozenset({'a', 'b'})\",['c'],0.1,0.5,2\n['a'],['d'],,,\n"
    )
    (rules_dir / "rules_segment_new.csv").write_text(
        header + "\"['b', 'a']\",['c'],0.2,0.9,3\n"
    )
    (rules_dir / "rules_segment_0.csv.bak").write_text("something else")
    report_df = rule_review.segment_rule_report(spark, str(tmp_path))
    assert_same_rows(
        report_df.select("segment", "num_rules", "avg_lift", "rank"),
        [("0", 2, 2.0, 2), ("new", 1, 3.0, 1)],
    )
    assert_same_rows(
        rule_review.segment_rule_overlap(spark, str(tmp_path)), [("0", "new", 1)]
    )


def test_rule_reader_uses_per_file_headers_and_keeps_malformed_rows(spark, tmp_path):
    rules_dir = tmp_path / "segment_rule_files"
    rules_dir.mkdir()
    csv_by_segment = {
        "damaged": "antecedents,consequents,confidence,lift\n['a'],['b'],n/a,2\n['a']\n['c'],['b'],0.5,4,5\n",
        "swapped": "\ufefflift,confidence,consequents,antecedents\r\n7,0.25,['b'],\"['a']\"\r\n",
        "wide": "note," * 40 + "lift\n" + '"two\nlines",' * 40 + "9\n",
        "bare": "antecedents,consequents\n",
        "empty": "",
    }
    for segment, text in csv_by_segment.items():
        (rules_dir / f"rules_segment_{segment}.csv").write_bytes(text.encode())
    report_df = rule_review.segment_rule_report(spark, str(tmp_path)).drop(
        "rank", "insight"
    )
    assert_same_rows(
        report_df,
        [("damaged", 3, 0.5, 3.0), ("swapped", 1, 0.25, 7.0), ("wide", 1, None, 9.0)],
    )
    assert ("damaged", "swapped", 1) in collect_rows(
        rule_review.segment_rule_overlap(spark, str(tmp_path))
    )


def test_temporary_stages_created_on_other_threads_are_cleaned_up(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_root", lambda _: str(tmp_path))
    with scratch.temporary_stages(spark) as materialize_result:
        (staged_df,) = run_concurrently(spark, [lambda: scratch.stage(spark.range(5))])
        result_df = materialize_result(staged_df.filter("id > 2"))
    assert (
        len({path.parent for path in tmp_path.glob("**/*.parquet")}) == 1
        and result_df.count() == 2
    )


def test_scratch_tables_use_configured_checkpoint_dir(spark, tmp_path, monkeypatch):
    def create_stub_session(master: str, conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        scratch.shared_root(
            create_stub_session("yarn", {"spark.checkpoint.dir": "/shared"})
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_root(create_stub_session("yarn", {}))

    monkeypatch.setattr(scratch, "shared_root", lambda _: str(tmp_path))
    staged_df = scratch.stage(spark.range(5))
    assert staged_df.count() == 5 and all(
        str(tmp_path) in path for path in staged_df.inputFiles()
    )


def test_managed_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))


def test_upserts_are_idempotent_and_compacted_into_snapshots(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), STOCK_SCHEMA, ["product_id"], compact_after=3
    )
    expected = {}
    assert table.latest_version() is None and table.read().isEmpty()
    for version in range(8):
        previous_state = dict(expected)
        changes = {version: 1, version // 2: version}
        expected.update(changes)
        for _ in range(2):
            table.upsert(
                create_local_dataframe(spark, changes.items(), to_ddl(STOCK_SCHEMA)),
                version,
            )
        assert_same_rows(table.read(), expected.items())
        assert_same_rows(table.read(before=version), previous_state.items())
    assert not list(tmp_path.glob("*0-changes"))


def test_appends_are_compacted_into_fewer_versions(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), STOCK_SCHEMA, compact_after=3, sorted_by=["product_id"]
    )
    for version in range(14):
        pre_write_df = table.read()
        for _ in range(2):
            table.upsert(
                create_local_dataframe(spark, [(version, 1)], to_ddl(STOCK_SCHEMA)),
                version,
            )
        for snapshot_df in (pre_write_df, table.read(before=version)):
            assert_same_rows(
                snapshot_df, [(product_id, 1) for product_id in range(version)]
            )
    assert_same_rows(table.read(), [(product_id, 1) for product_id in range(14)])
    assert len(list(tmp_path.iterdir())) <= 7 and not table.outdated_folders()


def test_outdated_versions_from_previous_runs_are_listed_but_not_deleted(
    spark, tmp_path
):
    for version in range(4):
        table = VersionedTable(spark, str(tmp_path), STOCK_SCHEMA)
        table.replace(
            create_local_dataframe(spark, [(version, 1)], to_ddl(STOCK_SCHEMA)), version
        )
    assert table.outdated_folders() == sorted(map(str, tmp_path.iterdir()))[:-2] != []


def test_reads_only_committed_versions_even_with_success_markers_disabled(
    spark, configure, tmp_path
):
    configure(dict.fromkeys(SUCCESS_MARKER_OPTIONS, False))
    table = VersionedTable(spark, str(tmp_path), STOCK_SCHEMA)
    for version in range(2):
        table.upsert(
            create_local_dataframe(spark, [(version, 1)], to_ddl(STOCK_SCHEMA)), version
        )
    next(tmp_path.glob("*1-changes/_SUCCESS")).unlink()
    reopened_table = VersionedTable(spark, str(tmp_path), STOCK_SCHEMA)
    assert collect_rows(reopened_table.read()) == [(0, 1)]
    reopened_table.upsert(
        create_local_dataframe(spark, [(1, 2)], to_ddl(STOCK_SCHEMA)), 1
    )
    assert_same_rows(reopened_table.read(), [(0, 1), (1, 2)])
