"""Tests for the command-line interface."""

from tests.support import assert_same_rows, read_export
from tillroll import cli


def test_every_job_has_a_docstring_and_appears_in_help():
    help_text = cli.build_parser().format_help()
    assert len(cli.find_jobs()) > 100
    assert all(
        job.__doc__ and name in help_text for name, job in cli.find_jobs().items()
    )


def test_passes_options_to_job_and_prints_and_saves_result(
    spark, corner_shop, tmp_path, capsys
):
    output_path = str(tmp_path / "found")
    options = ["--terms", "ORGANIC", "soda", "--limit", "1"]
    assert (
        cli.main(["--save", output_path, "search_products", corner_shop, *options]) == 0
    )
    assert "Bag of Organic Bananas" in capsys.readouterr().out
    saved_df = spark.read.parquet(output_path).select("term", "product_name")
    assert_same_rows(
        saved_df, [("ORGANIC", "Bag of Organic Bananas"), ("soda", "Soda")]
    )


def test_boolean_flags_can_be_disabled(spark, corner_shop, tmp_path):
    cli.main(
        [
            "segment_customers",
            corner_shop,
            "--output-dir",
            str(tmp_path),
            "--clusters",
            "2",
            "--no-use-prices",
        ]
    )
    records = read_export(tmp_path / "customer_segments.csv")
    assert {record["cluster"] for record in records} == {
        "0",
        "1",
    } and "total_spent" not in records[0]


def test_missing_input_prints_error_and_exits_nonzero(spark, tmp_path, capsys):
    assert cli.main(["repeat_orders", str(tmp_path)]) == 1
    assert "grocery_orders" in capsys.readouterr().err
