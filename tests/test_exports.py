"""Job exports match the returned rows, follow the documented sort order and overwrite previous output."""

import pytest

from tests.support import assert_same_rows, read_export, collect_rows
from tillroll.plans import baskets, merchandising, mining, rule_review, validation
from tillroll.sources.csv_files import read_csv

EXPORTS = [
    (merchandising.business_rules, "business_rules", "true", "rule_rank"),
    (merchandising.top_rules_per_item, "top_rules_per_item", "true", None),
    (validation.holdout_validated_rules, "validated_rules", "true", None),
    (validation.lift_ranked_pairs, "lift_ranked_pairs", "true", "rule_rank"),
    (validation.lift_ranked_pairs, "top_pairs_per_item", "in_top_three", None),
    (rule_review.actionable_rules, "actionable_rules", "true", "rank"),
    (
        rule_review.rule_leaderboards,
        "confidence_top50",
        "board = 'confidence_top50'",
        "rank",
    ),
    (rule_review.rule_leaderboards, "lift_top15", "board = 'lift_top15'", "rank"),
    (rule_review.rule_statistics, "rule_statistics", "true", None),
    (rule_review.pruned_rules, "pruned_rules", "true", None),
]


@pytest.mark.parametrize(
    "job, name, condition, order", EXPORTS, ids=[name for _, name, *_ in EXPORTS]
)
def test_export_matches_returned_rows(
    spark, awkward_shop, spread_out, tmp_path, job, name, condition, order
):
    export_dir = tmp_path / f"{name}.csv"
    export_dir.mkdir()
    (export_dir / "part-earlier.csv").write_text("left,over\n1,2\n")
    result_df = job(spark, awkward_shop, str(tmp_path)).filter(condition).drop("board")
    rows = collect_rows(result_df)
    assert rows
    assert_same_rows(read_csv(spark, str(export_dir), dict(result_df.dtypes)), rows)
    if order:
        assert [int(record[order]) for record in read_export(export_dir)] == list(
            range(1, len(rows) + 1)
        )


def test_every_saved_rule_is_either_imported_or_rejected(spark, awkward_shop, tmp_path):
    imported_df = rule_review.import_saved_rules(spark, awkward_shop, str(tmp_path))
    clean_df, rejected_df = (
        spark.read.parquet(str(tmp_path / f"{name}_rules.parquet"))
        for name in ("clean", "rejected")
    )
    assert {"leverage", "conviction", "jaccard", "kulczynski"} < set(clean_df.columns)
    assert_same_rows(clean_df.select(*imported_df.columns), collect_rows(imported_df))
    assert_same_rows(
        clean_df.select("rule_id").union(rejected_df.select("rule_id")), zip(range(500))
    )
    assert_same_rows(
        rejected_df.select("reason").distinct(),
        zip(["missing_figure", "unreadable_side"]),
    )


def test_saved_vocabulary_decodes_baskets(spark, awkward_shop, tmp_path):
    encoded = collect_rows(
        baskets.encode_baskets(spark, awkward_shop, str(tmp_path), top_names=20)
    )
    vocabulary = dict(
        collect_rows(spark.read.parquet(str(tmp_path / "basket_vocabulary.parquet")))
    )
    decoded = [
        (order_id, [vocabulary[index] for index in indexes])
        for order_id, indexes, _ in encoded
    ]
    assert_same_rows(baskets.build_baskets(spark, awkward_shop, top_names=20), decoded)


def test_rule_export_is_partitioned_by_buyer_type(spark, awkward_shop, tmp_path):
    counts = collect_rows(
        mining.rules_by_buyer_type(spark, awkward_shop, str(tmp_path))
        .groupBy("buyer_type")
        .count()
    )
    partition_dirs = (tmp_path / "rules_by_buyer_type.csv").glob("buyer_type=*")
    assert len(counts) == 2
    assert_same_rows(
        counts,
        [
            (path.name.partition("=")[2], len(read_export(path)))
            for path in partition_dirs
        ],
    )


def test_validation_logs_when_there_is_nothing_to_validate(
    spark, empty_shop, corner_shop, caplog
):
    validation.holdout_validated_rules(spark, empty_shop)
    assert "no training baskets" in caplog.text
    validation.holdout_validated_rules(spark, corner_shop)
    assert "No rule passes" in caplog.text
