"""Mine association rules per customer segment and analyze the resulting rule files."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import segment_rules
from tillroll.operators.rule_review import parse_sides
from tillroll.operators.rules import METRIC_COLUMNS, SIDE_COLUMNS
from tillroll.parallel import run_concurrently
from tillroll.plans.baskets import TOP_NAMES
from tillroll.plans.mining import (
    MIN_CONFIDENCE,
    MIN_LIFT,
    MIN_SUPPORT,
    rules_by_buyer_type,
    rules_by_cluster,
)
from tillroll.plans.rule_review import list_mined_labelings, load_segment_rules
from tillroll.sources.files import MissingInputError
from tillroll.sources.outputs import OutputWriter

SHORTLIST_LENGTH = 5


def review_mined_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules_dir: str | None = None,
    top_names: int | None = TOP_NAMES,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_lift: float = MIN_LIFT,
) -> DataFrame:
    """Rank the rules within each cluster and buyer type, and list the other segments that share each rule.

    Reads the per-segment rule files in ``rules_dir``. If it is omitted, the rules are first mined from ``data_dir``
    and written to ``output_dir``. Writes ``segment_comparison.csv``, ``segment_top_rules.csv`` and
    ``segment_overlap.csv``, each with a ``labeling`` column that distinguishes clusters from buyer types.
    """
    writer = OutputWriter(spark, output_dir)
    if rules_dir is None:
        rules_dir = writer.folder
        mining_params = dict(
            top_names=top_names,
            min_support=min_support,
            min_confidence=min_confidence,
            min_lift=min_lift,
        )
        miners = (rules_by_cluster, rules_by_buyer_type)
        run_concurrently(
            spark,
            (
                partial(miner, spark, data_dir, rules_dir, **mining_params)
                for miner in miners
            ),
        )
    labelings = list_mined_labelings(spark, rules_dir)
    if not labelings:
        raise MissingInputError(
            f"Missing input: {rules_dir} has no mined segment rules. Run rules_by_cluster first."
        )

    reviews = run_concurrently(
        spark,
        (
            partial(_review_labeling, spark, rules_dir, labeling)
            for labeling in labelings
        ),
    )
    ranked, comparison, overlap = (
        reduce(DataFrame.union, tables) for tables in zip(*reviews)
    )
    exports = [
        ("segment_comparison", comparison, ["labeling", "rank"]),
        (
            "segment_top_rules",
            ranked.filter("in_top_five").drop("in_top_five"),
            ["labeling", "segment", "rank"],
        ),
        ("segment_overlap", overlap, ["labeling", "segment_a", "segment_b"]),
    ]
    run_concurrently(spark, (partial(writer.csv, *export) for export in exports))
    return ranked


def _review_labeling(
    spark: SparkSession, folder: str, labeling: str
) -> list[DataFrame]:
    """Return the ranked rules, segment comparison and pairwise rule overlap for one labeling."""
    rules = parse_sides(load_segment_rules(spark, folder, labeling)).select(
        "segment", *SIDE_COLUMNS, *METRIC_COLUMNS
    )
    in_top_five = (F.col("rank") <= SHORTLIST_LENGTH).alias("in_top_five")
    tables = (
        segment_rules.rank_and_compare(rules).select(
            "segment", "rank", *SIDE_COLUMNS, *METRIC_COLUMNS, in_top_five, "also_in"
        ),
        segment_rules.compare_segments(rules),
        segment_rules.count_shared_rules(rules, rules),
    )
    return [table.select(F.lit(labeling).alias("labeling"), "*") for table in tables]
