"""Mine association rules on training baskets and validate them on a holdout set."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import rules, validation
from tillroll.operators.baskets import Vocabulary, basket_lines, build_vocabulary
from tillroll.operators.itemsets import MinSupport, frequent_itemsets, frequent_pairs
from tillroll.operators.ranking import top_n
from tillroll.operators.rules import METRIC_COLUMNS, PAIR_COLUMNS, SIDE_COLUMNS
from tillroll.parallel import run_concurrently
from tillroll.sources.history import load_history
from tillroll.sources.outputs import OutputWriter
from tillroll.sources.scratch import cached, stage

MIN_SUPPORT = 0.003
MIN_CONFIDENCE = 0.2
MIN_LIFT = 1.2
POPULARITY_CAP = 0.1

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class HoldoutExperiment:
    """An 80/20 train/holdout split of baskets over the full catalog. Baskets and rules use encoded item IDs."""

    vocabulary: Vocabulary
    baskets: DataFrame

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> HoldoutExperiment:
        """Load the order history from ``data_dir`` and split it into training and holdout baskets."""
        history = load_history(spark, data_dir)
        vocabulary = build_vocabulary(history)
        return cls(
            vocabulary, validation.split_item_baskets(basket_lines(history, vocabulary))
        )

    @property
    def train(self) -> DataFrame:
        """The baskets used to mine rules."""
        return self.baskets.filter(F.col("split") == validation.TRAIN)

    @property
    def holdout(self) -> DataFrame:
        """The baskets used to evaluate rules."""
        return self.baskets.filter(F.col("split") == validation.HOLDOUT)

    def mine_rules(
        self,
        min_support: float = MIN_SUPPORT,
        min_confidence: float = MIN_CONFIDENCE,
        min_lift: float = MIN_LIFT,
        popularity_cap: float = POPULARITY_CAP,
    ) -> DataFrame:
        """Mine rules of any size from the training set, excluding those with overly popular consequents."""
        itemsets = frequent_itemsets(self.train, MinSupport(min_support))
        strong_rules = rules.derive_rules(itemsets, min_confidence, min_lift)
        return validation.drop_popular_consequents(
            strong_rules, itemsets, popularity_cap
        )

    def mine_pairs(self) -> DataFrame:
        """Return the one-to-one subset of :meth:`mine_rules` at the default thresholds, counting only pairs."""
        strong_pairs = rules.derive_pairs(
            frequent_pairs(self.train, MinSupport(MIN_SUPPORT)),
            MIN_CONFIDENCE,
            MIN_LIFT,
        )
        return validation.drop_popular_pairs(strong_pairs, POPULARITY_CAP)

    def mine_named_pairs(self) -> DataFrame:
        """Return the result of :meth:`mine_pairs` with item IDs decoded to product names."""
        return self.vocabulary.decode_items(self.mine_pairs(), *PAIR_COLUMNS)


def holdout_validated_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_lift: float = MIN_LIFT,
    popularity_cap: float = POPULARITY_CAP,
) -> DataFrame:
    """Mine rules on 80% of the baskets and validate them on the remaining 20%.

    Rules whose consequents appear in at least ``popularity_cap`` of the baskets are dropped, as those products sell
    anyway. The rest are annotated with their holdout support and its difference from the training support. Writes
    ``validated_rules.csv`` and logs a warning if it is empty.
    """
    experiment = HoldoutExperiment.of(spark, data_dir)
    with cached(experiment.baskets):
        train_rules = stage(
            experiment.mine_rules(min_support, min_confidence, min_lift, popularity_cap)
        )
        scored_rules = experiment.vocabulary.decode_sets(
            validation.with_holdout_support(train_rules, experiment.holdout),
            *SIDE_COLUMNS,
        )
        validated_rules = stage(
            scored_rules.select(
                *SIDE_COLUMNS,
                *METRIC_COLUMNS,
                "consequent_popularity",
                "val_support",
                "support_gap",
            )
        )
        if validated_rules.isEmpty():
            log.warning(
                "There are no training baskets."
                if experiment.train.isEmpty()
                else "No rule passes the thresholds."
            )
    OutputWriter(spark, output_dir).csv("validated_rules", validated_rules)
    return validated_rules


def holdout_leaderboards(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return leaderboards of the validated rules that perform best on the holdout set.

    The 'most_confirmed' board ranks rules by highest holdout support, and 'most_stable' by the smallest gap between
    training and holdout support.
    """
    validated_rules = holdout_validated_rules(spark, data_dir)
    most_confirmed = top_n(
        validated_rules, [F.desc("val_support"), *SIDE_COLUMNS], limit
    ).withColumn("board", F.lit("most_confirmed"))
    most_stable = top_n(
        validated_rules, ["support_gap", *SIDE_COLUMNS], limit
    ).withColumn("board", F.lit("most_stable"))
    return most_confirmed.union(most_stable).select(
        "board", "rank", *SIDE_COLUMNS, "support", "val_support", "support_gap"
    )


def lift_ranked_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the validated one-to-one rules by lift, for price-independent cross-selling.

    Writes all pairs to ``lift_ranked_pairs.csv`` and the top three per antecedent to ``top_pairs_per_item.csv``.
    Both exports are read back, and the job fails on a row count mismatch.
    """
    ranked_pairs = rules.rank_by_lift(
        HoldoutExperiment.of(spark, data_dir).mine_named_pairs()
    )
    top_three_expr = "row_number() OVER (PARTITION BY antecedent ORDER BY rule_rank) <= 3 AS in_top_three"
    pairs = stage(
        ranked_pairs.selectExpr(
            *PAIR_COLUMNS, "rule_rank", top_three_expr, *METRIC_COLUMNS
        )
    )
    export = OutputWriter(spark, output_dir).confirmed_csv
    export_tasks = [
        partial(export, "lift_ranked_pairs", pairs, order=["rule_rank"]),
        partial(
            export,
            "top_pairs_per_item",
            pairs.filter("in_top_three"),
            order=["antecedent", "rule_rank"],
        ),
    ]
    run_concurrently(spark, export_tasks)
    return pairs


def explain_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate two plain-language descriptions of each validated rule for non-technical readers.

    Metrics are rounded half up to two decimal places from the exact fraction.
    """
    experiment = HoldoutExperiment.of(spark, data_dir)
    decoded_rules = experiment.vocabulary.decode_sets(
        experiment.mine_rules(), *SIDE_COLUMNS
    )
    return rules.with_sentences(decoded_rules).select(
        *SIDE_COLUMNS, "sentence", "lift_sentence"
    )


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of products that have a cross-sell rule.

    Returns one row comparing the number of distinct antecedents in the validated one-to-one rules with the number
    of distinct product names in the training baskets.
    """
    experiment = HoldoutExperiment.of(spark, data_dir)
    with cached(experiment.baskets):
        return stage(
            validation.compute_coverage(experiment.mine_pairs(), experiment.train)
        )


def next_item_hit_rate(spark: SparkSession, data_dir: str, max_k: int = 5) -> DataFrame:
    """Estimate recommendation quality with leave-one-out evaluation on the holdout baskets.

    Returns one row per cutoff ``k``, with the fraction of trials in which the left-out item is among the top ``k``
    recommendations for the rest of the basket.
    """
    experiment = HoldoutExperiment.of(spark, data_dir)
    with cached(experiment.baskets):
        pairs = experiment.vocabulary.decode_items(
            experiment.mine_pairs().selectExpr("*", "consequent AS name"), "name"
        )
        ranked_pairs = rules.rank_by_confidence(
            pairs, ties=["name", "antecedent"]
        ).select(*PAIR_COLUMNS, "rule_rank")
        train_items = validation.distinct_items(experiment.train)
        return stage(
            validation.leave_one_out_hits(
                ranked_pairs, experiment.holdout, train_items, max_k
            )
        )
