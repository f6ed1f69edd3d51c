"""Check that jobs do not depend on executor-local state."""

import pytest

from tests.support import assert_same_rows, collect_rows
from tillroll.plans import recommendations, rule_review, segmentation, validation


def simulate_executor_loss(spark) -> None:
    """Drop every cached block and every shuffle output."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "job",
    [
        validation.holdout_validated_rules,
        segmentation.segment_customers,
        recommendations.recommend_by_confidence,
        rule_review.actionable_rules,
    ],
)
def test_executor_loss_between_steps_does_not_change_results(
    spark, awkward_shop, spread_out, monkeypatch, job
):
    expected = collect_rows(job(spark, awkward_shop))
    dataframe_class = type(spark.range(0))
    original_write = dataframe_class.write.fget

    def write_after_executor_loss(df):
        simulate_executor_loss(spark)
        return original_write(df)

    monkeypatch.setattr(dataframe_class, "write", property(write_after_executor_loss))
    result_df = job(spark, awkward_shop)
    simulate_executor_loss(spark)
    assert_same_rows(result_df, expected)
