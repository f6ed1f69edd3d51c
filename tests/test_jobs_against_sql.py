"""Every job with a fixed result returns what its DuckDB statement says, column for column."""

import re
from collections import defaultdict
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, get_physical_plan
from tillroll.plans import (
    baskets,
    baskets_sql,
    customers,
    customers_sql,
    ingestion,
    ingestion_sql,
    merchandising,
    merchandising_sql,
    mining,
    mining_sql,
    recommendations,
    recommendations_sql,
    refresh,
    refresh_sql,
    rule_review,
    rule_review_sql,
    shopping,
    shopping_sql,
    validation,
    validation_sql,
)

UNSCALABLE_OPERATORS_PATTERN = (
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)

STATEMENTS = [
    (ingestion.product_catalog, ingestion_sql.PRODUCT_CATALOG),
    (ingestion.enrich_order_lines, ingestion_sql.ENRICHED_ORDER_LINES),
    (ingestion.ingest_order_files, ingestion_sql.DELIVERED_ORDERS),
    (ingestion.merge_order_files, ingestion_sql.MERGED_ORDERS),
    (ingestion.input_quality_report, ingestion_sql.INPUT_QUALITY),
    (ingestion.profile_source_tables, ingestion_sql.SOURCE_TABLES_PROFILE),
    (ingestion.profile_enriched_lines, ingestion_sql.ENRICHED_LINES_PROFILE),
    (ingestion.describe_numeric_columns, ingestion_sql.NUMERIC_COLUMN_STATISTICS),
    (refresh.full_refresh, refresh_sql.ARTIFACT_ROW_COUNTS),
    (shopping.shopping_report, shopping_sql.SHOPPING_STATISTICS),
    (shopping.shopping_histograms, shopping_sql.SHOPPING_HISTOGRAMS),
    (shopping.top_products, shopping_sql.TOP_PRODUCTS),
    (shopping.top_departments_and_aisles, shopping_sql.TOP_DEPARTMENTS_AND_AISLES),
    (shopping.orders_by_weekday_and_hour, shopping_sql.ORDERS_BY_WEEKDAY_AND_HOUR),
    (shopping.product_reorder_stats, shopping_sql.PRODUCT_REORDER_STATS),
    (shopping.order_departments, shopping_sql.ORDER_DEPARTMENTS),
    (shopping.repeat_orders, shopping_sql.REPEAT_ORDERS),
    (shopping.search_products, shopping_sql.PRODUCT_SEARCH),
    (shopping.product_meta, shopping_sql.PRODUCT_META),
    (customers.customer_features, customers_sql.CUSTOMER_FEATURES),
    (customers.standardized_features, customers_sql.STANDARDIZED_FEATURES),
    (customers.order_grain_features, customers_sql.ORDER_GRAIN_FEATURES),
    (customers.customer_value, customers_sql.CUSTOMER_VALUE),
    (customers.customer_order_cadence, customers_sql.CUSTOMER_ORDER_CADENCE),
    (customers.customer_promo_scores, customers_sql.CUSTOMER_PROMO_SCORES),
    (customers.buyer_types, customers_sql.BUYER_TYPES),
    (baskets.build_baskets, baskets_sql.BASKETS),
    (baskets.encode_baskets, baskets_sql.ENCODED_BASKETS),
    (baskets.holdout_baskets, baskets_sql.HOLDOUT_BASKETS),
    (baskets.item_support_and_price, baskets_sql.ITEM_SUPPORT_AND_PRICE),
    (mining.mine_priced_rules, mining_sql.PRICED_RULES),
    (mining.rule_interest_metrics, mining_sql.RULE_INTEREST_METRICS),
    (mining.frequent_itemsets, mining_sql.FREQUENT_ITEMSETS),
    (mining.min_count_itemsets, mining_sql.MIN_COUNT_ITEMSETS),
    (mining.support_by_itemset_size, mining_sql.SUPPORT_BY_ITEMSET_SIZE),
    (mining.support_sweep, mining_sql.SUPPORT_SWEEP),
    (mining.rules_by_buyer_type, mining_sql.RULES_BY_BUYER_TYPE),
    (validation.holdout_validated_rules, validation_sql.VALIDATED_RULES),
    (validation.holdout_leaderboards, validation_sql.HOLDOUT_LEADERBOARDS),
    (validation.lift_ranked_pairs, validation_sql.LIFT_RANKED_PAIRS),
    (validation.explain_rules, validation_sql.RULE_SENTENCES),
    (validation.rule_coverage, validation_sql.RULE_COVERAGE),
    (validation.next_item_hit_rate, validation_sql.NEXT_ITEM_HIT_RATE),
    (merchandising.business_rules, merchandising_sql.BUSINESS_RULES),
    (merchandising.top_rules_per_item, merchandising_sql.TOP_RULES_PER_ITEM),
    (merchandising.top_bundles, merchandising_sql.TOP_BUNDLES),
    (merchandising.rule_lookup, merchandising_sql.RULE_LOOKUP),
    (merchandising.revenue_projection, merchandising_sql.REVENUE_PROJECTION),
    (merchandising.promotion_impact, merchandising_sql.PROMOTION_IMPACT),
    (merchandising.dashboard_kpis, merchandising_sql.DASHBOARD_KPIS),
    (recommendations.recommend_cascade, recommendations_sql.CASCADE_RECOMMENDATIONS),
    (
        recommendations.recommend_by_confidence,
        recommendations_sql.CONFIDENT_PAIR_RECOMMENDATIONS,
    ),
    (recommendations.cart_matching_rules, recommendations_sql.CART_MATCHING_RULES),
    (rule_review.import_saved_rules, rule_review_sql.IMPORTED_RULES),
    (rule_review.rule_leaderboards, rule_review_sql.RULE_LEADERBOARDS),
    (rule_review.top_scored_rules, rule_review_sql.TOP_SCORED_RULES),
    (rule_review.actionable_rules, rule_review_sql.ACTIONABLE_RULES),
    (rule_review.sweet_spot_rules, rule_review_sql.SWEET_SPOT_RULES),
    (rule_review.consensus_rules, rule_review_sql.CONSENSUS_RULES),
    (rule_review.pareto_rules, rule_review_sql.PARETO_RULES),
    (rule_review.redundant_rules, rule_review_sql.REDUNDANT_RULES),
    (rule_review.redundancy_counts, rule_review_sql.REDUNDANCY_COUNTS),
    (rule_review.pruned_rules, rule_review_sql.PRUNED_RULES),
    (rule_review.high_impact_rules, rule_review_sql.HIGH_IMPACT_RULES),
    (rule_review.rule_summary, rule_review_sql.RULE_SUMMARY),
    (rule_review.rule_statistics, rule_review_sql.RULE_STATISTICS),
    (rule_review.top_rule_sides, rule_review_sql.TOP_RULE_SIDES),
    (rule_review.item_participation, rule_review_sql.ITEM_PARTICIPATION),
    (rule_review.rule_strength_classes, rule_review_sql.RULE_STRENGTH_CLASSES),
    (rule_review.rule_metric_histograms, rule_review_sql.RULE_METRIC_HISTOGRAMS),
    (rule_review.rule_density, rule_review_sql.RULE_DENSITY),
    (rule_review.rule_metric_correlation, rule_review_sql.RULE_METRIC_CORRELATION),
    (rule_review.confidence_sweep, rule_review_sql.CONFIDENCE_SWEEP),
    (rule_review.quality_by_rule_length, rule_review_sql.QUALITY_BY_RULE_LENGTH),
    (rule_review.quality_by_support_bin, rule_review_sql.QUALITY_BY_SUPPORT_BIN),
    (rule_review.segment_rule_report, rule_review_sql.SEGMENT_RULE_REPORT),
    (rule_review.top_rules_per_segment, rule_review_sql.TOP_RULES_PER_SEGMENT),
    (rule_review.segment_rule_overlap, rule_review_sql.SEGMENT_RULE_OVERLAP),
]
parametrize_jobs = pytest.mark.parametrize("job", [job for job, _ in STATEMENTS])
comparisons: dict[tuple, Future] = {}


@pytest.fixture
def compare(spark, request, job, monkeypatch):
    """Compare the job with its statement on a shop. Returns the rows, and the plans of all that the job computed.

    Small jobs mostly wait, so the first case of a test starts all its selected cases side by side.
    """
    frame_class = type(spark.range(0))
    plans = defaultdict(list)
    writer_of = frame_class.write.fget

    def recording_writer(frame):
        plans[spark.sparkContext.getLocalProperty("job")].append(
            get_physical_plan(frame)
        )
        return writer_of(frame)

    def run(each, shop: str) -> tuple[list[tuple], str]:
        spark.sparkContext.setLocalProperty("job", each.__name__)
        result = each(spark, shop)
        rows = assert_matches_sql(result, dict(STATEMENTS)[each], shop)
        return rows, "".join([*plans[each.__name__], get_physical_plan(result)])

    def on_shop(shop: str) -> tuple[list[tuple], str]:
        if (job, shop) not in comparisons:
            monkeypatch.setattr(frame_class, "write", property(recording_writer))
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            with ThreadPoolExecutor(4) as pool:
                for each in (case.callspec.params["job"] for case in cases):
                    comparisons[each, shop] = pool.submit(run, each, shop)
        return comparisons[job, shop].result()

    return on_shop


@parametrize_jobs
def test_on_a_generated_shop(compare, medium_shop):
    rows, plans = compare(medium_shop)
    assert rows
    assert not re.search(UNSCALABLE_OPERATORS_PATTERN, plans)


@parametrize_jobs
def test_on_awkward_rows_without_broadcasts(compare, awkward_shop, spread_out):
    compare(awkward_shop)


@parametrize_jobs
def test_on_a_handful_of_rows_in_a_lenient_session(compare, tiny_shop, configure):
    configure({"spark.sql.ansi.enabled": False, "spark.sql.adaptive.enabled": False})
    compare(tiny_shop)


@parametrize_jobs
def test_on_empty_tables(compare, empty_shop):
    compare(empty_shop)
