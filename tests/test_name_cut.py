"""Every job that mines only the best sellers can be told to mine all names."""

import inspect

import pytest

from tests.support import collect_rows, write_source_tables
from tillroll import cli
from tillroll.plans import merchandising, mining, recommendations

LAST_NAME = "name 501"


@pytest.fixture(scope="module")
def flat_shop(tmp_path_factory):
    """501 names that sell equally well, each alone, but for the last two, which always sell together."""
    lines = [
        (5 * min(product_id, 500) + n, product_id)
        for product_id in range(1, 502)
        for n in range(5)
    ]
    return write_source_tables(
        tmp_path_factory.mktemp("flat"),
        order_products=lines,
        grocery_orders=sorted({(order_id, 1, order_id) for order_id, _ in lines}),
        products=[
            (product_id, f"name {product_id:03d}") for product_id in range(1, 502)
        ],
        carts=[(1, None, ["name 500"])],
        typed_carts=[(1, None, "NAME 500"), (2, None, "NAME 501")],
        promo_scenarios=[(1,)],
    )


@pytest.mark.parametrize(
    "job",
    [
        merchandising.business_rules,
        merchandising.revenue_projection,
        mining.rule_interest_metrics,
        mining.rules_by_buyer_type,
        recommendations.recommend_cascade,
        recommendations.recommend_fuzzy,
    ],
)
def test_a_rule_on_the_501st_name_is_found_without_the_cut(spark, flat_shop, job):
    assert LAST_NAME not in str(collect_rows(job(spark, flat_shop)))
    assert LAST_NAME in str(collect_rows(job(spark, flat_shop, top_names=None)))


def test_every_job_passes_its_cut_on(spark, flat_shop, tmp_path, monkeypatch):
    def report_cut(history, top_names=None, priced=False):
        raise LookupError(top_names)

    monkeypatch.setattr(mining, "build_vocabulary", report_cut)
    monkeypatch.setattr(mining, "cluster_customers", lambda *arguments: None)
    monkeypatch.setattr("tillroll.operators.baskets.build_vocabulary", report_cut)
    cutting = [
        job
        for job in cli.find_jobs().values()
        if "top_names" in inspect.signature(job).parameters
    ]
    assert len(cutting) == 29
    for job in cutting:
        folders = [str(tmp_path)] * 2 if job.__name__.startswith("stream_") else []
        with pytest.raises(LookupError, match="^77$"):
            job(spark, flat_shop, *folders, top_names=77)


def test_the_command_line_can_ask_for_all_names(spark, flat_shop, capsys):
    assert cli.main(["top_bundles", flat_shop, "--top-names", "all"]) == 0
    assert LAST_NAME in capsys.readouterr().out
    assert (
        cli.build_parser()
        .parse_args(["top_bundles", flat_shop, "--top-names", "30"])
        .top_names
        == 30
    )
