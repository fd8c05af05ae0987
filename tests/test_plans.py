"""Plan properties that keep the jobs scalable."""

import pytest

from blotter.operators import aggregates as agg
from blotter.operators.prepare import prepare_incidents
from blotter.plans.report import REPORT_GROUPS_SQL
from blotter.tables import read_incidents, read_table


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_per_district_top_k_limits_before_the_shuffle(spark, sf01):
    plan = plan_text(agg.top_locations_per_district(read_incidents(spark, sf01)))
    assert "WindowGroupLimit" in plan


def test_preparation_pushes_null_filters_and_prunes_columns(spark, sf01):
    plan = plan_text(prepare_incidents(read_incidents(spark, sf01)))
    assert "IsNotNull(district)" in plan and "IsNotNull(primary_type)" in plan
    assert "block" not in plan and "latitude" not in plan


def test_report_groups_in_one_pass(spark, sf01):
    df = agg.sql_query(spark, read_incidents(spark, sf01), REPORT_GROUPS_SQL.format(view="crimes"))
    plan = plan_text(df)
    assert "Expand" in plan and plan.count("FileScan") == 1


def test_global_top_k_is_take_ordered(spark, sf01):
    plan = plan_text(agg.rate_by_volume(read_incidents(spark, sf01)))
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("name", ["incident_validation", "offense_code_check", "revision_feed_quality"])
def test_no_pairwise_joins(spark, sf01, name):
    from blotter.plans import records

    plan = plan_text(getattr(records, name)(spark, sf01))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_no_pairwise_joins_in_roc(spark, sf01):
    from blotter.operators.auc import binned_auc, exact_auc

    scores = read_table(spark, sf01, "scored_incidents")
    for df in (exact_auc(scores, ["model_name"]), binned_auc(scores, ["model_name"])):
        plan = plan_text(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_repeated_rows_are_counted_without_moving_rows(spark, sf01):
    from blotter.plans.records import incident_validation

    exchanges = [line for line in plan_text(incident_validation(spark, sf01)).split("\n") if "Exchange hashpartitioning" in line]
    assert exchanges and not any("case_number" in line or "latitude" in line for line in exchanges)
