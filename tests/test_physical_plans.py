"""Tests for physical plan properties that matter at scale."""

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from sparekeep import PolicySettings
from sparekeep.analysis.policy import inventory_policy
from sparekeep.operators.joins import lookup_join
from sparekeep.registry import named_queries
from sparekeep.sources.snapshot import Snapshot
from tests.support.sessions import configured

SLOW_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "EvalPython", "InPandas")


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plans of the intermediate results a query writes to Parquet."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **options):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def test_policy_scans_sales_once_with_column_pruning_and_filter_pushdown(
    spark, shop_folder, written_plans
):
    snapshot = Snapshot(spark, shop_folder)
    policy_df = inventory_policy(
        snapshot.sales(), snapshot.parts(), PolicySettings(date(2025, 12, 31))
    )
    plan_lines = "\n".join([*written_plans, get_physical_plan(policy_df)]).splitlines()
    (scan,) = [
        line for line in plan_lines if "FileScan" in line and "line_total" in line
    ]
    assert "GreaterThanOrEqual(sale_date,2024-12-31)" in scan
    assert not any(column in scan for column in ("sale_id", "unit_price", "order_ref"))


def test_policy_shuffles_ranked_parts_once(spark, shop_folder):
    snapshot = Snapshot(spark, shop_folder)
    plan = get_physical_plan(
        inventory_policy(
            snapshot.sales(), snapshot.parts(), PolicySettings(date(2025, 12, 31))
        )
    )
    assert plan.count("REPARTITION_BY_NUM") == 1 and "Subquery" not in plan


@pytest.mark.parametrize(
    ("keys", "join"), [(300, "ShuffledHashJoin"), (3000, "SortMergeJoin")]
)
def test_lookup_join_uses_sort_merge_only_when_table_is_too_large_to_hash(
    spark, keys, join
):
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "1000",
        "spark.sql.shuffle.partitions": "5",
    }
    with configured(spark, spark_conf):
        df = spark.range(6000).selectExpr("id AS row_id", "id % 3000 AS id")
        assert join in get_physical_plan(
            lookup_join(df, spark.range(keys), "id", "row_id")
        )


@pytest.mark.parametrize(
    "name",
    [
        "stock_budget",
        "fill_demand_gaps",
        "lift_wait_by_part",
        "match_returns",
        "repair_orphan_codes",
    ],
)
def test_query_avoids_cross_joins_python_udfs_and_global_windows(
    spark, cluster_like, awkward_folder, written_plans, name
):
    final_plan = get_physical_plan(named_queries()[name](spark, awkward_folder))
    plan_lines = "\n".join([*written_plans, final_plan]).splitlines()
    assert not [
        line
        for line in plan_lines
        if any(operator in line for operator in SLOW_OPERATORS)
    ]
    for line, child in zip(plan_lines, plan_lines[1:]):
        if "Exchange SinglePartition" in line:
            assert "keys=[]" in child, "only a one-row aggregate may gather in one task"
