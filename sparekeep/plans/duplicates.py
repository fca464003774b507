"""Deduplicate the catalog by merging entries that refer to the same part."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparekeep.operators.joins import lookup_join
from sparekeep.plans.publish import publish_policy
from sparekeep.quality.catalog import find_duplicate_parts
from sparekeep.schemas import FACT_SALES, PART_REDIRECTS
from sparekeep.settings import PolicySettings
from sparekeep.sources.scratch import materialize
from sparekeep.sources.table import Table
from sparekeep.sources.warehouse import Warehouse


def merge_duplicate_parts(warehouse: Warehouse, settings: PolicySettings) -> DataFrame:
    """Merge each duplicate group into its lowest part ID, reassign sales and republish the policy.

    Returns the parts that were in a group or changed class, with their published metrics before
    the merge and their survivor's after it. `part_redirects` records the ID and code of each
    removed part, so that later sales with that code also resolve to the survivor.

    Groups are derived from the parts dimension, which is updated last. Readers therefore never see
    a sale of a removed part, and an interrupted run can be restarted.
    """
    parts_df = warehouse.parts.read()
    old_policy_df = warehouse.policy.read()
    duplicates_df = materialize(
        find_duplicate_parts(parts_df).selectExpr("part_id", "group_id AS survivor_id")
    )
    removed_df = duplicates_df.filter(F.col("part_id") != F.col("survivor_id"))
    affected_sales_df = materialize(
        lookup_join(warehouse.sales.read(), removed_df, "part_id", "sale_id", "inner")
    )
    if not removed_df.isEmpty():
        _add_redirects(warehouse.part_redirects, removed_df.join(parts_df, "part_id"))
        reassigned_sales_df = affected_sales_df.withColumn(
            "part_id", F.col("survivor_id")
        ).select(FACT_SALES.names)
        warehouse.exchange_sales(affected_sales_df, reassigned_sales_df)
        warehouse.parts.replace(parts_df.join(removed_df, "part_id", "anti"))
    publish_policy(warehouse, settings)
    return _summarize_merge_impact(
        duplicates_df, affected_sales_df, old_policy_df, warehouse.policy.read()
    )


def _add_redirects(table: Table, removed_df: DataFrame) -> None:
    """Upsert redirects for removed parts, and repoint existing ones whose survivor is removed."""
    new_targets_df = removed_df.selectExpr(
        "part_id AS survivor_id", "survivor_id AS final_id"
    )
    existing_df = table.read().join(removed_df, "part_id", "anti")
    existing_df = lookup_join(
        existing_df, new_targets_df, "survivor_id", spread_by="part_id"
    )
    existing_df = existing_df.withColumn(
        "survivor_id", F.coalesce("final_id", "survivor_id")
    )
    table.replace(
        existing_df.select(PART_REDIRECTS.names).union(
            removed_df.select(PART_REDIRECTS.names)
        )
    )


def _summarize_merge_impact(
    duplicates_df: DataFrame,
    affected_sales_df: DataFrame,
    old_policy_df: DataFrame,
    new_policy_df: DataFrame,
) -> DataFrame:
    def select_metrics(policy_df: DataFrame, key: str, prefix: str) -> DataFrame:
        return policy_df.select(
            "part_id", "total_value", "abc_class", "reorder_point"
        ).toDF(key, f"{prefix}_value", f"{prefix}_class", f"{prefix}_reorder_point")

    original_parts_df = materialize(
        duplicates_df.withColumn("grouped", F.lit(True))
        .join(select_metrics(old_policy_df, "part_id", "old"), "part_id", "full")
        .join(affected_sales_df.groupBy("part_id").count(), "part_id", "left")
        .withColumn("survivor_id", F.coalesce("survivor_id", "part_id"))
    )
    class_changed = ~F.equal_null("old_class", "new_class")
    metrics = ("value", "class", "reorder_point")
    return (
        lookup_join(
            original_parts_df,
            select_metrics(new_policy_df, "survivor_id", "new"),
            "survivor_id",
            "part_id",
        )
        .filter(F.col("grouped") | class_changed)
        .select(
            "part_id",
            "survivor_id",
            F.zeroifnull("count").alias("moved_lines"),
            *[f"{prefix}_{metric}" for metric in metrics for prefix in ("old", "new")],
            class_changed.alias("class_changed"),
        )
    )
