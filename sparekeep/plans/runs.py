"""End-to-end pipelines, from CSV extracts to the published policy and report."""

from pyspark.sql import DataFrame

from sparekeep.analysis.policy import compare_policies
from sparekeep.operators.tasks import alongside
from sparekeep.plans.load import load_warehouse
from sparekeep.plans.merge import merge_parts, merge_sales
from sparekeep.plans.publish import analyse
from sparekeep.plans.steps import OutcomeCounts
from sparekeep.settings import PolicySettings
from sparekeep.sources.extract import Extract
from sparekeep.sources.scratch import scratch_scope
from sparekeep.sources.warehouse import Warehouse


def load_and_analyse(
    warehouse: Warehouse,
    extract: Extract,
    settings: PolicySettings,
    load_id: str | None = None,
    strict: bool = False,
) -> dict[str, OutcomeCounts]:
    """Run the initial load of both extracts, publish the policy, and return the outcome counts."""
    outcomes = load_warehouse(warehouse, extract, load_id, strict)
    analyse(warehouse, settings)
    return outcomes


def nightly_refresh(
    warehouse: Warehouse, extract: Extract, settings: PolicySettings
) -> DataFrame:
    """Incrementally merge both extracts, republish the policy, and return the changes per part.

    Each stage is atomic and idempotent, so an interrupted run can simply be restarted.
    The catalog is too small to saturate a cluster, so the sales files are read concurrently.
    """
    old_policy = warehouse.policy.read()
    warehouse.create()
    with scratch_scope(), alongside(
        warehouse.spark, extract.sale_lines
    ) as sale_lines_future:
        merge_parts(warehouse, extract.part_lines())
        merge_sales(warehouse, sale_lines_future.result(), extract.layout.date_formats)
    analyse(warehouse, settings)
    return compare_policies(old_policy, warehouse.policy.read(), warehouse.parts.read())
