"""Publish the inventory policy, its history and the dated report from the stored tables."""

import logging
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparekeep.analysis.policy import (
    inventory_policy,
    compute_policy_snapshots,
    round_policy,
)
from sparekeep.analysis.report import (
    CLASS_A_LIMIT,
    CLASS_C_LIMIT,
    CURRENCY,
    build_report_lines,
)
from sparekeep.settings import PolicySettings
from sparekeep.sources.location import Location
from sparekeep.sources.scratch import materialize, scratch_scope
from sparekeep.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_REPORT_TEMPLATE = """\
# ABC report, {summary[0]}

Period analysed: the last {summary[1]} days.
Revenue: {summary[2]}

- **Class A** (earns most of the revenue; always restock): {summary[3]} parts
- **Class B**: {summary[4]} parts
- **Class C** (earns little; consider buying less): {summary[5]} parts

## Class A: top {a_listed} by value

| Code | Description | Value | Cumulative share | Reorder point |
|---|---|---|---|---|
{class_a}

## Class C: top {c_listed} by value

| Code | Description | Value |
|---|---|---|
{class_c}
"""


@scratch_scope()
def analyse(
    warehouse: Warehouse, settings: PolicySettings, currency: str = CURRENCY
) -> bool:
    """Publish the policy and write the report.

    Returns False and writes nothing if the analysis window has no sales.
    """
    if not _has_sales(warehouse, settings):
        return False
    policy = materialize(compute_current_policy(warehouse, settings))
    _overwrite_policy(warehouse, policy)
    lines = build_report_lines(policy, warehouse.parts.read(), settings, currency)
    write_report(lines, warehouse.reports, settings.as_of)
    return True


@scratch_scope()
def publish_policy(warehouse: Warehouse, settings: PolicySettings) -> bool:
    """Publish the policy like `analyse`, but without writing the report."""
    if not _has_sales(warehouse, settings):
        return False
    _overwrite_policy(warehouse, compute_current_policy(warehouse, settings))
    return True


def compute_current_policy(warehouse: Warehouse, settings: PolicySettings) -> DataFrame:
    """Compute the unrounded policy, reading only the monthly partitions in the analysis window."""
    sales = warehouse.sales_between(settings.window_start, settings.until)
    return inventory_policy(sales, warehouse.parts.read(), settings)


def write_report(lines: DataFrame, folder: Location, as_of: date) -> Location | None:
    """Write the output of `build_report_lines` to a dated Markdown file and return its location.

    The lines, a few dozen at most, are collected to the driver. Returns None if there are none.
    """
    sections = defaultdict(list)
    for section, _, line in sorted(
        lines.select("section", "position", "line").collect()
    ):
        sections[section].append(line)
    if not sections:
        return None
    report_path = folder / f"abc_report_{as_of.isoformat()}.md"
    report_path.write_text(
        _REPORT_TEMPLATE.format(
            summary=sections["summary"],
            a_listed=CLASS_A_LIMIT,
            class_a="\n".join(sections["class_a"]),
            c_listed=CLASS_C_LIMIT,
            class_c="\n".join(sections["class_c"]),
        )
    )
    log.info("Wrote %s", report_path)
    return report_path


@scratch_scope()
def backfill_history(
    warehouse: Warehouse, dates: Sequence[date], settings: PolicySettings | None = None
) -> None:
    """Write a policy snapshot as of each date, overwriting any existing snapshot for that date."""
    earliest_settings = replace(settings or PolicySettings(), as_of=min(dates))
    sales = warehouse.sales_between(earliest_settings.window_start, max(dates))
    snapshots = compute_policy_snapshots(
        sales, warehouse.parts.read(), dates, earliest_settings
    )
    warehouse.policy_history.replace_partitions(
        snapshots, {day.isoformat() for day in dates}
    )


def _has_sales(warehouse: Warehouse, settings: PolicySettings) -> bool:
    """Return whether the analysis window has any sales, logging a warning if not.

    An empty window most likely means that a load is missing, so it must not clear the policy.
    """
    if warehouse.sales_between(settings.window_start, settings.until).isEmpty():
        log.warning("No sales in the window; the published policy stays as it is")
        return False
    return True


def _overwrite_policy(warehouse: Warehouse, policy: DataFrame) -> None:
    """Atomically overwrite the policy table, setting `updated_at` to the time of the run."""
    warehouse.policy.replace(
        round_policy(policy).withColumn("updated_at", F.localtimestamp())
    )
    log.info("Published %s", warehouse.policy.location)
