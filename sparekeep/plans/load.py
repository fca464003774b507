"""Append CSV extracts to the star schema.

Each table is committed atomically, together with the load id, the outcome counts and a fingerprint
of the extract. To resume an interrupted load, rerun it with the same `load_id`; tables that were
already committed are skipped. Reusing that id for a different extract raises an error. Each
function returns the number of extract lines per outcome.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparekeep.errors import LoadValidationError
from sparekeep.operators.ordering import with_row_numbers_by_block
from sparekeep.operators.tasks import alongside
from sparekeep.plans.steps import (
    CheckedExtract,
    OutcomeCounts,
    fingerprint,
    new_load_id,
    write_quarantine,
    raise_on_violations,
    materialize_checked_lines,
)
from sparekeep.quality.lines import (
    PART_OUTCOMES,
    REJECTED,
    SALE_OUTCOMES,
    check_parts,
    check_sales,
    is_loaded,
)
from sparekeep.sources.extract import Extract
from sparekeep.sources.scratch import scratch_scope
from sparekeep.sources.table import Table
from sparekeep.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@scratch_scope()
def load_warehouse(
    warehouse: Warehouse,
    extract: Extract,
    load_id: str | None = None,
    strict: bool = False,
) -> dict[str, OutcomeCounts]:
    """Create missing tables, commit the parts, and then load the sales against the stored keys.

    The catalog is too small to saturate a cluster, so the sales files are read concurrently. The
    read is deferred only when a new catalog is loaded into a non-empty dimension, because that load
    is likely to fail validation.
    """
    load_id = load_id or new_load_id()
    log.info("Starting load %s", load_id)
    warehouse.create()
    is_restart = f"load {load_id}" in warehouse.parts.properties()
    if is_restart or not warehouse.part_codes().inputFiles():
        with alongside(warehouse.spark, extract.sale_lines) as sale_lines_future:
            part_counts = load_parts(warehouse, extract, load_id, strict)
            lines = sale_lines_future.result()
    else:
        part_counts = load_parts(warehouse, extract, load_id, strict)
        lines = extract.sale_lines()
    sale_counts = _load_sale_lines(
        warehouse, lines, extract.layout.date_formats, load_id, strict
    )
    return {"dim_part": part_counts, "fact_sales": sale_counts}


@scratch_scope()
def load_parts(
    warehouse: Warehouse,
    extract: Extract,
    load_id: str | None = None,
    strict: bool = False,
) -> OutcomeCounts:
    """Append the first catalog line per code to the dimension, with surrogate keys in file order.

    The whole load fails if a code already exists; use `merge.merge_parts` for updates. With
    `strict`, it also fails on any rejected line.
    """
    lines = extract.part_lines()
    load_id = load_id or new_load_id()
    if committed_counts := _get_committed_outcomes(warehouse.parts, lines, load_id):
        return committed_counts
    checked = materialize_checked_lines(check_parts(lines), PART_OUTCOMES)
    if strict:
        _raise_if_rejected(checked)
    valid_lines = checked.lines.filter(is_loaded())
    conflicts = valid_lines.join(warehouse.part_codes(), "part_code", "semi")
    raise_on_violations(
        conflicts.select("line_no", "part_code"), "Some codes are stored already"
    )
    write_quarantine(
        warehouse.quarantined_parts, checked.lines.filter(~is_loaded()), load_id
    )
    return _commit_valid_lines(
        warehouse.parts, checked, warehouse.parts.highest_key(), load_id
    )


@scratch_scope()
def load_sales(
    warehouse: Warehouse,
    extract: Extract,
    load_id: str | None = None,
    strict: bool = False,
) -> OutcomeCounts:
    """Append valid sale lines of known parts to the fact table, with surrogate keys in file order.

    Lines are not deduplicated against stored rows; use `merge.merge_sales` for overlapping
    extracts. With `strict`, an invalid line of a known part fails the whole load.
    """
    lines = extract.sale_lines()
    date_formats = extract.layout.date_formats
    return _load_sale_lines(
        warehouse, lines, date_formats, load_id or new_load_id(), strict
    )


def _load_sale_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    date_formats: Sequence[str],
    load_id: str,
    strict: bool,
) -> OutcomeCounts:
    if committed_counts := _get_committed_outcomes(warehouse.sales, lines, load_id):
        return committed_counts
    checked = materialize_checked_lines(
        check_sales(lines, warehouse.part_codes(), date_formats), SALE_OUTCOMES
    )
    if strict:
        _raise_if_rejected(checked)
    write_quarantine(
        warehouse.quarantined_sales, checked.lines.filter(~is_loaded()), load_id
    )
    return _commit_valid_lines(
        warehouse.sales, checked, warehouse.sales.highest_key(), load_id
    )


def _raise_if_rejected(checked: CheckedExtract) -> None:
    if checked.outcomes[REJECTED]:
        rejected = checked.lines.filter(F.col("outcome") == REJECTED)
        raise_on_violations(
            rejected.select("line_no", "reason"), "A strict load takes no invalid lines"
        )


def _get_committed_outcomes(
    table: Table, lines: DataFrame, load_id: str
) -> OutcomeCounts | None:
    """Return the outcome counts already committed under `load_id`, if any.

    For a committed load, `lines` are compared with the stored fingerprint but not revalidated.
    """
    properties = table.properties()
    stored_fingerprint = properties.get(f"extract {load_id}")
    if (
        stored_fingerprint
        and stored_fingerprint != lines.agg(fingerprint(lines)).first()[0]
    ):
        raise LoadValidationError(
            f"The load id {load_id} was used for another extract."
        )
    return properties.get(f"load {load_id}")


def _commit_valid_lines(
    table: Table, checked: CheckedExtract, after: int, load_id: str
) -> OutcomeCounts:
    """Assign surrogate keys to the valid lines and commit them.

    The commit marks the load as complete, so this must be the last step.
    """
    keyed_lines = with_row_numbers_by_block(
        checked.lines.filter(is_loaded()), table.key, "block", "line_no", after
    )
    load_metadata = {
        f"load {load_id}": checked.outcomes,
        f"extract {load_id}": checked.fingerprint,
    }
    table.append(keyed_lines, load_metadata)
    log.info("Loaded %s: %s", table.location, checked.outcomes)
    return checked.outcomes
