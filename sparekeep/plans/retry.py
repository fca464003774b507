"""Reprocess quarantined sale lines after the catalog has been updated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparekeep.operators.frames import union_with_label
from sparekeep.operators.ordering import with_row_numbers
from sparekeep.plans.merge import (
    read_matching_months,
    make_merge_id,
    prefilter_by_bitmap,
    subtract_sales,
    select_valid_sales,
)
from sparekeep.plans.steps import fingerprint, write_quarantine
from sparekeep.quality.extracts import DATE_FORMATS
from sparekeep.quality.lines import REJECTED, check_sales, is_loaded, with_sale_values
from sparekeep.schemas import SALE_FIELDS
from sparekeep.sources.scratch import materialize
from sparekeep.sources.warehouse import Warehouse


def retry_quarantine(
    warehouse: Warehouse,
    lines: DataFrame,
    suggestions: DataFrame,
    date_formats: Sequence[str] = tuple(DATE_FORMATS.values()),
) -> DataFrame:
    """Retry the extract `lines` that `merge_sales` quarantined, and return each one's outcome.

    A code resolves if it has since been added, or if `suggest_parts` found exactly one match
    ignoring case, punctuation and leading zeros. Dates may be in any of the `date_formats`. The
    outcome is `loaded`, `already_stored`, `unknown_code` or `invalid`; the last two stay in
    quarantine.

    Stored rows are matched against the extract's non-quarantined lines first. A retried line counts
    as already stored if an identical row remains unmatched, so the retry is idempotent, even after
    an interrupted run.
    """
    load_id = make_merge_id(lines.agg(fingerprint(lines)).first()[0])
    quarantined = warehouse.quarantined_sales.read(
        lambda partition: partition == load_id
    )
    defect = F.when(F.isnotnull("record_text"), F.col("reason")).alias("defect")
    quarantined = quarantined.select("line_no", *SALE_FIELDS, "record_text", defect)
    part_codes = _with_corrected_codes(warehouse.part_codes(), suggestions)
    retried = materialize(check_sales(quarantined, part_codes, date_formats))
    recovered = select_valid_sales(retried)

    # Only potential duplicates of a recovered line can match the same stored row.
    candidates = prefilter_by_bitmap(with_sale_values(lines, date_formats), recovered)
    non_quarantined = materialize(candidates.select("line_no", *SALE_FIELDS)).join(
        quarantined, "line_no", "anti"
    )
    previously_loaded = select_valid_sales(
        check_sales(non_quarantined, part_codes, date_formats)
    )
    valid_sales = materialize(
        union_with_label("retried", {False: previously_loaded, True: recovered})
    )
    new_sales = subtract_sales(
        valid_sales,
        read_matching_months(warehouse.sales, valid_sales),
        "retried",
        "line_no",
    )
    max_sale_id = warehouse.sales.highest_key()
    appended = with_row_numbers(
        new_sales.filter("retried"), "sale_id", ["line_no"], max_sale_id
    )
    warehouse.sales.append(appended)
    write_quarantine(warehouse.quarantined_sales, retried.filter(~is_loaded()), load_id)

    outcome = (
        F.when(F.col("outcome") == REJECTED, "invalid")
        .when(is_loaded() & F.isnull("sale_id"), "already_stored")
        .otherwise(F.col("outcome"))
    )
    loaded = appended.select(
        "line_no", "sale_id", "sale_date", "quantity", "line_total"
    )
    results = retried.select("line_no", "outcome", "part_id").join(
        loaded, "line_no", "left"
    )
    return results.withColumn("outcome", outcome)


def _with_corrected_codes(part_codes: DataFrame, suggestions: DataFrame) -> DataFrame:
    """Extend `part_codes` with mistyped codes that match exactly one part after normalization."""
    unambiguous = suggestions.filter(
        (F.col("distance") == 0) & (F.col("candidate_count") == 1)
    )
    corrections = unambiguous.selectExpr(
        "orphan_code AS part_code", "suggested_part_id AS part_id"
    )
    return materialize(
        part_codes.unionByName(corrections.join(part_codes, "part_code", "anti"))
    )
