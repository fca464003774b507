"""Reconcile stored sales with a later extract that corrects or voids some of them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparekeep.functions.dates import Period
from sparekeep.operators.frames import union_by_name
from sparekeep.operators.joins import lookup_join
from sparekeep.operators.ordering import with_row_numbers, with_running_totals
from sparekeep.plans.merge import (
    make_merge_id,
    subtract_sales,
    find_new_sales,
    select_valid_sales,
)
from sparekeep.plans.steps import write_quarantine, materialize_checked_lines
from sparekeep.quality.lines import SALE_OUTCOMES, check_sales, is_loaded
from sparekeep.schemas import AMOUNT_COLUMNS, FACT_SALES, SALE_CHANGES
from sparekeep.settings import ISO_DATE
from sparekeep.sources.scratch import materialize
from sparekeep.sources.warehouse import Warehouse

_APPLIED_RUN_PROPERTY = "corrections applied"

# Columns that a correction never changes, used to match extract lines to stored rows.
_SALE_MATCH_KEY = ("part_id", "sale_date", "order_ref")


def apply_corrections(
    warehouse: Warehouse,
    lines_df: DataFrame,
    complete_period: Period,
    date_formats: Sequence[str] = (ISO_DATE,),
) -> DataFrame:
    """Reconcile the fact table with an extract that contains every sale in `complete_period`.

    Exact matches are left unchanged. Any other stored row is `corrected` by a line with the same
    part, date and order, or `voided` if there is none; remaining lines are `inserted`. Outside the
    period, lines are only inserted. Returns the changes, which are committed atomically and also
    logged (see `read_change_log`). The operation is idempotent.
    """
    checked = materialize_checked_lines(
        check_sales(lines_df, warehouse.part_codes(), date_formats), SALE_OUTCOMES
    )
    valid_df = select_valid_sales(checked.lines)
    new_sales_df = find_new_sales(warehouse.sales, valid_df)
    stale_sales_df = subtract_sales(
        warehouse.sales_between(*complete_period),
        valid_df.filter(complete_period.holds()),
        "sale_id",
    )
    changes_df = _compute_changes(
        stale_sales_df, new_sales_df, warehouse.sales.highest_key()
    )

    invalid_df = checked.lines.filter(~is_loaded())
    write_quarantine(
        warehouse.quarantined_sales, invalid_df, make_merge_id(checked.fingerprint)
    )
    if not changes_df.isEmpty():
        # Until the fact table commits this run ID, a rerun overwrites the same log partition.
        run_id = warehouse.sales.properties().get(_APPLIED_RUN_PROPERTY, 0) + 1
        warehouse.sale_changes.replace_partitions(
            changes_df.withColumn("run", F.lit(run_id)), {str(run_id)}
        )
        upserts_df = changes_df.filter(F.col("action") != "voided").withColumnsRenamed(
            {f"new_{name}": name for name in AMOUNT_COLUMNS}
        )
        # Materialize these separately so the planner knows when they are small enough to broadcast.
        deletes_df = materialize(
            changes_df.filter("action != 'inserted'").select("sale_id", "sale_date")
        )
        warehouse.exchange_sales(
            deletes_df,
            upserts_df.select(FACT_SALES.names),
            {_APPLIED_RUN_PROPERTY: run_id},
        )
    return changes_df


def read_change_log(warehouse: Warehouse) -> DataFrame:
    """Return all changes committed to the fact table, with their old and new values and `run`."""
    last_applied_run = warehouse.sales.properties().get(_APPLIED_RUN_PROPERTY, 0)
    return warehouse.sale_changes.read(lambda run_id: int(run_id) <= last_applied_run)


def _compute_changes(
    stale_sales_df: DataFrame, new_sales_df: DataFrame, max_sale_id: int
) -> DataFrame:
    """Compute the change set, backed by scratch tables.

    Stale rows and new lines are paired by match key and occurrence number. Lines that match no
    stale row skip that numbering.
    """

    def select_side(df: DataFrame, id_col: str, prefix: str) -> DataFrame:
        amounts = [F.col(name).alias(f"{prefix}_{name}") for name in AMOUNT_COLUMNS]
        return df.select(F.struct(*_SALE_MATCH_KEY).alias("sale"), id_col, *amounts)

    def with_occurrence_number(df: DataFrame, id_col: str) -> DataFrame:
        numbered_df = with_running_totals(df, {"turn": F.lit(1)}, [id_col], by=["sale"])
        return numbered_df.drop("overall_turn")

    old_df = select_side(stale_sales_df, "sale_id", "old")
    new_df = select_side(new_sales_df, "line_no", "new")
    stale_keys_df = old_df.select("sale").distinct()
    candidates_df = materialize(
        lookup_join(new_df, stale_keys_df, "sale", "line_no", how="semi")
    )
    unmatched_df = lookup_join(new_df, stale_keys_df, "sale", "line_no", how="anti")
    paired_df = materialize(
        with_occurrence_number(old_df, "sale_id").join(
            with_occurrence_number(candidates_df, "line_no"),
            ["sale", "running_turn"],
            "full",
        )
    )
    unpaired_df = union_by_name(
        [unmatched_df, paired_df.filter(F.isnull("sale_id")).select(new_df.columns)]
    )
    inserts_df = with_row_numbers(unpaired_df, "sale_id", ["line_no"], max_sale_id)
    action = F.when(F.isnull("line_no"), "voided").otherwise("corrected")
    change_dfs = [
        paired_df.filter(F.isnotnull("sale_id")).withColumn("action", action),
        inserts_df.withColumn("action", F.lit("inserted")),
    ]
    return (
        union_by_name(change_dfs)
        .select("*", "sale.*")
        .select([name for name in SALE_CHANGES.names if name != "run"])
    )
