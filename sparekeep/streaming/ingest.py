"""Streaming ingestion of extract lines. Each line's `line_no` is unique across all files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparekeep.operators.frames import keep_first
from sparekeep.plans.merge import append_new_sales, read_days, select_valid_sales
from sparekeep.plans.steps import write_quarantine
from sparekeep.quality.lines import check_sales, is_loaded
from sparekeep.schemas import (
    LONG,
    REQUIRED_SALE_COLUMNS,
    SALE_COLUMNS,
    TEXT,
    table_schema,
)
from sparekeep.settings import ISO_DATE
from sparekeep.sources.scratch import materialize_with_metrics
from sparekeep.sources.warehouse import Warehouse, monthly_partitioning
from sparekeep.streaming.job import StreamJob
from sparekeep.streaming.sinks import MergeOnReadTable, append_idempotent

LIVE_SALES = table_schema(
    required=("line_no", *REQUIRED_SALE_COLUMNS), line_no=LONG, **SALE_COLUMNS
)
LIVE_CATALOG = table_schema(
    part_code=TEXT,
    first_line_no=LONG,
    description=TEXT,
    category=TEXT,
    supplier=TEXT,
    cost_text=TEXT,
    rows_seen=LONG,
)


def live_catalog_table(warehouse: Warehouse) -> MergeOnReadTable:
    return MergeOnReadTable(
        warehouse.table("live_catalog", LIVE_CATALOG), "part_code", _keep_first_entries
    )


def sales_load_job(
    lines: DataFrame,
    warehouse: Warehouse,
    date_formats: Sequence[str] = (ISO_DATE,),
    to_facts: bool = True,
) -> StreamJob:
    """Append each valid sale line to `live_sales` exactly once and quarantine invalid lines.

    Every batch is validated against the current version of the part dimension. Redelivered lines
    that were already loaded are skipped. With `to_facts`, the lines for each sale date in the batch
    are also merged into the fact table, inserting only the occurrences it is missing.
    """
    table = warehouse.table("live_sales", LIVE_SALES, monthly_partitioning("sale_date"))

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        validated, metrics = materialize_with_metrics(
            check_sales(batch.distinct(), warehouse.part_codes(), date_formats),
            days=F.collect_set(F.when(is_loaded(), F.unix_date("sale_date"))),
        )
        write_quarantine(
            warehouse.quarantined_sales,
            validated.filter(~is_loaded()),
            f"stream-{batch_id}",
        )
        valid_sales = select_valid_sales(validated)
        epoch_days = metrics["days"]
        base_version = table.version()
        existing_sales = read_days(table, epoch_days)
        append_idempotent(
            table, valid_sales.join(existing_sales, "line_no", "anti"), batch_id
        )
        new_sales = table.read_between(base_version, table.version())
        table.merge_small_writes()
        if to_facts:
            append_new_sales(
                warehouse,
                new_sales,
                existing_sales if base_version else None,
                epoch_days,
            )

    return StreamJob(lines, apply_batch, table)


def catalog_job(lines: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Maintain `live_catalog`, deduplicated by part code.

    The row with the lowest `line_no` is kept, regardless of arrival order.
    """
    table = live_catalog_table(warehouse)
    entries = (
        lines.filter(F.isnotnull("part_code"))
        .withColumns({"first_line_no": F.col("line_no"), "rows_seen": F.lit(1)})
        .select(LIVE_CATALOG.names)
    )
    return StreamJob(entries, table.fold, table)


def _keep_first_entries(entries: DataFrame) -> DataFrame:
    entries = entries.withColumnRenamed("rows_seen", "rows")
    row_count = F.sum("rows").alias("rows_seen")
    return keep_first(entries, "part_code", "first_line_no", row_count).drop("rows")
