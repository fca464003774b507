"""Streaming jobs that maintain demand, revenue, inventory policy and reorder alerts from sales."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from sparekeep.analysis.demand import (
    filter_to_analysis_window,
    combine_moments,
    aggregate_daily_demand,
    compute_demand_moments,
)
from sparekeep.analysis.policy import compute_policy_from_moments
from sparekeep.quality.lines import check_sales, is_loaded
from sparekeep.schemas import DATE, DOUBLE, LONG, TEXT, TOTAL, table_schema
from sparekeep.settings import PolicySettings
from sparekeep.sources.scratch import materialize
from sparekeep.sources.warehouse import Warehouse
from sparekeep.streaming.job import StreamJob
from sparekeep.streaming.sinks import (
    MergeOnReadTable,
    sum_by_key,
    is_batch_committed,
    latest_by_key,
)

DAILY_DEMAND = table_schema(
    part_id=LONG, sale_date=DATE, quantity=TOTAL, sales_value=TOTAL, line_count=LONG
)
DEMAND_MOMENTS = table_schema(
    part_id=LONG,
    total_quantity=TOTAL,
    total_value=TOTAL,
    squares=DecimalType(38, 4),
    selling_days=LONG,
    first_day=DATE,
    last_day=DATE,
)
LIVE_POLICY = table_schema(
    part_id=LONG, total_value=TOTAL, abc_class=TEXT, reorder_point=DOUBLE
)
WEEKLY_REVENUE = table_schema(
    category=TEXT, period_end=DATE, line_count=LONG, quantity=TOTAL, sales_value=TOTAL
)
REORDER_ALERTS = table_schema(
    part_id=LONG, reorder_point=TOTAL, alert_date=DATE, stock_left=TOTAL, batch_id=LONG
)


def daily_demand_table(
    warehouse: Warehouse, name: str = "daily_demand"
) -> MergeOnReadTable:
    base_table = warehouse.table(name, DAILY_DEMAND)
    return MergeOnReadTable(base_table, "part_id", sum_by_key("part_id", "sale_date"))


def weekly_revenue_table(warehouse: Warehouse) -> MergeOnReadTable:
    base_table = warehouse.table("weekly_revenue", WEEKLY_REVENUE)
    return MergeOnReadTable(
        base_table, "period_end", sum_by_key("category", "period_end")
    )


def reorder_alerts_table(warehouse: Warehouse) -> MergeOnReadTable:
    """Return the alerts table. A null `alert_date` is a tombstone for a retracted alert."""
    return MergeOnReadTable(
        warehouse.table("reorder_alerts", REORDER_ALERTS),
        "part_id",
        latest_by_key("part_id", "batch_id"),
        lambda alerts: alerts.filter(F.isnotnull("alert_date")).drop("batch_id"),
    )


def daily_demand_job(sales: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Maintain totals per part and day in `daily_demand`; late rows update their own sale date."""
    table = daily_demand_table(warehouse)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        table.fold(_to_demand_rows(batch), batch_id)

    return StreamJob(sales, apply_batch, table)


def policy_job(
    sales: DataFrame,
    warehouse: Warehouse,
    settings: PolicySettings | Callable[[], PolicySettings],
) -> StreamJob:
    """Recompute and overwrite `live_policy` after every batch.

    A single sale changes every part's share and can extend the date range, so all parts are
    re-ranked from one incrementally maintained row of moments per part. If `settings` is callable,
    it is evaluated for every batch, allowing a sliding analysis window; the moments are rebuilt
    from the daily totals whenever the window changes.
    """
    daily_table = daily_demand_table(warehouse, "live_policy_days")
    moments_base_table = warehouse.table("live_policy_moments", DEMAND_MOMENTS)
    moments_table = MergeOnReadTable(moments_base_table, "part_id", combine_moments)
    table = warehouse.table("live_policy", LIVE_POLICY)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        batch_settings = settings() if callable(settings) else settings
        window = f"{batch_settings.window_start} to {batch_settings.until}"
        is_same_window = moments_base_table.properties().get("window") == window
        changes = materialize(aggregate_daily_demand(batch))
        if is_same_window and not is_batch_committed(daily_table.stored, batch_id):
            moments_table.fold(
                _compute_moment_deltas(
                    filter_to_analysis_window(changes, batch_settings), daily_table
                ),
                batch_id,
            )
            daily_table.fold(changes, batch_id)
        else:
            daily_table.fold(changes, batch_id)
            rebuilt_moments = compute_demand_moments(
                filter_to_analysis_window(daily_table.read(), batch_settings)
            )
            moments_table.start_over(rebuilt_moments, batch_id, {"window": window})
        table.replace(
            compute_policy_from_moments(
                moments_table.read(), warehouse.parts.read(), batch_settings
            )
        )

    return StreamJob(sales, apply_batch, table)


def weekly_revenue_job(sales: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Maintain rolling seven-day sales totals per category in `weekly_revenue`.

    Each batch is pre-aggregated by part and day before the dimension join to avoid hot keys, then
    by category and day before being exploded into its seven periods.
    """
    table = weekly_revenue_table(warehouse)
    # Use explicit dates because `window()` would tie the periods to the session time zone.
    period_ends = F.array(*[F.date_add("sale_date", offset) for offset in range(7)])

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        categories = warehouse.parts.read().select("part_id", "category")
        daily_by_part = (
            aggregate_daily_demand(batch)
            .join(categories, "part_id", "left")
            .drop("part_id")
        )
        daily_by_category = daily_by_part.transform(sum_by_key("category", "sale_date"))
        periods = daily_by_category.withColumn(
            "period_end", F.explode(period_ends)
        ).drop("sale_date")
        table.fold(periods, batch_id)

    return StreamJob(sales, apply_batch, table)


def reorder_alert_job(
    lines: DataFrame, warehouse: Warehouse, watched: DataFrame, stock_date: date
) -> StreamJob:
    """Maintain `reorder_alerts` with the first date each watched part reaches its reorder point.

    `watched` holds each part's `reorder_point` and its `on_hand` at the end of `stock_date`;
    `lines` are raw extract lines. A late sale or return may change an alert's date or retract it.
    """
    daily_table = daily_demand_table(warehouse, "reorder_alert_days")
    table = reorder_alerts_table(warehouse)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        validated = check_sales(batch, warehouse.part_codes())
        daily_demand = aggregate_daily_demand(
            validated.filter(is_loaded() & (F.col("sale_date") > stock_date))
        )
        changes = materialize(daily_demand.join(watched, "part_id", "semi"))
        daily_table.fold(changes, batch_id)
        changed_parts = changes.select("part_id").distinct()
        alerts = changed_parts.join(
            _find_first_alerts(daily_table.read_keys(changed_parts), watched),
            "part_id",
            "left",
        )
        table.fold(alerts.withColumn("batch_id", F.lit(batch_id)), batch_id)

    return StreamJob(lines, apply_batch, table)


def _to_demand_rows(sales: DataFrame) -> DataFrame:
    demand_rows = sales.withColumns(
        {"sales_value": F.col("line_total"), "line_count": F.lit(1)}
    )
    return demand_rows.select(DAILY_DEMAND.names)


def _compute_moment_deltas(
    changes: DataFrame, daily_table: MergeOnReadTable
) -> DataFrame:
    """Return the updated moments of the changed days, plus their previous moments negated."""
    existing_demand = materialize(
        daily_table.read_keys(changes.select("part_id", "sale_date"))
    )
    updated_moments = compute_demand_moments(
        daily_table.combine(existing_demand.unionByName(changes))
    )
    additive_cols = ("total_quantity", "total_value", "squares", "selling_days")
    retractions = compute_demand_moments(existing_demand).withColumns(
        {name: -F.col(name) for name in additive_cols}
    )
    return updated_moments.unionByName(retractions)


def _find_first_alerts(daily_demand: DataFrame, watched: DataFrame) -> DataFrame:
    cumulative_quantity = F.sum("quantity").over(
        Window.partitionBy("part_id").orderBy("sale_date")
    )
    return (
        daily_demand.join(watched, "part_id")
        .withColumn("stock_left", (F.col("on_hand") - cumulative_quantity).cast(TOTAL))
        .filter(F.col("stock_left") <= F.col("reorder_point"))
        .groupBy("part_id", "reorder_point")
        .agg(
            F.min("sale_date").alias("alert_date"),
            F.min_by("stock_left", "sale_date").alias("stock_left"),
        )
    )
