"""Named streaming queries. Each replays a snapshot table through a job and returns the result."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparekeep.analysis.policy import inventory_policy, round_policy
from sparekeep.analysis.stock import stock_on_hand
from sparekeep.plans.files import load_files_strict
from sparekeep.plans.publish import publish_policy
from sparekeep.settings import PolicySettings
from sparekeep.sources.scratch import materialize
from sparekeep.sources.snapshot import LAST_FILES_DATE, LAST_LOAD_DATE, Snapshot
from sparekeep.streaming import demand, ingest, workshop
from sparekeep.streaming.replay import replay


def stream_load_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the sales extract as a file stream and return the loaded sale lines."""
    snapshot = Snapshot(spark, folder)
    job_factory = partial(ingest.sales_load_job, to_facts=False)
    return replay(snapshot.sale_lines(), job_factory, snapshot.working_copy())


def feeds_to_policy(
    spark: SparkSession, folder: str, as_of: date = LAST_FILES_DATE
) -> DataFrame:
    """Append streamed and CSV sales, then return the policy with line counts by source."""
    snapshot = Snapshot(spark, folder)
    settings = PolicySettings(as_of)
    warehouse = snapshot.working_copy()
    max_stored_id = warehouse.sales.highest_key()
    replay(snapshot.sale_lines(), ingest.sales_load_job, warehouse)
    max_streamed_id = warehouse.sales.highest_key()
    load_files_strict(warehouse, snapshot.csv_records())
    publish_policy(warehouse, settings)

    sale_id = F.col("sale_id")
    line_counts_df = (
        warehouse.sales_between(settings.window_start)
        .groupBy("part_id")
        .agg(
            F.count_if(sale_id <= max_stored_id).alias("stored_lines"),
            F.count_if(sale_id.between(max_stored_id + 1, max_streamed_id)).alias(
                "stream_lines"
            ),
            F.count_if(sale_id > max_streamed_id).alias("file_lines"),
        )
    )
    return line_counts_df.join(warehouse.policy.read(), "part_id").select(
        *line_counts_df.columns,
        "total_quantity",
        "total_value",
        "abc_class",
        "reorder_point"
    )


def stream_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate out-of-order catalog records by code, keeping the first in file order."""
    snapshot = Snapshot(spark, folder)
    return replay(snapshot.part_lines(), ingest.catalog_job, snapshot.working_copy())


def stream_daily_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate demand by part and day, updating past days when late data arrives."""
    snapshot = Snapshot(spark, folder)
    return replay(snapshot.sales(), demand.daily_demand_job, snapshot.working_copy())


def stream_policy(
    spark: SparkSession, folder: str, as_of: date = LAST_LOAD_DATE
) -> DataFrame:
    """Return ABC classes and reorder points, republished after each micro-batch of sales."""
    snapshot = Snapshot(spark, folder)
    job_factory = partial(demand.policy_job, settings=PolicySettings(as_of))
    return replay(snapshot.sales(), job_factory, snapshot.working_copy())


def stream_weekly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue by category over a seven-day window that slides by one day."""
    snapshot = Snapshot(spark, folder)
    return replay(snapshot.sales(), demand.weekly_revenue_job, snapshot.working_copy())


def stream_reorder_alerts(
    spark: SparkSession, folder: str, as_of: date = LAST_LOAD_DATE
) -> DataFrame:
    """Emit one alert per part when sales after `as_of` reduce its stock to the reorder point."""
    snapshot = Snapshot(spark, folder)
    policy_df = round_policy(
        inventory_policy(snapshot.sales(), snapshot.parts(), PolicySettings(as_of))
    )
    stock_df = stock_on_hand(
        snapshot.stock_counts(), snapshot.deliveries(), snapshot.sales(), as_of
    )
    monitored_df = (
        policy_df.join(stock_df, "part_id")
        .select("part_id", "reorder_point", "on_hand")
        .dropna()
    )
    job_factory = partial(
        demand.reorder_alert_job, watched=materialize(monitored_df), stock_date=as_of
    )
    return replay(snapshot.sale_lines(), job_factory, snapshot.working_copy())


def stream_lift_board(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current stage and total wait time of each workshop order."""
    snapshot = Snapshot(spark, folder)
    return replay(
        snapshot.lift_events(), workshop.lift_board_job, snapshot.working_copy()
    )
