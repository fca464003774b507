"""Maintain workshop order status from a stream with duplicate and out-of-order events."""

from pyspark.sql import DataFrame

from sparekeep.analysis.workshop import get_current_order_status
from sparekeep.schemas import LIFT_EVENTS, LONG, TEXT, TIMESTAMP, table_schema
from sparekeep.sources.warehouse import Warehouse
from sparekeep.streaming.job import StreamJob
from sparekeep.streaming.sinks import MergeOnReadTable, latest_by_key

LIFT_BOARD = table_schema(
    order_ref=TEXT,
    stage=TEXT,
    workshop_id=LONG,
    stage_since=TIMESTAMP,
    awaited_part_id=LONG,
    event_count=LONG,
    wait_seconds=LONG,
)


def lift_board_table(warehouse: Warehouse) -> MergeOnReadTable:
    # An order's row only changes when it gains an event, so event_count serves as the row version.
    keep_latest = latest_by_key("order_ref", "event_count")
    return MergeOnReadTable(
        warehouse.table("lift_board", LIFT_BOARD), "order_ref", keep_latest
    )


def lift_board_job(events: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Build a job that upserts each order's current stage and total wait time into `lift_board`.

    A late event can split a previously computed wait interval, so events are logged and each order
    in a micro-batch is recomputed from its full history.
    """
    log_table = warehouse.table("lift_event_log", LIFT_EVENTS)
    event_log = MergeOnReadTable(log_table, "order_ref", lambda df: df.distinct())
    status_table = lift_board_table(warehouse)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        event_log.fold(batch_df, batch_id)
        status_table.fold(
            get_current_order_status(event_log.read_keys(batch_df.select("order_ref"))),
            batch_id,
        )

    return StreamJob(events, process_batch, status_table)
