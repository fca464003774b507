"""Workshop analytics: lift occupancy, wait times, and vehicles due for maintenance."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparekeep.functions.dates import SECONDS_PER_DAY, wall_clock_seconds
from sparekeep.operators.frames import explode_records
from sparekeep.operators.joins import lookup_join
from sparekeep.operators.ordering import with_next_value, with_row_numbers

WORKING = "working"
WAITING = "waiting"

_WORKSHOP_DAY_KEYS = ["workshop_id", "work_date"]


def build_stage_intervals(events: DataFrame) -> DataFrame:
    """Drop incomplete and duplicate events, then add wall-clock `start` and duration in `seconds`.

    A stage lasts until the order's next event; `seconds` is null if there is no next event yet.
    """
    valid_events = events.dropna(subset=["order_ref", "stage", "event_time"]).distinct()
    intervals = with_next_value(
        valid_events.withColumn("start", wall_clock_seconds("event_time")),
        "start",
        order=["event_time", "event_id"],
        by=["order_ref"],
    )
    return intervals.withColumn("seconds", F.col("next_start") - F.col("start")).drop(
        "next_start"
    )


def get_current_order_status(events: DataFrame) -> DataFrame:
    """Return each order's current stage and the total duration of its completed waits."""
    awaited_part = F.when(F.col("stage") == WAITING, F.col("part_id"))
    state = F.struct(
        "stage",
        "workshop_id",
        F.col("event_time").alias("stage_since"),
        awaited_part.alias("awaited_part_id"),
    )
    return (
        build_stage_intervals(events)
        .groupBy("order_ref")
        .agg(
            F.max_by(state, F.struct("event_time", "event_id")).alias("state"),
            F.count("*").alias("event_count"),
            _sum_stage_seconds(WAITING).alias("wait_seconds"),
        )
        .select("order_ref", "state.*", "event_count", "wait_seconds")
    )


def lift_wait_by_part(events: DataFrame, classified_parts: DataFrame) -> DataFrame:
    """Rank parts by the lift time spent waiting for them, and join their ABC revenue class."""
    waits = (
        build_stage_intervals(events)
        .filter((F.col("stage") == WAITING) & F.col("part_id").isNotNull())
        .groupBy("part_id")
        .agg(
            F.count("*").alias("wait_count"),
            F.count_if(F.col("seconds").isNull()).alias("open_waits"),
            F.zeroifnull(F.sum("seconds")).alias("wait_seconds"),
        )
    )
    ranked = with_row_numbers(waits, "wait_rank", [F.desc("wait_seconds"), "part_id"])
    return ranked.join(
        classified_parts.select("part_id", "abc_class"), "part_id", "left"
    )


def lift_occupancy(events: DataFrame) -> DataFrame:
    """Compute working and waiting time, order count, and peak occupancy per workshop and day."""
    intervals = build_stage_intervals(events).filter(
        F.col("stage").isin(WORKING, WAITING)
        & (F.col("seconds") > 0)
        & F.col("workshop_id").isNotNull()
    )
    daily_intervals = _split_at_midnight(intervals)
    usage = daily_intervals.groupBy(_WORKSHOP_DAY_KEYS).agg(
        _sum_stage_seconds(WORKING).alias("working_seconds"),
        _sum_stage_seconds(WAITING).alias("waiting_seconds"),
        F.count_distinct("order_ref").alias("order_count"),
    )
    return usage.join(_compute_peak_occupancy(daily_intervals), _WORKSHOP_DAY_KEYS)


def maintenance_due(
    sales: DataFrame,
    service_orders: DataFrame,
    as_of: date,
    days_ahead: int = 30,
    min_services: int = 3,
) -> DataFrame:
    """Find vehicles due for a regularly replaced part, based on their mean service interval.

    Orders that reference more than one vehicle are ignored.
    """
    if min_services < 2:
        raise ValueError("an interval needs at least two services")
    order_vehicles = (
        service_orders.groupBy("order_ref")
        .agg(
            F.min("vehicle_id").alias("vehicle_id"),
            F.max("vehicle_id").alias("highest"),
        )
        .filter(F.col("vehicle_id") == F.col("highest"))
        .drop("highest")
    )
    past_sales = sales.filter((F.col("quantity") > 0) & (F.col("sale_date") <= as_of))
    services = (
        lookup_join(
            past_sales, order_vehicles, "order_ref", spread_by="sale_id", how="inner"
        )
        .groupBy("vehicle_id", "part_id")
        .agg(
            F.count_distinct("sale_date").alias("service_count"),
            F.min("sale_date").alias("first_date"),
            F.max("sale_date").alias("last_date"),
        )
        .filter(F.col("service_count") >= min_services)
    )
    mean_interval = F.try_divide(
        F.datediff("last_date", "first_date"), F.col("service_count") - 1
    )
    due_date = F.col("due_date")
    return (
        services.withColumn("interval_days", F.floor(mean_interval).cast("int"))
        .withColumn("due_date", F.date_add("last_date", "interval_days"))
        .filter(due_date <= as_of + timedelta(days=days_ahead))
        .withColumn("status", F.when(due_date < as_of, "overdue").otherwise("due"))
        .drop("first_date")
    )


def _sum_stage_seconds(stage: str) -> Column:
    return F.zeroifnull(F.sum(F.when(F.col("stage") == stage, F.col("seconds"))))


def _split_at_midnight(intervals: DataFrame) -> DataFrame:
    """Split intervals into one row per `work_date`, clipping `start` and `seconds` to that day."""
    start = F.col("start")
    end = F.col("start") + F.col("seconds")
    days = F.sequence(
        F.floor(start / SECONDS_PER_DAY), F.floor((end - 1) / SECONDS_PER_DAY)
    )
    midnight = F.col("day") * SECONDS_PER_DAY
    clipped_start = F.greatest(start, midnight)
    return intervals.withColumn("day", F.explode(days)).withColumns(
        {
            "work_date": F.date_from_unix_date(F.col("day").cast("int")),
            "start": clipped_start,
            "seconds": F.least(end, midnight + SECONDS_PER_DAY) - clipped_start,
        }
    )


def _compute_peak_occupancy(daily_intervals: DataFrame) -> DataFrame:
    """Compute peak concurrent cars per workshop and day from a running sum of net arrivals.

    Arrivals are aggregated per second first, so a window partition has at most 86,401 rows.
    """
    occupancy_deltas = explode_records(
        {"second": F.col("start"), "cars": 1},
        {"second": F.col("start") + F.col("seconds"), "cars": -1},
    )
    running_window = Window.partitionBy(_WORKSHOP_DAY_KEYS).orderBy("second")
    return (
        daily_intervals.select(*_WORKSHOP_DAY_KEYS, occupancy_deltas)
        .groupBy(*_WORKSHOP_DAY_KEYS, "second")
        .agg(F.sum("cars").alias("cars"))
        .withColumn("on_lifts", F.sum("cars").over(running_window))
        .groupBy(_WORKSHOP_DAY_KEYS)
        .agg(F.max("on_lifts").alias("peak_cars"))
    )
