"""Lead time prediction from purchase history."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparekeep.analysis.suppliers import delivery_days
from sparekeep.functions.text import normalize_label
from sparekeep.operators.joins import lookup_join
from sparekeep.settings import DEFAULT_LEAD_TIME_DAYS
from sparekeep.sources.scratch import materialize

# Shrinkage prior: at this many deliveries, a part's history has the same weight as its supplier's.
_PRIOR_DELIVERIES = 3


def predict_lead_times(deliveries: DataFrame, cutoff: date) -> DataFrame:
    """Predict lead times for lines ordered after the cutoff, using deliveries received by then.

    `predicted_days` is the supplier's median, scaled by the part's historical deviation from its
    suppliers' medians. For an unknown supplier it falls back to the part's typical lead time, then
    the overall median, then the default.
    """
    lines = deliveries.withColumns(
        {"supplier": normalize_label("supplier"), "actual_days": delivery_days()}
    )
    train_df = lines.filter(
        (F.col("received_on") <= cutoff) & F.isnotnull("actual_days")
    )
    # The exact median keeps one counter per distinct day count, so the date range bounds its state.
    log_days = F.log1p("actual_days")
    log_median = F.log1p(F.median("actual_days"))
    supplier_stats = materialize(
        train_df.groupBy("supplier").agg(log_median.alias("supplier_level"))
    )
    part_offset = F.sum(log_days - F.col("supplier_level")) / (
        F.count("*") + _PRIOR_DELIVERIES
    )
    part_stats = materialize(
        lookup_join(train_df, supplier_stats, "supplier", spread_by="delivery_id")
        .groupBy("part_id")
        .agg(part_offset.alias("part_drift"), F.avg(log_days).alias("part_level"))
    )

    orders = lookup_join(
        lines.filter(F.col("ordered_on") > cutoff),
        supplier_stats,
        "supplier",
        "delivery_id",
    )
    log_prediction = F.coalesce(
        F.col("supplier_level") + F.zeroifnull("part_drift"),
        "part_level",
        train_df.agg(log_median).scalar(),
    )
    predicted_days = F.greatest(
        F.coalesce(F.expm1(log_prediction), F.lit(DEFAULT_LEAD_TIME_DAYS)), F.lit(0)
    )
    return lookup_join(orders, part_stats, "part_id", spread_by="delivery_id").select(
        "delivery_id", "actual_days", F.round(predicted_days, 2).alias("predicted_days")
    )
