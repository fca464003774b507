"""Named queries that run each analysis against a snapshot folder.

The analysis window covers sales from 365 days before `as_of` onward. The current year is the
calendar year of `as_of`.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sparekeep.analysis import (
    baskets,
    classes,
    dashboards,
    demand,
    lead_time_demand,
    patterns,
    policy,
    purchasing,
    report,
    returns,
    stock,
    stockouts,
    suppliers,
    workshop,
)
from sparekeep.functions.dates import Period
from sparekeep.settings import PolicySettings
from sparekeep.sources.scratch import materialize
from sparekeep.sources.snapshot import LAST_LOAD_DATE, Snapshot


def trailing_window(
    spark: SparkSession, folder: str, as_of: date = LAST_LOAD_DATE
) -> DataFrame:
    """Return the sale lines in the analysis window, with only the columns the policy needs."""
    sales = demand.filter_to_analysis_window(
        Snapshot(spark, folder).sales(), PolicySettings(as_of)
    )
    return sales.select("part_id", "sale_date", "quantity", "line_total")


def sales_date_bounds(
    spark: SparkSession, folder: str, as_of: date = LAST_LOAD_DATE
) -> DataFrame:
    """Return the first and last date of the range that demand is averaged over."""
    return demand.get_date_bounds(trailing_window(spark, folder, as_of))


def part_totals(
    spark: SparkSession, folder: str, as_of: date = LAST_LOAD_DATE
) -> DataFrame:
    """Compute net quantity and revenue for each part sold in the analysis window."""
    return classes.compute_part_totals(trailing_window(spark, folder, as_of))


def abc_classify(
    spark: SparkSession, folder: str, as_of: date = LAST_LOAD_DATE
) -> DataFrame:
    """Compute rank, running revenue, cumulative share and ABC class per part in the analysis window."""
    return classes.classify_parts(trailing_window(spark, folder, as_of))


def abc_summary(
    spark: SparkSession, folder: str, as_of: date = LAST_LOAD_DATE
) -> DataFrame:
    """Summarize part count and revenue by ABC class."""
    return classes.summarize_classes(abc_classify(spark, folder, as_of))


def abc_by_category(
    spark: SparkSession, folder: str, as_of: date = LAST_LOAD_DATE
) -> DataFrame:
    """Assign ABC classes within each category, so key parts in small categories are not missed."""
    parts = Snapshot(spark, folder).parts()
    return classes.classify_within_category(
        trailing_window(spark, folder, as_of), parts
    )


def abc_by_margin(
    spark: SparkSession, folder: str, as_of: date = LAST_LOAD_DATE
) -> DataFrame:
    """Classify by revenue, gross margin and frequency to find parts that revenue alone undervalues."""
    parts = Snapshot(spark, folder).parts()
    return classes.classify_by_margin(trailing_window(spark, folder, as_of), parts)


def abc_migration(
    spark: SparkSession, folder: str, as_of: date = LAST_LOAD_DATE
) -> DataFrame:
    """Compute the year-over-year migration of parts and revenue between ABC classes."""
    return classes.compute_class_migration(Snapshot(spark, folder).sales(), as_of.year)


def abc_xyz(
    spark: SparkSession, folder: str, as_of: date = LAST_LOAD_DATE
) -> DataFrame:
    """Classify each part by revenue (ABC) and demand variability (XYZ) for the current year."""
    return classes.classify_abc_xyz(Snapshot(spark, folder).sales(), as_of.year)


def supplier_abc(
    spark: SparkSession, folder: str, as_of: date = LAST_LOAD_DATE
) -> DataFrame:
    """Assign ABC classes to suppliers and include each supplier's top part by revenue."""
    parts = Snapshot(spark, folder).parts()
    return classes.classify_suppliers(trailing_window(spark, folder, as_of), parts)


def approx_abc_classes(
    spark: SparkSession, folder: str, as_of: date = LAST_LOAD_DATE
) -> DataFrame:
    """Assign ABC classes from two approximate thresholds, for catalogs too large to rank often."""
    return classes.classify_parts_approx(trailing_window(spark, folder, as_of))


def cycle_count_sample(
    spark: SparkSession, folder: str, as_of: date = LAST_LOAD_DATE, seed: int = 0
) -> DataFrame:
    """Randomly sample parts for a cycle count, with higher rates for higher-value classes."""
    return classes.cycle_count_sample(abc_classify(spark, folder, as_of), seed=seed)


def dead_stock(
    spark: SparkSession, folder: str, as_of: date = LAST_LOAD_DATE
) -> DataFrame:
    """Find catalog parts with no sales in the analysis window."""
    shop = Snapshot(spark, folder)
    return classes.dead_stock(
        shop.sales(), shop.parts(), PolicySettings(as_of).window_start, as_of
    )


def daily_demand(
    spark: SparkSession, folder: str, as_of: date = LAST_LOAD_DATE
) -> DataFrame:
    """Aggregate net quantity and value by part and sale date over the analysis window."""
    return demand.aggregate_daily_demand(trailing_window(spark, folder, as_of))


def sales_calendar(
    spark: SparkSession, folder: str, as_of: date = LAST_LOAD_DATE
) -> DataFrame:
    """Return shop-wide sales for each date in the analysis window's calendar, including closed days."""
    return demand.build_sales_calendar(trailing_window(spark, folder, as_of))


def fill_demand_gaps(
    spark: SparkSession, folder: str, as_of: date = LAST_LOAD_DATE
) -> DataFrame:
    """Build a dense daily demand series for each part sold in the analysis window."""
    return demand.fill_demand_gaps(trailing_window(spark, folder, as_of))


def demand_matrix(
    spark: SparkSession, folder: str, as_of: date = LAST_LOAD_DATE
) -> DataFrame:
    """Pivot daily demand in the analysis window to one row per part and month, for spreadsheets."""
    return demand.demand_matrix(trailing_window(spark, folder, as_of))


def demand_stats(
    spark: SparkSession, folder: str, as_of: date = LAST_LOAD_DATE
) -> DataFrame:
    """Compute the mean and standard deviation of each part's daily demand in the analysis window.

    Days without sales count as zero demand.
    """
    return policy.demand_stats(trailing_window(spark, folder, as_of))


def demand_stats_dense(
    spark: SparkSession, folder: str, as_of: date = LAST_LOAD_DATE
) -> DataFrame:
    """Compute demand statistics from the gap-filled series, as a cross-check for `demand_stats`."""
    return demand.compute_dense_series_stats(fill_demand_gaps(spark, folder, as_of))


def lead_time_lookup(
    spark: SparkSession, folder: str, as_of: date = LAST_LOAD_DATE
) -> DataFrame:
    """Return each sold part's totals with the lead time assumed by the policy."""
    return policy.with_lead_time(
        part_totals(spark, folder, as_of), Snapshot(spark, folder).parts()
    )


def label_parts(
    spark: SparkSession, folder: str, as_of: date = LAST_LOAD_DATE
) -> DataFrame:
    """Return the unrounded policy with each part's code and description, for display."""
    shop = Snapshot(spark, folder)
    return report.label_parts(_compute_current_policy(shop, as_of), shop.parts())


def top_class_a(
    spark: SparkSession, folder: str, as_of: date = LAST_LOAD_DATE
) -> DataFrame:
    """Return the policy for the top 20 class A parts by value, which must always be in stock."""
    shop = Snapshot(spark, folder)
    current_policy = materialize(_compute_current_policy(shop, as_of))
    return report.get_top_parts_in_class(
        current_policy, shop.parts(), "A", report.CLASS_A_LIMIT
    )


def top_class_c(
    spark: SparkSession, folder: str, as_of: date = LAST_LOAD_DATE
) -> DataFrame:
    """Return the policy for the top 30 class C parts by value, the first candidates for buying less."""
    shop = Snapshot(spark, folder)
    current_policy = materialize(_compute_current_policy(shop, as_of))
    return report.get_top_parts_in_class(
        current_policy, shop.parts(), "C", report.CLASS_C_LIMIT
    )


def reorder_points_by_service_level(
    spark: SparkSession, folder: str, as_of: date = LAST_LOAD_DATE
) -> DataFrame:
    """Compute each sold part's safety stock and reorder point at 90%, 95% and 99% service levels."""
    parts = Snapshot(spark, folder).parts()
    return policy.compute_reorder_points_by_service_level(
        trailing_window(spark, folder, as_of), parts
    )


def stock_budget(
    spark: SparkSession, folder: str, as_of: date = LAST_LOAD_DATE
) -> DataFrame:
    """Compute the capital tied up in safety stock by ABC class and service level."""
    shop = Snapshot(spark, folder)
    return policy.stock_budget(_compute_current_policy(shop, as_of), shop.parts())


def service_level_backtest(
    spark: SparkSession, folder: str, as_of: date = LAST_LOAD_DATE
) -> DataFrame:
    """Backtest reorder points fitted on the previous year against current-year lead-time demand."""
    shop = Snapshot(spark, folder)
    fit_period = Period.of_years(as_of.year - 1)
    test_period = Period.of_years(as_of.year)
    return lead_time_demand.backtest_reorder_points(
        shop.sales(), shop.parts(), fit_period, test_period
    )


def empirical_reorder_point(
    spark: SparkSession, folder: str, as_of: date = LAST_LOAD_DATE
) -> DataFrame:
    """Compute reorder points from the current year's observed lead-time demand, for slow movers."""
    shop = Snapshot(spark, folder)
    period = Period.of_years(as_of.year)
    return lead_time_demand.compute_empirical_reorder_points(
        shop.sales(), shop.parts(), period
    )


def demand_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect days when a part's demand far exceeded its trailing four-week baseline."""
    return patterns.demand_spikes(Snapshot(spark, folder).sales())


def suspected_stockouts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect unusually long sales gaps for parts that normally sell regularly."""
    return patterns.suspected_stockouts(Snapshot(spark, folder).sales())


def category_seasonality(
    spark: SparkSession, folder: str, as_of: date = LAST_LOAD_DATE
) -> DataFrame:
    """Compute monthly seasonality of daily demand per category over the current and previous year."""
    shop = Snapshot(spark, folder)
    period = Period.of_years(as_of.year - 1, as_of.year)
    return patterns.category_seasonality(shop.sales(), shop.parts(), period)


def demand_trend(
    spark: SparkSession, folder: str, as_of: date = LAST_LOAD_DATE
) -> DataFrame:
    """Fit a linear trend to each part's last 52 weeks to identify rising and declining demand."""
    return patterns.demand_trend(Snapshot(spark, folder).sales(), as_of)


def sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up sales by month, category and supplier, with subtotals and a grand total."""
    shop = Snapshot(spark, folder)
    return dashboards.sales_rollup(shop.sales(), shop.parts())


def approx_distinct_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct order and part counts per category, by month and by trailing year."""
    shop = Snapshot(spark, folder)
    return dashboards.estimate_distinct_orders(shop.sales(), shop.parts())


def approx_line_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of sale line value for each category."""
    shop = Snapshot(spark, folder)
    return dashboards.estimate_line_value_quantiles(shop.sales(), shop.parts())


def approx_fast_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each month's most frequently sold parts, which should be stored nearest the counter."""
    return dashboards.estimate_fast_movers(Snapshot(spark, folder).sales())


def match_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Match each return to its original sale, if there is one."""
    return returns.match_returns(Snapshot(spark, folder).sales())


def parts_sold_together(spark: SparkSession, folder: str) -> DataFrame:
    """Find parts bought on the same order, so a missing related part doesn't block a vehicle lift."""
    return baskets.parts_sold_together(Snapshot(spark, folder).sales())


def part_families(spark: SparkSession, folder: str) -> DataFrame:
    """Find families of parts that are installed together and can be stocked together."""
    return baskets.find_part_families(Snapshot(spark, folder).sales())


def service_kits(spark: SparkSession, folder: str) -> DataFrame:
    """Find sets of three or four parts that could be stocked as a kit."""
    return baskets.find_service_kits(Snapshot(spark, folder).sales())


def stock_on_hand(
    spark: SparkSession, folder: str, as_of: date = LAST_LOAD_DATE
) -> DataFrame:
    """Compute each counted part's stock on hand from its latest stock count and later movements."""
    shop = Snapshot(spark, folder)
    return stock.stock_on_hand(
        shop.stock_counts(), shop.deliveries(), shop.sales(), as_of
    )


def purchase_list(
    spark: SparkSession, folder: str, as_of: date = LAST_LOAD_DATE
) -> DataFrame:
    """List parts whose stock on hand plus on order is at or below their reorder point."""
    shop = Snapshot(spark, folder)
    return purchasing.purchase_list(
        policy.round_policy(_compute_current_policy(shop, as_of)),
        shop.parts(),
        stock_on_hand(spark, folder, as_of),
        purchasing.compute_stock_on_order(shop.deliveries(), as_of),
    )


def stock_ageing(
    spark: SparkSession, folder: str, as_of: date = LAST_LOAD_DATE
) -> DataFrame:
    """Compute the value and age of each part's stock on hand."""
    deliveries = Snapshot(spark, folder).deliveries()
    return stock.stock_ageing(stock_on_hand(spark, folder, as_of), deliveries, as_of)


def order_quantities(
    spark: SparkSession, folder: str, as_of: date = LAST_LOAD_DATE
) -> DataFrame:
    """Compute each part's economic order quantity, balancing ordering and holding costs."""
    shop = Snapshot(spark, folder)
    return purchasing.compute_economic_order_quantities(
        demand_stats(spark, folder, as_of), shop.parts()
    )


def lead_time_risk(
    spark: SparkSession, folder: str, as_of: date = LAST_LOAD_DATE
) -> DataFrame:
    """Compare the policy's reorder points with ones that account for observed lead time variability."""
    shop = Snapshot(spark, folder)
    stats = demand_stats(spark, folder, as_of)
    return purchasing.compute_variable_lead_time_reorder_points(
        stats, shop.parts(), shop.deliveries()
    )


def overdue_deliveries(
    spark: SparkSession, folder: str, as_of: date = LAST_LOAD_DATE
) -> DataFrame:
    """Find purchase lines that have been open longer than their supplier's p95 lead time."""
    return purchasing.overdue_deliveries(Snapshot(spark, folder).deliveries(), as_of)


def excess_stock(
    spark: SparkSession, folder: str, as_of: date = LAST_LOAD_DATE
) -> DataFrame:
    """Compute the quantity and value of stock above the reorder point plus 180 days of demand."""
    shop = Snapshot(spark, folder)
    on_hand = stock_on_hand(spark, folder, as_of)
    return stock.excess_stock(
        on_hand, _compute_current_policy(shop, as_of), shop.parts()
    )


def stock_shrinkage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each part's discrepancy between stock counts and book inventory, and its cost."""
    shop = Snapshot(spark, folder)
    return stock.stock_shrinkage(
        shop.stock_counts(), shop.deliveries(), shop.sales(), shop.parts()
    )


def stockout_losses(
    spark: SparkSession, folder: str, as_of: date = LAST_LOAD_DATE
) -> DataFrame:
    """Compute each part's logged stockout days and estimated lost sales for the year to date."""
    shop = Snapshot(spark, folder)
    year_to_date = Period(date(as_of.year, 1, 1), as_of)
    return stockouts.stockout_losses(shop.stockouts(), shop.sales(), year_to_date)


def inventory_turnover(
    spark: SparkSession, folder: str, as_of: date = LAST_LOAD_DATE
) -> DataFrame:
    """Compute each part's year-to-date inventory turnover, tied-up capital and days out of stock."""
    shop = Snapshot(spark, folder)
    return stock.inventory_turnover(
        shop.stock_counts(),
        shop.deliveries(),
        shop.sales(),
        shop.parts(),
        abc_classify(spark, folder, as_of),
        Period(date(as_of.year, 1, 1), as_of),
    )


def supplier_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each supplier's observed lead times with the policy's seven-day default."""
    return suppliers.supplier_lead_times(Snapshot(spark, folder).deliveries())


def lift_wait_by_part(
    spark: SparkSession, folder: str, as_of: date = LAST_LOAD_DATE
) -> DataFrame:
    """Rank parts by lift time lost waiting for them, to prioritize purchases by operational impact."""
    events = Snapshot(spark, folder).lift_events()
    return workshop.lift_wait_by_part(events, abc_classify(spark, folder, as_of))


def lift_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily lift occupancy per workshop."""
    return workshop.lift_occupancy(Snapshot(spark, folder).lift_events())


def maintenance_due(
    spark: SparkSession, folder: str, as_of: date = LAST_LOAD_DATE
) -> DataFrame:
    """Find vehicles due for a recurring part replacement within 30 days, for service reminders."""
    shop = Snapshot(spark, folder)
    return workshop.maintenance_due(shop.sales(), shop.service_orders(), as_of)


def _compute_current_policy(shop: Snapshot, as_of: date) -> DataFrame:
    return policy.inventory_policy(shop.sales(), shop.parts(), PolicySettings(as_of))
