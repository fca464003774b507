"""The batch jobs as named queries: dry runs that show each job's output for a snapshot.

Every query runs the actual job against a temporary warehouse and reads the result back.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparekeep.analysis.dashboards import aggregate_monthly_sales
from sparekeep.analysis.policy import POLICY_COLUMNS
from sparekeep.analysis.report import label_parts, build_report_lines
from sparekeep.functions.dates import Period, month_ends
from sparekeep.operators.frames import explode_records
from sparekeep.operators.tasks import alongside
from sparekeep.plans import (
    corrections,
    duplicates,
    export,
    files,
    load,
    merge,
    publish,
    retry,
    runs,
)
from sparekeep.quality.catalog import suggest_parts
from sparekeep.schemas import SALE_FIELDS
from sparekeep.settings import PolicySettings
from sparekeep.sources.databases import ParquetFolder
from sparekeep.sources.scratch import materialize, create_scratch_folder
from sparekeep.sources.snapshot import (
    LAST_EXTRACT_DATE,
    LAST_LOAD_DATE,
    LEGACY_TABLES,
    Snapshot,
)
from sparekeep.sources.warehouse import Warehouse


def inventory_policy(
    spark: SparkSession, folder: str, as_of: date = LAST_LOAD_DATE
) -> DataFrame:
    """Return the published class, daily demand, safety stock and reorder point per sold part."""
    warehouse = Snapshot(spark, folder).working_copy()
    publish.publish_policy(warehouse, PolicySettings(as_of))
    return warehouse.policy.read().select(POLICY_COLUMNS)


def abc_report(
    spark: SparkSession, folder: str, as_of: date = LAST_LOAD_DATE
) -> DataFrame:
    """Return the data lines of the dated Markdown report."""
    warehouse = Snapshot(spark, folder).working_copy()
    settings = PolicySettings(as_of)
    policy = materialize(publish.compute_current_policy(warehouse, settings))
    lines = materialize(build_report_lines(policy, warehouse.parts.read(), settings))
    publish.write_report(lines, warehouse.reports, as_of)
    return lines


def policy_history(
    spark: SparkSession, folder: str, as_of: date = LAST_LOAD_DATE
) -> DataFrame:
    """Return each part's class and reorder point at every month end in the year of `as_of`."""
    warehouse = Snapshot(spark, folder).working_copy()
    publish.backfill_history(warehouse, month_ends(as_of.year))
    return warehouse.policy_history.read()


def export_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Export the legacy system's tables to CSV and return the manifest."""
    source = ParquetFolder(spark, folder)
    return export.export_tables(source, create_scratch_folder(spark).uri, LEGACY_TABLES)


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales extract after a CSV round trip."""
    extract = Snapshot(spark, folder).export_extract(parts=False)
    return extract.sale_lines().select(*SALE_FIELDS, "defect")


def load_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the part dimension after an initial load of the catalog extract."""
    warehouse = Warehouse.temporary(spark)
    load.load_parts(warehouse, Snapshot(spark, folder).export_extract(sales=False))
    return warehouse.parts.read()


def load_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Load the sales extract and return the rows appended to the existing fact table."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.working_copy()
    max_sale_id = warehouse.sales.highest_key()
    load.load_sales(warehouse, snapshot.export_extract(parts=False))
    return warehouse.sales.read().filter(F.col("sale_id") > max_sale_id)


def load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load both extracts into an empty warehouse and return row counts by table and outcome."""
    extract = Snapshot(spark, folder).export_extract()
    outcomes_by_table = load.load_warehouse(Warehouse.temporary(spark), extract)
    counts = [
        {"table_name": name, "outcome": outcome, "row_count": F.lit(count).cast("long")}
        for name, outcomes in outcomes_by_table.items()
        for outcome, count in outcomes.items()
    ]
    return spark.range(1).select(explode_records(*counts))


def csv_to_policy(
    spark: SparkSession, folder: str, as_of: date = LAST_EXTRACT_DATE
) -> DataFrame:
    """Return the policy that an initial run publishes from the two extracts alone."""
    warehouse = Warehouse.temporary(spark)
    extract = Snapshot(spark, folder).export_extract()
    runs.load_and_analyse(warehouse, extract, PolicySettings(as_of))
    labelled = label_parts(warehouse.policy.read(), warehouse.parts.read())
    return labelled.select("part_id", "part_code", *POLICY_COLUMNS[1:])


def merge_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the catalog extract and return the dimension with each part's merge action."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.working_copy()
    actions = merge.merge_parts(warehouse, snapshot.part_lines())
    return warehouse.parts.read().join(actions, "part_id")


def merge_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the sales extract and return the new lines appended to the fact table."""
    snapshot = Snapshot(spark, folder)
    return merge.merge_sales(snapshot.working_copy(), snapshot.sale_lines())


def apply_sale_corrections(
    spark: SparkSession,
    folder: str,
    as_of: date = LAST_EXTRACT_DATE,
    overlap_days: int = 14,
) -> DataFrame:
    """Return the sales corrected, voided and added by an extract that overlaps the last load."""
    snapshot = Snapshot(spark, folder)
    covered_period = Period(Period.ending(LAST_LOAD_DATE, overlap_days).first, as_of)
    return corrections.apply_corrections(
        snapshot.working_copy(), snapshot.sale_lines(), covered_period
    )


def reprocess_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Retry the quarantined sale lines after merging the catalog and return each line's outcome."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.working_copy()

    def compute_suggestions() -> DataFrame:
        return materialize(
            suggest_parts(
                snapshot.sale_lines(), snapshot.parts(), snapshot.part_lines()
            )
        )

    with alongside(spark, compute_suggestions) as suggestions_future:
        merge.merge_sales(warehouse, snapshot.sale_lines())
        merge.merge_parts(warehouse, snapshot.part_lines())
        suggestions = suggestions_future.result()
    return retry.retry_quarantine(warehouse, snapshot.sale_lines(), suggestions)


def merge_duplicate_parts(
    spark: SparkSession, folder: str, as_of: date = LAST_LOAD_DATE
) -> DataFrame:
    """Merge duplicate catalog entries and return the changes in value, class and reorder point."""
    warehouse = Snapshot(spark, folder).working_copy()
    settings = PolicySettings(as_of)
    publish.publish_policy(warehouse, settings)
    return duplicates.merge_duplicate_parts(warehouse, settings)


def nightly_refresh(
    spark: SparkSession,
    folder: str,
    as_of: date = LAST_EXTRACT_DATE,
    last_run: date = LAST_LOAD_DATE,
) -> DataFrame:
    """Merge both extracts and return the changes in each part's class and reorder point."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.working_copy()
    with alongside(spark, snapshot.export_extract) as extract_future:
        publish.publish_policy(warehouse, PolicySettings(last_run))
        extract = extract_future.result()
    return runs.nightly_refresh(warehouse, extract, PolicySettings(as_of))


def update_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dimension's lead times after updating them from observed delivery times."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.working_copy()
    changes = merge.update_lead_times(warehouse, snapshot.deliveries())
    return changes.join(warehouse.parts.read(), "part_id").select(
        "part_id", "old_lead_time_days", "lead_time_days", "basis", "delivery_count"
    )


def store_sales_by_month(
    spark: SparkSession, folder: str, as_of: date = LAST_LOAD_DATE
) -> DataFrame:
    """Partition sales by month, overwrite the `as_of` month, and return the window's totals."""
    sales = Snapshot(spark, folder).sales()
    warehouse = Warehouse.temporary(spark)
    warehouse.sales.replace(sales)
    merge.replace_sales_month(warehouse, sales, as_of)
    return aggregate_monthly_sales(
        warehouse.sales_between(PolicySettings(as_of).window_start)
    )


def parse_csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the point-of-sale files, mapping fields by header and flagging malformed records."""
    return files.parse_records(
        Warehouse.temporary(spark), Snapshot(spark, folder).csv_records()
    )


def strict_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return each point-of-sale file's outcome when one invalid record rejects the whole file."""
    snapshot = Snapshot(spark, folder)
    return files.load_files_strict(snapshot.working_copy(), snapshot.csv_records())
