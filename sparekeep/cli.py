"""Run the library's jobs from the command line."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from sparekeep import schemas
from sparekeep.errors import SparekeepError
from sparekeep.functions.dates import month_ends
from sparekeep.plans import export, files, load, merge, publish, runs
from sparekeep.registry import named_queries
from sparekeep.session import build_session
from sparekeep.settings import ExtractLayout, PolicySettings
from sparekeep.sources.csv import write_csv
from sparekeep.sources.databases import CatalogDatabase, JdbcDatabase, ParquetFolder
from sparekeep.sources.extract import Extract
from sparekeep.sources.records import read_file_paths, read_records
from sparekeep.sources.scratch import materialize
from sparekeep.sources.warehouse import Warehouse
from sparekeep.streaming.demand import daily_demand_job, policy_job, weekly_revenue_job
from sparekeep.streaming.ingest import catalog_job, sales_load_job
from sparekeep.streaming.job import read_file_stream
from sparekeep.streaming.workshop import lift_board_job

_MAX_DISPLAY_ROWS = 40

# Maps each table that a standalone stream can maintain to its input schema and job factory.
_STREAMS = {
    "live_sales": (schemas.SALE_LINES, sales_load_job),
    "live_catalog": (schemas.PART_LINES, catalog_job),
    "daily_demand": (schemas.FACT_SALES, daily_demand_job),
    "live_policy": (schemas.FACT_SALES, policy_job),
    "weekly_revenue": (schemas.FACT_SALES, weekly_revenue_job),
    "lift_board": (schemas.LIFT_EVENTS, lift_board_job),
}


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("sparekeep").setLevel(logging.INFO)
    try:
        args.run(build_session(master=args.master), args)
    except SparekeepError as error:
        print(f"sparekeep: {error}", file=sys.stderr)
        return 1
    return 0


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a legacy system's tables as CSV extracts, with a manifest of their columns."""
    if args.source.startswith("jdbc:"):
        source = JdbcDatabase(spark, args.source, **args.jdbc)
    elif args.source.startswith("catalog:"):
        source = CatalogDatabase(spark, args.source.removeprefix("catalog:"))
    else:
        source = ParquetFolder(spark, args.source)
    manifest = materialize(export.export_tables(source, args.extract, args.tables))
    _show_preview(
        manifest, whole=write_csv(manifest, f"{args.extract}/manifest", "columns.csv")
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append both extracts to the warehouse."""
    warehouse = Warehouse(spark, args.warehouse)
    extract = _build_extract(spark, args)
    print(
        json.dumps(load.load_warehouse(warehouse, extract, args.load_id, args.strict))
    )


def _load_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load point-of-sale files, accepting or rejecting each file atomically."""
    warehouse = _open_existing_warehouse(spark, args)
    layout = ExtractLayout(**args.layout)
    file_loads = files.load_files_strict(
        warehouse,
        read_records(spark, args.files, **layout.csv_options),
        layout.sale_columns,
        layout.date_formats,
        layout.sep,
        read_file_paths(spark, args.files),
    )
    _show_preview(file_loads.groupBy("status").count().orderBy("status"))
    print("The command file-status lists every file.")


def _list_file_status(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the load status of every submitted sales file as JSON lines."""
    file_loads = (
        _open_existing_warehouse(spark, args)
        .file_loads.read()
        .orderBy("offered_at", "path")
    )
    for row in file_loads.drop("file_id", "content").toLocalIterator():
        print(json.dumps(row.asDict(), default=str))


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the policy table in a relational database with the published policy."""
    policy = _open_existing_warehouse(spark, args).policy.read()
    if policy.isEmpty():
        raise SparekeepError("There is no published policy; run analyse first.")
    JdbcDatabase(spark, args.url, **args.jdbc).replace("inventory_policy", policy)


def _analyse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the policy and write the report."""
    publish.analyse(_open_existing_warehouse(spark, args), _build_policy_settings(args))


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load and analyse in a single run."""
    warehouse = Warehouse(spark, args.warehouse)
    extract = _build_extract(spark, args)
    results = runs.load_and_analyse(
        warehouse, extract, _build_policy_settings(args), args.load_id, args.strict
    )
    print(json.dumps(results))


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge overlapping extracts into the warehouse and rerun the analysis."""
    warehouse = Warehouse(spark, args.warehouse)
    extract = _build_extract(spark, args)
    changes = runs.nightly_refresh(warehouse, extract, _build_policy_settings(args))
    _show_preview(changes.groupBy("movement").count().orderBy("movement"))


def _store_policy_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill policy snapshots for every month end of a year."""
    settings = PolicySettings(window_days=args.window_days, z=args.z)
    publish.backfill_history(
        _open_existing_warehouse(spark, args), month_ends(args.year), settings
    )


def _update_lead_times(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the parts dimension's lead times with observed delivery times."""
    deliveries = spark.read.parquet(args.deliveries)
    changes = merge.update_lead_times(_open_existing_warehouse(spark, args), deliveries)
    _show_preview(changes.groupBy("basis").count().orderBy("basis"))


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a table from the Parquet files that arrive in a folder."""
    schema, job_factory = _STREAMS[args.table]
    options = (
        {"settings": lambda: _build_policy_settings(args)}
        if job_factory is policy_job
        else {}
    )
    stream_df = read_file_stream(spark, args.inbox, schema)
    warehouse = _open_existing_warehouse(spark, args)
    job = job_factory(stream_df, warehouse, **options)
    if args.every:
        job.start(processingTime=args.every).awaitTermination()
    else:
        job.catch_up()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a folder of Parquet tables."""
    query = named_queries()[args.name]
    date_kwargs = {"as_of": args.as_of} if args.as_of else {}
    if date_kwargs and "as_of" not in inspect.signature(query).parameters:
        raise SparekeepError(f"{args.name} doesn't depend on a date.")
    result_df = query(spark, args.snapshot, **date_kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _show_preview(result_df)


def _open_existing_warehouse(
    spark: SparkSession, args: argparse.Namespace
) -> Warehouse:
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.location.require()
    return warehouse


def _build_extract(spark: SparkSession, args: argparse.Namespace) -> Extract:
    return Extract(spark, args.extract, ExtractLayout(**args.layout))


def _build_policy_settings(args: argparse.Namespace) -> PolicySettings:
    return PolicySettings(args.as_of or date.today(), args.window_days, args.z)


def _show_preview(df: DataFrame, whole: str | None = None) -> None:
    """Print the first rows and, if given, the path of the full output (`whole`)."""
    df.show(_MAX_DISPLAY_ROWS, truncate=False)
    if whole:
        print(f"All rows are in {whole}")


def _read_json_file(path: str) -> dict:
    try:
        return json.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


_ARGUMENTS = {
    "source": {"help": "folder of Parquet tables, catalog:<database>, or a JDBC URL"},
    "extract": {"help": "folder of the CSV extracts"},
    "files": {"help": "folder of sales CSV files"},
    "warehouse": {"help": "location of the warehouse"},
    "snapshot": {"help": "folder that holds the tables as <name>.parquet"},
    "deliveries": {"help": "Parquet table of purchase lines"},
    "url": {"help": "JDBC URL of the database"},
    "year": {"type": int},
    "table": {"choices": _STREAMS},
    "inbox": {"help": "folder in which the files arrive"},
    "name": {
        "choices": named_queries(),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "--tables": {"nargs": "+", "help": "tables to export (default: all)"},
    "--jdbc": {
        "type": _read_json_file,
        "default": {},
        "help": "JSON file of JdbcDatabase fields",
    },
    "--layout": {
        "type": _read_json_file,
        "default": {},
        "help": "JSON file of ExtractLayout fields",
    },
    "--load-id": {"help": "name of the load; give a stopped load's name to finish it"},
    "--strict": {
        "action": "store_true",
        "help": "refuse a table that has any invalid line",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "date of the analysis, as YYYY-MM-DD",
    },
    "--window-days": {
        "type": int,
        "default": PolicySettings.window_days,
        "help": "days analysed",
    },
    "--z": {"type": float, "default": PolicySettings.z, "help": "service-level factor"},
    "--every": {
        "help": "keep running, with batches this far apart, such as '1 minute'"
    },
    "--output": {"help": "write the whole result to this new Parquet folder"},
}
_POLICY_ARGS = ("--as-of", "--window-days", "--z")
_LOAD_ARGS = ("extract", "warehouse", "--layout", "--load-id", "--strict")
_COMMANDS = {
    "export": (_export, ("source", "extract", "--tables", "--jdbc")),
    "load": (_load, _LOAD_ARGS),
    "load-files": (_load_files, ("files", "warehouse", "--layout")),
    "file-status": (_list_file_status, ("warehouse",)),
    "analyse": (_analyse, ("warehouse", *_POLICY_ARGS)),
    "publish": (_publish, ("warehouse", "url", "--jdbc")),
    "run": (_run, (*_LOAD_ARGS, *_POLICY_ARGS)),
    "refresh": (_refresh, ("extract", "warehouse", "--layout", *_POLICY_ARGS)),
    "history": (_store_policy_history, ("warehouse", "year", "--window-days", "--z")),
    "lead-times": (_update_lead_times, ("deliveries", "warehouse")),
    "stream": (_run_stream, ("table", "inbox", "warehouse", "--every", *_POLICY_ARGS)),
    "query": (_run_query, ("name", "snapshot", "--as-of", "--output")),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sparekeep", description=__doc__)
    parser.add_argument("--master", help="Spark master (default: that of spark-submit)")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser
