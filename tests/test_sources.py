"""Tests for tables, CSV files, databases and scratch storage."""

import random
from datetime import date
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from sparekeep import schemas
from sparekeep.errors import (
    CommitConflictError,
    ExportError,
    SourceError,
    SparekeepError,
)
from sparekeep.plans.export import export_tables
from sparekeep.plans.merge import replace_sales_month
from sparekeep.sources.csv import read_csv, write_csv
from sparekeep.sources.databases import CatalogDatabase, JdbcDatabase, ParquetFolder
from sparekeep.sources.records import read_file_paths, read_records
from sparekeep.sources.scratch import materialize, create_scratch_folder, scratch_scope
from sparekeep.sources.table import Partitioning, Table
from tests.support.crashes import crashing_at
from tests.support.frames import frame, collect_sorted, sales_frame
from tests.support.sessions import configured
from tests.support.snapshots import EDGE_CASE_TEXTS

ID_SCHEMA = schemas.table_schema(id=schemas.LONG)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, tmp_path / "with space", ID_SCHEMA)


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_write_leaves_table_unchanged_and_needs_no_cleanup(spark, table, write):
    table.append(spark.range(2), {"step": 1})
    failing_df = spark.range(0, 100, numPartitions=4).filter(
        F.assert_true(F.col("id") < 99).isNull()
    )
    with pytest.raises(Exception, match="is not true"):
        write(table, failing_df, {"step": 2})
    assert (collect_sorted(table.read()), table.properties()) == (
        [(0,), (1,)],
        {"step": 1},
    )
    table.append(spark.range(2, 3))
    assert table.read().count() == 3


def test_reads_are_snapshot_isolated(spark, table):
    table.replace(spark.range(1))
    snapshot_df = table.read()
    table.replace(spark.range(5, 7))
    assert (collect_sorted(snapshot_df), collect_sorted(table.read())) == (
        [(0,)],
        [(5,), (6,)],
    )


def test_concurrent_write_raises_commit_conflict(spark, table, monkeypatch):
    def save_with_concurrent_commit(*args):
        Table._save(table, *args)
        Table(spark, table.location, ID_SCHEMA).append(spark.range(7, 8))

    monkeypatch.setattr(table, "_save", save_with_concurrent_commit)
    with pytest.raises(CommitConflictError):
        table.append(spark.range(1))
    assert collect_sorted(table.read()) == [(7,)]


def test_adopted_files_are_referenced_but_never_modified(spark, table, tmp_path):
    source_dir = tmp_path / "source"
    spark.range(3).write.parquet(str(source_dir))
    original_files = sorted(source_dir.iterdir())
    table.adopt(str(source_dir))
    table.replace(table.read().filter("id > 0"))
    assert (table.read().count(), sorted(source_dir.iterdir())) == (2, original_files)


def test_compaction_merges_small_appends_and_skips_large_ones(spark, table):
    table.append(spark.range(100, 50_100, numPartitions=1))
    (large_file,) = table.read().inputFiles()
    for number in range(10):
        table.append(spark.range(number, number + 1, numPartitions=1))
        table.merge_small_writes(lambda df: df.coalesce(1))
    assert (
        large_file in table.read().inputFiles() and len(table.read().inputFiles()) < 7
    )
    assert table.read().count() == 50_010


def test_compaction_merges_appends_within_their_partition(spark, tmp_path):
    spark.range(2).write.parquet(f"{tmp_path}/earlier")
    table = Table(
        spark, tmp_path / "table", ID_SCHEMA, Partitioning("odd", "id % 2"), key="id"
    )
    table.adopt(f"{tmp_path}/earlier")
    table.append(spark.range(3, 4), {"step": 1})
    original_files = set(table.read().inputFiles())
    for number in range(10, 28, 2):
        table.append(spark.range(number, number + 1))
        table.merge_small_writes()
    current_files = set(table.read().inputFiles())
    assert original_files < current_files and len(current_files - original_files) < 6
    assert collect_sorted(table.read()) == [
        (number,) for number in (0, 1, 3, *range(10, 28, 2))
    ]
    assert collect_sorted(table.read(lambda partition: partition == "1")) == [
        (0,),
        (1,),
        (3,),
    ]
    assert (table.highest_key(), table.properties()["step"]) == (26, 1)


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(spark, tmp_path):
    table = Table(spark, tmp_path / "table", ID_SCHEMA, Partitioning("odd", "id % 2"))
    table.append(spark.range(2))
    table.append(spark.range(2, 5000))
    with crashing_at("table"):
        table.merge_small_writes()
    assert table.read().count() == 5000
    table.merge_small_writes()
    assert (table.read().count(), len(table.read().inputFiles())) == (5000, 2)


def test_rejects_location_with_glob_characters(spark, tmp_path):
    with pytest.raises(SourceError, match="pattern"):
        Table(spark, tmp_path / "copy[1]", ID_SCHEMA)


def test_partition_values_support_special_characters(spark, tmp_path):
    table = Table(
        spark, tmp_path, ID_SCHEMA, Partitioning("label", "concat('a/b: 5% *', id)")
    )
    table.append(spark.range(3))
    table.replace_partitions(spark.range(0), {"a/b: 5% *1"})
    assert collect_sorted(table.read()) == [(0,), (2,)]
    with pytest.raises(ValueError, match="outside"):
        table.replace_partitions(spark.range(3), {"a/b: 5% *1"})


def test_month_overwrite_and_range_read_skip_other_partitions(spark, warehouse):
    days = ["2025-10-31", "2025-11-01", "2025-11-30", "2025-12-01"]
    warehouse.sales.replace(sales_frame(spark, [(1, day, 1) for day in days]))
    original_files = set(warehouse.sales.read().inputFiles())
    corrected_df = sales_frame(spark, [(1, day, 2) for day in days])
    replace_sales_month(warehouse, corrected_df, date(2025, 12, 9))
    replaced_files = original_files - set(warehouse.sales.read().inputFiles())
    assert {Path(file).parent.name for file in replaced_files} == {"month=2025-12-01"}
    (unused_folder,) = warehouse.sales.unused_folders()
    assert all(unused_folder in file for file in replaced_files)

    recent_sales_df = warehouse.sales_between(date(2025, 11, 30))
    assert collect_sorted(recent_sales_df, "sale_date", "quantity") == [
        (days[2], "1.00"),
        (days[3], "2.00"),
    ]
    assert not any("2025-10" in file for file in recent_sales_df.inputFiles())


@pytest.mark.parametrize("columns", [["text"], ["text", "id"], ["id", "text"]])
def test_csv_round_trip_is_lossless(spark, tmp_path, columns):
    texts = [*EDGE_CASE_TEXTS, None, "007", "\0a\0", "\u2028", "x" * 100_000]
    df = frame(
        spark,
        "id string, text string",
        [(str(i), text) for i, text in enumerate(texts)],
    )
    path = write_csv(df.select(columns), tmp_path, "rows.csv")
    assert collect_sorted(read_csv(spark, path)) == collect_sorted(df, *columns)


@pytest.mark.parametrize("header", ["\ufeffA,B", '\ufeff"A","B"', "A,B"])
def test_read_csv_handles_bom_and_crlf(spark, tmp_path, header):
    (tmp_path / "x.csv").write_bytes(f"{header}\r\n1,é\r\n".encode())
    assert collect_sorted(read_csv(spark, str(tmp_path / "x.csv")), "A", "B") == [
        ("1", "é")
    ]


def test_record_ids_are_sequential_across_files_and_splits(spark, tmp_path):
    for suffix, numbers in {
        "2": range(1, 40),
        "10": range(40, 900),
        "11": range(900, 950),
    }.items():
        (tmp_path / f"sales-{suffix}.csv").write_text("\n".join(map(str, numbers)))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        records = collect_sorted(
            read_records(spark, str(tmp_path)), "record_id", "record_text"
        )
    assert records == [(number, str(number)) for number in range(1, 950)]


def test_multiline_records_are_preserved_across_splits(spark, tmp_path):
    sample_records = [
        "1,2",
        '"a\r\nb",2',
        '1/2",x',
        '"ends\n",y',
        '"a\n\n""b""\nc","d\ne"',
        "",
        '"",""',
    ]
    records_by_file = {
        name: random.Random(name).choices(sample_records, k=150)
        for name in ("a.csv", "b.csv")
    }
    records_by_file["a.csv"].append('"cut off')
    for name, records in records_by_file.items():
        (tmp_path / name).write_bytes(
            "".join(f"{record}\r\n" for record in records).encode()
        )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        records = read_records(spark, str(tmp_path))
    records_with_path_df = records.join(
        read_file_paths(spark, str(tmp_path)), "file_id"
    )
    sorted_rows = collect_sorted(
        records_with_path_df, "record_id", "path", "record_text"
    )
    actual = [(Path(path).name, text) for _, path, text in sorted_rows]
    assert actual == [
        (name, record)
        for name, records in records_by_file.items()
        for record in records
    ]


def test_read_csv_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_text("A,B\n1,2\n")
    (tmp_path / "2.csv").write_text("B,A\n2,1\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path)).collect()


def test_export_overwrites_old_extracts_and_fails_fast(spark, tmp_path):
    source_dir = tmp_path / "source"
    output_dir = tmp_path / "output"
    for name in "ac":
        spark.range(2).write.parquet(str(source_dir / f"{name}.parquet"))
    export_tables(ParquetFolder(spark, str(source_dir)), str(output_dir), ["a"])
    manifest_df = export_tables(
        ParquetFolder(spark, str(source_dir)), str(output_dir), ["a"]
    )
    assert collect_sorted(manifest_df) == [("a", "id", 2, 2, None)]

    (source_dir / "b.parquet").write_text("a corrupt table, made up for the test")
    with pytest.raises(ExportError, match="table b"):
        export_tables(ParquetFolder(spark, str(source_dir)), str(output_dir))
    assert [path.name for path in output_dir.glob("*.csv")] == ["a.csv"]


def test_export_discovers_tables_in_catalog_database(spark, tmp_path):
    spark.sql("CREATE DATABASE legacy")
    spark.range(3).selectExpr("'ab' AS code").write.saveAsTable("legacy.parts")
    manifest_df = export_tables(CatalogDatabase(spark, "legacy"), str(tmp_path))
    assert collect_sorted(manifest_df) == [("parts", "code", 3, 3, 6)]


def test_missing_source_error_includes_source_name(spark, tmp_path):
    missing_folder = ParquetFolder(spark, str(tmp_path / "nowhere"))
    for source in (missing_folder, CatalogDatabase(spark, "nowhere")):
        with pytest.raises(SourceError, match="nowhere"):
            export_tables(source, str(tmp_path))


def test_jdbc_read_is_partitioned_by_column_bounds():
    mock_spark = MagicMock()
    mock_load = mock_spark.read.format().options().load
    mock_load().first.return_value = (3, 900)
    # The JDBC URL is a placeholder.
    JdbcDatabase(mock_spark, "jdbc:example:shop", split_columns={"sales": "id"}).read(
        "sales"
    )
    mock_load.assert_called_with(
        dbtable='"public"."sales"',
        partitionColumn="id",
        lowerBound=3,
        upperBound=900,
        numPartitions=16,
    )


def test_jdbc_replace_truncates_to_preserve_table_definition():
    mock_df = MagicMock()
    # The JDBC URL is a placeholder.
    JdbcDatabase(MagicMock(), "jdbc:example:shop", batch_rows=500).replace(
        "policy", mock_df
    )
    expected_options = {"mode": "overwrite", "truncate": True, "batchsize": 500}
    options = mock_df.write.save.call_args.kwargs
    assert (
        options.items() >= expected_options.items()
        and options["dbtable"] == '"public"."policy"'
    )


def test_scratch_scope_deletes_only_data_created_within_it(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_folder = create_scratch_folder(spark)
        assert scoped_folder.exists()
    assert not scoped_folder.exists()
    assert unscoped_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(SparekeepError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark)
