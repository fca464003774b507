"""Compare Spark results with DuckDB queries over the same snapshot."""

import duckdb
import numpy as np
import pyarrow as pa

from tests.support.snapshots import TABLES


def run_sql(snapshot_dir, query):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{snapshot_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df, snapshot_dir, query):
    """Assert equal columns, types and rows, ignoring row order and floating-point error."""
    actual, expected = df.toArrow(), run_sql(snapshot_dir, query)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"

    exact_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    sort_keys = [(name, "ascending") for name in exact_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.schema.names:
        if name not in exact_columns:
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls in {name}"
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-9, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                pair for pair in pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"{name} differs: got {actual_row}, wanted {expected_row}"
            )
