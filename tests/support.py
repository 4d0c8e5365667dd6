"""Helpers for building small test inputs and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.sources.schemas import INPUT_TABLES
from tallyloom.sources.store import Outputs


def make_arrow_table(table_name, rows):
    """Build an Arrow table from dicts using the input table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[table_name]))


def write_inputs(folder, **tables):
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    Path(folder).mkdir(exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            Path(folder) / f"{name}.parquet",
        )
    return str(folder)


def make_file_lines(feed, file_name, *lines):
    """Build the ``inbox_lines`` rows for one file."""
    return [
        {
            "feed": feed,
            "file_name": f"{feed}/{file_name}",
            "line_no": line_no,
            "line_text": line,
        }
        for line_no, line in enumerate(lines, start=1)
    ]


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_sorted_rows(df):
    """Collect the rows of a DataFrame as a sorted list of tuples."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def read_output_table(spark, output_dir, table_name):
    """Read a table written by a job."""
    return Outputs(spark, output_dir).table(table_name).read()


def run_sql(input_dir, sql):
    """Run DuckDB SQL over an input directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(input_dir) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual, expected, ordered=False):
    """Assert that two Arrow tables have the same columns, types and rows, within floating-point tolerance."""
    assert [(f.name, str(f.type)) for f in actual.schema] == [
        (f.name, str(f.type)) for f in expected.schema
    ]
    actual_rows, expected_rows = (
        [tuple(row.values()) for row in table.to_pylist()]
        for table in (actual, expected)
    )
    if not ordered:
        actual_rows.sort(key=_sort_key)
        expected_rows.sort(key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _values_match(own, other):
    if isinstance(own, float) and isinstance(other, float):
        return math.isclose(own, other, rel_tol=1e-9, abs_tol=1e-13) or (
            math.isnan(own) and math.isnan(other)
        )
    return own == other


def _sort_key(row):
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]
