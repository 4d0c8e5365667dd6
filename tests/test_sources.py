"""Tests for reading inputs and writing outputs."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyloom.session import (
    map_concurrently,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from tallyloom.sources.csv_files import GROUP_FOLDER_COLUMN, CsvFormat
from tallyloom.sources.store import VersionedTable
from tallyloom.sources.tables import SchemaMismatchError, read_table
from tallyloom.sources.text_files import read_lines
from tests.support import create_df, collect_sorted_rows

EDGE_CASE_TEXTS = [
    "a\rb",
    "a\r\nb",
    "a\nb",
    " é ",
    '"',
    '""',
    "\\",
    'a\\"b',
    "#x",
    "a;b,c",
    "\tq\t",
    " ",
    None,
]


def test_read_table_rejects_missing_columns_and_type_mismatches(spark, tmp_path):
    create_df(spark, "product_id string, price string", []).write.parquet(
        str(tmp_path / "products.parquet")
    )
    with pytest.raises(
        SchemaMismatchError,
        match="product_id should be bigint but is string; product_name .* missing",
    ):
        read_table(spark, str(tmp_path), "products")


def test_versioned_table_supports_append_and_replace(spark, tmp_path):
    table = VersionedTable(spark, tmp_path / "numbers")
    assert not table.exists()
    initial_df = table.replace(spark.range(2))
    table.append(spark.range(5, 6))
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (5,)]
    table.replace(table.read().filter("id > 0"))
    assert collect_sorted_rows(table.read()) == [(1,), (5,)]
    assert collect_sorted_rows(initial_df) == [(0,), (1,)]


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    def write_then_fail(folder):
        spark.range(9).write.parquet(folder)
        raise InterruptedError

    table = VersionedTable(spark, tmp_path / "numbers")
    table.replace(spark.range(1))
    for is_append in (False, True):
        with pytest.raises(InterruptedError):
            table.publish(write_then_fail, is_append)
    assert collect_sorted_rows(table.read()) == [(0,)]
    table.append(spark.range(1, 2))
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={}), "step"
        )


def test_read_lines_preserves_line_numbers_across_input_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    files = {
        "long.txt": [f"línia {index}" * (index % 4) for index in range(1500)],
        "a b+c%.txt": ["", " x "],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    expected = sorted(
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    )
    assert collect_sorted_rows(read_lines(session, tmp_path)) == expected


@pytest.mark.parametrize("csv", [CsvFormat(), CsvFormat(";", "latin1")])
def test_csv_round_trip_preserves_edge_case_text(spark, tmp_path, csv):
    source_df = create_df(
        spark,
        "text string, id int",
        [(text, index) for index, text in enumerate(EDGE_CASE_TEXTS)],
    )
    csv.write(source_df, tmp_path / "csv")
    assert collect_sorted_rows(
        csv.read_inferred(spark, tmp_path / "csv")
    ) == collect_sorted_rows(source_df)
    assert " é ".encode(csv.charset) in b"".join(
        map(Path.read_bytes, (tmp_path / "csv").glob("*.csv"))
    )


def test_csv_read_fails_on_schema_mismatch(spark, tmp_path):
    (tmp_path / "numbers.csv").write_text("id\nseven\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        CsvFormat().read(spark, tmp_path, spark.range(0).schema).collect()


def test_write_by_group_creates_one_csv_partition_per_group(spark, tmp_path):
    groups = [None, "", "no_group", "Grup A", "grup a", "Grup_A", "../é", "x" * 500]
    source_df = create_df(spark, "id int, team string", enumerate(groups))
    CsvFormat().write_by_group(source_df, "team", tmp_path / "csv")
    result_df = CsvFormat().read_by_group(spark, tmp_path / "csv", source_df.schema)
    assert result_df.select(F.lower(GROUP_FOLDER_COLUMN)).distinct().count() == len(
        groups
    )
    assert collect_sorted_rows(result_df.select("id", "team")) == [
        (index, group or None) for index, group in enumerate(groups)
    ]


def test_scratch_scope_cleans_up_only_its_own_folders(spark):
    unscoped_path = Path(create_scratch_folder(spark, "outside").removeprefix("file:"))
    with scratch_scope(spark):
        scoped_folders = map_concurrently(
            spark, lambda label: create_scratch_folder(spark, label), ["one", "two"]
        )
        scoped_paths = [Path(folder.removeprefix("file:")) for folder in scoped_folders]
        assert all(map(Path.exists, scoped_paths))
    assert unscoped_path.exists() and not any(map(Path.exists, scoped_paths))
