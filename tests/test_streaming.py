"""Tests that streaming jobs match batch results regardless of arrival order and across restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyloom.cli import JOBS_BY_NAME
from tallyloom.expected_sql import load_expected_sql
from tallyloom.sources.schemas import CARD_TRANSACTIONS, INPUT_TABLES
from tallyloom.sources.store import VersionedTable
from tallyloom.streaming.arrivals import SourceReplacedError, StreamRun
from tallyloom.streaming.sinks import KeyedTable, MonthlyPaymentSink, read_current_rows
from tests.awkward_tables import EDGE_CASE_TABLES, payment
from tests.support import (
    make_arrow_table,
    assert_same_table,
    create_df,
    collect_sorted_rows,
    run_sql,
    write_inputs,
)

STREAMED_TABLES = {
    "stream_transactions_ingest": "card_transactions",
    "stream_daily_revenue": "card_transactions",
    "stream_company_summary": "card_transactions",
    "stream_first_purchases": "card_transactions",
    "stream_candidate_admission": "applications",
    "stream_league_standings": "inbox_lines",
    "stream_posts_merge": "api_calls",
}


class IncrementalInput:
    """An input folder that receives one edge-case table file by file, out of order, with duplicates split across files."""

    def __init__(self, folder, streamed_table):
        self.folder = str(folder)
        self.streamed = streamed_table
        for name in INPUT_TABLES.keys() - {streamed_table}:
            pq.write_table(
                make_arrow_table(name, EDGE_CASE_TABLES[name]),
                folder / f"{name}.parquet",
            )
        (folder / f"{streamed_table}.parquet").mkdir()
        rows = EDGE_CASE_TABLES[streamed_table]
        shuffled_rows = random.Random(5).sample(rows[2:], len(rows) - 2)
        self.files = [shuffled_rows[::2], shuffled_rows[1::2], rows[:2]]

    def deliver(self, *file_indices):
        for index in file_indices:
            staging_path = Path(self.folder, f"{self.streamed}.parquet", ".arriving")
            pq.write_table(
                make_arrow_table(self.streamed, self.files[index]), staging_path
            )
            staging_path.rename(staging_path.with_name(f"{index}.parquet"))


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_recovers_from_written_but_uncommitted_batch(
    spread_spark, tmp_path, output_dir, monkeypatch, name
):
    original_write = StreamRun.write

    def write_and_fail_on_second_batch(run, output, stream_df, write_batch):
        def write_batch_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id == 1:
                raise InterruptedError

        original_write(run, output, stream_df, write_batch_then_fail)

    source = IncrementalInput(tmp_path, STREAMED_TABLES[name])
    source.deliver(0, 1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(StreamRun, "write", write_and_fail_on_second_batch)
        JOBS_BY_NAME[name](spread_spark, source.folder, output_dir)
    source.deliver(2)
    result_df = JOBS_BY_NAME[name](spread_spark, source.folder, output_dir)
    assert_same_table(
        result_df.toArrow(), run_sql(source.folder, load_expected_sql(name))
    )


def test_totals_recover_from_failure_before_payments_are_appended(
    spark, awkward_dir, output_dir, monkeypatch
):
    def raise_interrupted(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(MonthlyPaymentSink, "append", raise_interrupted)
        JOBS_BY_NAME["stream_daily_revenue"](spark, awkward_dir, output_dir, batches=2)
    result_df = JOBS_BY_NAME["stream_daily_revenue"](
        spark, awkward_dir, output_dir, batches=2
    )
    assert_same_table(
        result_df.toArrow(),
        run_sql(awkward_dir, load_expected_sql("stream_daily_revenue")),
    )


def test_single_file_is_replayed_in_micro_batches_and_invalid_rows_are_quarantined(
    spark, awkward_dir, output_dir
):
    JOBS_BY_NAME["stream_candidate_admission"](
        spark, awkward_dir, output_dir, batches=2
    )
    assert (
        len(
            list(
                Path(output_dir, "checkpoints/admitted_candidates/commits").glob(
                    "[0-9]"
                )
            )
        )
        == 2
    )
    rejected_df = read_current_rows(
        VersionedTable(spark, Path(output_dir, "rejected_applications")),
        ["application_id"],
    )
    assert collect_sorted_rows(rejected_df.select("application_id")) == [
        (3,),
        (20,),
        (21,),
        (24,),
    ]


def test_follow_mode_ingests_files_as_they_arrive(spark, tmp_path, output_dir):
    source = IncrementalInput(tmp_path, "card_transactions")
    table = VersionedTable(spark, Path(output_dir, "first_purchases"))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            JOBS_BY_NAME["stream_first_purchases"],
            spark,
            source.folder,
            output_dir,
            follow=True,
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            for file_indices in [(0,), (1, 2)]:
                source.deliver(*file_indices)
                query.processAllAvailable()
                expected = run_sql(
                    source.folder, load_expected_sql("stream_first_purchases")
                )
                assert_same_table(
                    read_current_rows(table, ["user_id"]).toArrow(), expected
                )
        finally:
            query.stop()
    assert future.result().count() == expected.num_rows
    assert any(Path(output_dir, "checkpoints").rglob("*.changelog"))


def make_payments_table(spark, folder):
    """Return a versioned payments table and a function that builds a DataFrame for it from transaction IDs."""

    def make_payments_df(*transaction_ids):
        return spark.createDataFrame(
            make_arrow_table("card_transactions", map(payment, transaction_ids)),
            CARD_TRANSACTIONS,
        )

    return (
        VersionedTable(spark, Path(folder, "card_transactions"), by_month_of="paid_at"),
        make_payments_df,
    )


def test_stream_ingests_table_appends_and_rejects_other_changes(
    spark, tmp_path, output_dir
):
    def ingest_and_collect_ids():
        result_df = JOBS_BY_NAME["stream_transactions_ingest"](
            spark, str(tmp_path), output_dir
        )
        return "".join(sorted(row.transaction_id for row in result_df.collect()))

    table, make_payments_df = make_payments_table(spark, tmp_path)
    table.replace(make_payments_df("a", "b", "x"))
    table.change(make_payments_df("x").select("transaction_id"), make_payments_df("c"))
    assert ingest_and_collect_ids() == "abc"
    make_payments_df("unfinished").write.parquet(f"{table.path}/v000003-added")
    table.append(make_payments_df("d", "x"))
    assert ingest_and_collect_ids() == "abcdx"
    table.change(make_payments_df("a").select("transaction_id"), make_payments_df())
    with pytest.raises(SourceReplacedError):
        ingest_and_collect_ids()
    table.replace(make_payments_df("e"))
    with pytest.raises(SourceReplacedError):
        ingest_and_collect_ids()


def test_follow_mode_ingests_versioned_table_appends(spark, tmp_path, output_dir):
    def wait_for_transaction_count(expected_count):
        deadline = time.monotonic() + 180
        while not (
            totals_table.exists()
            and read_current_rows(totals_table, ["paid_on"]).first().transactions
            == expected_count
        ):
            assert not future.done() and time.monotonic() < deadline
            time.sleep(0.5)

    table, make_payments_df = make_payments_table(spark, tmp_path)
    table.replace(make_payments_df("a"))
    totals_table = VersionedTable(spark, Path(output_dir, "daily_revenue"))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            JOBS_BY_NAME["stream_daily_revenue"],
            spark,
            str(tmp_path),
            output_dir,
            follow=True,
        )
        try:
            wait_for_transaction_count(1)
            table.append(make_payments_df("b", "c"))
            wait_for_transaction_count(3)
        finally:
            while not future.done():
                for query in spark.streams.active:
                    query.stop()
    assert future.result().first().transactions == 3


def test_stream_rejects_replaced_single_file_source(spark, tmp_path, output_dir):
    JOBS_BY_NAME["stream_first_purchases"](
        spark,
        write_inputs(tmp_path / "in", card_transactions=[payment("a")]),
        output_dir,
    )
    replaced_input_dir = write_inputs(
        tmp_path / "in", card_transactions=[payment("a"), payment("b")]
    )
    with pytest.raises(SourceReplacedError, match="card_transactions"):
        JOBS_BY_NAME["stream_first_purchases"](spark, replaced_input_dir, output_dir)


def test_stream_fails_when_output_table_exists_without_checkpoint(
    spark, awkward_dir, output_dir
):
    Path(output_dir, "first_purchases").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="without its checkpoint"):
        JOBS_BY_NAME["stream_first_purchases"](spark, awkward_dir, output_dir)


def test_compaction_preserves_current_rows_and_limits_folders_read(spark, tmp_path):
    batches = [
        [(1, "a", False), (2, "b", False)],
        [(1, "c", False)],
        [(2, None, True)],
        [(3, "d", False)],
    ]
    batch_dfs = [
        create_df(spark, "id int, value string, is_absent boolean", batch)
        for batch in batches
    ]
    table = KeyedTable(
        VersionedTable(spark, tmp_path), ["id"], batch_dfs[0].schema, compact_after=2
    )
    for batch_id, batch_df in enumerate(batch_dfs):
        table.upsert(batch_df, batch_id)
        assert len(table.table.current_folders()) <= 2
    assert collect_sorted_rows(table.read()) == [(1, "c"), (3, "d")]
