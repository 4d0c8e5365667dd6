"""Tests that report runs validate their inputs before writing and can be resumed."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyloom.cli import JOBS_BY_NAME
from tallyloom.expected_sql import load_expected_sql
from tallyloom.plans.payments import reports
from tallyloom.plans.report_runs import ReportRun
from tallyloom.sources.tables import SchemaMismatchError
from tests.support import assert_same_table, run_sql, write_inputs


def test_resumed_run_recomputes_only_incomplete_report(
    spark, small_dir, output_dir, monkeypatch
):
    def raise_interrupted(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(reports, "frequent_users", raise_interrupted)
        JOBS_BY_NAME["payments_report_run"](spark, small_dir, output_dir)
    existing_markers = set(Path(output_dir).rglob("_COMPLETE"))

    manifest_df = JOBS_BY_NAME["payments_report_run"](spark, small_dir, output_dir)

    new_tables = {
        marker.parent.parent.name
        for marker in set(Path(output_dir).rglob("_COMPLETE")) - existing_markers
    }
    assert new_tables == {"frequent_users", "manifest"}
    assert_same_table(
        manifest_df.toArrow(),
        run_sql(small_dir, load_expected_sql("payments_report_run")),
    )


def test_resume_rejects_changed_settings(spark, output_dir):
    ReportRun(spark, output_dir, as_of=date(2026, 1, 1))
    ReportRun(spark, output_dir, as_of=date(2026, 1, 1))
    with pytest.raises(ValueError, match="use a new location"):
        ReportRun(spark, output_dir, as_of=date(2027, 1, 1))


@pytest.mark.parametrize(
    ("name", "broken_table"),
    [
        ("payments_report_run", "credit_cards"),
        ("sales_report_run", "products"),
        ("survey_report_run", "salary_policies"),
    ],
)
def test_input_schema_mismatch_fails_before_writing(
    spark, tmp_path, output_dir, name, broken_table
):
    input_dir = write_inputs(tmp_path / "input")
    pq.write_table(
        pa.table({"other": [1]}), Path(input_dir) / f"{broken_table}.parquet"
    )
    with pytest.raises(SchemaMismatchError, match=broken_table):
        JOBS_BY_NAME[name](spark, input_dir, output_dir)
    assert not Path(output_dir).exists()
