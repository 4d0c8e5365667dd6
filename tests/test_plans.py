"""Tests for the physical plan properties that determine how the jobs scale to large inputs."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tallyloom.cli import JOBS_BY_NAME
from tallyloom.operators.integrity import find_key_violations
from tallyloom.plans.payments import star_schema
from tallyloom.plans.scoring import candidates, triage
from tallyloom.sources.store import VersionedTable
from tallyloom.sources.tables import read_table
from tallyloom.sources.text_files import read_feed


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def scans_of(spark, monkeypatch):
    """Return a function that counts scans of matching paths across Parquet writes, collect() and isEmpty() calls."""
    scanned_paths, df_class = [], type(spark.range(0))

    def spy_on(cls, action, get_df):
        original_method = getattr(cls, action)

        def record_scans(self, *args, **kwargs):
            leaves = get_df(self)._jdf.queryExecution().optimizedPlan().collectLeaves()
            tables = [
                leaf
                for leaf in map(leaves.apply, range(leaves.size()))
                if leaf.nodeName() == "LogicalRelation"
            ]
            scanned_paths.extend(
                [
                    table.relation().location().rootPaths().head().toString()
                    for table in tables
                ]
            )
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(cls, action, record_scans)

    spy_on(DataFrameWriter, "parquet", lambda writer: writer._df)
    for action in ("collect", "isEmpty"):
        spy_on(df_class, action, lambda df: df)
    return lambda pattern: sum(bool(re.search(pattern, path)) for path in scanned_paths)


def test_deduplication_reads_only_required_columns(spark, small_dir, plan_of):
    plan = plan_of(JOBS_BY_NAME["top_users_by_revenue"](spark, small_dir))
    assert (
        "ReadSchema: struct<transaction_id:string,amount:decimal(18,2),user_id:bigint>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(user_id)]" in plan
    assert "TakeOrderedAndProject" in plan


def test_queues_are_sorted_without_extra_range_partitioning(
    spread_spark, small_dir, plan_of
):
    queues_df = triage.build_queues(read_feed(spread_spark, small_dir, "triage", None))
    plan = plan_of(queues_df)
    assert "rangepartitioning" not in plan and "SortMergeJoin" not in plan
    ranks = [(row.file_name, row.place) for row in queues_df.collect()]
    assert len(ranks) > 50 and ranks == sorted(set(ranks))


def test_reports_on_loaded_table_skip_deduplication(
    spark, awkward_dir, output_dir, plan_of
):
    JOBS_BY_NAME["payments_csv_load"](spark, awkward_dir, output_dir)
    assert "transaction_id" not in plan_of(
        JOBS_BY_NAME["top_users_by_revenue"](spark, output_dir)
    )


def test_date_filter_prunes_month_partitions(spark, awkward_dir, output_dir):
    JOBS_BY_NAME["payments_star_load"](
        spark, awkward_dir, output_dir, database="by_month"
    )
    pruned_files = list(
        Path(output_dir, "card_transactions").glob("*/*=2020-0[2-9]/*.parquet")
    )
    for file in pruned_files:
        # Deliberately corrupt the file so the job fails if its partition is read.
        file.write_bytes(b"not Parquet")
    rows = JOBS_BY_NAME["amounts_in_range_on_dates"](spark, output_dir).collect()
    assert pruned_files and [row.transaction_id for row in rows] == [
        "last-second",
        "A7-C-copied",
    ]


def test_key_audit_compares_full_rows_only_for_violating_keys(spark, small_dir):
    violations_df = find_key_violations(
        read_table(spark, small_dir, "api_calls"), "call_id"
    )
    plan = violations_df._jdf.queryExecution().executedPlan().toString()
    semi_join_subplan = plan[plan.index("LeftSemi") :]
    assert not re.search("Exchange.*response_body", semi_join_subplan)


def test_all_four_fact_keys_are_checked_in_one_scan(spark, small_dir, plan_of):
    facts_df = read_table(spark, small_dir, "card_transactions")
    dimensions = star_schema.read_dimensions(spark, small_dir)
    assert (
        plan_of(star_schema.find_fact_key_violations(facts_df, dimensions)).count(
            "card_transactions.parquet"
        )
        == 1
    )


def test_refresh_with_large_dimensions_avoids_redundant_scans(
    spread_spark, awkward_dir, output_dir, scans_of
):
    JOBS_BY_NAME["payments_star_refresh"](
        spread_spark, awkward_dir, output_dir, database="scanned"
    ).collect()
    # One scan each for the audit, the existing IDs, the hot keys and the result.
    assert scans_of("/card_transactions/v") == 4
    # Per dimension, one scan each for the quarantine, the row origins and the new rows.
    assert scans_of("/lines-") == 3 * len(star_schema.DIMENSION_KEYS)


def test_upsert_matches_ids_once_and_shuffles_changes_once(
    spread_spark, awkward_dir, monkeypatch, scans_of
):
    original_change = VersionedTable.change
    merged_dfs = []
    monkeypatch.setattr(
        VersionedTable,
        "change",
        lambda *args: merged_dfs.append(args[-1]) or original_change(*args),
    )
    JOBS_BY_NAME["transactions_upsert"](spread_spark, awkward_dir)
    assert scans_of("/touched-") and not scans_of("/known-keys-")
    [merged_df] = merged_dfs
    merged_df.collect()
    plan = merged_df._jdf.queryExecution().executedPlan().toString()
    assert re.search("ReusedExchange.*amount", plan)


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("amounts_in_range_on_dates", "GreaterThan(amount,350.00)"),
        ("amounts_in_range_on_dates", "GreaterThanOrEqual(paid_at,2015-04-19"),
        ("league_extremes", "EqualTo(feed,matches)"),
        ("catalog_first_resource", "EqualTo(endpoint,package_show)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, small_dir, plan_of, name, pushed):
    assert pushed in plan_of(JOBS_BY_NAME[name](spark, small_dir))


@pytest.mark.parametrize(
    "name", ["api_response_audit", "api_field_inventory", "catalog_first_resource"]
)
def test_json_body_is_validated_once(spark, small_dir, plan_of, name):
    assert plan_of(JOBS_BY_NAME[name](spark, small_dir)).count(',"end of ') == 1


def test_candidate_ranking_applies_group_limit_before_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(candidates.ranking(read_table(spark, small_dir, "applications")))
    assert "row_number(), 10, Partial" in plan
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1


@pytest.mark.parametrize(
    "name",
    [
        "user_revenue_concentration",
        "amount_box_by_hour",
        "first_purchase_flags",
        "product_acquisition",
    ],
)
def test_plan_has_no_unscalable_operators_or_python_udfs(
    spark, small_dir, plan_of, name
):
    plan = plan_of(JOBS_BY_NAME[name](spark, small_dir))
    assert not re.search(
        "SinglePartition|percentile|collect_list|Cartesian|NestedLoop|EvalPython", plan
    )
