"""Example-based tests for the scoring rules. The people and access codes are synthetic test data."""

from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyloom.operators.integrity import KeyViolation
from tallyloom.plans.leagues import jobs as leagues
from tallyloom.plans.scoring import jobs
from tallyloom.plans.scoring.clients import ShopperBehaviour, RiskTier
from tests.awkward_tables import make_application, make_client
from tests.support import (
    make_file_lines,
    collect_sorted_rows,
    read_output_table,
    write_inputs,
)


def test_quota_admits_earliest_valid_applications(spark, tmp_path, output_dir):
    applications = [
        make_application(1, 7, 2, 1, 1, 1),
        make_application(2, 7, 5, 7, 3, 2),
        make_application(3, 7, 4, 2, 2, 2),
        make_application(4, 7, 2, 2, 2, 1),
        make_application(5, 7, 8, 2, 3, 3),
    ]
    decisions_df = jobs.candidate_selection(
        spark, write_inputs(tmp_path, applications=applications), output_dir, quota=3
    )
    assert collect_sorted_rows(decisions_df.drop("vacancy_id")) == [
        (1, "admitted", None, 6, "No prioritat", 3),
        (2, "invalid", "language_level", None, None, None),
        (3, "admitted", None, 12, "Prioritat alta", 1),
        (4, "admitted", None, 8, "Candidat/da adequat/da", 2),
        (5, "over_quota", None, None, None, None),
    ]
    assert [
        row.application_id
        for row in read_output_table(spark, output_dir, "candidate_ranking").collect()
    ] == [3, 4, 1]
    assert collect_sorted_rows(
        read_output_table(spark, output_dir, "invalid_applications").select(
            "application_id"
        )
    ) == [(2,)]


def test_cart_risk_multiplies_age_and_behaviour_factors(spark, tmp_path):
    shoppers = [("18-25", 4), ("26-40", 3), ("41-60", 1), ("60+", 3)]
    profiles = [
        make_client(n, n, age_group=group, behaviour_code=code)
        for n, (group, code) in enumerate(shoppers)
    ]
    risks_df = jobs.cart_abandonment_risk(
        spark, write_inputs(tmp_path, client_profiles=profiles)
    )
    assert collect_sorted_rows(risks_df.select("place", "risk")) == list(
        enumerate(map(Decimal, ["1.08", ".75", ".525", ".2125"]), 1)
    )


def test_rule_tables_can_be_overridden_and_unmatched_rows_are_quarantined(
    spark, tmp_path, output_dir
):
    profiles = [
        make_client(1, 1, age=42, behaviour_code=9, insurance_code=9),
        make_client(2, 2),
    ]
    input_dir = write_inputs(tmp_path, client_profiles=profiles)
    behaviours = {9: ShopperBehaviour("Wish list", Decimal("0.5"))}
    tiers = {9: RiskTier("Trial", Decimal(120), Decimal(0))}
    risks_df = jobs.cart_abandonment_risk(
        spark, input_dir, output_dir, behaviours=behaviours, age_factors={"26-40": 3}
    )
    prices_df = jobs.insurance_pricing(spark, input_dir, output_dir, tiers=tiers)
    assert collect_sorted_rows(risks_df.select("segment", "risk")) == [
        ("Wish list", Decimal("1.5"))
    ]
    assert collect_sorted_rows(prices_df.select("category", "price")) == [
        ("Trial", Decimal("170.40"))
    ]
    for table, reason in [
        ("cart_risks_quarantine", "unknown_behaviour"),
        ("insurance_quarantine", "unknown_tier"),
    ]:
        assert collect_sorted_rows(
            read_output_table(spark, output_dir, table).select("client_id", "reason")
        ) == [(2, reason)]


@pytest.mark.parametrize("job", [jobs.cart_abandonment_risk, jobs.insurance_pricing])
def test_strict_mode_fails_on_unknown_code_before_writing(
    spark, awkward_dir, output_dir, job
):
    with pytest.raises(KeyViolation, match="10"):
        job(spark, awkward_dir, output_dir, strict=True)
    assert not Path(output_dir).exists()


def test_strict_pricing_excludes_null_age_without_failing(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path, client_profiles=[make_client(1, 1), make_client(2, 2, age=None)]
    )
    assert jobs.insurance_pricing(spark, input_dir, strict=True).count() == 1


def test_prices_are_written_in_rank_order_across_files(
    spread_spark, small_dir, output_dir
):
    jobs.insurance_pricing(spread_spark, small_dir, output_dir)
    files = sorted(Path(output_dir, "insurance_prices").rglob("*.parquet"))
    ranks = [
        rank for file in files for rank in pq.read_table(file)["place"].to_pylist()
    ]
    assert len(files) > 1
    assert ranks == list(range(1, len(ranks) + 1))


def test_triage_uses_custom_weights_and_quarantines_malformed_lines(
    spark, tmp_path, output_dir
):
    lines = make_file_lines(
        "triage",
        "queue",
        "A|45|tos",
        "B|old|tos",
        "C|33|Mareo Fuerte , mareo_fuerte",
        "D|9|fatiga",
    )
    input_dir = write_inputs(tmp_path, inbox_lines=lines)
    queue_df = jobs.patient_triage(
        spark, input_dir, output_dir, weights={"mareo_fuerte": 2}
    )
    assert collect_sorted_rows(queue_df.select("place", "patient_name", "risk")) == [
        (1, "C", 4),
        (2, "A", 0),
        (3, "D", 0),
    ]
    assert collect_sorted_rows(
        read_output_table(spark, output_dir, "triage_quarantine").select("line_text")
    ) == [("B|old|tos",)]


def test_access_code_audit_counts_entries_per_violation(spark, tmp_path, output_dir):
    profiles = [
        make_client(n, n, access_code=code)
        for n, code in enumerate(["short", "onlyletters", "Letters4ever"])
    ]
    jobs.access_code_audit(
        spark, write_inputs(tmp_path, client_profiles=profiles), output_dir
    )
    counts = dict(
        collect_sorted_rows(
            read_output_table(spark, output_dir, "access_code_violations")
        )
    )
    assert counts == {"too_short": 1, "no_upper": 1, "no_digit": 1, "no_symbol": 2}


def test_league_standings(spark, tmp_path, output_dir):
    lines = make_file_lines(
        "matches", "league", "A\t2-1\tB", "B\t0-0\tC", "C\t3-1\tA", "A\t-\tC"
    )
    standings_df = leagues.league_standings(
        spark, write_inputs(tmp_path, inbox_lines=lines), output_dir
    )
    stats_df = standings_df.select(
        "place", "team", "points", "goals_for", "goals_against"
    )
    assert collect_sorted_rows(stats_df) == [
        (1, "C", 4, 3, 1),
        (2, "A", 3, 3, 4),
        (3, "B", 1, 1, 2),
    ]
    assert collect_sorted_rows(
        read_output_table(spark, output_dir, "matches_quarantine").select("line_no")
    ) == [(4,)]
