"""Tests that compare the ML jobs with simple baselines on held-out data."""

import random

import numpy as np
import pytest

from tallyloom.cli import JOBS_BY_NAME
from tallyloom.expected_sql import load_expected_sql
from tallyloom.operators.clustering import with_cluster
from tallyloom.plans.payments import decline_model
from tallyloom.plans.sales.products import CLUSTER_MEASURES
from tallyloom.plans.staff import salary_model
from tests.awkward_tables import FORMS, PAYMENTS, make_form, payment
from tests.support import (
    create_df,
    collect_sorted_rows,
    run_sql,
    read_output_table,
    write_inputs,
)


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    """Write the edge-case rows plus synthetic rows with a learnable signal.

    Kiosk payments and large amounts are declined more often, and salary depends on job group and city.
    """
    rng = random.Random(3)
    payments, forms = [], []
    for row_id in range(100, 3100):
        device = rng.choice(["kiosk", "mobile", None])
        amount = rng.choice([5, 50, 500])
        declined = rng.random() < (0.3 if device == "kiosk" else 0.03) + amount / 2500
        paid_at = f"{rng.choice([2022, 2023, 2024])}-06-01 12:00:00"
        channel = rng.choice(["web", "app"])
        overrides = {"declined": declined, "device_type": device, "channel": channel}
        payments.append(
            payment(f"p{row_id}", paid_at=paid_at, amount=str(amount), **overrides)
        )
        grade, city = rng.randrange(3), rng.randrange(6)
        salary = (1500 + 500 * grade + 100 * city + rng.randrange(100)) * (
            100 if rng.random() < 0.001 else 1
        )
        answers = {
            "job_group": f"G{grade}",
            "city": f"C{city}",
            "birth_month": rng.randint(1, 12),
        }
        forms.append(make_form(row_id, monthly_salary=str(salary), **answers))
    tables = {"card_transactions": PAYMENTS + payments, "staff_survey": FORMS + forms}
    return write_inputs(tmp_path_factory.mktemp("planted"), **tables)


@pytest.fixture(params=["planted_dir", "sample_dir"])
def learnable_dir(request):
    return request.getfixturevalue(request.param)


def area_under_roc(labels, scores):
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def refuse_to_train(*arguments):
    raise AssertionError("The saved model should have been used")


def test_decline_model_beats_channel_decline_rate_baseline(
    spark, learnable_dir, output_dir
):
    risks = JOBS_BY_NAME["decline_risk_model"](
        spark, learnable_dir, output_dir
    ).toPandas()
    baseline = run_sql(
        learnable_dir,
        """SELECT transaction_id, avg(declined::INT) FILTER (paid_at < '2024-01-01')
                                      OVER (PARTITION BY channel, is_international) AS rate
           FROM (SELECT DISTINCT * FROM card_transactions) QUALIFY paid_at >= '2024-01-01'""",
    ).to_pandas()
    assert sorted(risks.transaction_id) == sorted(baseline.transaction_id)
    assert risks.risk.between(0, 1).all()
    labelled = risks.merge(baseline).dropna(subset="declined")
    labels = labelled.declined.astype(bool)
    auc = area_under_roc(labels, labelled.risk)
    assert auc > area_under_roc(labels, labelled.rate.fillna(labelled.rate.mean()))
    assert read_output_table(
        spark, output_dir, "decline_risk_quality"
    ).first().area_under_roc == pytest.approx(auc)


def test_decline_model_has_no_label_leakage_and_is_reused(
    spark, awkward_dir, tmp_path, output_dir, monkeypatch
):
    def predict_risks(input_dir, output=None):
        return dict(
            JOBS_BY_NAME["decline_risk_model"](spark, input_dir, output)
            .select("transaction_id", "risk")
            .collect()
        )

    def mark_holdout_declined(row):
        is_holdout = row.get("paid_at") and row["paid_at"].year >= 2024
        return (
            {**row, "declined": True, "decline_reason": "fraud"} if is_holdout else row
        )

    original_risks = predict_risks(awkward_dir, output_dir)
    relabelled_dir = write_inputs(
        tmp_path / "input", card_transactions=map(mark_holdout_declined, PAYMENTS)
    )
    assert predict_risks(relabelled_dir) == pytest.approx(original_risks)
    monkeypatch.setattr(decline_model, "train", refuse_to_train)
    assert predict_risks(awkward_dir, output_dir) == original_risks


def test_decline_model_handles_missing_training_data(spark, empty_dir, tmp_path):
    assert JOBS_BY_NAME["decline_risk_model"](spark, empty_dir).count() == 0
    holdout_only_dir = write_inputs(
        tmp_path,
        card_transactions=[{"transaction_id": "t", "paid_at": PAYMENTS[0]["paid_at"]}],
    )
    assert collect_sorted_rows(
        JOBS_BY_NAME["decline_risk_model"](spark, holdout_only_dir)
    ) == [("t", None, 0.5)]


def test_salary_model_beats_job_median_baseline(spark, learnable_dir, output_dir):
    predictions = JOBS_BY_NAME["salary_imputation_model"](
        spark, learnable_dir, output_dir
    ).toPandas()
    employees = (
        run_sql(learnable_dir, load_expected_sql("reported_answers"))
        .to_pandas()
        .merge(predictions, how="outer")
    )
    employees["salary"] = employees.salary.astype(float)
    assert (
        len(employees) == len(predictions)
        and np.isfinite(employees.predicted_salary).all()
    )
    assert (
        employees.groupby(
            ["job_title", "job_group", "city"], dropna=False
        ).predicted_salary.nunique()
        == 1
    ).all()
    train, test = (employees[employees.row_role == role] for role in ("train", "test"))
    assert (
        set(test.birth_month) == {11, 12} and not train.birth_month.isin([11, 12]).any()
    )
    job_medians = (
        train.groupby(["job_title", "job_group"]).salary.median().rename("job_median")
    )
    baseline = test.join(job_medians, on=["job_title", "job_group"]).job_median.fillna(
        train.salary.median()
    )
    mean_abs_errors = [
        (predicted - test.salary).abs().mean()
        for predicted in (test.predicted_salary, baseline)
    ]
    assert mean_abs_errors[0] < mean_abs_errors[1]
    assert tuple(
        read_output_table(spark, output_dir, "salary_model_errors").first()
    ) == pytest.approx((len(test), *mean_abs_errors))


def test_salary_model_fits_only_training_rows_and_is_reused(
    spark, tmp_path, output_dir, monkeypatch
):
    def predict_salaries(name, forms, output=None):
        result_df = JOBS_BY_NAME["salary_imputation_model"](
            spark, write_inputs(tmp_path / name, staff_survey=forms), output
        )
        return collect_sorted_rows(
            result_df.select("row_role", "predicted_salary").distinct()
        )

    holdout_form = make_form(1, birth_month=12, monthly_salary="9999")
    assert predict_salaries("untrained", [holdout_form]) == [("test", None)]
    assert predict_salaries("trained", [holdout_form, make_form(2)], output_dir) == [
        ("test", 2000),
        ("train", 2000),
    ]
    monkeypatch.setattr(salary_model, "train", refuse_to_train)
    assert predict_salaries("unseen", FORMS, output_dir) == [
        ("fill", 2000),
        ("test", 2000),
        ("train", 2000),
    ]


@pytest.mark.parametrize("scenario", ["sample_dir", "awkward_dir"])
def test_product_clusters_converge_with_inertia_no_worse_than_typology(
    spark, request, output_dir, scenario
):
    input_dir = request.getfixturevalue(scenario)
    clusters = JOBS_BY_NAME["product_clusters"](spark, input_dir, output_dir).toPandas()
    metrics = run_sql(input_dir, load_expected_sql("product_acquisition")).to_pandas()
    products = metrics.merge(
        run_sql(input_dir, load_expected_sql("product_typology")).to_pandas()
    ).merge(clusters)
    assert len(products) == len(metrics) == len(clusters)
    features = products[list(CLUSTER_MEASURES)].astype(float).fillna(0)
    scaled = ((features - features.mean()) / features.std(ddof=0)).fillna(0)

    def compute_inertia(labels):
        return (
            ((scaled - scaled.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = scaled.groupby(products.cluster_no).mean()
    nearest_cluster = (
        np.linalg.norm(
            scaled.to_numpy()[:, None] - centroids.to_numpy(), axis=2
        ).argmin(axis=1)
        + 1
    )
    assert (
        list(centroids.index) == [1, 2, 3, 4]
        and centroids.basket_revenue.is_monotonic_decreasing
    )
    assert (nearest_cluster == products.cluster_no).all()
    assert compute_inertia(products.cluster_no) <= compute_inertia(products.typology)
    sizes_df = read_output_table(spark, output_dir, "product_cluster_centres").select(
        "cluster_no", "products"
    )
    assert dict(sizes_df.collect()) == products.cluster_no.value_counts().to_dict()


def test_cluster_count_does_not_exceed_distinct_points(spark, empty_dir):
    points_df = create_df(
        spark,
        "point array<double>, start int",
        [([0.1], 1), ([0.1], 2), ([0.1], 2), ([5.0], 2)],
    )
    assert (
        with_cluster(points_df, 1, "start", 4)
        .select("point", "cluster")
        .distinct()
        .count()
        == 2
    )
    assert JOBS_BY_NAME["product_clusters"](spark, empty_dir).count() == 0
