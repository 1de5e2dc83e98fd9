"""Tests for model quality on holdout data and model behaviour on edge-case and missing input."""

import math

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegressionModel

from milepost.models import descriptions, golive, lateness, segments, training
from milepost.models.training import TRAINING_CUTOFF
from tests.helpers import (
    assert_same_rows,
    make_df,
    run_crosscheck_sql,
    utc,
    write_tables,
)


@pytest.fixture(params=["large_sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def is_realistic(data_dir, large_sample_dir):
    return data_dir == large_sample_dir


def read_recent_tasks(data_dir):
    tasks = run_crosscheck_sql("current_tasks", data_dir)
    return [
        task
        for task in tasks
        if task["creation_date"] and task["creation_date"] >= TRAINING_CUTOFF
    ]


def test_golive_forecast_outperforms_constant_baseline(spark, data_dir, is_realistic):
    expected = [
        (
            row["deal_id"],
            row["pm_company_id"],
            None if ((days := row["days_close_to_golive"]) or 0) < 0 else days,
        )
        for row in run_crosscheck_sql("customer_onboardings", data_dir)
        if row["close_date"] and row["close_date"] >= TRAINING_CUTOFF
    ]
    rows = golive.predict_golive_days(spark, data_dir).collect()
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(0 <= row.predicted_days < math.inf for row in rows)
    if is_realistic:
        actual, predicted = np.array(
            [row[2:] for row in rows if row.actual_days is not None]
        ).T
        assert np.abs(predicted - actual).mean() <= 0.85 * np.abs(30 - actual).mean()


def test_lateness_scores_rank_late_tasks_higher(spark, data_dir, is_realistic):
    expected = [
        (
            task["id"],
            task["close_date"] is None or task["close_date"] > task["due_date"],
        )
        for task in read_recent_tasks(data_dir)
        if task["due_date"] and task["due_date"] < utc("2025-07-01")
    ]
    predictions_df = lateness.predict_late_tasks(spark, data_dir)
    rows = predictions_df.collect()
    assert_same_rows([row[:2] for row in rows], expected)
    assert all(0 <= row.late_probability <= 1 for row in rows)
    if is_realistic:
        late, on_time = (
            [row.late_probability for row in rows if row.was_late == label]
            for label in (True, False)
        )
        auc = (np.sign(np.subtract.outer(late, on_time)).mean() + 1) / 2
        assert auc >= 0.65
        assert lateness.area_under_roc(predictions_df) == pytest.approx(auc, abs=1e-3)


def test_predicts_milestone_type_from_description(spark, data_dir, is_realistic):
    expected = [
        (task["id"], task["milestone_type"])
        for task in read_recent_tasks(data_dir)
        if task["description"]
    ]
    rows = descriptions.predict_milestone_from_description(spark, data_dir).collect()
    assert_same_rows([row[:2] for row in rows], expected)
    assert all(row.predicted_type for row in rows)
    if is_realistic:
        assert np.mean([row.rule_type == row.predicted_type for row in rows]) >= 0.7


def test_description_classifier_is_accurate_with_under_1000_examples(spark, sample_dir):
    rows = descriptions.predict_milestone_from_description(spark, sample_dir).collect()
    assert np.mean([row.rule_type == row.predicted_type for row in rows]) >= 0.7


def test_segments_have_low_within_cluster_variance(spark, data_dir, is_realistic):
    rows = segments.segment_customers(spark, data_dir).collect()
    engagement = run_crosscheck_sql("customer_engagement", data_dir)
    assert_same_rows(
        [row[:5] for row in rows], [list(row.values())[:5] for row in engagement]
    )
    assert {row.segment for row in rows} <= {0, 1, 2, 3}
    assert len({row[1:] for row in rows}) == len({row[1:5] for row in rows})
    if is_realistic:
        log_features = np.log1p([row[1:5] for row in rows])
        labels = np.array([row.segment for row in rows])
        scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
            axis=0
        )
        assert set(labels) == {0, 1, 2, 3}
        centroids = np.array(
            [scaled_features[labels == label].mean(axis=0) for label in range(4)]
        )
        squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
        assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
        assert ((scaled_features - centroids[labels]) ** 2).sum() <= 0.55 * (
            scaled_features**2
        ).sum()


def test_identical_customers_share_one_segment(spark):
    customers_df = make_df(
        spark, "name string, contacts bigint", [("a", 3), ("b", 3), ("c", 3)]
    )
    assert [
        row.segment
        for row in segments.assign_segments(customers_df, ["contacts"]).collect()
    ] == [0, 0, 0]


def test_models_fall_back_to_defaults_without_training_data(spark, odd_dir):
    early_cutoff = utc("2000-01-01")
    for predict, default in [
        (golive.predict_golive_days, 30.0),
        (lateness.predict_late_tasks, 0.5),
        (descriptions.predict_milestone_from_description, "Other"),
    ]:
        assert {
            row[-1] for row in predict(spark, odd_dir, cutoff=early_cutoff).collect()
        } == {default}


def test_models_train_on_single_example_with_missing_features(spark, tmp_path):
    run = {"run": "20250630T140003Z"}
    task = {
        **run,
        "name": "Go live",
        "assigned_company_id": "c",
        "description": "?",
        "due_date": utc("2025-03-01"),
    }
    data_dir = write_tables(
        tmp_path,
        crm_companies=[{**run, "id": "1"}],
        pm_companies=[{**run, "id": "c", "crm_id": "1"}],
        crm_deals=[
            {**run, "id": "old", "company_id": "1", "closedate": utc("2024-05-01")},
            {
                **run,
                "id": "new",
                "closedate": utc("2025-05-01"),
                "daily_routes": str(2**63 - 1),
            },
        ],
        pm_tasks=[
            {
                **task,
                "id": "old",
                "creation_date": utc("2024-05-01"),
                "close_date": utc("2024-05-01"),
            },
            {**task, "id": "new", "creation_date": utc("2025-02-01")},
        ],
    )
    assert golive.predict_golive_days(
        spark, data_dir
    ).first().predicted_days == pytest.approx(0)
    assert lateness.predict_late_tasks(spark, data_dir).first().late_probability < 0.5
    assert (
        descriptions.predict_milestone_from_description(spark, data_dir)
        .first()
        .predicted_type
        == "Go Live"
    )


def test_lateness_scores_have_no_target_leakage(spark, sample_dir, tmp_path):
    tasks = run_crosscheck_sql("current_tasks", sample_dir)
    null_outcome = dict.fromkeys(
        ["close_date", "closed_by_user_id", "status_id", "updated_at"]
    )
    holdout_ids = {task["id"] for task in read_recent_tasks(sample_dir)}
    masked_dir = write_tables(
        tmp_path,
        pm_tasks=[
            task | null_outcome if task["id"] in holdout_ids else task for task in tasks
        ],
    )
    original_scores, masked_scores = (
        dict(lateness.predict_late_tasks(spark, folder).drop("was_late").collect())
        for folder in (sample_dir, masked_dir)
    )
    assert masked_scores == pytest.approx(original_scores, abs=1e-6)


def test_each_training_run_saves_separate_loadable_model(spark, odd_dir, tmp_path):
    for _ in range(2):
        golive.predict_golive_days(spark, odd_dir, model_dir=str(tmp_path))
    model_paths = list((tmp_path / "golive-days").iterdir())
    assert len(model_paths) == 2
    assert LinearRegressionModel.load(str(model_paths[0])).numFeatures > 0


def test_description_classifier_uses_rare_terms_in_large_vocabulary(spark):
    common_text = " ".join(f"w{i}" for i in range(51_000))
    train_rows = [(label, common_text) for label in ("Training", "Go Live")] * 2 + [
        ("Go Live", "launch"),
        ("Training", "course"),
    ]
    rows = [(f"old {i}", utc("2024-01-01"), *row) for i, row in enumerate(train_rows)]
    rows += [(word, utc("2025-02-01"), "Other", word) for word in ("launch", "course")]
    tasks_df = make_df(
        spark,
        "task_id string, created_at timestamp, milestone_type string, task_description string",
        rows,
    )
    predictions_df = descriptions.classify_descriptions(
        tasks_df, TRAINING_CUTOFF
    ).select("task_id", "predicted_type")
    assert_same_rows(predictions_df, [("launch", "Go Live"), ("course", "Training")])


def test_forecast_can_exceed_two_years(spark):
    schema = "close_date timestamp, actual_days bigint, daily_routes bigint, deal_amount double, pipeline string"
    rows = [
        {"close_date": utc("2020-01-01"), "actual_days": 1500},
        {"close_date": utc("2025-02-01")},
    ]
    onboardings_df = make_df(
        spark, f"{schema}, deal_name string, current_software string", rows
    )
    assert golive.forecast(
        onboardings_df, TRAINING_CUTOFF
    ).first().predicted_days == pytest.approx(1500)


@pytest.mark.parametrize(
    "module, job", [(lateness, "predict_late_tasks"), (segments, "segment_customers")]
)
def test_fit_raises_convergence_error_at_max_iterations(
    spark, sample_dir, monkeypatch, module, job
):
    for target_module in (module, training):
        monkeypatch.setattr(target_module, "MAX_ITERATIONS", 1)
    with pytest.raises(training.ConvergenceError):
        getattr(module, job)(spark, sample_dir)
