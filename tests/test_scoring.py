"""Test that each model scores the expected rows, beats a single-feature holdout baseline, and has no data leakage."""

import math
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from branchtally.definitions import render_definition
from branchtally.scoring import logistic
from branchtally.scoring import queries as scoring
from branchtally.scoring.logistic import ScoringResult, fit_and_score
from tests.awkward import SNAPSHOT_TIMESTAMPS, generate_edge_case_tables
from tests.comparison import assert_matches_sql, run_sql
from tests.tables import (
    create_df,
    policy,
    repayment,
    collect_sorted_rows,
    utc,
    write_tables,
)

# (query, SQL definition of the expected rows, label column, baseline feature the model must beat on ROC AUC)
MODELS = [
    (scoring.match_probability_model, "match_examples", "same_person", "shared_keys"),
    (scoring.loan_default_model, "default_examples", "defaulted", "early_failed_share"),
    (
        scoring.cross_sell_propensity_model,
        "cross_sell_examples",
        "is_insured",
        "mean_requested",
    ),
]


def area_under_roc(labels, scores) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


@pytest.mark.parametrize("query, examples", [model[:2] for model in MODELS])
def test_edge_case_rows_get_valid_probabilities(spark, awkward_dir, query, examples):
    scored_df = query(spark, awkward_dir)
    score_col = scored_df.columns[-1]
    assert_matches_sql(
        scored_df.drop(score_col), render_definition(examples), awkward_dir
    )
    assert all(
        0 <= probability <= 1
        for (probability,) in collect_sorted_rows(scored_df, score_col)
    )


@pytest.mark.parametrize("query, examples, label, rival", MODELS)
def test_model_beats_holdout_baseline_and_is_calibrated(
    spark, sample_root, query, examples, label, rival
):
    scored_df = query(spark, str(sample_root / "sf0.1"))
    score_col = scored_df.columns[-1]
    assert_matches_sql(
        scored_df.drop(score_col), render_definition(examples), sample_root / "sf0.1"
    )
    labelled = scored_df.dropna(subset=label).toArrow().to_pandas()
    holdout = labelled[labelled.is_holdout]
    training = labelled[~labelled.is_holdout]
    assert area_under_roc(holdout[label], holdout[score_col]) > area_under_roc(
        holdout[label], holdout[rival]
    )
    assert training[score_col].mean() == pytest.approx(
        training[label].mean(), abs=0.005
    )
    if label == "same_person":
        assert holdout[score_col].mean() == pytest.approx(
            holdout[label].mean(), abs=0.1
        )


def test_quality_report_covers_all_models(spark, sample_dir):
    report = dict(
        collect_sorted_rows(
            scoring.model_holdout_quality(spark, sample_dir), "score", "area_under_roc"
        )
    )
    assert report.keys() == {"match_probability", "default_probability", "propensity"}
    assert min(report.values()) > 0.5


def test_holdout_labels_and_future_payments_do_not_leak_into_default_scores(
    spark, awkward_dir, tmp_path
):
    tables = generate_edge_case_tables(seed=1)
    for loan in tables["lending_loans"]:
        if loan["disbursement_date"] >= date(2025, 4, 10):
            loan["status"] = "closed" if loan["status"] == "defaulted" else "defaulted"
        after_cutoff = utc(str(loan["disbursement_date"] + timedelta(days=61)))
        payment = repayment(
            -loan["loan_id"],
            loan_id=loan["loan_id"],
            paid_at=after_cutoff,
            amount=Decimal(5),
        )
        tables["lending_repayments"].append(payment)
    before, after = (
        collect_sorted_rows(
            scoring.loan_default_model(spark, data_dir),
            "loan_id",
            "default_probability",
        )
        for data_dir in (awkward_dir, write_tables(tmp_path, **tables))
    )
    assert before == after


def test_holdout_labels_do_not_leak_into_propensity_scores(
    spark, awkward_dir, tmp_path
):
    tables = generate_edge_case_tables(seed=1)
    latest_customers = [
        row
        for row in tables["lending_customers"]
        if row["loaded_at"] == SNAPSHOT_TIMESTAMPS[-1]
    ]
    holdout_ids = {
        row["customer_id"] for row in latest_customers if row["created_at"].day >= 22
    }
    holder_ids = {
        row["insurance_policy_holder_id"]
        for row in run_sql(
            render_definition("identity_resolution"), awkward_dir
        ).to_pylist()
        if row["loaded_at"] == SNAPSHOT_TIMESTAMPS[-1]
        and row["lending_customer_id"] in holdout_ids
    } - {None}
    insured_ids = {
        row["policy_holder_id"]
        for row in tables["insurance_policies"]
        if row["status"] == "active"
    }
    other_policies = [
        row
        for row in tables["insurance_policies"]
        if row["policy_holder_id"] not in holder_ids
    ]
    tables["insurance_policies"] = other_policies + [
        policy(-id_, policy_holder_id=id_) for id_ in holder_ids - insured_ids
    ]
    data_dirs = (awkward_dir, write_tables(tmp_path, **tables))
    before, after = (
        scoring.cross_sell_propensity_model(spark, data_dir) for data_dir in data_dirs
    )
    assert collect_sorted_rows(
        before, "customer_id", "is_insured"
    ) != collect_sorted_rows(after, "customer_id", "is_insured")
    assert collect_sorted_rows(
        before, "customer_id", "propensity"
    ) == collect_sorted_rows(after, "customer_id", "propensity")


def test_match_model_uses_national_ids_only_for_labels(spark, awkward_dir, tmp_path):
    tables = generate_edge_case_tables(seed=1)
    for row in tables["lending_customers"]:
        if row["created_at"].year >= 2023:
            row["national_id"] = None
    data_dirs = (awkward_dir, write_tables(tmp_path, **tables))
    before, after = (
        scoring.match_probability_model(spark, data_dir) for data_dir in data_dirs
    )
    assert collect_sorted_rows(before) != collect_sorted_rows(after)
    assert collect_sorted_rows(before.drop("same_person")) == collect_sorted_rows(
        after.drop("same_person")
    )


def test_holdout_auc_distinguishes_very_small_probabilities(spark):
    scored_df = create_df(
        spark,
        "label boolean, score double, is_holdout boolean",
        [(True, 4e-5, True), (False, 1e-5, True)],
    )
    assert collect_sorted_rows(
        ScoringResult(scored_df, "label", "score", {}).holdout_quality(),
        "area_under_roc",
    ) == [(1.0,)]


def test_fit_raises_if_not_converged_within_max_iterations(spark, monkeypatch):
    monkeypatch.setattr(logistic, "MAX_ITERATIONS", 1)
    examples_df = spark.range(50).selectExpr(
        "id", "id > 35 AS label", "FALSE AS is_holdout"
    )
    with pytest.raises(ArithmeticError, match="did not converge"):
        fit_and_score(
            examples_df, ["label", "is_holdout"], {"x": col("id")}, "label", "score"
        )


def test_holdout_auc_counts_ties_as_half(spark):
    rows = [(True, 0.9), (True, 0.5), (False, 0.5), (False, 0.1), (None, 0.3)]
    scored_df = create_df(spark, "label boolean, score double", rows).withColumn(
        "is_holdout", lit(True)
    )
    assert collect_sorted_rows(
        ScoringResult(scored_df, "label", "score", {}).holdout_quality()
    ) == [(2, 2, 0.875, 0.5, 0.5)]


@pytest.mark.parametrize("label, expected", [(None, 0.5), (False, 0.0), (True, 1.0)])
def test_scores_fall_back_to_base_rate_without_both_classes(spark, label, expected):
    examples_df = create_df(
        spark,
        "label boolean, is_holdout boolean, x int",
        [(label, False, 1), (True, True, 2)],
    )
    result = fit_and_score(
        examples_df, ["label", "is_holdout"], {"x": col("x")}, "label", "score"
    )
    assert all(
        math.isclose(score, expected, abs_tol=0.01)
        for (score,) in collect_sorted_rows(result.rows, "score")
    )
