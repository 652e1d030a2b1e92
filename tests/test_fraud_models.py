"""Test the fraud classifiers against a reference solver and on held-out payments."""

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, pmod, when

from forecourt.cards import queries as card_queries
from forecourt.fraud import models, queries, rules
from forecourt.fraud.drift import feature_drift
from forecourt.fraud.features import FEATURES, feature_table, merchant_codes
from forecourt.fraud.scoring import score_new_payments
from forecourt.fraud.selection import Holdout, compare_forest_shapes
from forecourt.fraud.synthetic import generate_transactions
from forecourt.operators.scaling import load_scaling
from forecourt.plans.fraud_run import PROFILES, fraud_model_run
from forecourt.sources.tables import table_path
from tests.building import collect_sorted_column, read_csv_records, table
from tests.comparing import assert_rows_equal


class NewtonSolution:
    """Reference Newton solver minimizing total log loss plus half the squared L2 weight norm."""

    def __init__(self, train_pdf, balanced=False):
        features = train_pdf[list(FEATURES)].to_numpy(float)
        labels = train_pdf.is_fraud.to_numpy(int)
        self.mean = features.mean(0)
        self.scale = np.where(features.std(0) > 0, features.std(0), 1)
        sample_weight = (
            len(labels) / (2 * np.bincount(labels)[labels]) if balanced else 1
        )
        design = self._design(train_pdf)
        penalty = np.diag([1.0] * len(FEATURES) + [0.0])
        self.terms = np.zeros(len(FEATURES) + 1)
        for _ in range(30):
            probs = self.probability(train_pdf)
            gradient = (
                design.T @ (sample_weight * (probs - labels)) + penalty @ self.terms
            )
            hessian = (
                design.T * (sample_weight * probs * (1 - probs)) @ design + penalty
            )
            self.terms -= np.linalg.solve(hessian, gradient)

    def probability(self, pdf):
        return (1 + np.tanh(self._design(pdf) @ self.terms / 2)) / 2

    def _design(self, pdf):
        scaled = (pdf[list(FEATURES)].to_numpy(float) - self.mean) / self.scale
        return np.column_stack([scaled, np.ones(len(pdf))])


def to_pandas(df):
    return df.toArrow().to_pandas()


def area_under_roc(labels, scores):
    num_pos = labels.sum()
    num_neg = (1 - labels).sum()
    return (scores.rank()[labels == 1].sum() - num_pos * (num_pos + 1) / 2) / (
        num_pos * num_neg
    )


@pytest.fixture(scope="module")
def usable(spark, data_dir):
    """Return labelled payments with complete features and their rule-based risk scores."""
    return to_pandas(
        rules.fraud_risk(queries.fraud_feature_table(spark, data_dir).dropna())
    )


@pytest.fixture(scope="module")
def separable(spark):
    """Build a holdout split with classes separable by amount and a constant weekend flag."""
    is_fraud = (col("txn_id") % 3 == 0).cast("int")
    amount = least("transaction_amount", lit(99.0)) + 900 * is_fraud
    overrides = {
        "is_fraud": is_fraud,
        "transaction_amount": amount,
        "weekend_transaction": lit(1),
    }
    return Holdout.of(generate_transactions(spark, 600).withColumns(overrides))


@pytest.fixture(scope="module")
def forest(separable):
    return models.train_forest(separable.train, separable.codes)


@pytest.fixture(scope="module")
def logistic(separable):
    return models.train_logistic(separable.train, separable.codes)


def test_stratified_split_covers_usable_rows_and_preserves_fraud_rate(
    spark, data_dir, usable
):
    split_pdf = to_pandas(queries.stratified_split(spark, data_dir))
    test_pdf = split_pdf[split_pdf.split == "test"]
    assert sorted(split_pdf.txn_id) == sorted(usable.txn_id)
    assert test_pdf.is_fraud.sum() == round(len(test_pdf) * usable.is_fraud.mean())


@pytest.mark.parametrize("balanced", [False, True])
def test_logistic_model_matches_reference_fit_on_training_set(
    spark, data_dir, usable, balanced
):
    train_fn = queries.train_balanced_logistic if balanced else queries.train_logistic
    pdf = to_pandas(train_fn(spark, data_dir)).merge(
        usable, how="outer", validate="1:1"
    )
    reference = NewtonSolution(pdf[pdf.split == "train"], balanced)
    np.testing.assert_allclose(
        pdf.fraud_probability, reference.probability(pdf), atol=1e-5
    )
    assert (pdf.prediction == (pdf.fraud_probability > 0.5)).all()
    assert (pdf.split == "test").sum() == -(-len(usable) // 5)


def test_coefficients_match_reference_fit_on_all_rows(spark, data_dir, usable):
    terms_pdf = to_pandas(queries.logistic_coefficients(spark, data_dir))
    reference = NewtonSolution(usable)
    assert list(terms_pdf.term) == [*FEATURES, "intercept"]
    np.testing.assert_allclose(terms_pdf.odds_ratio, np.exp(reference.terms), rtol=1e-5)
    np.testing.assert_allclose(terms_pdf.feature_mean, [*reference.mean, np.nan])
    np.testing.assert_allclose(terms_pdf.feature_scale, [*reference.scale, np.nan])


def test_fuel_card_sales_are_scored_with_gas_merchant_category(spark, data_dir, usable):
    sort_cols = ["pan", "created_at", "transaction_amount"]
    categories = collect_sorted_column(
        queries.fraud_rate_by_merchant(spark, data_dir), "merchant_category"
    )
    sales_pdf = to_pandas(card_queries.fuel_card_features(spark, data_dir)).sort_values(
        sort_cols
    )
    scores_pdf = to_pandas(
        card_queries.score_fuel_card_sales(spark, data_dir)
    ).sort_values(sort_cols)
    sales_pdf["merchant_category_encoded"] = categories.index("gas")
    expected = NewtonSolution(usable).probability(sales_pdf)
    np.testing.assert_allclose(scores_pdf.fraud_probability, expected, atol=1e-4)
    assert (
        list(scores_pdf.scored)
        == list(scores_pdf.status.notna())
        == list(~np.isnan(expected))
    )


def test_logistic_model_requires_both_classes(separable):
    with pytest.raises(ValueError, match="both legitimate and fraudulent"):
        models.train_logistic(separable.train.where("is_fraud = 0"), separable.codes)


def test_forest_trained_without_fraud_predicts_zero(separable):
    model = models.train_forest(
        separable.train.where("is_fraud = 0"), separable.codes, trees=3
    )
    assert_rows_equal(
        model.predict(separable.test).select("fraud_probability").distinct(), [(0,)]
    )
    expected = [(name, 0, rank) for rank, name in enumerate(sorted(FEATURES), start=1)]
    assert_rows_equal(models.feature_importance(model), expected)


def test_predictive_feature_has_highest_importance(forest):
    first, *_, last = ranked = (
        models.feature_importance(forest).orderBy("position").collect()
    )
    assert forest.classifier.getNumTrees == 100
    assert (first.feature, tuple(last)) == (
        "transaction_amount",
        ("weekend_transaction", 0, 7),
    )
    assert sum(row.importance for row in ranked) == pytest.approx(1)


def test_forest_predicts_in_session_with_observed_metrics(spark, separable, forest):
    spark.range(1).observe(Observation(), count("*")).collect()
    assert len(forest.predict(separable.test).collect()) == 120


def test_tree_depth_respects_hyperparameters(separable):
    noise_df = separable.train.withColumn("is_fraud", pmod(F.hash("txn_id"), 2))

    def fit_and_get_max_depth(**params):
        model = models.train_forest(
            noise_df, separable.codes, models.ForestShape(**params), trees=3
        )
        return max(tree.depth for tree in model.classifier.trees)

    assert [
        fit_and_get_max_depth(max_depth=depth, min_leaf_rows=1) for depth in (2, 9)
    ] == [2, 9]
    assert fit_and_get_max_depth(max_depth=9, min_leaf_rows=200) <= 1


def test_hyperparameter_comparison_excludes_test_set(separable):
    corrupted_label = when(col("split") == "train", col("is_fraud")).otherwise(
        1 - col("is_fraud")
    )
    holdout = Holdout(
        separable.rows.withColumn("is_fraud", corrupted_label), separable.codes
    )
    scores_df = compare_forest_shapes(
        holdout, [models.ForestShape(depth) for depth in (0, 3)]
    )
    assert_rows_equal(scores_df["max_depth", "area_under_roc"], [(0, 0.5), (3, 1)])


@pytest.fixture(scope="module")
def plain_dir(spark, tmp_path_factory):
    """Write 40 legitimate payments of 100, 40 frauds of 900 and one unlabelled row per amount.

    All other features are constant.
    """
    base_dir = str(tmp_path_factory.mktemp("payments"))
    columns = {
        "transaction_amount": [100, 900] * 41,
        "is_fraud": [0, 1] * 40 + [None] * 2,
    }
    table(spark, "fraud_transaction", **columns).write.parquet(
        table_path(base_dir, "fraud_transaction")
    )
    return base_dir


def test_only_non_constant_feature_gets_all_importance(spark, plain_dir):
    constant_rows = [
        (name, 0, rank) for rank, name in enumerate(sorted(FEATURES[1:]), start=2)
    ]
    assert_rows_equal(
        queries.feature_importance(spark, plain_dir),
        [(FEATURES[0], 1, 1), *constant_rows],
    )


def test_scoring_trains_best_model_when_none_is_saved(spark, plain_dir):
    scores_df = queries.score_new_transactions(spark, plain_dir)[
        "txn_id", "model_used", "status"
    ]
    assert_rows_equal(
        scores_df, [(81, models.FOREST, "LEGITIMATE"), (82, models.FOREST, "FRAUD")]
    )


def test_standardize_features_saves_training_statistics(spark, plain_dir, tmp_path):
    queries.standardize_features(spark, plain_dir, str(tmp_path))
    scaling = load_scaling(spark, str(tmp_path / "scaling"))
    assert set(scaling) == set(FEATURES)
    assert scaling["transaction_amount"] == pytest.approx((500, 400))
    assert scaling["account_age_days"] == (400, 1)


def test_classification_report_is_written_as_text(spark, plain_dir, tmp_path):
    queries.classification_report(spark, plain_dir, str(tmp_path))
    (text,) = (
        path.read_text() for path in (tmp_path / "classification_report").glob("*.txt")
    )
    assert "1 1.00 1.00 1.00 40 accuracy 1.00 80" in " ".join(text.split())


def test_drift_compares_smoothed_decile_bin_proportions(spark):
    amounts = [1, 2, 2, 3, None]
    labels = [0, 1, None, None, None]
    payments_df = table(
        spark, "fraud_transaction", transaction_amount=amounts, is_fraud=labels
    )
    features_df = feature_table(payments_df, merchant_codes(payments_df))
    # There is one bin each for 1, 2, 3 and null.
    baseline = np.array([1.5, 1.5, 0.5, 0.5]) / 4
    current = np.array([0.5, 1.5, 1.5, 1.5]) / 5
    expected_drift = (
        FEATURES[0],
        2,
        2,
        4,
        float((current - baseline) @ np.log(current / baseline)),
    )
    assert_rows_equal(
        feature_drift(features_df),
        [expected_drift, *((name, 2, 3, 1, 0) for name in FEATURES[1:])],
    )
    assert_rows_equal(
        feature_drift(features_df.limit(0)),
        [(name, 0, 0, 0, None) for name in FEATURES],
    )


def test_forest_is_independent_of_partitioning(separable, forest):
    retrained = models.train_forest(
        separable.train.repartition(3, "account_age_days"), separable.codes
    )
    assert_rows_equal(
        retrained.predict(separable.test), forest.predict(separable.test).collect()
    )


@pytest.mark.parametrize("kind", ["forest", "logistic"])
def test_model_classifies_separable_test_set_correctly(request, separable, kind):
    scored_df = request.getfixturevalue(kind).predict(separable.test)
    assert_rows_equal(
        scored_df.groupBy("is_fraud", "prediction").count(), [(0, 0, 80), (1, 1, 40)]
    )


def test_save_model_overwrites_previous_model_and_preserves_scores(
    spark, tmp_path, logistic, forest
):
    payments_df = table(
        spark,
        "fraud_transaction",
        transaction_amount=[990, 20, float("nan"), 990],
        merchant_category=["unseen", None, "gas", "gas"],
        is_fraud=[None, 7, None, 1],
    )
    for model in (logistic, forest):
        models.save_model(model, str(tmp_path))
        scores = sorted(score_new_payments(model, payments_df).collect())
        assert_rows_equal(
            score_new_payments(models.load_model(spark, str(tmp_path)), payments_df),
            scores,
        )
        high_value, low_value, incomplete = scores
        assert (high_value.status, low_value.status) == ("FRAUD", "LEGITIMATE")
        assert high_value.confidence == 100 * high_value.fraud_probability
        assert low_value.confidence == 100 * (1 - low_value.fraud_probability)
        assert tuple(incomplete) == (3, model.name, False, None, None, None)


def test_forest_outperforms_rules_and_threshold_curve_matches_test_set(
    spark, data_dir, usable
):
    pdf = to_pandas(
        queries.train_forest(spark, data_dir).where("split = 'test'")
    ).merge(usable)
    forest_auc = area_under_roc(pdf.is_fraud, pdf.fraud_probability)
    assert forest_auc > area_under_roc(pdf.is_fraud, pdf.risk)
    percent = (100 * pdf.fraud_probability).astype(int)
    expected = [
        (t, (percent >= t).sum(), pdf.is_fraud[percent >= t].sum())
        for t in set(percent)
    ]
    curve_df = queries.forest_threshold_curve(spark, data_dir)
    assert_rows_equal(
        curve_df["threshold_percent", "flagged", "frauds_caught"], expected
    )


def test_cross_validation_returns_out_of_fold_predictions(
    spark, data_dir, tmp_path, usable
):
    cv_df = queries.cross_validate_models(spark, data_dir, str(tmp_path))
    pdf = to_pandas(cv_df).merge(usable, how="outer", validate="1:1")
    assert pdf.notna().all(axis=None)
    for fold, validation_pdf in pdf.groupby("fold"):
        expected = NewtonSolution(pdf[pdf.fold != fold]).probability(validation_pdf)
        np.testing.assert_allclose(
            validation_pdf.logistic_probability, expected, atol=1e-5
        )
    forest_auc = area_under_roc(pdf.is_fraud, pdf.forest_probability)
    assert forest_auc > area_under_roc(pdf.is_fraud, pdf.risk)
    header, records = read_csv_records(tmp_path / "fold_scores")
    assert {"model", "fold", "accuracy", "fraud_recall"} <= set(header) and len(
        records
    ) == 10


def test_pipeline_matches_individual_steps_and_writes_all_outputs(
    spark, data_dir, tmp_path
):
    summary = fraud_model_run(spark, data_dir, str(tmp_path)).first()
    forest_selected = summary.model_used == models.FOREST
    train_fn = queries.train_forest if forest_selected else queries.train_logistic
    pdf = to_pandas(train_fn(spark, data_dir))
    test_pdf = pdf[pdf.split == "test"]
    best = queries.select_best_model(spark, data_dir).where("is_best").first()
    assert (summary.model_used, summary.accuracy) == (best.model, best.accuracy)
    assert summary[2:5] == (len(pdf), len(pdf) - len(test_pdf), len(test_pdf))
    assert summary.fraud_rate == pytest.approx(pdf.is_fraud.mean())
    assert summary[-4:] == tuple(
        np.bincount(2 * test_pdf.is_fraud + test_pdf.prediction, minlength=4)
    )

    assert all(read_csv_records(tmp_path / "profile" / name)[1] for name in PROFILES)
    row_counts = {
        path.name: len(read_csv_records(path)[1])
        for path in (tmp_path / "evaluation").iterdir()
    }
    assert row_counts == {
        "model_scores": 2,
        "confusion_matrix": 4,
        "classification_report": 5,
        "feature_importance": 7 if forest_selected else 0,
    }
    (text,) = (path.read_text() for path in (tmp_path / "summary").glob("*.txt"))
    assert f"Accuracy: {summary.accuracy:.4f}\n" in text and "weighted avg" in text
    assert f"Fraud Rate: {100 * summary.fraud_rate:.2f}%\n" in text
    rescored = queries.score_new_transactions(
        spark, data_dir, str(tmp_path / "model")
    ).collect()
    assert rescored
    assert_rows_equal(spark.read.parquet(str(tmp_path / "scores")), rescored)
