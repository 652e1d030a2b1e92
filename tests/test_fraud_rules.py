"""Test fraud features, risk rules, evaluation metrics and synthetic payment generation."""

import math

import pytest
from pyspark.sql.functions import rand

from forecourt.fraud import evaluation, features, queries, rules, synthetic
from forecourt.fraud.models import FOREST, LOGISTIC
from forecourt.operators.profiling import QUARTILES
from forecourt.session import create_local_dataframe
from forecourt.sources.schemas import validate_schema
from forecourt.sources.tables import read_table
from tests.building import collect_sorted_column, table
from tests.comparing import assert_approx_quantile, assert_rows_equal


def predictions(spark, counts):
    rows = [outcome for outcome, count in counts.items() for _ in range(count)]
    return create_local_dataframe(spark, rows, "is_fraud int, prediction int")


def test_feature_table_fits_codes_on_labelled_rows_and_nulls_invalid_values(spark):
    payments_df = table(
        spark,
        "fraud_transaction",
        merchant_category=["grocery", "gas", None, "airline"],
        transaction_amount=[1, math.nan, math.inf, 4],
        is_fraud=[0, 1, 0, 2],
    )
    features_df = features.feature_table(
        payments_df, features.merchant_codes(payments_df)
    )
    actual_df = features_df[
        "transaction_amount", "merchant_category_encoded", "is_fraud"
    ]
    assert_rows_equal(
        actual_df, [(1, 1, 0), (None, 0, 1), (None, -1, 0), (4, -1, None)]
    )
    assert collect_sorted_column(features_df.where(features.is_usable()), "txn_id") == [
        1
    ]


def test_rules_use_exclusive_thresholds_and_ignore_missing_values(spark):
    payments_df = table(
        spark,
        "fraud_transaction",
        transaction_amount=[500, 501, math.nan, math.inf, None],
        account_age_days=[90, 89, None, 90, 0],
        num_transactions_today=[10, 11, None, 11, 0],
    )
    risks = [row.risk for row in rules.fraud_risk(payments_df).collect()]
    assert risks == [0.01, 0.19, 0.01, 0.04, 0.06]


def test_threshold_curve_without_any_fraud_has_zero_recall(spark):
    payments_df = table(spark, "fraud_transaction", transaction_amount=[1, 1, 1, 900])
    expected = [(1, 4, 0, 0, 0, 1, 0), (11, 1, 0, 0, 0, 0.25, 0)]
    assert_rows_equal(rules.risk_threshold_curve(payments_df), expected)


def test_all_negative_predictions_have_high_accuracy_and_zero_recall(spark):
    predictions_df = predictions(spark, {(0, 0): 394, (1, 0): 6})
    assert_rows_equal(evaluation.accuracy(predictions_df), [(400, 394, 0.985, 0)])
    assert_rows_equal(
        evaluation.confusion_matrix(predictions_df),
        [(0, 0, 394), (0, 1, 0), (1, 0, 6), (1, 1, 0)],
    )
    text = evaluation.format_report(evaluation.classification_report(predictions_df))
    assert len({len(line) for line in text.splitlines() if line}) == 1
    assert [" ".join(line.split()) for line in text.splitlines() if line] == [
        "precision recall f1-score support",
        "0 0.98 1.00 0.99 394",
        "1 0.00 0.00 0.00 6",
        "accuracy 0.98 400",
        "macro avg 0.49 0.50 0.50 400",
        "weighted avg 0.97 0.98 0.98 400",
    ]


def test_classification_report_is_all_zeros_for_empty_input(spark):
    report_df = evaluation.classification_report(predictions(spark, {}))
    assert_rows_equal(
        report_df.drop("label"), [(0, 0, 0, 0)] * 4 + [(None, None, 0, 0)]
    )


@pytest.mark.parametrize(
    ("logistic", "winner"), [(0.8, FOREST), (0.9, FOREST), (0.91, LOGISTIC)]
)
def test_selects_most_accurate_model_and_prefers_forest_on_tie(spark, logistic, winner):
    rows = [(LOGISTIC, logistic), (FOREST, 0.9)]
    scores_df = create_local_dataframe(spark, rows, "model string, accuracy double")
    assert collect_sorted_column(
        evaluation.select_best_model(scores_df).where("is_best"), "model"
    ) == [winner]


def test_approximate_quartiles_are_within_rank_tolerance(spark, large_data_dir):
    payments_pdf = (
        read_table(spark, large_data_dir, "fraud_transaction").toArrow().to_pandas()
    )
    estimates = queries.approx_feature_quartiles(spark, large_data_dir).collect()
    assert len(estimates) == 2 * len(features.NUMERIC_FEATURES)
    for row in estimates:
        values = (
            payments_pdf.loc[payments_pdf.is_fraud == row.is_fraud, row.feature]
            .dropna()
            .to_numpy()
        )
        assert row.value_count == len(values)
        assert (row.min_value, row.max_value) == (values.min(), values.max())
        for name, quantile in QUARTILES.items():
            assert_approx_quantile(row[name], values, quantile)


def test_synthetic_payments_match_expected_distributions(spark):
    payments_df = synthetic.draw_labels(synthetic.generate_transactions(spark, 200_000))
    validate_schema("fraud_transaction", payments_df.schema)
    payments_pdf = rules.fraud_risk(payments_df).toArrow().to_pandas()
    numeric_pdf = payments_pdf[[*features.NUMERIC_FEATURES, "weekend_transaction"]]
    assert list(numeric_pdf.mean()) == pytest.approx(
        [100, 1839.5, 5, 80, 24, 0.5], rel=0.01
    )
    assert list(numeric_pdf.std()) == pytest.approx(
        [100, 1045, math.sqrt(5), 80, 24, 0.5], rel=0.02
    )
    assert (numeric_pdf.corr().abs() > 0.01).to_numpy().sum() == len(
        numeric_pdf.columns
    )
    assert (
        payments_pdf.account_age_days.min(),
        payments_pdf.account_age_days.max(),
    ) == (30, 3649)
    proportions = payments_pdf.merchant_category.value_counts(normalize=True)
    assert list(proportions) == pytest.approx([0.2] * 5, abs=0.005)
    for risk, labels in payments_pdf.groupby("risk").is_fraud:
        assert abs(labels.mean() - risk) < 4 * math.sqrt(risk / len(labels))


def test_sampled_labels_depend_on_seed_but_not_partitioning(spark, data_dir):
    def collect_fraud_ids(labelled_df):
        return collect_sorted_column(labelled_df.where("is_fraud = 1"), "txn_id")

    shuffled_df = read_table(spark, data_dir, "fraud_transaction").repartition(
        5, rand(1)
    )
    fraud_ids = collect_fraud_ids(queries.draw_labels(spark, data_dir))
    assert fraud_ids and fraud_ids == collect_fraud_ids(
        synthetic.draw_labels(shuffled_df)
    )
    assert fraud_ids != collect_fraud_ids(queries.draw_labels(spark, data_dir, seed=1))
