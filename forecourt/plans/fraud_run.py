"""Fraud job that profiles payments, selects and saves a classifier, and scores new payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from forecourt.fraud import evaluation, profile
from forecourt.fraud.features import FEATURES, LABEL
from forecourt.fraud.models import ForestShape, feature_importance, save_model
from forecourt.fraud.scoring import score_new_payments
from forecourt.fraud.selection import Comparison, Holdout, compare_models
from forecourt.functions.columns import named
from forecourt.session import map_concurrently, run_concurrently
from forecourt.sources.files import join_path
from forecourt.sources.tables import read_table
from forecourt.sources.text_files import write_csv, write_text
from forecourt.sources.workspace import materialize, resolve_output_dir, write_table

PROFILES = {
    "class_balance": profile.class_balance,
    "amount_histogram_by_class": profile.amount_histogram_by_class,
    "account_age_box_stats": profile.account_age_box_stats,
    "correlation_matrix": profile.correlation_matrix,
    "fraud_rate_by_merchant": profile.fraud_rate_by_merchant,
    "fraud_rate_by_weekend": profile.fraud_rate_by_weekend,
}

# The headings and number formats of the text summary.
SUMMARY_TEMPLATE = """\
Model Used: {model_used}
Accuracy: {accuracy:.4f}
Dataset Size: {dataset_size}
Training Samples: {training_samples}
Test Samples: {test_samples}
Fraud Rate: {fraud_rate:.2%}
Features Used: {features_used}

Classification Report:
{report}"""


def run_fraud_models(
    payments_df: DataFrame, out_dir: str, shape: ForestShape = ForestShape()
) -> DataFrame:
    """Run the fraud job end to end and return a single-row summary.

    Writes ``profile/`` and ``evaluation/`` (CSV), the best ``model``, the ``scores`` of
    unlabelled payments (Parquet) and a ``summary`` (text) under ``out_dir``.
    """
    _, summary_df = run_concurrently(
        payments_df.sparkSession,
        lambda: _write_profiles(payments_df, join_path(out_dir, "profile")),
        lambda: _select_model_and_score(payments_df, out_dir, shape),
    )
    return summary_df


def fraud_model_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    shape: ForestShape = ForestShape(),
) -> DataFrame:
    """Run the fraud job on the payments in ``data_dir``."""
    payments_df = read_table(spark, data_dir, "fraud_transaction")
    return run_fraud_models(payments_df, resolve_output_dir(spark, out_dir), shape)


def build_run_summary(holdout: Holdout, comparison: Comparison) -> DataFrame:
    """Return one row with the best model, its test metrics, and usable row count and fraud rate."""
    dataset_size, fraud_rate = holdout.rows.agg(count("*"), avg(LABEL)).first()
    outcome_cols = evaluation.OUTCOMES.values()
    test_count = sum(map(col, outcome_cols))
    summary_exprs = {
        "model_used": lit(comparison.winner.name),
        "accuracy": (col("true_negatives") + col("true_positives")) / test_count,
        "dataset_size": lit(dataset_size).cast("bigint"),
        "training_samples": dataset_size - test_count,
        "test_samples": test_count,
        "fraud_rate": lit(fraud_rate),
        "features_used": lit(",".join(FEATURES)),
    }
    return evaluation.count_outcomes(comparison.predictions).select(
        *named(summary_exprs), *outcome_cols
    )


def write_run_summary(summary_df: DataFrame, report_df: DataFrame, path: str) -> None:
    """Write the summary and classification report as text, overwriting any previous output."""
    template_values = summary_df.first().asDict() | {
        "report": evaluation.format_report(report_df)
    }
    write_text(
        summary_df.sparkSession, SUMMARY_TEMPLATE.format_map(template_values), path
    )


def _write_profiles(payments_df: DataFrame, profile_dir: str) -> None:
    def write_profile(name: str) -> None:
        write_csv(PROFILES[name](payments_df), join_path(profile_dir, name))

    map_concurrently(payments_df.sparkSession, write_profile, PROFILES)


def _select_model_and_score(
    payments_df: DataFrame, out_dir: str, shape: ForestShape
) -> DataFrame:
    holdout = Holdout.of(payments_df)
    comparison = compare_models(holdout, shape)
    scores_df = score_new_payments(comparison.winner, payments_df)
    summary_df, *_ = run_concurrently(
        payments_df.sparkSession,
        lambda: _write_evaluation(holdout, comparison, out_dir),
        lambda: save_model(comparison.winner, join_path(out_dir, "model")),
        lambda: write_table(scores_df, join_path(out_dir, "scores")),
    )
    return summary_df


def _write_evaluation(
    holdout: Holdout, comparison: Comparison, out_dir: str
) -> DataFrame:
    report_df = evaluation.classification_report(comparison.predictions)
    tables = {
        "model_scores": comparison.scores,
        "confusion_matrix": evaluation.confusion_matrix(comparison.predictions),
        "classification_report": report_df,
        # Written empty if the random forest was not selected, to overwrite stale importances.
        "feature_importance": feature_importance(comparison.winner),
    }

    def write_evaluation_table(name: str) -> None:
        write_csv(tables[name], join_path(out_dir, "evaluation", name))

    map_concurrently(report_df.sparkSession, write_evaluation_table, tables)
    summary_df = materialize(build_run_summary(holdout, comparison))
    write_run_summary(summary_df, report_df, join_path(out_dir, "summary"))
    return summary_df
