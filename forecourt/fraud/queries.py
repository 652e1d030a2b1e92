"""Run individual fraud pipeline steps on the payments in a data directory."""

from collections.abc import Callable
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from forecourt.fraud import (
    evaluation,
    features,
    models,
    profile,
    rules,
    selection,
    synthetic,
)
from forecourt.fraud.drift import feature_drift
from forecourt.fraud.features import FEATURES, KEY, LABEL
from forecourt.fraud.models import ForestShape
from forecourt.fraud.scoring import score_new_payments
from forecourt.functions.columns import named
from forecourt.operators import profiling, splits
from forecourt.operators.scaling import fit_scaling, save_scaling, z_scores
from forecourt.settings import SEED
from forecourt.sources.files import join_path
from forecourt.sources.tables import read_table, table_path
from forecourt.sources.text_files import write_csv, write_text
from forecourt.sources.workspace import materialize, resolve_output_dir, create_temp_dir


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five payments with the smallest IDs."""
    return profiling.preview_rows(_read_payments(spark, data_dir), KEY)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number and percentage of legitimate and fraudulent payments."""
    return profile.class_balance(_read_payments(spark, data_dir))


def amount_histogram_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram of payment amounts for each class."""
    return profile.amount_histogram_by_class(_read_payments(spark, data_dir))


def account_age_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outliers of account age for each class."""
    return profile.account_age_box_stats(_read_payments(spark, data_dir))


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of every numeric feature for each class."""
    return profile.approx_feature_quartiles(_read_payments(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations among the numeric features and the label."""
    return profile.correlation_matrix(_read_payments(spark, data_dir))


def fraud_rate_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate per merchant category."""
    return profile.fraud_rate_by_merchant(_read_payments(spark, data_dir))


def fraud_rate_by_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate for weekdays and weekends."""
    return profile.fraud_rate_by_weekend(_read_payments(spark, data_dir))


def fraud_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's rule-based risk score and the rules it triggered."""
    return rules.fraud_risk(_read_payments(spark, data_dir)).select(
        KEY, *rules.RISK_RULES, "risk"
    )


def risk_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review volume and detection metrics at each rule-based risk threshold."""
    return rules.risk_threshold_curve(_read_payments(spark, data_dir))


def draw_labels(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Sample payment labels from the risk rules to build a training set with known ground truth."""
    return synthetic.draw_labels(_read_payments(spark, data_dir), seed=seed)


def generate_payments(
    spark: SparkSession, out_dir: str, rows: int = 2000, seed: int = SEED
) -> DataFrame:
    """Write synthetic labelled payments to a new data directory as sample fraud job input."""
    payments = synthetic.draw_labels(
        synthetic.generate_transactions(spark, rows, seed), seed=seed
    )
    payments.write.parquet(
        table_path(out_dir, "fraud_transaction"), mode="errorifexists"
    )
    return _read_payments(spark, out_dir)


def screen_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy and fraud recall of the rule-based classifier."""
    return evaluation.accuracy(
        rules.predict_with_rules(_read_payments(spark, data_dir))
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of the rule-based classifier."""
    return evaluation.confusion_matrix(
        rules.predict_with_rules(_read_payments(spark, data_dir))
    )


def classification_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate the rule-based classifier and write ``<out_dir>/classification_report``."""
    report = materialize(
        evaluation.classification_report(
            rules.predict_with_rules(_read_payments(spark, data_dir))
        )
    )
    path = join_path(resolve_output_dir(spark, out_dir), "classification_report")
    write_text(spark, evaluation.format_report(report), path)
    return report


def fraud_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's seven model features and its label."""
    payments = _read_payments(spark, data_dir)
    return features.feature_table(payments, features.merchant_codes(payments))


def fraud_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between new and labelled payments."""
    return feature_drift(materialize(fraud_feature_table(spark, data_dir)))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split usable payments 80/20 into training and test sets, stratified by label."""
    usable_payments = features.usable_payments(_read_payments(spark, data_dir))
    return splits.stratified_split(usable_payments, LABEL, KEY).select(
        KEY, LABEL, "split"
    )


def standardize_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit scaling on usable rows, save it to ``<out_dir>/scaling`` and standardize all payments."""
    df = fraud_feature_table(spark, data_dir).withColumn(
        "is_training", features.is_usable()
    )
    scaling = fit_scaling(df.filter("is_training"), FEATURES)
    save_scaling(
        spark, scaling, join_path(resolve_output_dir(spark, out_dir), "scaling")
    )
    return df.select(KEY, "is_training", *named(z_scores(scaling)))


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic regression on the training set and score every usable payment."""
    return _train_and_predict(_read_payments(spark, data_dir), models.train_logistic)


def train_balanced_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``train_logistic`` with balanced class weights."""
    train_fn = partial(models.train_logistic, balanced=True)
    return _train_and_predict(_read_payments(spark, data_dir), train_fn)


def train_forest(
    spark: SparkSession, data_dir: str, shape: ForestShape = ForestShape()
) -> DataFrame:
    """Fit the 100-tree random forest on the training set and score every usable payment."""
    return _train_and_predict(
        _read_payments(spark, data_dir), partial(models.train_forest, shape=shape)
    )


def compare_forest_shapes(
    spark: SparkSession,
    data_dir: str,
    depths: str = "6,10,13,20",
    bins: str = "32,256",
    leaf_rows: str = "5",
) -> DataFrame:
    """Grid search the listed hyperparameters on a validation split of the training set."""
    grid = product(
        *(map(int, values.split(",")) for values in (depths, bins, leaf_rows))
    )
    holdout = selection.Holdout.of(_read_payments(spark, data_dir))
    return selection.compare_forest_shapes(
        holdout, (ForestShape(*params) for params in grid)
    )


def feature_importance(
    spark: SparkSession, data_dir: str, shape: ForestShape = ForestShape()
) -> DataFrame:
    """Rank the seven features by random forest feature importance."""
    holdout = selection.Holdout.of(_read_payments(spark, data_dir))
    return models.feature_importance(
        models.train_forest(holdout.train, holdout.codes, shape)
    )


def forest_threshold_curve(
    spark: SparkSession, data_dir: str, shape: ForestShape = ForestShape()
) -> DataFrame:
    """Compute the forest's review volume and detection metrics per threshold on the test set."""
    holdout = selection.Holdout.of(_read_payments(spark, data_dir))
    forest = models.train_forest(holdout.train, holdout.codes, shape)
    return selection.model_threshold_curve(forest, holdout.test)


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logistic regression coefficients and odds ratios, fitted on all usable payments."""
    return models.logistic_coefficients(
        models.train_on_all(_read_payments(spark, data_dir))
    )


def select_best_model(
    spark: SparkSession, data_dir: str, shape: ForestShape = ForestShape()
) -> DataFrame:
    """Compare both classifiers' accuracy on the same test set and flag the best model."""
    comparison = selection.compare_models(
        selection.Holdout.of(_read_payments(spark, data_dir)), shape
    )
    return comparison.scores.select(
        "model", "test_rows", "correct", "accuracy", "is_best"
    )


def score_new_transactions(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    shape: ForestShape = ForestShape(),
) -> DataFrame:
    """Score the unlabelled payments with the model saved in ``model_dir``.

    If it is omitted, first train both classifiers and save the best to a temporary directory.
    """
    payments = _read_payments(spark, data_dir)
    if model_dir is None:
        model_dir = create_temp_dir(spark)
        comparison = selection.compare_models(selection.Holdout.of(payments), shape)
        models.save_model(comparison.winner, model_dir)
    return score_new_payments(models.load_model(spark, model_dir), payments)


def cross_validate_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    shape: ForestShape = ForestShape(),
    folds_at_once: int = selection.MAX_CONCURRENT_FOLDS,
) -> DataFrame:
    """Return both models' out-of-fold probabilities from five-fold cross-validation.

    Per-fold scores are written to ``<out_dir>/fold_scores``.
    """
    payments = _read_payments(spark, data_dir)
    predictions = selection.cross_validate(
        payments, shape=shape, folds_at_once=folds_at_once
    )
    path = join_path(resolve_output_dir(spark, out_dir), "fold_scores")
    write_csv(selection.fold_scores(predictions), path)
    return predictions


def _read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fraud_transaction")


def _train_and_predict(
    payments: DataFrame, train_fn: Callable[[DataFrame, DataFrame], models.FraudModel]
) -> DataFrame:
    holdout = selection.Holdout.of(payments)
    predictions = train_fn(holdout.train, holdout.codes).predict(holdout.rows)
    return predictions.select(KEY, LABEL, "split", "fraud_probability", "prediction")
