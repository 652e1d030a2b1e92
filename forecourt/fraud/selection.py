"""Model selection for the two classifiers, using holdout evaluation and cross-validation."""

import logging
from collections.abc import Callable, Iterable
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, floor

from forecourt.fraud.evaluation import accuracy, select_best_model, threshold_curve
from forecourt.fraud.features import (
    KEY,
    LABEL,
    feature_table,
    merchant_codes,
    usable_payments,
)
from forecourt.fraud.models import (
    FOREST,
    LOGISTIC,
    ForestShape,
    FraudModel,
    fit_forest,
    laid_out,
    prediction,
    train_forest,
    train_logistic,
)
from forecourt.functions.columns import as_rows
from forecourt.operators.filters import filter_equals
from forecourt.operators.joins import union_all
from forecourt.operators.splits import stratified_folds, stratified_split
from forecourt.session import create_local_dataframe, run_concurrently
from forecourt.sources.workspace import materialize

log = logging.getLogger(__name__)

PROBABILITY_COLUMNS = {LOGISTIC: "logistic_probability", FOREST: "forest_probability"}
MAX_CONCURRENT_FOLDS = 2


@dataclass(frozen=True)
class Holdout:
    """Usable transactions with an 80/20 train/test ``split`` column, and their merchant codes."""

    rows: DataFrame
    codes: DataFrame

    @classmethod
    def of(cls, transactions: DataFrame) -> "Holdout":
        """Encode, materialize and split raw transactions. No later step rereads the source."""
        features_df, codes = _materialize_features(transactions)
        return cls(stratified_split(features_df, LABEL, KEY), codes)

    @property
    def train(self) -> DataFrame:
        """The training set."""
        return filter_equals(self.rows, split="train")

    @property
    def test(self) -> DataFrame:
        """The test set."""
        return filter_equals(self.rows, split="test")


@dataclass(frozen=True)
class Comparison:
    """Both models' test ``scores``, the best model (``winner``) and its test ``predictions``."""

    scores: DataFrame
    winner: FraudModel
    predictions: DataFrame


def compare_models(holdout: Holdout, shape: ForestShape = ForestShape()) -> Comparison:
    """Fit both classifiers on the training set and select the one with higher test accuracy."""
    models = _train_both_models(
        holdout.train, holdout.codes, partial(train_forest, shape=shape)
    )
    predictions = _unpivot_predictions(
        _predict_probabilities(models, holdout.test, LABEL), LABEL
    )
    ranked_df = select_best_model(accuracy(predictions, "model"))
    scores = ranked_df.collect()
    best_name = next(score.model for score in scores if score.is_best)
    log.info(
        "Chose %s from the accuracies %s",
        best_name,
        {s.model: s.accuracy for s in scores},
    )
    return Comparison(
        scores=create_local_dataframe(ranked_df.sparkSession, scores, ranked_df.schema),
        winner=next(model for model in models if model.name == best_name),
        predictions=filter_equals(predictions, model=best_name),
    )


def model_threshold_curve(model: FraudModel, test_df: DataFrame) -> DataFrame:
    """Compute the review volume and fraud detected at each whole-percent probability threshold.

    Fraud is so rare that few transactions score above 0.5, so a lower threshold is usually better.
    """
    percent = floor(100 * col("fraud_probability")).cast("int")
    return threshold_curve(model.with_probability(test_df), percent)


def compare_forest_shapes(holdout: Holdout, shapes: Iterable[ForestShape]) -> DataFrame:
    """Fit each hyperparameter combination on 80% of the training set and validate on the rest.

    The test set is not used. Higher areas under the ROC and PR curves are better, as is a lower
    ``brier_score``, the mean squared error of the predicted probability.
    """
    folds_df = stratified_folds(holdout.train, LABEL, KEY)
    scores = []
    validation_df = filter_equals(folds_df, fold=0)
    error = col("fraud_probability") - col(LABEL)
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="fraud_probability", labelCol=LABEL
    )
    with laid_out(folds_df.filter(col("fold") > 0)) as train_df:
        for shape in shapes:
            scored_df = materialize(
                fit_forest(train_df, holdout.codes, shape).with_probability(
                    validation_df
                )
            )
            aucs = [
                evaluator.setMetricName(f"areaUnder{c}").evaluate(scored_df)
                for c in ("ROC", "PR")
            ]
            scores.append(
                (*astuple(shape), *aucs, *scored_df.agg(avg(error * error)).first())
            )
    schema = (
        "max_depth int, max_bins int, min_leaf_rows int,"
        " area_under_roc double, area_under_pr double, brier_score double"
    )
    return create_local_dataframe(folds_df.sparkSession, scores, schema)


def cross_validate(
    transactions: DataFrame,
    num_folds: int = 5,
    shape: ForestShape = ForestShape(),
    folds_at_once: int = MAX_CONCURRENT_FOLDS,
) -> DataFrame:
    """Return both models' out-of-fold probabilities for every usable transaction.

    Feature scaling is also fitted on the training folds only. All fits share one cached layout of
    the data. MLlib adds a working copy per running fit, so ``folds_at_once`` bounds memory usage.
    """
    features_df, codes = _materialize_features(transactions)
    with laid_out(stratified_folds(features_df, LABEL, KEY, num_folds)) as folds_df:

        def score_fold(fold: int) -> DataFrame:
            train_df = folds_df.filter(col("fold") != fold)
            models = _train_both_models(
                train_df, codes, partial(fit_forest, shape=shape)
            )
            return _predict_probabilities(
                models, filter_equals(folds_df, fold=fold), KEY, LABEL, "fold"
            )

        jobs = (partial(score_fold, fold) for fold in range(num_folds))
        return union_all(
            run_concurrently(features_df.sparkSession, *jobs, at_once=folds_at_once)
        )


def fold_scores(cv_results: DataFrame) -> DataFrame:
    """Compute accuracy and fraud recall per model and fold from ``cross_validate`` output."""
    return accuracy(_unpivot_predictions(cv_results, LABEL, "fold"), "model", "fold")


def _materialize_features(transactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write usable feature rows to shared storage and return them with the merchant codes."""
    codes = merchant_codes(transactions)
    return materialize(feature_table(usable_payments(transactions), codes)), codes


def _train_both_models(
    train_df: DataFrame,
    codes: DataFrame,
    forest_trainer: Callable[[DataFrame, DataFrame], FraudModel],
) -> list[FraudModel]:
    jobs = (
        partial(trainer, train_df, codes)
        for trainer in (train_logistic, forest_trainer)
    )
    return run_concurrently(train_df.sparkSession, *jobs)


def _predict_probabilities(
    models: list[FraudModel], df: DataFrame, *keep_cols: str
) -> DataFrame:
    """Apply all models in one pass and materialize the result to avoid repeating inference."""
    for model in models:
        df = model.with_probability(df, PROBABILITY_COLUMNS[model.name])
    return materialize(df.select(*keep_cols, *PROBABILITY_COLUMNS.values()))


def _unpivot_predictions(probabilities: DataFrame, *keep_cols: str) -> DataFrame:
    return probabilities.select(
        *keep_cols,
        as_rows(
            {"model": name, "prediction": prediction(column)}
            for name, column in PROBABILITY_COLUMNS.items()
        ),
    )
