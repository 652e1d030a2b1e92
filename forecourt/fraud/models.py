"""Train, explain, save and load the two fraud classifiers.

Throughout this module, ``train`` holds labelled, complete rows of the feature table, and ``codes``
holds the merchant category codes used to encode them.
"""

import math
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, count_if, exp, lit, when

from forecourt.fraud.features import (
    FEATURES,
    KEY,
    LABEL,
    is_complete,
    merchant_codes,
    usable_payments,
    with_merchant_code,
)
from forecourt.fraud.forest import BinnedForest, grow_forest
from forecourt.fraud.trees import GrowthConfig
from forecourt.operators.encoding import CODES_SCHEMA
from forecourt.operators.ranks import lookup_by_class
from forecourt.operators.scaling import (
    FeatureScale,
    ScalingParams,
    load_scaling,
    save_scaling,
    scale_of,
    z_scores,
)
from forecourt.session import cached, create_local_dataframe
from forecourt.settings import SEED
from forecourt.sources.files import exists, join_path

LOGISTIC = "Logistic Regression"
FOREST = "Random Forest"
TREES = 100

# MLlib stores a weight per row and tree, and shuffles every node's full histogram from each
# partition. Above this row count, ``grow_forest`` does the same work far more cheaply.
MAX_MLLIB_FOREST_ROWS = 100_000

_MIN_FOREST_PARTITIONS = 8
_ROWS_PER_FOREST_PARTITION = 250_000

# Declare both classes so a forest outputs a fraud probability even if trained without fraud rows.
_TWO_CLASSES = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class ForestShape:
    """Random forest hyperparameters. Use ``compare_forest_shapes`` to tune them for a dataset.

    Each level of depth costs another pass over the data; MLlib allows up to 30. ``max_bins`` limits
    the split candidates per feature, and ``min_leaf_rows`` is the minimum number of rows per leaf.
    """

    max_depth: int = 13
    max_bins: int = 256
    min_leaf_rows: int = 5


@dataclass(frozen=True)
class FraudModel:
    """A classifier and the preprocessing state for scoring. ``scaling`` is empty for a forest."""

    classifier: LogisticRegressionModel | RandomForestClassificationModel | BinnedForest
    codes: DataFrame
    scaling: ScalingParams

    @property
    def name(self) -> str:
        """The model's display name: ``Logistic Regression`` or ``Random Forest``."""
        return (
            LOGISTIC if isinstance(self.classifier, LogisticRegressionModel) else FOREST
        )

    def with_probability(
        self, rows: DataFrame, name: str = "fraud_probability"
    ) -> DataFrame:
        """Add a fraud probability column, which is null if any of the seven features is null."""
        if self.name == LOGISTIC:
            # A native column expression stays in whole-stage codegen and avoids building vectors.
            scaled = z_scores(self.scaling)
            weights = zip(
                FEATURES, self.classifier.coefficients.toArray().tolist(), strict=True
            )
            margin = self.classifier.intercept + sum(
                scaled[f] * weight for f, weight in weights
            )
            return rows.withColumn(name, 1 / (1 + exp(-margin)))
        if isinstance(self.classifier, BinnedForest):
            fraud_probability = self.classifier.probability(rows.sparkSession)
            return rows.withColumn(name, when(is_complete(), fraud_probability))
        imputed = {feature: coalesce(feature, lit(0)) for feature in FEATURES}
        scored = self.classifier.transform(
            rows.withColumn("features", _assemble_feature_vector(imputed))
        )
        fraud_probability = vector_to_array(col("probability"))[1]
        return scored.select(
            *rows.columns, when(is_complete(), fraud_probability).alias(name)
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add the ``fraud_probability`` and thresholded ``prediction`` columns."""
        return self.with_probability(rows).withColumn(
            "prediction", prediction("fraud_probability")
        )


def prediction(probability_col: str) -> Column:
    """Return 1 where the fraud probability exceeds 0.5, otherwise 0."""
    return (col(probability_col) > 0.5).cast("int")


def train_logistic(
    train: DataFrame, codes: DataFrame, balanced: bool = False
) -> FraudModel:
    """Fit a logistic regression to convergence on standardized features.

    The objective is the summed log loss plus an L2 penalty of half the sum of squared coefficients.
    ``balanced`` gives both classes the same total weight, so the rare fraud class is not ignored.
    """
    count_exprs = [count_if(col(LABEL) == label) for label in (0, 1)]
    num_legitimate, num_fraud, *scales = train.agg(
        *count_exprs, *map(scale_of, FEATURES)
    ).first()
    if not num_legitimate or not num_fraud:
        raise ValueError(
            "the training rows must include both legitimate and fraudulent payments"
        )
    scaling = dict(zip(FEATURES, map(FeatureScale._make, scales), strict=True))
    counts = {0: num_legitimate, 1: num_fraud}
    total = num_legitimate + num_fraud
    weights = {
        label: total / (2 * count) if balanced else 1.0
        for label, count in counts.items()
    }
    examples = train.select(
        col(LABEL).alias("label"),
        lookup_by_class(LABEL, weights).alias("weight"),
        _assemble_feature_vector(z_scores(scaling)).alias("features"),
    )
    # MLlib averages the loss, so a penalty of 1 on the summed loss becomes regParam = 1 / total.
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=1 / total,
        standardization=False,
        maxIter=500,
        tol=1e-9,
    )
    return FraudModel(estimator.fit(examples), codes, scaling)


def train_on_all(payments: DataFrame) -> FraudModel:
    """Fit the logistic regression on all usable raw payments, with no holdout set."""
    codes = merchant_codes(payments)
    return train_logistic(with_merchant_code(usable_payments(payments), codes), codes)


def train_forest(
    train: DataFrame,
    codes: DataFrame,
    shape: ForestShape = ForestShape(),
    trees: int = TREES,
    seed: int = SEED,
) -> FraudModel:
    """Fit a random forest on unscaled features."""
    num_rows = train.count()
    if num_rows > MAX_MLLIB_FOREST_ROWS:
        return _train_large_forest(train, num_rows, codes, shape, trees, seed)
    with laid_out(train) as sorted_train:
        return fit_forest(sorted_train, codes, shape, trees, seed)


def laid_out(rows: DataFrame) -> AbstractContextManager[DataFrame]:
    """Repartition and sort rows by ID, caching them for the duration of a ``with`` block.

    MLlib samples per partition, so a deterministic layout makes the forest reproducible across
    clusters, file layouts and executor failures.
    """
    num_partitions = max(
        _MIN_FOREST_PARTITIONS, math.ceil(rows.count() / _ROWS_PER_FOREST_PARTITION)
    )
    return cached(rows.repartition(num_partitions, KEY).sortWithinPartitions(KEY))


def fit_forest(
    train: DataFrame,
    codes: DataFrame,
    shape: ForestShape,
    trees: int = TREES,
    seed: int = SEED,
) -> FraudModel:
    """Fit a random forest on rows prepared by ``laid_out``, or any filtered subset of them."""
    num_rows = train.count()
    if num_rows > MAX_MLLIB_FOREST_ROWS:
        return _train_large_forest(train, num_rows, codes, shape, trees, seed)
    examples = train.select(
        col(LABEL).cast("double").alias("label", metadata=_TWO_CLASSES),
        _assemble_feature_vector({feature: col(feature) for feature in FEATURES}).alias(
            "features"
        ),
    )
    estimator = RandomForestClassifier(
        numTrees=trees,
        maxDepth=shape.max_depth,
        maxBins=shape.max_bins,
        minInstancesPerNode=shape.min_leaf_rows,
        seed=seed,
    )
    # Copying drops the training summary, which would serialize the session into every scoring task.
    return FraudModel(estimator.fit(examples).copy(), codes, scaling={})


def feature_importance(model: FraudModel) -> DataFrame:
    """Rank a forest's features by normalized Gini importance. Return no rows for other models."""
    importances = []
    if isinstance(model.classifier, BinnedForest):
        importances = model.classifier.importances()
    elif model.name == FOREST:
        importances = model.classifier.featureImportances.toArray().tolist()
    ranked = sorted(
        zip(FEATURES, importances, strict=False), key=lambda pair: (-pair[1], pair[0])
    )
    rows = [(*pair, rank) for rank, pair in enumerate(ranked, start=1)]
    schema = "feature string, importance double, position int"
    return create_local_dataframe(model.codes.sparkSession, rows, schema)


def logistic_coefficients(model: FraudModel) -> DataFrame:
    """Return each term's coefficient and its odds ratio per standard deviation."""
    weights = zip(
        FEATURES, model.classifier.coefficients.toArray().tolist(), strict=True
    )
    terms = [(feature, *model.scaling[feature], weight) for feature, weight in weights]
    terms.append(("intercept", None, None, model.classifier.intercept))
    schema = (
        "term string, feature_mean double, feature_scale double, coefficient double"
    )
    coefficients = create_local_dataframe(model.codes.sparkSession, terms, schema)
    return coefficients.withColumn("odds_ratio", exp("coefficient"))


def save_model(model: FraudModel, path: str) -> None:
    """Save a classifier with its merchant codes and scaling, overwriting any existing model."""
    if isinstance(model.classifier, BinnedForest):
        model.classifier.save(model.codes.sparkSession, join_path(path, "classifier"))
    else:
        PipelineModel([model.classifier]).write().overwrite().save(
            join_path(path, "classifier")
        )
    model.codes.write.mode("overwrite").parquet(join_path(path, "codes"))
    save_scaling(model.codes.sparkSession, model.scaling, join_path(path, "scaling"))


def load_model(spark: SparkSession, path: str) -> FraudModel:
    """Load a model written by ``save_model``."""
    if exists(spark, join_path(path, "classifier", "metadata")):
        (classifier,) = PipelineModel.load(join_path(path, "classifier")).stages
    else:
        classifier = BinnedForest.load(spark, join_path(path, "classifier"))
    codes = spark.read.schema(CODES_SCHEMA).parquet(join_path(path, "codes"))
    return FraudModel(
        classifier, codes, load_scaling(spark, join_path(path, "scaling"))
    )


def _train_large_forest(
    train: DataFrame,
    rows: int,
    codes: DataFrame,
    shape: ForestShape,
    trees: int,
    seed: int,
) -> FraudModel:
    """Fit a ``BinnedForest``. Data layout does not affect it, so ``laid_out`` is not needed."""
    config = GrowthConfig(
        len(FEATURES), shape.max_depth, shape.max_bins, shape.min_leaf_rows, seed
    )
    return FraudModel(grow_forest(train, rows, trees, config), codes, scaling={})


def _assemble_feature_vector(values: dict[str, Column]) -> Column:
    return array_to_vector(
        array(*(values[feature].cast("double") for feature in FEATURES))
    )
