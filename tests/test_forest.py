"""Test the binned random forest for large datasets against brute-force search and MLlib.

All payment data in these tests is synthetic.
"""

from dataclasses import replace
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from forecourt.fraud import forest, models, queries, trees
from forecourt.fraud.features import FEATURES
from forecourt.fraud.scoring import score_new_payments
from forecourt.fraud.selection import Holdout
from forecourt.fraud.synthetic import draw_labels, generate_transactions
from forecourt.plans.fraud_run import fraud_model_run
from forecourt.sources.tables import table_path
from tests.building import read_csv_records
from tests.comparing import assert_rows_equal

TREE_PARAMS = trees.GrowthConfig(
    len(FEATURES), max_depth=5, bins=8, min_leaf_rows=5, seed=42
)
FOREST_PARAMS = models.ForestShape(max_depth=4)


@pytest.fixture
def always_binned(monkeypatch):
    """Force binned training across multiple partitions, even for small datasets."""
    monkeypatch.setattr(models, "MAX_MLLIB_FOREST_ROWS", 0)
    monkeypatch.setattr(forest, "_MIN_PARTITION_ROWS", 1000)
    monkeypatch.delattr(models, "RandomForestClassifier")


@pytest.fixture(scope="module")
def payments(spark):
    """Generate payments, labelling high amounts from newer accounts and a few others as fraud."""
    is_suspicious = (col("transaction_amount") > 80) & (col("account_age_days") < 2000)
    labelled_df = draw_labels(generate_transactions(spark, 3000))
    return labelled_df.withColumn(
        "is_fraud", greatest("is_fraud", is_suspicious.cast("int"))
    )


@pytest.fixture(scope="module")
def holdout(payments):
    return Holdout.of(payments)


@pytest.fixture(scope="module")
def binned(holdout):
    config = replace(
        TREE_PARAMS, max_depth=FOREST_PARAMS.max_depth, bins=FOREST_PARAMS.max_bins
    )
    classifier = forest.grow_forest(
        holdout.train, holdout.train.count(), models.TREES, config
    )
    return models.FraudModel(classifier, holdout.codes, scaling={})


def weighted_gini_impurity(labels):
    fraud_count = int(labels.sum())
    return Fraction(2 * fraud_count * (len(labels) - fraud_count), len(labels))


@pytest.mark.parametrize("max_counters", [trees.MAX_COUNTERS, 100])
def test_node_splits_maximize_gini_gain(max_counters):
    config = replace(TREE_PARAMS, max_counters=max_counters)
    rng = np.random.default_rng(1)
    bins = rng.integers(8, size=(900, 7), dtype=np.uint8)
    labels = (rng.random(900) < (bins[:, 0] + bins[:, 3]) / 14).astype(np.int8)
    draws = rng.integers(2**64, size=900, dtype=np.uint64)
    chunks = [
        trees.BinnedRows(draws[s], labels[s], bins[s]) for s in (np.s_[:1], np.s_[1:])
    ]
    nodes, candidate_features = trees.init_tree(), {}
    while nodes["open"].any():
        candidate_features |= zip(*config.candidates(0, nodes), strict=True)
        nodes = config.split(0, nodes, config.count(0, nodes, chunks))

    rows_by_node = {0: np.repeat(*config.sample(0, draws))}
    expected_decrease = np.zeros(7)
    for node_id, node in enumerate(nodes):
        rows = rows_by_node[node_id]
        node_labels = labels[rows]
        assert (node["rows"], node["frauds"]) == (len(rows), node_labels.sum())
        gains = {
            (feature, threshold): weighted_gini_impurity(node_labels)
            - weighted_gini_impurity(node_labels[is_left])
            - weighted_gini_impurity(node_labels[~is_left])
            for feature in candidate_features.get(node_id, range(7))
            for threshold in range(8)
            if node["depth"] < 5
            and 5
            <= (is_left := bins[rows, feature] <= threshold).sum()
            <= len(rows) - 5
        }
        best_gain = max(gains.values(), default=0)
        assert (node["left"] > 0) == (best_gain > 0)
        if node["left"]:
            assert gains[node["feature"], node["threshold"]] == best_gain
            expected_decrease[node["feature"]] += best_gain
            is_left = bins[rows, node["feature"]] <= node["threshold"]
            rows_by_node[node["left"]], rows_by_node[node["left"] + 1] = (
                rows[is_left],
                rows[~is_left],
            )
        else:
            assert set(trees.fraud_share(nodes, bins[rows])) == {node_labels.mean()}
    assert nodes["depth"].max() == 5
    np.testing.assert_allclose(trees.impurity_decrease(nodes, 7), expected_decrease)


def test_bootstrap_samples_are_independent_across_trees():
    draws = np.random.default_rng(2).integers(2**64, size=200_000, dtype=np.uint64)
    weights = np.array(
        [np.bincount(*TREE_PARAMS.sample(tree, draws), len(draws)) for tree in range(5)]
    )
    np.testing.assert_allclose(weights.mean(axis=1), 1, atol=0.01)
    np.testing.assert_allclose((weights == 0).mean(axis=1), np.exp(-1), atol=0.01)
    np.testing.assert_allclose(np.cov(weights), np.eye(5), atol=0.02)


def test_large_dataset_trains_on_all_rows_without_mllib(spark, holdout, monkeypatch):
    monkeypatch.delattr(models, "RandomForestClassifier")
    columns = dict.fromkeys(FEATURES, col("txn_id") % 100)
    columns["is_fraud"] = (col("txn_id") % 100 >= 90).cast("int")
    train_df = spark.range(120_000).toDF("txn_id").withColumns(columns)
    model = models.train_forest(train_df, holdout.codes)
    roots = np.array([nodes[0] for nodes in model.classifier.trees])
    assert list(roots["threshold"]) == [89.5] * 100
    assert roots["rows"].mean() == pytest.approx(120_000, rel=0.002)
    counts_df = model.predict(train_df).groupBy("is_fraud", "fraud_probability").count()
    assert_rows_equal(counts_df, [(0, 0, 108_000), (1, 1, 12_000)])


def test_binned_forest_is_independent_of_partitioning(holdout, binned, always_binned):
    repartitioned_df = holdout.train.repartition(5, "account_age_days")
    retrained = models.train_forest(repartitioned_df, holdout.codes, FOREST_PARAMS)
    for nodes, retrained_nodes in zip(
        binned.classifier.trees, retrained.classifier.trees, strict=True
    ):
        np.testing.assert_array_equal(nodes, retrained_nodes)


def test_binned_forest_trained_without_fraud_predicts_zero(holdout, always_binned):
    model = models.train_forest(
        holdout.train.where("is_fraud = 0"), holdout.codes, trees=3
    )
    assert_rows_equal(
        model.predict(holdout.test).select("fraud_probability").distinct(), [(0,)]
    )
    assert model.classifier.importances() == [0] * 7


@pytest.fixture(scope="module")
def by_mllib(holdout):
    return models.train_forest(holdout.train, holdout.codes, FOREST_PARAMS)


def test_probabilities_are_close_to_mllib(holdout, binned, by_mllib):
    scored_df = binned.with_probability(
        by_mllib.with_probability(holdout.test, "mllib"), "binned"
    )
    diff = col("binned") - col("mllib")
    mean_diff, mean_abs_diff = scored_df.agg(avg(diff), avg(F.abs(diff))).first()
    assert abs(mean_diff) < 0.01 and mean_abs_diff < 0.03


@pytest.fixture(scope="module")
def payments_dir(payments, tmp_path_factory):
    """Write the payments plus two unlabelled rows, the second with a null amount."""
    new_df = (
        payments.orderBy("txn_id")
        .limit(2)
        .withColumn("is_fraud", lit(None).cast("int"))
    )
    first_id = new_df.first().txn_id
    amount = when(col("txn_id") == first_id, col("transaction_amount"))
    new_df = new_df.withColumns(
        {"transaction_amount": amount, "txn_id": col("txn_id") - first_id + 9001}
    )
    base_dir = str(tmp_path_factory.mktemp("payments"))
    payments.unionByName(new_df).write.parquet(
        table_path(base_dir, "fraud_transaction")
    )
    return base_dir


def test_cross_validation_scores_binned_forest_out_of_fold(
    spark, payments_dir, holdout, tmp_path, always_binned
):
    cv_df = queries.cross_validate_models(
        spark, payments_dir, str(tmp_path), FOREST_PARAMS
    )
    folds_df = holdout.rows.join(cv_df["txn_id", "fold"], "txn_id")
    fold_model = models.train_forest(
        folds_df.where("fold != 3"), holdout.codes, FOREST_PARAMS
    )
    expected_df = fold_model.with_probability(folds_df.where("fold = 3"))[
        "txn_id", "fraud_probability"
    ]
    assert_rows_equal(
        cv_df.where("fold = 3")["txn_id", "forest_probability"], expected_df.collect()
    )
    assert cv_df.dropna().count() == 3000
    assert len(read_csv_records(tmp_path / "fold_scores")[1]) == 10


def test_binned_forest_is_evaluated_on_full_test_set(
    spark, payments_dir, holdout, binned, always_binned
):
    correct_count = binned.predict(holdout.test).where("prediction = is_fraud").count()
    best_df = queries.select_best_model(spark, payments_dir, FOREST_PARAMS).where(
        "is_best"
    )
    assert_rows_equal(
        best_df, [(models.FOREST, 600, correct_count, correct_count / 600, True)]
    )


def test_pipeline_saves_binned_forest_and_feature_importances(
    spark, payments_dir, binned, tmp_path, always_binned
):
    summary = fraud_model_run(spark, payments_dir, str(tmp_path), FOREST_PARAMS).first()
    assert (summary.model_used, summary.training_samples) == (models.FOREST, 2400)
    assert len(read_csv_records(tmp_path / "evaluation" / "feature_importance")[1]) == 7
    loaded_forest = models.load_model(spark, str(tmp_path / "model")).classifier
    for nodes, expected_nodes in zip(
        loaded_forest.trees, binned.classifier.trees, strict=True
    ):
        np.testing.assert_array_equal(nodes, expected_nodes)


def test_binned_forest_scores_are_unchanged_after_save_and_load(
    spark, payments_dir, binned, always_binned
):
    raw_df = spark.read.parquet(table_path(payments_dir, "fraud_transaction"))
    complete, incomplete = scores = sorted(score_new_payments(binned, raw_df).collect())
    assert complete.scored and incomplete[1:] == (
        models.FOREST,
        False,
        None,
        None,
        None,
    )
    assert_rows_equal(
        queries.score_new_transactions(spark, payments_dir, shape=FOREST_PARAMS), scores
    )


def test_saved_binned_and_mllib_forests_overwrite_each_other(
    spark, holdout, binned, by_mllib, tmp_path
):
    for model in (binned, by_mllib, binned):
        models.save_model(model, str(tmp_path))
        loaded = models.load_model(spark, str(tmp_path))
        assert_rows_equal(
            loaded.predict(holdout.test), model.predict(holdout.test).collect()
        )


def test_binned_forest_threshold_curve_matches_test_set_counts(
    spark, payments_dir, holdout, binned, always_binned
):
    pdf = binned.with_probability(holdout.test).toArrow().to_pandas()
    percent = (100 * pdf.fraud_probability).astype(int)
    expected = [
        (t, (percent >= t).sum(), pdf.is_fraud[percent >= t].sum())
        for t in set(percent)
    ]
    curve_df = queries.forest_threshold_curve(spark, payments_dir, FOREST_PARAMS)
    assert_rows_equal(
        curve_df["threshold_percent", "flagged", "frauds_caught"], expected
    )


def test_feature_importances_are_close_to_mllib(
    spark, payments_dir, by_mllib, always_binned
):
    importance_df = queries.feature_importance(spark, payments_dir, FOREST_PARAMS)
    importances = dict(importance_df["feature", "importance"].collect())
    expected = dict(
        models.feature_importance(by_mllib)["feature", "importance"].collect()
    )
    assert importances == pytest.approx(expected, abs=0.08)
    assert sum(importances.values()) == pytest.approx(1)


def test_binned_forest_fits_training_set_and_predicts_all_rows(
    spark, payments_dir, holdout, binned, always_binned
):
    scored_df = queries.train_forest(spark, payments_dir, FOREST_PARAMS)
    assert_rows_equal(
        scored_df, binned.predict(holdout.rows).select(scored_df.columns).collect()
    )
    assert scored_df.dropna().count() == 3000


def generate_imbalanced_fraud_data(num_rows, num_bins):
    """Generate binned rows with fraud concentrated in the top decile of two features."""
    rng = np.random.default_rng(3)
    values = rng.integers(
        num_bins, size=(num_rows, 7), dtype=np.min_scalar_type(num_bins - 1)
    )
    fraud_probability = 0.02 + 0.4 * (values[:, :2] >= 0.9 * num_bins).sum(axis=1)
    labels = (rng.random(num_rows) < fraud_probability).astype(np.int8)
    return trees.BinnedRows(
        rng.integers(2**64, size=num_rows, dtype=np.uint64), labels, values
    )


def traverse_to_leaves(nodes, values):
    """Return each row's leaf index by traversing the tree one node at a time."""
    row_node_ids = np.zeros(len(values), int)
    for node_id in np.flatnonzero(nodes["left"]):
        node = nodes[node_id]
        mask = row_node_ids == node_id
        row_node_ids[mask] = node["left"] + (
            values[mask, node["feature"]] > node["threshold"]
        )
    return row_node_ids


@pytest.mark.parametrize(
    "settings",
    [
        {"max_depth": 0},
        {"max_depth": 13, "bins": 256},
        {"max_depth": 9, "bins": 3000},
        {"max_depth": 30, "bins": 20, "min_leaf_rows": 1, "max_counters": 400},
    ],
)
def test_histogram_subtraction_builds_same_tree_as_direct_counting(settings):
    config = replace(TREE_PARAMS, **settings)
    rows = generate_imbalanced_fraud_data(40_000, config.bins)
    chunks = [
        trees.BinnedRows(*(field[s] for field in rows)) for s in (np.s_[:7], np.s_[7:])
    ]
    nodes, builder = trees.init_tree(), trees.Sapling.sown(config, 4)
    while nodes["open"].any():
        nodes = config.split(4, nodes, config.count(4, nodes, [rows]))
        builder = builder.grown(
            sum((builder.count([chunk]) for chunk in chunks), builder.no_counts())
        )
        np.testing.assert_array_equal(builder.nodes, nodes)
        assert builder.kept.size <= trees.MAX_CACHED_COUNTERS
    indices, weights = config.sample(4, rows.draws)
    leaf_counts = np.bincount(
        traverse_to_leaves(nodes, rows.bins[indices]), weights, len(nodes)
    )
    np.testing.assert_array_equal(leaf_counts, nodes["rows"] * (nodes["left"] == 0))


def test_only_smaller_child_of_large_node_is_counted():
    rows = generate_imbalanced_fraud_data(5000, 20)
    builder = trees.Sapling.sown(replace(TREE_PARAMS, bins=20), 0)
    builder = builder.grown(builder.no_counts() + builder.count([rows]))
    assert list(builder.nodes["open"]) == [False, True, True]
    assert builder.count([rows]).sum() == len(FEATURES) * builder.nodes["rows"].min()


@pytest.fixture
def never_laid_out(always_binned, monkeypatch):
    """Force binned training and fail if a sorted copy of the training rows is created."""
    monkeypatch.delattr(models, "laid_out")


def test_pipeline_avoids_sorted_copy_of_large_training_set(
    spark, payments_dir, holdout, binned, tmp_path, never_laid_out
):
    correct_count = binned.predict(holdout.test).where("prediction = is_fraud").count()
    summary = fraud_model_run(spark, payments_dir, str(tmp_path), FOREST_PARAMS).first()
    assert (summary.model_used, summary.accuracy) == (
        models.FOREST,
        correct_count / 600,
    )


def mean_fraud_probability(ensemble, values):
    leaves = (nodes[traverse_to_leaves(nodes, values)] for nodes in ensemble)
    return sum(leaf["frauds"] / leaf["rows"] for leaf in leaves) / len(ensemble)


@pytest.mark.parametrize("shrinking", [1, 2], ids=["all splits busy", "even splits"])
def test_forest_predictor_matches_tree_traversal(shrinking):
    rng, ensemble = np.random.default_rng(4), []
    thresholds = rng.normal(size=900)
    for num_nodes in (1, 3, 1023, 4095):
        nodes = np.zeros(num_nodes, trees.NODE)
        node_ids = np.arange(num_nodes)
        nodes["depth"] = np.log2(node_ids + 1)
        nodes["left"] = np.where(node_ids < num_nodes // 2, 2 * node_ids + 1, 0)
        nodes["feature"] = rng.integers(6, size=num_nodes)
        nodes["threshold"] = rng.choice(thresholds, num_nodes)
        nodes["rows"] = 10_000 // shrinking ** nodes["depth"].astype(int)
        nodes["frauds"] = rng.integers(nodes["rows"])
        ensemble.append(nodes)
    non_finite = [np.nan, np.inf, -np.inf] * 20
    values = rng.choice(
        [*thresholds, *np.nextafter(thresholds, 9), *non_finite], (5000, 7)
    )
    probabilities = trees.ForestPredictor(ensemble, 7).fraud_share(values.T)
    np.testing.assert_array_equal(
        probabilities, mean_fraud_probability(ensemble, values)
    )


def test_threshold_curve_matches_tree_traversal_without_sorted_copy(
    spark, payments_dir, holdout, binned, never_laid_out
):
    pdf = holdout.test.toArrow().to_pandas()
    probabilities = mean_fraud_probability(
        binned.classifier.trees, pdf[list(FEATURES)].to_numpy(float)
    )
    percent = (100 * probabilities).astype(int)
    thresholds = set(percent.tolist())
    expected = [
        (t, (percent >= t).sum(), pdf.is_fraud[percent >= t].sum()) for t in thresholds
    ]
    curve_df = queries.forest_threshold_curve(spark, payments_dir, FOREST_PARAMS)
    assert_rows_equal(
        curve_df["threshold_percent", "flagged", "frauds_caught"], expected
    )


def test_training_rows_are_packed_before_shuffle_without_loss_or_duplicates(holdout):
    packed_df = forest._bin_training_rows(
        holdout.train, [np.arange(7.0)] * 7, 3, TREE_PARAMS
    )
    plan = packed_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan.partition("MapInArrow")[0]
    chunks = packed_df.select(spark_partition_id(), "draws").collect()
    assignments = [
        (partition_id, draw)
        for partition_id, draws in chunks
        for draw in np.frombuffer(draws, np.int64)
    ]
    assert len(assignments) == len(set(assignments)) == 2400
    assert all(partition_id == draw % 3 for partition_id, draw in assignments)


def test_scores_every_row_when_partition_exceeds_chunk_size(
    spark, holdout, never_laid_out
):
    model = models.train_forest(holdout.train, holdout.codes, FOREST_PARAMS, trees=5)
    columns = {name: pmod(xxhash64("id", lit(name)), 3000) / 10 for name in FEATURES}
    df = spark.range(forest._CHUNK_ROWS + 25_000, numPartitions=1).withColumns(columns)
    scored_pdf = model.with_probability(df).toArrow().to_pandas()
    expected = mean_fraud_probability(
        model.classifier.trees, scored_pdf[list(FEATURES)].to_numpy(float)
    )
    assert len(scored_pdf) == df.count() and len(set(expected)) > 1
    np.testing.assert_array_equal(scored_pdf.fraud_probability, expected)
    assert model.with_probability(df.where("id < 0")).collect() == []
