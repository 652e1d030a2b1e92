"""Classifier evaluation. ``predictions`` has 0/1 ``is_fraud`` and ``prediction`` columns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, row_number

from forecourt.fraud.features import LABEL
from forecourt.fraud.models import FOREST
from forecourt.functions.columns import as_rows, named
from forecourt.functions.measures import finite, ratio_or_zero, sum_or_zero

CLASSES = (0, 1)
SCORES = ("precision", "recall", "f1_score")

# Confusion matrix cell names, keyed by (true label, predicted label).
OUTCOMES = {
    (0, 0): "true_negatives",
    (0, 1): "false_positives",
    (1, 0): "false_negatives",
    (1, 1): "true_positives",
}


def count_outcomes(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Count true and false positives and negatives, per group or as a single overall row."""
    counts = {
        name: count_if((col(LABEL) == actual) & (col("prediction") == predicted))
        for (actual, predicted), name in OUTCOMES.items()
    }
    return predictions.groupBy(*group_cols).agg(*named(counts))


def accuracy(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute accuracy and recall for the fraud class, optionally per group."""
    return count_outcomes(predictions, *group_cols).select(
        *group_cols,
        _total_count().alias("test_rows"),
        _correct_count().alias("correct"),
        ratio_or_zero(_correct_count(), _total_count()).alias("accuracy"),
        _class_scores(1)["recall"].alias("fraud_recall"),
    )


def select_best_model(scores: DataFrame) -> DataFrame:
    """Flag the most accurate model as ``is_best``, given one row per model. The forest wins ties."""
    rank_window = Window.orderBy(desc("accuracy"), col("model") != FOREST, "model")
    return scores.withColumn("is_best", row_number().over(rank_window) == 1)


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count predictions by true and predicted label, always returning four rows."""
    return count_outcomes(predictions).select(
        as_rows(
            {
                "true_label": actual,
                "predicted_label": predicted,
                "transactions": col(name),
            }
            for (actual, predicted), name in OUTCOMES.items()
        )
    )


def classification_report(predictions: DataFrame) -> DataFrame:
    """Compute per-class precision, recall and F1, then accuracy and macro and weighted averages.

    Accuracy is reported in the ``f1_score`` column. Scores with a zero denominator are set to 0.
    """
    scores = {label: _class_scores(label) for label in CLASSES}
    total = _total_count()
    overall = {
        "accuracy": dict.fromkeys(SCORES)
        | {"f1_score": ratio_or_zero(_correct_count(), total)},
        "macro avg": {
            s: sum(scores[c][s] for c in CLASSES) / len(CLASSES) for s in SCORES
        },
        "weighted avg": {
            s: ratio_or_zero(sum(scores[c][s] * _support(c) for c in CLASSES), total)
            for s in SCORES
        },
    }
    rows = [{"label": str(c), **scores[c], "support": _support(c)} for c in CLASSES]
    rows += [
        {"label": label, **values, "support": total}
        for label, values in overall.items()
    ]
    return count_outcomes(predictions).select(as_rows(rows))


def format_report(report: DataFrame) -> str:
    """Format the five ``classification_report`` rows as an aligned table, to two decimal places."""

    def format_line(label: str, *cells: object) -> str:
        return f"{label:>12} " + "".join(f"{cell:>10}" for cell in cells)

    lines_by_label = {}
    for row in report.collect():
        scores = ("" if row[name] is None else f"{row[name]:.2f}" for name in SCORES)
        lines_by_label[row.label] = format_line(row.label, *scores, row.support)
    sections = [
        [format_line("", "precision", "recall", "f1-score", "support")],
        [lines_by_label[str(label)] for label in CLASSES],
        [lines_by_label[label] for label in ("accuracy", "macro avg", "weighted avg")],
    ]
    return "\n\n".join("\n".join(section) for section in sections)


def threshold_curve(labelled: DataFrame, risk_percent: Column) -> DataFrame:
    """Compute review volume and detection metrics at or above each whole-percent risk threshold."""
    is_fraud = col(LABEL) == 1
    aggregations = {
        "flagged": count("*"),
        "frauds_caught": count_if(is_fraud),
        "false_alarms": count_if(~is_fraud),
        "amount_caught": sum_or_zero(finite("transaction_amount"), is_fraud),
    }
    # Unpartitioned windows are safe here: one row per whole percent means at most 101 rows.
    cumulative_window = Window.orderBy(desc("threshold_percent"))

    def divide_by_total(name: str) -> Column:
        return ratio_or_zero(name, F.max(name).over(Window.partitionBy()))

    return (
        labelled.groupBy(risk_percent.alias("threshold_percent"))
        .agg(*named(aggregations))
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in aggregations}
        )
        .select(
            "threshold_percent",
            "flagged",
            "frauds_caught",
            ratio_or_zero("frauds_caught", "flagged").alias("precision"),
            divide_by_total("frauds_caught").alias("recall"),
            divide_by_total("false_alarms").alias("false_positive_rate"),
            "amount_caught",
        )
    )


def _support(label: int) -> Column:
    return sum(col(OUTCOMES[label, predicted]) for predicted in CLASSES)


def _total_count() -> Column:
    return sum(_support(label) for label in CLASSES)


def _correct_count() -> Column:
    return sum(col(OUTCOMES[label, label]) for label in CLASSES)


def _class_scores(label: int) -> dict[str, Column]:
    true_positives = col(OUTCOMES[label, label])
    predicted_count = sum(col(OUTCOMES[actual, label]) for actual in CLASSES)
    return {
        "precision": ratio_or_zero(true_positives, predicted_count),
        "recall": ratio_or_zero(true_positives, _support(label)),
        "f1_score": ratio_or_zero(
            2 * true_positives, predicted_count + _support(label)
        ),
    }
