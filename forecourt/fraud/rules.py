"""Three risk rules that need no training and serve as a baseline for the classifiers."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from forecourt.fraud.evaluation import threshold_curve
from forecourt.fraud.features import is_labelled


class RiskRule(NamedTuple):
    """Adds ``percent`` points of risk when ``feature`` lies strictly between the two bounds."""

    feature: str
    percent: int
    above: float = float("-inf")
    below: float = float("inf")

    def fires(self) -> Column:
        """Return whether the rule is triggered. Null, NaN and infinite values never trigger it."""
        value = col(self.feature)
        return value.isNotNull() & (value > self.above) & (value < self.below)


# The base risk of every transaction in percent, and the rules that add to it.
BASE_RISK_PERCENT = 1
RISK_RULES = {
    "high_amount": RiskRule("transaction_amount", percent=10, above=500),
    "new_account": RiskRule("account_age_days", percent=5, below=90),
    "many_today": RiskRule("num_transactions_today", percent=3, above=10),
}


def count_triggered_rules() -> Column:
    """Count the rules that a transaction triggers."""
    return sum(rule.fires().cast("int") for rule in RISK_RULES.values())


def risk_percent() -> Column:
    """Return the risk as an integer percentage, which can be grouped and compared exactly."""
    added_risk = sum(
        rule.fires().cast("int") * rule.percent for rule in RISK_RULES.values()
    )
    return BASE_RISK_PERCENT + added_risk


def fraud_risk(transactions: DataFrame) -> DataFrame:
    """Add one flag column per rule and ``risk``, the resulting fraud probability."""
    flags = {name: rule.fires() for name, rule in RISK_RULES.items()}
    return transactions.withColumns({**flags, "risk": risk_percent() / 100})


def predict_with_rules(transactions: DataFrame) -> DataFrame:
    """Return labelled transactions with ``prediction`` set to 1 if any rule is triggered."""
    return transactions.filter(is_labelled()).withColumn(
        "prediction", (count_triggered_rules() > 0).cast("int")
    )


def risk_threshold_curve(transactions: DataFrame) -> DataFrame:
    """Compute the review volume and fraud detected at or above each risk threshold."""
    return threshold_curve(transactions.filter(is_labelled()), risk_percent())
