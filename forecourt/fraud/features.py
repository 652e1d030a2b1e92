"""Build the seven classifier input features from raw payments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from forecourt.functions.columns import all_of
from forecourt.functions.measures import finite
from forecourt.operators.encoding import build_category_codes, encode_category

KEY = "txn_id"
LABEL = "is_fraud"
CATEGORY = "merchant_category"

NUMERIC_FEATURES = (
    "transaction_amount",
    "account_age_days",
    "num_transactions_today",
    "avg_transaction_amount",
    "time_since_last_transaction",
)
FEATURES = (*NUMERIC_FEATURES, "merchant_category_encoded", "weekend_transaction")


def is_labelled() -> Column:
    """Return whether a payment is labelled as fraud (1) or legitimate (0). Never null."""
    return col(LABEL).isNotNull() & col(LABEL).isin(0, 1)


def is_complete() -> Column:
    """Return whether all seven features in a feature table row are non-null."""
    return all_of(col(name).isNotNull() for name in FEATURES)


def is_usable() -> Column:
    """Return whether a feature table row is labelled and complete, as training and testing need."""
    return is_labelled() & is_complete()


def merchant_codes(payments: DataFrame) -> DataFrame:
    """Build merchant category codes from labelled payments, so new payments never change them."""
    return build_category_codes(payments.filter(is_labelled()), CATEGORY)


def clean_payments(payments: DataFrame) -> DataFrame:
    """Replace NaN, infinite values and labels other than 0 and 1 with null, without imputation."""
    cleaned_cols = {name: finite(name) for name in NUMERIC_FEATURES}
    return payments.withColumns(
        {**cleaned_cols, LABEL: when(is_labelled(), col(LABEL))}
    )


def feature_table(payments: DataFrame, codes: DataFrame) -> DataFrame:
    """Return each payment's ID, seven features and label."""
    return with_merchant_code(clean_payments(payments), codes).select(
        KEY, *FEATURES, LABEL
    )


def usable_payments(payments: DataFrame) -> DataFrame:
    """Keep labelled raw payments with finite features. Any category is valid, as all get a code."""
    has_valid_features = all_of(
        finite(name).isNotNull() for name in FEATURES if name in payments.columns
    )
    return payments.filter(is_labelled() & has_valid_features)


def with_merchant_code(payments: DataFrame, codes: DataFrame) -> DataFrame:
    """Add the encoded merchant category feature. Unknown categories are encoded as -1."""
    return encode_category(payments, CATEGORY, codes)
