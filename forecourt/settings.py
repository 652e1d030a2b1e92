"""Defaults shared by the jobs. Each can be overridden by the corresponding argument."""

from datetime import date

# Jobs never read the system clock, so runs are reproducible; schedulers pass their own date.
DEFAULT_RUN_DATE = date(2025, 5, 31)

# Date range for the detail tables when the user does not specify one.
DEFAULT_RANGE_START = date(2024, 10, 1)
DEFAULT_RANGE_END = date(2025, 3, 31)

# Report lookback periods, relative to the run date.
LOOKBACK_DAYS = 300
LUBRICANT_LOOKBACK_YEARS = 5
COUPON_VALID_MONTHS = 3

# Seed for all randomness: data splits, cross-validation folds, random forests, synthetic payments.
SEED = 42
