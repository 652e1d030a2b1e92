"""String matching and classification for names, statuses and products."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, trim, upper, when

from forecourt.functions.columns import ColumnOrName, any_of, as_column


@dataclass(frozen=True)
class FuelBucket:
    """A category of products whose uppercased name contains ``phrase`` or is listed in ``also``."""

    name: str
    phrase: str
    also: tuple[str, ...] = ()


# Card product categories, one for each pair of columns in the company fuel report.
FUEL_BUCKETS = (
    FuelBucket(
        "diesel_usd", "USD DIESEL", also=("CRIPPS DIESEL USD", "GRANITESIDE DIESEL USD")
    ),
    FuelBucket("diesel_litres", "DIESEL LITRES"),
    FuelBucket("petrol_usd", "USD PETROL"),
    FuelBucket("petrol_litres", "PETROL LITRES"),
)


def has_token(
    text: ColumnOrName, token: str, ignore_case: bool = False, word_start: bool = False
) -> Column:
    """Check whether the text contains ``token``. Returns null for null text.

    With ``word_start``, the token must not follow a letter, digit or underscore, so ``ACTIVE``
    does not match ``INACTIVE``.
    """
    text = as_column(text)
    if ignore_case:
        text, token = upper(text), token.upper()
    if word_start:
        return text.rlike(r"(?<![\p{L}\p{Nd}_])" + re.escape(token))
    return text.contains(token)


def in_fuel_bucket(product: ColumnOrName, bucket: FuelBucket) -> Column:
    """Check whether a product is in the bucket. A product may match several buckets or none."""
    name = upper(product)
    matches = any_of(
        [name.contains(bucket.phrase), *(name == alias for alias in bucket.also)]
    )
    return coalesce(matches, lit(False))


def normalize_name(name: ColumnOrName) -> Column:
    """Trim and uppercase a name for comparison across sources."""
    return upper(trim(name))


def classify_fuel(product: ColumnOrName) -> Column:
    """Return ``DIESEL`` or ``PETROL`` if the product name contains exactly one, otherwise null."""
    has_diesel = has_token(product, "DIESEL", ignore_case=True)
    has_petrol = has_token(product, "PETROL", ignore_case=True)
    return when(
        has_diesel != has_petrol, when(has_diesel, "DIESEL").otherwise("PETROL")
    )
