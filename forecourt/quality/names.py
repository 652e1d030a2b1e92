"""Map every spelling of a site or product to a standard name.

Three matching rules are applied in order:

1. Spellings that differ only in case, accents, spaces or punctuation are the same name.
2. A name one edit away from a much more frequent name is treated as a misspelling of it, unless
   the two have different station ids.
3. Names that share a station id resolve to that station's most recent name.

Only the first aggregation scans the transactions, and no pairwise name comparison is needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    explode,
    length,
    lit,
    max_by,
    struct,
    trim,
    unix_date,
    when,
)

from forecourt.functions.columns import as_rows, named
from forecourt.functions.dates import sale_day
from forecourt.functions.measures import ratio
from forecourt.functions.spelling import spelling_key, typo_patterns
from forecourt.operators.filters import filter_equals, filter_present, project_columns
from forecourt.operators.joins import union_all
from forecourt.sources.schemas import SITE_TABLES
from forecourt.sources.tables import Tables
from forecourt.sources.workspace import materialize

# Minimum frequency ratio of a correct name to its misspelling, and minimum misspelling length.
TYPO_FREQUENCY_RATIO = 5
TYPO_MIN_LENGTH = 4

# Minimum share of a station's rows that a name needs to qualify as its standard name.
MIN_ESTABLISHED_SHARE = 0.01

_NAME_KEY_COLUMNS = ["kind", "key"]


def match_site_and_product_names(tables: Tables) -> DataFrame:
    """Return one row per ``kind`` (``site`` or ``product``) and non-null source ``spelling``.

    ``standard_name`` is null only for a spelling without letters or digits. ``matched_by`` is the
    match type: ``exact``, ``formatting``, ``misspelling``, ``station_id`` or ``blank``.
    """
    usage_df = materialize(_aggregate_spelling_usage(tables))
    names_df = materialize(_aggregate_name_stats(usage_df))
    corrected_df = names_df.join(
        _find_misspellings(names_df), _NAME_KEY_COLUMNS, "left"
    ).select(
        *_NAME_KEY_COLUMNS,
        coalesce("original", "name").alias("name"),
        coalesce("name.station_id", "original.station_id").alias("service_station_id"),
        F.col("original").isNotNull().alias("misspelt"),
    )
    standard_name = coalesce("current_name", "name.written")
    matched_by = (
        when(standard_name.isNull(), "blank")
        .when(standard_name == F.col("spelling"), "exact")
        .when(F.col("misspelt"), "misspelling")
        .when(standard_name == F.col("name.written"), "formatting")
        .otherwise("station_id")
    )
    return (
        usage_df.groupBy(*_NAME_KEY_COLUMNS, "spelling")
        .agg(F.sum("rows").alias("row_count"))
        .join(corrected_df, _NAME_KEY_COLUMNS, "left")
        .join(_current_station_names(corrected_df), "service_station_id", "left")
        .select(
            "kind",
            "spelling",
            standard_name.alias("standard_name"),
            "service_station_id",
            matched_by.alias("matched_by"),
            "row_count",
        )
    )


def standardize_names(
    df: DataFrame, col: str, matches: DataFrame, kind: str
) -> DataFrame:
    """Replace spellings in ``col`` with their standard names, leaving unmatched values as is."""
    lookup_df = project_columns(
        filter_equals(matches, kind=kind),
        {col: "spelling", "_standard": "standard_name"},
    )
    return df.join(lookup_df, col, "left").withColumn(col, coalesce("_standard", col))[
        df.columns
    ]


def _aggregate_spelling_usage(tables: Tables) -> DataFrame:
    """Aggregate row counts and inputs for the mean date by kind, spelling and station id."""
    null_id = lit(None).cast("bigint")
    combined_df = union_all(
        project_columns(
            tables[table],
            {
                "site": columns.site_name,
                "station_id": columns.station_id or null_id,
                "product": "product",
                "day": unix_date(sale_day(columns.time)),
            },
        )
        for table, columns in SITE_TABLES.items()
    )
    spellings = [
        {"kind": "site", "spelling": F.col("site"), "station_id": F.col("station_id")},
        {"kind": "product", "spelling": F.col("product"), "station_id": null_id},
    ]
    agg_exprs = {
        "rows": count("*"),
        "dated_rows": count("day"),
        "day_sum": F.sum("day"),
    }
    return (
        combined_df.groupBy("site", "station_id", "product")
        .agg(*named(agg_exprs))
        .select(*agg_exprs, as_rows(spellings))
        .transform(filter_present, "spelling")
        .groupBy("kind", "spelling", "station_id")
        .agg(*(F.sum(name).alias(name) for name in agg_exprs))
        .withColumn("key", spelling_key("spelling"))
    )


def _aggregate_name_stats(usage_df: DataFrame) -> DataFrame:
    """Aggregate statistics per spelling key into a ``name`` struct that sorts by row count."""
    frequency_order = struct("rows", "spelling", "station_id")
    frequency_order_with_id = when(F.col("station_id").isNotNull(), frequency_order)
    stats = struct(
        F.sum("rows").alias("rows"),
        "key",
        trim(max_by("spelling", frequency_order)).alias("written"),
        max_by("station_id", frequency_order_with_id).alias("station_id"),
        ratio(F.sum("day_sum"), F.sum("dated_rows")).alias("mean_day"),
    )
    return (
        usage_df.filter(F.col("key") != "")
        .groupBy(*_NAME_KEY_COLUMNS)
        .agg(stats.alias("name"))
    )


def _find_misspellings(names_df: DataFrame) -> DataFrame:
    """Return each misspelt key with its corrected name in ``original``."""
    patterns_df = names_df.filter(length("key") >= TYPO_MIN_LENGTH).withColumn(
        "pattern", explode(typo_patterns("key"))
    )
    most_frequent_df = patterns_df.groupBy("kind", "pattern").agg(
        F.max("name").alias("original")
    )
    is_same_station = F.col("name.station_id") == F.col("original.station_id")
    is_rare_variant = F.col("name.rows") * TYPO_FREQUENCY_RATIO <= F.col(
        "original.rows"
    )
    corrections_df = materialize(
        patterns_df.join(most_frequent_df, ["kind", "pattern"])
        .filter(
            (F.col("original.key") != F.col("key"))
            & coalesce(is_same_station, is_rare_variant)
        )
        .groupBy(*_NAME_KEY_COLUMNS)
        .agg(F.max("original").alias("original"))
    )
    # Resolve corrections transitively, since a target may itself be misspelt. Each correction
    # points to a more frequent name, so there are no cycles.
    while True:
        next_hop_df = project_columns(
            corrections_df, {"kind": "kind", "via": "key", "further": "original"}
        )
        joined_df = corrections_df.withColumn("via", F.col("original.key")).join(
            next_hop_df, ["kind", "via"], "left"
        )
        if filter_present(joined_df, "further").isEmpty():
            return corrections_df
        resolved_name = coalesce("further", "original")
        corrections_df = materialize(
            joined_df.select(*_NAME_KEY_COLUMNS, resolved_name.alias("original"))
        )


def _current_station_names(corrected_df: DataFrame) -> DataFrame:
    """Return each station's established name with the latest mean date.

    Using the mean limits the effect of incorrect timestamps.
    """
    names_df = filter_present(corrected_df, "service_station_id").filter(
        ~F.col("misspelt")
    )
    station_totals_df = names_df.groupBy("service_station_id").agg(
        F.sum("name.rows").alias("station_rows")
    )
    is_established = F.col("name.rows") >= MIN_ESTABLISHED_SHARE * F.col("station_rows")
    precedence = struct(is_established, "name.mean_day", "name.rows", "key")
    return (
        names_df.join(station_totals_df, "service_station_id")
        .groupBy("service_station_id")
        .agg(max_by("name.written", precedence).alias("current_name"))
    )
