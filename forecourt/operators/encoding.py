"""Ordinal encoding of string columns in alphabetical order, for use as numeric model features."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, spark_partition_id

from forecourt.operators.skew import join_lookup
from forecourt.session import create_local_dataframe
from forecourt.sources.workspace import materialize

CODES_SCHEMA = "category string, code int"
UNKNOWN_CODE = -1
MAX_LOCAL_CATEGORIES = 10_000


def build_category_codes(
    df: DataFrame, col: str, max_local_categories: int = MAX_LOCAL_CATEGORIES
) -> DataFrame:
    """Assign zero-based codes to the distinct non-null values of ``col``, by Unicode code point."""
    categories_df = df.select(F.col(col).alias("category")).dropna().distinct()
    local_categories = [
        row.category for row in categories_df.take(max_local_categories + 1)
    ]
    if len(local_categories) > max_local_categories:
        return _assign_codes_distributed(categories_df)
    codes = [(category, code) for code, category in enumerate(sorted(local_categories))]
    return create_local_dataframe(df.sparkSession, codes, CODES_SCHEMA)


def encode_category(
    df: DataFrame, col: str, codes: DataFrame | None = None
) -> DataFrame:
    """Add ``<col>_encoded`` using the ``codes`` lookup table, which is built from ``df`` by default.

    Null and unknown values are encoded as -1.
    """
    if codes is None:
        codes = build_category_codes(df, col)
    encoded_col = f"{col}_encoded"
    return join_lookup(
        df, codes.toDF(col, encoded_col), [col], "left", df.columns
    ).select(*df.columns, coalesce(encoded_col, lit(UNKNOWN_CODE)).alias(encoded_col))


def _assign_codes_distributed(categories_df: DataFrame) -> DataFrame:
    """Number the values in each range partition, offset by the row count of earlier partitions."""
    # Range boundaries are sampled, so materialize to give both branches the same partitioning.
    partitioned_df = materialize(
        categories_df.repartitionByRange("category").withColumn(
            "range", spark_partition_id()
        )
    )
    # This unpartitioned window holds only one row per range.
    preceding_count = F.sum("count").over(Window.orderBy("range")) - F.col("count")
    offsets_df = (
        partitioned_df.groupBy("range")
        .count()
        .select("range", preceding_count.alias("offset"))
    )
    row_number = F.row_number().over(Window.partitionBy("range").orderBy("category"))
    return materialize(
        partitioned_df.join(offsets_df, "range").select(
            "category", (F.col("offset") + row_number - 1).cast("int").alias("code")
        )
    )
