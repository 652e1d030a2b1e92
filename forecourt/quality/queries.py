"""Entry points that run the data quality jobs on a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from forecourt.operators import profiling
from forecourt.operators.joins import union_all
from forecourt.quality import audits, names
from forecourt.quality.validation import UNSORTED_STAGING_CONF, validate_sales
from forecourt.session import map_concurrently, session_settings
from forecourt.settings import DEFAULT_RUN_DATE
from forecourt.sources.schemas import SALES_TABLES, SOURCE_SCHEMAS, validate_schema
from forecourt.sources.tables import (
    ParquetTables,
    read_table,
    read_table_with_file_schema,
)
from forecourt.sources.workspace import resolve_output_dir

# Source tables of the standard reports and the fraud models.
PROFILED_TABLES = tuple(
    t for t in SOURCE_SCHEMAS if t not in ("export_archive", "fuel_delivery")
)


def validate_sales_sources(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Split the four sales tables into valid and quarantined rows, and return totals for both.

    Nothing is written unless every table passes schema validation.
    """
    sources = _read_raw_tables(spark, data_dir, *SALES_TABLES)
    for table, df in sources.items():
        validate_schema(table, df.schema)
    resolved_out_dir = resolve_output_dir(spark, out_dir)

    def validate_table(table: str) -> DataFrame:
        return validate_sales(sources[table], table, as_of, resolved_out_dir)

    # Validations share the session, so set the config here to stop the first one that finishes
    # from resetting it.
    with session_settings(spark, UNSORTED_STAGING_CONF):
        return union_all(map_concurrently(spark, validate_table, sources))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source table's stored columns with their data types and non-null counts."""
    return union_all(
        profiling.table_profile(df).select(lit(table).alias("table_name"), "*")
        for table, df in _read_raw_tables(spark, data_dir, *PROFILED_TABLES).items()
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company, card holder and booklet ids with no match in the referenced table."""
    return audits.find_orphan_references(ParquetTables(spark, data_dir))


def reused_coupon_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return barcodes shared by multiple coupons."""
    return audits.find_duplicate_coupon_barcodes(read_table(spark, data_dir, "coupon"))


def text_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statuses, products and discounts that the reports likely misclassify."""
    return audits.audit_text_rules(ParquetTables(spark, data_dir))


def card_report_reconciliation(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Reconcile daily revenue between the card sales and company fuel reports."""
    tables = ParquetTables(spark, data_dir)
    return audits.reconcile_card_reports(
        tables["card_transaction"], tables["company"], as_of
    )


def match_site_and_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every site and product spelling in sales, stock and prices to its standard name."""
    return names.match_site_and_product_names(ParquetTables(spark, data_dir))


def _read_raw_tables(
    spark: SparkSession, data_dir: str, *tables: str
) -> dict[str, DataFrame]:
    raw_dfs = map_concurrently(
        spark, lambda t: read_table_with_file_schema(spark, data_dir, t), tables
    )
    return dict(zip(tables, raw_dfs, strict=True))
