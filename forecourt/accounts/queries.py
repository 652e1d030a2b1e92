"""Entry points that run the company account analytics against a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.accounts import companies
from forecourt.reports.catalog import REPORTS
from forecourt.settings import DEFAULT_RUN_DATE
from forecourt.sources.tables import ParquetTables


def company_monthly_statement(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each company's monthly fuel-card statements up to the run date."""
    tables = ParquetTables(spark, data_dir)
    return companies.company_monthly_statement(
        tables["card_transaction"], tables["company"], as_of
    )


def discount_cost_by_company(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return discount costs for the last 300 days by company and discount type."""
    tables = ParquetTables(spark, data_dir)
    return companies.discount_cost_by_company(
        tables["card_transaction"], tables["company"], as_of
    )


def idle_companies(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return companies with no purchases in the last 300 days."""
    tables = ParquetTables(spark, data_dir)
    return companies.idle_companies(
        tables["company"], tables["card_transaction"], as_of
    )


def expired_coupon_ageing(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count each company's expired coupons by age bucket."""
    expired_coupons = REPORTS["expired_coupons"].compute(
        ParquetTables(spark, data_dir), as_of
    )
    return companies.expired_coupon_ageing(expired_coupons, as_of)
