"""Build the datasets for the dashboard's five pages from CSV exports."""

from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from forecourt.plans.export import run_reports
from forecourt.reports.catalog import DASHBOARD_REPORTS, read_report_csv
from forecourt.sales import figures
from forecourt.sales.channels import (
    CHANNELS,
    aggregate_daily_channel_lines,
    reports_to_sale_lines,
    sales_detail,
)
from forecourt.session import create_local_dataframe, map_concurrently
from forecourt.settings import DEFAULT_RUN_DATE
from forecourt.sources.files import join_path
from forecourt.sources.tables import ParquetTables
from forecourt.sources.workspace import materialize, resolve_output_dir, publishing

UNFILTERED_PAGES = ("discounted_transactions", "expired_coupons")


def refresh_pages(
    spark: SparkSession,
    exports_dir: str,
    pages_dir: str,
    as_of: date,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Write the nine page datasets as Parquet, using only the exports, and return a manifest.

    Each export is the directory ``<report>`` or the file ``<report>.csv``. If one is corrupt, the
    job fails and the previously published pages are left unchanged.

    ``start`` defaults to the earliest sale and ``end`` to the run date. The date range filters the
    sales and company pages; the discount and coupon pages are unfiltered.
    """
    if start and end and start > end:
        raise ValueError(f"the range starts on {start}, after its end on {end}")
    exports = {
        name: read_report_csv(spark, join_path(exports_dir, name), name)
        for name in DASHBOARD_REPORTS
    }
    sales = {name: exports[channel.report] for name, channel in CHANNELS.items()}
    # Materialize so the date bounds and four of the datasets share one scan of the sales files.
    lines = materialize(aggregate_daily_channel_lines(reports_to_sale_lines(sales)))
    bounds = figures.sales_date_bounds(lines, as_of).first()
    date_range = (start or bounds.start_date, end or bounds.end_date)
    datasets = {
        "sales_kpis": figures.sales_kpis(lines, *date_range),
        "daily_litres_by_channel": figures.daily_litres_by_channel(lines, *date_range),
        "litres_by_channel": figures.litres_by_channel(lines, *date_range),
        "daily_litres": figures.daily_litres(lines, *date_range),
        "sales_detail": sales_detail(sales, *date_range),
        "company_fuel_in_range": figures.company_fuel_in_range(
            exports["company_fuel"], *date_range
        ),
        **{name: exports[name] for name in UNFILTERED_PAGES},
    }

    with publishing(spark, pages_dir) as staging_dir:

        def write_dataset(
            name: str, dataset: DataFrame
        ) -> tuple[str, int, date | None, date | None]:
            observation = Observation()
            observed_df = dataset.observe(observation, count("*").alias("rows"))
            observed_df.write.parquet(join_path(staging_dir, name))
            applied_range = (None, None) if name in UNFILTERED_PAGES else date_range
            return name, observation.get["rows"], *applied_range

        manifest = map_concurrently(
            spark, lambda name: write_dataset(name, datasets[name]), datasets
        )
        # Reading three columns of the company page is cheaper than parsing its export again.
        company_page_path = join_path(staging_dir, "company_fuel_in_range")
        company_fuel = spark.read.schema(exports["company_fuel"].schema).parquet(
            company_page_path
        )
        daily_usd_entry = write_dataset(
            "daily_usd_fuel_sales",
            figures.daily_usd_fuel_sales(company_fuel, *date_range),
        )
        manifest.insert(-len(UNFILTERED_PAGES), daily_usd_entry)
    schema = "dataset string, row_count bigint, start_date date, end_date date"
    return create_local_dataframe(spark, manifest, schema)


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Export the dashboard's reports to ``<out_dir>/exports`` and refresh ``<out_dir>/pages``."""
    base_dir = resolve_output_dir(spark, out_dir)
    exports_dir = join_path(base_dir, "exports")
    run_reports(
        spark, ParquetTables(spark, data_dir), as_of, exports_dir, DASHBOARD_REPORTS
    )
    return refresh_pages(
        spark, exports_dir, join_path(base_dir, "pages"), as_of, start, end
    )
