"""Run a streaming job on files as they arrive in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.schemas import SALES_TABLES
from forecourt.sources.tables import ParquetTables
from forecourt.streaming import fraud, sales, stock
from forecourt.streaming.feeds import StreamSink, read_feed


def run_stream(
    spark: SparkSession,
    name: str,
    data_dir: str,
    out_dir: str,
    interval: str | None = None,
    model_dir: str | None = None,
    until: date | None = None,
    days: int | None = None,
) -> DataFrame:
    """Start or resume a stream in ``out_dir``, wait for it to terminate and return its result.

    ``name`` is channel_litres, coupon_redemptions, discounted_transactions, company_fuel,
    latest_stock, card_velocity or fraud_scoring; the last requires ``model_dir``. With a trigger
    ``interval`` such as "1 minute" the stream runs indefinitely; otherwise it processes the
    available data and stops.

    Report streams cover all dates, or only the ``days`` up to the run date ``until``. Pass the
    same values whenever the stream is resumed.
    """
    if days is not None and until is None:
        raise ValueError("days count back from a run date, so until must be given too")
    until = until or date.max
    static_tables = ParquetTables(spark, data_dir)
    sink = StreamSink(out_dir, interval)

    def read_stream(table: str) -> DataFrame:
        return read_feed(spark, data_dir, table)

    match name:
        case "channel_litres":
            query = sales.start_channel_litres(
                {t: read_stream(t) for t in SALES_TABLES}, until, sink, days
            )
        case "coupon_redemptions":
            query = sales.start_coupon_redemptions(
                read_stream("coupon_transaction"), sink
            )
        case "discounted_transactions":
            query = sales.start_discounted_transactions(
                read_stream("card_transaction"),
                static_tables["company"],
                static_tables["card_holder"],
                until,
                sink,
                days,
            )
        case "company_fuel":
            card = read_stream("card_transaction")
            query = sales.start_company_fuel(
                card, static_tables["company"], until, sink, days
            )
        case "latest_stock":
            query = stock.start_latest_stock(read_stream("site_stock"), until, sink)
        case "card_velocity":
            query = fraud.start_card_velocity(read_stream("card_transaction"), sink)
        case "fraud_scoring" if model_dir:
            query = fraud.start_fraud_scoring(
                read_stream("fraud_transaction"), model_dir, sink
            )
        case "fraud_scoring":
            raise ValueError("fraud_scoring needs the folder of a saved model")
        case _:
            raise ValueError(f"there is no stream called {name!r}")
    query.awaitTermination()
    return sink.read(spark)
