"""Fuel-retail reporting and card-fraud analytics on Apache Spark."""

__version__ = "0.1.0"
