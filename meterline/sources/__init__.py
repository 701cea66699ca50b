"""Readers for the run's inputs: Parquet tables, price-book archives, usage
CSV exports, customer-list snapshots and event-listing pages."""

from meterline.sources.tables import BillingInputs, SchemaError, check_columns, read_table

__all__ = ["BillingInputs", "SchemaError", "check_columns", "read_table"]
