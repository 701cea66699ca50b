"""Input tables of a billing run, read from a folder of Parquet tables.

Every table carries ``ord``, its row's position in the source, so "first" and
"last" are decided by ``min_by``/``max_by`` over ``ord`` and never by the
physical order Spark happens to read rows in.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

# Columns each input must have; a table missing any of them fails the run
# before anything is written.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "usage_readings": ("ord", "file_name", "landed_at", "tenant_id", "tenant_name",
                       "sku_name", "meter", "contract", "sfdc_ref"),
    "price_cells": ("ord", "archive", "member", "row_no", "header", "cells", "read_error"),
    "customer_records": ("ord", "customer_id", "custom_fields"),
    "event_types": ("ord", "id", "name"),
    "integration_items": ("ord", "id", "name"),
    "support_roster": ("ord", "tenant_id", "support_pct"),
    "prepaid_roster": ("ord", "tenant_id"),
    "event_pages": ("page_no", "fetched_at", "body"),
    "invoice_records": ("invoice_id", "customer_id", "contract_id", "total"),
    "contract_records": ("ord", "contract_id", "customer_id", "name"),
    "prepaid_ledger": ("ord", "last_updated", "tenant_id", "consumed"),
    "commit_ledger": ("ord", "last_updated", "contract_name", "tenant_id", "months"),
}


# Inputs of the monthly run itself; the others feed the publish and report steps
# and may be absent when only the run is wanted.
RUN_TABLES = ("usage_readings", "price_cells", "customer_records", "event_types", "integration_items",
              "support_roster", "prepaid_roster")


class SchemaError(ValueError):
    """An input is missing or lacks a column the run needs."""


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table and check that its required columns are present."""
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    check_columns(df, name)
    return df


def check_columns(df: DataFrame, name: str) -> None:
    missing = [c for c in REQUIRED_COLUMNS.get(name, ()) if c not in df.columns]
    if missing:
        raise SchemaError(f"{name} lacks required columns: {', '.join(missing)}")


@dataclass
class BillingInputs:
    """The raw inputs of one run. Tables not needed by a job may be None."""

    usage_readings: DataFrame | None = None
    price_cells: DataFrame | None = None
    customer_records: DataFrame | None = None
    event_types: DataFrame | None = None
    integration_items: DataFrame | None = None
    support_roster: DataFrame | None = None
    prepaid_roster: DataFrame | None = None
    event_pages: DataFrame | None = None
    invoice_records: DataFrame | None = None
    contract_records: DataFrame | None = None
    prepaid_ledger: DataFrame | None = None
    commit_ledger: DataFrame | None = None

    @classmethod
    def from_dir(cls, spark: SparkSession, base_dir: str) -> "BillingInputs":
        """Lazily bind every input table found under ``base_dir``.

        The run's own inputs must be present; the publish and report inputs
        are bound when present. Reading Parquet only touches the footers here;
        the scans run when a job asks for rows, with only the columns and
        filters it needs.
        """
        tables = {}
        for name in REQUIRED_COLUMNS:
            try:
                tables[name] = read_table(spark, base_dir, name)
            except AnalysisException as exc:
                if name in RUN_TABLES:
                    raise SchemaError(f"input table {name} is missing under {base_dir}") from exc
                tables[name] = None
        return cls(**tables)

    def table(self, name: str) -> DataFrame:
        """The named input, or a clear error when the job needs one that is absent."""
        df = getattr(self, name)
        if df is None:
            raise SchemaError(f"this job needs the input table {name}")
        return df
