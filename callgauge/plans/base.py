"""Shared inputs of the report jobs: cleaned calls, the default view, saved views.

Every job reads a data set folder holding the exported tables as Parquet and
builds its report from them; nothing is precomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callgauge.operators import cleaning, filters
from callgauge.operators.losses import price_losses
from callgauge.plans.reuse import reused
from callgauge.sources.directory import load_directory
from callgauge.sources.tables import read_table
from callgauge.sources.workbooks import ingest_workbook_reports


def lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "call_sheet_rows")


def batches(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "export_batches")


def workbook_rows(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "workbook_rows")


def views(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "report_views")


def directory(spark: SparkSession, base: str) -> DataFrame:
    return load_directory(spark, base)


def clean_calls(spark: SparkSession, base: str) -> DataFrame:
    """Current call versions of complete sheet exports, typed and with resolved agent names.

    Reused within the session when the session enables it (see ``callgauge.plans.reuse``).
    """
    return reused(
        spark,
        f"clean:{base}",
        lambda: cleaning.clean_call_rows(lines(spark, base), batches(spark, base), directory(spark, base)),
    )


def clean_workbook_calls(spark: SparkSession, base: str) -> DataFrame:
    staged = ingest_workbook_reports(workbook_rows(spark, base), batches(spark, base))
    return cleaning.clean_workbook_rows(staged, directory(spark, base))


def default_calls(spark: SparkSession, base: str) -> DataFrame:
    """The default view: cleaned calls kept by the default filter cascade (reused like the cleaned calls when enabled)."""
    return reused(spark, f"default:{base}", lambda: filters.default_view(clean_calls(spark, base)))


def priced_default_calls(spark: SparkSession, base: str) -> DataFrame:
    """The default view with potential value and losses at the standard prices."""
    return price_losses(default_calls(spark, base))


def view_rows(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    """(view_id, row) pairs kept by every saved view."""
    return filters.saved_view_rows(clean_calls(spark, base), views(spark, base), columns)
