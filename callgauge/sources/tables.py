"""Access to the exported tables of one data set, stored as Parquet in a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ("call_sheet_rows", "workbook_rows", "export_batches", "staff_directory", "report_views")


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of a data set folder (``<base>/<name>.parquet``)."""
    return spark.read.parquet(table_path(base, name))
