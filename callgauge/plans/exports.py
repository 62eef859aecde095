"""Ingestion and data-quality jobs over the export log, sheet lines, workbooks and directory."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from callgauge.functions.text import ustrip
from callgauge.operators import cleaning, history, versions
from callgauge.plans import base
from callgauge.session import job_dir
from callgauge.sources import directory as staff
from callgauge.sources import exports
from callgauge.sources.call_table import CallTable
from callgauge.sources.tables import read_table
from callgauge.sources.workbooks import ingest_workbook_reports as stage_workbooks
from callgauge.sources.workbooks import read_workbook_files

log = logging.getLogger(__name__)


def _staged(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Write the rows as a table of its own in the shared folder and read them back."""
    table = job_dir(spark, "staged", f"{name}-{uuid.uuid4().hex}")
    rows.write.parquet(table)
    return spark.read.parquet(table)


def ingest_sheet_exports(spark: SparkSession, path: str, files: str | None = None) -> DataFrame:
    """The staged table of raw lines; exports without a required column are left out and logged.

    ``files`` names a folder with the exports' CSV files, read instead of the table of lines.
    """
    batches = base.batches(spark, path)
    exports.log_unusable_exports(batches)
    lines = exports.read_sheet_files(spark, batches, files) if files else base.lines(spark, path)
    return _staged(spark, "sheet-lines", exports.ingest_sheet_exports(lines, batches))


def normalize_export_headers(spark: SparkSession, path: str) -> DataFrame:
    return exports.normalize_export_headers(base.batches(spark, path))


def check_required_columns(spark: SparkSession, path: str) -> DataFrame:
    return exports.check_required_columns(base.batches(spark, path))


def validate_export_counts(spark: SparkSession, path: str) -> DataFrame:
    return exports.validate_export_counts(base.lines(spark, path), base.batches(spark, path))


def load_staff_directory(spark: SparkSession, path: str) -> DataFrame:
    return base.directory(spark, path)


def directory_conflicts(spark: SparkSession, path: str) -> DataFrame:
    return staff.directory_conflicts(read_table(spark, path, "staff_directory"))


def ingest_workbook_reports(spark: SparkSession, path: str, files: str | None = None) -> DataFrame:
    """The staged table of workbook rows, with cell dates as timestamps.

    ``files`` names a folder with the .xlsx workbooks, decoded instead of reading the table of rows.
    """
    batches = base.batches(spark, path)
    rows = read_workbook_files(spark, batches, files) if files else base.workbook_rows(spark, path)
    return _staged(spark, "workbook-rows", stage_workbooks(rows, batches))


def clean_workbook_rows(spark: SparkSession, path: str) -> DataFrame:
    return base.clean_workbook_calls(spark, path)


def assemble_calls_with_fallback(spark: SparkSession, path: str) -> DataFrame:
    """Which export serves each refresh cycle; logs failures and stops when no cycle has rows."""
    tables = base.batches(spark, path), base.lines(spark, path), base.workbook_rows(spark, path)
    assembled = versions.assemble_calls_with_fallback(*tables)
    versions.log_failed_attempts(*tables)
    versions.check_assembly(assembled)
    return assembled


def reconcile_workbook_calls(spark: SparkSession, path: str) -> DataFrame:
    return versions.reconcile_workbook_calls(
        base.workbook_rows(spark, path), base.lines(spark, path), base.batches(spark, path)
    )


def _loaded(spark: SparkSession, path: str, table: str | None, files: str | None = None) -> CallTable:
    """The call table in the folder ``table``, after taking in new exports; without a folder, a new table is begun."""
    found, batches = CallTable(spark, table or job_dir(spark, "call-tables", uuid.uuid4().hex)), base.batches(spark, path)
    if files:
        waiting = found.waiting(batches)
        found.load(exports.read_sheet_files(spark, waiting, files), waiting, read_workbook_files(spark, waiting, files))
    else:
        found.load(base.lines(spark, path), batches, base.workbook_rows(spark, path))
    found.compact()
    return found


def latest_call_versions(spark: SparkSession, path: str, table: str | None = None) -> DataFrame:
    """Every call's current version, after merging the exports the call table hasn't taken in yet."""
    return _loaded(spark, path, table).versions()


def load_new_exports(spark: SparkSession, path: str, table: str | None = None, files: str | None = None) -> DataFrame:
    """Load new exports into the call table; tells what became of every export attempt.

    With ``files``, a folder of export files, only the files of new exports are read.
    """
    attempts = _loaded(spark, path, table, files).attempts()
    for row in attempts.where("outcome != 'read'").select("export_id", "source", "outcome").toLocalIterator():
        log.warning("%s export %s: %s", row["source"], row["export_id"], row["outcome"])
    return base.batches(spark, path).select("export_id", "refresh_id").join(attempts, "export_id")


def repeated_call_lines(spark: SparkSession, path: str) -> DataFrame:
    return versions.repeated_call_lines(base.lines(spark, path), base.batches(spark, path))


def validate_call_values(spark: SparkSession, path: str) -> DataFrame:
    return versions.validate_call_values(base.lines(spark, path), base.batches(spark, path))


def unknown_manager_logins(spark: SparkSession, path: str) -> DataFrame:
    """Logins on current calls that the directory does not list.

    Only the current versions' stripped logins are needed, so the lines skip
    typing and name resolution before the anti-join with the directory.
    """
    current = cleaning.current_versions(exports.complete_sheet_lines(base.lines(spark, path), base.batches(spark, path)))
    logins = current.select(ustrip("manager").alias("login"))
    return versions.unknown_manager_logins(logins, base.directory(spark, path))


def late_call_lines(spark: SparkSession, path: str) -> DataFrame:
    """Per complete sheet export, the lines dated more than 30 days before the export started."""
    return versions.late_call_lines(base.lines(spark, path), base.batches(spark, path))


def cycle_freshness(spark: SparkSession, path: str) -> DataFrame:
    return versions.cycle_freshness(base.batches(spark, path), base.lines(spark, path), base.workbook_rows(spark, path))


def headline_figures_by_cycle(spark: SparkSession, path: str) -> DataFrame:
    return history.headline_figures_by_cycle(base.batches(spark, path), base.lines(spark, path), base.workbook_rows(spark, path))


def rescored_call_changes(spark: SparkSession, path: str) -> DataFrame:
    return versions.rescored_call_changes(base.lines(spark, path), base.batches(spark, path), base.directory(spark, path))
