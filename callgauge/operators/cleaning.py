"""Cleaning: current call versions, typed values and resolved agent names.

A call scored again upstream reappears in a later export with the same
call_id; only the lines of the latest export holding a call (by the export's
start time, then export_id) are its current version. Lines without a call_id
have no versions and are all kept.

Version selection is a hash aggregate of one packed (start time, export_id)
key per call (partial on the map side) followed by a semi-join on
(call_key, export_id): no window over call_id, so a call repeated
in many exports never has to sit in one sorted partition, and adaptive skew
handling can split a hot join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgauge import schema
from callgauge.functions.numbers import export_of_version, parse_call_date, parse_number, version_key
from callgauge.functions.text import strip_or_null, ustrip


def current_versions(lines: DataFrame) -> DataFrame:
    """Keep each call_id's lines in its latest export; keep every line without a call_id.

    ``lines`` needs ``export_id``, ``started_at`` and ``call_id``; pasted-twice
    lines of the winning export are all kept.
    """
    keyed = lines.withColumn("call_key", strip_or_null("call_id"))
    with_id = keyed.where(F.col("call_key").isNotNull())
    latest = (
        with_id.groupBy("call_key")
        .agg(F.max(version_key("started_at", "export_id")).alias("latest"))
        .select("call_key", export_of_version("latest").alias("export_id"))
    )
    current = with_id.join(latest, ["call_key", "export_id"], "left_semi")
    return current.unionByName(keyed.where(F.col("call_key").isNull())).drop("call_key")


def type_values(raw: DataFrame) -> DataFrame:
    """Parse dates and numbers, strip ids and logins; text columns are left as exported.

    Missing hard and soft scores count as 0; the other scores stay NULL so that
    they drop out of means.
    """
    out = raw
    out = out.withColumn("call_id", strip_or_null("call_id"))
    out = out.withColumn("login", ustrip("manager"))
    for c in schema.NUMERIC_COLUMNS:
        if c in out.columns:
            out = out.withColumn(c, parse_number(c))
    for c in ("hard_score", "soft_score"):
        if c in out.columns:
            out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0.0)))
    return out


def resolve_managers(calls: DataFrame, directory: DataFrame) -> DataFrame:
    """manager := the login's display name when the directory lists one, else the login.

    A left join on the stripped login. The directory holds one row per login;
    the planner broadcasts it when its measured size allows, and otherwise
    shuffles both sides, with adaptive skew handling for the busiest logins.
    """
    names = directory.where(F.col("display_name").isNotNull()).select(
        F.col("login").alias("_dir_login"), F.col("display_name").alias("_display_name")
    )
    joined = calls.join(names, calls["login"] == names["_dir_login"], "left")
    return joined.withColumn("manager", F.coalesce("_display_name", "login")).drop("_dir_login", "_display_name")


def require_columns(df: DataFrame) -> None:
    """Stop with an error naming every required column the calls lack."""
    missing = [c for c in schema.REQUIRED_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"calls lack required columns: {', '.join(missing)}")


def _result_column(df: DataFrame):
    """The result text: the result title when that column exists, else the short result label."""
    if "result_title" in df.columns:
        return F.col("result_title")
    if "result_plain" in df.columns:
        return F.col("result_plain")
    return None


def type_lines(lines: DataFrame) -> DataFrame:
    """Sheet lines with typed values and their result text; agents keep their logins."""
    typed = type_values(lines)
    if "call_date" in typed.columns:
        typed = typed.withColumn("call_date", parse_call_date("call_date"))
    result = _result_column(typed)
    return typed if result is None else typed.withColumn("result", result)


def clean_call_rows(lines: DataFrame, batches: DataFrame, directory: DataFrame) -> DataFrame:
    """The typed table of current call versions that every report reads.

    Optional columns absent from the exports stay absent (reports that need
    them skip that part); a missing required column is an error.
    """
    require_columns(lines)
    exports = batches.where((F.col("source") == "sheet") & (F.col("status") == "complete")).select(
        "export_id", "started_at"
    )
    staged = lines.join(exports, "export_id", "inner")
    resolved = resolve_managers(type_lines(current_versions(staged)), directory)
    return resolved.select(*[c for c in schema.CLEAN_COLUMNS if c in resolved.columns])


def clean_workbook_rows(staged: DataFrame, directory: DataFrame) -> DataFrame:
    """Typed workbook rows, cleaned like sheet lines.

    A workbook is a whole report of its own, so every row and call_id stays.
    Its result is the short result label, since it has no result title; it has
    no advice column.
    """
    typed = type_values(staged).withColumn("call_date", F.to_date("call_ts"))
    typed = typed.withColumn("result", F.col("result_plain"))
    resolved = resolve_managers(typed, directory)
    return resolved.select(*[c for c in schema.CLEAN_COLUMNS if c != "advice"])
