"""The staff directory: login to display name.

A login may appear on several directory rows; the row with the highest
``row_no`` (the latest in the sheet) wins, even when its name is empty.
Display names keep the first two words before any '/' department suffix, so
two logins can resolve to one name and merge in every per-agent report.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from callgauge.functions.text import short_name, ustrip
from callgauge.sources.tables import read_table

log = logging.getLogger(__name__)

LOOKUP_SCHEMA = StructType([
    StructField("login", StringType()),
    StructField("display_name", StringType()),
    StructField("row_no", LongType()),
])


def resolve_directory(directory: DataFrame) -> DataFrame:
    """One row per stripped login: the winning row's display name and row number."""
    rows = directory.select(
        ustrip("username").alias("login"),
        short_name("full_name").alias("display_name"),
        F.col("row_no").cast("long").alias("row_no"),
    )
    # max_by keeps the latest row's name even when it is NULL; the aggregate is
    # partial on the map side, so a login repeated many times costs one row per task.
    return (
        rows.groupBy("login")
        .agg(F.max_by(F.struct("display_name", "row_no"), "row_no").alias("w"))
        .select("login", "w.display_name", "w.row_no")
    )


def load_directory(spark: SparkSession, base: str) -> DataFrame:
    """The resolved directory, or an empty lookup when the directory is unusable.

    The directory is optional: when it cannot be read or lacks ``username`` or
    ``full_name``, calls keep their logins as manager names.
    """
    try:
        raw = read_table(spark, base, "staff_directory")
    except Exception as exc:  # an unreadable directory only disables name resolution
        log.warning("staff directory unreadable, logins stay unresolved: %s", exc)
        return spark.createDataFrame([], LOOKUP_SCHEMA)
    missing = {"username", "full_name"} - set(raw.columns)
    if missing:
        log.warning("staff directory lacks %s, logins stay unresolved", sorted(missing))
        return spark.createDataFrame([], LOOKUP_SCHEMA)
    if "row_no" not in raw.columns:
        raw = raw.withColumn("row_no", F.monotonically_increasing_id())
    return resolve_directory(raw)


def directory_conflicts(directory: DataFrame) -> DataFrame:
    """Logins listed more than once, and display names shared by several logins."""
    rows = directory.select(ustrip("username").alias("login"), F.col("row_no").cast("long").alias("row_no"))
    repeated = (
        rows.groupBy("login")
        .agg(F.count("*").alias("n"), F.sort_array(F.collect_list("row_no")).alias("row_nos"))
        .where("n >= 2")
        .select(
            F.lit("login_repeated").alias("kind"),
            F.col("login").alias("value"),
            F.array("login").alias("logins"),
            "row_nos",
        )
    )
    shared = (
        resolve_directory(directory)
        .where(F.col("display_name").isNotNull())
        .groupBy("display_name")
        .agg(F.sort_array(F.collect_list(F.struct("login", "row_no"))).alias("members"))
        .where(F.size("members") >= 2)
        .select(
            F.lit("name_shared").alias("kind"),
            F.col("display_name").alias("value"),
            F.col("members.login").alias("logins"),
            F.col("members.row_no").alias("row_nos"),
        )
    )
    return repeated.unionByName(shared)
