"""Whole-report refreshes: the executive dashboard and every agent's personal coaching report.

A refresh cleans the exports once, writes the cleaned calls to the shared
folder (cutting the lineage, so every report table reads a compact Parquet
table instead of re-running cleaning), computes each report table from it and
writes the tables side by side under one refresh folder. The returned
DataFrame lists the tables written with their row counts and locations.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from callgauge.operators import cards, filters, kpis, losses, outcomes, rankings, skills, trends, versions
from callgauge.plans import base
from callgauge.session import job_dir

MANIFEST_SCHEMA = StructType([
    StructField("report", StringType()),
    StructField("rows", LongType()),
    StructField("path", StringType()),
])


def _materialise(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _write_all(spark: SparkSession, folder: str, tables: dict[str, Callable[[], DataFrame]],
               parallel: int = 8) -> DataFrame:
    """Write every report table; the tables are small and independent, so several
    Spark jobs are submitted at once from a few driver threads."""

    def write(item: tuple[str, Callable[[], DataFrame]]) -> tuple[str, int, str]:
        name, build = item
        path = os.path.join(folder, name)
        build().write.mode("errorifexists").parquet(path)
        return name, spark.read.parquet(path).count(), path

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        manifest = list(pool.map(write, tables.items()))
    return spark.createDataFrame(manifest, MANIFEST_SCHEMA)


def dashboard_calls(spark: SparkSession, path: str) -> DataFrame:
    """Current sheet call versions, plus workbook rows of calls that never reached a complete sheet export.

    A cycle served by a workbook then reports like any other: its calls are
    visible until a sheet export delivers them, after which the sheet version wins.
    """
    sheet = base.clean_calls(spark, path)
    unrecovered = (
        versions.reconcile_workbook_calls(base.workbook_rows(spark, path), base.lines(spark, path), base.batches(spark, path))
        .where(~F.col("recovered"))
        .select("call_id")
    )
    workbook = (
        base.clean_workbook_calls(spark, path)
        .join(unrecovered, "call_id", "left_semi")
        .withColumn("advice", F.lit(None).cast("string"))
    )
    return sheet.unionByName(workbook)


def executive_dashboard(spark: SparkSession, path: str) -> DataFrame:
    """Refresh every table of the executive report; returns the list of tables written."""
    folder = job_dir(spark, "dashboards", "executive", f"{int(time.time())}-{uuid.uuid4().hex[:8]}")
    calls = _materialise(spark, dashboard_calls(spark, path), os.path.join(folder, "_calls"))
    view = filters.default_view(calls)
    priced = losses.price_losses(view)
    summary = kpis.manager_summary(view)
    scorecard = kpis.manager_scorecard(view)
    by_reason = losses.loss_by_reason(priced)
    counts = outcomes.outcome_counts(view)
    matrix = skills.skill_matrix(view)
    tables: dict[str, Callable[[], DataFrame]] = {
        # overview
        "overview_kpis": lambda: kpis.overview_kpis(view),
        "audio_minutes": lambda: kpis.audio_minutes(view),
        "quality_leader": lambda: rankings.quality_leader(summary),
        "top_managers": lambda: rankings.top_managers(summary),
        "needs_attention": lambda: rankings.needs_attention(summary),
        "outcome_shares": lambda: outcomes.outcome_shares(counts),
        "conversion_funnel": lambda: kpis.conversion_funnel(view),
        # efficiency
        "manager_scorecard": lambda: scorecard,
        "manager_scorecard_heat": lambda: kpis.manager_scorecard_heat(scorecard),
        # finance
        "loss_totals": lambda: losses.loss_totals(priced),
        "hot_loss_rate": lambda: kpis.hot_loss_rate(view),
        "missed_cross_sell_rate": lambda: kpis.missed_cross_sell_rate(view),
        "missed_ecosystem_rate": lambda: kpis.missed_ecosystem_rate(view),
        "top_loss_reasons": lambda: losses.top_loss_reasons(by_reason),
        "manager_loss_ranking": lambda: losses.manager_loss_ranking(priced),
        "lost_deals": lambda: losses.lost_deals(priced),
        # call history
        "call_history": lambda: cards.call_history(view),
        "executive_call_cards": lambda: cards.executive_call_cards(priced),
        # trends
        "daily_trend": lambda: trends.daily_trend(view),
        "stacked_daily_scores": lambda: trends.stacked_daily_scores(trends.daily_manager_trend(view)),
        # skills
        "skill_ranking": lambda: rankings.skill_ranking(matrix),
        "skill_matrix_heat": lambda: skills.skill_matrix_heat(matrix),
    }
    return _write_all(spark, folder, tables)


def personal_coaching_report(spark: SparkSession, path: str) -> DataFrame:
    """Refresh every personal view's coaching tables; returns the list of tables written."""
    from callgauge.plans import coaching

    folder = job_dir(spark, "dashboards", "personal", f"{int(time.time())}-{uuid.uuid4().hex[:8]}")
    calls = _materialise(spark, base.clean_calls(spark, path), os.path.join(folder, "_calls"))
    all_views = base.views(spark, path)
    personal_views = all_views.where(F.col("audience") == "personal").select("view_id", "manager_name")
    rows = _materialise(
        spark,
        filters.saved_view_rows(calls, personal_views.join(all_views, ["view_id", "manager_name"])),
        os.path.join(folder, "_view_rows"),
    )
    mine = rows.join(personal_views, "view_id").where(F.col("manager") == F.col("manager_name"))
    tables = coaching.personal_tables(personal_views, rows, mine)
    return _write_all(spark, folder, tables)
