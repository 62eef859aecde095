"""Saved-view and personal coaching jobs.

A saved view fixes dates, facet selections, complaint mode and loss prices.
Personal views belong to one agent (``manager_name``) and compare that agent
with the company: every figure is computed for all views at once, grouped by
``view_id``, so the number of views does not multiply the number of jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgauge.functions.numbers import pct
from callgauge.operators import cards, filters, kpis, losses, outcomes, rankings, skills, trends
from callgauge.plans import base

BY_VIEW = ["view_id"]


def personal_coaching_report(spark: SparkSession, path: str) -> DataFrame:
    """Refresh every personal view's coaching tables; see ``callgauge.plans.dashboards``."""
    from callgauge.plans.dashboards import personal_coaching_report as refresh

    return refresh(spark, path)


def saved_view_filter(spark: SparkSession, path: str) -> DataFrame:
    return base.view_rows(spark, path, ["export_id", "sheet_row"])


def _views(spark: SparkSession, path: str) -> DataFrame:
    return base.views(spark, path).where(F.col("audience") == "personal")


def _company(spark: SparkSession, path: str) -> DataFrame:
    """All rows of every personal view; executive views never meet the calls here."""
    return filters.saved_view_rows(base.clean_calls(spark, path), _views(spark, path))


def _own(spark: SparkSession, path: str) -> DataFrame:
    """The agents' own rows of their personal views."""
    return filters.saved_view_rows(base.clean_calls(spark, path), _views(spark, path), own=True)


def kpis_of(personal_views: DataFrame, mine: DataFrame) -> DataFrame:
    """Each personal view's own headline figures; zeros for a view without own rows."""
    figures = kpis.overview_kpis(mine, by=BY_VIEW)
    return personal_views.select("view_id", "manager_name").join(figures, "view_id", "left").select(
        "view_id",
        "manager_name",
        F.coalesce("calls", F.lit(0)).cast("long").alias("calls"),
        F.coalesce("mean_hard_score", F.lit(0.0)).alias("mean_hard_score"),
        F.coalesce("sales", F.lit(0)).cast("long").alias("sales"),
        F.coalesce("conversion", F.lit(0.0)).alias("conversion"),
    )


def funnel_of(personal_views: DataFrame, mine: DataFrame) -> DataFrame:
    """Three funnel rows per personal view, zero counts for views without own rows."""
    preds = kpis.funnel_predicates(mine.columns)
    counts = mine.groupBy("view_id").agg(
        *[F.count_if(p).alias(f"n{no}") for (no, _), p in zip(kpis.FUNNEL_STAGES, preds)]
    )
    filled = personal_views.join(counts, "view_id", "left").select(
        "view_id", *[F.coalesce(f"n{no}", F.lit(0)).alias(f"n{no}") for no, _ in kpis.FUNNEL_STAGES]
    )
    stages = F.array(*[
        F.struct(F.lit(no).alias("stage_no"), F.lit(label).alias("stage"), F.col(f"n{no}").cast("long").alias("n"))
        for no, label in kpis.FUNNEL_STAGES
    ])
    return filled.select("view_id", "n1", F.explode(stages).alias("s")).select(
        "view_id", "s.stage_no", "s.stage", "s.n", pct("s.n", "n1").alias("pct_of_all")
    )


def trend_vs_company_of(rows: DataFrame, mine: DataFrame) -> DataFrame:
    """Company and own daily trends as two tagged series, for views with own rows."""
    active = mine.select("view_id").distinct()
    company = trends.daily_trend(rows.join(active, "view_id", "left_semi"), by=BY_VIEW).withColumn(
        "who", F.lit("Компанія (Середнє)")
    )
    me = trends.daily_trend(mine, by=BY_VIEW).withColumn("who", F.lit("Ти (Менеджер)"))
    return company.unionByName(me).select("view_id", "who", *trends.TREND_COLUMNS)


def skill_profile_of(personal_views: DataFrame, rows: DataFrame) -> DataFrame:
    tagged = rows.join(personal_views.select("view_id", "manager_name"), "view_id")
    return skills.skill_profile(tagged, F.col("manager") == F.col("manager_name"), by=BY_VIEW)


def standing_of(personal_views: DataFrame, rows: DataFrame) -> DataFrame:
    """The company's quality leader and top three per view, each marked when it is the agent."""
    summary = kpis.manager_summary(rows, by=BY_VIEW)
    leader = rankings.quality_leader(summary, by=BY_VIEW).withColumn("board", F.lit("leader"))
    top = rankings.top_managers(summary, by=BY_VIEW).withColumn("board", F.lit("top"))
    boards = leader.unionByName(top).join(personal_views.select("view_id", "manager_name"), "view_id")
    return boards.select(
        "view_id", "board", "rank", "manager", "calls", "sales", "mean_hard_score",
        (F.col("manager") == F.col("manager_name")).alias("is_me"),
    )


def personal_tables(personal_views: DataFrame, rows: DataFrame, mine: DataFrame) -> dict:
    """Builders of every personal coaching table from the views, their rows and the agents' own rows."""
    return {
        "personal_kpis": lambda: kpis_of(personal_views, mine),
        "personal_standing": lambda: standing_of(personal_views, rows),
        "personal_outcomes": lambda: outcomes.outcome_counts(mine, by=BY_VIEW),
        "personal_funnel": lambda: funnel_of(personal_views, mine),
        "personal_call_cards": lambda: cards.personal_call_cards(mine),
        "personal_daily_trend": lambda: trends.daily_trend(mine, by=BY_VIEW),
        "trend_vs_company": lambda: trend_vs_company_of(rows, mine),
        "skill_profile": lambda: skill_profile_of(personal_views, rows),
    }


def personal_kpis(spark: SparkSession, path: str) -> DataFrame:
    return kpis_of(_views(spark, path), _own(spark, path))


def personal_outcomes(spark: SparkSession, path: str) -> DataFrame:
    return outcomes.outcome_counts(_own(spark, path), by=BY_VIEW)


def personal_funnel(spark: SparkSession, path: str) -> DataFrame:
    return funnel_of(_views(spark, path), _own(spark, path))


def personal_daily_trend(spark: SparkSession, path: str) -> DataFrame:
    return trends.daily_trend(_own(spark, path), by=BY_VIEW)


def trend_vs_company(spark: SparkSession, path: str) -> DataFrame:
    return trend_vs_company_of(_company(spark, path), _own(spark, path))


def skill_profile(spark: SparkSession, path: str) -> DataFrame:
    return skill_profile_of(_views(spark, path), _company(spark, path))


def personal_standing(spark: SparkSession, path: str) -> DataFrame:
    return standing_of(_views(spark, path), _company(spark, path))


def personal_call_cards(spark: SparkSession, path: str) -> DataFrame:
    return cards.personal_call_cards(_own(spark, path))


def _priced_view_rows(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    views = base.views(spark, path)
    prices = views.select("view_id", "avg_check", "cross_check", "cross_pct")
    rows = base.view_rows(spark, path).join(prices, "view_id")
    return views, losses.price_losses(rows, "avg_check", "cross_check", "cross_pct")


def saved_view_kpis(spark: SparkSession, path: str) -> DataFrame:
    """Headline figures and money lost at each view's own prices, one row per view."""
    views, priced = _priced_view_rows(spark, path)
    figures = priced.groupBy("view_id").agg(
        F.count("*").alias("calls"),
        F.avg("hard_score").alias("mean_hard_score"),
        F.count_if(kpis.sale()).alias("sales"),
        F.sum("lost_main").alias("lost_main"),
        F.sum("lost_cross").alias("lost_cross"),
        F.sum("lost_total").alias("lost_total"),
    )
    out = views.select("view_id").join(figures, "view_id", "left").select(
        "view_id",
        F.coalesce("calls", F.lit(0)).cast("long").alias("calls"),
        F.coalesce("mean_hard_score", F.lit(0.0)).alias("mean_hard_score"),
        F.coalesce("sales", F.lit(0)).cast("long").alias("sales"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("lost_main", "lost_cross", "lost_total")],
    )
    return out.withColumn("conversion", pct("sales", "calls")).select(
        "view_id", "calls", "mean_hard_score", "sales", "conversion", "lost_main", "lost_cross", "lost_total"
    )


def saved_view_loss_by_reason(spark: SparkSession, path: str) -> DataFrame:
    _, priced = _priced_view_rows(spark, path)
    return losses.loss_by_reason(priced, by=BY_VIEW)
