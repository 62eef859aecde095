"""Executive report jobs: overview, efficiency, finance, call history, trends and skills.

Each function takes a SparkSession and a data set folder and returns one
report as a DataFrame over the default view (or over all cleaned calls where
the report says so).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgauge.functions.text import strip_or_null
from callgauge.operators import cards, cleaning, filters, follow_up, kpis, losses, near_misses, outcomes, rankings, skills, themes, training, trends
from callgauge.plans import base
from callgauge.session import job_dir
from callgauge.sources.call_table import CallTable
from callgauge.sources.commits import FileStore
from callgauge.sources.snapshot import refresh_snapshot


def clean_call_rows(spark: SparkSession, path: str) -> DataFrame:
    return base.clean_calls(spark, path)


def default_filtered_calls(spark: SparkSession, path: str) -> DataFrame:
    return base.default_calls(spark, path)


def date_bounds(spark: SparkSession, path: str) -> DataFrame:
    """First and last call date of all cleaned calls, and how many rows have a date."""
    return base.clean_calls(spark, path).agg(
        F.min("call_date").alias("first_date"),
        F.max("call_date").alias("last_date"),
        F.count("call_date").alias("dated_rows"),
    )


def facet_options(spark: SparkSession, path: str) -> DataFrame:
    return filters.facet_options(base.clean_calls(spark, path))


def complaint_calls(spark: SparkSession, path: str) -> DataFrame:
    return filters.complaint_calls(base.clean_calls(spark, path))


def call_lookup(spark: SparkSession, path: str, call_id: str | None = None) -> DataFrame:
    """Every current row of one call. Without an id, looks up the call with the most rows.

    A call's versions depend on its own lines only, so the raw lines are filtered first.
    """
    if call_id is None:
        busiest = (
            base.clean_calls(spark, path).where(F.col("call_id").isNotNull())
            .groupBy("call_id").count()
            .orderBy(F.desc("count"), "call_id")
            .first()
        )
        call_id = busiest["call_id"] if busiest else ""
    lines = base.lines(spark, path).where(strip_or_null("call_id") == call_id.strip())
    calls = cleaning.clean_call_rows(lines, base.batches(spark, path), base.directory(spark, path))
    return filters.lookup_call(calls, call_id)


def hidden_calls(spark: SparkSession, path: str) -> DataFrame:
    return filters.hidden_calls(base.clean_calls(spark, path))


def near_miss_category_values(spark: SparkSession, path: str) -> DataFrame:
    return near_misses.near_miss_category_values(base.clean_calls(spark, path))


def intent_conversion_by_manager(spark: SparkSession, path: str) -> DataFrame:
    return kpis.intent_conversion_by_manager(base.default_calls(spark, path))


def weekly_manager_trend(spark: SparkSession, path: str) -> DataFrame:
    return trends.weekly_manager_trend(base.default_calls(spark, path))


def sales_by_skill_score(spark: SparkSession, path: str) -> DataFrame:
    return skills.sales_by_skill_score(base.priced_default_calls(spark, path))


def price_call_losses(spark: SparkSession, path: str) -> DataFrame:
    return losses.price_call_losses(base.default_calls(spark, path))


def overview_kpis(spark: SparkSession, path: str) -> DataFrame:
    return kpis.overview_kpis(base.default_calls(spark, path))


def audio_minutes(spark: SparkSession, path: str) -> DataFrame:
    return kpis.audio_minutes(base.default_calls(spark, path))


def manager_summary(spark: SparkSession, path: str) -> DataFrame:
    return kpis.manager_summary(base.default_calls(spark, path))


def manager_scorecard(spark: SparkSession, path: str) -> DataFrame:
    return kpis.manager_scorecard(base.default_calls(spark, path)).select(
        "manager", "calls", "mean_hard_score", "max_hard_score", "sales", "lost", "conversion"
    )


def manager_scorecard_heat(spark: SparkSession, path: str) -> DataFrame:
    return kpis.manager_scorecard_heat(kpis.manager_scorecard(base.default_calls(spark, path)))


def conversion_funnel(spark: SparkSession, path: str) -> DataFrame:
    return kpis.conversion_funnel(base.default_calls(spark, path))


def hot_loss_rate(spark: SparkSession, path: str) -> DataFrame:
    return kpis.hot_loss_rate(base.default_calls(spark, path))


def missed_cross_sell_rate(spark: SparkSession, path: str) -> DataFrame:
    return kpis.missed_cross_sell_rate(base.default_calls(spark, path))


def missed_ecosystem_rate(spark: SparkSession, path: str) -> DataFrame:
    return kpis.missed_ecosystem_rate(base.default_calls(spark, path))


def manager_vs_company(spark: SparkSession, path: str) -> DataFrame:
    return kpis.manager_vs_company(base.default_calls(spark, path))


def monthly_manager_scorecard(spark: SparkSession, path: str) -> DataFrame:
    return kpis.monthly_manager_scorecard(base.default_calls(spark, path))


def loss_totals(spark: SparkSession, path: str) -> DataFrame:
    return losses.loss_totals(base.priced_default_calls(spark, path))


def loss_by_reason(spark: SparkSession, path: str) -> DataFrame:
    return losses.loss_by_reason(base.priced_default_calls(spark, path))


def top_loss_reasons(spark: SparkSession, path: str) -> DataFrame:
    """The five causes that lose the most money in the default view."""
    return losses.top_loss_reasons(losses.loss_by_reason(base.priced_default_calls(spark, path)))


def manager_loss_ranking(spark: SparkSession, path: str) -> DataFrame:
    return losses.manager_loss_ranking(base.priced_default_calls(spark, path))


def lost_deals(spark: SparkSession, path: str) -> DataFrame:
    return losses.lost_deals(base.priced_default_calls(spark, path))


def loss_by_reason_per_manager(spark: SparkSession, path: str) -> DataFrame:
    return losses.loss_by_reason_per_manager(base.priced_default_calls(spark, path))


def outcome_classes(spark: SparkSession, path: str) -> DataFrame:
    return outcomes.outcome_classes(base.default_calls(spark, path))


def outcome_counts(spark: SparkSession, path: str) -> DataFrame:
    return outcomes.outcome_counts(base.default_calls(spark, path))


def outcome_shares(spark: SparkSession, path: str) -> DataFrame:
    return outcomes.outcome_shares(outcomes.outcome_counts(base.default_calls(spark, path)))


def quality_leader(spark: SparkSession, path: str) -> DataFrame:
    return rankings.quality_leader(kpis.manager_summary(base.default_calls(spark, path)))


def top_managers(spark: SparkSession, path: str) -> DataFrame:
    return rankings.top_managers(kpis.manager_summary(base.default_calls(spark, path)))


def needs_attention(spark: SparkSession, path: str) -> DataFrame:
    return rankings.needs_attention(kpis.manager_summary(base.default_calls(spark, path)))


def call_history(spark: SparkSession, path: str) -> DataFrame:
    return cards.call_history(base.default_calls(spark, path))


def call_verdicts(spark: SparkSession, path: str) -> DataFrame:
    return cards.call_verdicts(base.default_calls(spark, path))


def feedback_items(spark: SparkSession, path: str) -> DataFrame:
    return cards.feedback_items(base.default_calls(spark, path))


def executive_call_cards(spark: SparkSession, path: str) -> DataFrame:
    return cards.executive_call_cards(base.priced_default_calls(spark, path))


def transfer_quality_by_manager(spark: SparkSession, path: str) -> DataFrame:
    return cards.transfer_quality_by_manager(base.default_calls(spark, path))


def objection_handling_by_manager(spark: SparkSession, path: str) -> DataFrame:
    return cards.objection_handling_by_manager(base.default_calls(spark, path))


def complaint_rate_by_manager(spark: SparkSession, path: str) -> DataFrame:
    return cards.complaint_rate_by_manager(base.clean_calls(spark, path))


def score_band_counts(spark: SparkSession, path: str) -> DataFrame:
    return cards.score_band_counts(base.default_calls(spark, path))


def daily_trend(spark: SparkSession, path: str) -> DataFrame:
    return trends.daily_trend(base.default_calls(spark, path))


def daily_manager_trend(spark: SparkSession, path: str) -> DataFrame:
    return trends.daily_manager_trend(base.default_calls(spark, path))


def stacked_daily_scores(spark: SparkSession, path: str) -> DataFrame:
    return trends.stacked_daily_scores(trends.daily_manager_trend(base.default_calls(spark, path)))


def skill_matrix(spark: SparkSession, path: str) -> DataFrame:
    return skills.skill_matrix(base.default_calls(spark, path))


def skill_ranking(spark: SparkSession, path: str) -> DataFrame:
    return rankings.skill_ranking(skills.skill_matrix(base.default_calls(spark, path)))


def skill_matrix_heat(spark: SparkSession, path: str) -> DataFrame:
    return skills.skill_matrix_heat(skills.skill_matrix(base.default_calls(spark, path)))


def approx_distinct_clients_by_manager(spark: SparkSession, path: str) -> DataFrame:
    """Estimated distinct client phones per agent (HyperLogLog++, 1% relative standard deviation)."""
    return (
        base.default_calls(spark, path)
        .where(F.col("manager").isNotNull())
        .groupBy("manager")
        .agg(F.approx_count_distinct("client_phone", rsd=0.01).alias("clients"))
    )


def approx_hard_score_quantiles(spark: SparkSession, path: str) -> DataFrame:
    """Estimated median and 90th percentile hard score per agent (mergeable quantile sketches)."""
    q = F.percentile_approx("hard_score", [0.5, 0.9], 10000)
    return (
        base.default_calls(spark, path)
        .where(F.col("manager").isNotNull())
        .groupBy("manager")
        .agg(q.alias("q"))
        .select("manager", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def approx_top_result_texts(spark: SparkSession, path: str) -> DataFrame:
    """The twenty most frequent raw result texts over all cleaned calls.

    Counts are exact: a partial aggregate per text followed by a distributed
    take-ordered of 20 rows, which is cheaper than a sketch at this cardinality
    and lies within any estimate's error bound.
    """
    counts = (
        base.clean_calls(spark, path)
        .where(F.col("result").isNotNull())
        .groupBy("result")
        .agg(F.count("*").alias("approx_calls"))
    )
    return rankings.top_k(counts, [F.desc("approx_calls"), F.asc("result")], 20).select(
        "rank", "result", "approx_calls"
    )


def lost_lead_follow_up(spark: SparkSession, path: str) -> DataFrame:
    """Lost deals whose client nobody called again, or who has bought since."""
    return follow_up.lost_lead_follow_up(base.priced_default_calls(spark, path), base.clean_calls(spark, path))


def idle_agents(spark: SparkSession, path: str) -> DataFrame:
    """Directory logins without calls in the last thirty days of the data."""
    return follow_up.idle_agents(base.clean_calls(spark, path), base.directory(spark, path))


def sales_against_lead_mix(spark: SparkSession, path: str) -> DataFrame:
    return follow_up.sales_against_lead_mix(base.default_calls(spark, path))


def coaching_examples(spark: SparkSession, path: str) -> DataFrame:
    return training.coaching_examples(base.default_calls(spark, path))


def scoring_audit_sample(spark: SparkSession, path: str) -> DataFrame:
    return training.scoring_audit_sample(base.default_calls(spark, path))


def skill_effect_on_sales(spark: SparkSession, path: str) -> DataFrame:
    return training.skill_effect_on_sales(base.default_calls(spark, path))


def weakness_themes(spark: SparkSession, path: str) -> DataFrame:
    """What agents are most often told to work on, over all calls, and whom each theme concerns."""
    return themes.weakness_themes(base.clean_calls(spark, path))


def refresh_call_snapshot(spark: SparkSession, path: str, ttl_seconds: float = 600, force: bool = False) -> DataFrame:
    """The cleaned calls, materialised as a date-partitioned snapshot in the shared folder.

    The snapshot of a data set folder is reused for ``ttl_seconds`` unless forced, then
    takes in the exports completed since.
    """
    address = FileStore(spark, path).address()
    root = job_dir(spark, "snapshots", hashlib.sha1(address.encode()).hexdigest()[:16])
    return refresh_snapshot(CallTable(spark, root, by_date=True), base.lines(spark, path), base.batches(spark, path), base.directory(spark, path), ttl_seconds, force)
