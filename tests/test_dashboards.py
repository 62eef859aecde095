"""Whole-report refreshes write the same tables the single-report jobs return."""

import os

from callgauge.operators import filters, kpis, losses
from callgauge.plans import coaching, dashboards
from compare import normalize


def tables(spark, manifest):
    return {r.report: spark.read.parquet(r.path) for r in manifest.collect()}


def test_personal_coaching_report_matches_jobs(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    written = tables(spark, dashboards.personal_coaching_report(spark, path))
    assert len(written) == 8
    for name, df in written.items():
        job = getattr(coaching, name)(spark, path)
        assert normalize(df.select(*job.columns).collect()) == normalize(job.collect()), name


def test_executive_dashboard_matches_operators(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    written = tables(spark, dashboards.executive_dashboard(spark, path))
    view = filters.default_view(dashboards.dashboard_calls(spark, path))
    expected = {
        "overview_kpis": kpis.overview_kpis(view),
        "manager_scorecard": kpis.manager_scorecard(view),
        "loss_totals": losses.loss_totals(losses.price_losses(view)),
        "conversion_funnel": kpis.conversion_funnel(view),
    }
    for name, df in expected.items():
        assert normalize(written[name].select(*df.columns).collect()) == normalize(df.collect()), name
    assert {"daily_trend", "skill_ranking", "executive_call_cards", "top_loss_reasons"} <= set(written)
