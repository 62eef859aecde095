"""Laws the reports obey on the shipped tables."""

import os

import pytest
from pyspark.sql import functions as F

from callgauge.operators import cleaning, filters, kpis, losses, outcomes, rankings
from callgauge.plans import base


@pytest.fixture(scope="module")
def view(spark, data_root):
    return base.default_calls(spark, os.path.join(data_root, "sf0.01"))


def test_sales_plus_lost_is_rows(view):
    card = {r.manager: (r.sales, r.lost) for r in kpis.manager_scorecard(view).collect()}
    rows = {r.manager: r["count"] for r in view.where(F.col("manager").isNotNull()).groupBy("manager").count().collect()}
    assert {m: s + lost for m, (s, lost) in card.items()} == rows


def test_main_plus_cross_is_total(view):
    t = losses.loss_totals(losses.price_losses(view)).first()
    assert abs(t.lost_main + t.lost_cross - t.lost_total) < 1e-6


def test_top_and_attention_are_disjoint(view):
    summary = kpis.manager_summary(view)
    top = {r.manager for r in rankings.top_managers(summary).collect()}
    low = {r.manager for r in rankings.needs_attention(summary).collect()}
    assert not top & low


def test_outcome_shares_sum_to_100(view):
    shares = [r.share for r in outcomes.outcome_shares(outcomes.outcome_counts(view)).collect()]
    assert abs(sum(shares) - 100.0) < 1e-9


def test_complaint_mode_ignores_facets(spark, data_root):
    calls = base.clean_calls(spark, os.path.join(data_root, "sf0.01"))
    everything = filters.Filters(managers=["nobody"], intents=["nothing"], complaints_only=True)
    assert filters.apply_filters(calls, everything).count() == filters.complaint_calls(calls).count()


def test_default_filters_equal_default_selection(spark, data_root):
    calls = base.clean_calls(spark, os.path.join(data_root, "sf0.01"))
    a = {(r.export_id, r.sheet_row) for r in filters.default_view(calls).select("export_id", "sheet_row").collect()}
    b = {(r.export_id, r.sheet_row) for r in filters.apply_filters(calls, filters.Filters()).select("export_id", "sheet_row").collect()}
    assert a == b


def test_repartitioning_changes_nothing(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    lines, batches, directory = base.lines(spark, path), base.batches(spark, path), base.directory(spark, path)
    one = cleaning.clean_call_rows(lines, batches, directory)
    many = cleaning.clean_call_rows(lines.repartition(37), batches, directory.repartition(5))
    key = ["export_id", "sheet_row"]
    assert one.select(*key).exceptAll(many.select(*key)).count() == 0
    assert many.select(*key).exceptAll(one.select(*key)).count() == 0
    assert one.exceptAll(many).count() == 0


def test_sql_views_match_the_operators(spark, data_root):
    from callgauge.plans.sql_views import register_call_views

    path = os.path.join(data_root, "sf0.01")
    register_call_views(spark, path)
    by_sql = spark.sql(
        "SELECT count(*) AS calls, count_if(root_problem <=> 'Немає') AS sales FROM calls_default"
    ).first()
    figures = kpis.overview_kpis(base.default_calls(spark, path)).first()
    assert (by_sql.calls, by_sql.sales) == (figures.calls, figures.sales)
    lost = spark.sql("SELECT sum(lost_total) AS t FROM calls_priced").first().t
    assert abs(lost - losses.loss_totals(losses.price_losses(base.default_calls(spark, path))).first().lost_total) < 1e-6


def test_command_line_finds_jobs():
    from callgauge import run
    from callgauge.plans import coaching, executive

    assert run.find_job("manager_scorecard") is executive.manager_scorecard
    assert run.find_job("personal_kpis") is coaching.personal_kpis
    with pytest.raises(SystemExit):
        run.find_job("no_such_report")
