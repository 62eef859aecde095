"""Exports without optional columns still clean and report; a missing required column is named."""

import os

import pytest

from callgauge import schema
from callgauge.operators import cleaning, filters, kpis, losses, skills, trends
from callgauge.sources.directory import load_directory
from callgauge.sources.tables import read_table

OPTIONAL = [c for c in schema.TEXT_COLUMNS if c not in schema.REQUIRED_COLUMNS]


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    return read_table(spark, path, "call_sheet_rows"), read_table(spark, path, "export_batches"), load_directory(spark, path)


@pytest.mark.parametrize("dropped", ["call_date", "tone", "next_step", "ecosystem", "result_title", "greeting", "call_type"])
def test_reports_without_optional_column(inputs, dropped):
    lines, batches, directory = inputs
    calls = cleaning.clean_call_rows(lines.drop(dropped), batches, directory)
    assert dropped not in calls.columns or dropped == "result_title"
    view = filters.default_view(calls)
    kpis.overview_kpis(view).collect()
    kpis.conversion_funnel(view).collect()
    kpis.missed_ecosystem_rate(view).collect()
    losses.loss_totals(losses.price_losses(view)).collect()
    skills.skill_matrix(view).collect()
    filters.complaint_calls(calls).collect()
    filters.facet_options(calls).collect()
    if "call_date" in calls.columns:
        trends.daily_trend(view).collect()


def test_optional_columns_are_known():
    assert {"call_date", "tone", "next_step", "ecosystem"} <= set(OPTIONAL)


@pytest.mark.parametrize("dropped", schema.REQUIRED_COLUMNS)
def test_missing_required_column_is_named(inputs, dropped):
    lines, batches, directory = inputs
    with pytest.raises(ValueError, match=dropped):
        cleaning.clean_call_rows(lines.drop(dropped), batches, directory)


def test_no_next_step_means_empty_middle_stage(inputs):
    lines, batches, directory = inputs
    calls = cleaning.clean_call_rows(lines.drop("next_step"), batches, directory)
    stages = {r.stage_no: r.n for r in kpis.conversion_funnel(calls).collect()}
    assert stages[2] == 0


def test_no_tone_means_no_complaints(inputs):
    lines, batches, directory = inputs
    calls = cleaning.clean_call_rows(lines.drop("tone"), batches, directory)
    assert filters.complaint_calls(calls).count() == 0
