"""Audits of exports, cells and hidden or re-scored calls, on rows made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from callgauge import schema
from callgauge.functions.numbers import parse_cell_timestamp, parse_number
from callgauge.plans import base, executive, exports
from callgauge.sources.exports import check_required_columns


def test_misspelt_required_header_makes_an_export_unusable(spark):
    headers = [h for h, c in schema.SOURCE_HEADERS.items() if c != "manager"]
    rows = [(1, "sheet", [*headers, "Менеджр", "Щось"]), (2, "sheet", [*headers, " Менеджер ", "Щось"])]
    got = check_required_columns(spark.createDataFrame(rows, "export_id long, source string, header array<string>")).orderBy("export_id").collect()
    assert [(r.missing_required, r.usable) for r in got] == [(["manager"], False), ([], True)]


@pytest.mark.parametrize("cell, value", [("5\x85", 5.0), ("5\n", 5.0), ("1e999", None), ("-1e999", None), ("8/10", None), (" 7.5", 7.5)])
def test_numbers_at_the_edges(spark, cell, value):
    assert spark.createDataFrame([(cell,)], "c string").select(parse_number("c")).first()[0] == value


@pytest.mark.parametrize("cell, value", [("380501234567", None), ("45321.5", dt.datetime(2024, 1, 30, 12)), ("2024-03-31 03:30:00", dt.datetime(2024, 3, 31, 3, 30)), ("2024-02-31 00:00:00", None)])
def test_workbook_dates_at_the_edges(spark, cell, value):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Kyiv")
    try:
        assert spark.createDataFrame([(cell,)], "c string").select(parse_cell_timestamp("c")).first()[0] == value
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_hidden_and_shown_calls_make_up_all(spark, data_root):
    folder = os.path.join(data_root, "odd")
    keys = ["export_id", "sheet_row"]
    hidden, shown = executive.hidden_calls(spark, folder).select(keys), executive.default_filtered_calls(spark, folder).select(keys)
    every = base.clean_calls(spark, folder).select(keys)
    assert hidden.count() > 0 and hidden.unionAll(shown).exceptAll(every).count() == 0 and every.exceptAll(hidden.unionAll(shown)).count() == 0


def test_figures_by_skill_intent_and_week_add_up(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = executive.default_filtered_calls(spark, folder)
    by_skill = executive.sales_by_skill_score(spark, folder).groupBy("skill").agg(F.sum("calls")).collect()
    assert dict(map(tuple, by_skill)) == rows.select([F.count(c).alias(c) for c in schema.SKILLS]).first().asDict()
    card = {r.manager: (r.calls, r.sales, r.lost) for r in executive.manager_scorecard(spark, folder).collect()}
    intents = executive.intent_conversion_by_manager(spark, folder).groupBy("manager").agg(*map(F.sum, ("calls", "sales", "lost"))).collect()
    assert {r[0]: tuple(r)[1:] for r in intents} == card
    weeks = executive.weekly_manager_trend(spark, folder)
    assert weeks.where(F.weekday("week_start") != 0).count() == 0
    assert weeks.agg(F.sum("sales")).first()[0] == sum(c[1] for c in card.values())


def test_near_misses_are_no_known_values(spark, data_root):
    got = executive.near_miss_category_values(spark, os.path.join(data_root, "sf0.01")).collect()
    assert got and all(r.value != r.known_value and r.value.strip().lower().startswith(r.known_value.lower()) for r in got)


def test_changes_of_a_call_add_up(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    changes = exports.rescored_call_changes(spark, folder)
    assert changes.count() > 0
    assert changes.where("old_hard_score <=> new_hard_score AND old_root_problem <=> new_root_problem AND lost_change = 0").count() == 0
