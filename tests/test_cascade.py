"""The filter cascade, saved views and the headline figures on small hand-built calls.

The rows are made up for the test; they include NULL keys, rows without an id,
Low intent, cold calls and complaint tones so every cascade rule is exercised.
"""

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from callgauge import schema
from callgauge.operators import filters, kpis, losses

D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)

# row, call_id, call_date, manager, call_type, intent, root_problem, cross_sell_tried, next_step, hard_score, ecosystem, tone
HAND_ROWS = [
    (1, "c1", D1, "A", "Теплий", "High", "Немає", "Ні", "Так", 8.0, 0.0, "Спокійний"),
    (2, "c2", D1, "A", "Теплий", "Medium", "Ціна", "Ні", "Ні", 5.0, 2.0, "Спокійний"),
    (3, None, D1, "A", "Теплий", "High", "Немає", "Так", "Ні", 9.0, None, None),
    (4, "c4", D2, "B", "Теплий", "High", "Менеджер", "Ні", "Ні", 0.0, 1.0, "Скарга: тон"),
    (5, "c5", D2, "B", "Холодний", "High", "Ціна", "Ні", "Ні", 3.0, 0.0, "Скарга"),
    (6, "c6", D3, "B", "Теплий", "Low", "Процес", "Ні", "Так", 4.0, 0.0, "скарга"),
    (7, "c7", D3, "C", "Теплий", "High", None, "Ні", "Ні", 2.0, 0.0, "Спокійний"),
    (8, "c8", D3, "C", "Теплий", "Medium", "Немає", None, "Ні", 7.0, 2.0, "Спокійний"),
]


@pytest.fixture(scope="module")
def hand_calls(spark):
    rows = [
        (1, r[0], r[1], r[2], r[3], "Вхідний", r[4], r[5], r[6], "Продаж", r[7], r[8], "Ні", r[9], r[10], r[11])
        for r in HAND_ROWS
    ]
    return spark.createDataFrame(
        rows,
        "export_id long, sheet_row long, call_id string, call_date date, manager string, direction string, "
        "call_type string, intent string, root_problem string, result string, cross_sell_tried string, "
        "next_step string, transferred string, hard_score double, ecosystem double, tone string",
    )


def kept(df):
    return sorted(r["sheet_row"] for r in df.select("sheet_row").collect())


def test_default_view_rows(hand_calls):
    assert kept(filters.default_view(hand_calls)) == [1, 2, 3, 4, 8]


def test_headline_figures(hand_calls):
    view = filters.default_view(hand_calls)
    row = kpis.overview_kpis(view).first()
    assert (row.calls, row.mean_hard_score, row.sales, row.conversion) == (5, 5.8, 3, 60.0)
    everything = kpis.overview_kpis(hand_calls).first()
    assert (everything.calls, everything.mean_hard_score, everything.sales, everything.conversion) == (8, 4.75, 3, 37.5)
    funnel = [(r.stage_no, r.n) for r in kpis.conversion_funnel(view).orderBy("stage_no").collect()]
    assert funnel == [(1, 5), (2, 1), (3, 3)]
    conv = {r.manager: r.conversion for r in kpis.manager_scorecard(hand_calls).collect()}
    assert conv == {"A": 100.0, "B": 0.0, "C": 50.0}


def test_losses(hand_calls):
    priced = losses.price_losses(filters.default_view(hand_calls))
    t = losses.loss_totals(priced).first()
    assert (t.lost_main, t.lost_cross, t.lost_total) == (2250.0, 15.0, 2265.0)
    by_reason = {r.reason: r.lost_total for r in losses.loss_by_reason(priced).collect()}
    assert by_reason == {"Ціна": 750.0, "Менеджер": 1500.0, schema.NO_CROSS_SELL_REASON: 15.0}
    all_priced = losses.price_losses(hand_calls)
    t = losses.loss_totals(all_priced).first()
    assert (t.lost_main, t.lost_cross, t.lost_total) == (5250.0, 15.0, 5265.0)
    rates = kpis.hot_loss_rate(hand_calls).first()
    assert (rates.hot_calls, rates.hot_lost) == (7, 4)
    eco = kpis.missed_ecosystem_rate(hand_calls).first()
    assert (eco.sales, eco.missed) == (3, 2)


def test_complaint_mode(hand_calls):
    assert kept(filters.complaint_calls(hand_calls)) == [4, 5]


def test_empty_default_stage_filters_nothing(hand_calls):
    only_low = hand_calls.where(F.col("sheet_row") == 6)
    assert kept(filters.default_view(only_low)) == [6]


def test_empty_input(spark, hand_calls):
    none = hand_calls.limit(0)
    row = kpis.overview_kpis(none).first()
    assert (row.calls, row.mean_hard_score, row.sales, row.conversion) == (0, 0.0, 0, 0.0)
    t = losses.loss_totals(losses.price_losses(none)).first()
    assert (t.lost_main, t.lost_cross, t.lost_total) == (0.0, 0.0, 0.0)


# --- saved views against a brute-force cascade --------------------------------------


def brute_force_view(rows, view):
    """The cascade written out stage by stage over Python dictionaries."""
    if view["complaints_only"]:
        return {r["sheet_row"] for r in rows if (r["tone"] or "").startswith("Скарга")}
    s, e = view["start_date"], view["end_date"]
    if s is not None and e is not None:
        left = [r for r in rows if r["call_date"] is not None and s <= r["call_date"] <= e]
    elif s is None and e is None and any(r["call_date"] is not None for r in rows):
        left = [r for r in rows if r["call_date"] is not None]
    else:
        left = list(rows)
    for facet in filters.FACETS:
        sel = view[facet.selection]
        if facet.selection == "managers" and view["audience"] == "personal":
            sel = []
        if sel is None:
            excluded = filters.DEFAULT_EXCLUDED.get(facet.column)

            def ok(r, c=facet.column, x=excluded):
                return r[c] is not None and r[c] != x

            if any(ok(r) for r in left):
                left = [r for r in left if ok(r)]
        elif sel:
            left = [r for r in left if r[facet.column] in sel]
    return {r["sheet_row"] for r in left}


VIEW_COLUMNS = (
    "view_id long, audience string, manager_name string, start_date date, end_date date, managers array<string>, "
    "call_types array<string>, directions array<string>, intents array<string>, transfers array<string>, "
    "results array<string>, root_problems array<string>, complaints_only boolean, avg_check double, "
    "cross_check double, cross_pct double"
)


def make_views():
    dates = [(None, None), (D1, D2), (D2, None), (None, D1), (D3, D1), (D3, D3)]
    facet_choices = [None, [], ["B", "C"]]
    intent_choices = [None, [], ["Low"], ["Medium", "Unknown"]]
    views = []
    for i, ((s, e), managers, intents, complaints, audience) in enumerate(
        itertools.product(dates, facet_choices, intent_choices, [False, True], ["executive", "personal"])
    ):
        views.append((i + 1, audience, "B" if audience == "personal" else None, s, e,
                      None if audience == "personal" else managers,
                      ["Холодний"] if i % 5 == 0 else None, None, intents, None, None,
                      [] if i % 7 == 0 else None, complaints, 1500.0, 150.0, 10.0))
    return views


def test_saved_views_match_brute_force(spark, hand_calls):
    views = make_views()
    view_df = spark.createDataFrame(views, VIEW_COLUMNS)
    got = {}
    for r in filters.saved_view_rows(hand_calls, view_df, ["export_id", "sheet_row"]).collect():
        got.setdefault(r["view_id"], set()).add(r["sheet_row"])
    rows = [r.asDict() for r in hand_calls.collect()]
    for v in view_df.collect():
        assert got.get(v["view_id"], set()) == brute_force_view(rows, v.asDict()), v


def test_saved_views_without_dates(spark, hand_calls):
    undated = hand_calls.withColumn("call_date", F.lit(None).cast("date"))
    views = make_views()
    view_df = spark.createDataFrame(views, VIEW_COLUMNS)
    got = {}
    for r in filters.saved_view_rows(undated, view_df, ["sheet_row"]).collect():
        got.setdefault(r["view_id"], set()).add(r["sheet_row"])
    rows = [r.asDict() for r in undated.collect()]
    for v in view_df.collect():
        assert got.get(v["view_id"], set()) == brute_force_view(rows, v.asDict()), v


def test_apply_filters_matches_brute_force(spark, hand_calls):
    rows = [r.asDict() for r in hand_calls.collect()]
    for v in make_views()[::7]:
        view = dict(zip([f.split()[0] for f in VIEW_COLUMNS.split(", ")], v))
        f = filters.Filters(
            start=view["start_date"], end=view["end_date"], managers=view["managers"],
            call_types=view["call_types"], directions=view["directions"], intents=view["intents"],
            transfers=view["transfers"], results=view["results"], root_problems=view["root_problems"],
            complaints_only=view["complaints_only"], personal=view["audience"] == "personal",
        )
        assert set(kept(filters.apply_filters(hand_calls, f))) == brute_force_view(rows, view), view


def test_first_available(spark):
    from callgauge.sources.fallback import first_available

    empty = spark.createDataFrame([], "x int")
    full = spark.createDataFrame([(1,)], "x int")

    def broken():
        raise OSError("unreadable")

    assert first_available([("a", broken), ("b", lambda: empty), ("c", lambda: full)]).count() == 1
    with pytest.raises(RuntimeError, match="no source"):
        first_available([("a", broken), ("b", lambda: empty)])


def test_low_intent_kept_when_it_is_all_that_remains(hand_calls):
    picked = filters.apply_filters(hand_calls, filters.Filters(start=D3, end=D3, managers=["B"]))
    assert kept(picked) == [6]


def test_default_view_rates(hand_calls):
    view = filters.default_view(hand_calls)
    hot = kpis.hot_loss_rate(view).first()
    assert (hot.hot_calls, hot.hot_lost, hot.rate) == (5, 2, 40.0)
    cross = kpis.missed_cross_sell_rate(view).first()
    assert (cross.sales, cross.missed) == (3, 1)
    eco = kpis.missed_ecosystem_rate(view).first()
    assert (eco.sales, eco.missed) == (3, 2)
    conv = {r.manager: r.conversion for r in kpis.manager_scorecard(view).collect()}
    assert conv == {"A": 100.0, "B": 0.0, "C": 100.0}
