"""Themes of weaknesses over made-up notes, and whole counts over exported calls."""

import itertools

import pytest

from callgauge.operators.themes import weakness_themes
from callgauge.plans import executive

CALLS = "manager string, weaknesses string"


def test_phrases_with_the_same_words_share_a_theme(spark):
    subjects = {"price": "не назвав ціну", "stock": "забув перевірити склад", "tone": "перебивав клієнта грубо"}
    endings = ["", " одразу", " вчасно"]
    rows = [("A" if k % 2 else "B", f"- {text}{end}.\r\n* {text.capitalize()}{end}!") for k, (text, end) in enumerate(itertools.product(subjects.values(), endings))]
    rows += [("A", None), ("A", "ні\n-\n\n• Немає\n?"), (None, "Не назвав ціни")]
    got = weakness_themes(spark.createDataFrame(rows, CALLS), themes=3).collect()
    themes = {r.theme: r for r in got}
    assert sorted(themes) == [1, 2, 3] and "назвав" in themes[1].words and themes[1].company_share == pytest.approx(7 / 19)
    assert sum(r.noted for r in got) == 19 and [r.noted for r in got if r.manager is None] == [1]
    for key, share in (("theme", "theme_share"), ("manager", "agent_share")):
        for value in {r[key] for r in got}:
            assert sum(r[share] for r in got if r[key] == value) == pytest.approx(1)


def test_few_phrases_and_none(spark):
    one = weakness_themes(spark.createDataFrame([("A", "Об'єкт  -  м'який"), ("A", "об'єкт м'який.")], CALLS)).collect()
    assert [(r.theme, r.words, r.noted, r.agent_share) for r in one] == [(1, ["м'який", "об'єкт"], 2, 1.0)]
    assert weakness_themes(spark.createDataFrame([("A", None)], CALLS)).collect() == []


def test_every_noted_weakness_is_counted(spark, sf_small):
    calls = executive.clean_call_rows(spark, sf_small).select("weaknesses").collect()
    items = [i for r in calls for i in (r.weaknesses or "").split("\n")]
    words = ["".join(c if c.isalnum() else " " for c in i).strip().lower() for i in items]
    assert sum(r.noted for r in executive.weakness_themes(spark, sf_small).collect()) == sum(w not in ("", "немає", "ні") for w in words)
