"""The effect of skills on sales against plain Newton steps, and odd inputs; calls are made up for the test."""

import numpy as np
import pytest

from callgauge import schema
from callgauge.operators.follow_up import lost_lead_follow_up
from callgauge.operators.training import skill_effect_on_sales


def make(spark, rows):
    skills = ", ".join(f"{s} double" for s in schema.SKILLS)
    return spark.createDataFrame(rows, f"root_problem string, intent string, {skills}")


def test_odds_follow_the_penalised_fit(spark):
    rng = np.random.default_rng(2)
    x = rng.integers(0, 5, (400, 10)) / 2
    high = rng.random(400) < 0.4
    sale = rng.random(400) < 1 / (1 + np.exp(2 - x[:, 0] - 0.5 * x[:, 3] - high))
    missing = rng.random(400) < 0.2
    calls = make(spark, [("Немає" if s else None, "High" if h else "Low", None if m else float(r[0]), *map(float, r[1:])) for s, h, m, r in zip(sale, high, missing, x)])
    x[missing, 0] = x[~missing, 0].mean()
    a, y = np.column_stack([x, high, np.ones(400)]), sale.astype(float)
    w, ridge = np.zeros(12), np.diag([0.001] * 11 + [0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-a @ w))
        w -= np.linalg.solve((a.T * (p * (1 - p))) @ a / 400 + ridge, a.T @ (p - y) / 400 + ridge @ w)
    got = {r.skill: r.odds_ratio for r in skill_effect_on_sales(calls).collect()}
    assert [got[s] for s in schema.SKILLS] == pytest.approx(np.exp(w[:10]).tolist(), rel=1e-4)
    assert skill_effect_on_sales(calls.where("root_problem IS NULL")).collect() == skill_effect_on_sales(calls.limit(0)).collect() == []


def test_clients_are_found_however_their_number_is_written(spark):
    rows = [(1, "+38 (050) 1", "2024-01-01", "Ціна"), (2, "380501", "2024-01-01", "Немає"), (3, "38-0501", "2024-01-05", "Ціна"), (4, "380501", "2024-01-09", "Немає"), (5, "-", "2024-01-01", "Ціна"), (6, "380501", None, "Ціна")]
    calls = spark.createDataFrame(rows, "sheet_row long, client_phone string, d string, root_problem string").selectExpr("1L AS export_id", "*", "CAST(d AS date) AS call_date", "'A' AS manager", "9.0D AS lost_total")
    got = {r.sheet_row: (str(r.next_call_date), str(r.next_sale_date), r.still_lost) for r in lost_lead_follow_up(calls, calls).collect()}
    never = ("None", "None", 9.0)
    assert got == {1: ("2024-01-05", "2024-01-09", 0.0), 3: ("2024-01-09", "2024-01-09", 0.0), 5: never, 6: never}
