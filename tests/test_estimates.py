"""Estimated reports stay within their stated error bounds of the exact answers."""

import math
import os

import pytest
from pyspark.sql import functions as F

from callgauge.plans import base, executive


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_clients_within_five_percent(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    exact = {
        r.manager: r.n
        for r in base.default_calls(spark, path).where(F.col("manager").isNotNull())
        .groupBy("manager").agg(F.countDistinct("client_phone").alias("n")).collect()
    }
    got = {r.manager: r.clients for r in executive.approx_distinct_clients_by_manager(spark, path).collect()}
    assert got.keys() == exact.keys()
    for m, n in exact.items():
        assert (got[m] == 0) if n == 0 else abs(got[m] - n) <= 0.05 * n, (m, got[m], n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_position_bound(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    values = {}
    for r in base.default_calls(spark, path).where(F.col("manager").isNotNull()).select("manager", "hard_score").collect():
        values.setdefault(r.manager, []).append(r.hard_score)
    got = {r.manager: (r.p50, r.p90) for r in executive.approx_hard_score_quantiles(spark, path).collect()}
    assert got.keys() == values.keys()
    for m, vs in values.items():
        vs.sort()
        n = len(vs)
        slack = max(1, math.floor(0.01 * n))
        for q, est in zip((0.5, 0.9), got[m]):
            target = math.ceil(q * n)
            allowed = {vs[i - 1] for i in range(max(1, target - slack), min(n, target + slack) + 1)}
            assert est in allowed, (m, q, est)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_result_texts(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    calls = base.clean_calls(spark, path)
    n = calls.count()
    exact = {r.result: r["count"] for r in calls.where(F.col("result").isNotNull()).groupBy("result").count().collect()}
    got = executive.approx_top_result_texts(spark, path).orderBy("rank").collect()
    assert len(got) == min(20, len(exact))
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    for r in got:
        assert abs(r.approx_calls - exact[r.result]) <= 0.001 * n
    twentieth = sorted(exact.values(), reverse=True)[: 20][-1]
    listed = {r.result for r in got}
    for text, count in exact.items():
        if count > twentieth + 0.002 * n:
            assert text in listed
