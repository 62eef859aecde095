"""Past headline figures against each refresh worked out on its own."""

import os

import pytest
from pyspark.sql import functions as F

from callgauge.operators import cleaning, filters, kpis
from callgauge.plans import base, executive, exports


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_figures_equal_those_of_each_refresh(spark, data_root, name):
    folder = os.path.join(data_root, name)
    log, lines, names = base.batches(spark, folder), base.lines(spark, folder), base.directory(spark, folder)
    got = exports.headline_figures_by_cycle(spark, folder).collect()
    starts = {r.export_id: r.started_at for r in log.collect()}
    assert {r.source_used for r in got} == {"sheet", "workbook"}
    for r in got:
        if r.source_used == "sheet":
            so_far = [k for k, start in starts.items() if (start, k) <= (starts[r.export_id], r.export_id)]
            calls = cleaning.clean_call_rows(lines, log.where(F.col("export_id").isin(so_far)), names)
        else:
            calls = base.clean_workbook_calls(spark, folder).where(F.col("export_id") == r.export_id)
        want = kpis.overview_kpis(filters.default_view(calls)).first()
        assert (r.calls, r.mean_hard_score, r.sales, r.conversion) == pytest.approx(tuple(want))
    newest = max((r for r in got if r.source_used == "sheet"), key=lambda r: (starts[r.export_id], r.export_id))
    assert tuple(newest)[4:] == pytest.approx(tuple(executive.overview_kpis(spark, folder).first()))
