"""Each report with a SQL statement of its rules matches DuckDB on the shipped tables."""

import os

import pytest

from callgauge.plans import coaching, executive, exports
from callgauge.plans.sql_equivalents import SQL_BY_REPORT
from compare import assert_same

# Reports whose job lives in the library; the streaming jobs are checked with their feeds.
JOBS = {}
for module in (executive, exports, coaching):
    for name in SQL_BY_REPORT:
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_report_matches_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    assert_same(JOBS[name](spark, path), path, SQL_BY_REPORT[name])
