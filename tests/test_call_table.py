"""The table of current calls after loads in several steps, out of order, repeated, stopped midway and compacted."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from callgauge.operators import cleaning
from callgauge.plans import base, exports
from callgauge.plans.sql_equivalents import SQL_BY_REPORT
from callgauge.session import job_dir
from callgauge.sources import call_table
from callgauge.sources.call_table import CallTable
from callgauge.sources.commits import FileStore
from callgauge.sources.snapshot import refresh_snapshot
from compare import assert_same, normalize


@pytest.fixture(scope="module")
def data(spark, data_root):
    folder = os.path.join(data_root, "odd")
    frames = [base.lines(spark, folder), base.batches(spark, folder), base.directory(spark, folder), base.workbook_rows(spark, folder)]
    return folder, *(f.cache() for f in frames)


@pytest.fixture()
def table(spark):
    return CallTable(spark, job_dir(spark, "tests", uuid.uuid4().hex))


def attempts(table):
    return normalize(table.attempts().collect())


def test_loading_in_steps_equals_loading_at_once(spark, data, table, monkeypatch):
    folder, lines, log, directory, workbooks = data
    monkeypatch.setattr(call_table, "FAN", 2)
    ids = [r.export_id for r in log.orderBy("started_at", "export_id").collect()]
    done: list[int] = []
    for step in (ids[3:6], ids[3:6], ids[:2], ids[4:9], ids[2:3], ids):
        table.load(lines, log.where(F.col("export_id").isin(step)), workbooks)
        done = [*done, *step]
        want = cleaning.clean_call_rows(lines, log.where(F.col("export_id").isin(done)), directory)
        assert normalize(table.calls(directory).collect()) == normalize(want.collect())
        table.compact()
        assert normalize(table.calls(directory).collect()) == normalize(want.collect())
    assert len(table.state()["runs"]) < 5
    at_once = CallTable(spark, job_dir(spark, "tests", uuid.uuid4().hex))
    at_once.load(lines, log, workbooks)
    assert attempts(table) == attempts(at_once)
    assert normalize(table.daily_totals().collect()) == normalize(at_once.daily_totals().collect())
    assert_same(table.versions(), folder, SQL_BY_REPORT["latest_call_versions"])
    table.compact(whole=True)
    assert len(table.state()["runs"]) == 1 and attempts(table) == attempts(at_once)
    left = sum(r.lines - r.replaced for r in table.attempts().where("source = 'sheet'").collect())
    assert left == table.calls(directory).count()


def test_a_load_writes_only_what_is_new(spark, data, table):
    _, lines, log, _, _ = data
    ids = [r.export_id for r in log.where("source = 'sheet' AND status = 'complete'").orderBy("started_at").collect()]
    table.load(lines, log.where(F.col("export_id") != ids[-1]))
    table.load(lines, log)
    newest = table.state()["runs"][-1]
    written = spark.read.parquet(f"{table.root}/calls/load={newest['name']}")
    assert {r.export_id for r in written.select("export_id").distinct().collect()} == {ids[-1]}
    before = table.state()
    table.load(lines, log)
    assert table.state() == before


def test_a_stopped_load_loses_nothing(data, table, monkeypatch):
    _, lines, log, directory, _ = data
    some = log.orderBy("started_at").limit(5)
    table.load(lines, some)
    held = normalize(table.calls(directory).collect())
    with monkeypatch.context() as m:
        m.setattr(FileStore, "write_new", lambda *a: 1 / 0)  # made up for the test: a stop before the commit
        with pytest.raises(ZeroDivisionError):
            table.load(lines, log)
    assert normalize(table.calls(directory).collect()) == held
    table.load(lines, log)
    assert normalize(table.calls(directory).collect()) == normalize(cleaning.clean_call_rows(lines, log, directory).collect())


def test_late_lines_and_attempts_without_any(data, table):
    """A complete export whose lines come later, after a load found none."""
    _, lines, log, directory, _ = data
    late = log.where("source = 'sheet' AND status = 'complete'").orderBy("started_at").first()["export_id"]
    table.load(lines.where(F.col("export_id") != late), log)
    assert [r.outcome for r in table.attempts().where(F.col("export_id") == late).collect()] == ["empty"]
    table.load(lines, log)
    assert [r.outcome for r in table.attempts().where(F.col("export_id") == late).collect()] == ["read"]
    assert normalize(table.calls(directory).collect()) == normalize(cleaning.clean_call_rows(lines, log, directory).collect())


def test_nothing_to_load(data, table):
    _, lines, log, directory, _ = data
    for some in (log.limit(0), log.where("status = 'error'")):
        table.load(lines, some)
        assert table.calls(directory).collect() == table.daily_totals().collect() == table.versions().collect() == []


def test_snapshot_is_reused_refreshed_and_rebuilt(data, table):
    table.by_date = True
    _, lines, log, directory, _ = data
    ids = [r.export_id for r in log.where("source = 'sheet' AND status = 'complete'").orderBy("started_at").collect()]
    first, more = log.where(F.col("export_id").isin(ids[:4])), log.where(F.col("export_id").isin(ids[:8]))

    def refresh(some, now, force=False, names=directory):
        return normalize(refresh_snapshot(table, lines, some, names, 600, force, now).collect())

    def clean(some, names=directory):
        return normalize(cleaning.clean_call_rows(lines, some, names).collect())

    assert refresh(first, 1000.0) == clean(first)
    assert refresh(more, 1599.0, names=directory.limit(0)) == clean(first)
    assert refresh(more, 1600.0) == clean(more)
    assert refresh(first, 2300.0, names=directory.limit(0)) == clean(first, directory.limit(0))  # exports that went away
    assert refresh(more, 2301.0, force=True) == clean(more)


def test_report_of_new_exports(spark, data, caplog):
    folder, lines, log, *_ = data
    rows = exports.load_new_exports(spark, folder).collect()
    assert len(rows) == log.count()
    held = {r["export_id"]: r["count"] for r in lines.groupBy("export_id").count().collect()}
    for row in rows:
        if row.source == "sheet" and row.outcome == "read":
            assert row.lines == held[row.export_id]
        if row.outcome != "read":
            assert row.lines == row.replaced == 0 and f"export {row.export_id}: {row.outcome}" in caplog.text
