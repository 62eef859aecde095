"""Merging arriving exports into the current call table and daily totals, batch by batch.

The export log and lines are made up for the test: call c1 is scored in export
1 and again (changed) in export 2, c2 only in export 1, a line without an id in
each, one line pasted twice, and export 3 failed.
"""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from callgauge import schema
from callgauge.operators import cleaning
from callgauge.session import job_dir
from callgauge.sources.call_table import CallTable
from callgauge.sources.commits import FileStore
from callgauge.sources.directory import LOOKUP_SCHEMA
from callgauge.streaming.current_calls import BACKLOG_BATCHES, complaint_alerts, merge_batch, start_complaint_alerts
from compare import normalize

BATCHES = [
    (1, "sheet", "complete", dt.datetime(2024, 2, 1, 9, 0)),
    (2, "sheet", "complete", dt.datetime(2024, 2, 2, 9, 0)),
    (3, "sheet", "error", dt.datetime(2024, 2, 3, 9, 0)),
]


def line(export_id, sheet_row, call_id, call_date, root_problem, intent, tone="Спокійний"):
    values = {c: None for c in schema.TEXT_COLUMNS}
    values.update(call_id=call_id, call_date=call_date, manager=" u1 ", intent=intent, root_problem=root_problem,
                  cross_sell_tried="Ні", hard_score="5", tone=tone, result_title="Продаж")
    return (export_id, sheet_row, *[values[c] for c in schema.TEXT_COLUMNS])


LINES = [
    line(1, 1, "c1", "2024-01-10", "Ціна", "High"),
    line(1, 2, "c2", "2024-01-11", "Немає", "Medium", "Скарга: довго"),
    line(1, 3, None, "2024-01-11", "Ціна", "Medium"),
    line(1, 4, "c2", "2024-01-11", "Немає", "Medium", "Скарга: довго"),
    line(2, 1, " c1 ", "12.01.2024", "Немає", "High"),
    line(2, 2, None, "2024-01-12", "Інше", "Low"),
    line(3, 1, "c9", "2024-01-12", "Ціна", "High"),
]


@pytest.fixture(scope="module")
def frames(spark):
    cols = ", ".join(f"{c} string" for c in schema.TEXT_COLUMNS)
    lines = spark.createDataFrame(LINES, f"export_id long, sheet_row long, {cols}")
    batches = spark.createDataFrame(BATCHES, "export_id long, source string, status string, started_at timestamp_ntz")
    directory = spark.createDataFrame([], LOOKUP_SCHEMA)
    return lines, batches, directory


def expected_totals(calls):
    from callgauge.operators.losses import price_losses

    return (
        price_losses(calls).groupBy("call_date")
        .agg(F.count("*").alias("lines"), F.count_if(F.col("root_problem").eqNullSafe("Немає")).alias("sales"),
             F.sum("lost_total").alias("lost_total"))
    )


@pytest.fixture()
def table(spark):
    return CallTable(spark, os.path.join(job_dir(spark, "tests", uuid.uuid4().hex), "table"))


@pytest.mark.parametrize("order", [[1, 3, 2], [2, 1, 3]])
def test_batches_in_any_order_end_like_batch_cleaning(frames, table, order):
    lines, batches, directory = frames
    for i, export_id in enumerate(order):
        merge_batch(lines.where(F.col("export_id") == export_id), batches, table)
        arrived = lines.where(F.col("export_id").isin(order[: i + 1]))
        want = cleaning.clean_call_rows(arrived, batches, directory)
        assert normalize(table.calls(directory).collect()) == normalize(want.collect())
        assert normalize(table.daily_totals().collect()) == normalize(expected_totals(want).collect())
    # The re-scored call keeps only its later version, a sale now.
    c1 = table.calls(directory).where("call_id = 'c1'").collect()
    assert [(r.export_id, r.root_problem) for r in c1] == [(2, "Немає")]


def test_replayed_and_joint_batches(frames, table):
    lines, batches, directory = frames
    for exports in ([1, 2], [2], [1, 3]):
        merge_batch(lines.where(F.col("export_id").isin(exports)), batches, table)
    want = cleaning.clean_call_rows(lines, batches, directory)
    assert normalize(table.calls(directory).collect()) == normalize(want.collect())
    assert normalize(table.daily_totals().collect()) == normalize(expected_totals(want).collect())


def test_complaint_alerts(spark, frames):
    lines, batches, _ = frames
    got = complaint_alerts(lines, batches).collect()
    assert sorted((r.export_id, r.sheet_row, r.call_id, r.login) for r in got) == [(1, 2, "c2", "u1"), (1, 4, "c2", "u1")]


def test_failed_read_stops_the_merge(frames, table, monkeypatch):
    """An error of the store must not pass for an empty table."""
    lines, batches, _ = frames
    merge_batch(lines.where("export_id = 1"), batches, table)

    def fail(*args):
        raise OSError("store not reachable")  # made up for the test

    with monkeypatch.context() as m:
        m.setattr(FileStore, "read", fail)
        with pytest.raises(OSError):
            merge_batch(lines.where("export_id = 2"), batches, table)
    assert table.calls().where("call_id = 'c2'").count() == 2


def test_long_backlog_takes_few_batches(spark, frames):
    """300 exports of one complaint each, made up for the test, wait when the stream starts."""
    lines, _, _ = frames
    root = job_dir(spark, "tests", uuid.uuid4().hex)
    complaint = lines.where("export_id = 1 AND sheet_row = 2").drop("export_id")
    waiting = spark.range(1, 301, numPartitions=300).withColumnRenamed("id", "export_id")
    waiting.join(F.broadcast(complaint)).select(lines.columns).write.parquet(f"{root}/landing")
    batches = waiting.select("export_id", F.lit("sheet").alias("source"), F.lit("complete").alias("status"), F.lit(BATCHES[0][3]).alias("started_at"))
    query = start_complaint_alerts(spark, f"{root}/landing", lines.schema, batches, f"{root}/alerts", f"{root}/checkpoint")
    query.processAllAvailable()
    query.stop()
    assert sum(p["numInputRows"] > 0 for p in query.recentProgress) <= BACKLOG_BATCHES
    assert sorted(r.export_id for r in spark.read.parquet(f"{root}/alerts").collect()) == list(range(1, 301))


def test_merge_reads_arriving_lines_once(spark, frames, table):
    lines, batches, directory = frames
    read = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            read.add(part.num_rows)
            yield part

    merge_batch(lines.mapInArrow(counted, lines.schema), batches, table)
    assert read.value == len(LINES)
    assert normalize(table.calls(directory).collect()) == normalize(cleaning.clean_call_rows(lines, batches, directory).collect())
