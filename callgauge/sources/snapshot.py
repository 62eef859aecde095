"""A snapshot of the cleaned calls, partitioned by date and reused for a time-to-live.

A refresh takes in only the exports completed since the last one. Where an export already
taken in has changed or gone, or the refresh is forced, everything is read again. Readers
see the old or the new snapshot, never a mix, and a refresh that stopped can simply run again.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame

from callgauge.sources.call_table import CallTable


def refresh_snapshot(table: CallTable, lines: DataFrame, batches: DataFrame, directory: DataFrame, ttl_seconds: float = 600,
                     force: bool = False, now: float | None = None) -> DataFrame:
    """Refresh the snapshot unless the last refresh is younger than ``ttl_seconds``; return its rows."""
    now = time.time() if now is None else now
    last = table.state()["refreshed_at"]
    if last is None or force or now - last >= ttl_seconds:
        table.load(lines, batches, directory=directory, refreshed_at=now, afresh=force or not table.covers(batches))
        table.compact()
    return table.calls()
