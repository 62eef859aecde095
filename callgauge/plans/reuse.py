"""Optional reuse of the cleaned calls within a session, for a time-to-live.

Every report starts from the same cleaned calls and default view. A session
that serves many reports (a dashboard server) can set
``callgauge.reuse.seconds`` to a positive time-to-live: the cleaned calls and
the default view are then persisted (memory, spilling to disk) the first time
a report needs them and reused by later reports until they are older than
that, after which they are rebuilt from the exports. Only a few entries are
kept per session; the oldest is released first. A lost executor's cached
blocks are recomputed from the lineage.

Reuse is off by default: a single report then reads only the columns it needs
straight from the exports, which is what a one-off job on a large table wants.
"""

from __future__ import annotations

import time
from collections import OrderedDict
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

REUSE_CONF = "callgauge.reuse.seconds"
MAX_ENTRIES = 4

_entries: OrderedDict[tuple[str, str], tuple[DataFrame, float]] = OrderedDict()


def reused(spark: SparkSession, key: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The persisted result of ``build()`` for ``key`` when reuse is on, else ``build()`` itself."""
    ttl_seconds = float(spark.conf.get(REUSE_CONF, "0") or 0)
    if ttl_seconds <= 0:
        return build()
    slot = (spark.sparkContext.applicationId, key)
    now = time.time()
    found = _entries.get(slot)
    if found is not None and now - found[1] < ttl_seconds:
        _entries.move_to_end(slot)
        return found[0]
    if found is not None:
        _entries.pop(slot)[0].unpersist()
    while len(_entries) >= MAX_ENTRIES:
        _, (old, _) = _entries.popitem(last=False)
        old.unpersist()
    df = build().persist(StorageLevel.MEMORY_AND_DISK)
    _entries[slot] = (df, now)
    return df


def release_all() -> None:
    """Release every persisted entry (for example before stopping a session)."""
    while _entries:
        _, (df, _) = _entries.popitem(last=False)
        df.unpersist()
