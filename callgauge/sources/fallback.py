"""Ordered sources: use the first that can be read and holds rows."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


def first_available(readers: Sequence[tuple[str, Callable[[], DataFrame]]]) -> DataFrame:
    """The first source, in order, that reads without error and is not empty.

    Each failure or empty source is logged; when every source fails or is
    empty, an error names them all.
    """
    problems = []
    for name, read in readers:
        try:
            df = read()
            if not df.isEmpty():
                return df
            problems.append(f"{name}: empty")
            log.warning("source %s is empty, trying the next one", name)
        except Exception as exc:
            problems.append(f"{name}: {exc.__class__.__name__}")
            log.warning("source %s unreadable (%s), trying the next one", name, exc)
    raise RuntimeError("no source yielded any rows: " + "; ".join(problems))
