"""A table of current calls that takes in new exports as small change files.

Every load adds one run of files and touches no earlier one:

* ``log``      what became of each export attempt;
* ``versions`` which calls the new exports hold, and which earlier versions that ends;
* ``calls``    the new exports' typed lines, without those already superseded;
* ``totals``   what the load adds to, and takes from, each day's totals.

Readers put the runs together: current calls are all lines but those of ended versions. So
what a load writes depends on the new exports, not on the table. ``compact`` merges runs
of similar size, each line a few times in all. One small commit file names the runs that
count. Until it is there, readers see the table as it was, so a load that stops midway
loses nothing and can simply run again. Files no longer named stay for readers that still
use them; a store's own retention rules can remove them by age.
"""

from __future__ import annotations

import json
import uuid
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callgauge import schema
from callgauge.functions.numbers import version_key
from callgauge.functions.text import is_sale, strip_or_null
from callgauge.operators import cleaning
from callgauge.operators.losses import price_losses
from callgauge.sources.commits import COMMITS, FileStore
from callgauge.sources.directory import LOOKUP_SCHEMA

#: Runs of one size class that are merged into the next; also the factor between classes.
FAN = 8

_STORED = [c for c in schema.CLEAN_COLUMNS if c != "manager"]
_TYPES = {"export_id": "long", "sheet_row": "long", "call_date": "date"} | dict.fromkeys(schema.NUMERIC_COLUMNS, "double")
_KINDS = {
    "log": "export_id long, source string, started_at timestamp_ntz, outcome string, lines long",
    "versions": "call_id string, version decimal(38,0), export_id long, lines long, sheet_row long, texts binary, added boolean, ended boolean, replaced long",
    "calls": ", ".join(f"{c} {_TYPES.get(c, 'string')}" for c in _STORED),
    "totals": "call_date date, lines long, sales long, lost_total double",
}


def _totals(calls: DataFrame, sign: int) -> DataFrame:
    """What calls add to (or, with sign -1, take from) each date's totals."""
    return price_losses(calls.where(F.col("call_date").isNotNull())).select(
        "call_date",
        F.lit(sign).cast("long").alias("lines"),
        (is_sale("root_problem").cast("long") * sign).alias("sales"),
        (F.col("lost_total") * sign).alias("lost_total"),
    )


def _size_class(run: dict) -> int:
    size, found = run["lines"], 0
    while size >= FAN:
        size, found = size // FAN, found + 1
    return found


class CallTable:
    """The table under ``root``, a folder in the shared folder, as its newest commit describes it.

    ``by_date`` parts the files of calls by date, which suits reports on date ranges but
    makes many small files of small loads.
    """

    def __init__(self, spark: SparkSession, root: str, by_date: bool = False):
        self.spark, self.root, self.by_date = spark, root.rstrip("/"), by_date

    def state(self) -> dict:
        """The newest commit: its number, when the table was last refreshed, and its runs, oldest first."""
        store = FileStore(self.spark, self.root)
        names = store.commits()
        if not names:
            return {"number": 0, "refreshed_at": None, "runs": [], "settled": "", "names": None}
        return json.loads(store.read(COMMITS, names[-1]))

    def _commit(self, state: dict) -> None:
        FileStore(self.spark, self.root).write_new(json.dumps(state), COMMITS, f"{state['number']:012d}.json")

    def _read(self, kind: str, runs: list[dict]) -> DataFrame:
        """The rows of some runs, with the run's name in ``load``. A run without lines has a log only."""
        runs = [run for run in runs if kind == "log" or run["lines"]]
        columns = f"{_KINDS[kind]}, load string"
        if not runs:
            return self.spark.createDataFrame([], columns)
        base = f"{self.root}/{kind}"
        return self.spark.read.schema(columns).option("basePath", base).parquet(*(f"{base}/load={run['name']}" for run in runs))

    def _write(self, rows: DataFrame, kind: str, name: str) -> DataFrame:
        folder = f"{self.root}/{kind}/load={name}"
        if kind == "calls" and self.by_date:
            # Gathers each date in few files and splits a date that outgrows a task.
            rows.hint("rebalance", "call_date").write.partitionBy("call_date").parquet(folder)
        else:
            rows.write.parquet(folder)
        return self._read(kind, [{"name": name, "lines": 1}])

    def _live(self, state: dict) -> DataFrame:
        """The stored lines of current versions."""
        ended = self._read("versions", state["runs"]).where(F.col("ended") & ~F.col("added") & (F.col("load") > state["settled"]))
        return self._read("calls", state["runs"]).join(ended.select("call_id", "export_id"), ["call_id", "export_id"], "left_anti")

    def load(self, lines: DataFrame, batches: DataFrame, workbook_rows: DataFrame | None = None, directory: DataFrame | None = None,
             refreshed_at: float | None = None, afresh: bool = False) -> None:
        """Take in the exports of ``batches`` that the table doesn't hold yet, in whatever order they come.

        An export's lines are complete when it is loaded. Attempts without lines are looked
        at again by the next load. ``directory`` is kept with the table to name its agents;
        ``afresh`` forgets what was loaded before.
        """
        state = self.state()
        number, runs = state["number"] + 1, [] if afresh else state["runs"]
        name = f"v{number:09d}-{uuid.uuid4().hex[:8]}"
        log = self._write(self._new_attempts(lines, batches, workbook_rows, runs), "log", name)
        sheet = F.when((F.col("source") == "sheet") & (F.col("outcome") == "read"), F.col("export_id"))
        found = log.agg(F.count("*").alias("attempts"), F.min(sheet).alias("low"), F.max(sheet).alias("high"), F.sum(F.when(sheet.isNotNull(), F.col("lines"))).alias("lines")).first()
        state = state | {"number": number, "runs": runs, "settled": "" if afresh else state["settled"]}
        if refreshed_at is not None:
            state["refreshed_at"] = refreshed_at
        if directory is not None:
            state["names"] = f"{self.root}/names/{name}"
            directory.select(*LOOKUP_SCHEMA.names).write.parquet(state["names"])
        if found["attempts"]:
            state["runs"] = [*runs, {"name": name, "lines": found["lines"] or 0}]
        if found["lines"]:
            # The range of ids lets the scan skip files of other exports.
            near = lines.where(F.col("export_id").between(found["low"], found["high"]))
            self._add(near.join(log.where(sheet.isNotNull()).select("export_id", "started_at"), "export_id"), runs, name)
        elif not found["attempts"] and refreshed_at is None and directory is None:
            return
        self._commit(state)

    def waiting(self, batches: DataFrame) -> DataFrame:
        """The export attempts of ``batches`` that no load has read yet."""
        return self._waiting(batches, self.state()["runs"]).drop("before")

    def _waiting(self, batches: DataFrame, runs: list[dict]) -> DataFrame:
        before = self._read("log", runs).groupBy("export_id").agg(F.max_by("outcome", "load").alias("before"))
        return batches.join(before, "export_id", "left").where("before IS NULL OR before != 'read'")

    def _new_attempts(self, lines: DataFrame, batches: DataFrame, workbook_rows: DataFrame | None, runs: list[dict]) -> DataFrame:
        """Export attempts the log doesn't show as read, if there is news of them."""
        waiting = self._waiting(batches, runs)
        counts = lines.select("export_id", F.lit("sheet").alias("source"))
        if workbook_rows is not None:
            counts = counts.unionByName(workbook_rows.select("export_id", F.lit("workbook").alias("source")))
        counts = counts.join(waiting.select("export_id"), "export_id", "left_semi").groupBy("export_id", "source").agg(F.count("*").alias("held"))
        complete = F.col("status") == "complete"
        outcome = F.when(complete & F.col("held").isNotNull(), "read").when(complete | (F.col("status") == "empty"), "empty").otherwise("failed")
        attempts = waiting.join(counts, ["export_id", "source"], "left").withColumn("outcome", outcome)
        return attempts.where(~F.col("outcome").eqNullSafe(F.col("before"))).select(
            "export_id", "source", F.col("started_at").cast("timestamp_ntz").alias("started_at"), "outcome",
            F.when(F.col("outcome") == "read", F.col("held")).otherwise(0).alias("lines"),
        )

    def _add(self, fresh: DataFrame, runs: list[dict], name: str) -> None:
        """Write what new lines change."""
        versions = self._write(self._changed_versions(fresh, self._read("versions", runs)), "versions", name)
        stale = versions.where("added AND ended").select("call_id", "export_id")
        typed = cleaning.type_lines(fresh)
        typed = typed.select(*(F.col(c) if c in typed.columns else F.lit(None).cast(_TYPES.get(c, "string")).alias(c) for c in _STORED))
        calls = self._write(typed.join(stale, ["call_id", "export_id"], "left_anti").select(*_STORED), "calls", name)
        ended = versions.where("ended AND NOT added").select("call_id", "export_id")
        before = self._read("calls", runs).join(ended, ["call_id", "export_id"], "left_semi")
        changes = _totals(calls, 1).unionByName(_totals(before, -1))
        self._write(changes.groupBy("call_date").agg(*(F.sum(c).alias(c) for c in ("lines", "sales", "lost_total"))), "totals", name)

    def _changed_versions(self, fresh: DataFrame, known: DataFrame) -> DataFrame:
        """The versions that new lines add, and those whose standing they change."""
        texts = [c for c in schema.TEXT_COLUMNS if c != "call_id" and c in fresh.columns]
        digest = F.unhex(F.sha2(F.to_json(F.struct(*texts), {"ignoreNullFields": "false"}), 256))
        added = (
            fresh.select(strip_or_null("call_id").alias("call_id"), version_key("started_at", "export_id").alias("version"), "export_id", "sheet_row", digest.alias("texts"))
            .where("call_id IS NOT NULL")
            .groupBy("call_id", "version", "export_id")
            .agg(F.count("*").alias("lines"), F.min_by(F.struct("sheet_row", "texts"), "sheet_row").alias("line"))
            .select("call_id", "version", "export_id", "lines", "line.*", F.lit(True).alias("added"))
        )
        earlier = known.where("added").select(*added.columns[:-1], F.lit(False).alias("added"))
        chain = added.unionByName(earlier.join(added.select("call_id"), "call_id", "left_semi"))
        by_age = Window.partitionBy("call_id").orderBy("version")
        old_lines = F.when(~F.col("added"), F.col("lines"))
        replaced_before = F.last(old_lines, ignorenulls=True).over(by_age.rowsBetween(Window.unboundedPreceding, -1))
        was_current = F.max(old_lines).over(by_age.rowsBetween(1, Window.unboundedFollowing)).isNull()
        marked = chain.withColumns({
            "ended": F.lead("version").over(by_age).isNotNull() & (F.col("added") | was_current),
            "replaced": F.coalesce(F.lag("lines").over(by_age), F.lit(0)) - F.when(F.col("added"), 0).otherwise(F.coalesce(replaced_before, F.lit(0))),
        })
        return marked.where("added OR ended OR replaced != 0")

    def compact(self, whole: bool = False) -> None:
        """Merge the newest runs once there are several of their size, or with ``whole`` all of them."""
        while True:
            state = self.state()
            runs = state["runs"]
            if not runs:
                return
            newest = _size_class(runs[-1])
            merged = runs if whole else runs[len(runs) - len(list(takewhile(lambda run: _size_class(run) <= newest, reversed(runs)))) :]
            if len(merged) < (2 if whole else FAN):
                return
            kept = runs[: len(runs) - len(merged)]
            name = f"{merged[-1]['name'].split('-')[0]}-{uuid.uuid4().hex[:8]}"
            calls = self._read("calls", merged) if kept else self._live(state)
            self._write(calls.select(*_STORED), "calls", name)
            for kind in ("log", "versions"):
                rows = self._read(kind, merged)
                if kind == "log":  # the newest word on each export
                    rows = rows.groupBy("export_id").agg(F.max_by(F.struct(*rows.columns[1:-1]), "load").alias("row")).select("export_id", "row.*")
                self._write(rows.drop("load"), kind, name)
            totals = self._read("totals", merged).groupBy("call_date").agg(*(F.sum(c).alias(c) for c in ("lines", "sales", "lost_total")))
            self._write(totals, "totals", name)
            run = {"name": name, "lines": sum(run["lines"] for run in merged)}
            self._commit(state | {"number": state["number"] + 1, "runs": [*kept, run], "settled": state["settled"] if kept else name})
            if whole:
                return

    def calls(self, directory: DataFrame | None = None) -> DataFrame:
        """The cleaned current calls, agents named by ``directory`` or else by the one kept with the table."""
        state = self.state()
        if directory is None:
            directory = self.spark.read.schema(LOOKUP_SCHEMA).parquet(state["names"]) if state["names"] else self.spark.createDataFrame([], LOOKUP_SCHEMA)
        return cleaning.resolve_managers(self._live(state), directory).select(*schema.CLEAN_COLUMNS)

    def daily_totals(self) -> DataFrame:
        """Lines, sales and money lost of every date that has calls."""
        sums = self._read("totals", self.state()["runs"]).groupBy("call_date").agg(*(F.sum(c).alias(c) for c in ("lines", "sales", "lost_total")))
        return sums.where("lines > 0")

    def versions(self) -> DataFrame:
        """Per call: its current export and line, how many exports held it, the first, and whether the last re-scoring changed it."""
        by_age = Window.partitionBy("call_id").orderBy("version")
        before = F.lag("texts").over(by_age)
        marked = self._read("versions", self.state()["runs"]).where("added").select(
            "call_id", "export_id", "sheet_row", F.row_number().over(by_age).cast("long").alias("versions"),
            F.first("export_id").over(by_age).alias("first_export_id"), (F.col("texts") != before).alias("changed"),
            F.lead("export_id").over(by_age).isNull().alias("newest"),
        )
        return marked.where("newest").drop("newest")

    def attempts(self) -> DataFrame:
        """Per export attempt: what became of it, its lines, and the lines of earlier exports it replaced."""
        runs = self.state()["runs"]
        newest = self._read("log", runs).groupBy("export_id").agg(F.max_by(F.struct("source", "outcome", "lines"), "load").alias("last"))
        replaced = self._read("versions", runs).groupBy("export_id").agg(F.sum("replaced").alias("replaced"))
        return newest.join(replaced, "export_id", "left").select("export_id", "last.*", F.coalesce("replaced", F.lit(0)).alias("replaced"))

    def covers(self, batches: DataFrame) -> bool:
        """Whether every export in the table is still there, complete and of the same time."""
        held = self._read("log", self.state()["runs"]).where("outcome = 'read'")
        complete = batches.where("status = 'complete'").select("export_id", "source", F.col("started_at").cast("timestamp_ntz").alias("started_at"))
        return held.join(complete, ["export_id", "source", "started_at"], "left_anti").isEmpty()
