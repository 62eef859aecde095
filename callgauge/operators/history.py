"""What the dashboard showed after each refresh, worked out for all refreshes at once.

A call's version is shown from its own export until the next one holding the call.
Only these two changes count, so a row isn't repeated for every refresh that shows it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callgauge.functions.numbers import parse_call_date, pct
from callgauge.functions.text import is_sale
from callgauge.operators import cleaning, filters
from callgauge.operators.rankings import rank_all
from callgauge.operators.versions import cycle_freshness
from callgauge.sources.workbooks import ingest_workbook_reports

#: All that the default filters and the headline figures need to know of a row.
TRAITS = ["dated", "mask", "sale", "hard_score"]


def _with_traits(rows: DataFrame, dated: Column, result: str) -> DataFrame:
    """Add a row's traits. Agents keep their logins: a name is there exactly when a login is."""
    typed = cleaning.type_values(rows).withColumn("result", F.col(result))
    return typed.withColumns({"dated": dated, "mask": filters.default_mask(typed.columns), "sale": is_sale("root_problem")})


def _sheet_rows_shown(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """Per complete sheet export and traits: how many current rows there were after it."""
    complete = batches.where((F.col("source") == "sheet") & (F.col("status") == "complete")).select("export_id", "started_at")
    exports = rank_all(complete, [F.col("started_at"), F.col("export_id")]).select("export_id", F.col("rank").alias("since"))
    after_last = exports.count() + 1
    rows = _with_traits(lines.join(exports, "export_id"), parse_call_date("call_date").isNotNull(), "result_title")
    counted = F.count("*").alias("n")
    # Later exports come first, so the last one before a row's own is the next to hold the call.
    later = Window.partitionBy("call_id").orderBy(F.desc("since")).rangeBetween(Window.unboundedPreceding, -1)
    versions = rows.where(F.col("call_id").isNotNull()).groupBy("call_id", "since", *TRAITS).agg(counted)
    lasting = rows.where(F.col("call_id").isNull()).groupBy("since", *TRAITS).agg(counted)
    spans = versions.withColumn("until", F.last("since").over(later)).drop("call_id").unionByName(
        lasting.withColumn("until", F.lit(None).cast("int"))
    )
    changes = (
        spans.select(*TRAITS, F.inline(F.array(
            F.struct(F.col("since").alias("at"), F.col("n")), F.struct(F.col("until").alias("at"), (-F.col("n")).alias("n"))
        )))
        .where(F.col("at").isNotNull())
        .groupBy(*TRAITS, "at")
        .agg(F.sum("n").alias("n"))
    )
    in_order = Window.partitionBy(*TRAITS).orderBy("at")
    until = F.coalesce(F.lead("at").over(in_order), F.lit(after_last))
    shown = changes.select(*TRAITS, "at", until.alias("until"), F.sum("n").over(in_order).alias("n")).where(F.col("n") > 0)
    return shown.select(*TRAITS, "n", F.explode(F.sequence("at", F.col("until") - 1)).alias("since")).join(exports, "since").drop("since")


def _workbook_rows_shown(workbook_rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Per workbook and traits: its rows, as a workbook replaces the whole table."""
    rows = _with_traits(ingest_workbook_reports(workbook_rows, batches), F.col("call_ts").isNotNull(), "result_plain")
    return rows.groupBy("export_id", *TRAITS).agg(F.count("*").alias("n"))


def headline_figures_by_cycle(batches: DataFrame, lines: DataFrame, workbook_rows: DataFrame) -> DataFrame:
    """The headline figures of the default view after every refresh that used an export.

    After a sheet export the dashboard shows the current calls of all exports so far,
    after a workbook that workbook alone. Each refresh decides its own filter stages.
    """
    shown = _sheet_rows_shown(lines, batches).unionByName(_workbook_rows_shown(workbook_rows, batches))
    parts = shown.groupBy("export_id", "dated", "mask").agg(
        F.sum("n").alias("calls"), F.sum(F.when(F.col("sale"), F.col("n")).otherwise(0)).alias("sales"),
        F.sum(F.col("n") * F.col("hard_score")).alias("score"),
    )
    # At most two times 128 parts an export.
    views = parts.groupBy("export_id").agg(F.collect_list(F.struct("dated", "mask", "calls", "sales", "score")).alias("parts"))
    any_dated = F.exists("parts", lambda p: p.dated)
    views = views.withColumn("parts", F.filter("parts", lambda p: p.dated | ~any_dated))
    views = views.withColumn("on", filters.decided_stages(F.transform("parts", lambda p: p.mask), F.lit(0), F.lit(0)))
    kept = views.select("export_id", "on", F.inline("parts")).where(F.col("mask").bitwiseAND(F.col("on")) == F.col("on"))
    figures = kept.groupBy("export_id").agg(*(F.sum(c).alias(c) for c in ("calls", "sales", "score")))
    used = cycle_freshness(batches, lines, workbook_rows).where(F.col("export_id").isNotNull())
    return used.join(figures, "export_id").select(
        "refresh_id", "started_at", "source_used", "export_id", "calls",
        (F.col("score") / F.col("calls")).alias("mean_hard_score"), "sales", pct("sales", "calls").alias("conversion"),
    )
