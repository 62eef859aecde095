"""The dashboards' filter cascade, complaint mode and saved views.

Stages run in a fixed order, each on the rows the earlier stages left: dates,
then the facets manager, call type, direction, intent, transfer, result and
root problem. A facet has three states: a list of values (keep rows whose value
is listed), an empty list (no filter) and its default (a fixed predicate). A
default that no remaining row passes filters nothing instead.

Each default is a fixed predicate and the data only decides whether it is
switched off, so the cascade needs just the set of distinct pass patterns (at
most 2^7 seven-bit masks). For the default view that set is aggregated
map-side and decided on the driver from one bounded row; for saved views it is
aggregated per view and decided by a Spark SQL fold, then applied as a filter.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgauge import schema
from callgauge.functions.text import is_complaint
from callgauge.session import shared_dir


@dataclass(frozen=True)
class Facet:
    column: str  # column of the cleaned calls
    selection: str  # column of a saved view holding the selected values


# Facet stages in cascade order.
FACETS: list[Facet] = [
    Facet("manager", "managers"),
    Facet("call_type", "call_types"),
    Facet("direction", "directions"),
    Facet("intent", "intents"),
    Facet("transferred", "transfers"),
    Facet("result", "results"),
    Facet("root_problem", "root_problems"),
]

# Values a facet's default selection leaves out.
DEFAULT_EXCLUDED: dict[str, str] = {"call_type": schema.COLD, "intent": schema.LOW_INTENT}


def present_facets(calls: DataFrame) -> list[Facet]:
    """Facets whose column exists; an absent facet column skips that stage."""
    return [f for f in FACETS if f.column in calls.columns]


def default_predicate(column: str) -> Column:
    """The default selection of a facet: non-NULL values, minus an excluded value for some."""
    c = F.col(column)
    cond = c.isNotNull()
    if column in DEFAULT_EXCLUDED:
        cond = cond & (c != DEFAULT_EXCLUDED[column])
    return cond


def _mask(passes: list[Column]) -> Column:
    """Seven pass flags packed into one int, bit k for facet stage k."""
    out = F.lit(0)
    for k, p in enumerate(passes):
        out = out + F.when(p, F.lit(1 << k)).otherwise(F.lit(0))
    return out


def default_mask(columns: Sequence[str]) -> Column:
    """The default stages a row passes; a facet without its column is passed by no row."""
    return _mask([default_predicate(f.column) if f.column in columns else F.lit(False) for f in FACETS])


def decide_stages(masks: list[int], forced: int = 0, off: int = 0, n: int = len(FACETS)) -> int:
    """Which stages are on, given the distinct pass masks of the rows entering the facets.

    ``forced`` stages (explicit selections) are always on, ``off`` stages (empty
    selections) never; a default stage is on when some row passes it and every
    stage switched on before it.
    """
    on = 0
    for k in range(n):
        bit = 1 << k
        if forced & bit:
            on |= bit
        elif off & bit:
            continue
        elif any((m & (on | bit)) == (on | bit) for m in masks):
            on |= bit
    return on


def decided_stages(masks: Column, forced: Column, off: Column, n: int = len(FACETS)) -> Column:
    """``decide_stages`` as a Spark SQL fold over an array of masks, evaluated per row."""

    def step(acc: Column, bit: Column) -> Column:
        want = acc.bitwiseOR(bit)
        reachable = F.exists(masks, lambda m: m.bitwiseAND(want) == want)
        return (
            F.when(forced.bitwiseAND(bit) != 0, want)
            .when(off.bitwiseAND(bit) != 0, acc)
            .when(reachable, want)
            .otherwise(acc)
        )

    # Fold over the stage bits in cascade order.
    bits = F.array(*[F.lit(1 << k) for k in range(n)])
    return F.aggregate(bits, F.lit(0), step)


@dataclass(frozen=True)
class DefaultCascade:
    """The switched-on stages of the default view over a given table of cleaned calls."""

    date_on: bool
    facets_on: int

    def predicate(self) -> Column:
        cond = F.col("call_date").isNotNull() if self.date_on else F.lit(True)
        for k, f in enumerate(FACETS):
            if self.facets_on & (1 << k):
                cond = cond & default_predicate(f.column)
        return cond

    def prefix(self, k: int) -> Column:
        """Rows left by the stages before facet ``k`` (the date stage included)."""
        cond = F.col("call_date").isNotNull() if self.date_on else F.lit(True)
        for j in range(k):
            if self.facets_on & (1 << j):
                cond = cond & default_predicate(FACETS[j].column)
        return cond


def default_cascade(calls: DataFrame) -> DefaultCascade:
    """Decide the default stages from one small aggregate of the calls.

    The date stage's default range is the minimum to maximum date of all rows,
    so it keeps exactly the dated rows, and is skipped when no row has a date.
    The aggregate returns one row holding at most 2 x 128 masks.
    """
    mask = default_mask(calls.columns)
    if "call_date" not in calls.columns:
        row = calls.agg(F.collect_set(mask).alias("all_masks")).first()
        return DefaultCascade(date_on=False, facets_on=decide_stages(list(row["all_masks"] or [])))
    dated = F.col("call_date").isNotNull()
    row = calls.agg(
        F.max(dated.cast("int")).alias("any_dated"),
        F.collect_set(F.when(dated, mask)).alias("dated_masks"),
        F.collect_set(mask).alias("all_masks"),
    ).first()
    date_on = bool(row["any_dated"])
    masks = row["dated_masks"] if date_on else row["all_masks"]
    return DefaultCascade(date_on=date_on, facets_on=decide_stages(list(masks or [])))


def default_view(calls: DataFrame) -> DataFrame:
    """Rows of cleaned calls kept by the default filters."""
    return calls.where(default_cascade(calls).predicate())


def hidden_calls(calls: DataFrame) -> DataFrame:
    """The rows the default view leaves out, each with the first stage that removes it."""
    cascade = default_cascade(calls)
    stage = F.when(F.col("call_date").isNull(), F.lit("dates")) if cascade.date_on else F.when(F.lit(False), F.lit("dates"))
    for k, f in enumerate(FACETS):
        if cascade.facets_on & (1 << k):
            stage = stage.when(~default_predicate(f.column), F.lit(f.column))
    return calls.select("export_id", "sheet_row", "call_id", "call_date", "manager", stage.alias("hidden_by")).where(F.col("hidden_by").isNotNull())


def complaint_calls(calls: DataFrame) -> DataFrame:
    """Complaint mode: every call whose tone marks a complaint, ignoring dates and facets.

    Without a tone column there is no complaint mode, and no rows.
    """
    if "tone" not in calls.columns:
        return calls.limit(0)
    return calls.where(is_complaint("tone"))


def facet_options(calls: DataFrame) -> DataFrame:
    """For each facet, the distinct values left by the earlier default stages, and their default state."""
    cascade = default_cascade(calls)
    offers = F.array(*[
        F.when(cascade.prefix(k) & F.col(f.column).isNotNull(), F.struct(F.lit(f.column).alias("facet"), F.col(f.column).alias("value")))
        for k, f in enumerate(FACETS)
        if f.column in calls.columns
    ])
    opts = (
        calls.select(F.explode(offers).alias("o"))
        .where(F.col("o").isNotNull())
        .select("o.facet", "o.value")
        .distinct()
    )
    on = F.lit(True)
    for column, excluded in DEFAULT_EXCLUDED.items():
        on = on & ~((F.col("facet") == column) & (F.col("value") == excluded))
    return opts.withColumn("default_on", on)


def lookup_call(calls: DataFrame, call_id: str) -> DataFrame:
    """Every current row of one call, matched exactly after stripping the parameter."""
    key = (call_id or "").strip()
    if not key:
        return calls.limit(0)
    return calls.where(F.col("call_id") == key)


# Sentinel day key for rows without a date, outside the range of real dates.
_NO_DATE_KEY = -(1 << 40)


# Facets with so many values that calls are told apart only by the values some view names.
_OPEN_FACETS = ("manager", "result")


def _day_key(date_col: Column) -> Column:
    return F.coalesce(F.unix_date(date_col).cast("long"), F.lit(_NO_DATE_KEY))


def _view_days(kinds: DataFrame, views: DataFrame) -> DataFrame:
    """(view_id, day_key) of the days each view keeps, within the data's date span; one key stands for undated rows."""
    bounds = kinds.where(F.col("day_key") != _NO_DATE_KEY).agg(F.min("day_key").alias("lo"), F.max("day_key").alias("hi")).first()
    # Complaint mode ignores dates: such a view gets every day and the undated rows.
    explicit_range = F.col("start_date").isNotNull() & F.col("end_date").isNotNull() & ~F.col("complaints_only")
    default_range = F.col("start_date").isNull() & F.col("end_date").isNull() & ~F.col("complaints_only")
    if bounds["lo"] is None:
        # No dated row at all: every view without an explicit range keeps the undated rows.
        days, keeps_undated = F.array().cast("array<bigint>"), ~explicit_range
    else:
        lo, hi = (F.lit(bounds[c]).cast("long") for c in ("lo", "hi"))
        first = F.when(explicit_range, F.greatest(F.unix_date("start_date").cast("long"), lo)).otherwise(lo)
        last = F.when(explicit_range, F.least(F.unix_date("end_date").cast("long"), hi)).otherwise(hi)
        days = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))
        keeps_undated = ~explicit_range & ~default_range
    keys = F.when(keeps_undated, F.concat(days, F.array(F.lit(_NO_DATE_KEY)))).otherwise(days)
    return views.select("view_id", F.explode(keys).alias("day_key"))


def _with_kinds(calls: DataFrame, views: DataFrame) -> DataFrame:
    """Calls with their day and ``kind``: all that the facets of these views can tell apart in them."""
    marks = []
    for f in FACETS:
        value = F.col(f.column)
        if f.column in _OPEN_FACETS:
            named = views.select(F.explode(f.selection).alias(f"_named_{f.column}")).distinct()
            calls = calls.join(named, calls[f.column] == named[f"_named_{f.column}"], "left")
            value = F.col(f"_named_{f.column}")
        passes = F.when(default_predicate(f.column), "+").otherwise("-")
        marks.append(F.concat(passes, F.coalesce(value, F.lit("")), F.when(value.isNull(), "?").otherwise("=")))
    complaint = F.coalesce(is_complaint("tone"), F.lit(False)).cast("string")
    return calls.withColumns({"day_key": _day_key(F.col("call_date")), "kind": F.array(*marks, complaint)})


def _kept_kinds(kinds: DataFrame, days: DataFrame, views: DataFrame) -> DataFrame:
    """(view_id, day_key, kind) of the calls each view keeps, decided without looking at single calls."""
    passes, forced, off = [], F.lit(0), F.lit(0)
    for k, f in enumerate(FACETS):
        sel, mark = F.col(f.selection), F.col("kind")[k]
        explicit = sel.isNotNull() & (F.size(sel) > 0)
        empty = sel.isNotNull() & (F.size(sel) == 0)
        value = F.when(mark.endswith("="), F.substring(mark, F.lit(2), F.length(mark) - 2))
        passes.append(
            F.when(explicit, F.coalesce(F.array_contains(sel, value), F.lit(False)))
            .when(empty, F.lit(True))
            .otherwise(mark.startswith("+"))
        )
        forced = forced + F.when(explicit, F.lit(1 << k)).otherwise(F.lit(0))
        off = off + F.when(empty, F.lit(1 << k)).otherwise(F.lit(0))
    met = kinds.join(days, "day_key").join(views, "view_id").select("view_id", "day_key", "kind", "complaints_only", _mask(passes).alias("mask"), forced.alias("forced"), off.alias("off"))
    decided = (
        met.where(~F.col("complaints_only"))
        .groupBy("view_id", "forced", "off")
        .agg(F.collect_set("mask").alias("masks"))
        .select("view_id", decided_stages(F.col("masks"), F.col("forced"), F.col("off")).alias("on"))
    )
    return met.join(decided, "view_id", "left").where(
        F.when(F.col("complaints_only"), F.element_at("kind", -1) == "true").otherwise(F.col("mask").bitwiseAND(F.col("on")) == F.col("on"))
    ).select("view_id", "day_key", "kind")


def saved_view_rows(calls: DataFrame, views: DataFrame, columns: list[str] | None = None, own: bool = False) -> DataFrame:
    """Pairs of (view, cleaned row) that each saved view keeps, with the row's columns.

    Calls are first counted by day and by the facet values that views can tell apart. That
    small table meets the views and decides which stages of each are on and which groups of
    calls it keeps. Each call is then joined only to the views that keep it, or with ``own``
    only to those whose ``manager_name`` is its agent.
    """
    columns = columns or list(calls.columns)
    every = F.array().cast("array<string>")
    chosen = views.withColumn("managers", F.when(F.col("audience") == "personal", every).otherwise(F.col("managers")))
    needed = list(dict.fromkeys([*columns, "call_date", "tone", *[f.column for f in FACETS]]))
    rows = _with_kinds(calls.select(*needed), chosen)
    shared_dir(calls.sparkSession)
    kinds = rows.select("day_key", "kind").distinct().checkpoint()
    kept = _kept_kinds(kinds, _view_days(kinds, chosen), chosen)
    keys = ["day_key", "kind"]
    if own:
        kept = kept.join(views.select("view_id", F.col("manager_name").alias("manager")), "view_id")
        keys.append("manager")
    return rows.join(kept, keys).select("view_id", *columns)


@dataclass(frozen=True)
class Filters:
    """One dashboard filter selection.

    Dates: both bounds keep that inclusive range, one bound means no date
    filter, none means the default (every dated row). Each facet takes ``None``
    (its default), an empty list (no filter) or the values to keep.
    Complaint mode replaces every other stage. ``personal`` views have no
    manager facet.
    """

    start: object = None
    end: object = None
    managers: list[str] | None = None
    call_types: list[str] | None = None
    directions: list[str] | None = None
    intents: list[str] | None = None
    transfers: list[str] | None = None
    results: list[str] | None = None
    root_problems: list[str] | None = None
    complaints_only: bool = False
    personal: bool = False

    def selection(self, facet: Facet) -> list[str] | None:
        if facet.selection == "managers" and self.personal:
            return []
        return getattr(self, facet.selection)


def apply_filters(calls: DataFrame, filters: Filters) -> DataFrame:
    """Rows of cleaned calls kept by one filter selection, stages in cascade order.

    As for the default view, one bounded aggregate (at most 128 pass masks)
    decides which default stages stay on; the result is a single filter.
    """
    if filters.complaints_only:
        return complaint_calls(calls)
    if filters.start is not None and filters.end is not None:
        date_pred = F.col("call_date").between(F.lit(filters.start), F.lit(filters.end))
        dated = calls.where(date_pred)
    elif filters.start is None and filters.end is None:
        any_dated = calls.where(F.col("call_date").isNotNull()).limit(1).count() > 0
        date_pred = F.col("call_date").isNotNull() if any_dated else F.lit(True)
        dated = calls.where(date_pred)
    else:
        date_pred, dated = F.lit(True), calls
    preds, forced, off = [], 0, 0
    for k, f in enumerate(FACETS):
        sel = filters.selection(f)
        if sel is None:
            preds.append(default_predicate(f.column))
        elif sel:
            preds.append(F.coalesce(F.col(f.column).isin(*sel), F.lit(False)))
            forced |= 1 << k
        else:
            preds.append(F.lit(True))
            off |= 1 << k
    masks = dated.agg(F.collect_set(_mask(preds)).alias("m")).first()["m"] or []
    on = decide_stages(list(masks), forced, off)
    cond = date_pred
    for k, p in enumerate(preds):
        if on & (1 << k):
            cond = cond & p
    return calls.where(cond)


def scope_to_manager(df: DataFrame, name: str) -> DataFrame:
    """One agent's rows of a filtered view (the personal dashboard's scope)."""
    return df.where(F.col("manager") == name)
