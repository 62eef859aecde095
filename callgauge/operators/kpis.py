"""Headline figures, per-agent summaries, scorecards, funnels and rates.

Every operator takes the rows of a view (usually the default view) and an
optional list of extra grouping keys ``by`` (for example ``["view_id"]`` to
compute one result per saved view in a single aggregation). All aggregates are
built-in, so Spark runs them as a partial aggregate before one exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgauge import schema
from callgauge.functions.numbers import pct, rounded_pct
from callgauge.functions.text import is_sale
from callgauge.session import shared_dir


def sale() -> Column:
    """Whether a row is a sale: its root problem is exactly the no-problem value."""
    return is_sale("root_problem")


def _agg(df: DataFrame, by: Sequence[str], *exprs: Column) -> DataFrame:
    return df.groupBy(*by).agg(*exprs) if by else df.agg(*exprs)


def overview_kpis(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows, mean hard score, sales and conversion (sales / rows * 100); zeros on empty input."""
    out = _agg(
        df, by,
        F.count("*").alias("calls"),
        F.coalesce(F.avg("hard_score"), F.lit(0.0)).alias("mean_hard_score"),
        F.count_if(sale()).alias("sales"),
    )
    return out.withColumn("conversion", pct("sales", "calls")).select(
        *by, "calls", "mean_hard_score", "sales", "conversion"
    )


def audio_minutes(df: DataFrame) -> DataFrame:
    """Total minutes of audio, 0 when there is none (or no duration column)."""
    minutes = F.sum("duration_min") if "duration_min" in df.columns else F.lit(None)
    return df.agg(F.coalesce(minutes, F.lit(0.0)).cast("double").alias("total_minutes"))


def _managers(df: DataFrame) -> DataFrame:
    return df.where(F.col("manager").isNotNull())


def manager_summary(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per agent: calls with an id, sales and mean hard score."""
    return _managers(df).groupBy(*by, "manager").agg(
        F.count("call_id").alias("calls"),
        F.count_if(sale()).alias("sales"),
        F.avg("hard_score").alias("mean_hard_score"),
    )


def manager_scorecard(df: DataFrame, by: Sequence[str] = ("manager",)) -> DataFrame:
    """Per agent (or per ``by`` group): calls, mean and best hard score, sales, lost rows, conversion."""
    base = df.where(F.col("manager").isNotNull()) if "manager" in by else df
    out = base.groupBy(*by).agg(
        F.count("call_id").alias("calls"),
        F.avg("hard_score").alias("mean_hard_score"),
        F.max("hard_score").alias("max_hard_score"),
        F.count_if(sale()).alias("sales"),
        F.count_if(~sale()).alias("lost"),
    )
    return out.withColumn("conversion", rounded_pct("sales", "calls"))


def intent_conversion_by_manager(df: DataFrame) -> DataFrame:
    """Calls, sales, lost rows and conversion per agent and intent, intents taken as they are written."""
    out = manager_scorecard(df.where(F.col("intent").isNotNull()), by=("manager", "intent"))
    return out.select("manager", "intent", "calls", "sales", "lost", "conversion")


def min_max_heat(df: DataFrame, metric: str, alias: str) -> DataFrame:
    """Add ``alias`` = (metric - min) / (max - min) over all rows; 0 when max equals min.

    The two bounds are one aggregated row, read back as literals, so the table
    itself is never gathered into a single partition.
    """
    bounds = df.agg(F.min(metric).alias("lo"), F.max(metric).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    c = F.col(metric)
    if lo is None:
        heat = F.lit(None).cast("double")
    elif hi == lo:
        heat = F.when(c.isNotNull(), F.lit(0.0))
    else:
        heat = (c - F.lit(lo)) / F.lit(hi - lo)
    return df.withColumn(alias, heat)


def manager_scorecard_heat(scorecard: DataFrame) -> DataFrame:
    """Conversion and mean hard score of each agent scaled to 0..1 across agents.

    The scorecard is computed once: a mean worked out again can differ in its last
    digit, and a value would then leave the bounds.
    """
    shared_dir(scorecard.sparkSession)
    out = min_max_heat(scorecard.select("manager", "conversion", "mean_hard_score").checkpoint(), "conversion", "conversion_heat")
    out = min_max_heat(out, "mean_hard_score", "hard_score_heat")
    return out.select("manager", "conversion_heat", "hard_score_heat")


# Funnel stages: (number, label). The stages are independent counts.
FUNNEL_STAGES: list[tuple[int, str]] = [
    (1, "Всі дзвінки"),
    (2, "Успішні угоди"),
    (3, "Продажів закрито"),
]


def funnel_predicates(columns: Sequence[str] = ("next_step",)) -> list[Column]:
    """Stage predicates; without a next-step column the middle stage counts nothing."""
    agreed = F.col("next_step").eqNullSafe(schema.YES) if "next_step" in columns else F.lit(False)
    return [F.lit(True), agreed, sale()]


def conversion_funnel(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Three independent counts (all rows, agreed next steps, sales) and each as a share of all rows."""
    preds = funnel_predicates(df.columns)
    counts = _agg(df, by, *[F.count_if(p).alias(f"n{no}") for (no, _), p in zip(FUNNEL_STAGES, preds)])
    stages = F.array(*[
        F.struct(F.lit(no).alias("stage_no"), F.lit(label).alias("stage"), F.col(f"n{no}").alias("n"))
        for no, label in FUNNEL_STAGES
    ])
    return (
        counts.select(*by, "n1", F.explode(stages).alias("s"))
        .select(*by, "s.stage_no", "s.stage", "s.n", pct("s.n", "n1").alias("pct_of_all"))
    )


def _rate(df: DataFrame, whole: Column, part: Column, names: tuple[str, str]) -> DataFrame:
    out = df.agg(F.count_if(whole).alias(names[0]), F.count_if(whole & part).alias(names[1]))
    return out.withColumn("rate", pct(names[1], names[0]))


def hot_loss_rate(df: DataFrame) -> DataFrame:
    """Share of High and Medium intent calls that ended without a sale."""
    hot = F.col("intent").isin("High", "Medium")
    return _rate(df, F.coalesce(hot, F.lit(False)), ~sale(), ("hot_calls", "hot_lost"))


def missed_cross_sell_rate(df: DataFrame) -> DataFrame:
    """Share of sales where no add-on was offered (a NULL flag is not a miss)."""
    return _rate(df, sale(), F.col("cross_sell_tried").eqNullSafe(schema.NO), ("sales", "missed"))


def missed_ecosystem_rate(df: DataFrame) -> DataFrame:
    """Share of sales where related services were not offered (score 0 or missing)."""
    if "ecosystem" not in df.columns:
        return df.agg(F.count_if(sale()).alias("sales"), F.lit(0).cast("long").alias("missed")).withColumn(
            "rate", F.lit(0.0)
        )
    return _rate(df, sale(), F.coalesce(F.col("ecosystem"), F.lit(0.0)) == 0.0, ("sales", "missed"))


def manager_vs_company(df: DataFrame) -> DataFrame:
    """Each agent's headline figures next to the whole view's, every row weighted equally."""
    mine = overview_kpis(_managers(df), by=["manager"])
    # The company figures are one aggregated row, attached as literals.
    company = overview_kpis(df).first()
    return mine.select(
        "*",
        F.lit(company["calls"]).cast("long").alias("company_calls"),
        F.lit(company["mean_hard_score"]).cast("double").alias("company_mean_hard_score"),
        F.lit(company["conversion"]).cast("double").alias("company_conversion"),
    )


def monthly_manager_scorecard(df: DataFrame) -> DataFrame:
    """Scorecard per calendar month ('yyyy-MM') and agent."""
    dated = df.where(F.col("call_date").isNotNull()).withColumn("month", F.date_format("call_date", "yyyy-MM"))
    out = manager_scorecard(dated, by=("month", "manager"))
    return out.select("month", "manager", "calls", "mean_hard_score", "max_hard_score", "sales", "lost", "conversion")
