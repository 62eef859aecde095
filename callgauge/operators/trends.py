"""Daily trends of scores, calls, sales and conversion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callgauge.functions.numbers import rounded_pct
from callgauge.functions.text import is_sale

TREND_COLUMNS = ["call_date", "mean_cross_sell", "mean_ecosystem", "mean_hard_score", "calls", "sales", "conversion"]


def _mean_or_null(df: DataFrame, column: str):
    return F.avg(column) if column in df.columns else F.lit(None).cast("double")


def daily_trend(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per date present: mean cross-sell, ecosystem and hard scores, calls with an id, sales, conversion."""
    out = (
        df.where(F.col("call_date").isNotNull())
        .groupBy(*by, "call_date")
        .agg(
            _mean_or_null(df, "cross_sell").alias("mean_cross_sell"),
            _mean_or_null(df, "ecosystem").alias("mean_ecosystem"),
            F.avg("hard_score").alias("mean_hard_score"),
            F.count("call_id").alias("calls"),
            F.count_if(is_sale("root_problem")).alias("sales"),
        )
    )
    return out.withColumn("conversion", rounded_pct("sales", "calls")).select(*by, *TREND_COLUMNS)


def weekly_manager_trend(df: DataFrame) -> DataFrame:
    """The daily trend's figures per ISO week (named by its Monday) and agent, every row weighing the same."""
    weeks = df.where(F.col("manager").isNotNull()).withColumn("call_date", F.trunc("call_date", "week"))
    return daily_trend(weeks, by=["manager"]).withColumnRenamed("call_date", "week_start").select("week_start", "manager", *TREND_COLUMNS[1:])


def daily_manager_trend(df: DataFrame) -> DataFrame:
    """Per date and agent: mean cross-sell, ecosystem and hard scores."""
    return (
        df.where(F.col("call_date").isNotNull() & F.col("manager").isNotNull())
        .groupBy("call_date", "manager")
        .agg(
            _mean_or_null(df, "cross_sell").alias("mean_cross_sell"),
            _mean_or_null(df, "ecosystem").alias("mean_ecosystem"),
            F.avg("hard_score").alias("mean_hard_score"),
        )
    )


def stacked_daily_scores(trend: DataFrame) -> DataFrame:
    """Running sum of agents' mean hard scores within each date, in name order (a stacked area)."""
    w = Window.partitionBy("call_date").orderBy("manager").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return trend.select(
        "call_date", "manager", "mean_hard_score", F.sum("mean_hard_score").over(w).alias("stacked_hard_score")
    )
