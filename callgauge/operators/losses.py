"""Lost-revenue estimates.

Each call has a potential value set by the client's intent: the average check
for High intent, half of it for Medium, nothing otherwise. A lost deal loses
that potential; a sale without an add-on offer loses the expected cross-sell
amount (cross check x cross percent / 100). Prices may be fixed for a report or
come from a column per row (a saved view's own prices).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgauge import schema
from callgauge.functions.text import is_sale

# Potential weight of each intent; any other intent is worth nothing.
INTENT_WEIGHTS: dict[str, float] = {"High": 1.0, "Medium": 0.5}


@dataclass(frozen=True)
class LossParams:
    avg_check: float = 1500.0
    cross_check: float = 150.0
    cross_pct: float = 10.0


def _price(v: float | str) -> Column:
    return F.col(v) if isinstance(v, str) else F.lit(float(v))


def price_losses(df: DataFrame, avg_check: float | str = 1500.0, cross_check: float | str = 150.0,
                 cross_pct: float | str = 10.0) -> DataFrame:
    """Add potential, lost_main, lost_cross and lost_total. Prices are numbers or column names."""
    intent = F.col("intent")
    weight = F.lit(0.0)
    for name, w in reversed(list(INTENT_WEIGHTS.items())):
        weight = F.when(intent.eqNullSafe(name), F.lit(w)).otherwise(weight)
    sale = is_sale("root_problem")
    potential = weight * _price(avg_check)
    missed_cross = sale & F.col("cross_sell_tried").eqNullSafe(schema.NO)
    return (
        df.withColumn("potential", potential)
        .withColumn("lost_main", F.when(sale, F.lit(0.0)).otherwise(F.col("potential")))
        .withColumn(
            "lost_cross",
            F.when(missed_cross, _price(cross_check) * _price(cross_pct) / 100.0).otherwise(F.lit(0.0)),
        )
        .withColumn("lost_total", F.col("lost_main") + F.col("lost_cross"))
    )


def price_call_losses(df: DataFrame, params: LossParams = LossParams()) -> DataFrame:
    priced = price_losses(df, params.avg_check, params.cross_check, params.cross_pct)
    return priced.select(
        "export_id", "sheet_row", "manager", "intent", "root_problem", "cross_sell_tried",
        "potential", "lost_main", "lost_cross", "lost_total",
    )


def loss_totals(priced: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sums of main, cross-sell and total loss; 0 on empty input."""
    exprs = [F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("lost_main", "lost_cross", "lost_total")]
    return priced.groupBy(*by).agg(*exprs) if by else priced.agg(*exprs)


def reason_label(root_problem: Column) -> Column:
    """The loss cause shown in reports: sales only lose cross-sell, shown as its own cause."""
    return F.when(root_problem == schema.SALE, F.lit(schema.NO_CROSS_SELL_REASON)).otherwise(root_problem)


def loss_by_reason(priced: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Money lost per cause, over rows with a positive loss and a known cause."""
    lossy = priced.where((F.col("lost_total") > 0) & F.col("root_problem").isNotNull())
    return (
        lossy.groupBy(*by, "root_problem")
        .agg(F.sum("lost_total").alias("lost_total"))
        .select(*by, reason_label(F.col("root_problem")).alias("reason"), "lost_total")
    )


def top_loss_reasons(by_reason: DataFrame, k: int = 5) -> DataFrame:
    """The k causes losing the most; ties by cause name. A top-k report, so the limit is the feature."""
    top = by_reason.orderBy(F.desc("lost_total"), F.asc("reason")).limit(k)
    return top.select(
        F.row_number().over(_rank_window()).cast("int").alias("rank"), "reason", "lost_total"
    )


def _rank_window():
    from pyspark.sql import Window

    return Window.orderBy(F.desc("lost_total"), F.asc("reason"))


def manager_loss_ranking(priced: DataFrame) -> DataFrame:
    """Money lost per agent, all agents ranked, with a 0..1 shading value."""
    from callgauge.operators.kpis import min_max_heat
    from callgauge.operators.rankings import rank_all

    per_manager = (
        priced.where(F.col("manager").isNotNull())
        .groupBy("manager")
        .agg(F.sum("lost_total").alias("lost_total"))
    )
    ranked = rank_all(per_manager, [F.desc("lost_total"), F.asc("manager")])
    return min_max_heat(ranked, "lost_total", "loss_heat").select("manager", "lost_total", "rank", "loss_heat")


def lost_deals(priced_calls: DataFrame) -> DataFrame:
    """Every row that is not a sale (NULL cause included), worth money or not."""
    return priced_calls.where(~is_sale("root_problem")).select(
        "export_id", "sheet_row", "manager", "intent", "root_problem", "lost_total", "insight", "audio_url"
    )


def loss_by_reason_per_manager(priced: DataFrame) -> DataFrame:
    """Money lost and lossy calls per agent and cause."""
    lossy = priced.where(
        (F.col("lost_total") > 0) & F.col("root_problem").isNotNull() & F.col("manager").isNotNull()
    )
    return (
        lossy.groupBy("manager", "root_problem")
        .agg(F.sum("lost_total").alias("lost_total"), F.count("*").alias("calls"))
        .select("manager", reason_label(F.col("root_problem")).alias("reason"), "lost_total", "calls")
    )
