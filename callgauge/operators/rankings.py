"""Leaderboards: quality leader, top sellers, agents needing attention, full rankings.

Ties are always broken by the agent name (code point order), so every ranking
is deterministic, and each result carries an explicit ``rank``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_all(df: DataFrame, order: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """Add a consecutive 1-based ``rank`` in the given order, without gathering rows into one task.

    Rows are range-partitioned on the order (each partition holds a contiguous
    slice of the ranking) and numbered within their partition; each partition's
    offset is the number of rows in the partitions before it, taken from one
    small per-partition count. The partitioned rows are checkpointed to the
    shared folder first, so both passes see the same partitions even if a task
    is retried. The order must be total (end it with a unique key).
    """
    spark = df.sparkSession
    from callgauge.session import shared_dir

    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    parted = (
        df.repartitionByRange(n, *order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    sizes = sorted((r["_part"], r["count"]) for r in parted.groupBy("_part").count().collect())
    offsets, total = [], 0
    for part, count in sizes:
        offsets += [F.lit(part), F.lit(total)]
        total += count
    offset = F.try_element_at(F.create_map(*offsets), F.col("_part")) if offsets else F.lit(0)
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return parted.withColumn("rank", (offset + local).cast("int")).drop("_part")


def top_k(df: DataFrame, order: Sequence[Column], k: int, by: Sequence[str] = ()) -> DataFrame:
    """The first k rows in the given order, per ``by`` group, with ``rank`` 1..k.

    Without groups Spark plans this as a take-ordered (per-task top-k, then a
    merge of k rows per task); with groups it is a window with a rank filter,
    which Spark evaluates with a per-partition group limit before the shuffle.
    """
    if not by:
        top = df.orderBy(*order).limit(k)
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


SUMMARY_COLUMNS = ["rank", "manager", "calls", "sales", "mean_hard_score"]


def quality_leader(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The agent with the highest mean hard score, whatever the call count."""
    out = top_k(summary, [F.desc("mean_hard_score"), F.asc("manager")], 1, by)
    return out.select(*by, *SUMMARY_COLUMNS)


def top_managers(summary: DataFrame, k: int = 3, by: Sequence[str] = ()) -> DataFrame:
    """The k agents with most sales, ties by higher mean hard score, then name."""
    out = top_k(summary, [F.desc("sales"), F.desc("mean_hard_score"), F.asc("manager")], k, by)
    return out.select(*by, *SUMMARY_COLUMNS)


def needs_attention(summary: DataFrame, below: float = 4.0, k: int = 3) -> DataFrame:
    """Up to k agents outside the top three whose mean hard score is under ``below``, lowest first."""
    top = top_managers(summary).select("manager")
    rest = summary.join(top, "manager", "left_anti").where(F.col("mean_hard_score") < below)
    return top_k(rest, [F.asc("mean_hard_score"), F.asc("manager")], k).select(*SUMMARY_COLUMNS)


def skill_ranking(matrix: DataFrame) -> DataFrame:
    """All agents' skill rows, best mean hard score first."""
    ranked = rank_all(matrix, [F.desc("mean_hard_score"), F.asc("manager")])
    return ranked.select("rank", *[c for c in matrix.columns])
