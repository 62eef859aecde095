"""Outcome classes of free-text call results, their counts and shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgauge.functions.numbers import pct_or_null
from callgauge.functions.text import classify_outcome


def outcome_classes(df: DataFrame) -> DataFrame:
    """One row per distinct non-NULL result with its class and row count.

    Counting first and classifying the distinct texts afterwards evaluates the
    keyword rules once per text rather than once per call.
    """
    counts = df.where(F.col("result").isNotNull()).groupBy("result").agg(F.count("*").alias("calls"))
    return counts.select("result", classify_outcome(F.col("result")).alias("outcome"), "calls")


def outcome_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows per outcome class, NULL results left out."""
    per_text = df.where(F.col("result").isNotNull()).groupBy(*by, "result").agg(F.count("*").alias("n"))
    return (
        per_text.withColumn("outcome", classify_outcome(F.col("result")))
        .groupBy(*by, "outcome")
        .agg(F.sum("n").alias("calls"))
    )


def outcome_shares(counts: DataFrame) -> DataFrame:
    """Each class's percentage of all classified calls.

    The total is one aggregated number read back as a literal; the class table
    is never gathered into a single partition.
    """
    total = counts.agg(F.sum("calls").alias("t")).first()["t"]
    if not total:
        return counts.select("outcome", "calls", F.lit(None).cast("double").alias("share")).limit(0)
    return counts.select("outcome", "calls", pct_or_null(F.col("calls"), F.lit(total)).alias("share"))
