"""Skill matrices: per-agent means of the ten conversation skills, and their shading."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgauge import schema
from callgauge.functions.numbers import pct_or_null
from callgauge.functions.text import is_sale

SKILL_SCALE = (0.0, 2.0)


def present_skills(df: DataFrame) -> list[str]:
    """Skills present as columns; an absent skill is left out of every skill report."""
    return [s for s in schema.SKILLS if s in df.columns]


def skill_matrix(df: DataFrame) -> DataFrame:
    """Per agent: calls with an id, mean hard score and the mean of each skill (NULLs left out)."""
    skills = present_skills(df)
    return (
        df.where(F.col("manager").isNotNull())
        .groupBy("manager")
        .agg(
            F.count("call_id").alias("calls"),
            F.avg("hard_score").alias("mean_hard_score"),
            *[F.avg(s).alias(s) for s in skills],
        )
    )


def skill_matrix_heat(matrix: DataFrame) -> DataFrame:
    """One row per agent and skill: the mean and its shade on the fixed 0..2 scale, clipped."""
    skills = [s for s in schema.SKILLS if s in matrix.columns]
    lo, hi = SKILL_SCALE
    long = matrix.select(
        "manager",
        F.explode(F.array(*[F.struct(F.lit(s).alias("skill"), F.col(s).cast("double").alias("mean")) for s in skills])).alias("x"),
    ).select("manager", "x.skill", "x.mean")
    heat = F.least(F.greatest((F.col("mean") - lo) / (hi - lo), F.lit(0.0)), F.lit(1.0))
    return long.withColumn("heat", F.when(F.col("mean").isNotNull(), heat))


def skill_profile(view_rows: DataFrame, mine, by: Sequence[str] = ()) -> DataFrame:
    """Per group and skill: the agent's mean next to the whole group's (the agent included).

    ``mine`` is a boolean column marking the agent's own rows. One aggregation
    computes both means, so the agent's rows are read once.
    """
    skills = present_skills(view_rows)
    agg = view_rows.groupBy(*by).agg(
        F.count_if(mine).alias("_mine_rows"),
        *[F.avg(F.when(mine, F.col(s))).alias(f"_my_{s}") for s in skills],
        *[F.avg(s).alias(f"_co_{s}") for s in skills],
    )
    pairs = F.array(*[
        F.struct(F.lit(s).alias("skill"), F.col(f"_my_{s}").alias("my_mean"), F.col(f"_co_{s}").alias("company_mean"))
        for s in skills
    ])
    return (
        agg.where(F.col("_mine_rows") > 0)
        .select(*by, F.explode(pairs).alias("p"))
        .select(*by, "p.skill", "p.my_mean", "p.company_mean")
    )


def sales_by_skill_score(priced: DataFrame) -> DataFrame:
    """Rows, sales, conversion and money lost per skill and score given; missing scores are left out."""
    scores = F.explode(F.array(*[F.struct(F.lit(c).alias("skill"), F.col(c).alias("score")) for c in schema.SKILLS if c in priced.columns]))
    out = (
        priced.select(scores.alias("s"), "root_problem", "lost_total")
        .where(F.col("s.score").isNotNull())
        .groupBy("s.skill", "s.score")
        .agg(F.count("*").alias("calls"), F.count_if(is_sale("root_problem")).alias("sales"), F.sum("lost_total").alias("lost_total"))
    )
    return out.select("skill", "score", "calls", "sales", pct_or_null("sales", "calls").alias("conversion"), "lost_total")
