"""What to train, whom to learn from, and which calls to check by ear."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgauge import schema
from callgauge.functions.text import is_sale
from callgauge.operators.rankings import top_k
from callgauge.operators.skills import skill_matrix

#: Differences between means up to this count as rounding.
ROUNDING = 1e-9


def _first_lines(calls: DataFrame, columns: list[str]) -> DataFrame:
    """One row per call: the columns of its smallest line."""
    found = calls.where("call_id IS NOT NULL").groupBy("call_id").agg(F.min_by(F.struct(*columns), F.struct("sheet_row", "export_id")).alias("line"))
    return found.select("call_id", "line.*")


def coaching_examples(calls: DataFrame, examples: int = 3) -> DataFrame:
    """Each agent's weakest skill against the company, with colleagues' best recorded sales in it.

    An agent's own sales are no examples. Per skill only the best few of each colleague can
    count, and of those twice the wanted number, so each agent picks from a short list.
    """
    skills = [s for s in schema.SKILLS if s in calls.columns]
    company = calls.agg(*(F.avg(s).alias(s) for s in skills)).first()
    means = {s: F.lit(company[s]).cast("double") for s in skills}
    gaps = F.array(*(F.struct((means[s] - F.col(s)).alias("gap"), F.lit(s).alias("skill"), F.col(s).alias("agent_mean"), means[s].alias("company_mean")) for s in skills))
    agents = skill_matrix(calls).select("manager", F.filter(gaps, lambda g: g["gap"] > ROUNDING).alias("gaps"))
    # The earliest skill whose gap is the widest but for rounding.
    agents = agents.where(F.size("gaps") > 0).withColumn("widest", F.array_max(F.transform("gaps", lambda g: g["gap"])))
    weak = F.get(F.filter("gaps", lambda g: g["gap"] >= F.col("widest") - ROUNDING), F.lit(0))
    weakest = agents.select("manager", weak.alias("weak")).select("manager", "weak.skill", "weak.agent_mean", "weak.company_mean")

    sales = _first_lines(calls, ["manager", "audio_url", "root_problem", "hard_score", "call_date", *skills]).where(is_sale("root_problem") & F.col("manager").isNotNull() & F.col("audio_url").isNotNull())
    scored = sales.select(
        F.col("call_id").alias("example_call_id"), F.col("manager").alias("example_manager"), "audio_url", "hard_score", "call_date",
        F.explode(F.array(*(F.struct(F.lit(s).alias("skill"), F.col(s).alias("score")) for s in skills))).alias("s"),
    ).select("*", "s.skill", "s.score").drop("s").where("score IS NOT NULL")
    order = [F.desc_nulls_last("score"), F.desc_nulls_last("hard_score"), F.desc_nulls_last("call_date"), F.asc("example_call_id")]
    listed = top_k(top_k(scored, order, examples, ["skill", "example_manager"]).drop("rank"), order, 2 * examples, ["skill"]).drop("rank")
    offered = weakest.join(F.broadcast(listed), "skill").where(F.col("example_manager") != F.col("manager"))
    return top_k(offered, order, examples, ["manager"]).select("manager", "rank", "skill", "agent_mean", "company_mean", "example_call_id", "example_manager", "audio_url")


def scoring_audit_sample(calls: DataFrame, per_agent: int = 5, seed: str = "audit-1") -> DataFrame:
    """Recorded calls of each agent to score by ear, without their scores; the same ones on every run with a seed."""
    recorded = calls.where("manager IS NOT NULL AND audio_url IS NOT NULL")
    drawn = _first_lines(recorded, ["manager", "export_id", "sheet_row", "call_date", "audio_url"]).withColumn("draw_key", F.sha2(F.concat(F.lit(f"{seed}|"), "call_id"), 256))
    return top_k(drawn, [F.asc("draw_key")], per_agent, ["manager"]).select("manager", "call_id", "export_id", "sheet_row", "call_date", "audio_url", "draw_key")


def skill_effect_on_sales(calls: DataFrame, penalty: float = 0.0005) -> DataFrame:
    """Per skill, what one more point does to the odds of a sale, the other skills and high intent being equal.

    A logistic regression over all calls. A missing score counts as the skill's mean.
    ``penalty`` times the sum of squared weights keeps rarely scored skills in bounds.
    """
    spark = calls.sparkSession
    skills = [s for s in schema.SKILLS if s in calls.columns]
    sale = is_sale("root_problem").cast("double")
    means = calls.agg(*(F.coalesce(F.avg(s), F.lit(0.0)).alias(s) for s in skills), F.min(sale).alias("least"), F.max(sale).alias("most")).first()
    if means["least"] == means["most"]:
        return spark.createDataFrame([], "skill string, odds_ratio double")
    rows = calls.select(sale.alias("label"), F.col("intent").eqNullSafe("High").cast("double").alias("high"), *(F.coalesce(s, F.lit(means[s])).alias(s) for s in skills))
    inputs = VectorAssembler(inputCols=[*skills, "high"], outputCol="features").transform(rows).select("label", "features")
    model = LogisticRegression(regParam=2 * penalty, standardization=False, maxIter=500, tol=1e-12).fit(inputs)
    return spark.createDataFrame([(s, math.exp(w)) for s, w in zip(skills, model.coefficients.tolist())], "skill string, odds_ratio double")
