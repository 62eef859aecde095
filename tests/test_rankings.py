"""Consecutive ranking without a single-task window matches a plain global row_number."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from callgauge.operators.rankings import rank_all, top_k


def test_rank_all_matches_global_row_number(spark):
    df = spark.range(0, 3000).select(
        (F.col("id") * 7919 % 101).cast("double").alias("score"), F.concat(F.lit("m"), F.col("id")).alias("manager")
    )
    order = [F.desc("score"), F.asc("manager")]
    got = sorted(tuple(r) for r in rank_all(df, order, partitions=5).select("manager", "rank").collect())
    want = sorted(
        tuple(r) for r in df.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select("manager", "rank").collect()
    )
    assert got == want


def test_rank_all_empty_and_ties(spark):
    empty = spark.createDataFrame([], "manager string, score double")
    assert rank_all(empty, [F.desc("score"), F.asc("manager")]).count() == 0
    # Equal scores are ordered by name.
    tied = spark.createDataFrame([("b", 1.0), ("a", 1.0), ("c", 2.0), ("d", None)], "manager string, score double")
    ranks = {r.manager: r.rank for r in rank_all(tied, [F.desc("score"), F.asc("manager")]).collect()}
    assert ranks == {"c": 1, "a": 2, "b": 3, "d": 4}


def test_top_k_per_group(spark):
    df = spark.createDataFrame(
        [(1, "a", 3), (1, "b", 5), (1, "c", 5), (2, "a", 1)], "view_id long, manager string, sales long"
    )
    got = sorted(tuple(r) for r in top_k(df, [F.desc("sales"), F.asc("manager")], 2, by=["view_id"])
                 .select("view_id", "rank", "manager").collect())
    assert got == [(1, 1, "b"), (1, 2, "c"), (2, 1, "a")]
