"""Recurring themes in the weaknesses noted on calls, for planning group training."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callgauge.functions.text import EMPTY_ITEMS, feedback_list
from callgauge.operators.rankings import top_k
from callgauge.session import shared_dir

#: Everything but letters, digits, and apostrophes and hyphens within words.
MARKS = r"[^\p{L}\p{N}'’ʼ-]|(?<![\p{L}\p{N}])['’ʼ-]|['’ʼ-](?![\p{L}\p{N}])"
#: Words that agree in this many first letters count as forms of one word.
STEM_LETTERS = 5
#: Size of the vectors that phrases are compared by, whatever the number of different words.
FEATURES = 1 << 12


def noted_weaknesses(calls: DataFrame) -> DataFrame:
    """(manager, phrase, n): how often each weakness is noted for an agent, in lower case and without marks.

    Items without letters or digits and those that mean "nothing" are left out.
    """
    items = calls.select("manager", F.explode(feedback_list("weaknesses")).alias("item"))
    phrase = F.trim(F.regexp_replace(F.regexp_replace(F.lower("item"), MARKS, " "), " +", " "))
    return items.select("manager", phrase.alias("phrase")).where((F.col("phrase") != "") & ~F.col("phrase").isin(*EMPTY_ITEMS)).groupBy("manager", "phrase").agg(F.count("*").alias("n"))


def phrase_themes(phrases: DataFrame, themes: int, seed: int = 1) -> DataFrame:
    """``phrases`` (phrase, n) with a ``cluster`` each: phrases that share telling words come together.

    Each different phrase is compared once, weighted by how often it is noted.
    """
    stems = F.transform(F.split("phrase", " "), lambda w: F.substring(w, 1, STEM_LETTERS))
    words = phrases.withColumn("stems", F.array_distinct(stems))
    counted = HashingTF(inputCol="stems", outputCol="counted", numFeatures=FEATURES).transform(words)
    telling = IDF(inputCol="counted", outputCol="telling").fit(counted).transform(counted)
    # Angles need vectors other than zero, also of phrases that hold only words all others have.
    vectors = VectorAssembler(inputCols=["telling", "base"], outputCol="features").transform(telling.withColumn("base", F.lit(0.001)))
    if vectors.select("features").distinct().limit(2).count() < 2:  # nothing to tell phrases apart by
        return phrases.select("phrase", "n", F.lit(0).alias("cluster"))
    model = KMeans(k=themes, seed=seed, distanceMeasure="cosine", weightCol="n", predictionCol="cluster").fit(vectors)
    return model.transform(vectors).select("phrase", "n", "cluster")


def weakness_themes(calls: DataFrame, themes: int = 12) -> DataFrame:
    """Per theme and agent: how often it is noted, its share of the agent's weaknesses and of the company's, and the agent's share of the theme.

    Themes are numbered from the most frequent; ``words`` are the four that set a theme
    apart, ``example`` is its most frequent phrase. Shares run from 0 to 1. Calls without
    an agent form a row of their own, so that counts add up. Fewer different phrases than
    ``themes`` give fewer themes, none give no rows.
    """
    spark = calls.sparkSession
    shared_dir(spark)
    noted = noted_weaknesses(calls).checkpoint()
    phrases = noted.groupBy("phrase").agg(F.sum("n").alias("n")).sortWithinPartitions("phrase").checkpoint()
    if phrases.isEmpty():
        return spark.createDataFrame([], "theme int, words array<string>, example string, manager string, noted long, agent_share double, company_share double, theme_share double")
    grouped = phrase_themes(phrases, themes).checkpoint()

    # One row per theme, of which there are few.
    sizes = grouped.groupBy("cluster").agg(F.sum("n").alias("size"), F.max_by("phrase", F.struct("n", "phrase")).alias("example"))
    sizes = sizes.withColumns({"theme": F.row_number().over(Window.orderBy(F.desc("size"), "example")), "total": F.sum("size").over(Window.partitionBy())})
    used = grouped.select("cluster", "n", F.explode(F.array_distinct(F.split("phrase", " "))).alias("word")).groupBy("cluster", "word").agg(F.sum("n").alias("n"))
    everywhere = used.groupBy("word").agg(F.sum("n").alias("all"))
    apart = F.col("n") * F.log(F.col("n") * F.col("total") / (F.col("all") * F.col("size")))
    telling = used.join(everywhere, "word").join(F.broadcast(sizes), "cluster").select("cluster", "word", apart.alias("apart"))
    words = top_k(telling, [F.desc("apart"), F.asc("word")], 4, ["cluster"]).groupBy("cluster").agg(F.sort_array(F.collect_list(F.struct("rank", "word")))["word"].alias("words"))

    agents = noted.join(grouped.select("phrase", "cluster"), "phrase").groupBy("cluster", "manager").agg(F.sum("n").alias("noted"))
    return agents.join(F.broadcast(sizes.join(words, "cluster")), "cluster").select(
        "theme", "words", "example", "manager", "noted",
        (F.col("noted") / F.sum("noted").over(Window.partitionBy("manager"))).alias("agent_share"),
        (F.col("size") / F.col("total")).alias("company_share"),
        (F.col("noted") / F.col("size")).alias("theme_share"),
    )
