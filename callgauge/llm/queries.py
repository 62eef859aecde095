"""The jobs of this package over a data set folder: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callgauge.llm import bpe, decontaminate, exact_dedup, language_model, near_dedup, phrases, pseudonyms, quality, repeats, shards, token_edits, whitening
from callgauge.sources.tables import read_table


def tokenizer_path() -> str:
    """The byte-level tokenizer file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fold() -> Column:
    """One of five folds a document belongs to for good, by its id; a null id is in none."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5))


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each text is under a word-pair model of four folds, next to plain word frequencies.

    Word triples need over seven times the disk that the documents take.
    """
    docs = documents(spark, folder)
    model = language_model.train(docs.where(~fold().eqNullSafe(1)), order=2)
    scored = language_model.score(docs, model)
    return scored.select(
        "doc_id", fold().eqNullSafe(1).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Forty shards of near-equal bytes, equal texts together."""
    placed = shards.shard_documents(documents(spark, folder), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each text without the 400-byte passages that occur more than once."""
    left = repeats.repeated_passages(documents(spark, folder), 400)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), F.make_valid_utf8(F.col("kept").cast("string")).alias("kept_text"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.exact_duplicates(documents(spark, folder))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that quote benchmark items, with how much of them does."""
    found = decontaminate.contamination(documents(spark, folder), read_table(spark, folder, "benchmark"), 13)
    items = F.array_sort("items")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), "contaminated")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How good each text is by a classifier learnt from the labels of four folds."""
    docs = documents(spark, folder)
    labels = read_table(spark, folder, "labels").where(~fold().eqNullSafe(0))
    scored = quality.with_quality(docs, quality.train(docs, labels), "score")
    return scored.select(F.col("doc_id").cast("long").alias("doc_id"), fold().eqNullSafe(0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def redacted_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each text has before and after its sensitive values are masked."""
    return token_edits.token_counts_after_edits(documents(spark, folder), tokenizer_path(), token_edits.redactions)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every text, with digests that show whether two tokenisations agree."""
    return bpe.token_digests(documents(spark, folder), tokenizer_path())


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints, and the group of near-equal texts each document is in."""
    return near_dedup.simhash_duplicates(documents(spark, folder), length=4, max_bits=4)


def pseudonymised_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Texts with consistent pseudonyms for personal values, under the session's secret ``callgauge.pseudonym.key``."""
    return pseudonyms.pseudonymise(documents(spark, folder), spark.conf.get("callgauge.pseudonym.key", "unset"))


def repeated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Texts without the runs of twenty words that an earlier document, or the same one, already had."""
    left = phrases.repeated_phrases(documents(spark, folder), 20)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), F.col("kept").alias("kept_text"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings in steps of 1/64, whitened: a row per vector and component, up to the 32 strongest."""
    vectors = read_table(spark, folder, "embeddings").where(whitening.usable("embedding"))
    whole = vectors.select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000).alias("steps"))
    fitted = whitening.fit(whole, "steps", 32)
    whitened = whitening.whiten(whole, "steps", fitted)
    shares = F.array(*(F.lit(float(e / fitted.total)) for e in fitted.variances)).cast("array<double>")
    error = whitening.identity_error(whitened, "whitened")
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "value")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), F.col("deviation").try_cast("long").alias("deviation"),
        F.col("value").alias("whitened"), F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"),
    )
