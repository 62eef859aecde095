"""Per-call verdicts, feedback items, review cards and the per-agent counts built on them.

A review card is one row per call: its identity, scores, verdicts, feedback
items, notes and (for executives) the money lost. Cards are built for every row
in one projection; nothing is fetched row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgauge import schema
from callgauge.functions.numbers import pct_or_null
from callgauge.functions.text import (
    feedback_list,
    is_complaint,
    objection_verdict,
    score_band,
    severity,
    strip_or_null,
    transfer_verdict,
)


def call_verdicts(df: DataFrame) -> DataFrame:
    """Score band, complaint flag, transfer, objection and outcome verdicts of each row."""
    return df.select(
        "export_id",
        "sheet_row",
        score_band("hard_score").alias("score_band"),
        is_complaint("tone").alias("is_complaint"),
        transfer_verdict("transferred", "transfer_note").alias("transfer_verdict"),
        objection_verdict("had_objections", "objection_score").alias("objection_verdict"),
        severity("root_problem", "result").alias("severity"),
        severity("root_problem").alias("severity_personal"),
    )


FEEDBACK_LISTS = ("strengths", "weaknesses")


def feedback_items(df: DataFrame) -> DataFrame:
    """One row per clean bullet item of each row's strengths, then weaknesses."""
    lists = F.array(*[
        F.struct(F.lit(name).alias("list"), feedback_list(name).alias("items")) for name in FEEDBACK_LISTS
    ])
    return (
        df.select("export_id", "sheet_row", F.explode(lists).alias("l"))
        .select("export_id", "sheet_row", "l.list", F.posexplode("l.items").alias("pos", "item"))
        .select("export_id", "sheet_row", "list", (F.col("pos") + 1).cast("int").alias("item_no"), "item")
    )


def call_history(df: DataFrame) -> DataFrame:
    return df.select(
        "export_id", "sheet_row", "call_date", "manager", "client_phone", "call_id",
        "direction", "call_type", "result", "hard_score",
    )


def _card_common(df: DataFrame) -> list:
    return [
        "call_id", "manager", "call_date", "client_phone", "direction", "call_type", "intent", "tone",
        "hard_score",
        F.col("soft_score").try_cast("int").alias("soft_points"),
        score_band("hard_score").alias("score_band"),
        is_complaint("tone").alias("is_complaint"),
        transfer_verdict("transferred", "transfer_note").alias("transfer_verdict"),
    ]


def _card_notes() -> list:
    return [
        feedback_list("strengths").alias("strengths_items"),
        feedback_list("weaknesses").alias("weaknesses_items"),
        "audio_url",
        "rationale",
        F.when(strip_or_null("review").isNotNull(), F.col("review")).alias("review"),
    ]


def executive_call_cards(priced_calls: DataFrame) -> DataFrame:
    """Executive review card of every row; needs the priced columns of ``price_losses``."""
    return priced_calls.select(
        "export_id", "sheet_row",
        *_card_common(priced_calls),
        objection_verdict("had_objections", "objection_score").alias("objection_verdict"),
        severity("root_problem", "result").alias("severity"),
        "result", "result_desc", "objection_details",
        *_card_notes(),
        "insight",
        F.when(F.col("lost_total") > 0, F.col("lost_total")).alias("lost_money"),
    )


def personal_call_cards(rows: DataFrame) -> DataFrame:
    """An agent's own review cards: coaching advice, no money, objection or insight fields."""
    return rows.select(
        "view_id", "export_id", "sheet_row",
        *_card_common(rows),
        severity("root_problem").alias("severity"),
        "result", "result_desc",
        *_card_notes(),
        "advice",
    )


def transfer_quality_by_manager(df: DataFrame) -> DataFrame:
    """Per agent with transfers: how many were justified, unjustified or unclear."""
    verdict = transfer_verdict("transferred", "transfer_note")
    return (
        df.where(F.col("manager").isNotNull() & F.col("transferred").eqNullSafe(schema.YES))
        .withColumn("v", verdict)
        .groupBy("manager")
        .agg(
            F.count("*").alias("transfers"),
            F.count_if(F.col("v") == "justified").alias("justified"),
            F.count_if(F.col("v") == "unjustified").alias("unjustified"),
            F.count_if(F.col("v") == "unknown").alias("unknown"),
        )
    )


def objection_handling_by_manager(df: DataFrame) -> DataFrame:
    """Per agent with objections: how many were handled well."""
    verdict = objection_verdict("had_objections", "objection_score")
    out = (
        df.where(F.col("manager").isNotNull() & F.col("had_objections").eqNullSafe(schema.YES))
        .withColumn("v", verdict)
        .groupBy("manager")
        .agg(
            F.count("*").alias("objections"),
            F.count_if(F.col("v") == "handled").alias("handled"),
            F.count_if(F.col("v") == "mishandled").alias("mishandled"),
        )
    )
    return out.withColumn("handled_pct", pct_or_null("handled", "objections"))


def complaint_rate_by_manager(calls: DataFrame) -> DataFrame:
    """Per agent over all cleaned rows: rows, complaints and the complaint share."""
    out = (
        calls.where(F.col("manager").isNotNull())
        .groupBy("manager")
        .agg(F.count("*").alias("lines"), F.count_if(is_complaint("tone")).alias("complaints"))
    )
    return out.withColumn("complaint_pct", pct_or_null("complaints", "lines"))


def score_band_counts(df: DataFrame) -> DataFrame:
    """Rows per agent and hard-score band."""
    return (
        df.where(F.col("manager").isNotNull())
        .groupBy("manager", score_band("hard_score").alias("score_band"))
        .agg(F.count("*").alias("calls"))
    )
