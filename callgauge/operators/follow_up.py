"""Work lists for a sales team: leads to call back, logins nobody uses, and sales judged by the leads behind them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callgauge.functions.numbers import pct_or_null
from callgauge.functions.text import is_sale

#: What makes two leads the same kind.
LEAD_KIND = ("intent", "call_type", "direction")


def client(phone: str) -> Column:
    """A client is the digits of the phone number, however it is written; NULL without digits."""
    return F.nullif(F.regexp_replace(phone, "[^0-9]", ""), F.lit(""))


def lost_lead_follow_up(priced: DataFrame, calls: DataFrame) -> DataFrame:
    """Every lost deal with the client's next call and next sale on a later day, and the money still lost.

    Calls shrink to one row per client and day first, so a client with very many calls
    never meets all of their lost deals.
    """
    days = (
        calls.select(client("client_phone").alias("client"), "call_date", is_sale("root_problem").alias("sale"))
        .where("client IS NOT NULL AND call_date IS NOT NULL")
        .groupBy("client", "call_date")
        .agg(F.max("sale").alias("sale"))
    )
    in_order = Window.partitionBy("client").orderBy("call_date")
    after = days.select(
        "client", "call_date", F.lead("call_date").over(in_order).alias("next_call_date"),
        F.min(F.when(F.col("sale"), F.col("call_date"))).over(in_order.rowsBetween(1, Window.unboundedFollowing)).alias("next_sale_date"),
    )
    lost = priced.where(~is_sale("root_problem")).withColumn("client", client("client_phone"))
    return lost.join(after, ["client", "call_date"], "left").select(
        "export_id", "sheet_row", "manager", "client_phone", "call_date", "next_call_date", "next_sale_date",
        F.when(F.col("next_sale_date").isNotNull(), 0.0).otherwise(F.col("lost_total")).alias("still_lost"),
    )


def idle_agents(calls: DataFrame, directory: DataFrame, days: int = 30) -> DataFrame:
    """Directory logins without a call in the last ``days`` days of the data, with their last call's date."""
    last = calls.groupBy("login").agg(F.max("call_date").alias("last_call_date"))
    end = last.agg(F.max("last_call_date")).first()[0]
    agents = directory.select("login", "display_name").join(last, "login", "left")
    recent = F.lit(False) if end is None else F.coalesce(F.col("last_call_date") > F.date_sub(F.lit(end), days), F.lit(False))
    return agents.where(~recent)


def sales_against_lead_mix(calls: DataFrame) -> DataFrame:
    """Per agent: sales next to what the company sells on the same kinds of leads."""
    mix = calls.groupBy("manager", *LEAD_KIND).agg(F.count("*").alias("lines"), F.count_if(is_sale("root_problem")).alias("sales"))
    share = mix.groupBy(*(F.col(c).alias(f"kind_{c}") for c in LEAD_KIND)).agg((F.sum("sales") / F.sum("lines")).alias("share"))
    same = F.lit(True)
    for c in LEAD_KIND:
        same = same & F.col(c).eqNullSafe(F.col(f"kind_{c}"))
    per_agent = mix.where("manager IS NOT NULL").join(share, same).groupBy("manager").agg(
        F.sum("lines").alias("lines"), F.sum("sales").alias("sales"), F.sum(F.col("lines") * F.col("share")).alias("expected_sales")
    )
    return per_agent.withColumn("sales_pct", pct_or_null("sales", "expected_sales"))
