"""Category values that miss a known one only by letter case or outer white space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgauge import schema
from callgauge.functions.text import is_complaint, ustrip

# The values that the reports compare with, per column.
KNOWN_VALUES: dict[str, tuple[str, ...]] = {
    "intent": ("High", "Medium", "Low"),
    "root_problem": ("Немає", "Менеджер", "Ціна", "Наявність", "Термін поставки", "Процес"),
    "call_type": ("Холодний",),
    "direction": ("Вхідний", "Вихідний"),
    **dict.fromkeys(("next_step", "cross_sell_tried", "transferred", "had_objections"), (schema.YES, schema.NO)),
}
COMPLAINT = "Скарга"


def _resembled(column: str) -> Column:
    """The known value a cell resembles without being it; NULL otherwise."""
    value, plain = F.col(column), F.lower(ustrip(column))
    if column == "tone":
        return F.when(~is_complaint("tone") & plain.startswith(COMPLAINT.lower()), F.lit(COMPLAINT))
    known = KNOWN_VALUES[column]
    return F.coalesce(*(F.when((plain == k.lower()) & ~value.isin(*known), F.lit(k)) for k in known))


def near_miss_category_values(calls: DataFrame) -> DataFrame:
    """Each such value with the known one it resembles and the rows that hold it."""
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), _resembled(c).alias("known_value"))
        for c in (*KNOWN_VALUES, "tone") if c in calls.columns
    ])
    return (
        calls.select(F.explode(cells).alias("c"))
        .where(F.col("c.known_value").isNotNull())
        .groupBy("c.column_name", "c.value", "c.known_value")
        .agg(F.count("*").alias("lines"))
    )
