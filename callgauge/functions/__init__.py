"""Column expressions shared by every report: text rules, number and date parsing, ratios."""

from callgauge.functions.numbers import (
    parse_call_date,
    parse_cell_timestamp,
    parse_number,
    pct,
    pct_or_null,
    round_tenth,
    rounded_pct,
)
from callgauge.functions.text import (
    classify_outcome,
    feedback_list,
    is_complaint,
    is_sale,
    objection_verdict,
    score_band,
    severity,
    short_name,
    strip_or_null,
    transfer_verdict,
    ustrip,
)

__all__ = [
    "classify_outcome", "feedback_list", "is_complaint", "is_sale", "objection_verdict",
    "parse_call_date", "parse_cell_timestamp", "parse_number", "pct", "pct_or_null",
    "round_tenth", "rounded_pct", "score_band", "severity", "short_name", "strip_or_null",
    "transfer_verdict", "ustrip",
]
