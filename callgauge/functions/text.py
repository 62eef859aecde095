"""Text rules of the call reports, as built-in Spark column expressions.

Every function here returns a ``Column`` and runs inside whole-stage codegen;
none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from callgauge import schema

# Unicode white space as Python's str.strip removes it: the Unicode White_Space
# characters plus the four information separators. Spelled out as one character
# class, which Java matches much faster than its Unicode-aware \s.
WHITE_SPACE = r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
_EDGE_SPACE = f"^{WHITE_SPACE}+|{WHITE_SPACE}+$"
_INNER_SPACE = f"{WHITE_SPACE}+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space (tab, no-break and ideographic space included)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def strip_or_null(c: Column | str) -> Column:
    """Strip white space; a value that is then empty becomes NULL."""
    return F.nullif(ustrip(c), F.lit(""))


def short_name(full_name: Column | str) -> Column:
    """Display name from a directory entry.

    Takes the text before the first '/', strips it, and keeps its first two
    words joined by one space; a single word (or nothing) is kept as stripped.
    """
    head = ustrip(F.substring_index(_col(full_name), "/", 1))
    words = F.split(head, _INNER_SPACE)
    return F.when(F.size(words) >= 2, F.concat_ws(" ", words[0], words[1])).otherwise(head)


# Ordered keyword rules that turn a free-text call result into an outcome class.
# The first rule with a contained keyword (in the lower-cased text) wins.
OUTCOME_RULES: list[tuple[tuple[str, ...], str]] = [
    (("viber", "вайбер", "telegram", "телеграм", "месенджер"), "Перехід у месенджер"),
    (("відмов", "скасовано", "немає"), "Відмова"),
    (("думає", "порадить", "вирішує", "замір"), "Клієнт думає"),
    (("передзвон", "зв'яз"), "Домовились передзвонити"),
    (("сервіс", "консультац", "уточнення"), "Сервісний дзвінок"),
    (("оформ", "підтверд", "роботі", "змінено", "скоригов", "продаж", "купив", "успіш"), "Продаж закрито"),
]


def classify_outcome(result: Column | str, rules=OUTCOME_RULES) -> Column:
    """Outcome class of a result text; with no matching keyword, the text itself."""
    text = _col(result)
    low = F.lower(text)
    expr = None
    for keywords, label in rules:
        cond = None
        for k in keywords:
            hit = low.contains(k)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(text)


def is_complaint(tone: Column | str) -> Column:
    """True when the tone starts with the complaint marker (case-sensitive, unstripped)."""
    return F.coalesce(_col(tone).startswith(schema.COMPLAINT_PREFIX), F.lit(False))


# Hard-score bands, best first: (lower bound, label).
SCORE_BANDS: list[tuple[float, str]] = [
    (8.0, "Відмінно"),
    (5.0, "Задовільно"),
    (3.0, "Потребує уваги"),
]
LOWEST_BAND = "Критично"
BAND_LABELS: list[str] = [b for _, b in SCORE_BANDS] + [LOWEST_BAND]


def score_band(hard_score: Column | str) -> Column:
    h = _col(hard_score)
    expr = None
    for bound, label in SCORE_BANDS:
        expr = F.when(h >= bound, label) if expr is None else expr.when(h >= bound, label)
    return expr.otherwise(LOWEST_BAND)


def transfer_verdict(transferred: Column | str, note: Column | str) -> Column:
    """For a transferred call: justified, unjustified or unknown, read from the note."""
    n = _col(note)
    return F.when(
        _col(transferred).eqNullSafe(schema.YES),
        F.when(n.contains(schema.YES), "justified")
        .when(n.contains(schema.NO), "unjustified")
        .otherwise("unknown"),
    )


def objection_verdict(had: Column | str, score: Column | str) -> Column:
    """For a call with objections: handled when the objection score is exactly 2."""
    return F.when(
        _col(had).eqNullSafe(schema.YES),
        F.when(_col(score).eqNullSafe(2.0), "handled").otherwise("mishandled"),
    )


def is_sale(root_problem: Column | str) -> Column:
    """A call is a sale when its root problem is exactly the no-problem value; NULL is a loss."""
    return _col(root_problem).eqNullSafe(schema.SALE)


def severity(root_problem: Column | str, result: Column | str | None = None) -> Column:
    """won, refused or open. With ``result``, a result mentioning a refusal also counts as refused."""
    rp = _col(root_problem)
    refused = F.coalesce(rp.isin(*schema.REFUSAL_CAUSES), F.lit(False))
    if result is not None:
        refused = refused | F.coalesce(_col(result).contains(schema.REFUSAL_WORD), F.lit(False))
    return F.when(is_sale(rp), "won").when(refused, "refused").otherwise("open")


# Bullet marks removed from feedback lines, and whole lines that mean "nothing".
BULLET_MARKS: tuple[str, ...] = ("- ", "* ")
EMPTY_ITEMS: tuple[str, ...] = ("немає", "ні", "-")


def feedback_list(text: Column | str) -> Column:
    """Split a bullet list into clean items, keeping order and repeats; NULL gives an empty array."""
    pieces = F.split(F.coalesce(_col(text), F.lit("")), "\n")

    def clean(x: Column) -> Column:
        out = ustrip(x)
        for mark in BULLET_MARKS:
            out = F.replace(out, F.lit(mark), F.lit(""))
        return out

    cleaned = F.transform(pieces, clean)
    return F.filter(cleaned, lambda x: (x != "") & ~F.lower(x).isin(*EMPTY_ITEMS))
