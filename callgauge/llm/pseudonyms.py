"""Consistent pseudonyms for personal numbers, dates and addresses in texts.

A validated value is read as a number within its format's range and moved by a keyed
Feistel permutation of that range. The result has the same format and is valid again,
different values stay different, and equal values get equal pseudonyms in every
document. Only Spark expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

_NAME = r"[A-Za-z0-9._%+-]"
_HOST = r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
#: A name starts where no name character stands before it, or where the value before it ended, so a long run of letters is read once.
_EMAIL = rf"(?:\G|(?<!{_NAME})){_NAME}++{_HOST}"
_EMAIL_NEXT = rf"{_NAME}{{1,256}}+{_HOST}"
_PHONE = r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)"
_ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\.?\d)"
_SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
_DATE = r"(?<![\d.-])(?:\d{4}-\d{2}-\d{2}|\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4})(?![\d-])"
#: Numbers side by side, up to another kind of value; a card may be any of them or several.
_NUMBERS = rf"(?<![\d.+-])(?=\d(?:[ -]?\d){{12}})\d++(?:[ -](?!{_EMAIL_NEXT}|{_ADDRESS}|{_SOCIAL}|{_DATE})\d++)*+(?:-(?!\d))?"
PERSONAL = "|".join((_EMAIL, _PHONE, _ADDRESS, _SOCIAL, _DATE, _NUMBERS))

_ONE_NUMBER = r"[ -]?\d+(?:-(?!\d))?"
#: How card numbers are printed, in order of preference: the longest looks like a shorter one with its security code.
_CARDS = tuple(
    rf"^[ -]?({'|'.join(shapes)})(?!\d|-(?!\d))"
    for shapes in (
        [r"\d{13,19}", *(sep.join(rf"\d{{{n}}}" for n in sizes) for sizes in ((4, 4, 4, 4), (4, 6, 5), (4, 6, 4)) for sep in " -")],
        [sep.join(rf"\d{{{n}}}" for n in (4, 4, 4, 4, 3)) for sep in " -"],
    )
)

#: Calling codes of one and two digits; all others have three.
_CALLING_CODE = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

#: The Gregorian calendar repeats after 400 years of 189 * 773 days.
CALENDAR = (189, 773)


def permuted(number: Column, left: int | Column, right: int | Column, key: str, kind: str) -> Column:
    """A keyed permutation of the numbers below ``left * right``."""
    left, right = (F.lit(x).cast("long") if isinstance(x, int) else x for x in (left, right))
    start = F.struct(F.floor(number / right).cast("long").alias("a"), F.pmod(number, right).alias("b"))

    def keyed(turn: Column, half: Column) -> Column:
        return F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), turn, half), 256), 1, 15), 16, 10).cast("long")

    def swap(s: Column, turn: Column) -> Column:
        even = F.struct(F.pmod(s["a"] + keyed(turn, s["b"]), left).alias("a"), s["b"].alias("b"))
        odd = F.struct(s["a"].alias("a"), F.pmod(s["b"] + keyed(turn, s["a"]), right).alias("b"))
        return F.when(turn % 2 == 0, even).otherwise(odd)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, swap, lambda s: s["a"] * right + s["b"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"[^0-9]", "")


def _refilled(template: Column, digits: Column) -> Column:
    """``template`` with its digits replaced in order."""
    return F.array_join(
        F.transform(
            F.sequence(F.lit(1), F.length(template)),
            lambda i: F.when(F.substring(template, i, F.lit(1)).rlike("[0-9]"), F.substring(digits, F.length(_digits(F.substring(template, F.lit(1), i))), F.lit(1))).otherwise(F.substring(template, i, F.lit(1))),
        ),
        "",
    )


def _padded(number: Column, size: Column) -> Column:
    return F.lpad(number.cast("string"), size, F.lit("0"))


def _halves(size: Column) -> tuple[Column, Column]:
    """Two near-equal powers of ten that make up numbers of ``size`` digits."""
    half = F.floor(size / 2)
    return F.pow(F.lit(10), half).cast("long"), F.pow(F.lit(10), size - half).cast("long")


def _checks_out(digits: Column) -> Column:
    """Whether the last digit is the Luhn check digit of the others."""
    return F.call_function("luhn_check", digits)


def _card(value: Column, key: str) -> Column:
    digits = _digits(value)
    size = F.length(digits) - 1
    body = _padded(permuted(F.substring(digits, F.lit(1), size).cast("long"), *_halves(size), key, "card"), size)
    check = F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(body, d.cast("string"))), _checks_out)
    return _refilled(value, F.get(check, F.lit(0)))


def _cards(numbers: Column, key: str) -> Column:
    """Numbers side by side with the cards among them replaced, and how many were; null without any.

    Short numbers next to a card, such as its expiry date, aren't part of it. A card in
    unusual groups is only told from its neighbours when it has none.
    """

    def replaced_in(groups: Column) -> Column:
        def card_at(i: Column) -> Column:
            ahead = F.array_join(F.slice(groups, i + 1, F.lit(5)), "")
            return F.coalesce(*(F.when(_checks_out(_digits(card)), card) for card in (F.regexp_extract(ahead, shape, 1) for shape in _CARDS)))

        def joined(first: Column, end: Column) -> Column:
            return F.array_join(F.slice(groups, first + 1, end - first), "")

        def replaced(s: Column, card: Column) -> Column:
            before = F.concat(s["text"], joined(s["end"], card["at"]), F.regexp_extract(F.get(groups, card["at"]), "^[ -]?", 0))
            end = card["at"] + F.size(F.split(card["value"], "[ -]"))
            return F.when(card["at"] >= s["end"], F.struct(F.concat(before, _card(card["value"], key)).alias("text"), end.alias("end"), (s["n"] + 1).alias("n"))).otherwise(s)

        places = F.transform(F.sequence(F.lit(0), F.size(groups) - 1), lambda i: F.struct(i.alias("at"), card_at(i).alias("value")))
        digits = _digits(numbers)
        whole = F.when(F.length(digits).between(13, 19) & ~numbers.endswith("-") & _checks_out(digits), numbers)
        # The whole comes last, so it counts only when nothing before it did.
        found = F.filter(F.concat(places, F.array(F.struct(F.lit(0).alias("at"), whole.alias("value")))), lambda card: card["value"].isNotNull())
        start = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(found, start, replaced, lambda s: F.when(s["n"] > 0, F.struct(F.concat(s["text"], joined(s["end"], F.size(groups))).alias("text"), s["n"].alias("n"))))

    # The lambda keeps the groups from being cut anew for each of them.
    split = F.array(F.regexp_extract_all(numbers, F.lit(_ONE_NUMBER), F.lit(0)))
    return F.get(F.transform(split, replaced_in), F.lit(0))


def _counted(name: Column) -> Column:
    return F.get(F.filter(F.array(F.struct(name.alias("text"), F.lit(1).alias("n"))), lambda x: x["text"].isNotNull()), F.lit(0))


def _phone(value: Column, key: str) -> Column:
    """The country's calling code stays; it is told by the digits alone, so every spelling of a number moves alike."""
    digits = _digits(value)
    country = F.regexp_extract(digits, _CALLING_CODE, 0)
    rest = F.substring(digits, F.length(country) + 1, F.length(digits))
    size = F.length(rest)
    return _refilled(value, F.concat(country, _padded(permuted(rest.cast("long"), *_halves(size), key, "phone"), size)))


def _address(value: Column, key: str) -> Column:
    number = F.aggregate(F.split(value, r"\."), F.lit(0).cast("long"), lambda a, part: a * 256 + part.cast("long"))
    moved = permuted(number, 1 << 16, 1 << 16, key, "address")
    return F.concat_ws(".", *(F.pmod(F.floor(moved / (1 << shift)), F.lit(256)).cast("string") for shift in (24, 16, 8, 0)))


def _social(value: Column, key: str) -> Column:
    """Areas 000, 666 and 900 up, group 00 and serial 0000 are never issued."""
    area, group, serial = (F.get(F.split(value, "-"), F.lit(k)).cast("long") for k in range(3))
    valid = (area > 0) & (area != 666) & (area < 900) & (group > 0) & (serial > 0)
    moved = permuted(((area - 1 - (area > 666).cast("int")) * 99 + group - 1) * 9999 + serial - 1, 898 * 99, 9999, key, "social")
    place = F.floor(moved / (99 * 9999))
    parts = (place + 1 + (place >= 665).cast("int"), F.pmod(F.floor(moved / 9999), F.lit(99)) + 1, F.pmod(moved, F.lit(9999)) + 1)
    return F.when(valid, F.concat_ws("-", *(_padded(p, F.lit(n)) for p, n in zip(parts, (3, 2, 4)))))


def _date(value: Column, key: str) -> Column:
    """A valid date moves within its own 400 years, 1800 to 2199 for present ones."""
    result = F.lit(None).cast("string")
    for shape, pattern in ((r"^\d{4}-", "yyyy-MM-dd"), (r"^\d\d\.", "dd.MM.yyyy"), (r"^\d\d/", "dd/MM/yyyy")):
        day = F.unix_date(F.try_to_date(value, pattern)) - F.unix_date(F.lit("1800-01-01").cast("date"))
        days = CALENDAR[0] * CALENDAR[1]
        moved = permuted(F.pmod(day, F.lit(days)).cast("long"), *CALENDAR, key, "date")
        shifted = F.date_from_unix_date((moved + F.floor(day / days) * days + F.unix_date(F.lit("1800-01-01").cast("date"))).cast("int"))
        result = F.when(value.rlike(shape), F.date_format(shifted, pattern)).otherwise(result)
    return result


def _email(value: Column, key: str) -> Column:
    """Names have no numeric range, so a keyed digest takes the place of the part before the @."""
    parts = F.split(F.lower(value), "@")
    return F.concat(F.lit("p"), F.substring(F.sha2(F.concat(F.lit(f"{key}|email|"), F.lower(value)), 256), 1, 15), F.lit("@"), F.get(parts, F.lit(1)))


def pseudonym(value: Column, key: str) -> Column:
    """What takes the place of a match of ``PERSONAL``, and how many values that replaces; null when none passes its format's validation."""
    single = (
        F.when(value.contains("@"), _email(value, key))
        .when(value.startswith("+"), _phone(value, key))
        .when(value.rlike(f"^{_ADDRESS}$"), _address(value, key))
        .when(value.rlike(f"^{_SOCIAL}$"), _social(value, key))
        .when(value.rlike(f"^{_DATE}$"), _date(value, key))
    )
    return F.when(value.rlike(f"[@+]|^(?:{_ADDRESS}|{_SOCIAL}|{_DATE})$"), _counted(single)).otherwise(_cards(value, key))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Per document its text with every personal value replaced, and how many were.

    Values that fail validation stay (a card number's check digit, a date that doesn't
    exist). A null text stays null with no replacements. Repeated rows stay.
    """
    text = F.col("text")
    candidate = text.rlike("[0-9@]")
    found = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "text",
        F.when(candidate, F.regexp_extract_all("text", F.lit(PERSONAL), F.lit(0))).alias("values"),
    )
    named = found.withColumn("names", F.when(F.size("values") > 0, F.transform("values", lambda v: pseudonym(v, key))))
    gaps = F.split("text", PERSONAL)
    rebuilt = F.concat(
        F.get(gaps, F.lit(0)),
        F.array_join(F.zip_with(F.zip_with("values", "names", lambda v, n: F.coalesce(n["text"], v)), F.slice(gaps, F.lit(2), F.greatest(F.size(gaps) - 1, F.lit(0))), lambda v, gap: F.concat(v, gap)), ""),
    )
    return named.select(
        "doc_id",
        F.when(F.size("names") > 0, rebuilt).otherwise(F.col("text")).alias("text"),
        F.coalesce(F.aggregate("names", F.lit(0), lambda total, n: total + F.coalesce(n["n"], F.lit(0))), F.lit(0)).cast("long").alias("n_replaced"),
    )
