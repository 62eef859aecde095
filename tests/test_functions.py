"""Scalar rules: parsing, names, outcome classes, verdicts and feedback items."""

import datetime as dt

from pyspark.sql import functions as F

from callgauge.functions import (
    classify_outcome,
    feedback_list,
    is_complaint,
    parse_call_date,
    parse_cell_timestamp,
    parse_number,
    rounded_pct,
    score_band,
    severity,
    short_name,
    transfer_verdict,
    ustrip,
)


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_parse_call_date(spark):
    got = one_column(spark, ["2024-01-03 10:00:00", "03.04.2024", "31.02.2024", "2024-13-01", "00.00.0000",
                             "", None, " 2024-01-03", "2024-1-3", "03.04.2024 23:59:59", "03.04.2024 25:00:00"],
                     parse_call_date)
    assert got == [dt.date(2024, 1, 3), dt.date(2024, 4, 3), None, None, None, None, None, None, None,
                   dt.date(2024, 4, 3), None]


def test_parse_number(spark):
    got = one_column(spark, [" 7 ", "1e1", "7,5", "1d", "NaN", "8/10", "", "inf", "7.", ".5", "+2", " 8.5　", "٣"],
                     parse_number)
    assert got == [7.0, 10.0, None, None, None, None, None, None, 7.0, 0.5, 2.0, 8.5, None]


def test_strip_unicode_white_space(spark):
    got = one_column(spark, ["\t u1 ", "　u2 ", "u3", "  "], ustrip)
    assert got == ["u1", "u2", "u3", ""]


def test_short_name(spark):
    got = one_column(spark, ["Aa  Bb Cc / Dd", " Solo / Dd", "/ Dd", "Aa Bb/Dept/role", None, ""], short_name)
    assert got == ["Aa Bb", "Solo", "", "Aa Bb", None, ""]


def test_classify_outcome(spark):
    got = one_column(spark, ["Продаж у Viber", "Немає питань", "Неуспішно", "На зв'язку", "На зв’язку", None, "Інше"],
                     classify_outcome)
    assert got == ["Перехід у месенджер", "Відмова", "Продаж закрито", "Домовились передзвонити", "На зв’язку",
                   None, "Інше"]


def test_is_complaint(spark):
    assert one_column(spark, ["Скарга: тон", "скарга", " Скарга", None], is_complaint) == [True, False, False, False]


def test_score_band(spark):
    got = one_column(spark, [8.0, 5.0, 3.0, 2.99, 10.0, 0.0], score_band, "double")
    assert got == ["Відмінно", "Задовільно", "Потребує уваги", "Критично", "Відмінно", "Критично"]


def test_transfer_verdict(spark):
    df = spark.createDataFrame(
        [(1, "Так", "Ні. Також довго"), (2, "Так", "Ні, зайве"), (3, "Так", "так"), (4, "Так", None),
         (5, "Ні", "Так"), (6, None, "Так")],
        "i int, t string, n string",
    )
    got = [r[0] for r in df.orderBy("i").select(transfer_verdict("t", "n")).collect()]
    assert got == ["justified", "unjustified", "unknown", "unknown", None, None]


def test_severity(spark):
    df = spark.createDataFrame(
        [(1, "Немає", "Відмова"), (2, "Ціна", None), (3, "Інше", "Відмова клієнта"), (4, None, None), (5, " Немає", None)],
        "i int, rp string, r string",
    )
    rows = df.orderBy("i").select(severity("rp", "r"), severity("rp")).collect()
    assert [tuple(r) for r in rows] == [("won", "won"), ("refused", "refused"), ("refused", "open"),
                                        ("open", "open"), ("open", "open")]


def test_feedback_list(spark):
    got = one_column(spark, ["- a\r\n\n* b", "a - b", "- Немає\n-", None, "НІ", "• x\n• x"], feedback_list)
    assert got == [["a", "b"], ["a b"], [], [], [], ["• x", "• x"]]


def test_rounded_pct(spark):
    df = spark.createDataFrame([(1, 1, 16), (2, 17, 2000), (3, 1, 0), (4, 1, 8)], "i int, p long, w long")
    got = [r[0] for r in df.orderBy("i").select(rounded_pct("p", "w")).collect()]
    assert got == [6.2, 0.8, None, 12.5]


def test_cell_timestamp(spark):
    # 45292 is 2024-01-01 as a day serial.
    got = one_column(spark, ["2024-01-15 11:17:04", "45329", "45329.5", "45321.4375", "n/a", None, "-1"],
                     parse_cell_timestamp)
    assert got == [dt.datetime(2024, 1, 15, 11, 17, 4), dt.datetime(2024, 2, 7), dt.datetime(2024, 2, 7, 12),
                   dt.datetime(2024, 1, 30, 10, 30), None, None, None]


def test_version_key_orders_by_time_then_export(spark):
    from callgauge.functions.numbers import export_of_version, version_key

    rows = [
        (dt.datetime(2024, 1, 9, 20, 30, 0, 13707), 4000000000002),
        (dt.datetime(2024, 1, 9, 20, 30, 0, 13707), 4000000000001),
        (dt.datetime(1, 1, 1), -(2**63)),
        (dt.datetime(9999, 12, 31, 23, 59, 59, 999999), 2**63 - 1),
        (dt.datetime(2024, 1, 9, 20, 30, 0, 13708), 1),
        (dt.datetime(2023, 1, 1), 5),
    ]
    df = spark.createDataFrame(rows, "started_at timestamp_ntz, export_id long")
    keyed = df.select("started_at", "export_id", version_key("started_at", "export_id").alias("k"))
    got = [(r.started_at, r.export_id) for r in keyed.orderBy("k").collect()]
    assert got == sorted(rows)
    assert all(r[0] == r[1] for r in keyed.select(export_of_version("k"), "export_id").collect())
