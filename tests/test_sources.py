"""Readers of exported files: header normalising, CSV layouts, rejected exports, directory fallback."""

import os
import tempfile

from callgauge import schema
from callgauge.sources.directory import load_directory
from callgauge.sources.exports import normalize_headers, read_sheet_csv

HEADERS = list(schema.SOURCE_HEADERS)


def write_csv(folder, name, header, rows):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(",".join(f'"{h}"' for h in header) + "\n")
        for r in rows:
            fh.write(",".join("" if v is None else '"' + v.replace('"', '""') + '"' for v in r) + "\n")
    return "file://" + path


def test_normalize_headers(spark):
    raw = spark.createDataFrame([("c1", "u1", "x")], "` Дзвінок ` string, `Менеджер\t` string, `Інше` string")
    assert normalize_headers(raw).columns == ["call_id", "manager", "Інше"]


def test_csv_layouts_union_by_name_and_reject_incomplete(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    # Made-up exports: two column orders (one padded), and one without the hard score column.
    first = HEADERS
    second = list(reversed(HEADERS))
    second[0] = " " + second[0] + " "
    lacking = [h for h in HEADERS if h != "Hard_Бал"]
    row = {h: f"v-{schema.SOURCE_HEADERS[h]}" for h in HEADERS}
    row["Сильні_Сторони"] = "- one\n- two, with \"quotes\""
    files = spark.createDataFrame(
        [
            (1, write_csv(folder, "a.csv", first, [[row[h] for h in first], [row[h] for h in first]]), first),
            (2, write_csv(folder, "b.csv", second, [[row[h.strip()] for h in second]]), second),
            (3, write_csv(folder, "c.csv", lacking, [[row[h] for h in lacking]]), lacking),
        ],
        "export_id long, path string, header array<string>",
    )
    got = read_sheet_csv(spark, files).orderBy("export_id", "sheet_row").collect()
    assert [(r.export_id, r.sheet_row) for r in got] == [(1, 1), (1, 2), (2, 1)]
    for r in got:
        assert r.hard_score == "v-hard_score" and r.call_id == "v-call_id"
        assert r.strengths == "- one\n- two, with \"quotes\""


def test_directory_without_name_column_is_ignored(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([(1, "u1")], "row_no long, username string").write.parquet(
        os.path.join(folder, "staff_directory.parquet")
    )
    assert load_directory(spark, folder).count() == 0
    assert load_directory(spark, os.path.join(folder, "missing")).count() == 0
