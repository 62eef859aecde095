"""The ingestion jobs over folders of export files; headers, rows and files are made up for the test."""

import csv
import datetime as dt
import zipfile

import pytest

from callgauge import schema
from callgauge.plans import exports

SHEET = [*schema.SOURCE_HEADERS][::-1]
BOOK = [" Дзвінок ", "Дата", "Менеджер"]
LOG = [
    (1, 10, "sheet", "first +1.csv", "complete", dt.datetime(2024, 1, 1), SHEET),
    (2, 11, "sheet", "second.csv", "complete", dt.datetime(2024, 1, 2), SHEET),
    (3, 12, "sheet", "bare.csv", "complete", dt.datetime(2024, 1, 3), SHEET),
    (4, 12, "workbook", "report.xlsx", "complete", dt.datetime(2024, 1, 3, 1), BOOK),
    (5, 13, "sheet", "lost.csv", "error", dt.datetime(2024, 1, 4), None),
]


def write_sheet(path, call_ids):
    with open(path, "w", newline="", encoding="utf-8") as f:
        csv.writer(f, quoting=csv.QUOTE_ALL).writerows([SHEET, *([call_id if h == "Дзвінок" else f"{h}\nx" for h in SHEET] for call_id in call_ids)])


def write_workbook(path, rows):
    cells = "".join(f"<row>{''.join(f'<c t=\"inlineStr\"><is><t>{v}</t></is></c>' for v in row)}</row>" for row in rows)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>{cells}</sheetData></worksheet>')


@pytest.fixture()
def folders(spark, tmp_path):
    data, files = tmp_path / "data", tmp_path / "files"
    files.mkdir()
    log = spark.createDataFrame(LOG, "export_id long, refresh_id long, source string, file_name string, status string, started_at timestamp_ntz, header array<string>")
    log.write.parquet(f"{data}/export_batches.parquet")
    write_sheet(files / "first +1.csv", ["a", "b", "b"])
    write_sheet(files / "bare.csv", [])
    write_workbook(files / "report.xlsx", [BOOK, ["w", "45321.5", "u1"]])
    return str(data), files


def test_staging_reads_the_files(spark, folders):
    data, files = folders
    write_sheet(files / "second.csv", ["c"])
    staged = exports.ingest_sheet_exports(spark, data, str(files)).orderBy("export_id", "sheet_row").collect()
    assert [(r.export_id, r.sheet_row, r.call_id) for r in staged] == [(1, 1, "a"), (1, 2, "b"), (1, 3, "b"), (2, 1, "c")]
    assert all(r.review == "Оцінка_Роботи_Менеджера\nx" for r in staged)
    (row,) = exports.ingest_workbook_reports(spark, data, str(files)).collect()
    assert (row.export_id, row.call_id, row.manager, row.review, str(row.call_ts)) == (4, "w", "u1", None, "2024-01-30 12:00:00")


def test_loading_reads_each_file_once(spark, folders, tmp_path):
    data, files = folders

    def load():
        rows = exports.load_new_exports(spark, data, f"{tmp_path}/table", str(files)).collect()
        return {r.export_id: (r.outcome, r.lines, r.replaced) for r in rows}

    first = load()
    assert first == {1: ("read", 3, 0), 2: ("empty", 0, 0), 3: ("empty", 0, 0), 4: ("read", 1, 0), 5: ("failed", 0, 0)}
    write_sheet(files / "second.csv", ["b", "c"])  # arrives late
    write_sheet(files / "first +1.csv", ["changed after it was loaded"])
    assert load() == first | {2: ("read", 2, 2)}


def test_exports_without_lines_are_logged(spark, folders, caplog):
    data, _ = folders
    spark.createDataFrame([(1, 1)], "export_id long, sheet_row long").write.parquet(f"{data}/call_sheet_rows.parquet")
    spark.createDataFrame([(4, 1)], "export_id long, sheet_row long").write.parquet(f"{data}/workbook_rows.parquet")
    rows = {r.refresh_id: r.source_used for r in exports.assemble_calls_with_fallback(spark, data).collect()}
    assert rows == {10: "sheet", 11: None, 12: "workbook", 13: None}
    assert "export 2 ended as complete without lines" in caplog.text and "export 5 ended as error" in caplog.text
    assert "export 1 " not in caplog.text
