"""Workbook reports, exported in place of a sheet export that failed or came out empty.

A workbook row holds the same text columns as a sheet line except the result
title and the advice. Its date cell is either text or a spreadsheet day serial.
``read_xlsx_reports`` decodes the first sheet of .xlsx files on the executors
(one file per task) with the standard library's zip and XML readers.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from callgauge import schema
from callgauge.functions.numbers import parse_cell_timestamp
from callgauge.sources.exports import exported_files


def ingest_workbook_reports(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Staged workbook rows of complete exports, with the date cell read as a timestamp."""
    complete = batches.where(F.col("status") == "complete").select("export_id")
    cols = [c for c in schema.WORKBOOK_COLUMNS if c != "call_date" and c in rows.columns]
    return rows.join(complete, "export_id", "left_semi").select(
        "export_id", "sheet_row", parse_cell_timestamp("call_date").alias("call_ts"), *cols
    )


# --- XLSX decoding -----------------------------------------------------------------

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")
# Characters that XML cannot carry literally are stored as _xHHHH_ escapes.
_OOXML_ESCAPE = re.compile(r"_x([0-9A-Fa-f]{4})_")


def _unescape(text: str) -> str:
    return _OOXML_ESCAPE.sub(lambda m: chr(int(m.group(1), 16)), text)


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    try:
        wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
        first = wb.find("m:sheets/m:sheet", _NS)
        rid = first.get(_REL_NS)
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        for rel in rels:
            if rel.get("Id") == rid:
                target = rel.get("Target").lstrip("/")
                return target if target.startswith("xl/") else f"xl/{target}"
    except KeyError:
        pass
    return "xl/worksheets/sheet1.xml"


def decode_xlsx(content: bytes) -> list[list[str | None]]:
    """Cell texts of the first worksheet, row by row, sparse cells filled with None.

    Shared strings, inline strings and plain values are returned as text;
    numeric cells keep their stored decimal text (dates stay day serials).
    """
    z = zipfile.ZipFile(io.BytesIO(content))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in z.namelist():
        for si in ElementTree.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", _NS):
            shared.append(_unescape("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t"))))
    sheet = ElementTree.fromstring(z.read(_first_sheet_path(z)))
    out: list[list[str | None]] = []
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        cells: dict[int, str | None] = {}
        for c in row.findall("m:c", _NS):
            ref = _CELL_REF.match(c.get("r", ""))
            idx = _column_index(ref.group(1)) if ref else len(cells)
            kind = c.get("t")
            if kind == "inlineStr":
                is_ = c.find("m:is", _NS)
                value = _unescape("".join(t.text or "" for t in is_.iter(f"{{{_NS['m']}}}t"))) if is_ is not None else None
            else:
                v = c.find("m:v", _NS)
                value = v.text if v is not None else None
                if kind == "s" and value is not None:
                    value = shared[int(value)]
            cells[idx] = value
        width = max(cells) + 1 if cells else 0
        out.append([cells.get(i) for i in range(width)])
    return out


def read_xlsx_reports(spark: SparkSession, paths: list[str], header: list[str]) -> DataFrame:
    """Read the first sheet of every workbook into rows of text, one file per task.

    ``header`` is the expected column layout (taken from the first workbook or
    the export log), because the output schema must be known up front. Each
    file's own header row is mapped to column names by stripping and matching
    the source headers; unknown headers are dropped and missing columns are NULL.
    Output: file path, 1-based data row number, then the mapped columns.
    """
    # The decoder runs in Python workers: ship this module's functions by value so
    # executors need no installed copy of the package, and capture plain data only.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    headers = dict(schema.SOURCE_HEADERS)
    columns = [headers.get(h.strip()) for h in header]
    names = [c for c in columns if c]
    out_schema = StructType(
        [StructField("path", StringType()), StructField("sheet_row", LongType())]
        + [StructField(c, StringType()) for c in names]
    )

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                grid = decode_xlsx(bytes(content))
                if not grid:
                    continue
                file_cols = [headers.get((h or "").strip()) for h in grid[0]]
                records = []
                for i, cells in enumerate(grid[1:], start=1):
                    rec = {c: None for c in names}
                    for j, col in enumerate(file_cols):
                        if col in rec and j < len(cells):
                            rec[col] = cells[j]
                    rec["path"] = path
                    rec["sheet_row"] = i
                    records.append(rec)
                yield pd.DataFrame.from_records(records, columns=["path", "sheet_row", *names])

    files = spark.read.format("binaryFile").load(paths).select("path", "content")
    # Spread whole files over tasks; a workbook is decoded by exactly one task.
    return files.repartition("path").mapInPandas(decode, out_schema)


def read_workbook_files(spark: SparkSession, batches: DataFrame, folder: str) -> DataFrame:
    """The rows of the workbook exports of ``batches``, decoded from their files in ``folder``."""
    files = exported_files(spark, batches.where("source = 'workbook'"), folder).select("export_id", "path")
    paths = [row["path"] for row in files.collect()]
    if not paths:
        return spark.createDataFrame([], ", ".join(["export_id long", "sheet_row long", *(f"{c} string" for c in schema.WORKBOOK_COLUMNS)]))
    headers = [header for header, column in schema.SOURCE_HEADERS.items() if column in schema.WORKBOOK_COLUMNS]
    return read_xlsx_reports(spark, paths, headers).join(files, "path").select("export_id", "sheet_row", *schema.WORKBOOK_COLUMNS)
