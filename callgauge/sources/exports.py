"""Sheet exports: header checks and the staged table of raw call lines.

Each refresh cycle exports the calls sheet. An export's header may be padded
with white space, reordered, or carry an unknown or misspelt column; a line of
an export keeps its values as text. Staging keeps every delivered line of a
usable, complete sheet export, unchanged, keyed by (export_id, sheet_row).
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from callgauge import schema
from callgauge.functions.text import ustrip

log = logging.getLogger(__name__)


def header_map() -> Column:
    """Literal map from source header to column name."""
    pairs = []
    for header, name in schema.SOURCE_HEADERS.items():
        pairs += [F.lit(header), F.lit(name)]
    return F.create_map(*pairs)


def column_for_header(raw_header: Column) -> Column:
    """Column name a raw header stands for after stripping; NULL for unknown or misspelt headers."""
    return F.try_element_at(header_map(), ustrip(raw_header))


def normalize_headers(raw: DataFrame) -> DataFrame:
    """Rename the columns of a raw export read with its source headers to column names.

    Headers are stripped of Unicode white space and matched exactly; unknown
    headers are kept under their stripped text.
    """
    names = []
    for h in raw.columns:
        stripped = h.strip()
        names.append(schema.SOURCE_HEADERS.get(stripped, stripped))
    return raw.toDF(*names)


def normalize_export_headers(batches: DataFrame) -> DataFrame:
    """One row per export and header position (1-based) with the column it maps to."""
    return (
        batches.where(F.col("header").isNotNull())
        .select("export_id", F.posexplode("header").alias("pos", "raw_header"))
        .select(
            "export_id",
            (F.col("pos") + 1).cast("int").alias("position"),
            "raw_header",
            column_for_header(F.col("raw_header")).alias("column_name"),
        )
    )


def check_required_columns(batches: DataFrame) -> DataFrame:
    """Per export with a header: missing required columns, unknown headers, usable flag.

    Works on the header array of each export row, so no shuffle is needed. An
    unknown header maps to NULL, which makes ``array_contains`` NULL for every
    column that isn't there.
    """
    mapped = F.transform("header", column_for_header)
    stripped = F.transform("header", ustrip)
    required = F.array(*[F.lit(c) for c in schema.REQUIRED_COLUMNS])
    out = batches.where(F.col("header").isNotNull()).select(
        "export_id",
        "source",
        F.filter(required, lambda r: ~F.coalesce(F.array_contains(mapped, r), F.lit(False))).alias("missing_required"),
        F.filter(stripped, lambda h: F.try_element_at(header_map(), h).isNull()).alias("unknown_headers"),
    )
    return out.withColumn("usable", F.size("missing_required") == 0)


def usable_sheet_exports(batches: DataFrame) -> DataFrame:
    """Complete sheet exports whose header carries every required column."""
    checked = check_required_columns(batches).where("usable").select("export_id")
    return (
        batches.where((F.col("source") == "sheet") & (F.col("status") == "complete"))
        .select("export_id", "started_at", "file_name")
        .join(checked, "export_id", "left_semi")
    )


def log_unusable_exports(batches: DataFrame) -> None:
    """Warn of every sheet export that is rejected, with the names of its missing columns."""
    rejected = check_required_columns(batches).where((F.col("source") == "sheet") & ~F.col("usable"))
    for row in rejected.select("export_id", "missing_required").toLocalIterator():
        log.warning("export %s rejected: missing required columns %s", row["export_id"], ", ".join(row["missing_required"]))


def ingest_sheet_exports(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """Staged raw lines of usable complete sheet exports, values unchanged.

    Lines pasted twice stay twice and superseded versions stay; versions are
    chosen later, in cleaning. The export table is small next to the lines, so
    the join is left to the planner, which broadcasts it when its measured size
    is under the broadcast threshold and shuffles otherwise.
    """
    exports = usable_sheet_exports(batches)
    cols = [c for c in schema.TEXT_COLUMNS if c in lines.columns]
    return lines.join(exports, "export_id", "inner").select(
        "export_id", "sheet_row", "started_at", "file_name", *cols
    )


def complete_sheet_lines(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """All lines of complete sheet exports, with the export's start time."""
    exports = batches.where((F.col("source") == "sheet") & (F.col("status") == "complete")).select(
        "export_id", "started_at"
    )
    return lines.join(exports, "export_id", "inner")


def validate_export_counts(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """Complete sheet exports whose claimed line count is NULL or differs from the lines delivered."""
    delivered = lines.groupBy("export_id").agg(F.count("*").alias("delivered"))
    exports = batches.where((F.col("source") == "sheet") & (F.col("status") == "complete")).select(
        "export_id", "file_name", F.col("row_count").alias("claimed")
    )
    return (
        exports.join(delivered, "export_id", "left")
        .select(
            "export_id",
            "file_name",
            "claimed",
            F.coalesce("delivered", F.lit(0)).cast("long").alias("delivered"),
        )
        .where(F.col("claimed").isNull() | (F.col("claimed") != F.col("delivered")))
        .withColumn("missing", F.col("claimed") - F.col("delivered"))
    )


def _plain_path(path: Column) -> Column:
    """Local files are written with one slash or three."""
    return F.regexp_replace(path, "^file:/+", "file:/")


def exported_files(spark: SparkSession, batches: DataFrame, folder: str) -> DataFrame:
    """(export_id, path, header) of the complete exports of ``batches`` whose file lies in ``folder``."""
    # Only the names are read here, not the contents.
    found = spark.read.format("binaryFile").load(folder).select("path", F.element_at(F.split("path", "/"), -1).alias("file_name"))
    return batches.where("status = 'complete'").select("export_id", "header", "file_name").join(found, "file_name").select("export_id", "path", "header")


def read_sheet_files(spark: SparkSession, batches: DataFrame, folder: str) -> DataFrame:
    """The raw lines of the sheet exports of ``batches``, read from their CSV files in ``folder``."""
    files = exported_files(spark, batches.where("source = 'sheet'"), folder)
    if files.join(check_required_columns(batches).where("usable"), "export_id", "left_semi").isEmpty():
        return spark.createDataFrame([], ", ".join(["export_id long", "sheet_row long", *(f"{c} string" for c in schema.TEXT_COLUMNS)]))
    return read_sheet_csv(spark, files)


def read_sheet_csv(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Read CSV sheet exports, each with its own header, into raw lines keyed by (export_id, sheet_row).

    ``files`` lists ``export_id``, ``path`` and ``header`` (the export's raw
    header, as in the export log). Spark's CSV reader maps columns by position,
    so exports are grouped by header layout; each layout is read with its own
    schema (stripped headers mapped to column names, unknown headers kept under
    a placeholder and dropped) and the layouts are unioned by name. Values stay
    text. Feedback cells hold line breaks, so files are read whole (multiLine);
    a file is one export and is read by one task, and ``sheet_row`` numbers its
    lines in file order. Spark reports file names URL-encoded, so they are decoded
    before lines are matched to their export.
    """
    checked = check_required_columns(files.select("export_id", "header", F.lit("sheet").alias("source")))
    log_unusable_exports(files.select("export_id", "header", F.lit("sheet").alias("source")))
    usable = files.join(checked.where("usable").select("export_id"), "export_id", "left_semi")
    # Distinct header layouts are few (one per sheet template), whatever the data volume.
    layouts = [r["header"] for r in usable.select("header").distinct().collect()]
    parts = []
    for header in layouts:
        names = []
        for i, h in enumerate(header):
            name = schema.SOURCE_HEADERS.get(h.strip())
            names.append(name if name and name not in names else f"_unknown_{i}")
        csv_schema = StructType([StructField(n, StringType()) for n in names])
        paths = [r["path"] for r in usable.where(F.col("header") == F.lit(header)).select("path").collect()]
        df = (
            spark.read.schema(csv_schema)
            .option("header", True)
            .option("multiLine", True)
            .option("escape", '"')
            .option("mode", "FAILFAST")
            .csv(paths)
            .withColumn("path", _plain_path(F.url_decode(F.replace(F.input_file_name(), F.lit("+"), F.lit("%2B")))))
            .withColumn("_pos", F.monotonically_increasing_id())
        )
        parts.append(df.drop(*[n for n in names if n.startswith("_unknown_")]))
    if not parts:
        raise ValueError("no usable sheet export to read")
    lines = parts[0]
    for p in parts[1:]:
        lines = lines.unionByName(p, allowMissingColumns=True)
    for c in schema.TEXT_COLUMNS:
        if c not in lines.columns:
            lines = lines.withColumn(c, F.lit(None).cast("string"))
    in_file = Window.partitionBy("path").orderBy("_pos")
    keyed = lines.join(usable.select("export_id", _plain_path(F.col("path")).alias("path")), "path")
    return keyed.select(
        "export_id",
        F.row_number().over(in_file).cast("long").alias("sheet_row"),
        *schema.TEXT_COLUMNS,
    )
