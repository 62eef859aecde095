"""Keep the current call table, daily totals and complaint alerts up to date as exports arrive.

Exports land as Parquet files of raw sheet lines in a landing folder, every export's lines
inside one file. A Structured Streaming query reads the folder in order and loads each
micro-batch of waiting exports into a ``CallTable``, which takes in each export once. So a
replayed batch changes nothing, and a stop at any point loses nothing.

Complaint alerts need no state: each complaint line is appended once through
the file sink, whose commit log makes the output exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from callgauge.functions.numbers import parse_call_date
from callgauge.functions.text import is_complaint, strip_or_null, ustrip
from callgauge.sources.call_table import CallTable

#: Micro-batches that a long backlog of exports is taken in.
BACKLOG_BATCHES = 8


def batch_size(waiting: DataFrame) -> int:
    """How many export files a micro-batch takes at most: 32, or more where a long backlog waits.

    A load takes some seconds however few lines it brings, and looks for its calls among all
    earlier versions. So the number of loads must not grow with the backlog.
    """
    exports = waiting.where("source = 'sheet' AND status = 'complete'").count()
    return max(32, -(-exports // BACKLOG_BATCHES))


def merge_batch(raw: DataFrame, batches: DataFrame, table: CallTable) -> None:
    """Load the exports whose lines are in one micro-batch, reading their many small files once."""
    raw = raw.persist()
    try:
        table.load(raw, batches.join(raw.select("export_id"), "export_id", "left_semi"))
    finally:
        raw.unpersist()
    table.compact()


def start_current_calls(spark: SparkSession, landing: str, line_schema: StructType, batches: DataFrame, table: CallTable,
                        checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream that maintains the table.

    It takes up to ``max_files_per_trigger`` waiting exports at a time, by default as many as suit the backlog.
    """
    stream = (
        spark.readStream.schema(line_schema)
        .option("maxFilesPerTrigger", max_files_per_trigger or batch_size(table.waiting(batches)))
        .parquet(landing)
    )
    return stream.writeStream.foreachBatch(lambda raw, _: merge_batch(raw, batches, table)).option("checkpointLocation", checkpoint).start()


def complaint_alerts(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """One alert row per complaint line of a complete sheet export (stateless, streaming or batch)."""
    exports = batches.where((F.col("source") == "sheet") & (F.col("status") == "complete")).select(
        "export_id", F.col("started_at").alias("alerted_at")
    )
    return lines.where(is_complaint("tone")).join(exports, "export_id").select(
        "export_id",
        "sheet_row",
        strip_or_null("call_id").alias("call_id"),
        ustrip("manager").alias("login"),
        parse_call_date("call_date").alias("call_date"),
        "tone",
        "alerted_at",
    )


def start_complaint_alerts(spark: SparkSession, landing: str, line_schema: StructType, batches: DataFrame,
                           out: str, checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream complaint alerts into a Parquet folder; the file sink commits each batch exactly once."""
    stream = (
        spark.readStream.schema(line_schema)
        .option("maxFilesPerTrigger", max_files_per_trigger or batch_size(batches))
        .parquet(landing)
    )
    return (
        complaint_alerts(stream, batches)
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .start()
    )
