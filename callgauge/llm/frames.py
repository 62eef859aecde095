"""Adding computed columns to whole tables, and dropping chosen rows."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column is called so in any letter case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def add_from_text(docs: DataFrame, name: str, kind: str, function: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """``docs`` with one more column, computed batch by batch from the column ``text``."""
    at = docs.columns.index("text")
    added = StructType.fromDDL(f"`{name}` {kind}")

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, function(batch.column(at))], [*batch.schema.names, name])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, *added.fields]))


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose (doc_id, SHA-256 of the text) ``dropped`` lists, and with one of each repeated pair."""
    digest = unused_name(docs, "digest")
    marked = docs.withColumn(digest, F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)))
    gone_id, gone = unused_name(marked, "gone_id"), unused_name(marked, "gone")
    dropped = dropped.select(F.col("doc_id").alias(gone_id), F.col("digest").alias(gone))
    left = marked.join(dropped, F.col("doc_id").eqNullSafe(F.col(gone_id)) & (F.col(digest) == F.col(gone)), "left_anti")
    return left.dropDuplicates(["doc_id", digest]).select(*docs.columns)
