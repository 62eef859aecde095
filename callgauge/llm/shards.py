"""Putting documents into shards of near-equal size without parting equal texts.

Texts are ordered by hash. The hash range is cut into many small cells, each holding
whole groups of equal texts. The smallest capacity that lets the shards hold all cells
in order is found by binary search, and the cuts are made there. Everything is a Spark
expression; only the cells' sizes, whose number is fixed, meet in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callgauge.session import shared_dir

#: Cells of the hash order. A shard's size can miss the ideal by about one cell.
CELLS = 1 << 15
#: Parts in which each shard's rows are numbered side by side.
LANES = 1024


def _packed(sizes: Column, capacity: Column) -> Column:
    """Where shards begin when each takes cells in order while they fit; a cell above the capacity stands alone."""
    start = F.struct(F.lit(0).cast("long").alias("used"), F.lit(0).alias("at"), F.array().cast("array<int>").alias("cuts"))

    def add(state: Column, size: Column) -> Column:
        full = (state["used"] > 0) & (state["used"] + size > capacity)
        return F.struct(
            F.when(full, size).otherwise(state["used"] + size).alias("used"),
            (state["at"] + 1).alias("at"),
            F.when(full, F.concat(state["cuts"], F.array(state["at"]))).otherwise(state["cuts"]).alias("cuts"),
        )

    return F.aggregate(sizes, start, add)["cuts"]


def _fewest(sizes: Column, capacity: Column) -> Column:
    """How many shards of this capacity the cells need."""
    start = F.struct(F.lit(0).cast("long").alias("used"), F.lit(1).alias("shards"))

    def add(state: Column, size: Column) -> Column:
        full = (state["used"] > 0) & (state["used"] + size > capacity)
        return F.struct(F.when(full, size).otherwise(state["used"] + size).alias("used"), (state["shards"] + full.cast("int")).alias("shards"))

    return F.aggregate(sizes, start, add)["shards"]


def cut_cells(cells: DataFrame, shards: int) -> list[int]:
    """The first cell of every shard but the first, from the cells' sizes in order (``cell``, ``size``).

    No shard exceeds the smallest feasible capacity. Within it, each cut is made where the
    current shard is nearest to an equal share of what is left, unless the shards after it
    could then no longer hold the rest.
    """
    ordered = cells.agg(F.sort_array(F.collect_list(F.struct("cell", "size"))).alias("cells"))
    row = ordered.select(F.col("cells.cell").alias("ids"), F.col("cells.size").alias("sizes")).checkpoint()
    sizes = F.col("sizes")

    def halve(bounds: Column, _: Column) -> Column:
        middle = F.shiftright(bounds["low"] + bounds["high"], 1)
        fits = F.struct(bounds["low"].alias("low"), middle.alias("high"))
        return F.when(bounds["low"] >= bounds["high"], bounds).when(_fewest(sizes, middle) <= shards, fits).otherwise(F.struct((middle + 1).alias("low"), bounds["high"].alias("high")))

    total = row.select(F.aggregate(sizes, F.lit(0).cast("long"), lambda a, b: a + b)).first()[0]
    bounds = F.struct(F.lit(total // shards).cast("long").alias("low"), F.lit(total).cast("long").alias("high"))
    steps = F.sequence(F.lit(1), F.lit(total.bit_length() + 1))
    found = F.aggregate(steps, bounds, halve)["high"]
    largest = F.coalesce(F.array_max(sizes), F.lit(0)).cast("long")
    capacity = F.lit(row.select(F.greatest(found, largest)).first()[0])

    # Packed from the back, the last k shards can hold everything from this cell on.
    reach = row.select("*", F.transform(_packed(F.reverse(sizes), capacity), lambda c: F.size(sizes) - c).alias("reach")).checkpoint()
    start = F.struct(*(F.lit(0).cast("long").alias(x) for x in ("used", "past")), F.lit(0).alias("at"), F.array().cast("array<int>").alias("cuts"))

    def add(state: Column, size: Column) -> Column:
        left = F.lit(shards) - F.size(state["cuts"])
        share = (total - state["past"] + state["used"]) / left
        rest_fits = state["at"] >= F.coalesce(F.get("reach", left - 2), F.lit(0))
        cut = (state["used"] > 0) & (left > 1) & ((state["used"] + size > capacity) | ((state["used"] + size / 2 > share) & rest_fits))
        return F.struct(
            F.when(cut, size).otherwise(state["used"] + size).alias("used"),
            (state["past"] + size).alias("past"),
            (state["at"] + 1).alias("at"),
            F.when(cut, F.concat(state["cuts"], F.array(state["at"]))).otherwise(state["cuts"]).alias("cuts"),
        )

    cuts = F.aggregate(sizes, start, add)["cuts"]
    return reach.select(F.transform(cuts, lambda c: F.get("ids", c))).first()[0]


def shard_documents(docs: DataFrame, shards: int = 40, overhead: int = 16) -> DataFrame:
    """Per document its size, shard, and a gapless slot within the shard.

    A size is the text's UTF-8 bytes (null: none) and ``overhead``. Equal texts share a
    shard, so one text holding more than an equal share makes its shard the largest.
    Repeated rows get slots of their own. Fewer different texts than shards leave some empty.
    """
    text = F.coalesce("text", F.lit(""))
    sized = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + overhead).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(CELLS)).cast("int").alias("cell"),
    )
    shared_dir(docs.sparkSession)
    cells = sized.groupBy("cell").agg(F.sum("size").alias("size")).checkpoint()
    total = cells.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    # Cells above an equal share, of which there are fewer than shards, come first, so that what follows is shared out evenly.
    large = [r["cell"] for r in cells.where(F.col("size") * shards > total).select("cell").collect()]
    ordered = F.when(F.col("cell").isin(large), F.col("cell") - CELLS).otherwise(F.col("cell")).alias("cell")
    cuts = cut_cells(cells.select(ordered, "size"), shards)
    shard = F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<int>"), lambda first: first <= ordered))
    placed = sized.select("doc_id", "size", "text_crc32", shard.alias("shard"), F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(LANES)).alias("lane"))
    # Both steps below read these few bytes a row, not the texts again.
    placed = placed.checkpoint()
    # A row's slot is its place in its lane after all rows of the shard's earlier lanes.
    earlier = Window.partitionBy("shard").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    lanes = placed.groupBy("shard", "lane").agg(F.count("*").alias("rows")).select("shard", "lane", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("shard", "lane").orderBy("doc_id", "text_crc32", "size"))
    return placed.withColumn("place", place).join(lanes, ["shard", "lane"]).select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place") - 1).alias("slot"))
