"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Two fingerprints at most ``d`` bits apart, cut into ``d // 2 + 1`` segments, agree in
some segment but for one bit at most. So every fingerprint is filed under each of
its segments with each single bit blanked out: 64 exact keys. Fingerprints sharing a
key are compared in full. Equal fingerprints are merged before any of this.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgauge.llm.components import connected_components
from callgauge.llm.frames import add_from_text, without_rows
from callgauge.llm.words import NOT_SPACE, single_spaced, text_blocks
from callgauge.session import shared_dir

SEED = 42
#: Members of a bucket that all others are compared with before any other pairs are.
PIVOTS = 8
_LANES = np.arange(8) * 256
_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def _fingerprint(hashes: np.ndarray) -> int:
    """The bits set in more than half of the hashes."""
    seen = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _LANES).ravel(), minlength=2048).reshape(8, 256)
    return int.from_bytes(np.packbits(2 * (seen @ _BITS) > len(hashes), axis=1, bitorder="little").tobytes(), "little")


def fingerprints(column: pa.Array, length: int) -> np.ndarray:
    """64-bit SimHash of the ``length``-word shingles of each text, as signed integers."""
    out = []
    for _, data, texts in text_blocks(column):
        data, starts, ends, words = single_spaced(data, texts, NOT_SPACE)
        joined, starts, ends = data.tobytes(), starts.tolist(), ends.tolist()
        for first, last in zip(words[:-1].tolist(), words[1:].tolist()):
            if first == last:
                out.append(0)
                continue
            n = max(1, last - first - length + 1)
            spans = zip(starts[first : first + n], ends[min(first + length, last) - 1 : last])
            out.append(_fingerprint(np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans), np.uint64, n)))
    return np.array(out, np.uint64).view(np.int64)


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """First and last bit (exclusive) of each segment."""
    bounds = np.linspace(0, 64, max_bits // 2 + 2).astype(int).tolist()
    return list(zip(bounds, bounds[1:]))


def _signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def _masked_keys(masks: list[int]) -> Column:
    """A key of the fingerprint under each mask (a clash of keys only adds a comparison)."""
    return F.explode(F.array(*(F.xxhash64(F.col("fp").bitwiseAND(F.lit(_signed(mask))), F.lit(k)) for k, mask in enumerate(masks))))


def _apart(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _links_to_pivots(fps: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between fingerprints that share a whole segment, found by comparing each with a few of its bucket only."""
    keyed = fps.select("fp", _masked_keys([(1 << high) - (1 << low) for low, high in _segments(max_bits)]).alias("key"))
    # The smallest member after flipping some bits: another member for each choice of bits.
    flips = [F.lit(_signed(k * 0x9E3779B97F4A7C15 % 2**64)) for k in range(PIVOTS)]
    pivots = F.array(*(F.min(F.col("fp").bitwiseXOR(flip)).bitwiseXOR(flip) for flip in flips))
    shared = keyed.groupBy("key").agg(F.count("*").alias("members"), pivots.alias("pivots")).where("members > 1")
    pairs = keyed.join(shared, "key").select(F.col("fp").alias("a"), F.explode(F.array_distinct("pivots")).alias("b"))
    return pairs.where((F.col("a") != F.col("b")) & (_apart("a", "b") <= max_bits))


def _links(seekers: DataFrame, others: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between parts with a smaller number and parts with a larger one, from members sharing a key."""
    seekers = seekers.select("key", F.col("fp").alias("fp_a"), F.col("part").alias("a"))
    others = others.select("key", F.col("fp").alias("fp_b"), F.col("part").alias("b"))
    return seekers.join(others, "key").where((F.col("a") < F.col("b")) & (_apart("fp_a", "fp_b") <= max_bits)).select("a", "b")


def linked_fingerprints(fps: DataFrame, max_bits: int) -> DataFrame:
    """(fp, component) of all fingerprints, linked when at most ``max_bits`` apart.

    A crowd of similar texts would make almost every pair in a bucket a link, so crowds
    are first tied together through a few members each. Fingerprints left alone then look
    through all their buckets. Members of crowds only look for members of larger crowds,
    in buckets that hold several crowds. Buckets are joined, or aggregated and joined
    back, never gathered: a join can split a hot one over many tasks.
    """
    tied = connected_components(_links_to_pivots(fps, max_bits))
    # Parts are numbered in order of size: the size's power of two, then 57 bits that tell parts apart.
    crowds = tied.groupBy("component").agg(F.count("*").alias("size"))
    crowds = crowds.select("component", (F.shiftleft(F.floor(F.log2("size")), 57) + F.monotonically_increasing_id()).alias("crowd")).checkpoint()
    tied = tied.join(crowds, "component").select(F.col("node").alias("fp"), "crowd")
    parts = fps.join(tied, "fp", "left").select("fp", F.coalesce("crowd", F.monotonically_increasing_id()).alias("part")).checkpoint()

    masks = [((1 << high) - (1 << low)) & ~(1 << bit) for low, high in _segments(max_bits) for bit in range(low, high)]
    keyed = parts.select("fp", "part", _masked_keys(masks).alias("key"))
    alone = F.col("part") < 1 << 57
    crowded = keyed.where(~alone)
    mixed = crowded.groupBy("key").agg(F.min("part").alias("least"), F.max("part").alias("largest")).where("least != largest")
    mixed = crowded.join(mixed.select("key", "largest"), "key").checkpoint()
    links = _links(keyed.where(alone), keyed, max_bits).union(_links(mixed.where("part != largest"), mixed, max_bits))
    merged = connected_components(links.select("a", "b")).select(F.col("node").alias("part"), "component")
    return parts.join(merged, "part", "left").select("fp", F.coalesce("component", "part").alias("component"))


def _grouped(docs: DataFrame, length: int, max_bits: int, *extra: Column) -> DataFrame:
    """Per document: id, fingerprint, smallest id of its group, and ``extra`` expressions."""
    shared_dir(docs.sparkSession)
    marked = add_from_text(docs.select(F.col("doc_id").cast("long").alias("doc_id"), *extra, "text"), "fp", "long", lambda column: pa.array(fingerprints(column, length))).drop("text").checkpoint()
    fps = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint()
    named = fps.join(linked_fingerprints(fps.select("fp"), max_bits), "fp")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(named.join(smallest, "component"), "fp")


def simhash_duplicates(docs: DataFrame, length: int = 4, max_bits: int = 4) -> DataFrame:
    """Per document its fingerprint and the smallest ``doc_id`` reachable over links of at most ``max_bits`` bits.

    Shingles are ``length`` lower-case words (a shorter text is one shingle). Texts
    without words, null ones included, have fingerprint zero and link like any other.
    A null ``doc_id`` never becomes the component unless the whole component has none.
    Repeated rows stay repeated; other columns are ignored.
    """
    return _grouped(docs, length, max_bits).select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def first_of_each(docs: DataFrame, length: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``docs``, with all columns, that have the smallest id of their group.

    Of rows sharing that id the one with the smallest text digest stays, and of repeated rows one.
    """
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")
    found = _grouped(docs, length, max_bits, digest)
    # A group is named by its own number, as a group without any id has no smallest one.
    first = found.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")).alias("first"))
    gone = found.join(first, "component").where(~(F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("digest") == F.col("first.digest"))))
    return without_rows(docs, gone.select("doc_id", "digest"))
