"""Benchmark passages inside documents, found with a multi-pattern word search.

Patterns are windows of consecutive benchmark words. The search looks at the last two
words under a window: a shift table says how far no pattern can end, so most words are
never looked at. Where the shift is zero, patterns are fetched by their last and first
words and compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgauge.llm.frames import add_from_text
from callgauge.llm.words import ALPHANUMERIC, mix, single_spaced, span_hashes, text_blocks

SHIFT_BITS = 18
#: Documents are searched in stretches of this many words side by side.
STRETCH = 512
#: Patterns whose words are hashed at once.
BUILT = 20_000
#: Benchmark text searched for in one pass over the documents; more is split over several passes.
PASS_BYTES = 8 << 20


def _pairs(hashes: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` (one or two) words ending at each position."""
    return hashes[ends] if size == 1 else mix(hashes[ends - 1] ^ (hashes[ends] * np.uint64(3)))


@dataclass
class Patterns:
    """The patterns of one length: shift table, and buckets by last and first words."""

    length: int
    shifts: np.ndarray
    keys: np.ndarray
    texts: list[bytes]
    items: list[list[int]]

    @classmethod
    def build(cls, length: int, windows: dict[bytes, list[int]]) -> Patterns:
        texts = list(windows)
        block = min(2, length)
        shifts = np.full(1 << SHIFT_BITS, length - block + 1, np.uint8)
        keys = np.zeros(len(texts), np.uint64)
        for k in range(0, len(texts), BUILT):
            part = texts[k : k + BUILT]
            data = np.frombuffer(b"".join(part), np.uint8)
            data, starts, ends, _ = single_spaced(data, np.cumsum([0, *map(len, part)]), ALPHANUMERIC)
            hashes = span_hashes(data, starts, ends)
            last = np.arange(len(part)) * length + length - 1
            for back in range(length - block + 1):
                places = _pairs(hashes, last - back, block) >> np.uint64(64 - SHIFT_BITS)
                np.minimum.at(shifts, places, np.uint8(back))
            keys[k : k + BUILT] = cls.bucket(hashes, last, length)
        order = np.argsort(keys, kind="stable")
        return cls(length, shifts, keys[order], [texts[i] for i in order], [windows[texts[i]] for i in order])

    @staticmethod
    def bucket(hashes: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
        block = min(2, length)
        return mix(_pairs(hashes, ends, block) + np.uint64(7) * _pairs(hashes, ends - length + block, block))

    def find(self, data: bytes, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray, words: np.ndarray) -> Iterator[tuple[int, list[int]]]:
        """(last word, benchmark items) of every occurrence."""
        block = min(2, self.length)
        low, high = words[:-1] + self.length - 1, words[1:]
        parts = np.maximum(0, -(-(high - low) // STRETCH))
        at = np.repeat(low, parts) + STRETCH * (np.arange(int(parts.sum())) - np.repeat(np.cumsum(parts) - parts, parts))
        stop = np.minimum(at + STRETCH, np.repeat(high, parts))
        stopped = []
        while len(at):
            shift = self.shifts[_pairs(hashes, at, block) >> np.uint64(64 - SHIFT_BITS)].astype(np.int64)
            stopped.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            left = at < stop
            at, stop = at[left], stop[left]
        if not stopped:
            return
        at = np.concatenate(stopped)
        keys = self.bucket(hashes, at, self.length)
        low, high = np.searchsorted(self.keys, keys, "left"), np.searchsorted(self.keys, keys, "right")
        hits = np.flatnonzero(low < high)
        for end, a, b in zip(at[hits].tolist(), low[hits].tolist(), high[hits].tolist()):
            text = data[starts[end - self.length + 1] : ends[end]]
            for k in range(a, b):
                if self.texts[k] == text:
                    yield end, self.items[k]


def read_patterns(texts: list[str | None], length: int) -> list[Patterns]:
    """Patterns of benchmark texts: every window of ``length`` words, or the whole of a shorter text."""
    found: dict[int, dict[bytes, list[int]]] = {}
    row = 0
    for _, data, bounds in text_blocks(pa.array(texts, pa.string())):
        data, starts, ends, words = single_spaced(data, bounds, ALPHANUMERIC)
        data = data.tobytes()
        for first, last in zip(words[:-1].tolist(), words[1:].tolist()):
            size = min(length, last - first)
            for k in range(first, last - size + 1) if size else ():
                items = found.setdefault(size, {}).setdefault(data[starts[k] : ends[k + size - 1]], [])
                if not items or items[-1] != row:
                    items.append(row)
            row += 1
    return [Patterns.build(size, windows) for size, windows in sorted(found.items())]


def _search(column: pa.Array, before: pa.Array | None, sent: list[dict], ids: list[str]) -> pa.Array:
    rows, patterns = [], [Patterns(**fields) for fields in sent]
    for row, data, texts in text_blocks(column):
        data, starts, ends, words = single_spaced(data, texts, ALPHANUMERIC)
        hashes, raw = span_hashes(data, starts, ends), data.tobytes()
        change, items = np.zeros(len(starts) + 1, np.int64), {}
        for p in patterns:
            for end, found in p.find(raw, starts, ends, hashes, words):
                change[end - p.length + 1] += 1
                change[end + 1] -= 1
                items.setdefault(int(np.searchsorted(words, end, "right")) - 1, set()).update(found)
        hit = np.cumsum(change[:-1]) > 0
        for k, (a, b) in enumerate(zip(words[:-1].tolist(), words[1:].tolist())):
            own, names = hit[a:b], {ids[i] for i in items.get(k, ())}
            if before is not None:
                last = before[row + k].as_py()
                own = own | np.unpackbits(np.frombuffer(last["hits"], np.uint8), count=b - a).astype(bool)
                names |= set(last["items"])
            rows.append((b - a, int(own.sum()), np.packbits(own).tobytes(), sorted(names)))
    kinds = {"n_words": pa.int64(), "n_hit": pa.int64(), "hits": pa.binary(), "items": pa.list_(pa.string())}
    return pa.StructArray.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds.values())], list(kinds))


def with_contamination(docs: DataFrame, benchmark: DataFrame, name: str, length: int = 13, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """``docs`` with a struct ``name``: words, words inside benchmark windows, those words as bits, and the items found.

    Words are runs of letters, digits and non-ASCII characters in lower case. Null or
    wordless texts have no words and no hits; null or wordless benchmark items match
    nothing. An item without an id appears as an empty string. Only benchmark text of a
    fixed size is sent to the workers at once: a larger benchmark takes several passes
    over the documents, each adding to the hits of the one before.
    """
    context = docs.sparkSession.sparkContext
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, math.ceil(size / pass_bytes))
    kind = "struct<n_words:long,n_hit:long,hits:binary,items:array<string>>"
    last = None
    for k in range(passes):
        part = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").collect()
        # Plain arrays and lists: broadcast objects would need this package on the executors.
        sent = context.broadcast(([vars(p) for p in read_patterns([r[1] for r in part], length)], [r[0] for r in part]))
        if last is None:
            docs = add_from_text(docs, name, kind, lambda column, sent=sent: _search(column, None, *sent.value))
        else:
            docs = _next_pass(docs, name, sent)
        last = sent
        if passes > 1:
            docs = docs.checkpoint()
    return docs


def _next_pass(docs: DataFrame, name: str, sent) -> DataFrame:
    text, marks = docs.columns.index("text"), docs.columns.index(name)

    def run(batches):
        for batch in batches:
            columns = batch.columns
            columns[marks] = _search(columns[text], columns[marks], *sent.value)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return docs.mapInArrow(run, docs.schema)


def is_contaminated(name: str, one_in: int = 20):
    """Whether at least one word in ``one_in`` lies inside a benchmark window."""
    return (F.col(f"{name}.n_hit") > 0) & (one_in * F.col(f"{name}.n_hit") >= F.col(f"{name}.n_words"))


def contamination(docs: DataFrame, benchmark: DataFrame, length: int = 13) -> DataFrame:
    """Per document its words, those inside benchmark windows, the items found, and whether it counts as contaminated."""
    marked = with_contamination(docs.select("doc_id", "text"), benchmark, "marks", length)
    return marked.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "marks.n_words",
        "marks.n_hit",
        "marks.items",
        is_contaminated("marks").alias("contaminated"),
    )
