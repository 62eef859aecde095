"""Exact duplicates, found with a cuckoo-filter index over text digests.

Every partition first drops its own repeats, so a text copied millions of times
reaches the shuffle once per partition. The survivors are dealt by digest; each
bucket's index then merges them. A filter hit is only a hint: the stored text
decides. The full texts travel once, the per-document rows only carry digests.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 4
MAX_MOVES = 200
HELD_BYTES = 64 << 20


class CuckooIndex:
    """Live digests with their contents.

    A digest leaves a 16-bit mark in one of two buckets, so a look-up reads two
    buckets and an absent text is usually ruled out without touching contents.
    Contents are kept by digest bucket; a hit compares the whole text. When an
    insertion finds no room, the filter doubles and is refilled from the stored digests.
    """

    def __init__(self, buckets: int = 1024):
        self.size = 0
        self._contents: dict[bytes, list[list]] = {}
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.buckets = buckets
        self._marks = array("H", bytes(2 * SLOTS * buckets))

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[8:10], "little") or 1
        first = int.from_bytes(digest[:8], "little") & (self.buckets - 1)
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ ((mark * 0x5BD1E995) & (self.buckets - 1))

    def _put(self, mark: int, bucket: int) -> bool:
        for i in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
            if not self._marks[i]:
                self._marks[i] = mark
                return True
        return False

    def _add_mark(self, digest: bytes) -> bool:
        mark, first, second = self._places(digest)
        if self._put(mark, first) or self._put(mark, second):
            return True
        bucket = second
        for move in range(MAX_MOVES):
            i = bucket * SLOTS + move % SLOTS
            mark, self._marks[i] = self._marks[i], mark
            bucket = self._other(bucket, mark)
            if self._put(mark, bucket):
                return True
        return False

    def _grow(self) -> None:
        buckets = self.buckets
        while True:
            buckets *= 2
            self._clear(buckets)
            if all(self._add_mark(digest) for digest, held in self._contents.items() for _ in held):
                return

    def find(self, digest: bytes, text: str) -> list | None:
        """The stored entry ``[text, value]`` of this very text, or None."""
        mark, first, second = self._places(digest)
        if mark not in self._marks[first * SLOTS : first * SLOTS + SLOTS] and mark not in self._marks[second * SLOTS : second * SLOTS + SLOTS]:
            return None
        return next((x for x in self._contents.get(digest, ()) if x[0] == text), None)

    def insert(self, digest: bytes, text: str, value) -> None:
        """Add a text that is not in the index yet."""
        self._contents.setdefault(digest, []).append([text, value])
        self.size += 1
        # Texts sharing a whole digest would fill their two buckets for good; one mark stands for all of them.
        if len(self._contents[digest]) == 1 and not self._add_mark(digest):
            self._grow()

    def delete(self, digest: bytes, text: str) -> bool:
        """Remove a text; False when it is not in the index."""
        entry = self.find(digest, text)
        if entry is None:
            return False
        held = self._contents[digest]
        held.remove(entry)
        self.size -= 1
        if not held:
            del self._contents[digest]
            mark, first, second = self._places(digest)
            for i in (*range(first * SLOTS, first * SLOTS + SLOTS), *range(second * SLOTS, second * SLOTS + SLOTS)):
                if self._marks[i] == mark:
                    self._marks[i] = 0
                    break
        return True

    def entries(self) -> Iterator[tuple[bytes, str, tuple]]:
        for digest, held in self._contents.items():
            for text, value in held:
                yield digest, text, value


_FOUND = pa.schema([("digest", pa.binary()), ("text", pa.string()), ("keep_id", pa.int64()), ("group_size", pa.int64())])


def _larger(a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else max(a, b)


def _merged(rows: Iterator[tuple[bytes, str, int | None, int]], limit: int) -> Iterator[pa.RecordBatch]:
    """One row per different text, with its largest id and row count; texts held are let go at ``limit`` bytes."""
    index, held = CuckooIndex(), 0
    for digest, text, doc_id, n in rows:
        if (entry := index.find(digest, text)) is None:
            index.insert(digest, text, (doc_id, n))
            held += len(text)
        else:
            entry[1] = (_larger(entry[1][0], doc_id), entry[1][1] + n)
        if held > limit:
            yield from _batches(index)
            index, held = CuckooIndex(), 0
    yield from _batches(index)


def _batches(index: CuckooIndex, rows: int = 1000) -> Iterator[pa.RecordBatch]:
    part: list[tuple] = []
    for digest, text, (doc_id, n) in index.entries():
        part.append((digest, text, doc_id, n))
        if len(part) == rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*part), _FOUND)], schema=_FOUND)
            part = []
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*part), _FOUND)], schema=_FOUND)


def _within_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                value = text.as_py() or ""
                yield hashlib.sha256(value.encode()).digest(), value, doc_id.as_py(), 1

    return _merged(rows(), HELD_BYTES)


def _within_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge rows that come in order of digest: a digest's texts leave the index once it has passed."""
    index, live = CuckooIndex(), None
    for batch in batches:
        done = []
        for digest, text, doc_id, n in zip(*(column.to_pylist() for column in batch.columns)):
            if digest != live:
                done += _passed(index)
                live = digest
            if (entry := index.find(digest, text)) is None:
                index.insert(digest, text, (doc_id, n))
            else:
                entry[1] = (_larger(entry[1][0], doc_id), entry[1][1] + n)
        yield _groups(done)
    yield _groups(_passed(index))


def _passed(index: CuckooIndex) -> list[tuple[bytes, int | None, int]]:
    """Take all texts out of the index, with their outcomes."""
    held = list(index.entries())
    for digest, text, _ in held:
        index.delete(digest, text)
    return [(digest, *value) for digest, _, value in held]


def _groups(rows: list[tuple[bytes, int | None, int]]) -> pa.RecordBatch:
    fields = [_FOUND.field(name) for name in ("digest", "keep_id", "group_size")]
    return pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], f.type) for k, f in enumerate(fields)], schema=pa.schema(fields))


def exact_duplicates(docs: DataFrame, text: Column | None = None) -> DataFrame:
    """Per document: the document kept for its text, the group's size, and whether this row is the one kept.

    Texts are compared as they are, or as ``text`` gives them when a normalising
    expression is passed. The row with the largest ``doc_id`` stays; of rows repeated
    with the same id exactly one stays. A null text counts as empty and a null id as
    the smallest. An empty table gives no rows; other columns are ignored.
    """
    value = F.coalesce(F.col("text") if text is None else text, F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), value.alias("text"))
    groups = (
        rows.mapInArrow(_within_partition, "digest binary, text string, keep_id long, group_size long")
        .repartition("digest").sortWithinPartitions("digest")
        .mapInArrow(_within_bucket, "digest binary, keep_id long, group_size long")
    )
    members = rows.groupBy("doc_id", F.unhex(F.sha2("text", 256)).alias("digest")).agg(F.count("*").alias("copies"))
    first = F.col("copy") == 0
    return (
        members.join(groups, "digest")
        .select("*", F.explode(F.sequence(F.lit(0), F.col("copies").cast("int") - 1)).alias("copy"))
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("doc_id").eqNullSafe(F.col("keep_id")) & first).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )
