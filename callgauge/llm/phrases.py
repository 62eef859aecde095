"""Long runs of words that occur more than once: the first occurrence stays, later ones go.

Windows are judged level by level. A window of the full length can only be repeated when
every shorter window inside it is, so one shorter window is counted for it first: the one
with the smallest hash, which equal windows have at equal places. Only where that one is
repeated are windows of twice its length looked at, until the full length is reached or
no candidate survives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callgauge.llm.words import NOT_SPACE, prefix_hashes, text_blocks, window_hashes, word_bounds

#: Words of the shortest windows counted, unless the full length is shorter still.
SHORTEST = 8
#: Windows compared within a task before any are sent on.
HELD_WINDOWS = 1 << 21

# What a task knows of a window: seen once here, seen more often, or not the first here.
_ONCE, _OFTEN, _LATER = 0, 1, 2
_WINDOWS = "a long, b long, doc long, at long, seen byte"


def levels(length: int) -> list[int]:
    """Window lengths from the shortest to the full one, each at most twice the one before."""
    found = [length]
    while (half := -(-found[0] // 2)) >= SHORTEST:
        found.insert(0, half)
    return found


def chosen_windows(hashes: np.ndarray, size: int, span: int) -> np.ndarray:
    """For each window of ``size + span - 1`` words, where its window of ``size`` words with the smallest hash starts."""
    own = window_hashes(hashes, size)
    # The place in the low half makes the leftmost of equal hashes the smallest.
    ranked = (own >> np.uint64(32) << np.uint64(32)) | np.arange(len(own), dtype=np.uint64)
    width, out = 1, ranked
    while width < span:
        step = min(width, span - width)
        out = np.minimum(out[: len(out) - step], out[step:])
        width += step
    return (out & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _starts(words: np.ndarray, length: int, count: int) -> np.ndarray:
    """The first words of all windows that lie within one text."""
    inside = np.ones(max(0, count - length + 1), bool)
    for end in words[1:-1].tolist():
        inside[max(0, end - length + 1) : end] = False
    return np.flatnonzero(inside)


def _numbers(places: pa.Scalar) -> np.ndarray:
    return places.values.to_numpy().astype(np.int64) if places.is_valid else np.zeros(0, np.int64)


def _candidates(batches: Iterator[pa.RecordBatch], length: int, size: int, before: int | None) -> Iterator[tuple[np.ndarray, ...]]:
    """(hash, second hash, doc, place) of the windows of ``size`` words to judge, block by block."""
    for batch in batches:
        docs, tags = (batch.column(k).to_numpy() for k in (1, 2))
        for row, data, texts in text_blocks(batch.column(3)):
            starts, ends, words = word_bounds(data, texts, NOT_SPACE)
            hashes = prefix_hashes(data)(starts, ends)
            full = _starts(words, length, len(starts))
            if not len(full):
                continue
            if before is not None:
                survived = np.zeros(len(starts), bool)
                for k in range(len(texts) - 1):
                    survived[words[k] + _numbers(batch.column(4)[row + k])] = True
                full = full[survived[chosen_windows(hashes, before, length - before + 1)[full]]]
            at = np.unique(chosen_windows(hashes, size, length - size + 1)[full]) if size < length else full
            text = np.searchsorted(words, at, "right") - 1
            place = tags[row + text].astype(np.int64) << 32 | (at - words[text])
            if size < length:  # a clash of hashes only adds a candidate
                first, second = window_hashes(hashes, size)[at], np.zeros(len(at), np.uint64)
            else:
                half = -(-size // 2)
                halves = window_hashes(hashes, half)
                first, second = halves[at], halves[at + size - half]
            yield first.view(np.int64), second.view(np.int64), docs[row + text], place


def _compared(parts: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    """Mark which windows a task has seen before, so that only the first of equal ones is compared with other tasks'."""
    a, b, doc, at = (np.concatenate(x) for x in zip(*parts))
    order = np.lexsort((at, doc, b, a))
    low, high = order[:-1], order[1:]
    same = (a[high] == a[low]) & (b[high] == b[low])
    repeated_row = same & (doc[high] == doc[low]) & (at[high] == at[low])
    if repeated_row.any():
        once = np.ones(len(a), bool)
        once[high[repeated_row]] = False
        yield from _compared([(a[once], b[once], doc[once], at[once])])
        return
    # Rows keep their order, by document, which compresses well.
    seen = np.zeros(len(a), np.int8)
    seen[low[same]] = _OFTEN
    seen[high[same]] = _LATER
    # Settled windows get keys of their own, so that no key has more rows than there are tasks.
    later = seen == _LATER
    a, b = np.where(later, doc, a), np.where(later, at, b)
    for k in range(0, len(a), 100_000):
        yield pa.RecordBatch.from_arrays([pa.array(x[k : k + 100_000]) for x in (a, b, doc, at, seen)], ["a", "b", "doc", "at", "seen"])


def _windows(length: int, size: int, before: int | None, held: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, count = [], 0
        for part in _candidates(batches, length, size, before):
            parts.append(part)
            count += len(part[0])
            if count >= held:
                yield from _compared(parts)
                parts, count = [], 0
        if parts:
            yield from _compared(parts)

    return run


def _places(windows: DataFrame, found) -> DataFrame:
    """Per document the places of the windows for which ``found`` holds."""
    return (
        windows.where(found)
        .groupBy("doc", F.shiftright("at", 32).cast("int").alias("tag"))
        .agg(F.collect_list(F.col("at").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")).alias("places"))
    )


def _kept(column: pa.Array, places: pa.Array, copies: pa.Array, length: int) -> pa.Array:
    """What is left of each text without the windows that start at ``places``, or of a copy without all its windows."""
    counts, texts_out = [], []
    for row, data, texts in text_blocks(column):
        starts, ends, words = word_bounds(data, texts, NOT_SPACE)
        change = np.zeros(len(starts) + 1, np.int64)
        for k in range(len(texts) - 1):
            all_ = np.arange(max(0, words[k + 1] - words[k] - length + 1)) if copies[row + k].as_py() else None
            first = words[k] + (_numbers(places[row + k]) if all_ is None else all_)
            change[first] += 1
            change[first + length] -= 1
        left = np.cumsum(change[:-1]) == 0
        total = np.concatenate([[0], np.cumsum(left)])[words]
        inside = np.zeros(len(data) + 1, np.int8)
        inside[starts[left]] += 1
        inside[ends[left]] -= 1
        keep = np.cumsum(inside[:-1], dtype=np.int8) > 0
        # One space after every word but the last of its text.
        index = np.flatnonzero(left)
        spaced = np.delete(index, total[1:][total[1:] > total[:-1]] - 1)
        data = np.where(NOT_SPACE[data], data, np.uint8(32))
        keep[ends[spaced]] = True
        offsets = np.concatenate([[0], np.cumsum(keep)])[texts]
        texts_out.append(pa.LargeStringArray.from_buffers(len(texts) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[keep])))
        n = np.diff(words)
        counts.append((n, n - np.diff(total)))
    n, removed = (np.concatenate(x) for x in zip(*counts)) if counts else (np.zeros(0, np.int64),) * 2
    kept = pa.concat_arrays(texts_out).cast(pa.string()) if texts_out else pa.array([], pa.string())
    return pa.StructArray.from_arrays([pa.array(n), pa.array(removed), kept], ["n_words", "n_removed", "kept"])


def repeated_phrases(docs: DataFrame, length: int = 20, held: int = HELD_WINDOWS) -> DataFrame:
    """Per document its words, how many lie in phrases seen before, and the text without those.

    A phrase is ``length`` words in a row, parted by any white space. It was seen before when
    the same words also start earlier: in a document with a smaller ``doc_id``, or further
    up in the same one. The remaining words are joined by one space. Null texts have no words;
    a null ``doc_id`` comes before all others. Repeated rows are one document, so they keep
    the same words; different texts under one id are ordered by a hash. Other columns are
    ignored, and an empty table gives no rows. ``held`` bounds a task's memory, not the result.
    """
    if length < 1:
        raise ValueError("a phrase needs a word at least")
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), doc.alias("doc"), F.hash("text").alias("tag"), "text")
    copies = _copies(texts)
    source, before = texts.join(copies, ["doc", "tag"], "left_anti"), None
    for size in levels(length):
        # All steps read the same columns, so that the texts are shuffled once.
        windows = source.select(*texts.columns, *(["places"] if before else [])).mapInArrow(_windows(length, size, before, held), _WINDOWS)
        same = Window.partitionBy("a", "b")
        if size < length:
            found = windows.withColumn("found", (F.max("seen").over(same) > _ONCE) | (F.count("*").over(same) > 1))
            source, before = texts.join(_places(found, "found"), ["doc", "tag"]), size
        else:
            here = F.struct("doc", "at")
            found = windows.withColumn("found", (F.col("seen") == _LATER) | (here != F.min(here).over(same)))
    gone = _places(found, "found").withColumn("copy", F.lit(False)).unionByName(copies.withColumn("copy", F.lit(True)), allowMissingColumns=True)
    return _without(texts, gone, length)


def _copies(texts: DataFrame) -> DataFrame:
    """The documents whose whole text is an earlier document's; their windows need no comparing."""
    digests = texts.select("doc", "tag", F.unhex(F.sha2(F.col("text"), 256)).alias("digest")).where("digest IS NOT NULL")
    first = digests.groupBy("digest").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first != last")
    # Sixteen salts part the copies of a very common text.
    first = first.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(15))))
    salted = digests.withColumn("salt", F.pmod("doc", F.lit(16)).cast("int"))
    return salted.join(first, ["digest", "salt"]).where("doc != first").select("doc", "tag").distinct()


def _without(texts: DataFrame, gone: DataFrame, length: int) -> DataFrame:
    marked = texts.join(gone, ["doc", "tag"], "left").select("doc_id", "text", "places", "copy")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = _kept(*batch.columns[1:], length)
            yield pa.RecordBatch.from_arrays([batch.column(0), *left.flatten()], ["doc_id", "n_words", "n_removed", "kept"])

    return marked.mapInArrow(run, "doc_id long, n_words long, n_removed long, kept string")
