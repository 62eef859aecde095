"""Long passages that occur more than once, found with suffix arrays over likely places.

A passage is judged by its windows of a fixed length. Every window holds an anchor, the
stretch of text inside it with the smallest hash, so equal windows have equal anchors at
equal places. Anchors are counted first; only text around repeated ones is gathered, by
anchor, and each gathering is sorted into a suffix array: suffixes smaller than their
successors directly, all others induced from those. Neighbours with a long enough common
prefix are the repeats. The outcome is kept by the text around an anchor, not by place, so
thousands of copies are judged once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgauge.llm.frames import add_from_text
from callgauge.llm.hash_arrays import SortedArrays, make_folder, store_table
from callgauge.llm.words import mix, prefix_hashes, text_blocks

#: Window starts that share an anchor at most; their outcomes fill three 64-bit numbers.
SPANS = (192, 96, 48, 24, 12, 6, 3, 1)
#: Text sorted together at least.
SORTED_BYTES = 1 << 18
#: Different texts around an anchor above which they are told apart by longer anchors.
CROWD = 20_000


def _smallest(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every ``size`` neighbouring values."""
    n = len(values) - size + 1
    if size == 1:
        return values
    padded = np.full(-(-len(values) // size) * size, np.iinfo(np.int64).max)
    padded[: len(values)] = values
    rows = padded.reshape(-1, size)
    ahead = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(rows, axis=1).ravel()
    return np.minimum(ahead[:n], behind[size - 1 : size - 1 + n])


def anchored_runs(hash_of: Callable, texts: np.ndarray, length: int, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last window start of every run that shares an anchor, and where the anchor is."""
    size = int(texts[-1])
    if size < length:
        return (np.zeros(0, np.int64),) * 3
    starts = np.arange(size - (length - span))
    bits = max(1, int(size).bit_length())
    grams = hash_of(starts, starts + length - span + 1)
    # The place in the low bits makes the leftmost of equal grams the smallest.
    anchor = _smallest((grams >> np.uint64(bits + 1) << np.uint64(bits)).view(np.int64) | starts, span) & ((1 << bits) - 1)
    inside = np.zeros(size + 1, np.int64)
    long_ = np.flatnonzero(np.diff(texts) >= length)
    np.add.at(inside, texts[long_], 1)
    np.add.at(inside, texts[long_ + 1] - length + 1, -1)
    valid = np.flatnonzero(np.cumsum(inside)[: len(anchor)])
    if not len(valid):
        return (np.zeros(0, np.int64),) * 3
    anchor = anchor[valid]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(valid) != 1)]))
    return valid[new], valid[np.append(new[1:], len(valid)) - 1], anchor[new]


def spans_for(length: int) -> tuple[int, ...]:
    """How many window starts share an anchor, and the smaller shares used in crowds."""
    if length < 8:
        raise ValueError("passages need eight bytes at least")
    return tuple(s for s in SPANS if s <= length // 2)


def repeated_runs(hash_of: Callable, texts: np.ndarray, length: int, known: list[SortedArrays], crowd: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """(first start, last start, key) of the runs whose anchor is repeated, and of those whose anchor has yet to be counted.

    Anchors of a crowd are lengthened: the run is split, and each part's key is the text
    that all of its windows share. The last parts are single windows.
    """
    spans = spans_for(length)
    low, high, anchor = anchored_runs(hash_of, texts, length, spans[0])
    found: list[list[np.ndarray]] = []
    for level, span in enumerate(spans):
        if level:
            parts = [(np.maximum(low, anchor - (k + 1) * span + 1), np.minimum(high, anchor - k * span)) for k in range(spans[0] // span)]
            keep = [a <= b for a, b in parts]
            place = np.concatenate([np.full(int(k.sum()), i) for i, k in enumerate(keep)])
            low, high = (np.concatenate([x[i][k] for x, k in zip(parts, keep)]) for i in (0, 1))
            anchor = np.concatenate([anchor[k] for k in keep])
        else:
            place = np.zeros(len(low), np.int64)
        first = anchor - place * span
        keys = hash_of(first, first - span + 1 + length)
        if level == len(known):
            break
        (around,) = known[level].find(keys)
        ready = (around > 0) & (around <= crowd)
        found.append([low[ready], high[ready], keys[ready]])
        low, high, anchor, keys = (x[around > crowd] for x in (low, high, anchor, keys))
        if not len(low):
            break
    return [np.concatenate(x) for x in zip(*found)] if found else [low[:0], low[:0], keys[:0]], [low, high, keys]


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of the suffixes of ``text`` in order of their first ``depth`` bytes at least."""
    n = len(text)
    values = np.append(text.astype(np.int16) + 1, 0)  # the end is smaller than any byte
    step = np.sign(np.diff(values))
    change = np.where(step, np.arange(n), n)
    change = np.minimum.accumulate(change[::-1])[::-1]
    smaller = np.append(step[change] > 0, True)  # than its successor

    raw, padded = text.tobytes().decode("latin-1"), np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    words = np.zeros(n, np.uint64)
    for k in range(8):
        words = words << np.uint64(8) | padded[k : k + n]
    direct = np.flatnonzero(smaller[:-1])
    direct = direct[np.argsort(words[direct], kind="stable")]
    ties = np.flatnonzero(np.concatenate([[True], np.diff(words[direct]) != 0, [True]])) if len(direct) else np.zeros(1, int)
    for a, b in zip(ties[:-1].tolist(), ties[1:].tolist()):
        if b - a > 1:
            direct[a:b] = sorted(direct[a:b].tolist(), key=lambda i: raw[i : i + depth])

    ends = np.cumsum(np.bincount(values, minlength=257))
    heads = np.append(0, ends[:-1])
    counts = np.bincount(values[direct], minlength=257)
    order = np.full(n + 1, -1)
    order[0] = n
    place = np.repeat(ends - counts, counts) + np.arange(len(direct)) - np.repeat(np.cumsum(counts) - counts, counts)
    order[place] = direct

    def induce(found: np.ndarray) -> None:
        """Put the suffixes one byte longer than these at the heads of their buckets."""
        before = found[found > 0] - 1
        before = before[~smaller[before]]
        byte = values[before]
        by = np.argsort(byte, kind="stable")
        before, byte = before[by], byte[by]
        new, first, size = np.unique(byte, return_index=True, return_counts=True)
        order[np.repeat(heads[new] - first, size) + np.arange(len(before))] = before
        heads[new] += size

    induce(order[:1])
    for bucket in range(1, 257):
        at = ends[bucket - 1]
        while at < heads[bucket]:  # a run of one byte induces within its own bucket
            at, done = heads[bucket], at
            induce(order[done:at])
        if counts[bucket]:
            induce(order[ends[bucket] - counts[bucket] : ends[bucket]])
    return order[1:]


def common_prefixes(text: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """How many bytes, up to ``limit``, each suffix of ``order`` shares with the one after it."""
    shared, open_ = np.zeros(max(0, len(order) - 1), np.int64), np.arange(max(0, len(order) - 1))
    rows = np.lib.stride_tricks.sliding_window_view(np.concatenate([text, np.zeros(16, np.uint8)]), 16)
    for at in range(0, limit, 16):
        a, b = order[open_] + at, order[open_ + 1] + at
        fits = np.maximum(a, b) < len(text)
        open_, a, b = open_[fits], a[fits], b[fits]
        differ = rows[a] != rows[b]
        any_ = differ.any(axis=1)
        shared[open_] = at + np.where(any_, differ.argmax(axis=1), 16)
        open_ = open_[~any_]
    return np.minimum(shared, limit)


def repeated_windows(parts: list[bytes], length: int) -> list[np.ndarray]:
    """For each part, which of its windows also starts elsewhere in the parts."""
    text = np.frombuffer(b"".join(parts), np.uint8)
    bounds = np.cumsum([0, *map(len, parts)])
    whole = np.ones(len(text), bool)
    for end in bounds[1:].tolist():
        whole[end - length + 1 : end] = False
    order = suffix_array(text, length)
    order = order[whole[order]]
    same = np.append(common_prefixes(text, order, length) == length, False)
    repeated = np.zeros(len(text), bool)
    repeated[order[same]] = True
    repeated[order[np.flatnonzero(same) + 1]] = True
    return [repeated[a : b - length + 1] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


def _count_anchors(folder: str, levels: list[int], length: int, crowd: int):
    def run(batches):
        known = [SortedArrays(f"{folder}/anchors-{k}", bits, [np.int64]) for k, bits in enumerate(levels)]
        for batch in batches:
            pairs = []
            for _, data, texts in text_blocks(batch.column(0)):
                hash_of = prefix_hashes(data)
                low, high, keys = repeated_runs(hash_of, texts, length, known, crowd)[1]
                pairs.append((keys, hash_of(low, high + length)))
            if pairs:
                keys, around = (np.concatenate(x) for x in zip(*pairs))
                _, at, n = np.unique(keys ^ mix(around), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys[at].view(np.int64)), pa.array(around[at].view(np.int64)), pa.array(n)], ["key", "around", "n"])

    return run


_AROUND = pa.schema([("key", pa.int64()), ("around", pa.int64()), ("text", pa.binary()), ("n", pa.int64())])


def _gather(folder: str, levels: list[int], length: int, crowd: int):
    """The different texts around repeated anchors in each batch, with how often they occur."""

    def run(batches):
        known = [SortedArrays(f"{folder}/anchors-{k}", bits, [np.int64]) for k, bits in enumerate(levels)]
        for batch in batches:
            held: dict[int, list] = {}
            for _, data, texts in text_blocks(batch.column(0)):
                hash_of, raw = prefix_hashes(data), data.tobytes()
                low, high, keys = repeated_runs(hash_of, texts, length, known, crowd)[0]
                around, at, n = np.unique(hash_of(low, high + length), return_index=True, return_counts=True)
                for h, key, a, b, times in zip(around.view(np.int64).tolist(), keys[at].view(np.int64).tolist(), low[at].tolist(), high[at].tolist(), n.tolist()):
                    if h in held:
                        held[h][3] += times
                    else:
                        held[h] = [key, h, raw[a : b + length], times]
            rows = list(held.values())
            for k in range(0, len(rows), 10_000):
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows[k : k + 10_000]), _AROUND)], schema=_AROUND)

    return run


def _judge(length: int):
    """Sort the texts around the same anchors together; rows come in order of anchor."""

    def judged(groups: list[dict[int, list]]) -> pa.RecordBatch:
        lone = [x for g in groups if len(g) == 1 for x in g.items()]
        rest = [x for g in groups if len(g) > 1 for x in g.items()]
        flags = [np.ones(len(text) - length + 1, bool) if n > 1 else np.zeros(1, bool) for _, (text, n) in lone]
        flags += [np.ones(len(f), bool) if n > 1 else f for f, (_, (_, n)) in zip(repeated_windows([text for _, (text, _) in rest], length), rest)] if rest else []
        found = [(h, np.packbits(f, bitorder="little").tobytes().ljust(24, b"\0")) for f, (h, _) in zip(flags, [*lone, *rest]) if f.any()]
        bits = np.frombuffer(b"".join(b for _, b in found), np.int64).reshape(-1, 3)
        return pa.RecordBatch.from_arrays([pa.array([h for h, _ in found], pa.int64()), *(pa.array(np.ascontiguousarray(x)) for x in bits.T)], ["key", "a", "b", "c"])

    def run(batches):
        groups, size, last = [], 0, None
        for batch in batches:
            for key, h, text, n in zip(*(batch.column(k).to_pylist() for k in range(4))):
                if key != last:
                    if size >= SORTED_BYTES:
                        yield judged(groups)
                        groups, size = [], 0
                    groups.append({})
                    last = key
                if h in groups[-1]:
                    groups[-1][h][1] += n
                else:
                    groups[-1][h] = [text, n]
                    size += len(text)
        if groups:
            yield judged(groups)

    return run


def find_repeats(texts: DataFrame, length: int, crowd: int = CROWD) -> tuple[str, list[int], int]:
    """Judge every window of the column ``text`` and store the outcomes; gives the folder and its tables' slice bits."""
    spark, texts = texts.sparkSession, texts.select("text")
    folder = make_folder(spark, "repeats", [*(f"anchors-{k}" for k in range(len(SPANS))), "windows"])
    levels: list[int] = []
    for _ in spans_for(length):
        seen = texts.mapInArrow(_count_anchors(folder, levels, length, crowd), "key long, around long, n long").repartition("key")
        different = seen.groupBy("key", "around").agg(F.sum("n").alias("n"))
        counted = different.groupBy("key").agg(F.count("*").alias("different"), F.sum("n").alias("n")).where("n > 1").drop("n").checkpoint()
        rows, most = counted.agg(F.count("*"), F.coalesce(F.max("different"), F.lit(0))).first()
        bits = int(rows // 1_000_000).bit_length()
        store_table(counted, f"{folder}/anchors-{len(levels)}", bits, [np.int64])
        levels.append(bits)
        if most <= crowd:
            break
    around = texts.mapInArrow(_gather(folder, levels, length, crowd), "key long, around long, text binary, n long")
    windows = around.repartition("key").sortWithinPartitions("key").mapInArrow(_judge(length), "key long, a long, b long, c long")
    store_table(windows.dropDuplicates(["key"]), f"{folder}/windows", levels[0], [np.int64] * 3)
    return folder, levels, levels[0]


def repeated_passages(docs: DataFrame, length: int = 400, crowd: int = CROWD) -> DataFrame:
    """Per document the bytes left when every byte inside a repeated passage of ``length`` bytes goes.

    A passage is repeated when it also starts anywhere else, in the same text or another;
    all of its occurrences go, and overlapping ones join. Texts are taken as UTF-8 bytes,
    so what is left may end inside a character. Null texts are empty. Repeated rows count
    as copies of each other. ``crowd`` bounds what is sorted in one piece, not the result.
    """
    folder, levels, bits = find_repeats(docs, length, crowd)
    names = {"n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept": pa.binary()}

    def run(column: pa.Array) -> pa.Array:
        known = [SortedArrays(f"{folder}/anchors-{k}", b, [np.int64]) for k, b in enumerate(levels)]
        windows = SortedArrays(f"{folder}/windows", bits, [np.int64] * 3)
        rows = []
        for _, data, texts in text_blocks(column):
            hash_of = prefix_hashes(data)
            low, high, _ = repeated_runs(hash_of, texts, length, known, crowd)[0]
            flags = np.stack(windows.find(hash_of(low, high + length)), axis=1)
            which, place = np.nonzero(np.unpackbits(flags.view(np.uint8), axis=1, bitorder="little"))
            starts = low[which] + place
            change = np.bincount(starts, minlength=len(data) + 1) - np.bincount(starts + length, minlength=len(data) + 1)
            gone = np.cumsum(change)[: len(data)] > 0
            for a, b in zip(texts[:-1].tolist(), texts[1:].tolist()):
                own = gone[a:b]
                edges = np.diff(own.view(np.int8), prepend=0)
                rows.append((b - a, int(own.sum()), int((edges == 1).sum()), data[a:b][~own].tobytes()))
        return pa.StructArray.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(names.values())], list(names))

    kind = "struct<n_bytes:long,n_removed:long,n_spans:long,kept:binary>"
    return add_from_text(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), "left", kind, run).select("doc_id", "left.*")
