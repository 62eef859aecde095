"""An n-gram language model with interpolated modified Kneser-Ney smoothing.

Spark counts the n-grams; each slice of the hash range is merged by one task and stored
in the shared folder as sorted arrays. Workers map those files into memory and look up
whole blocks of text at once, so the model never passes through the driver and its size
is bounded by disk, not by a worker's memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgauge.llm.hash_arrays import SortedArrays, leading_bits, make_folder, store_arrays, store_table
from callgauge.llm.words import LOWER, NOT_SPACE, mix, span_hashes, text_blocks, word_bounds

#: Stands for the end of a text; as many as the order needs also precede its first word.
END = np.uint64(1)
#: Tokens counted in a worker before it passes its counts on.
HELD_TOKENS = 3_000_000
#: Training tokens per slice of the stored arrays.
SLICE_TOKENS = 2_000_000
#: Rows a worker hands over at a time.
SENT_ROWS = 20_000


def _tokens(data: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, and where each text begins."""
    data = LOWER[data]
    starts, ends, words = word_bounds(data, texts, NOT_SPACE)
    begins = words + np.arange(len(words))
    out = np.full(begins[-1], END, np.uint64)
    out[np.arange(len(starts)) + np.repeat(np.arange(len(words) - 1), np.diff(words))] = span_hashes(data, starts, ends)
    return out, begins


def _grams(tokens: np.ndarray, order: int) -> list[np.ndarray]:
    """Each token after the ``order`` - 1 before it, oldest first; before the start of a text stand only ends."""
    columns = [tokens]
    for _ in range(order - 1):
        before = np.concatenate([[END], columns[0][:-1]])
        columns.insert(0, before if len(columns) == 1 else np.where(columns[0] == END, END, before))
    return columns


def _keys(columns: list[np.ndarray]) -> np.ndarray:
    """One hash per n-gram; a single word is its own."""
    keys = columns[0]
    for column in columns[1:]:
        keys = mix(keys * np.uint64(3) + mix(column))
    return keys


def _held_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Tokens of many texts at a time; every text is preceded by an end."""
    held, size = [], 0
    for batch in batches:
        for _, data, texts in text_blocks(batch.column(0)):
            held.append(_tokens(data, texts)[0])
            size += len(held[-1])
            if size >= HELD_TOKENS:
                yield np.concatenate(held)
                held, size = [], 0
    if held:
        yield np.concatenate(held)


def _count_words(batches):
    for tokens in _held_tokens(batches):
        words, n = np.unique(tokens, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])


def _names(order: int) -> list[str]:
    return [f"word_{k}" for k in range(order)]


def _count_grams(bits: int, order: int):
    def run(batches):
        for tokens in _held_tokens(batches):
            grams = _grams(tokens, order)
            keys, at, n = np.unique(_keys(grams), return_index=True, return_counts=True)
            part = leading_bits(keys, bits)
            grams = [x[at] for x in grams]
            order_of = np.lexsort((*grams[-2::-1], part))  # equal first words side by side shrink well
            columns, part = [*(x.view(np.int64)[order_of] for x in grams), n.astype(np.int32)[order_of]], part[order_of]
            slices, starts = np.unique(part, return_index=True)
            for k, a, b in zip(slices.tolist(), starts.tolist(), [*starts[1:].tolist(), len(part)]):
                row = [pa.ListArray.from_arrays(pa.array([0, b - a], pa.int32()), pa.array(x[a:b])) for x in columns]
                yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), *row], ["slice", *_names(order), "n"])

    return run


_FOLLOWERS = [f"followers_{k}" for k in range(1, 6)]
#: Of an n-gram: how many different words follow it once, twice, ... five times or more; how often any does; how many different words precede it.
_SEEN = [*_FOLLOWERS, "times", "preceding"]


def _merge_grams(uri: str, order: int):
    """Store the n-grams of each slice; gives what it tells of the n-grams one word shorter."""

    def merged(part: int, *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
        *grams, n = columns
        keys = _keys(grams)
        by_key = np.argsort(keys)
        starts = np.flatnonzero(np.concatenate([[True], np.diff(keys[by_key]) != 0]))
        n, at = np.add.reduceat(n[by_key].astype(np.int64), starts), by_key[starts]
        store_arrays(uri, f"{part:08d}", [keys[at], n.astype(np.float32)])
        grams = [x[at] for x in grams]
        shorter = [np.concatenate(x) for x in zip(grams[:-1], grams[1:])]
        _, first, which = np.unique(_keys(shorter), return_index=True, return_inverse=True)
        after, before = which[: len(at)], which[len(at) :]
        seen = [np.bincount(after[np.minimum(n, 5) == k], minlength=len(first)).astype(np.int32) for k in range(1, 6)]
        seen += [np.bincount(after, n, len(first)).astype(np.int64), np.bincount(before, minlength=len(first)).astype(np.int32)]
        rows = [*(x[first].view(np.int64) for x in shorter), *seen]
        for k in range(0, len(first), SENT_ROWS):
            yield pa.RecordBatch.from_arrays([pa.array(x[k : k + SENT_ROWS]) for x in rows], [*_names(order - 1), *_SEEN])

    def run(batches):
        held, last = [], None
        for batch in batches:
            for k, part in enumerate(batch.column(0).to_pylist()):
                if part != last and held:
                    yield from merged(last, *(np.concatenate(x) for x in zip(*held)))
                    held = []
                last = part
                *grams, n = (batch.column(c)[k].values.to_numpy() for c in range(1, order + 2))
                held.append((*(x.view(np.uint64) for x in grams), n))
        if held:
            yield from merged(last, *(np.concatenate(x) for x in zip(*held)))

    return run


def _with_keys(order: int):
    def run(batches):
        for batch in batches:
            words = [x.to_numpy().view(np.uint64) for x in batch.columns[:order]]
            yield pa.RecordBatch.from_arrays([pa.array(_keys(words).view(np.int64)), *batch.columns[order:]], ["key", *batch.schema.names[order:]])

    return run


def _shorter(seen: DataFrame, order: int) -> DataFrame:
    """From n-grams, each counted by the words that precede it, the same about those one word shorter."""
    n = F.col("preceding")
    follows = [*((F.least(n, F.lit(5)) == k).cast("int") for k in range(1, 6)), n.cast("long"), F.lit(0)]
    precedes = [*[F.lit(0)] * 5, F.lit(0).cast("long"), F.lit(1)]

    def row(first: int, values: list) -> Column:
        words = [F.col(f"word_{k + first}").alias(f"word_{k}") for k in range(order - 1)]
        return F.struct(*words, *(x.alias(c) for x, c in zip(values, _SEEN)))

    return seen.where(n > 0).select(F.inline(F.array(row(0, follows), row(1, precedes))))


def discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float]:
    """What is taken off counts of one, two, and three or more, from how many counts are 1, 2, 3 and 4.

    Too few data for an estimate give a half, one and one and a half.
    """
    if not (n1 and n2 and n3 and n4):
        return 0.5, 1.0, 1.5
    y = n1 / (n1 + 2 * n2)
    found = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return tuple(d if 0 < d < k else k / 2 for k, d in zip((1, 2, 3), found))


@dataclass
class LanguageModel:
    """Where the arrays lie, and the few numbers every look-up needs; ``discounts`` from pairs upwards."""

    folder: str
    bits: int
    tokens: int
    distinct: int
    discounts: list[tuple[float, float, float]]
    unseen: float


def _kinds(length: int, order: int) -> list[type]:
    """The stored columns of n-grams: their count, and below the full order how often they are followed and the weight of the shorter context."""
    return [np.float32] * (1 if length == order else 3)


def _discounted(n: str, d: tuple[float, float, float]):
    return F.greatest(F.col(n) - F.when(F.col(n) >= 3, d[2]).when(F.col(n) == 2, d[1]).when(F.col(n) == 1, d[0]).otherwise(0.0), F.lit(0.0))


def _written(rows: DataFrame, path: str) -> DataFrame:
    """The same rows, read back from a table in the shared folder."""
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _weight(taken: tuple[float, float, float]) -> Column:
    """The share of an n-gram's followers that discounts set free."""
    once, twice, *more = map(F.col, _FOLLOWERS)
    return (taken[0] * once + taken[1] * twice + taken[2] * sum(more)) / F.greatest("times", F.lit(1))


def train(texts: DataFrame, order: int = 3) -> LanguageModel:
    """Count the column ``text`` (null: empty) and store a model of ``order`` words, two at least, in the session's shared folder.

    Without any rows every token has probability one.
    """
    spark = texts.sparkSession
    folder = make_folder(spark, "language-model", ["words", *(f"grams_{k}" for k in range(2, order + 1))])
    texts = texts.select("text")
    words = _written(texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), f"{folder}/counts")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    bits = max(0, int(tokens // SLICE_TOKENS).bit_length())

    grams = texts.mapInArrow(_count_grams(bits, order), f"slice int, {', '.join(f'{c} array<long>' for c in _names(order))}, n array<int>")
    schema = ", ".join([*(f"{c} long" for c in _names(order - 1)), *(f"{c} {'long' if c == 'times' else 'int'}" for c in _SEEN)])
    seen = grams.repartition("slice").sortWithinPartitions("slice").mapInArrow(_merge_grams(f"{folder}/grams_{order}", order), schema)
    taken = []
    for length in range(order - 1, 0, -1):
        seen = seen.groupBy(*_names(length)).agg(*(F.sum(c).alias(c) for c in _SEEN))
        if length == 1:
            seen = words.join(seen.withColumnRenamed("word_0", "word"), "word")
        seen = _written(seen, f"{folder}/seen_{length}")
        taken.insert(0, discounts(*seen.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in _FOLLOWERS[:4])).first()))
        if length > 1:
            numbers = seen.select(*_names(length), "preceding", "times", _weight(taken[0]).alias("weight"))
            store_table(numbers.mapInArrow(_with_keys(length), "key long, preceding long, times long, weight double"), f"{folder}/grams_{length}", bits, _kinds(length, order))
            seen = _shorter(seen, length)

    numbers = seen.agg(*(F.count_if(F.col("preceding") == k) for k in range(1, 5)), F.count_if(F.col("preceding") >= 3), F.coalesce(F.sum("preceding"), F.lit(0))).first()
    below, many, total = discounts(*numbers[:4]), numbers[4], numbers[5]
    spread = (below[0] * numbers[0] + below[1] * numbers[1] + below[2] * many) / total if total else 1.0
    unseen = spread / (distinct + 1)
    model = seen.select(F.col("word").alias("key"), "n", "times", _weight(taken[0]).alias("weight"), (_discounted("preceding", below) / max(total, 1) + unseen).alias("lower"))
    store_table(model, f"{folder}/words", bits, [np.float64] * 4)
    return LanguageModel(folder, bits, tokens, distinct, taken, unseen)


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` (doc_id, text) with token counts and log10 probabilities, of the model and of plain word frequencies.

    A text's tokens are its lower-case words and one end. Known tokens occur in the
    training texts. A null text counts as empty. Repeated rows stay.
    """
    order = len(model.discounts) + 1

    def run(batches):
        words = SortedArrays(f"{model.folder}/words", model.bits, [np.float64] * 4)
        stored = [SortedArrays(f"{model.folder}/grams_{k}", model.bits, _kinds(k, order)) for k in range(2, order + 1)]
        ends = words.find(np.array([END]))
        for batch in batches:
            rows = []
            for _, data, texts in text_blocks(batch.column(1)):
                tokens, begins = _tokens(data, texts)
                n, times, weight, p = words.find(tokens)
                p[n == 0] = model.unseen
                base = np.log10((n + 0.5) / (model.tokens + 0.5 * (model.distinct + 1)))
                grams, starts = _grams(tokens, order), begins[:-1]
                # What is known of the words before each token; a text starts after ends alone.
                times, weight = (np.concatenate([end, x[:-1]]) for end, x in zip(ends[1:3], (times, weight)))
                times[starts], weight[starts] = ends[1][0], ends[2][0]
                for length, (taken, table) in enumerate(zip(model.discounts, stored), 2):
                    count, *follow = table.find(_keys(grams[-length:]))
                    left = count - np.array([0, *taken])[np.minimum(count, 3).astype(int)]
                    p = np.where(times > 0, left / np.maximum(times, 1) + weight * p, p)
                    if follow:
                        first = table.find(_keys([np.array([END])] * length))[1:]
                        times, weight = (np.concatenate([end, x[:-1]]) for end, x in zip(first, follow))
                        times[starts], weight[starts] = first[0][0], first[1][0]
                rows.append([np.diff(begins), *(np.add.reduceat(x, starts) for x in ((n > 0).astype(np.int64), base, np.log10(p)))])
            columns = [np.concatenate(x) for x in zip(*rows)] if rows else [np.zeros(0, k) for k in (np.int64, np.int64, float, float)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, n_tokens long, n_known long, base_score double, score double")
