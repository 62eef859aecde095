"""Text quality scores from gradient-boosted trees over document statistics.

The statistics are numbers any text has (lengths, shares of character kinds,
repetition). Trees are grown on histograms of binned statistics from a bounded sample
of labelled documents, then laid out as flat arrays so that a whole batch walks all
trees together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgauge.llm.frames import add_from_text
from callgauge.llm.words import LOWER, NOT_SPACE, span_hashes, text_blocks, window_hashes, word_bounds

#: Labelled documents a classifier learns from at most, chosen by a hash of their id.
SAMPLE_ROWS = 20_000
BINS = 64


def _kind(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, np.int64)
    for a, b in ranges:
        table[a : b + 1] = 1
    return table


_KINDS = {
    "upper": _kind((65, 90)),
    "lower": _kind((97, 122)),
    "digit": _kind((48, 57)),
    "space": _kind((9, 13), (32, 32)),
    "line": _kind((10, 10)),
    "comma_or_stop": _kind((44, 44), (46, 46)),
    "exclamation_or_question": _kind((33, 33), (63, 63)),
    "symbol": _kind((35, 38), (42, 43), (60, 62), (64, 64), (91, 96), (123, 126)),
    "beyond_ascii": _kind((128, 255)),
}
STATISTICS = ["bytes", "words", "mean_word", "longest_word", "distinct_words", "distinct_triples", "commonest_word", *_KINDS]


def statistics(column: pa.Array) -> np.ndarray:
    """A row of ``STATISTICS`` per text; all zero for an empty one."""
    rows = []
    for _, data, texts in text_blocks(column):
        sizes = np.diff(texts)
        shares = []
        for kind in _KINDS.values():
            total = np.concatenate([[0], np.cumsum(kind[data])])
            shares.append((total[texts[1:]] - total[texts[:-1]]) / np.maximum(sizes, 1))
        starts, ends, words = word_bounds(data, texts, NOT_SPACE)
        hashes, lengths = span_hashes(LOWER[data], starts, ends), ends - starts
        triples = window_hashes(hashes, 3)
        out = np.zeros((len(sizes), len(STATISTICS)))
        out[:, 0], out[:, 1], out[:, 7:] = sizes, np.diff(words), np.array(shares).T
        for k, (a, b) in enumerate(zip(words[:-1].tolist(), words[1:].tolist())):
            if a < b:
                seen = np.unique(hashes[a:b], return_counts=True)[1]
                n = max(1, b - a - 2)
                own = lengths[a:b]
                out[k, 2:7] = own.mean(), own.max(), len(seen) / (b - a), len(np.unique(triples[a : a + n])) / n if b - a > 2 else 1, seen.max() / (b - a)
        rows.append(out)
    return np.concatenate(rows) if rows else np.zeros((0, len(STATISTICS)))


@dataclass
class Trees:
    """All trees end to end: each node's statistic and threshold, its left child (the right one follows), and its value as a leaf."""

    base: float
    depth: int
    roots: np.ndarray
    statistic: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label one."""
        at = np.broadcast_to(self.roots, (len(rows), len(self.roots)))
        for _ in range(self.depth):
            right = np.take_along_axis(rows, self.statistic[at], 1) > self.threshold[at]
            at = np.where(self.left[at] >= 0, self.left[at] + right, at)
        return 1 / (1 + np.exp(-self.base - self.value[at].sum(axis=1)))


def grow(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, least: float = 2.0, shrink: float = 1.0) -> Trees:
    """Boost logistic trees; each level adds up gradients per node, statistic and bin, and splits where the gain is largest.

    Without rows the score is one half; with one label only, it is that label's smoothed share.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(share / (1 - share)))
    edges = [np.unique(np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1])) for x in rows.T] if len(rows) else []
    binned = np.array([np.searchsorted(e, x) for e, x in zip(edges, rows.T)]).T
    margin = np.full(len(rows), base)
    roots, statistic, threshold, left, value = [], [], [], [], []

    def node() -> int:
        for x, v in ((statistic, 0), (threshold, 0.0), (left, -1), (value, 0.0)):
            x.append(v)
        return len(left) - 1

    for _ in range(trees if len(rows) else 0):
        p = 1 / (1 + np.exp(-margin))
        slope, bend = labels - p, p * (1 - p)
        roots.append(node())
        at = np.full(len(rows), roots[-1])
        open_ = [roots[-1]]
        for level in range(depth + 1):
            place = np.full(len(left), -1)
            place[open_] = np.arange(len(open_))
            inside = np.flatnonzero(place[at] >= 0)
            own = place[at[inside]]
            cells = ((own[:, None] * rows.shape[1] + np.arange(rows.shape[1])) * BINS + binned[inside]).ravel()
            shape = (len(open_), rows.shape[1], BINS)
            g, h = (np.bincount(cells, np.repeat(x[inside], rows.shape[1]), int(np.prod(shape))).reshape(shape).cumsum(axis=2) for x in (slope, bend))
            all_g, all_h = g[:, :1, -1:], h[:, :1, -1:]
            gain = g**2 / (h + shrink) + (all_g - g) ** 2 / (all_h - h + shrink) - all_g**2 / (all_h + shrink)
            gain[(h < least) | (all_h - h < least)] = 0
            best = gain.reshape(len(open_), -1).argmax(axis=1)
            following = []
            for k, n in enumerate(open_):
                f, b = divmod(int(best[k]), BINS)
                if level == depth or gain[k, f, b] <= 1e-6 or b >= len(edges[f]):
                    value[n] = rate * float(all_g[k, 0, 0] / (all_h[k, 0, 0] + shrink))
                    continue
                statistic[n], threshold[n], left[n] = f, float(edges[f][b]), node()
                node()
                mine = inside[own == k]
                at[mine] = left[n] + (binned[mine, f] > b)
                following += [left[n], left[n] + 1]
            open_ = following
            if not open_:
                break
        margin += np.array(value)[at]
    return Trees(base, depth, np.array(roots, int), np.array(statistic, int), np.array(threshold), np.array(left, int), np.array(value))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> Trees:
    """Learn from the documents that ``labels`` (doc_id and ``label``, 0 or 1) covers.

    At most ``sample_rows`` labels are used, those with the smallest hashes of their id,
    so the sample doesn't depend on row order. Null labels are left out.
    """
    chosen = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).cast("double").alias("wanted")).orderBy(F.xxhash64("doc_id"), "doc_id", "wanted").limit(sample_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "wanted", "text")
    found = add_from_text(texts, "statistics", "array<double>", _as_lists).drop("text").orderBy("doc_id", "wanted").toPandas()
    rows = np.array(found["statistics"].tolist(), float).reshape(len(found), len(STATISTICS))
    return grow(rows, found["wanted"].to_numpy(float))


def _as_lists(column: pa.Array) -> pa.Array:
    rows = statistics(column)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * len(STATISTICS), pa.int32()), pa.array(rows.ravel()))


def with_quality(docs: DataFrame, trees: Trees, name: str) -> DataFrame:
    """``docs`` with the probability of label one as column ``name``. Null texts count as empty."""
    return add_from_text(docs, name, "double", lambda column: pa.array(trees.score(statistics(column))))
