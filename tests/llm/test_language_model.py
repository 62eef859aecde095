"""Probabilities of the language model against the textbook formulas over plain dictionaries."""

import math
import random
from collections import Counter

import pytest

from callgauge.llm import language_model


def words_of(text):
    return [*(text or "").lower().split(), None]


def grams_of(text, order):
    """Every token after the words before it; None stands for an end, and fills up the start."""
    padded = [None] * (order - 1) + words_of(text)
    return [tuple(padded[k : k + order]) for k in range(len(padded) - order + 1)]


def probabilities(texts, order):
    """p(word | words before it), by the formulas of interpolated modified Kneser-Ney smoothing."""
    counts = {order: Counter(g for t in texts for g in grams_of(t, order))}
    for k in range(order - 1, 0, -1):
        counts[k] = Counter(g[1:] for g in counts[k + 1])
    cuts = {k: (0, *language_model.discounts(*(sum(n == m for n in c.values()) for m in range(1, 5)))) for k, c in counts.items()}

    def p(gram):
        if not gram:
            return 1 / (len(counts[1]) + 1)
        k = len(gram)
        after = [n for g, n in counts[k].items() if g[:-1] == gram[:-1]]
        if not after:
            return p(gram[1:])
        taken = sum(cuts[k][min(n, 3)] for n in after)
        n = counts[k][gram]
        return (n - cuts[k][min(n, 3)] + taken * p(gram[1:])) / sum(after)

    return p, [w for (w,) in counts[1]]


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_equal_the_formulas(make_docs, order):
    rng = random.Random(order)
    def text():
        return " ".join(rng.choices("abcdefgh", range(1, 9), k=rng.randint(0, 12)))
    train = [text() for _ in range(60)] + [None, "", "A b  A b", "a b a b"]
    fresh = [text() for _ in range(20)] + [None, "new", "a new b", "\t"]
    p, known = probabilities(train, order)
    assert sum(map(p, [("a", "b", "c")[4 - order :] + (w,) for w in [*known, "new"]])) == pytest.approx(1)
    model = language_model.train(make_docs(enumerate(train)), order)
    got = {r.doc_id: r.score for r in language_model.score(make_docs(enumerate(fresh)), model).collect()}
    assert [got[k] for k in range(len(fresh))] == pytest.approx([sum(math.log10(p(g)) for g in grams_of(t, order)) for t in fresh], rel=1e-5)
